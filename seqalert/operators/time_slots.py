"""When hosts were active, from one small row per host and slot of time.

Two records in the same slot are never further apart than the slot is long. So
it is enough to know each slot's first and last record to find every pause
longer than a slot, whatever the number of records and the order they came in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SLOTS = "host string, slot long, first timestamp, last timestamp, n long, worst int"


def _in_order() -> WindowSpec:
    return Window.partitionBy("host").orderBy("slot")


def host_slots(records: DataFrame, slot_seconds: int) -> DataFrame:
    """``host, slot, first, last, n, worst`` of ``host, timestamp, severity``, batch or stream."""
    slot = F.floor(F.unix_micros("timestamp") / (slot_seconds * 1_000_000))
    return records.groupBy("host", slot.alias("slot")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("n"), F.min("severity").alias("worst"))


def _micros_between(start: str | Column, end: str | Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def incidents(slots: DataFrame, pause_seconds: int) -> DataFrame:
    """``host, started_at, ended_at, alerts, worst_severity``: runs without a pause longer than ``pause_seconds``,
    which is also the length of the slots."""
    starts = F.coalesce(_micros_between(F.lag("last").over(_in_order()), "first") > pause_seconds * 1_000_000, F.lit(True))
    return (slots.withColumn("starts", starts.cast("int")).withColumn("incident", F.sum("starts").over(_in_order()))
            .groupBy("host", "incident").agg(
                F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("alerts"),
                F.min("worst").alias("worst_severity")).drop("incident"))


def silences(slots: DataFrame, newest: Column, limit_seconds: int) -> DataFrame:
    """``host, silent_since, back_at``: pauses longer than ``limit_seconds``, which is also the length of the slots.

    ``newest`` is the newest record time of any host; a host whose last record
    lies further back is still silent, and ``back_at`` is null.
    """
    back_at = F.lead("first").over(_in_order())
    waited = _micros_between("last", F.coalesce(back_at, newest))
    return (slots.withColumn("back_at", back_at).withColumn("waited", waited)
            .where(F.col("waited") > limit_seconds * 1_000_000)
            .select("host", F.col("last").alias("silent_since"), "back_at"))
