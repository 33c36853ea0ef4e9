"""A stream that finds alerts which were never published.

Two topics are followed: the syslog records, and the alerts published for them.
An alert names only the text of its record, so that both are matched by text
and time. Alerts are kept as the first and last time of each text within a slot
as long as the allowance: a record is answered by the last alert of its own
slot or by the first of the next, whatever else was published there. A text that
recurs a million times thus costs one row per slot.

After each batch the recent records and alerts are written as a new version,
made from the version before. A repeated batch writes its version again, so that
a restart neither loses nor repeats a report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqalert.operators.records import (DEFAULT_PATTERN, DEFAULT_THRESHOLD, RECORD_KEY, filter_by_severity,
                                        published_lines, with_text)
from seqalert.runtime import delete_written, new_work_dir, path_exists
from seqalert.sources.kafka import read_topic_stream
from seqalert.sources.tables import stream_table
from seqalert.streaming.alerts import record_stream
from seqalert.streaming.runner import run_until_caught_up, start_stream

RECORDS = "topic string, partition int, offset bigint, timestamp timestamp, text string"
ALERTS = "text string, slot bigint, first timestamp, last timestamp"


def alert_slots(alerts: DataFrame, allowance_seconds: int) -> DataFrame:
    """First and last time of each ``text`` in slots of ``allowance_seconds``."""
    return alerts.withColumn("slot", _slot(allowance_seconds)).groupBy("text", "slot") \
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))


def unanswered(records: DataFrame, alerts: DataFrame, allowance_seconds: int) -> DataFrame:
    """``records`` without those whose text was published at their time or up to ``allowance_seconds`` later.

    ``alerts`` is what :func:`alert_slots` returns for the same allowance.
    """
    records = records.withColumn("slot", _slot(allowance_seconds))
    until = F.col("timestamp") + F.make_dt_interval(secs=F.lit(allowance_seconds))
    same = alerts.select("text", "slot", "last").alias("same")
    following = alerts.select("text", (F.col("slot") - 1).alias("slot"), "first").alias("following")
    for other, in_time in ((same, F.col("same.last") >= F.col("timestamp")), (following, F.col("following.first") <= until)):
        # Texts are never null here: a record without one has no severity.
        key = (F.col("r.text") == other["text"]) & (F.col("r.slot") == other["slot"])
        records = records.alias("r").join(other, key & in_time, "left_anti")
    return records.drop("slot")


def _slot(seconds: int) -> Column:
    return F.floor(F.unix_micros("timestamp") / F.lit(seconds * 1_000_000)).cast("long")


def _settled_before(records: DataFrame, alerts: DataFrame, kept_seconds: int) -> Column:
    """The time before which no record can be answered any more; the slower of both topics decides."""
    newest = [df.agg(F.max(F.unix_micros(time))).first()[0] for df, time in ((records, "timestamp"), (alerts, "last"))]
    return F.timestamp_micros(F.lit(0 if None in newest else min(newest) - kept_seconds * 1_000_000))


def lost_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None, brokers: str | None = None,
                alert_topic: str = "alerts", pattern: str = DEFAULT_PATTERN, threshold: int = DEFAULT_THRESHOLD,
                allowance_seconds: int = 3600, lateness_seconds: int = 7200, continuous: bool = False,
                group: str | None = None, max_records: int | None = None):
    """Records at or above ``threshold`` for which no alert came within ``allowance_seconds``.

    A record is reported once, in ``<work_dir>/lost``, when both topics are so far
    ahead that no alert for it can arrive any more, rows up to ``lateness_seconds``
    late included. It is then forgotten. While one topic stands still, nothing is
    settled and the records of the other are kept.

    Without ``continuous`` the result also holds the recent records that have no
    alert yet. Copies of a record count once. Published values that are not a JSON
    object of one text are ignored.
    """
    work = work_dir or new_work_dir(spark, "lost-alerts")
    kept, mine = allowance_seconds + lateness_seconds, []
    records = record_stream(spark, data_dir, brokers, pattern, group, max_records)
    published = (read_topic_stream(spark, brokers, alert_topic, group and f"{group}-published", max_records=max_records)
                 if brokers else stream_table(spark, data_dir, "published_alerts"))
    columns = ["partition", "offset", "timestamp", "value"]
    both = records.select("topic", *columns).union(published.select(F.lit(None).cast("string"), *columns))

    def version(batch_id: int) -> tuple[DataFrame, DataFrame]:
        if batch_id < 0:
            return spark.createDataFrame([], RECORDS), spark.createDataFrame([], ALERTS)
        return tuple(spark.read.schema(schema).parquet(f"{work}/{name}/batch_id={batch_id}")
                     for name, schema in (("records", RECORDS), ("alerts", ALERTS)))

    def write(batch: DataFrame, batch_id: int) -> None:
        old_records, old_alerts = version(batch_id - 1)
        start = _settled_before(old_records, old_alerts, kept)
        new = filter_by_severity(with_text(batch.where("topic IS NOT NULL")), threshold).select(*RECORD_KEY, "timestamp", "text")
        (old_records.union(new).where(F.col("timestamp") >= start).distinct()
         .write.mode("overwrite").parquet(f"{work}/records/batch_id={batch_id}"))
        lines = published_lines(batch.where("topic IS NULL"), "timestamp").select("timestamp", F.col("line").alias("text"))
        (old_alerts.union(alert_slots(lines, allowance_seconds)).where(F.col("last") >= start).groupBy("text", "slot")
         .agg(F.min("first").alias("first"), F.max("last").alias("last"))
         .write.mode("overwrite").parquet(f"{work}/alerts/batch_id={batch_id}"))
        now = version(batch_id)
        settled = now[0].where(F.col("timestamp") < _settled_before(*now, kept))
        unanswered(settled, now[1], allowance_seconds).write.mode("overwrite").parquet(f"{work}/lost/batch_id={batch_id}")
        # A repeated batch needs the version before it, but none older.
        mine.append(batch_id)
        if batch_id - 2 in mine:
            for name in ("records", "alerts"):
                delete_written(spark, f"{work}/{name}/batch_id={batch_id - 2}")

    query = start_stream(both, f"{work}/checkpoint", foreach_batch=write, available_now=not continuous)
    if continuous:
        return query
    run_until_caught_up(query)
    if not path_exists(spark, f"{work}/lost"):
        return spark.createDataFrame([], RECORDS)
    # Every version holds the newest record, so the last one is never empty.
    last = spark.read.schema(f"{RECORDS}, batch_id bigint").parquet(f"{work}/records").agg(F.max("batch_id")).first()[0]
    now = version(-1 if last is None else last)
    recent = now[0].where(F.col("timestamp") >= _settled_before(*now, kept))
    return spark.read.schema(RECORDS).parquet(f"{work}/lost").select(recent.columns).union(
        unanswered(recent, now[1], allowance_seconds))
