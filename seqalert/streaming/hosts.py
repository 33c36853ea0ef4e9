"""Streams that watch hosts: incidents while they last, and hosts that fall silent.

A stream keeps one row for each host and slot of time, which a late record
simply widens. After each batch only the hosts it touched are worked out anew
and replaced in the result table as a whole, so that a late alert can join two
incidents, or end a silence that was reported too early.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqalert.operators.records import (DEFAULT_PATTERN, DEFAULT_THRESHOLD, distinct_records_stream,
                                        filter_by_severity, with_fields, with_severity, with_text)
from seqalert.operators.time_slots import SLOTS, host_slots, incidents, silences
from seqalert.runtime import new_work_dir
from seqalert.streaming.alerts import record_stream
from seqalert.streaming.runner import read_upserted, run_until_caught_up, start_stream, upsert_writer

INCIDENTS = "host string, started_at timestamp, ended_at timestamp, alerts long, worst_severity int"
SILENCES = "host string, silent_since timestamp, back_at timestamp"


def _watch(slots: DataFrame, work: str, schema: str, derive: Callable[[DataFrame, DataFrame], DataFrame],
           continuous: bool):
    """Run a stream of changed slots and keep ``<work>/hosts`` equal to what ``derive`` makes of all slots and of
    the hosts in a batch. Both tables are merged by key, so a repeated batch changes nothing."""
    spark = slots.sparkSession
    merge_slots = upsert_writer(f"{work}/slots", ["host", "slot"])
    merge_hosts = upsert_writer(f"{work}/hosts", ["host"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            merge_slots(batch, batch_id)
            merge_hosts(derive(read_upserted(spark, f"{work}/slots", SLOTS), batch.select("host").distinct()), batch_id)
        batch.unpersist()

    query = start_stream(slots, f"{work}/checkpoint", output_mode="update", foreach_batch=write, available_now=not continuous)
    if continuous:
        return query
    run_until_caught_up(query)
    return read_upserted(spark, f"{work}/hosts", schema)


def alert_incidents_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None, brokers: str | None = None,
                           pattern: str = DEFAULT_PATTERN, threshold: int = DEFAULT_THRESHOLD, pause_seconds: int = 3600,
                           dedup_horizon: str | None = None, continuous: bool = False, group: str | None = None,
                           max_records: int | None = None):
    """Each host's runs of alerts, kept up to date in ``<work_dir>/hosts`` while alerts arrive.

    The table also shows incidents that still last. It equals ``alert_incidents``
    over all records so far, in whatever order they came.
    """
    records = with_fields(with_text(record_stream(spark, data_dir, brokers, pattern, group, max_records))).where("has_fields")
    alerts = distinct_records_stream(filter_by_severity(records, threshold), dedup_horizon)
    slots = host_slots(alerts.select(F.col("f_host").alias("host"), "timestamp", "severity"), pause_seconds)
    return _watch(slots, work_dir or new_work_dir(spark, "incidents"), INCIDENTS,
                  lambda known, touched: incidents(known.join(touched, "host", "left_semi"), pause_seconds), continuous)


def silent_hosts(spark: SparkSession, data_dir: str, work_dir: str | None = None, brokers: str | None = None,
                 pattern: str = DEFAULT_PATTERN, limit_seconds: int = 3600, continuous: bool = False,
                 group: str | None = None, max_records: int | None = None):
    """Hosts that sent nothing for longer than ``limit_seconds``, and when they came back.

    A silence is reported in ``<work_dir>/hosts`` as soon as any host's records
    are that much newer, once, with ``back_at`` null until the host returns.
    """
    work = work_dir or new_work_dir(spark, "silent-hosts")
    records = with_severity(with_fields(with_text(record_stream(spark, data_dir, brokers, pattern, group, max_records))))
    # Copies of a record change neither the first nor the last time of a slot.
    slots = host_slots(records.where("has_fields").select(F.col("f_host").alias("host"), "timestamp", "severity"), limit_seconds)

    def derive(known: DataFrame, touched: DataFrame) -> DataFrame:
        newest = known.agg(F.max("last")).first()[0]
        reported = read_upserted(spark, f"{work}/hosts", SILENCES).where("silent_since IS NOT NULL AND back_at IS NULL")
        quiet = (known.groupBy("host").agg(F.max("last").alias("silent_since"))
                 .where(F.unix_micros(F.lit(newest)) - F.unix_micros("silent_since") > limit_seconds * 1_000_000)
                 .join(reported, ["host", "silent_since"], "left_anti"))
        changed = quiet.select("host").union(touched).distinct()
        found = silences(known.join(changed, "host", "left_semi"), F.lit(newest), limit_seconds)
        # A host without a silence gets an empty row, which replaces one reported too early.
        return changed.join(found, "host", "left")

    result = _watch(slots, work, SILENCES, derive, continuous)
    return result if continuous else result.where("silent_since IS NOT NULL")
