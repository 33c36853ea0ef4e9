"""Batch syslog jobs over ``syslog_records`` (records as read from Kafka topics).

Each function takes ``(spark, data_dir, ...)`` and returns a DataFrame. The
common preparation is: keep topics matching the pattern, project the
columns needed, apply any row filter (severity, time range), and only then
drop redelivered copies of a ``(topic, partition, offset)``. Copies are
identical rows, so filtering before the dedup shuffle is exact and keeps that
shuffle as small as the result. Per-host and per-label counts aggregate
partially inside each task, so a host sending a third of all records costs
no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seqalert.functions.syslog import (first_digit, int_field, is_valid_utf8,
                                       severity_label, syslog_event_time as _event_time, utc_date)
from seqalert.operators.records import (DEFAULT_PATTERN, DEFAULT_THRESHOLD, RECORD_KEY, alert_rule,
                                        distinct_records, filter_by_severity as _filter,
                                        published_lines, select_topics, with_fields, with_severity, with_text)
from seqalert.operators.time_slots import host_slots, incidents
from seqalert.runtime import append_new_rows, new_work_dir, spread_input
from seqalert.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str, pattern: str | None = DEFAULT_PATTERN,
             spread: bool = False) -> DataFrame:
    """Records of matching topics (all topics when ``pattern`` is None).

    ``spread`` lets the session's setting deal the rows out anew; it pays off
    only for per-record work heavier than the shuffle, such as parsing the
    syslog time, not for the plain severity filters.
    """
    records = read_table(spark, data_dir, "syslog_records")
    records = select_topics(records, pattern) if pattern is not None else records
    return spread_input(records) if spread else records


def _texts(spark: SparkSession, data_dir: str, *extra: str, pattern: str | None = DEFAULT_PATTERN,
           spread: bool = False) -> DataFrame:
    """Matching records as ``topic, partition, offset, *extra, text, severity``."""
    recs = _records(spark, data_dir, pattern, spread).select(*RECORD_KEY, *extra, "value")
    return with_severity(with_text(recs).drop("value"))


def extract_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, partition, offset, severity`` for every record of every topic:
    the first character when it is an ASCII digit 0-9, else null."""
    recs = _records(spark, data_dir, None).select(*RECORD_KEY, "value")
    sev = recs.select(*RECORD_KEY, first_digit(F.make_valid_utf8(F.col("value").cast("string")))
                      .alias("severity"))
    return distinct_records(sev)


def filter_by_severity(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD,
                       pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Records at or above a severity (``severity <= threshold``); unreadable ones dropped."""
    kept = _filter(_texts(spark, data_dir, pattern=pattern), threshold)
    return distinct_records(kept).select(*RECORD_KEY, "severity", "text")


def label_severity(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """``topic, partition, offset, severity, label`` for records with a severity."""
    rows = _texts(spark, data_dir, pattern=pattern).where(F.col("severity").isNotNull())
    labelled = rows.select(*RECORD_KEY, "severity", severity_label(F.col("severity")).alias("label"))
    return distinct_records(labelled)


def parse_syslog_fields(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The documented record layout as typed columns, for records with all six fields."""
    rows = with_fields(_texts(spark, data_dir, pattern=pattern)).where("has_fields")
    typed = rows.select(*RECORD_KEY,
                        int_field(F.col("f_severity")).alias("severity"),
                        int_field(F.col("f_facility")).alias("facility"),
                        F.col("f_ts_text").alias("ts_text"), F.col("f_host").alias("host"),
                        F.col("f_tag").alias("tag"), F.col("f_message").alias("message"))
    return distinct_records(typed)


def _fielded(spark: SparkSession, data_dir: str, *extra: str, spread: bool = False) -> DataFrame:
    return with_fields(_texts(spark, data_dir, *extra, spread=spread)).where("has_fields")


def alert_counts_by_label(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``topic, label, alerts`` at the threshold."""
    kept = distinct_records(_filter(_texts(spark, data_dir), threshold).drop("text"))
    return kept.groupBy("topic", severity_label(F.col("severity")).alias("label")) \
        .agg(F.count(F.lit(1)).alias("alerts"))


def alerts_per_host(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``host, severity, alerts, first_seen, last_seen`` of alerts with fields."""
    rows = _filter(_fielded(spark, data_dir, "timestamp"), threshold)
    kept = distinct_records(rows.select(*RECORD_KEY, "timestamp", "severity", F.col("f_host").alias("host")))
    return kept.groupBy("host", "severity").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def alert_incidents(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD,
                    pause_seconds: int = 3600) -> DataFrame:
    """``host, started_at, ended_at, alerts, worst_severity``: runs of a host's
    alerts with no pause longer than ``pause_seconds``.

    Alerts are counted per slot of time first. Only the slots, whose number
    depends on the time span and not on the number of alerts, are then put in
    order for each host.
    """
    rows = _filter(_fielded(spark, data_dir, "timestamp"), threshold)
    kept = distinct_records(rows.select(*RECORD_KEY, "timestamp", "severity", F.col("f_host").alias("host")))
    return incidents(host_slots(kept, pause_seconds), pause_seconds)


def alert_last_notice(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD, notice_severity: int = 5,
                      slice_seconds: int = 3600) -> DataFrame:
    """``topic, partition, offset, host, timestamp, notice_at, notice``: each alert with its host's last notice before it.

    A notice at the alert's own time counts; of several at one time, the last by
    topic, partition and offset. Hosts are cut into slices of time, so that one
    busy host spreads over many tasks; each slice hands its last notice on.
    """
    rows = _fielded(spark, data_dir, "timestamp")
    alert, notice = F.col("severity") <= threshold, F.col("severity") == notice_severity
    rows = distinct_records(rows.where(alert | notice).select(
        *RECORD_KEY, "timestamp", F.col("f_host").alias("host"), alert.alias("alert"),
        F.when(notice, F.struct("timestamp", *RECORD_KEY, "text")).alias("notice"),
        F.floor(F.unix_micros("timestamp") / (slice_seconds * 1_000_000)).alias("slice")))
    # Records of the same time count, whatever their order.
    so_far = Window.partitionBy("host", "slice").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("host").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("host", "slice").agg(F.max("notice").alias("last")) \
        .select("host", "slice", F.max("last").over(earlier).alias("carried"))
    last = F.coalesce("last", "carried")
    return (rows.withColumn("last", F.max("notice").over(so_far)).where("alert").join(carried, ["host", "slice"])
            .select(*RECORD_KEY, "host", "timestamp", last["timestamp"].alias("notice_at"), last["text"].alias("notice")))


def top_alert_hosts(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD,
                    top: int = 10) -> DataFrame:
    """The ``top`` hosts by alerts (ties by host in byte order), ranked 1, 2, ...

    The per-host counts aggregate partially in every task; the ordering and
    limit run as a distributed top-k, so only ``top`` rows reach the ranking.
    """
    rows = _filter(_fielded(spark, data_dir), threshold)
    kept = distinct_records(rows.select(*RECORD_KEY, F.col("f_host").alias("host")))
    counts = kept.groupBy("host").agg(F.count(F.lit(1)).alias("alerts"))
    best = counts.orderBy(F.col("alerts").desc(), F.col("host").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("alerts").desc(), F.col("host").asc()))
    return best.select(rank.cast("int").alias("rank"), "host", "alerts")


def facility_severity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``facility, severity, n``: records per parsed facility and severity field."""
    rows = _fielded(spark, data_dir).select(*RECORD_KEY, int_field(F.col("f_facility")).alias("facility"),
                                           int_field(F.col("f_severity")).alias("severity"))
    rows = rows.where(F.col("facility").isNotNull() & F.col("severity").isNotNull())
    return distinct_records(rows).groupBy("facility", "severity").agg(F.count(F.lit(1)).alias("n"))


def alert_message_repeats(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts whose exact message repeats on the same host and tag (two or more)."""
    rows = _filter(_fielded(spark, data_dir, "timestamp"), threshold)
    kept = distinct_records(rows.select(*RECORD_KEY, "timestamp", F.col("f_host").alias("host"),
                                        F.col("f_tag").alias("tag"), F.col("f_message").alias("message")))
    groups = kept.groupBy("host", "tag", "message").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))
    return groups.where(F.col("n") >= 2)


def severity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, label, n``: records with a severity per UTC day of record time."""
    rows = _texts(spark, data_dir, "timestamp").where(F.col("severity").isNotNull())
    kept = distinct_records(rows.select(*RECORD_KEY, "timestamp", "severity"))
    return kept.groupBy(utc_date(F.col("timestamp")).alias("day"),
                        severity_label(F.col("severity")).alias("label")) \
        .agg(F.count(F.lit(1)).alias("n"))


def syslog_host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``host, records, first_seen, last_seen, worst_severity`` per host."""
    rows = _fielded(spark, data_dir, "timestamp")
    kept = distinct_records(rows.select(*RECORD_KEY, "timestamp", "severity", F.col("f_host").alias("host")))
    return kept.groupBy("host").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"), F.min("severity").alias("worst_severity"))


def severity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """``threshold, alerts`` for thresholds 0-7: the alerts each would produce.

    Records are counted once per severity (eight partial counts), then each
    count is credited to every threshold at or above it.
    """
    rows = _texts(spark, data_dir).where(F.col("severity").isNotNull())
    per_sev = distinct_records(rows.select(*RECORD_KEY, "severity")).groupBy("severity") \
        .agg(F.count(F.lit(1)).alias("n"))
    credited = per_sev.select(F.explode(F.sequence(F.col("severity"), F.lit(7))).alias("threshold"), "n")
    sums = credited.groupBy("threshold").agg(F.sum("n").alias("alerts"))
    levels = spark.range(0, 8).select(F.col("id").cast("int").alias("threshold"))
    # ``sums`` has at most eight rows, one per threshold.
    return levels.join(F.broadcast(sums), "threshold", "left").select(
        "threshold", F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint").alias("alerts"))


def alert_hosts_distinct_estimate(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """``severity, label, hosts``: approximate distinct hosts per severity.

    HyperLogLog++ sketches merge across tasks, so the cost is one small
    sketch per severity and task, whatever the number of hosts or records.
    """
    rows = _fielded(spark, data_dir).where(F.col("severity").isNotNull())
    # Redelivered copies cannot change a number of distinct hosts.
    return rows.groupBy("severity").agg(F.approx_count_distinct("f_host", rsd).alias("hosts")) \
        .select("severity", severity_label(F.col("severity")).alias("label"), "hosts")


def syslog_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, partition, offset, timestamp, event_time`` with the year inferred."""
    rows = _fielded(spark, data_dir, "timestamp", spread=True)
    out = rows.select(*RECORD_KEY, "timestamp",
                      _event_time(F.col("f_ts_text"), F.col("timestamp")).alias("event_time"))
    return distinct_records(out)


def late_syslog_records(spark: SparkSession, data_dir: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Records that reached the topic more than ``max_lag_seconds`` after they were logged."""
    rows = _fielded(spark, data_dir, "timestamp", spread=True)
    timed = rows.select(*RECORD_KEY, F.col("f_host").alias("host"), "timestamp",
                        _event_time(F.col("f_ts_text"), F.col("timestamp")).alias("event_time"))
    diff = F.unix_micros("timestamp") - F.unix_micros("event_time")
    lag = ((diff - F.pmod(diff, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")
    late = timed.where(F.col("event_time").isNotNull()).withColumn("lag_seconds", lag) \
        .where(F.col("lag_seconds") > max_lag_seconds)
    return distinct_records(late.select(*RECORD_KEY, "host", "lag_seconds"))


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once: ``copies`` and whether all copies are identical.

    Each copy is reduced to a SHA-256 digest of all its columns (nulls kept
    distinct from empty values) inside its task; the shuffle then carries only
    the key, a count and the smallest and largest digest per key, never the
    message bytes. All copies are identical exactly when those two digests
    are equal (up to a SHA-256 collision).
    """
    recs = read_table(spark, data_dir, "syslog_records")
    digest = F.sha2(F.to_json(F.struct(F.unix_micros("timestamp"), "timestampType", "key", "value")), 256)
    grouped = recs.select(*RECORD_KEY, digest.alias("d")).groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.min("d").alias("lo"), F.max("d").alias("hi"))
    return grouped.where(F.col("copies") > 1).select(
        *RECORD_KEY, "copies", (F.col("lo") == F.col("hi")).alias("identical"))


def topic_offset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: first and last offset landed, distinct offsets, and
    how many offsets in that range are missing.

    Offsets within a partition are consecutive, so ``missing > 0`` means
    records were lost between the topic and the landed table. Only the three
    key columns are read, and the count of distinct offsets is an exact
    two-stage aggregate (distinct keys, then a partial count per partition),
    so a partition holding a third of all records spreads over all tasks.
    """
    keys = read_table(spark, data_dir, "syslog_records").select(*RECORD_KEY).distinct()
    per_partition = keys.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("offsets"))
    return per_partition.withColumn(
        "missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("offsets"))


def malformed_syslog_quarantine(spark: SparkSession, data_dir: str, side_table: str | None = None,
                                pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Records the alert job cannot read, with the first reason that applies:
    ``null``, ``empty``, ``not_utf8``, ``no_severity`` or ``short`` (under
    five commas). The records, raw value included, are written to a side table.
    """
    recs = _records(spark, data_dir, pattern).select(*RECORD_KEY, "timestamp", "value")
    text = F.col("value").cast("string")
    reason = (F.when(F.col("value").isNull(), "null")
              .when(F.octet_length("value") == 0, "empty")
              .when(~is_valid_utf8(F.col("value")), "not_utf8")
              .when(first_digit(text, 7).isNull(), "no_severity")
              .when(F.size(F.split(text, ",", 6)) < 6, "short"))
    bad = distinct_records(recs.withColumn("reason", reason).where(F.col("reason").isNotNull()))
    target = side_table or new_work_dir(spark, "syslog_quarantine")
    append_new_rows(bad, target, RECORD_KEY)
    return spark.read.parquet(target).select(*RECORD_KEY, "reason")


def alert_topic_decode(spark: SparkSession, data_dir: str, topic: str = "alerts") -> DataFrame:
    """``partition, offset, label, line`` read back from the alert topic.

    A record counts when its value is valid UTF-8 JSON holding exactly one
    member whose value is a string.
    """
    recs = read_table(spark, data_dir, "syslog_records").where(F.col("topic") == topic)
    # Copies of a (partition, offset) are identical records, so their decoded
    # rows are identical too.
    return published_lines(recs, "partition", "offset").distinct()


def alerts_between(spark: SparkSession, data_dir: str, start: str, end: str, pattern: str = DEFAULT_PATTERN,
                   threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``topic, partition, offset, value`` alerts of records with ``start <= timestamp < end``.

    The time range is a plain predicate on the scan, so Parquet row groups
    outside it are skipped.
    """
    records = read_table(spark, data_dir, "syslog_records").where(
        (F.col("timestamp") >= F.to_timestamp(F.lit(start))) & (F.col("timestamp") < F.to_timestamp(F.lit(end))))
    return distinct_records(alert_rule(records, pattern, threshold)).select(*RECORD_KEY, "value")


def alerts_backfill(spark: SparkSession, data_dir: str, start: str = "2026-01-01T00:00:00Z",
                    end: str = "2026-01-08T00:00:00Z", output_root: str | None = None,
                    pattern: str = DEFAULT_PATTERN, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Re-run the alert rule over records with ``start <= timestamp < end``.

    Alerts are written to ``<output_root>/range=<start>_<end>``, replacing an earlier run of the
    same range.
    """
    alerts = alerts_between(spark, data_dir, start, end, pattern, threshold)
    root = output_root or new_work_dir(spark, "alerts_backfill")
    label = f"{start}_{end}".replace(":", "")
    target = f"{root}/range={label}"
    alerts.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
