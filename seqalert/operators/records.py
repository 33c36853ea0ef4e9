"""Operators over topic records (Kafka's record schema) and syslog texts.

These work the same on a batch DataFrame and on a streaming one, except
:func:`distinct_records`, which has a batch form and a streaming form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqalert.functions.syslog import (GUIDE_ALERT_KEY, SEVERITY_LABELS, alert_json,
                                       alert_severity, decode_text, is_valid_utf8, severity_label, split_fields)

RECORD_KEY = ["topic", "partition", "offset"]

DEFAULT_PATTERN = r"syslog\..*"
DEFAULT_THRESHOLD = 3


def topic_matches(pattern: str):
    """Predicate: the topic fully matches ``pattern``, ignoring case (the way a
    Kafka pattern subscription matches topic names)."""
    return F.col("topic").rlike(f"(?i)\\A(?:{pattern})\\z")


def select_topics(records: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return records.where(topic_matches(pattern))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Redelivered copies of a key are identical records, and the projected
    columns are derived from the record, so ``distinct`` drops exactly the
    copies while planning as a hash aggregate (``dropDuplicates`` on the key
    would sort to pick a first row). Project first: only the needed columns
    cross the shuffle.
    """
    return records.distinct()


def distinct_records_stream(records: DataFrame, horizon: str | None = None) -> DataFrame:
    """Streaming dedup on the record key.

    By default every key seen is remembered, so no record is lost however late
    it arrives; the state grows by one small key per record. With a ``horizon``
    such as ``"2 days"`` keys are forgotten once the newest record time is that
    far ahead, and Spark then also drops *new* records older than that.
    """
    if horizon is None:
        return records.dropDuplicates(RECORD_KEY)
    return records.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(RECORD_KEY)


def record_values(records: DataFrame) -> DataFrame:
    """Keep the message value as text; key, topic, partition and offset dropped."""
    return records.select(decode_text(F.col("value")).alias("text"))


def with_text(records: DataFrame) -> DataFrame:
    """Add ``text``: the value decoded as UTF-8 (invalid bytes as U+FFFD)."""
    return records.withColumn("text", decode_text(F.col("value")))


def with_severity(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``severity`` read from the first character (0-7, else null)."""
    return df.withColumn("severity", alert_severity(F.col(text_col)))


def filter_by_severity(df: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                       on_malformed: str = "drop", text_col: str = "text") -> DataFrame:
    """Keep rows with ``severity <= threshold`` (inclusive).

    Rows whose text has no readable severity are dropped, or with
    ``on_malformed="fail"`` fail the job with an error naming the problem.
    """
    if not 0 <= threshold <= 7:
        raise ValueError(f"threshold must be within 0-7, got {threshold!r}")
    if "severity" not in df.columns:
        df = with_severity(df, text_col)
    if on_malformed == "fail":
        checked = F.when(F.col("severity").isNull(),
                         F.raise_error(F.concat(F.lit("record without a readable severity: "),
                                                F.coalesce(F.col(text_col), F.lit("<null>")))))
        return df.where(F.coalesce(checked.cast("int"), F.col("severity")) <= threshold)
    if on_malformed != "drop":
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    return df.where(F.col("severity") <= threshold)


def label_severity(df: DataFrame, labels: Sequence[str] = SEVERITY_LABELS) -> DataFrame:
    """Add ``label``, the name of the severity level."""
    return df.withColumn("label", severity_label(F.col("severity"), labels))


def to_alerts(df: DataFrame, labels: Sequence[str] = SEVERITY_LABELS, key: str | None = None,
              text_col: str = "text") -> DataFrame:
    """Add ``value``: the alert JSON ``{"<label>":"<text>"}``, or with a fixed
    ``key`` (e.g. the guide's ``"alert:"``) ``{"<key>":"<text>"}``."""
    name = F.lit(key) if key is not None else severity_label(F.col("severity"), labels)
    return df.withColumn("value", alert_json(name, F.col(text_col)))


def alert_rule(records: DataFrame, pattern: str = DEFAULT_PATTERN, threshold: int = DEFAULT_THRESHOLD,
               labels: Sequence[str] = SEVERITY_LABELS, guide_format: bool = False) -> DataFrame:
    """Matching, readable records at or above the severity, as
    ``topic, partition, offset, timestamp, value`` alert rows.

    The topic and severity filters run before anything else so that later
    steps (and any dedup shuffle) see only alerts.
    """
    kept = filter_by_severity(with_text(select_topics(records, pattern)), threshold)
    alerts = to_alerts(kept, labels, GUIDE_ALERT_KEY if guide_format else None)
    return alerts.select("topic", "partition", "offset", "timestamp", "value")


def syslog_alerts(df: DataFrame, threshold: int = DEFAULT_THRESHOLD, pattern: str = DEFAULT_PATTERN,
                  labels: Sequence[str] = SEVERITY_LABELS) -> DataFrame:
    """The alert transform on a batch or streaming frame of topic records:
    ``topic, partition, offset, timestamp, value`` for every alert."""
    return alert_rule(df, pattern, threshold, labels)


def published_lines(alerts: DataFrame, *columns: str) -> DataFrame:
    """``columns``, ``label`` and ``line`` of published alerts, read from their ``value``.

    Values that are not valid UTF-8 JSON holding exactly one member, a text, are
    left out.
    """
    text = F.col("value").cast("string")
    parsed = alerts.where(is_valid_utf8(F.col("value"))).select(
        *columns, F.try_parse_json(text).alias("v"), *[
            F.try_parse_json(F.concat(F.lit(start), text, F.lit(end))).alias(name)
            for name, start, end in (("in_array", "[", "]"), ("in_object", '{"v":', "}"))])
    # The parser ignores what follows a value; text that is one value and nothing
    # else stays readable inside both an array and an object.
    parsed = parsed.where(F.col("in_object").isNotNull() & (
        F.size(F.try_variant_get(F.col("in_array"), "$", "array<variant>")) == 1))
    members = parsed.select(*columns, F.try_variant_get(F.col("v"), "$", "map<string,variant>").alias("m"))
    one = members.where(F.size("m") == 1).select(*columns, F.explode("m").alias("label", "member"))
    return one.where(F.schema_of_variant(F.col("member")) == "STRING").select(
        *columns, "label", F.variant_get(F.col("member"), "$", "string").alias("line"))


def with_fields(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the six raw syslog fields as ``f_severity ... f_message`` (null when
    the text has fewer than five commas) and ``has_fields``."""
    fields = split_fields(F.col(text_col))
    out = df.withColumn("_fields", fields)
    for name in ("severity", "facility", "ts_text", "host", "tag", "message"):
        out = out.withColumn(f"f_{name}", F.col("_fields")[name])
    return out.withColumn("has_fields", F.col("_fields").isNotNull()).drop("_fields")
