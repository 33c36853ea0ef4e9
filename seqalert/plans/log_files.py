"""Batch jobs over ``log_file_lines``: rotated syslog files as text lines.

File names look like ``collector-NN/HOST/messages-YYYYMMDD-NNNN.log``; the
host and the log day come from the name. Files shipped twice give identical
copies of ``(file_name, line_no)``, which count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqalert.functions.syslog import alert_severity
from seqalert.operators.records import DEFAULT_THRESHOLD
from seqalert.plans.lines import distinct_lines, strip_one_cr
from seqalert.sources.tables import read_table


def file_host(file_name: Column) -> Column:
    """The host folder of the file name: ``collector-NN/HOST/messages-...``."""
    return F.get(F.split(file_name, "/"), 1)


def file_day(file_name: Column) -> Column:
    """The ``YYYYMMDD`` date after ``messages-`` in the file name."""
    return F.try_to_date(F.regexp_extract(file_name, r"messages-([0-9]{8})", 1), "yyyyMMdd")


def _log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_file_lines")


def log_lines_with_severity(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, host, line, severity`` (line without one trailing CR)."""
    line = strip_one_cr(F.col("value"))
    return lines.select("file_name", "line_no", file_host(F.col("file_name")).alias("host"),
                        line.alias("line"), alert_severity(line).alias("severity"))


def log_file_alerts_per_host_day(spark: SparkSession, data_dir: str,
                                 threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``host, day, severity, alerts`` from the rotated files."""
    rows = log_lines_with_severity(_log_lines(spark, data_dir)).where(F.col("severity") <= threshold)
    kept = distinct_lines(rows.select("file_name", "line_no", "host", "severity"))
    return kept.groupBy("host", file_day(F.col("file_name")).alias("day"), "severity") \
        .agg(F.count(F.lit(1)).alias("alerts"))


def log_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file profile: lines, CR endings, blanks, raw ``<PRI>`` lines, lines
    repeating the previous one, and non-blank lines without a severity.

    The previous-line comparison needs each line next to its predecessor.
    Every line is emitted twice, once at its own position and once at the
    next position marked as "previous", and grouped by
    ``(file_name, position, line)``: a line equal to its predecessor lands in
    the same group as it. The grouping also collapses copies of files shipped
    twice, and its aggregates are integer flags, so it runs as a hash
    aggregate with map-side combining. A window over whole files would
    instead put a hot file into one task.
    """
    src = _log_lines(spark, data_dir)
    line = strip_one_cr(F.col("value"))
    own = src.select("file_name", F.col("line_no").alias("pos"), line.alias("line"),
                     F.col("value").endswith("\r").cast("int").alias("cr"),
                     F.lit(1).alias("is_self"), F.lit(0).alias("is_prev"))
    nxt = src.select("file_name", (F.col("line_no") + 1).alias("pos"), line.alias("line"),
                     F.lit(0).alias("cr"), F.lit(0).alias("is_self"), F.lit(1).alias("is_prev"))
    grouped = own.unionByName(nxt).groupBy("file_name", "pos", "line").agg(
        F.max("is_self").alias("is_self"), F.max("is_prev").alias("repeated"), F.max("cr").alias("cr"))
    lines = grouped.where(F.col("is_self") == 1)
    blank = F.col("line") == ""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("cr").cast("bigint").alias("cr_lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(F.col("line").startswith("<")).alias("pri_lines"),
        F.sum("repeated").cast("bigint").alias("repeated_lines"),
        F.count_if(~blank & alert_severity(F.col("line")).isNull()).alias("no_severity_lines"),
    )
