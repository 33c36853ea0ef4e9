"""Streaming jobs over rotated syslog files (``log_file_lines``).

New files are picked up once each. Files shipped twice carry the same name and
line numbers; the stream's state remembers the position of every line landed,
so copies are dropped and later lines of a known file still arrive.
Each batch writes its own folder in overwrite mode, so a batch replayed after
a restart replaces its own attempt: nothing is written twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqalert.functions.syslog import SEVERITY_LABELS, alert_json, severity_label
from seqalert.operators.records import DEFAULT_THRESHOLD
from seqalert.plans.lines import LINE_KEY
from seqalert.plans.log_files import log_lines_with_severity
from seqalert.runtime import new_work_dir
from seqalert.sources.tables import stream_table
from seqalert.streaming.runner import run_until_caught_up, start_stream


def _file_landing(spark: SparkSession, data_dir: str, work: str, write_batch,
                  max_files_per_trigger: int | None, continuous: bool):
    lines = stream_table(spark, data_dir, "log_file_lines", max_files_per_trigger).dropDuplicates(LINE_KEY)
    query = start_stream(lines, f"{work}/checkpoint", foreach_batch=write_batch, available_now=not continuous)
    if continuous:
        return query
    run_until_caught_up(query)
    return None


def log_file_lines_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None, continuous: bool = False):
    """Land rotated log files into a table ``file_name, line_no, host, line,
    severity``, once per file position."""
    work = work_dir or new_work_dir(spark, "log_file_lines")

    def write(fresh: DataFrame, batch_id: int) -> None:
        log_lines_with_severity(fresh).write.mode("overwrite").parquet(f"{work}/table/batch_id={batch_id}")

    query = _file_landing(spark, data_dir, work, write, max_files_per_trigger, continuous)
    if continuous:
        return query
    return spark.read.parquet(f"{work}/table").select("file_name", "line_no", "host", "line", "severity")


def syslog_alerts_from_log_files(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                 threshold: int = DEFAULT_THRESHOLD, max_files_per_trigger: int | None = None,
                                 continuous: bool = False):
    """Alerts from rotated log files read as a stream of new files, written as
    JSON lines (``file_name, line_no, value``) to ``<work_dir>/alerts``."""
    work = work_dir or new_work_dir(spark, "log_file_alerts")

    def write(fresh: DataFrame, batch_id: int) -> None:
        rows = log_lines_with_severity(fresh).where(F.col("severity") <= threshold)
        alerts = rows.select("file_name", "line_no",
                             alert_json(severity_label(F.col("severity"), SEVERITY_LABELS),
                                        F.col("line")).alias("value"))
        alerts.write.mode("overwrite").json(f"{work}/alerts/batch_id={batch_id}")

    query = _file_landing(spark, data_dir, work, write, max_files_per_trigger, continuous)
    if continuous:
        return query
    return spark.read.schema("file_name string, line_no bigint, value string").json(f"{work}/alerts") \
        .select("file_name", "line_no", "value")
