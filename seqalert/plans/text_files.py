"""Jobs that read text files by path and write their reports as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqalert.functions.syslog import alert_json, alert_severity, severity_label
from seqalert.operators.codon_table import codon_lookup
from seqalert.operators.records import DEFAULT_THRESHOLD
from seqalert.plans.lines import strip_one_cr
from seqalert.plans.sequences import frame_counts, wide_report, written_report
from seqalert.sources import files
from seqalert.streaming.runner import run_until_caught_up, start_stream


def _lookup(spark: SparkSession, codon_table: str, layout: str) -> DataFrame:
    return codon_lookup(files.read_codon_table_file(spark, codon_table, "file"), "file", layout)


def amino_acid_report_of_files(spark: SparkSession, sequences: str, output_dir: str, codon_table: str,
                               layout: str = "tolerant") -> DataFrame:
    """The wide three-frame report of FASTA files (a file, folder or glob),
    written to ``<output_dir>/report``."""
    report = wide_report(files.scan_sequence_lines(spark, sequences), _lookup(spark, codon_table, layout))
    return written_report(report, output_dir)


def amino_acid_counts_of_files(spark: SparkSession, sequences: str, prefix: str, codon_table: str,
                               layout: str = "tolerant") -> DataFrame:
    """Non-zero counts of FASTA files per reading frame, written to
    ``<prefix>_RF1``, ``_RF2`` and ``_RF3``."""
    counts = frame_counts(files.scan_sequence_lines(spark, sequences), _lookup(spark, codon_table, layout))
    counts.write.mode("errorifexists").parquet(f"{prefix}__table")
    table = spark.read.parquet(f"{prefix}__table")
    files.write_counts_per_frame(table, prefix)
    return table


def amino_acid_reports_of_files(spark: SparkSession, sequences: str, output_dir: str, codon_table: str,
                                layout: str = "tolerant") -> DataFrame:
    """Both reports of FASTA files: the wide one in ``<output_dir>/report`` and
    the counts per frame in ``<output_dir>/counts_RF1`` to ``_RF3``. Returns the
    wide one. Existing outputs are never overwritten."""
    report = amino_acid_report_of_files(spark, sequences, output_dir, codon_table, layout)
    amino_acid_counts_of_files(spark, sequences, f"{output_dir}/counts", codon_table, layout)
    return report


def syslog_alerts_of_folder(spark: SparkSession, log_dir: str, output_dir: str, threshold: int = DEFAULT_THRESHOLD,
                            continuous: bool = False, max_files: int | None = None) -> DataFrame | StreamingQuery:
    """Alerts from the log files that land in a folder or its subfolders, written
    with their ``file_name`` as JSON lines to ``<output_dir>/alerts``; a later
    run goes on with the files that are new."""
    line = strip_one_cr(F.col("value"))
    severity = alert_severity(line)
    alerts = (files.ingest_log_files(spark, log_dir, max_files).where(severity <= threshold)
              .select("file_name", alert_json(severity_label(severity), line).alias("value")))
    query = start_stream(alerts, f"{output_dir}/checkpoint", fmt="json", path=f"{output_dir}/alerts",
                         available_now=not continuous)
    if continuous:
        return query
    run_until_caught_up(query)
    return spark.read.schema("file_name string, value string").json(f"{output_dir}/alerts")
