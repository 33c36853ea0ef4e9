"""Streaming sequence jobs: a running wide report and per-file counts kept
up to date as FASTA files land.

Files are picked up by the file stream source in arrival order; the
checkpoint records which files were processed, so a stopped job resumes
without counting a file twice or skipping one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqalert.functions.codons import FRAMES
from seqalert.operators.codon_table import codon_lookup
from seqalert.operators.tokens import split_all_frames, translate_codons
from seqalert.plans.lines import LINE_KEY
from seqalert.plans.sequences import wide_report
from seqalert.runtime import new_work_dir
from seqalert.sources.tables import read_table, stream_table
from seqalert.streaming.runner import read_upserted, run_until_caught_up, start_stream, upsert_writer


def amino_acid_report_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             table_name: str = "standard", max_files_per_trigger: int | None = None,
                             continuous: bool = False):
    """The wide three-frame report, kept current as sequence files land.

    Tokens are joined to the broadcast lookup inside each micro-batch and
    folded into a running aggregate with one state row per amino acid. After
    every batch the whole updated report is merged into ``<work_dir>/report``,
    which after all input equals the batch report over the same rows.
    """
    work = work_dir or new_work_dir(spark, "amino_acid_report_stream")
    lookup = codon_lookup(read_table(spark, data_dir, "codon_table_rows"), table_name)
    lines = stream_table(spark, data_dir, "seq_lines", max_files_per_trigger).select("line")
    named = translate_codons(split_all_frames(lines, with_pos=False), lookup)
    report = named.groupBy("amino_acid").agg(
        *[F.count_if(F.col("frame") == f).alias(f"frame{f}") for f in FRAMES])
    query = start_stream(report, f"{work}/checkpoint", output_mode="complete",
                         foreach_batch=upsert_writer(f"{work}/report", ["amino_acid"]),
                         available_now=not continuous)
    if continuous:
        return query
    run_until_caught_up(query)
    return read_upserted(spark, f"{work}/report", "amino_acid string, frame1 bigint, frame2 bigint, frame3 bigint")


def per_file_counts_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           table_name: str = "standard", max_files_per_trigger: int | None = None,
                           continuous: bool = False):
    """Maintain a table of per-file three-frame counts, where a file landing
    again replaces its rows.

    Each micro-batch adds its lines to ``<work_dir>/lines`` and counts the files
    it carries anew from all their lines, so a file may arrive in parts. Of a
    line that landed twice the newer one counts. The counts are merged into
    ``<work_dir>/table`` keyed by ``file_name`` (see :func:`upsert_by_key`); a
    row without an amino acid marks a file in which nothing translates.
    """
    work = work_dir or new_work_dir(spark, "per_file_counts")
    lookup = codon_lookup(read_table(spark, data_dir, "codon_table_rows"), table_name)
    lines = stream_table(spark, data_dir, "seq_lines", max_files_per_trigger)

    def counts_of_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        batch.select(*LINE_KEY, "line").write.mode("overwrite").parquet(f"{work}/lines/batch_id={batch_id}")
        files = batch.select("file_name").distinct()
        landed = spark.read.parquet(f"{work}/lines").where(F.col("batch_id") <= batch_id)
        lines = landed.join(files, "file_name", "left_semi").groupBy(*LINE_KEY).agg(
            F.max_by("line", F.struct("batch_id", "line")).alias("line"))
        counts = wide_report(lines, lookup, keys=("file_name",))
        return counts.unionByName(files, allowMissingColumns=True)

    query = start_stream(lines, f"{work}/checkpoint", available_now=not continuous,
                         foreach_batch=upsert_writer(f"{work}/table", ["file_name"], counts_of_batch))
    if continuous:
        return query
    run_until_caught_up(query)
    return read_per_file_counts(spark, f"{work}/table")


def read_per_file_counts(spark: SparkSession, table: str) -> DataFrame:
    """The merged per-file table ``file_name, amino_acid, frame1, frame2, frame3``."""
    counts = read_upserted(spark, table, "file_name string, amino_acid string, frame1 bigint, frame2 bigint, frame3 bigint")
    return counts.where(F.col("amino_acid").isNotNull())
