"""Sequence jobs over the landed tables ``seq_lines``, ``seq_files`` and
``codon_table_rows``.

Every function takes ``(spark, data_dir, ...)`` where ``data_dir`` holds the
tables as ``<name>.parquet``, and returns a DataFrame. Jobs whose output is
also a file write it below the session's shared work folder unless an output
path is given.

The counting plans all follow one shape: scan only the needed columns, cut
tokens with a generator, pre-aggregate per distinct token inside each task,
shuffle that small partial result, join it to the broadcast codon lookup and
roll it up. Nothing per line or per token crosses a shuffle, except where a
job must count each ``(file_name, line_no)`` once; that dedupe is keyed on
both columns so a hot file does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seqalert.functions.codons import frame_tokens, is_dna_codon
from seqalert.operators.codon_table import codon_lookup
from seqalert.operators.counts import (amino_acid_counts, count_by_amino_acid as _count_by_name,
                                       count_codons, count_frames_wide, drop_zero_counts,
                                       unpivot_frames)
from seqalert.operators.tokens import (flag_codons as _flag, split_all_frames as _split_all,
                                       split_codons as _split_one, translate_codons as _translate)
from seqalert.plans.lines import LINE_KEY, LOWER_ASCII, clean_sequence, distinct_lines, strip_one_cr
from seqalert.runtime import INPUT_PARTITIONS, append_new_rows, broadcast_if_small, new_work_dir, spread_input, work_root
from seqalert.sources import files
from seqalert.sources.tables import read_table

STANDARD = "standard"


def _lines(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """The needed columns of ``seq_lines``, dealt out anew if the session asks
    for it (see :func:`spread_input`)."""
    return spread_input(read_table(spark, data_dir, "seq_lines").select(*cols))


def _dealt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq_lines`` dealt out evenly by line, for jobs that return every token.

    Each character becomes about one row, so the work of a task follows the
    length of its text, which the sizes of compressed files don't show. The
    shuffle of the lines is small beside it.
    """
    conf = spark.conf
    partitions = conf.get(INPUT_PARTITIONS, None) or conf.get("spark.sql.shuffle.partitions")
    return _raw_lines(spark, data_dir, "file_name", "line_no", "line").repartition(int(partitions), "file_name", "line_no")


def _raw_lines(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """The needed columns of ``seq_lines``, for jobs whose first step is a
    shuffle (the dedup of file lines) that spreads the rows anyway."""
    return read_table(spark, data_dir, "seq_lines").select(*cols)


def _lookup(spark: SparkSession, data_dir: str, table_name: str, layout: str = "tolerant") -> DataFrame:
    return codon_lookup(read_table(spark, data_dir, "codon_table_rows"), table_name, layout)


def frame_counts(lines: DataFrame, lookup: DataFrame, keys: tuple[str, ...] = (),
                  keep_leading: bool = False) -> DataFrame:
    """``*keys, frame, amino_acid, n`` of matching tokens over frames 1-3."""
    tokens = _split_all(lines.select(*keys, "line"), keep_leading, with_pos=False)
    return amino_acid_counts(count_codons(tokens, (*keys, "frame")), lookup, (*keys, "frame"))


def wide_report(lines: DataFrame, lookup: DataFrame, keys: tuple[str, ...] = (),
                keep_leading: bool = False) -> DataFrame:
    """``*keys, amino_acid, frame1, frame2, frame3`` from raw lines and a lookup.

    Per-codon counts are joined to the lookup and pivoted straight into the
    three frame columns: two small shuffles after the token stage.
    """
    tokens = _split_all(lines.select(*keys, "line"), keep_leading, with_pos=False)
    matched = count_codons(tokens, (*keys, "frame")).join(broadcast_if_small(lookup), "codon", "inner")
    return count_frames_wide(matched, keys)


# --- tokens -------------------------------------------------------------------


def split_codons(spark: SparkSession, data_dir: str, frame: int = 2) -> DataFrame:
    """Every line cut into tokens of one reading frame: ``file_name, line_no, pos, codon``."""
    return _split_one(_dealt_lines(spark, data_dir), frame)


def split_all_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line cut into tokens of frames 1-3 in one pass."""
    return _split_all(_dealt_lines(spark, data_dir))


def split_all_frames_with_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of frames 1-3 plus the skipped prefix of frames 2 and 3 at ``pos`` 0."""
    return _split_all(_dealt_lines(spark, data_dir), keep_leading=True)


def translate_codons(spark: SparkSession, data_dir: str, table_name: str = STANDARD) -> DataFrame:
    """Tokens of frames 1-3 that match the codon table, with their amino acid."""
    tokens = _split_all(_dealt_lines(spark, data_dir))
    out = _translate(tokens, _lookup(spark, data_dir, table_name))
    return out.select("file_name", "line_no", "frame", "pos", "codon", "amino_acid")


def flag_codons(spark: SparkSession, data_dir: str, table_name: str = STANDARD) -> DataFrame:
    """Every token of frames 1-3 flagged ``hit`` 1 (with its name) or 0 (null name)."""
    tokens = _split_all(_dealt_lines(spark, data_dir))
    out = _flag(tokens, _lookup(spark, data_dir, table_name))
    return out.select("file_name", "line_no", "frame", "pos", "codon", "amino_acid", "hit")


def count_by_amino_acid(spark: SparkSession, data_dir: str, table_name: str = STANDARD) -> DataFrame:
    """``frame, amino_acid, tokens, n`` with unmatched tokens as a null name."""
    tokens = _split_all(_lines(spark, data_dir, "line"), with_pos=False)
    counts = _count_by_name(count_codons(tokens, ("frame",)), _lookup(spark, data_dir, table_name))
    return counts.select("frame", "amino_acid", "tokens", "n")


# --- wide reports ---------------------------------------------------------------


def amino_acid_report_frame(spark: SparkSession, data_dir: str, table_name: str = STANDARD,
                            layout: str = "tolerant", keep_leading: bool = False) -> DataFrame:
    """The wide three-frame report of all lines, every stored row counted."""
    return wide_report(_lines(spark, data_dir, "line"), _lookup(spark, data_dir, table_name, layout),
                       keep_leading=keep_leading)


def written_report(report: DataFrame, out: str) -> DataFrame:
    """Write a wide report as ``<out>/table`` and, as text, ``<out>/report``."""
    # The small result is written once as a table; the text report is made
    # from it, so the sequence input is scanned once for both.
    report.write.mode("errorifexists").parquet(f"{out}/table")
    table = report.sparkSession.read.parquet(f"{out}/table")
    files.write_frame_report(table, f"{out}/report")
    return table


def amino_acid_report(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      table_name: str = STANDARD) -> DataFrame:
    """The flagship job: counts per amino acid in frames 1-3, written as a sorted,
    tab-separated text file at ``<output_dir>/report`` (refusing to overwrite).

    A malformed codon table row fails the job.
    """
    report = amino_acid_report_frame(spark, data_dir, table_name)
    return written_report(report, output_dir or new_work_dir(spark, "amino_acid_report"))


def amino_acid_report_positional(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                 table_name: str = "standard_legacy") -> DataFrame:
    """The report as the original program computed it: positional codon-table
    fields and the skipped frame prefixes looked up as tokens."""
    report = amino_acid_report_frame(spark, data_dir, table_name, layout="positional",
                                     keep_leading=True)
    return written_report(report, output_dir or new_work_dir(spark, "amino_acid_report_positional"))


def amino_acid_report_mito(spark: SparkSession, data_dir: str, table_name: str = "vert_mito") -> DataFrame:
    """The wide report under the vertebrate mitochondrial code."""
    return amino_acid_report_frame(spark, data_dir, table_name)


def amino_acid_report_per_file(spark: SparkSession, data_dir: str, table_name: str = STANDARD) -> DataFrame:
    """The wide report per FASTA file; each ``(file_name, line_no)`` counts once."""
    lines = distinct_lines(_raw_lines(spark, data_dir, "file_name", "line_no", "line"))
    return wide_report(lines, _lookup(spark, data_dir, table_name), keys=("file_name",))


def amino_acid_report_per_kind(spark: SparkSession, data_dir: str, table_name: str = STANDARD) -> DataFrame:
    """The wide report per file kind; lines of unlisted files form a null kind.

    Counts are first reduced per file and codon, so the join to the file
    catalogue is over a small aggregate, not over lines, and a hot file adds
    no skew to it.
    """
    lines = distinct_lines(_raw_lines(spark, data_dir, "file_name", "line_no", "line"))
    per_file = frame_counts(lines, _lookup(spark, data_dir, table_name), keys=("file_name",))
    kinds = broadcast_if_small(read_table(spark, data_dir, "seq_files").select("file_name", "kind"))
    per_kind = per_file.join(kinds, "file_name", "left").groupBy("kind", "frame", "amino_acid") \
        .agg(F.sum("n").alias("n"))
    return count_frames_wide(per_kind, ("kind",))


def amino_acid_report_per_assembly(spark: SparkSession, data_dir: str, table_name: str = STANDARD) -> DataFrame:
    """The wide report per genome assembly (``seq_files.assembly``), for
    comparing assemblies; reads, transcripts and unlisted files have a null
    assembly. Each ``(file_name, line_no)`` counts once, and counts are reduced
    per file before the small join to the file catalogue."""
    lines = distinct_lines(_raw_lines(spark, data_dir, "file_name", "line_no", "line"))
    per_file = frame_counts(lines, _lookup(spark, data_dir, table_name), keys=("file_name",))
    assemblies = broadcast_if_small(read_table(spark, data_dir, "seq_files").select("file_name", "assembly"))
    per_asm = per_file.join(assemblies, "file_name", "left").groupBy("assembly", "frame", "amino_acid") \
        .agg(F.sum("n").alias("n"))
    return count_frames_wide(per_asm, ("assembly",))


def amino_acid_report_clean(spark: SparkSession, data_dir: str, table_name: str = STANDARD) -> DataFrame:
    """The wide report on cleaned sequence: one copy of each file line, headers
    skipped, trailing CR/space/tab removed, ASCII letters upper-cased."""
    raw = _raw_lines(spark, data_dir, "file_name", "line_no", "line")
    lines = distinct_lines(raw.where(~F.col("line").startswith(">")))
    cleaned = lines.select(clean_sequence(F.col("line")).alias("line"))
    return wide_report(cleaned, _lookup(spark, data_dir, table_name))


def amino_acid_composition(spark: SparkSession, data_dir: str, table_name: str = STANDARD) -> DataFrame:
    """``frame, amino_acid, n, share``: each name's share of a frame's matches."""
    counts = frame_counts(_lines(spark, data_dir, "line"), _lookup(spark, data_dir, table_name))
    # At most one row per frame and name here, so the frame window is tiny.
    total = F.sum("n").over(Window.partitionBy("frame"))
    return counts.select("frame", "amino_acid", "n", (F.col("n") / total).alias("share"))


# --- per-frame counts --------------------------------------------------------------


def counts_per_frame_frame(spark: SparkSession, data_dir: str, table_name: str = STANDARD) -> DataFrame:
    """``frame, amino_acid, n``: non-zero counts per frame, from one scan of the
    lines for all three frames (flag, count per name, drop zeros)."""
    tokens = _split_all(_lines(spark, data_dir, "line"), with_pos=False)
    named = _count_by_name(count_codons(tokens, ("frame",)), _lookup(spark, data_dir, table_name))
    return drop_zero_counts(named.where(F.col("amino_acid").isNotNull())).select("frame", "amino_acid", "n")


def amino_acid_counts_per_frame(spark: SparkSession, data_dir: str, prefix: str | None = None,
                                table_name: str = STANDARD) -> DataFrame:
    """The second job: non-zero counts for each frame, written as
    ``<prefix>_RF1``, ``_RF2`` and ``_RF3`` with one ``(name,n)`` line each."""
    out = prefix or f"{new_work_dir(spark, 'amino_acid_counts_per_frame')}/counts"
    counts = counts_per_frame_frame(spark, data_dir, table_name)
    counts.write.mode("errorifexists").parquet(f"{out}__table")
    table = spark.read.parquet(f"{out}__table")
    files.write_counts_per_frame(table, out)
    return table


def frame_report_lines(spark: SparkSession, data_dir: str, table_name: str = STANDARD) -> DataFrame:
    """``line_no, text``: the exact lines of the wide report file."""
    return files.frame_report_lines(amino_acid_report_frame(spark, data_dir, table_name))


def frame_tuple_lines(spark: SparkSession, data_dir: str, table_name: str = STANDARD) -> DataFrame:
    """``frame, text``: the lines of the three per-frame files."""
    return files.frame_tuple_lines(counts_per_frame_frame(spark, data_dir, table_name))


class ReportMismatch(AssertionError):
    """The wide report and the per-frame counts disagree."""


def report_consistency_check(spark: SparkSession, data_dir: str, table_name: str = STANDARD,
                             fail: bool = True) -> DataFrame:
    """Rows ``frame, amino_acid, wide_n, per_frame_n`` where the unpivoted wide
    report (zeros dropped) and the per-frame counts differ; raises
    :class:`ReportMismatch` when there is any, unless ``fail`` is off."""
    wide = drop_zero_counts(unpivot_frames(amino_acid_report_frame(spark, data_dir, table_name)))
    per_frame = counts_per_frame_frame(spark, data_dir, table_name)
    diff = (wide.withColumnRenamed("n", "wide_n")
            .join(per_frame.withColumnRenamed("n", "per_frame_n"), ["frame", "amino_acid"], "full_outer")
            .where(~F.col("wide_n").eqNullSafe(F.col("per_frame_n")))
            .select("frame", "amino_acid", "wide_n", "per_frame_n"))
    # A reliable checkpoint in the shared work folder: the check and the
    # returned rows come from one computation of both reports.
    work_root(spark)
    diff = diff.checkpoint()
    if fail and not diff.isEmpty():
        raise ReportMismatch(f"wide report and per-frame counts disagree on {diff.count()} rows")
    return diff


# --- codon usage and line profiles ---------------------------------------------------


def codon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """``frame, codon, n`` for tokens that are three upper-case DNA bases."""
    tokens = _split_all(_lines(spark, data_dir, "line"), with_pos=False)
    return count_codons(tokens.where(is_dna_codon(F.col("codon"))), ("frame",))


def codon_usage_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, codon, n, share`` of frame-1 DNA codons per file, each file
    line counted once."""
    lines = distinct_lines(_raw_lines(spark, data_dir, "file_name", "line_no", "line"))
    tokens = lines.select("file_name", F.explode(frame_tokens(F.col("line"), 1)).alias("codon"))
    counts = count_codons(tokens.where(is_dna_codon(F.col("codon"))), ("file_name",))
    # At most 64 rows per file after the aggregate.
    total = F.sum("n").over(Window.partitionBy("file_name"))
    return counts.select("file_name", "codon", "n", (F.col("n") / total).alias("share"))


def codon_usage_per_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """``kind, codon, n, share`` of frame-1 DNA codons per file kind (null for
    unlisted files), each file line counted once.

    Codons are counted per file inside each task first; only that small
    aggregate is joined to the file catalogue.
    """
    lines = distinct_lines(_raw_lines(spark, data_dir, "file_name", "line_no", "line"))
    tokens = lines.select("file_name", F.explode(frame_tokens(F.col("line"), 1)).alias("codon"))
    per_file = count_codons(tokens.where(is_dna_codon(F.col("codon"))), ("file_name",))
    kinds = broadcast_if_small(read_table(spark, data_dir, "seq_files").select("file_name", "kind"))
    counts = per_file.join(kinds, "file_name", "left").groupBy("kind", "codon").agg(F.sum("n").alias("n"))
    # At most 64 rows per kind after the aggregate.
    total = F.sum("n").over(Window.partitionBy("kind"))
    return counts.select("kind", "codon", "n", (F.col("n") / total).alias("share"))


def untranslated_tokens_per_file(spark: SparkSession, data_dir: str, table_name: str = STANDARD) -> DataFrame:
    """``file_name, frame, tokens, matched, short, unmatched`` per file and frame."""
    lines = distinct_lines(_raw_lines(spark, data_dir, "file_name", "line_no", "line"))
    tokens = _split_all(lines.select("file_name", "line"), with_pos=False)
    counts = count_codons(tokens, ("file_name", "frame"))
    flagged = counts.join(broadcast_if_small(_lookup(spark, data_dir, table_name)), "codon", "left")
    agg = flagged.groupBy("file_name", "frame").agg(
        F.sum("n").alias("tokens"),
        F.sum(F.when(F.col("amino_acid").isNotNull(), F.col("n")).otherwise(0)).alias("matched"),
        F.sum(F.when(F.length("codon") < 3, F.col("n")).otherwise(0)).alias("short"),
    )
    return agg.select("file_name", "frame", "tokens", "matched", "short",
                      (F.col("tokens") - F.col("matched")).alias("unmatched"))


def _count_chars(col: F.Column, chars: str) -> F.Column:
    """Number of characters of ``col`` that are among ``chars``."""
    return F.length(col) - F.length(F.translate(col, chars, ""))


def sequence_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file defect profile: headers, blanks, CR endings, soft-masking, gaps
    and unexpected characters.

    Each line is reduced to a few integers before the dedupe shuffle, so the
    line text itself never leaves its task.
    """
    raw = _lines(spark, data_dir, "file_name", "line_no", "line")
    line = F.col("line")
    body = strip_one_cr(line)
    header = line.startswith(">")
    seq = F.when(~header, body)
    per_line = raw.select(
        "file_name", "line_no",
        header.cast("int").alias("is_header"),
        line.endswith("\r").cast("int").alias("is_cr"),
        (F.length(body) == 0).cast("int").alias("is_blank"),
        F.length(line).alias("length"),
        F.coalesce(F.length(seq), F.lit(0)).alias("seq_chars"),
        F.coalesce(_count_chars(seq, LOWER_ASCII), F.lit(0)).alias("lower_chars"),
        F.coalesce(_count_chars(seq, "Nn"), F.lit(0)).alias("n_chars"),
        F.coalesce(F.length(F.translate(seq, "ACGTUNacgtun", "")), F.lit(0)).alias("other_chars"),
    )
    return distinct_lines(per_line).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("is_header").cast("bigint").alias("header_lines"),
        F.sum("is_cr").cast("bigint").alias("cr_lines"),
        F.sum("is_blank").cast("bigint").alias("blank_lines"),
        F.max("length").cast("int").alias("max_length"),
        F.sum("seq_chars").cast("bigint").alias("seq_chars"),
        F.sum("lower_chars").cast("bigint").alias("lower_chars"),
        F.sum("n_chars").cast("bigint").alias("n_chars"),
        F.sum("other_chars").cast("bigint").alias("other_chars"),
    )


QUANTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``kind, lines, p50, p90, p99`` of sequence line lengths per file kind.

    The quantiles are exact nearest-rank values (the smallest length whose
    cumulative count reaches ``ceil(q * lines)``), computed from a length
    histogram: lines are reduced to ``(file_name, length) -> count`` inside
    each task, joined to the small file catalogue, and the cumulative window
    runs over distinct lengths per kind, which is bounded by the longest line
    and not by the number of lines.
    """
    raw = _lines(spark, data_dir, "file_name", "line_no", "line")
    lengths = raw.where(~F.col("line").startswith(">") & (F.length("line") > 0)) \
        .select("file_name", "line_no", F.length("line").alias("length"))
    hist = distinct_lines(lengths).groupBy("file_name", "length").agg(F.count(F.lit(1)).alias("c"))
    kinds = broadcast_if_small(read_table(spark, data_dir, "seq_files").select("file_name", "kind"))
    by_kind = hist.join(kinds, "file_name", "left").groupBy("kind", "length").agg(F.sum("c").alias("c"))
    w = Window.partitionBy("kind")
    cum = by_kind.select("kind", "length", "c",
                         F.sum("c").over(w.orderBy("length").rowsBetween(Window.unboundedPreceding, 0))
                         .alias("cum"),
                         F.sum("c").over(w).alias("lines"))
    # Decimal, not double, so that e.g. 0.9 * 10 is exactly 9.
    picks = [F.min(F.when(F.col("cum") >= F.ceil(F.col("lines") * F.lit(q).cast("decimal(6,4)")),
                          F.col("length"))).cast("int").alias(name)
             for name, q in QUANTILES]
    return cum.groupBy("kind").agg(F.first("lines").cast("bigint").alias("lines"), *picks)


# --- landing ----------------------------------------------------------------------


def sequence_lines_ingest(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Land FASTA lines into a table, once per ``(file_name, line_no)``, tagged
    with the file kind and a header flag.

    Lines already in the table are skipped by that key, so later lines of a known
    file still land, and running it again over the same files adds no rows.
    """
    target = table_path or new_work_dir(spark, "sequence_lines")
    incoming = read_table(spark, data_dir, "seq_lines")
    kinds = broadcast_if_small(read_table(spark, data_dir, "seq_files").select("file_name", "kind"))
    rows = distinct_lines(incoming).join(kinds, "file_name", "left").select(
        "file_name", "line_no", "line", "kind", F.col("line").startswith(">").alias("is_header"))
    append_new_rows(rows, target, LINE_KEY)
    return spark.read.parquet(target)
