"""Codon tables: raw rows to codon -> amino-acid lookups.

A codon table row is ``name <tab> letter <tab> codon, codon, ...`` with stray
spaces. Two layouts are read:

* ``tolerant`` splits on runs of tabs, so a doubled tab does not shift fields.
* ``positional`` splits on every single tab and keeps empty fields, the way
  the original program did: a row ``Valine<tab><tab>V <tab>GTT, ...`` then
  lists the single codon ``V``.

Blank rows are skipped. Field 1 (trimmed) is the amino-acid name, field 3 the
comma-separated codon list, each entry trimmed. A non-blank row with fewer
than three fields makes its table malformed. When a codon is listed more than
once in a table, the row with the largest line number wins, so a lookup never
multiplies the rows it is joined to.

Input frames have the columns ``table_name, line_no, value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqalert.functions.codons import all_dna_codons

LAYOUTS = ("tolerant", "positional")

_WS_EDGES = r"\A\s+|\s+\z"


def strip_ws(col: Column) -> Column:
    """Trim white space (spaces, tabs, CR, LF, VT, FF) from both ends."""
    return F.regexp_replace(col, _WS_EDGES, "")


def _fields(value: Column, layout: str) -> Column:
    if layout == "tolerant":
        return F.split(value, r"\t+")
    if layout == "positional":
        return F.split(value, r"\t")
    raise ValueError(f"layout must be one of {LAYOUTS}, got {layout!r}")


def parse_codon_rows(rows: DataFrame, layout: str = "tolerant") -> DataFrame:
    """Add ``blank``, ``n_fields``, ``amino_acid`` and ``codons`` to codon table rows."""
    fields = _fields(F.col("value"), layout)
    return (
        rows.withColumn("blank", F.col("value").rlike(r"\A\s*\z"))
        .withColumn("_fields", fields)
        .withColumn("n_fields", F.size("_fields"))
        .withColumn("amino_acid", strip_ws(F.get(F.col("_fields"), 0)))
        .withColumn("codons", F.transform(F.split(F.get(F.col("_fields"), 2), ","), strip_ws))
        .drop("_fields")
    )


def malformed_rows(rows: DataFrame, layout: str = "tolerant") -> DataFrame:
    """``table_name, line_no, value`` of non-blank rows with fewer than three fields."""
    parsed = parse_codon_rows(rows, layout)
    return (parsed.where(~F.col("blank") & (F.col("n_fields") < 3))
            .select("table_name", "line_no", "value"))


def _entries(parsed: DataFrame) -> DataFrame:
    return parsed.select("table_name", "line_no", "amino_acid",
                         F.explode("codons").alias("codon"))


def _last_listing_wins(entries: DataFrame, keys: list[str]) -> DataFrame:
    return entries.groupBy(*keys, "codon").agg(
        F.max_by("amino_acid", "line_no").alias("amino_acid"))


def codon_entries(rows: DataFrame, layout: str = "tolerant") -> DataFrame:
    """``table_name, line_no, codon, amino_acid``: one row per listed codon of the
    non-blank rows, before duplicates are resolved; a malformed row fails the job."""
    parsed = parse_codon_rows(rows, layout).where(~F.col("blank"))
    bad = F.concat(F.lit("malformed codon table row: table "), F.col("table_name"),
                   F.lit(" line "), F.col("line_no").cast("string"))
    checked = parsed.withColumn(
        "codons", F.when(~F.col("blank") & (F.col("n_fields") < 3), F.raise_error(bad))
        .otherwise(F.col("codons")))
    return _entries(checked).select("table_name", "line_no", "codon", "amino_acid")


def dedupe_codon_table(entries: DataFrame) -> DataFrame:
    """``codon, amino_acid`` where a codon listed twice maps to the row with the
    larger ``line_no``, so a lookup never multiplies the rows joined to it."""
    return _last_listing_wins(entries, []).select("codon", "amino_acid")


def codon_lookup(rows: DataFrame, table_name: str, layout: str = "tolerant") -> DataFrame:
    """``codon, amino_acid`` lookup of one table; a malformed row fails the job.

    The failure is raised inside the plan (``raise_error``), naming the table
    and line, when the lookup is evaluated.
    """
    parsed = parse_codon_rows(rows.where(F.col("table_name") == table_name), layout)
    bad = F.concat(F.lit("malformed codon table row: table "), F.col("table_name"),
                   F.lit(" line "), F.col("line_no").cast("string"),
                   F.lit(" has fewer than three tab-separated fields"))
    # The blank test is part of the error condition itself: Spark may
    # evaluate filter predicates in any order, so the blank-row filter alone
    # cannot shield blank rows from the check.
    checked = parsed.where(~F.col("blank")).withColumn(
        "codons", F.when(~F.col("blank") & (F.col("n_fields") < 3), F.raise_error(bad))
        .otherwise(F.col("codons")))
    return _last_listing_wins(_entries(checked), []).select("codon", "amino_acid")


def load_codon_tables(rows: DataFrame, layout: str = "tolerant") -> DataFrame:
    """``table_name, codon, amino_acid`` for every valid table.

    A table with any malformed row yields no rows; :func:`malformed_rows`
    reports which rows made it invalid.
    """
    return _last_listing_wins(_entries(_valid_rows(rows, layout)), ["table_name"]).select(
        "table_name", "codon", "amino_acid")


def _valid_rows(rows: DataFrame, layout: str) -> DataFrame:
    """Parsed non-blank rows of the tables that have no malformed row."""
    parsed = parse_codon_rows(rows, layout).where(~F.col("blank"))
    invalid = parsed.where(F.col("n_fields") < 3).select("table_name").distinct()
    return parsed.join(invalid, "table_name", "left_anti")


def codon_letters(rows: DataFrame, table_name: str) -> dict[str, str]:
    """The one-letter code of each DNA codon in a table, at most 64 entries.

    The row that :func:`load_codon_tables` uses for a codon counts; an invalid
    table has none.
    """
    letter = strip_ws(F.get(_fields(F.col("value"), "tolerant"), 1))
    listed = (_valid_rows(rows.where(F.col("table_name") == table_name), "tolerant")
              .select("line_no", letter.alias("letter"), F.explode("codons").alias("codon"))
              .where(F.col("codon").isin(all_dna_codons())))
    return dict(listed.groupBy("codon").agg(F.max_by("letter", "line_no")).collect())


def bad_codon_rows(rows: DataFrame) -> DataFrame:
    """Rows that cannot be read: non-blank with fewer than three fields, or with a
    codon entry that is not exactly three of ``A C G T U``."""
    parsed = parse_codon_rows(rows, "tolerant")
    bad_entry = F.exists("codons", lambda c: ~c.rlike(r"\A[ACGTU]{3}\z"))
    return (parsed.where(~F.col("blank") & ((F.col("n_fields") < 3) | bad_entry))
            .select("table_name", "line_no", "value"))


def codon_table_coverage(rows: DataFrame) -> DataFrame:
    """``table_name, codon`` for each of the 64 DNA codons a valid table lacks."""
    valid = _valid_rows(rows, "tolerant")
    tables = rows.select("table_name").distinct().join(
        malformed_rows(rows, "tolerant").select("table_name"), "table_name", "left_anti")
    listed = _entries(valid).select("table_name", "codon")
    dna = F.array(*[F.lit(c) for c in all_dna_codons()])
    expected = tables.select("table_name", F.explode(dna).alias("codon"))
    return expected.join(listed, ["table_name", "codon"], "left_anti")


def compare_codon_tables(rows: DataFrame, table_a: str, table_b: str,
                         layout: str = "tolerant") -> DataFrame:
    """``codon, amino_acid_a, amino_acid_b`` where the two tables disagree.

    A codon missing from one side has a null name there. Both tables must be
    well formed; a malformed row fails the job.
    """
    a = codon_lookup(rows, table_a, layout).withColumnRenamed("amino_acid", "amino_acid_a")
    b = codon_lookup(rows, table_b, layout).withColumnRenamed("amino_acid", "amino_acid_b")
    both = a.join(b, "codon", "full_outer")
    return both.where(~F.col("amino_acid_a").eqNullSafe(F.col("amino_acid_b")))
