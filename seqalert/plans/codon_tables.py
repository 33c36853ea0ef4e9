"""Codon table jobs over ``codon_table_rows``: load, validate, compare, cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqalert.operators import codon_table as ct
from seqalert.runtime import append_new_rows, new_work_dir
from seqalert.sources.tables import read_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "codon_table_rows")


def invalid_codon_tables(spark: SparkSession, data_dir: str, layout: str = "tolerant") -> DataFrame:
    """``table_name, line_no, value`` of the rows that make a table invalid."""
    return ct.malformed_rows(_rows(spark, data_dir), layout)


def codon_table_load(spark: SparkSession, data_dir: str, layout: str = "tolerant",
                     report_dir: str | None = None) -> DataFrame:
    """``table_name, codon, amino_acid`` for every valid table, the last listing
    of a codon winning.

    Invalid tables yield no rows; every row that makes a table invalid is
    reported by ``table_name`` and ``line_no`` in the table written to
    ``report_dir`` (a fresh work folder by default).
    """
    rows = _rows(spark, data_dir)
    target = report_dir or new_work_dir(spark, "invalid_codon_tables")
    ct.malformed_rows(rows, layout).write.mode("overwrite").parquet(target)
    return ct.load_codon_tables(rows, layout)


def codon_table_load_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookups as the original program read them: third single-tab field."""
    return ct.load_codon_tables(_rows(spark, data_dir), "positional")


def codon_table_validation(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Rows that cannot be read, written unchanged to a quarantine table."""
    bad = ct.bad_codon_rows(_rows(spark, data_dir))
    target = quarantine or new_work_dir(spark, "codon_table_quarantine")
    append_new_rows(bad, target, ["table_name", "line_no"])
    return spark.read.parquet(target).select("table_name", "line_no", "value")


def codon_table_compare(spark: SparkSession, data_dir: str, table_a: str = "standard",
                        table_b: str = "vert_mito") -> DataFrame:
    """Codons whose amino acid differs between two tables (null where missing)."""
    return ct.compare_codon_tables(_rows(spark, data_dir), table_a, table_b)


def codon_table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """``table_name, codon`` of the 64 DNA codons a valid table does not translate."""
    return ct.codon_table_coverage(_rows(spark, data_dir))
