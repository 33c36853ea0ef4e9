"""Shared preparation of sequence lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_KEY = ["file_name", "line_no"]

LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"
UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: a file loaded twice counts once.

    Rows sharing a key are identical copies, and every other column is
    derived from the row, so a plain ``distinct`` over the projected columns
    drops exactly the copies. It plans as a hash aggregate with a map-side
    pre-aggregation, where ``dropDuplicates`` on the key alone would sort both
    sides of the shuffle to pick a "first" line. The shuffle hashes the line
    number too, so even a file holding a third of all lines spreads over
    every task. Project to the columns still needed before calling it.
    """
    return lines.distinct()


def clean_sequence(line: F.Column) -> F.Column:
    """Drop trailing carriage returns, spaces and tabs; upper-case ASCII letters."""
    return F.translate(F.regexp_replace(line, r"[\r \t]+\z", ""), LOWER_ASCII, UPPER_ASCII)


def strip_one_cr(col: F.Column) -> F.Column:
    """The value without one trailing carriage return."""
    return F.regexp_replace(col, r"\r\z", "")
