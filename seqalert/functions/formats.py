"""Text renderings of the count reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_NAME_WIDTH = 8


def format_report_line(name: Column, f1: Column, f2: Column, f3: Column) -> Column:
    """``name`` padded with spaces to at least 8 bytes (never cut), then the three
    frame counts, all joined by single tabs."""
    pad = F.greatest(F.lit(0), F.lit(REPORT_NAME_WIDTH) - F.octet_length(name))
    padded = F.concat(name, F.repeat(F.lit(" "), pad))
    return F.concat_ws("\t", padded, f1.cast("string"), f2.cast("string"), f3.cast("string"))


def format_tuple_line(name: Column, n: Column) -> Column:
    """``(name,n)`` with no spaces or quotes added."""
    return F.concat(F.lit("("), name, F.lit(","), n.cast("string"), F.lit(")"))
