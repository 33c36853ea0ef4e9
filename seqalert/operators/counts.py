"""Aggregations over codon tokens.

Counting goes token -> (keys, frame, codon) first. That aggregate is partial
per task (map-side combine), so a line's tens of thousands of tokens, or a
file holding a third of all lines, shrink to at most one row per distinct
token per task before any shuffle. Only then is the small result joined to
the codon lookup and rolled up to amino acids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqalert.functions.codons import FRAMES
from seqalert.runtime import broadcast_if_small


def count_codons(tokens: DataFrame, keys: Sequence[str] = ("frame",)) -> DataFrame:
    """``*keys, codon, n``: occurrences of every distinct token."""
    return tokens.groupBy(*keys, "codon").agg(F.count(F.lit(1)).alias("n"))


def count_by_amino_acid(codon_counts: DataFrame, lookup: DataFrame,
                        keys: Sequence[str] = ("frame",)) -> DataFrame:
    """``*keys, amino_acid, tokens, n`` from per-codon counts.

    Unmatched tokens form one null ``amino_acid`` group per key, whose ``n``
    (matching tokens) is 0; for named groups ``n`` equals ``tokens``.
    """
    flagged = codon_counts.join(broadcast_if_small(lookup), "codon", "left")
    return flagged.groupBy(*keys, "amino_acid").agg(
        F.sum("n").alias("tokens"),
        F.sum(F.when(F.col("amino_acid").isNotNull(), F.col("n")).otherwise(0)).alias("n"),
    )


def amino_acid_counts(codon_counts: DataFrame, lookup: DataFrame,
                      keys: Sequence[str] = ("frame",)) -> DataFrame:
    """``*keys, amino_acid, n``: matching tokens per name; misses are dropped."""
    matched = codon_counts.join(broadcast_if_small(lookup), "codon", "inner")
    return matched.groupBy(*keys, "amino_acid").agg(F.sum("n").alias("n"))


def count_frames_wide(frame_counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pivot ``*keys, frame, amino_acid, n`` to ``*keys, amino_acid, frame1..3``.

    A name seen in any frame gets 0, not null, in the frames it is absent from;
    a name never seen has no row.
    """
    sums = [F.sum(F.when(F.col("frame") == f, F.col("n")).otherwise(F.lit(0))).cast("bigint")
            .alias(f"frame{f}") for f in FRAMES]
    return frame_counts.groupBy(*keys, "amino_acid").agg(*sums)


def drop_zero_counts(df: DataFrame, count_col: str = "n") -> DataFrame:
    """Keep rows whose count is not zero (a filter after aggregation)."""
    return df.where(F.col(count_col) != 0)


def unpivot_frames(wide: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``*keys, amino_acid, frame1..3`` back to ``*keys, frame, amino_acid, n``."""
    return wide.unpivot([*keys, "amino_acid"], [f"frame{f}" for f in FRAMES], "frame_col", "n") \
        .select(*keys, F.substring("frame_col", 6, 1).cast("int").alias("frame"), "amino_acid", "n")


def order_by_amino_acid(df: DataFrame) -> DataFrame:
    """Sort by name in byte order (Spark's default binary string collation)."""
    return df.orderBy("amino_acid")
