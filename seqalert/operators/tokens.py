"""Sequence lines to codon tokens, and tokens to amino acids.

Tokenising is a generator inside one stage: a line becomes its tokens without
any shuffle. Translating is an equi-join against the small codon lookup,
broadcast after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqalert.functions.codons import FRAMES, frame_prefix, frame_tokens
from seqalert.runtime import broadcast_if_small


def split_codons(lines: DataFrame, frame: int, line_col: str = "line") -> DataFrame:
    """One row per token of ``line_col`` in reading frame ``frame`` (1, 2 or 3).

    Adds ``pos`` (1, 2, ... within the line) and ``codon``; the line column is
    dropped and the caller's other columns are kept. A line with at most
    ``frame - 1`` characters gives no row.
    """
    if frame not in FRAMES:
        raise ValueError(f"reading frame must be 1, 2 or 3, got {frame!r}")
    others = [c for c in lines.columns if c != line_col]
    return lines.select(*others, F.posexplode(frame_tokens(F.col(line_col), frame))).select(
        *others, (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("codon"))


def split_all_frames(lines: DataFrame, keep_leading: bool = False,
                     line_col: str = "line", with_pos: bool = True) -> DataFrame:
    """One row per token in frames 1-3, as ``frame, pos, codon``, in one pass.

    With ``keep_leading`` the one or two characters that frames 2 and 3 skip
    are an extra token with ``pos`` 0, as the original wide-report program
    looked them up. Counting jobs pass ``with_pos=False`` to skip numbering.

    Two plain generators (frames, then tokens) keep the work in generated
    code; it measured about twice as fast as building token structs with a
    higher-order ``transform``.
    """
    others = [c for c in lines.columns if c != line_col]
    line = F.col(line_col)
    framed = lines.select(*others, F.explode(F.array(*[F.lit(f) for f in FRAMES])).alias("frame"), line)
    frame = F.col("frame")
    tokens = frame_tokens(line, frame)
    if keep_leading:
        prefix = frame_prefix(line, frame)
        lead = F.when(prefix.isNotNull(), F.array(prefix)).otherwise(F.array().cast("array<string>"))
        tokens = F.concat(lead, tokens)
        first_pos = F.when(prefix.isNotNull(), F.lit(0)).otherwise(F.lit(1))
    else:
        first_pos = F.lit(1)
    if not with_pos:
        return framed.select(*others, "frame", F.explode(tokens).alias("codon"))
    exploded = framed.select(*others, "frame", first_pos.alias("_first"),
                             F.posexplode(tokens).alias("_i", "codon"))
    return exploded.select(*others, "frame", (F.col("_i") + F.col("_first")).cast("int").alias("pos"), "codon")


def translate_codons(tokens: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join of tokens to ``codon, amino_acid``: tokens matching no codon
    are dropped. Matching is exact and case-sensitive."""
    return tokens.join(broadcast_if_small(lookup), "codon", "inner")


def flag_codons(tokens: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of tokens to the lookup: ``amino_acid`` is null on a miss and
    ``hit`` is 1 on a match, else 0."""
    joined = tokens.join(broadcast_if_small(lookup), "codon", "left")
    return joined.withColumn("hit", F.col("amino_acid").isNotNull().cast("int"))
