"""Column expressions for cutting sequence lines into codon tokens.

A reading frame ``f`` (1, 2 or 3) skips the first ``f - 1`` characters of a
line and cuts the rest into consecutive three-character pieces; a final piece
of one or two characters is a token too. Frames restart on every line, so no
token spans two lines. Characters are Unicode code points, and the line is
used exactly as stored (case, trailing carriage returns and spaces kept).

The cut is a single linear regex scan (``regexp_extract_all``), which stays in
generated JVM code; a ``substring`` per token would rescan long lines from
their start for every token.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAMES = (1, 2, 3)

# DOTALL so that carriage returns and other line terminators are ordinary
# characters inside a token.
TOKEN_PATTERN = r"(?s).{1,3}"

# A DNA codon: exactly three upper-case bases.
DNA_CODON_PATTERN = r"\A[ACGT]{3}\z"

# The standard genetic code: with codons ordered TTT, TTC, TTA, TTG, TCT, ...
# (bases in the order T, C, A, G, last position fastest), these are the
# one-letter amino-acid codes, '*' marking stop codons.
STANDARD_CODE_LETTERS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"
BASE_ORDER = "TCAG"

# Amino-acid names by one-letter code, spelled as the report prints them.
AMINO_ACID_NAMES = {
    "A": "Alanine", "C": "Cysteine", "D": "Aspartic acid", "E": "Glutamic acid",
    "F": "Phenylalanine", "G": "Glycine", "H": "Histidine", "I": "Isoleucine",
    "K": "Lysine", "L": "Leucine", "M": "Methionine", "N": "Asparagine",
    "P": "Proline", "Q": "Glutamine", "R": "Arginine", "S": "Serine",
    "T": "Threonine", "V": "Valine", "W": "Tryptophan", "Y": "Tyrosine",
    "*": "Stop",
}


def all_dna_codons() -> list[str]:
    """The 64 DNA codons in the genetic-code order (T, C, A, G; last base fastest)."""
    return ["".join(p) for p in product(BASE_ORDER, repeat=3)]


def standard_code() -> list[tuple[str, str]]:
    """(codon, amino-acid name) pairs of the standard genetic code."""
    return [(c, AMINO_ACID_NAMES[a]) for c, a in zip(all_dna_codons(), STANDARD_CODE_LETTERS)]


def frame_tokens(line: Column, frame: Column | int) -> Column:
    """Array of the tokens of ``line`` in reading frame ``frame``."""
    frame_col = frame if isinstance(frame, Column) else F.lit(frame)
    rest = F.substring(line, frame_col, F.lit(2_147_483_647))
    return F.regexp_extract_all(rest, F.lit(TOKEN_PATTERN), 0)


def frame_prefix(line: Column, frame: Column | int) -> Column:
    """The ``frame - 1`` characters a frame skips, or null when there are none
    (frame 1) or the line is too short to hold them."""
    frame_col = frame if isinstance(frame, Column) else F.lit(frame)
    return F.when((frame_col > 1) & (F.length(line) >= frame_col - 1),
                  F.substring(line, F.lit(1), frame_col - 1))


def is_dna_codon(token: Column) -> Column:
    return token.rlike(DNA_CODON_PATTERN)
