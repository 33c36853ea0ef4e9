"""Jobs over whole sequences against plain Python that joins every record's lines.

The made-up records hold what the landed tables have and more: genes over many
lines and pieces, gaps over whole blocks, repeated rows and empty records.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from seqalert.operators import genes

COMPLEMENT = str.maketrans("ACGT", "TGCA")


def records(rows):
    """(file_name, first line number) -> bases, case kept."""
    lines = {(f, n): line for f, n, line in rows}
    found, key = defaultdict(str), None
    for (f, n), line in sorted(lines.items()):
        if line.startswith(">") or key is None or key[0] != f:
            key = (f, n)
        found[key] += "" if line.startswith(">") else re.sub("[ \t\r]", "", line)
    return {k: v for k, v in found.items() if v}


def plain_genes(bases, least):
    dna = bases.translate({i: i - 32 for i in range(97, 123)}).replace("U", "T")
    for strand, text in (("+", dna), ("-", dna.translate(COMPLEMENT)[::-1])):
        for frame in range(3):
            start = None
            for i in range(frame, len(text) - 2, 3):
                codon = text[i:i + 3]
                if codon == "ATG" and start is None:
                    start = i
                elif codon in ("TAA", "TAG", "TGA"):
                    if start is not None and i - start >= 3 * least:
                        yield strand, start + 1, (i - start) // 3, text[start:i], len(text)
                    start = None


def plain_runs(bases):
    for kind, pattern in (("gap", "[Nn]+"), ("soft", "[a-z]+")):
        for m in re.finditer(pattern, bases):
            yield kind, m.start(), m.end()


def made_up(seed):
    rng = random.Random(seed)
    rows = []
    for f in range(4):
        line_no = 1
        for record in range(rng.randrange(1, 5)):
            bases = "".join(rng.choice(["ATG", "GCC", "acg", "TTT", "UAC", "N", "nn", "R"] + ["TAA", "CAT", "TTA"] * (rng.random() < .2))
                            for _ in range(rng.randrange(400)))
            bases += "n" * rng.randrange(200) + bases[::-1][:rng.randrange(1, 300)]
            if record or f % 2:
                rows.append((f"f{f}.fa", line_no, f">record {record} ACGT"))
                line_no += 1
            width = rng.choice([7, 60, 1000])
            for i in range(0, len(bases), width):
                rows.append((f"f{f}.fa", line_no, bases[i:i + width] + rng.choice(["", "", " ", "\r", "\t\r"])))
                line_no += 1
    return rows + rows[:40] + [("empty.fa", 1, ">nothing"), ("empty.fa", 2, "")]


def table_rows(spark, data_dir, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns).distinct().collect()]


def test_many_short_sequences_are_searched_in_one_go():
    texts = ["ATGGCCGCCTAA", "GCCATG", "TAAATGTAG", "TTAGGCGGCCAT"] * 1000
    found = list(genes._search(texts, np.zeros(len(texts), np.int64), 60, 2))
    assert len(found) <= 6
    # A sequence of one piece leaves nothing open.
    assert all(part["along"].null_count == len(of) for of, part in found)
    assert Counter((text % 4, s) for of, part in found for text, s in zip(of.tolist(), part["strand"].to_pylist())) == {
        (0, "+"): 1000, (3, "-"): 1000}
