"""Gene candidates: stretches from a start codon to the next stop codon.

Pieces of sequences are searched on both strands and in all frames, many pieces
in one go. What a piece cannot decide is a gene that is open at its end; a few
numbers per piece, strand and frame are enough to find its start and stop.
Sequences of a single piece need none.

Positions are counted along the strand: those of the reverse strand are
negative, so that in both cases a gene starts at the smallest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqalert.operators.fasta import PIECE_BASES, RECORD, base_numbers, in_portions
from seqalert.runtime import written_once

LEAST_CODONS = 100
STOPS, START = ("TAA", "TAG", "TGA"), "ATG"
_FOUND = "file_name string, sequence_line long, strand string, start long, stop long, frame int, along long"


def _complement(codon: str) -> str:
    return codon[::-1].translate(str.maketrans("ACGT", "TGCA"))


def _search(texts: list[str], pieces: np.ndarray, piece_bases: int, least: int) -> Iterator[tuple[np.ndarray, dict[str, pa.Array]]]:
    """Genes that lie within a piece, and what its ends leave open, each with the index of its text.

    Start and stop codons of a frame are cut into runs that end with a stop or
    with the piece. A run's first start codon and its stop are a gene. Only the
    first run of a piece may have begun before it, and only a last one without
    a stop may go on; these two have ``along``, the place of the piece along
    the strand.
    """
    # No codon holds the letters between two pieces.
    codons = base_numbers("NN".join(texts), 3)
    lengths = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(lengths + 2) - lengths - 2
    alone = (pieces == 0) & (lengths <= piece_bases)
    for strand, written in (("+", str), ("-", _complement)):
        role = np.zeros(65, np.int8)
        role[[base_numbers(written(c), 3)[0] for c in STOPS]] = 2
        role[base_numbers(written(START), 3)[0]] = 1
        # Number -1, a codon with another letter, is the last of the roles.
        roles = role[codons]
        hits = np.flatnonzero(roles)
        text = np.searchsorted(begins, hits, "right") - 1
        place = hits - begins[text]
        for frame in range(3):
            chosen = np.flatnonzero((place % 3 == frame) & (place < piece_bases))
            if strand == "-":
                chosen = chosen[::-1]
            if not len(chosen):
                continue
            of, stops = text[chosen], roles[hits[chosen]] == 2
            at = (pieces[of] * piece_bases + place[chosen]) * (1 if strand == "+" else -1)
            new_piece = np.append(True, of[1:] != of[:-1])
            first = np.flatnonzero(new_piece | np.append(True, stops[:-1]))
            last = np.append(first[1:], len(of)) - 1
            of, begun, closed, at_edge = of[first], ~stops[first], stops[last], new_piece[first]
            edge = ~alone[of] & (at_edge | ~closed)
            kept = edge | (begun & closed & (at[last] - at[first] >= 3 * least))
            of, begun, closed, edge, start, stop = (v[kept] for v in (of, begun, closed, edge, at[first], at[last]))
            yield of, {
                "strand": pa.array([strand] * len(of), pa.string()), "start": pa.array(start, mask=~begun),
                "stop": pa.array(stop, mask=~closed), "frame": pa.array(np.full(len(of), frame, np.int32)),
                "along": pa.array(pieces[of] * (1 if strand == "+" else -1), mask=~edge)}


def open_reading_frames(pieces: DataFrame, least_codons: int = LEAST_CODONS, piece_bases: int = PIECE_BASES) -> DataFrame:
    """``file_name, sequence_line, strand, start, stop``: genes of at least ``least_codons`` codons without the stop.

    ``pieces`` overlap by two bases. ``start`` and ``stop`` are the lowest base
    of the first codon and of the stop codon in the sequence, negative for the
    reverse strand. Of several start codons before a stop, the first counts.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches):
            for of, found in _search(batch["bases"].to_pylist(), batch["piece"].to_numpy(), piece_bases, least_codons):
                record = {c: batch[c].take(pa.array(of)) for c in RECORD}
                yield pa.RecordBatch.from_pydict(record | found)

    found = written_once(pieces.select(*RECORD, "piece", "bases").mapInArrow(search, _FOUND), "reading-frames")
    inner = found.filter("along IS NULL").select(*RECORD, "strand", "start", "stop")

    # Runs up to and with the next stop belong together.
    earlier = (Window.partitionBy(*RECORD, "strand", "frame").orderBy("along", F.col("stop").isNull())
               .rowsBetween(Window.unboundedPreceding, -1))
    across = (found.filter("along IS NOT NULL").withColumn("run", F.count("stop").over(earlier))
              .groupBy(*RECORD, "strand", "frame", "run").agg(F.min("start").alias("start"), F.min("stop").alias("stop"))
              .filter(F.col("stop") - F.col("start") >= 3 * least_codons))
    return inner.union(across.select(inner.columns))


def with_bases(genes: DataFrame, pieces: DataFrame, piece_bases: int = PIECE_BASES) -> DataFrame:
    """Add ``dna``, the bases of every gene along its strand, without the stop codon."""
    low = F.when(F.col("strand") == "+", F.col("start")).otherwise(3 - F.col("stop"))
    high = low + F.col("stop") - F.col("start")
    at = F.greatest(F.col("low") - F.col("piece") * piece_bases, F.lit(0))
    length = F.least(F.col("high") - F.col("piece") * piece_bases, F.lit(piece_bases)) - at
    key = [*RECORD, "strand", "start", "stop"]
    parts = (genes.withColumns({"low": low, "high": high})
             .withColumn("piece", F.explode(F.sequence(F.floor(F.col("low") / piece_bases), F.floor((F.col("high") - 1) / piece_bases))))
             .join(pieces, [*RECORD, "piece"])
             .select(*key, "piece", F.substring("bases", (at + 1).cast("int"), length.cast("int")).alias("part")))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "part"))), lambda p: p["part"]), "")
    dna = F.when(F.col("strand") == "+", F.col("joined")).otherwise(F.reverse(F.translate("joined", "ACGT", "TGCA")))
    return parts.groupBy(key).agg(joined.alias("joined")).select(*key, dna.alias("dna"))


def protein(dna: Column, letters: dict[str, str]) -> Column:
    """One letter per codon of ``dna``; codons that ``letters`` lacks give X."""
    if not letters:
        return F.repeat(F.lit("X"), (F.length(dna) / 3).cast("int"))
    table = F.create_map(*[F.lit(v) for item in letters.items() for v in item])
    codons = F.regexp_extract_all(dna, F.lit("..."), F.lit(0))
    return F.array_join(F.transform(codons, lambda c: F.coalesce(F.try_element_at(table, c), F.lit("X"))), "")
