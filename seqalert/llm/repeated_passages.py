"""Removal of passages that repeat, found by fixed-block anchors.

Two equal windows of 2b words need not start at the same place of a block grid,
but the earlier one always holds a whole block of b words of its text's grid.
These blocks are the anchors. All rolling windows of b words probe them; where
one hits, the words around it are compared, and neighbouring matches grow
together into maximal repeats.

Nothing is compared pair by pair, so a passage that a third of all texts share
costs no more than any other. Texts are kept in chunks of many words. A chunk
sends the sorted hashes of its distinct windows, packed into one row for each
range of hashes; a range sees every chunk at once and answers with one bit per
window. Anchors are matched by short hashes, and the windows that hold a hit
by 96 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqalert.llm.storage import stored, table
from seqalert.llm.word_codes import (BREAK, RANGE_WORDS, hash_ranges, numbered, packed, unpacked, window_hashes,
                                     word_hashes)

WINDOW_WORDS = 20
TEXTS_AT_ONCE = 1000
# A worker needs about 15 times as much while it compares the windows of a chunk.
CHUNK_BYTES = 16_000_000
# Another way of mixing the same words, for the last 32 bits of a window's name.
CHECK_FACTOR = 0xD6E8FEB86659FD93
MESSAGE = "range int, chunk long, names binary, details binary"
ANSWER = "range int, chunk long, bits binary"
SPANS = "array<struct<start:int,end:int>>"


def word_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, any_case: bool = False) -> DataFrame:
    """``chunk``, ``n_words``, ``doc_ids`` in ascending order, and the numbered words of many texts a row.

    Null texts count as empty, and a null id comes before all others. With
    ``any_case``, A-Z count as a-z.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, chunk = [], 0, TaskContext.get().partitionId() << 32

        def row() -> pa.RecordBatch:
            waiting.sort(key=lambda d: (d[0] is not None, d[0], d[1]) if d[0] is not None else (False, 0, d[1]))
            codes, words = numbered(BREAK.join(text for _, text in waiting))
            columns = [[chunk], [int(np.count_nonzero(codes))], [[i for i, _ in waiting]], *([b] for b in packed(codes, words))]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              names=["chunk", "n_words", "doc_ids", "codes", "words"])

        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), pc.cast(batch["text"], pa.binary()).to_pylist()):
                waiting.append((doc_id, (text or b"").lower() if any_case else text or b""))
                size += len(text or b"") + 100
                if size > chunk_bytes:
                    yield row()
                    waiting, size, chunk = [], 0, chunk + 1
        if waiting:
            yield row()
        pa.default_memory_pool().release_unused()

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encode, "chunk long, n_words long, doc_ids array<long>, codes binary, words binary"))


class Chunk:
    """The words of a chunk's texts and the hashes of its windows."""

    def __init__(self, doc_ids: list, codes: bytes, words: bytes):
        self.codes, self.words = unpacked(codes, words)
        self.doc_ids = np.array([np.iinfo(np.int64).min if i is None else i for i in doc_ids], np.int64)
        self.breaks = np.flatnonzero(self.codes == 0)
        self.hashes = word_hashes(self.words)[self.codes]

    def windows(self, size: int) -> np.ndarray:
        """The starts of all windows of ``size`` words within a text."""
        lengths = np.diff(self.breaks) - 1
        whole = np.maximum(lengths - size + 1, 0)
        at = np.repeat((self.breaks[:-1] + 1 - (np.cumsum(whole) - whole)).astype(np.int32), whole)
        at += np.arange(len(at), dtype=np.int32)
        return at

    def text_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.breaks, at) - 1


def _messages(chunk: int, rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    ranges, names, details = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(ranges, pa.int32()), pa.array([chunk] * len(rows), pa.int64()), pa.array(names, pa.binary()),
         pa.array(details, pa.binary())], names=["range", "chunk", "names", "details"])


def _answers(rows: pa.Table, bits: np.ndarray, sizes: list[int]) -> pa.Table:
    """One row per message with a bit for each of its windows."""
    parts = np.split(bits, np.cumsum(sizes)[:-1])
    return pa.table({"range": rows["range"], "chunk": rows["chunk"],
                     "bits": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())})


def match_anchors(rows: pa.Table) -> pa.Table:
    """Whether each window of a block's size occurs again and is an anchor somewhere."""
    names = [np.frombuffer(b, np.uint32) for b in rows["names"].to_pylist()]
    sizes = [len(n) for n in names]
    flags = [np.unpackbits(np.frombuffer(b, np.uint8))[:2 * n].reshape(2, n) for b, n in zip(rows["details"].to_pylist(), sizes)]
    anchor, again = np.concatenate(flags, axis=1)
    _, same = np.unique(np.concatenate(names), return_inverse=True)
    hit = (np.bincount(same, 1 + again) > 1) & (np.bincount(same, anchor) > 0)
    return _answers(rows, hit[same], sizes)


def match_windows(rows: pa.Table) -> pa.Table:
    """Whether each window also occurs earlier, in another chunk."""
    kind = np.dtype([("check", np.uint32), ("doc_id", np.int64), ("start", np.int32)])
    names = [np.frombuffer(b, np.uint64) for b in rows["names"].to_pylist()]
    sizes = [len(n) for n in names]
    name = np.concatenate(names)
    detail = {c: np.concatenate([np.frombuffer(b, kind[c], n, offset=n * at) for b, n in zip(rows["details"].to_pylist(), sizes)])
              for c, at in (("check", 0), ("doc_id", 4), ("start", 12))}
    chunk = np.repeat(rows["chunk"].to_numpy(), sizes)
    order = np.lexsort((chunk, detail["start"], detail["doc_id"], detail["check"], name))
    earlier = np.zeros(len(name), bool)
    earlier[order[1:]] = (np.diff(name[order]) == 0) & (np.diff(detail["check"][order]) == 0)
    return _answers(rows, earlier, sizes)


def _answered(bits: list[dict], names: np.ndarray, range_bits: int) -> np.ndarray:
    """The bits that all ranges sent back, in the order of the sorted ``names``."""
    slices = hash_ranges(names, range_bits)
    return np.concatenate([np.zeros(0, np.uint8)] + [
        np.unpackbits(np.frombuffer(b["bits"], np.uint8))[:to - at]
        for b, (_, at, to) in zip(sorted(bits or [], key=lambda b: b["range"]), slices)]).astype(bool)


def _distinct(hashes: np.ndarray, check: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the hashes, where in it a new one begins, and its number for each place in it."""
    order = np.argsort(hashes, kind="stable").astype(np.int32)
    new = np.ones(len(order), bool)
    ordered = hashes[order]
    new[1:] = ordered[1:] != ordered[:-1]
    if check is not None:
        ordered = check[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    return order, np.flatnonzero(new), np.cumsum(new, dtype=np.int32) - 1


class Probes:
    """The distinct windows of a block's size in a chunk, ordered by hash."""

    def __init__(self, chunk: Chunk, block: int):
        self.at = chunk.windows(block)
        hashes = window_hashes(chunk.hashes, block)[self.at]
        self.order, self.first, self.number = _distinct(hashes)
        self.names = hashes[self.order[self.first]]

    def messages(self, chunk: Chunk, block: int, bits: int) -> list[tuple[int, bytes, bytes]]:
        start = self.at - chunk.breaks[chunk.text_of(self.at)] - 1
        anchor = np.bincount(self.number, start[self.order] % block == 0, len(self.names)) > 0
        again = np.bincount(self.number, minlength=len(self.names)) > 1
        short = (self.names >> np.uint64(32 - bits)).astype(np.uint32)
        return [(r, short[a:b].tobytes(), np.packbits([anchor[a:b], again[a:b]]).tobytes()) for r, a, b in hash_ranges(self.names, bits)]

    def hits(self, answers: list[dict], bits: int, n_codes: int) -> np.ndarray:
        """For each position of the chunk, whether the window there was hit."""
        hit = np.zeros(n_codes, bool)
        hit[self.at[self.order]] = _answered(answers, self.names, bits)[self.number]
        return hit


class Candidates:
    """The distinct full windows that hold a hit, ordered by hash, with the first place of each."""

    def __init__(self, chunk: Chunk, window: int, hit: np.ndarray):
        at, before = chunk.windows(window), np.concatenate([np.zeros(1, np.int32), np.cumsum(hit, dtype=np.int32)])
        self.at = at[before[at + window - window // 2 + 1] > before[at]]
        names, check = (window_hashes(chunk.hashes, window, *f)[self.at] for f in ((), (CHECK_FACTOR,)))
        check = (check >> np.uint64(32)).astype(np.uint32)
        # Texts are in order of their ids, so the first place is also the earliest.
        self.order, self.first, self.number = _distinct(names, check)
        self.names, self.check = names[self.order[self.first]], check[self.order[self.first]]

    def messages(self, chunk: Chunk, bits: int) -> list[tuple[int, bytes, bytes]]:
        at = self.at[self.order[self.first]]
        text = chunk.text_of(at)
        doc_id, start = chunk.doc_ids[text], (at - chunk.breaks[text] - 1).astype(np.int32)
        return [(r, self.names[a:b].tobytes(), self.check[a:b].tobytes() + doc_id[a:b].tobytes() + start[a:b].tobytes())
                for r, a, b in hash_ranges(self.names, bits)]

    def repeated(self, answers: list[dict], bits: int) -> np.ndarray:
        """The places of all windows that also start earlier."""
        repeated = _answered(answers, self.names, bits)[self.number]
        repeated[np.setdiff1d(np.arange(len(self.at)), self.first, assume_unique=True)] = True
        return self.at[self.order[repeated]]


def _one_by_one(work: Callable[[dict], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` on every row, with no more than one row's chunk in memory at a time."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield work(batch.slice(at, 1).to_pylist()[0])
                pa.default_memory_pool().release_unused()

    return each


def _ask(messages: DataFrame, match) -> DataFrame:
    """What all ranges answer to each chunk: ``chunk`` and ``answers``."""
    found = messages.groupBy("range").applyInArrow(match, ANSWER)
    return stored(found.groupBy("chunk").agg(F.collect_list(F.struct("range", "bits")).alias("answers")), "answers")


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES,
                    range_words: int = RANGE_WORDS) -> DataFrame:
    """Texts without the passages that also start earlier.

    Earlier means in a document of smaller ``doc_id``, or before in the same
    one. Every word that lies in a repeated window of ``window`` words goes;
    windows are judged on the input. Returns ``doc_id``, ``n_words``,
    ``removed``, the spans of words that went, and ``text``, the other words
    joined by spaces. Words are cut at ASCII white space, and ids are whole
    numbers. Of rows that share an id and a passage, one keeps it.
    """
    block = window // 2
    chunks = stored(word_chunks(docs, chunk_bytes), "word-chunks")
    n_words = chunks.agg(F.sum("n_words")).first()[0] or 0
    bits = (n_words // range_words).bit_length()

    def probe(row: dict) -> pa.RecordBatch:
        chunk = Chunk(row["doc_ids"], row["codes"], row["words"])
        return _messages(row["chunk"], Probes(chunk, block).messages(chunk, block, bits))

    def extend(row: dict) -> pa.RecordBatch:
        chunk = Chunk(row["doc_ids"], row["codes"], row["words"])
        hit = Probes(chunk, block).hits(row["answers"], bits, len(chunk.codes))
        mask = pa.compress(np.packbits(hit).tobytes(), "zstd", asbytes=True)
        return _messages(row["chunk"], [(-1, mask, b""), *Candidates(chunk, window, hit).messages(chunk, bits)])

    def remove(row: dict) -> pa.RecordBatch:
        chunk = Chunk(row["doc_ids"], row["codes"], row["words"])
        n = len(chunk.codes)
        hit = np.unpackbits(np.frombuffer(pa.decompress(row["hits"], (n + 7) // 8, "zstd", asbytes=True), np.uint8))[:n]
        starts = Candidates(chunk, window, hit).repeated(row["answers"], bits)
        repeated = np.zeros(n, bool)
        repeated[starts] = True
        before = np.concatenate([np.zeros(window, np.int32), np.cumsum(repeated, dtype=np.int32)])
        return _kept(chunk, row["doc_ids"], before[window:] > before[:-window])

    columns = ["chunk", "doc_ids", "codes", "words"]
    anchors = _ask(chunks.select(columns).mapInArrow(_one_by_one(probe), MESSAGE), match_anchors)
    asked = stored(chunks.select(columns).join(anchors, "chunk", "left").mapInArrow(_one_by_one(extend), MESSAGE), "windows")
    earlier = _ask(asked.filter("range >= 0"), match_windows)
    hits = asked.filter("range < 0").select("chunk", F.col("names").alias("hits"))
    schema = T.StructType([T.StructField("doc_id", T.LongType())]).add("n_words", "long").add(
        "removed", T._parse_datatype_string(SPANS)).add("text", "string")
    return chunks.select(columns).join(hits, "chunk").join(earlier, "chunk", "left").mapInArrow(_one_by_one(remove), schema)


def _kept(chunk: Chunk, doc_ids: list, gone: np.ndarray) -> pa.RecordBatch:
    """A row per text of a chunk, without the words that are ``gone``."""
    stays = np.flatnonzero((chunk.codes > 0) & ~gone)
    offsets = np.searchsorted(stays, chunk.breaks)
    words = chunk.words.take(pa.array(chunk.codes[stays] - 1)) if len(chunk.words) else chunk.words
    texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), words), pa.scalar(" ", pa.large_string()))
    # A break is never gone, so no span crosses one.
    edges = np.diff(gone.astype(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    first = chunk.breaks[chunk.text_of(start)] + 1
    spans = pa.StructArray.from_arrays([pa.array((e - first).astype(np.int32)) for e in (start, end)], names=["start", "end"])
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(np.diff(chunk.breaks) - 1, pa.int64()),
         pa.ListArray.from_arrays(pa.array(np.searchsorted(start, chunk.breaks).astype(np.int32)), spans), texts.cast(pa.string())],
        names=["doc_id", "n_words", "removed", "text"])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of what stays."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
