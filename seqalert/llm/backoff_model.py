"""Katz backoff scores of texts.

Counts of neighbouring words are discounted by Good and Turing's rule. What the
discounts free in a context goes to the words never seen there, in proportion
to their own frequency, and a weight for each context makes the probabilities
of all words sum to exactly one. A word is scored by its pair with the word
before; only where training never saw the pair is the word itself looked up.

The model's tables are partitioned by ranges of hashes and grow with the corpus.
Texts are never joined to them word by word. They are kept in chunks, each of
which sends the names of its distinct words and pairs, packed into one row per
range, and gets their numbers back in the same order.

A text's first word has the end of a text as its context, and every text closes
with an end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqalert.llm.repeated_passages import word_chunks
from seqalert.llm.storage import stored, table
from seqalert.llm.word_codes import RANGE_WORDS, hash_ranges, mixed, unpacked, word_hashes

TEST_FOLDS, TEST_FOLD = 7, 2
# A task needs about thirty times the memory of a chunk's text.
CHUNK_BYTES = 12_000_000
# Counts above this are reliable and stay as they are.
LARGEST_DISCOUNTED = 5
MESSAGE = "kind string, range int, chunk long, names binary, values binary"
ANSWER = "kind string, range int, chunk long, values binary, seen array<long>"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def good_turing_discounts(pairs_seen: dict[int, int]) -> list[float]:
    """What share of its count a pair seen 1, 2, ... times keeps.

    ``pairs_seen`` says how many pairs were seen so often. Where it is too thin
    for the rule, half an occurrence is taken off.
    """
    n = [pairs_seen.get(r, 0) for r in range(LARGEST_DISCOUNTED + 2)]
    cut = (LARGEST_DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    kept = []
    for r in range(1, LARGEST_DISCOUNTED + 1):
        share = ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut) if n[r] and cut < 1 else 0.0
        kept.append(share if 0 < share < 1 else 1 - 0.5 / r)
    return kept


class Chunk:
    """The distinct words and pairs of a chunk's texts; number 0 is the end of a text.

    ``pair`` has the number of the pair at each token, ``before`` and ``word``
    the two words of each pair. Names are sorted hashes.
    """

    def __init__(self, doc_ids: list, codes: bytes, words: bytes, number: int):
        self.doc_ids, self.number = doc_ids, number
        codes, words = unpacked(codes, words)
        hashes, n = word_hashes(words), len(words) + 1
        self.tokens, ends = codes[1:], np.flatnonzero(codes == 0)
        self.text = np.repeat(np.arange(len(doc_ids), dtype=np.int32), np.diff(ends))
        self.held_out = np.array([crc32(("" if i is None else str(i)).encode()) % TEST_FOLDS == TEST_FOLD for i in doc_ids], bool)
        pairs, pair = np.unique(codes[:-1].astype(np.int64) * n + self.tokens, return_inverse=True)
        self.pair = pair.astype(np.int32)
        self.before, self.word = (part.astype(np.int32) for part in np.divmod(pairs, n))
        self.names = {"words": hashes, "pairs": mixed(hashes[self.before], hashes[self.word])}
        self.order = {kind: np.argsort(names, kind="stable") for kind, names in self.names.items()}

    def send(self, kind: str, values: np.ndarray, bits: int) -> pa.RecordBatch:
        """One row per range of names with a row of ``values`` for each."""
        names, values = self.names[kind][self.order[kind]], values[self.order[kind]]
        ranges = hash_ranges(names, bits)
        return pa.RecordBatch.from_arrays(
            [pa.array([kind] * len(ranges)), pa.array([r for r, *_ in ranges], pa.int32()), pa.array([self.number] * len(ranges), pa.int64()),
             *(pa.array([v[a:b].tobytes() for _, a, b in ranges], pa.binary()) for v in (names, values))],
            names=["kind", "range", "chunk", "names", "values"])

    def receive(self, answers: list[dict], kind: str, dtype: type, columns: int, sent_as: str | None = None) -> np.ndarray:
        """The values that the ranges sent back, a row for each word or pair."""
        of_kind = (a for a in answers if a["kind"] == (sent_as or kind))
        found = b"".join(a["values"] for a in sorted(of_kind, key=lambda a: a["range"]))
        out = np.empty((len(self.names[kind]), columns), dtype)
        out[self.order[kind]] = np.frombuffer(found, dtype).reshape(-1, columns)
        return out


def _same(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Where each distinct name first stands, which one stands at each place, and the size of each message."""
    names = [np.frombuffer(n, np.uint64) for n in rows["names"].to_pylist()]
    _, first, same = np.unique(np.concatenate(names), return_index=True, return_inverse=True)
    return first, same, [len(n) for n in names]


def _answer(rows: pa.Table, values: np.ndarray, sizes: list[int], seen: list[int]) -> pa.Table:
    parts = np.split(values, np.cumsum(sizes)[:-1])
    return pa.table({"kind": rows["kind"], "range": rows["range"], "chunk": rows["chunk"],
                     "values": pa.array([p.tobytes() for p in parts], pa.binary()),
                     "seen": pa.array([seen] + [[]] * (len(parts) - 1), pa.list_(pa.int64()))})


def add_counts(rows: pa.Table) -> pa.Table:
    """Each name's count over all chunks, as minus the count minus one for the one chunk that stands for it.

    ``seen`` holds the sum of all counts, the number of names that have any, and
    how many names were seen once, twice, and so on.
    """
    rows = rows.sort_by("chunk")
    first, same, sizes = _same(rows)
    counts = np.concatenate([np.frombuffer(v, np.uint32) for v in rows["values"].to_pylist()])
    total = np.bincount(same, counts).astype(np.int64)
    values = total[same]
    values[first] = ~values[first]
    few = np.bincount(total[total <= LARGEST_DISCOUNTED + 1], minlength=LARGEST_DISCOUNTED + 2)
    return _answer(rows, values, sizes, [int(total.sum()), int((total > 0).sum()), *few[1:].tolist()])


def add_contexts(rows: pa.Table) -> pa.Table:
    """What each context frees and how much of the words' own probability it covers, over all chunks."""
    rows = rows.sort_by("chunk")
    _, same, sizes = _same(rows)
    parts = np.concatenate([np.frombuffer(v, np.float32).reshape(-1, 2) for v in rows["values"].to_pylist()])
    return _answer(rows, np.stack([np.bincount(same, p)[same] for p in parts.T], axis=1).astype(np.float32), sizes, [])


def _answered(chunks: DataFrame, answers: DataFrame, schema: str, work: Callable[[Chunk, list[dict]], pa.RecordBatch]) -> DataFrame:
    """``work`` on each chunk with all that the ranges sent back to it, one chunk in memory at a time."""
    def each(texts: pa.Table, found: pa.Table) -> pa.Table:
        chunk = Chunk(*(texts[c][0].as_py() for c in ("doc_ids", "codes", "words")), number=texts["chunk"][0].as_py())
        return pa.Table.from_batches([work(chunk, found.to_pylist())])

    answers = answers.select("chunk", "kind", "range", "values")
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(each, schema)


def scored(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, range_words: int = RANGE_WORDS) -> DataFrame:
    """Scores of every document under the model of those outside the held-out fold.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of its words taken singly, ``n_tokens`` counts words and the end, and
    ``n_known`` those seen in training, of which there are ``train_tokens``.
    Null texts count as empty: an end alone. Ids are whole numbers; rows that
    share one are scored each by itself.
    """
    chunks = stored(word_chunks(docs, chunk_bytes, any_case=True), "word-chunks").select("chunk", "n_words", "doc_ids", "codes", "words")
    bits = ((chunks.agg(F.sum("n_words")).first()[0] or 0) // range_words).bit_length()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                chunk = Chunk(*(batch[c][at].as_py() for c in ("doc_ids", "codes", "words")), number=batch["chunk"][at].as_py())
                learnt = ~chunk.held_out[chunk.text]
                for kind, of in (("words", chunk.tokens), ("pairs", chunk.pair)):
                    yield chunk.send(kind, np.bincount(of, learnt, len(chunk.names[kind])).astype(np.uint32), bits)

    chunks = chunks.drop("n_words")
    counts = stored(chunks.mapInArrow(count, MESSAGE).groupBy("kind", "range").applyInArrow(add_counts, ANSWER), "counts")
    # Seven numbers for each kind.
    totals = [F.coalesce(F.sum(F.get("seen", F.lit(i))), F.lit(0)) for i in range(LARGEST_DISCOUNTED + 3)]
    seen = {kind: n for kind, *n in counts.groupBy("kind").agg(*totals).collect()}
    n_tokens, n_words, *_ = seen.get("words", [0, 0])
    kept = np.array([0.0, *good_turing_discounts(dict(enumerate(seen.get("pairs", [0, 0])[2:], 1)))])
    add_up = partial(_weigh, kept=kept, n_all=n_tokens + n_words + 1)

    def free(chunk: Chunk, answers: list[dict]) -> pa.RecordBatch:
        count, single, seen_as, stands = add_up(chunk, answers)
        mine = stands & (count > 0)
        n = len(chunk.names["words"])
        values = [np.bincount(chunk.before[mine], v[mine], n) for v in (count - seen_as, single[chunk.word])]
        return chunk.send("words", np.stack(values, axis=1).astype(np.float32), bits)

    contexts = _answered(chunks, counts, MESSAGE, free).groupBy("kind", "range").applyInArrow(add_contexts, ANSWER)
    contexts = stored(contexts.withColumn("kind", F.lit("contexts")), "contexts")

    def score(chunk: Chunk, answers: list[dict]) -> pa.RecordBatch:
        count, single, seen_as, _ = add_up(chunk, answers)
        total = _count(chunk.receive(answers, "words", np.int64, 1)[:, 0]).astype(float)
        freed, covered = chunk.receive(answers, "words", np.float32, 2, sent_as="contexts").astype(float).T
        # A context with reliable counts only lends one occurrence to new words.
        lent = np.where(freed > 1e-6, 0, 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            weight = np.where(total > 0, np.log10((freed + lent) / (total + lent) / (1 - covered)), 0)
            known = np.log10(seen_as / (total + lent)[chunk.before])
        log_single = np.log10(single)
        log_p = np.where(count > 0, known, weight[chunk.before] + log_single[chunk.word])
        n = len(chunk.doc_ids)
        sums = [np.bincount(chunk.text, v, n) for v in (total[chunk.tokens] > 0, log_single[chunk.tokens], log_p[chunk.pair])]
        return pa.RecordBatch.from_arrays(
            [pa.array(chunk.doc_ids, pa.int64()), pa.array(chunk.held_out), pa.array(np.bincount(chunk.text, minlength=n)),
             pa.array(sums[0].astype(np.int64)), pa.array(np.full(n, n_tokens, np.int64)), *map(pa.array, sums[1:])],
            names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _answered(chunks, counts.unionByName(contexts), SCORES, score)


def _count(values: np.ndarray) -> np.ndarray:
    return np.where(values < 0, ~values, values)


def _weigh(chunk: Chunk, answers: list[dict], kept: np.ndarray, n_all: int) -> tuple[np.ndarray, ...]:
    """Per pair its count, per word its own probability, per pair its discounted count and whether this chunk stands for it."""
    words, pairs = (chunk.receive(answers, kind, np.int64, 1)[:, 0] for kind in ("words", "pairs"))
    count = _count(pairs)
    share = np.where(count <= LARGEST_DISCOUNTED, kept[np.minimum(count, LARGEST_DISCOUNTED)], 1)
    return count, (_count(words) + 1.0) / n_all, share * count, pairs < 0


def documents_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return scored(table(spark, data_dir, "documents"))
