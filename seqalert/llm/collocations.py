"""Frequent phrases by dynamic itemset counting.

Texts are dealt into shards that are read in a cycle. All words are counted from
the first shard on. A longer phrase starts to be counted at the shard after both
its parts, without the last and without the first word, have become frequent,
and ends one full cycle later, so that every count is exact while lengths
overlap and rare phrases are never counted.

Which phrases have become frequent is known to all tasks by a table of fixed
size, indexed by a hash of the phrase and holding the step at which that
happened. Phrases that share a place only cause needless counting.

Most pairs of frequent words are rare. Before any phrase is counted, hashes of
all pairs are added up, packed into few rows; pairs whose hash is too rare are
then never spelled out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqalert.llm.storage import stored, table
from seqalert.llm.word_codes import BREAK, RANGE_WORDS, hash_ranges, mixed, numbered, packed, unpacked, word_hashes
from seqalert.runtime import new_work_dir

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
SHARDS = 2
# A place takes one byte. A crowded table costs time, never a phrase.
PLACES = 1 << 24
BATCH_BYTES = 14_000_000
# Phrases don't cross these characters.
_TO_BREAK = bytes.maketrans(b".,;:!?\n\v\f\r", b"\xff" * 10)
COUNTS = "lang string, phrase string, since int, n long"


def word_shards(docs: DataFrame, shards: int = SHARDS, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``lang``, ``n_words`` and the numbered words of many texts a row, written by ``shard``.

    A-Z count as a-z, null texts as empty, and a null language as ``und``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size, shard = 0, TaskContext.get().partitionId()

        def rows() -> pa.RecordBatch:
            out = []
            for i, (lang, texts) in enumerate(waiting.items()):
                text = b"\xff".join(texts).lower().translate(_TO_BREAK).replace(b"\xff", BREAK)
                codes, words = numbered(text)
                out.append((lang, int(np.count_nonzero(codes)), *packed(codes, words), (shard + i) % shards))
            kinds = [pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                              names=["lang", "n_words", "codes", "words", "shard"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), pc.cast(batch["text"], pa.binary()).to_pylist()):
                if text:
                    waiting.setdefault(lang, []).append(text)
                    size += len(text)
                if size > batch_bytes:
                    yield rows()
                    waiting, size, shard = {}, 0, shard + 1
        if waiting:
            yield rows()

    path = new_work_dir(docs.sparkSession, "word-shards")
    schema = "lang string, n_words long, codes binary, words binary, shard int"
    (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(encode, schema)
     .write.partitionBy("shard").parquet(path))
    return docs.sparkSession.read.schema(schema).parquet(path)


def _place(hashes: np.ndarray, places: int) -> np.ndarray:
    # The number of places is a power of two, so that the last bits decide.
    return (hashes & hashes.dtype.type(places - 1)).astype(np.int64)


def hopeful_pairs(rows: DataFrame, least: int, n_places: int) -> np.ndarray:
    """The places of all pairs of neighbouring words whose hash occurs ``least`` times or more."""
    bits = ((rows.agg(F.sum("n_words")).first()[0] or 0) // RANGE_WORDS).bit_length()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, *row in zip(*(batch[c].to_pylist() for c in ("lang", "codes", "words"))):
                codes, words = unpacked(*row)
                hashes = word_hashes(words, crc32(lang.encode()))[codes]
                pairs, n = np.unique(mixed(hashes[:-1], hashes[1:])[(codes[:-1] > 0) & (codes[1:] > 0)], return_counts=True)
                short, n, ranges = pairs.astype(np.uint32), n.astype(np.uint32), hash_ranges(pairs, bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r for r, *_ in ranges], pa.int32()),
                     *(pa.array([v[a:b].tobytes() for _, a, b in ranges], pa.binary()) for v in (short, n))],
                    names=["range", "pairs", "n"])

    def add(sent: pa.Table) -> pa.Table:
        pairs, n = (np.frombuffer(b"".join(sent[c].to_pylist()), np.uint32) for c in ("pairs", "n"))
        distinct, same = np.unique(pairs, return_inverse=True)
        return pa.table({"place": _place(distinct[np.bincount(same, n) >= least], n_places).astype(np.int32)})

    sent = rows.select("lang", "codes", "words").mapInArrow(send, "range int, pairs binary, n binary")
    return sent.groupBy("range").applyInArrow(add, "place int").distinct().toArrow()["place"].to_numpy()


def _active_phrases(codes: np.ndarray, hashes: np.ndarray, frequent: np.ndarray, hopeful: np.ndarray, step: int,
                    shards: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length above one: the positions of phrases counted at this step, and since when each is.

    ``reached`` is the step at which the phrase at a position became frequent,
    0 if it hasn't. It never precedes that of a part, so that a phrase is
    counted in all shards from its first step on.
    """
    reached = frequent[_place(hashes, len(frequent))]
    reached[0] = 0
    reached, phrase = reached[codes], hashes[codes]
    for length in range(2, LONGEST + 1):
        since = np.where((reached[:-1] > 0) & (reached[1:] > 0), np.maximum(reached[:-1], reached[1:]) + 1, 0)
        phrase = mixed(phrase[:-1], hashes[codes[length - 1:]])
        place = _place(phrase, len(frequent))
        if length == 2:
            since[~hopeful[place]] = 0
        at = np.flatnonzero((since > 0) & (since <= step) & (step < since + shards))
        yield length, at, since[at]
        known = frequent[place]
        reached = np.where((since > 0) & (known > 0), np.maximum(known, since - 1), 0)


def count_shard(rows: DataFrame, known, step: int, shards: int) -> DataFrame:
    """Occurrences, in one shard's ``rows``, of all phrases that are counted at ``step``.

    ``known`` broadcasts two tables of places, the steps at which phrases became
    frequent and the hopeful pairs. ``since`` is the step at which counting began.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, *row in zip(*(batch[c].to_pylist() for c in ("lang", "codes", "words"))):
                codes, words = unpacked(*row)

                def found(parts: list[np.ndarray], since: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
                    texts = [words.take(pa.array(p - 1)).cast(pa.string()) for p in parts]
                    phrase = pc.binary_join_element_wise(*texts, " ") if len(texts) > 1 else texts[0]
                    return pa.RecordBatch.from_arrays(
                        [pa.array([lang], pa.string()).take(pa.array(np.zeros(len(n), np.int32))), phrase,
                         pa.array(since.astype(np.int32)), pa.array(n.astype(np.int64))],
                        names=["lang", "phrase", "since", "n"])

                if step <= shards:
                    times = np.bincount(codes, minlength=len(words) + 1)[1:]
                    yield found([np.arange(1, len(words) + 1)], np.ones(len(words)), times)
                hashes = word_hashes(words, crc32(lang.encode()))
                for length, at, since in _active_phrases(codes, hashes, *known.value, step, shards):
                    if len(at):
                        same = codes[at].astype(np.int64)
                        for i in range(1, length):
                            # Equal numbers so far, then equal next words: exact, and within 64 bits.
                            key = same * (len(words) + 1) + codes[at + i]
                            if i < length - 1:
                                same = np.unique(key, return_inverse=True)[1]
                        _, first, n = np.unique(key, return_index=True, return_counts=True)
                        yield found([codes[at[first] + i] for i in range(length)], since[first], n)

    return rows.select("lang", "codes", "words").mapInArrow(counts, COUNTS)


def _places_of(phrases: DataFrame, n_places: int) -> np.ndarray:
    """The places of phrases, at most one number for each place of the table."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = []
            for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist()):
                first, *rest = word_hashes(pa.array(phrase.split(" ")), crc32(lang.encode()))[1:, None]
                places.append(_place(reduce(mixed, rest, first), n_places))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(places or [[]]).astype(np.int32))], names=["place"])

    return phrases.select("lang", "phrase").mapInArrow(place, "place int").distinct().toArrow()["place"].to_numpy()


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, shards: int = SHARDS,
                     places: int = PLACES, batch_bytes: int = BATCH_BYTES) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to ``LONGEST`` words that occur ``least`` times or more in a language.

    Returns ``lang``, ``phrase`` and ``n``, the exact number of occurrences, and
    as a second table each language's number of words, ``total``.
    """
    spark, rows = docs.sparkSession, word_shards(docs, shards, batch_bytes)
    frequent, hopeful = np.zeros(places, np.uint8), np.zeros(places, bool)
    hopeful[hopeful_pairs(rows, least, places)] = True
    last_new, complete, counting = 1, [], None
    for step in count(1):
        # Whatever becomes frequent at a step is followed by a full cycle.
        if step > last_new + shards and step > shards:
            break
        known = spark.sparkContext.broadcast((frequent, hopeful))
        found = count_shard(rows.filter(F.col("shard") == step % shards), known, step, shards)
        if counting is not None:
            found = found.unionByName(counting)
        found = stored(found.groupBy("lang", "phrase").agg(F.min("since").alias("since"), F.sum("n").alias("n")), "phrase-counts")
        ended = F.col("since") + shards - 1 <= step
        complete.append(found.filter(ended & (F.col("n") >= least)).select("lang", "phrase", "n"))
        counting = found.filter(~ended)
        reached = _places_of(found.filter((F.col("n") >= least) & (F.size(F.split("phrase", " ")) < LONGEST)), places)
        if len(new := reached[frequent[reached] == 0]):
            frequent, last_new = frequent.copy(), step
            frequent[new] = step
        known.destroy()
    return reduce(DataFrame.union, complete), rows.groupBy("lang").agg(F.sum("n_words").alias("total"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, **counting) -> DataFrame:
    """Each language's ``top`` phrases by how firmly their words belong together.

    A phrase of count ``a`` is cut in two where that gives the lowest score,
    2,000,000 a / (l + r), rounded down; ``l`` and ``r`` are the counts of the
    parts. Phrases that mostly occur inside one longer phrase, four times of
    five or more, are left out. No texts give no phrases. ``counting`` holds further options
    of :func:`frequent_phrases`.
    """
    phrases, totals = frequent_phrases(docs, least, **counting)
    phrases = stored(phrases.withColumn("parts", F.split("phrase", " ")), "frequent-phrases")
    size = F.size("parts")
    longer = phrases.filter(size > 1)

    def part(start, length):
        return F.array_join(F.slice("parts", start, length), " ")

    inside = (phrases.filter(size > 2).withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
              .withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
              .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("most")))
    exact = "decimal(38,0)"
    free = (longer.join(stored(inside, "inner-phrases"), ["lang", "phrase"], "left")
            .filter(F.col("most").isNull() | (100 * F.col("most").cast(exact) < 80 * F.col("n").cast(exact))))
    counts = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    cuts = free.select("lang", "phrase", F.col("n").alias("a"), "parts", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    for name, text in (("l", part(1, F.col("cut"))), ("r", part(F.col("cut") + 1, size))):
        cuts = cuts.withColumn("part", text).join(counts, ["lang", "part"]).drop("part").withColumnRenamed("part_n", name)
    score = F.expr(f"CAST(2000000 AS {exact}) * a DIV (CAST(l AS {exact}) + r)").cast("long")
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.*"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (best.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))


def documents_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most firmly connected phrases of every language in all documents."""
    return collocations(table(spark, data_dir, "documents"))
