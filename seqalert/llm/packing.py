"""Packing token sequences as a cutting-stock problem.

Documents are cut at multiples of the sequence length, and the remaining
pieces are combined so that little padding is left. Which lengths go together
is decided by column generation on the histogram of piece lengths: a linear
program weighs patterns (multisets of lengths that fit one sequence), and a
knapsack dynamic program finds the next pattern worth adding. The rounded
patterns are then handed to the pieces by their rank within each length.

Only the histogram, whose size is bounded by the sequence length, reaches the
Spark driver. Pieces are tokenised, ranked and placed on the executors.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqalert.llm.storage import stored, table, tokenizer_file

CAPACITY = 2048
END_ID = 1
# The linear program counts in units of GRID tokens. Lengths up to SHORT would
# lose much to rounding; GRID pieces of one such length make a whole number of units.
GRID, SHORT = 8, 64
# The program stops within this share of its optimum.
GAP = 2e-3
PIECES_PER_SHARD = 100_000
# The tokenizer's answer for a word takes about a kilobyte until its ids are taken out.
WORDS_AT_ONCE = 5000
# About 30 bytes each.
KNOWN_WORDS = 500_000
# White space of any kind, and control characters, which some count as such.
SPACE = r"[\x00-\x20\x7f-\x{a0}\x{180e}\pZ]"
# A part that no white space but one line break, tab or the like begins.
PART = r"^[\t-\r]?[^\x00-\x20\x7f-\x{a0}\x{180e}\pZ]"
# A word after one space or line break that can be encoded in a row with others, between tabs.
PLAIN = r"^[ \n][^\x00-\x20\x7f-\x{a0}\x{180e}\pZ]+$"
WORDS_IN_A_ROW = 20
NOTHING = pa.scalar("", pa.large_string())
BATCH_BYTES = 8_000_000
TEXTS_AT_ONCE = 2000
PIECES_AT_ONCE = 1000


class WordwiseEncoder:
    """Token ids of many texts at once, for which each distinct word is encoded once.

    The byte-level pattern joins a word to one space before it and to nothing
    after it. So a text can be cut before the last white space between any two
    words, and the parts encoded in any order. Texts with two spaces in a row
    or other white space beside a space go to the tokenizer as a whole.
    The ids of the words used last are remembered from call to call, in a few flat arrays.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Spark keeps every core busy already; the tokenizer's own threads would double its CPU time.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

        self.tab, = self.tokenizer.encode("\t", add_special_tokens=False).ids
        self.words, self.ids, self.ends = pa.array([], pa.large_string()), np.empty(0, np.uint32), np.zeros(1, np.int64)
        self.calls, self.used = 0, np.empty(0, np.int64)

    def _encode(self, texts: list[str], at_once: int) -> Iterator[list[int]]:
        for at in range(0, len(texts), at_once):
            for encoded in self.tokenizer.encode_batch_fast(texts[at:at + at_once], add_special_tokens=False):
                yield encoded.ids

    def _add(self, plain: list[str], others: list[str]) -> None:
        """Encode new words and remember their ids, those of plain words first."""
        rows = ["\t".join([*plain[at:at + WORDS_IN_A_ROW], ""]) for at in range(0, len(plain), WORDS_IN_A_ROW)]
        in_rows = np.fromiter(chain.from_iterable(self._encode(rows, WORDS_AT_ONCE // WORDS_IN_A_ROW)), np.uint32)
        tabs = in_rows == self.tab
        alone = list(self._encode(others, WORDS_AT_ONCE))
        sizes = np.concatenate([np.diff(np.flatnonzero(tabs), prepend=-1) - 1, np.array([len(ids) for ids in alone], np.int64)])
        self.ids = np.concatenate([self.ids, in_rows[~tabs], np.fromiter(chain.from_iterable(alone), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def _forget(self) -> None:
        """Keep the words used last."""
        kept = np.zeros(len(self.words), bool)
        kept[np.argsort(self.used, kind="stable")[-KNOWN_WORDS:]] = True
        sizes = np.diff(self.ends)
        self.words, self.used, self.ids = self.words.filter(pa.array(kept)), self.used[kept], self.ids[np.repeat(kept, sizes)]
        self.ends = np.concatenate([[0], np.cumsum(sizes[kept])])

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the ids of distinct words stand among the known ones; new words are encoded and added."""
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        found = pc.index_in(words, value_set=self.words)
        new = found.is_null()
        places = found.fill_null(0).to_numpy().astype(np.int64)
        plain = pc.and_(new, pc.match_substring_regex(words, PLAIN))
        others = pc.and_not(new, plain)
        added = [words.filter(plain), words.filter(others)]
        order = np.concatenate([np.flatnonzero(some.to_numpy(zero_copy_only=False)) for some in (plain, others)])
        places[order] = len(self.words) + np.arange(len(order))
        self._add(*(some.to_pylist() for some in added))
        self.words = pa.concat_arrays([self.words, *added])
        self.calls += 1
        self.used = np.concatenate([self.used, np.zeros(len(order), np.int64)])
        self.used[places] = self.calls
        return places

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text, as little-endian unsigned 32-bit numbers; nulls have none."""
        texts = texts.fill_null("").cast(pa.large_string())
        # A line break put first makes the first word a part like any other.
        lines = pc.binary_join_element_wise(NOTHING, texts, pa.scalar("\n", pa.large_string()))
        split = pc.split_pattern(pc.replace_substring_regex(lines, r"[\t-\r][^\t-\r ]", r" \0"), " ")
        words = split.flatten().dictionary_encode()
        codes, ends = words.indices.to_numpy(), np.cumsum(pc.list_value_length(split).to_numpy())
        first = np.concatenate([[0], ends])[:-1]
        unclear = ~pc.match_substring_regex(words.dictionary, PART).to_numpy(zero_copy_only=False)
        for token in self.special:  # They change how the white space before them is cut.
            unclear |= pc.match_substring(words.dictionary, token).to_numpy(zero_copy_only=False)
        space = pc.if_else(pc.match_substring_regex(words.dictionary, r"^[\t-\r]"), NOTHING, pa.scalar(" ", pa.large_string()))
        places = self._places(pc.binary_join_element_wise(space, words.dictionary, NOTHING).filter(pa.array(~unclear)))
        starts, sizes = np.zeros((2, len(unclear)), np.int64)
        starts[~unclear], sizes[~unclear] = self.ends[places], np.diff(self.ends)[places]
        lengths = sizes[codes]
        before = np.cumsum(lengths) - lengths
        dealt = self.ids[np.repeat(starts[codes] - before, lengths) + np.arange(lengths.sum())].tobytes()
        # Before the first word's line break stands an empty part.
        unclear = unclear[codes]
        unclear[first] = False
        whole = pc.match_substring_regex(texts, f"^{SPACE}").to_numpy(zero_copy_only=False)
        whole |= np.add.reduceat(unclear, first) > 0 if len(first) else False
        edges = 4 * np.append(before, lengths.sum())
        return [array("I", self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids).tobytes() if odd else dealt[a + 4:b]
                for i, (odd, a, b) in enumerate(zip(whole.tolist(), edges[first].tolist(), edges[ends].tolist()))]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordwiseEncoder:
    """One tokenizer per worker process, kept from task to task."""
    return WordwiseEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                 end_id: int = END_ID, compressed: bool = False) -> DataFrame:
    """Tokenise every document and cut it at multiples of ``capacity``.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, the
    piece's token ids as little-endian unsigned 32-bit numbers. Each document
    ends in ``end_id``; a null or empty text is that id alone. With ``compressed``,
    ``ids`` hold what :func:`with_plain_ids` turns into these numbers.
    """
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in
                                                    ("start", "length", "doc_tokens")),
                           T.StructField("ids", T.BinaryType())])
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_path)
        shrink = partial(pa.Codec("zstd", 1).compress, asbytes=True) if compressed else bytes
        rows, size = [], 0
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                ids += end
                rows += [(doc_id, at // 4, min(len(ids) - at, 4 * capacity) // 4, len(ids) // 4,
                          shrink(ids[at:at + 4 * capacity])) for at in range(0, len(ids), 4 * capacity)]
                size += len(ids)
                if size > BATCH_BYTES:
                    yield arrow(rows)
                    rows, size = [], 0
        yield arrow(rows)
        # The worker lives on, and later jobs need the memory.
        pa.default_memory_pool().release_unused()

    def arrow(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 5
        kinds = [None, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k or id_type) for c, k in zip(columns, kinds)],
                                          names=schema.names)

    id_type = pa.string() if isinstance(docs.schema["doc_id"].dataType, T.StringType) else pa.int64()
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def with_plain_ids(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the compressed ``ids`` of :func:`token_pieces` as plain numbers."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in (b.slice(at, PIECES_AT_ONCE) for b in batches for at in range(0, b.num_rows, PIECES_AT_ONCE)):
            ids = [codec.decompress(i, 4 * n, asbytes=True)
                   for i, n in zip(batch["ids"].to_pylist(), batch["length"].to_pylist())]
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))
        pa.default_memory_pool().release_unused()

    return pieces.mapInArrow(expand, pieces.schema)


def _best_patterns(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """For every size the most valuable pattern that holds it, as a column.

    A knapsack dynamic program finds the best filling of every smaller room:
    ``pick`` is its last item and ``tight`` the least room of the same worth.
    """
    best, pick, tight = np.zeros(capacity + 1), [-1] * (capacity + 1), [0] * (capacity + 1)
    for room in range(1, capacity + 1):
        best[room], tight[room] = best[room - 1], tight[room - 1]
        if fitting := np.searchsorted(sizes, room, "right"):
            worth = values[:fitting] + best[room - sizes[:fitting]]
            if worth[j := worth.argmax()] > best[room] + 1e-12:
                best[room], pick[room], tight[room] = worth[j], int(j), room
    patterns = np.eye(len(sizes))
    for i, size in enumerate(sizes.tolist()):
        room = tight[capacity - size]
        while room:
            patterns[pick[room], i] += 1
            room = tight[room - int(sizes[pick[room]])]
    return patterns


def cutting_stock(demand: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns ``(copies, {size: items})`` that use up ``demand`` exactly.

    Column generation solves the linear program to within ``GAP``. Its copies
    are rounded down, and what is left is filled largest first.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n))
    need = np.array([demand[s] for s in sizes], dtype=float)
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes).astype(float)
    inverse, copies = np.diag(1 / np.diag(basis)), need / np.diag(basis)
    candidates = np.empty((len(sizes), 0))
    # No packing needs fewer sequences than the tokens fill without padding.
    while copies.sum() > (1 + GAP) * (need @ sizes) / capacity:
        prices = inverse.sum(axis=0)
        worth = prices @ candidates
        if not len(worth) or worth.max() <= 1 + GAP:
            candidates = _best_patterns(sizes, prices, capacity)
            worth = prices @ candidates
            # need @ prices / worth bounds the optimum from below.
            if worth.max() <= 1 + GAP:
                break
        pattern = candidates[:, worth.argmax()]
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, np.maximum(copies, 0) / np.where(change > 1e-9, change, 1), np.inf)
        leaving = ratio.argmin()
        step = ratio[leaving]
        copies -= step * change
        copies[leaving] = step
        basis[:, leaving] = pattern
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
    whole = np.floor(np.maximum(copies, 0) + 1e-6).astype(int)
    left = need.astype(int)
    patterns = []
    for n, column in zip(whole, basis.T.astype(int)):
        used = column > 0
        n = min(n, (left[used] // column[used]).min())
        if n > 0:
            left -= n * column
            patterns.append((int(n), {int(s): int(k) for s, k in zip(sizes, column) if k}))
    while left.any():
        room, column = capacity, np.zeros_like(left)
        for i in range(len(sizes) - 1, -1, -1):
            column[i] = min(left[i], room // sizes[i])
            room -= column[i] * sizes[i]
        used = column > 0
        n = (left[used] // column[used]).min()
        left -= n * column
        patterns.append((int(n), {int(s): int(k) for s, k in zip(sizes, column) if k}))
    return patterns


def _items(counts: dict[int, int], grid: int) -> list[tuple[int, int, int, int, int]]:
    """``(length class, first, last, bundle, units)``: how the pieces of a class, by rank, make items to pack.

    A class is the length of short pieces, else minus the number of units.
    """
    items = []
    for kind, n in sorted(counts.items()):
        bundled = n // grid * grid if kind > 0 else 0
        items += [(kind, 0, bundled, grid, kind), (kind, bundled, n, 1, -(-kind // grid) if kind > 0 else -kind)]
    return [i for i in items if i[1] < i[2]]


def pack(pieces: DataFrame, capacity: int = CAPACITY, grid: int = GRID) -> DataFrame:
    """Place pieces of at most ``capacity`` tokens into sequences.

    ``pieces`` has ``doc_id``, ``start`` and ``length``; further columns are
    carried along. Adds ``sequence_id`` and ``offset``, the gapless position in
    the sequence. No pieces give no sequences.
    """
    spark = pieces.sparkSession
    short = F.col("length") <= min(SHORT, capacity // grid)
    kind = F.when(short, F.col("length")).otherwise(-F.ceil(F.col("length") / grid)).cast("int")
    pieces = stored(pieces.select(F.struct(*pieces.drop("sequence_id", "offset").columns).alias("piece"), "doc_id", "start",
                                  "length", kind.alias("kind")), "pieces")
    counts = dict(pieces.groupBy("kind").count().collect())
    items, demand = [], {}
    for kind, first, last, bundle, units in _items(counts, grid):
        items.append((kind, first, last, bundle, units, demand.get(units, 0)))
        demand[units] = demand.get(units, 0) + (last - first) // bundle
    slots, sequence = [], 0
    taken = dict.fromkeys(demand, 0)
    for copies, pattern in cutting_stock(demand, capacity // grid):
        slot = 0
        for units, n in sorted(pattern.items(), reverse=True):
            slots.append((units, taken[units], taken[units] + copies * n, n, sequence, slot))
            taken[units] += copies * n
            slot += n
        sequence += copies
    # Two rows for each length, and one for each length of each pattern: bounded by the square of the capacity.
    items = F.broadcast(spark.createDataFrame(items, "kind int, first long, last long, bundle int, units int, before long"))
    slots = F.broadcast(spark.createDataFrame(
        slots, "units int, from_item long, to_item long, n int, first_sequence long, first_slot int"))

    # The rank within a length is the rank within a shard plus the sizes of the
    # shards before it, so that one common length spreads over many tasks.
    shards = sum(counts.values()) // PIECES_PER_SHARD + 1
    pieces = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)))
    before = Window.partitionBy("kind").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shard_starts = pieces.groupBy("kind", "shard").count().select(
        "kind", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shard_start"))
    ranked = (pieces.withColumn("rank", F.row_number().over(
        Window.partitionBy("kind", "shard").orderBy("doc_id", "start")) - 1)
        .join(shard_starts, ["kind", "shard"]).withColumn("rank", F.col("rank") + F.col("shard_start")))
    place = F.col("rank") - F.col("first")
    at = F.col("item") - F.col("from_item")
    placed = (ranked.join(items, "kind").filter((place >= 0) & (F.col("rank") < F.col("last")))
              .withColumn("item", F.col("before") + F.floor(place / F.col("bundle")))
              .join(slots, "units").filter((at >= 0) & (F.col("item") < F.col("to_item")))
              .select("piece", "length", (F.col("first_sequence") + F.floor(at / F.col("n"))).alias("sequence_id"),
                      (F.col("first_slot") + at % F.col("n")).alias("slot"), "rank"))
    earlier = Window.partitionBy("sequence_id").orderBy("slot", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("piece.*", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def sequences(packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0) -> DataFrame:
    """Join packed pieces that still carry ``ids`` into padded training rows.

    Returns ``sequence_id``, ``ids`` (little-endian unsigned 32-bit numbers)
    and ``n_tokens`` without padding. A sequence whose length is a power of two
    is a training shape of its own and stays as it is.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    tokens = F.sum("length")
    joined = F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["ids"]))
    power = F.col("n_tokens").bitwiseAND(F.col("n_tokens") - 1) == 0
    missing = F.when(power, 0).otherwise(capacity - F.col("n_tokens"))
    padding = F.repeat(F.lit(array("I", [pad_id]).tobytes().hex()), missing.cast("int"))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"), tokens.alias("n_tokens"))
            .select("sequence_id", F.concat(joined, F.unhex(padding)).alias("ids"), "n_tokens"))


def packed_pieces(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with its token ids.

    :func:`sequences` joins the result into training rows.
    """
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_path), compressed=True)
    # Places are found without the ids, which are written once and shuffled once to join them.
    # Plain, they would take more room than the texts each time.
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    return with_plain_ids(pack(pieces.drop("ids")).join(pieces.select("piece", "ids"), "piece").drop("piece"))


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a CRC-32 of its ids."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_path))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_documents(table(spark, data_dir, "documents"))
