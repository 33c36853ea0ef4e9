"""Near-duplicates by SimHash, compared exactly in tiles.

Two fingerprints at most ``radius`` bits apart agree on at least two of
``radius + 2`` equal segments, so fingerprints are gathered into blocks that
share two segments. Within a block they are ordered by population count and
cut into tiles; two tiles are compared, every pair by numpy exclusive-or and
bit count, unless their population counts differ by more than the radius.
A crowded block becomes many tile pairs, which spread over the tasks. Links
are never missed. Connected components follow by star contraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqalert.llm.storage import stored, table, without_ids

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE = 2048


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    Words are separated by ASCII white space, and A-Z count as a-z. A text of
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    length = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(length))))
    count = len(words) - length + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        part = np.ascontiguousarray(hashes[at:at + (1 << 16)]).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("bits", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(compute, schema)


def close_pairs(nodes: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """All pairs ``a < b`` of the distinct ``bits`` at most ``radius`` bits apart."""
    cuts = np.linspace(0, 64, radius + 3).round().astype(int)
    segments = [((1 << int(b)) - (1 << int(a))) for a, b in zip(cuts, cuts[1:])]
    masks = [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(segments, 2)]
    members = nodes.select("bits", F.bit_count("bits").alias("ones"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared"))
        for i, m in enumerate(masks)])).alias("block"))

    # At most 65 population counts in a block, however many members it has.
    block = Window.partitionBy("block")
    before = F.coalesce(F.sum("count").over(block.orderBy("ones").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    near = block.orderBy("ones").rangeBetween(-radius, radius)
    levels = (members.groupBy("block", "ones").count()
              .withColumn("total", F.sum("count").over(block)).filter("total > 1")
              .withColumn("first", F.floor(before / tile))
              .withColumn("last", F.floor((before + F.col("count") - 1) / tile))
              .withColumn("from", F.min("first").over(near)).withColumn("to", F.max("last").over(near)))
    tiled = (members.join(levels, ["block", "ones"])
             .withColumn("tile", F.col("first") + F.pmod(F.xxhash64("bits"), F.col("last") - F.col("first") + 1))
             .withColumn("other", F.explode(F.sequence("from", "to"))))
    low, high = F.least("tile", "other"), F.greatest("tile", "other")
    pairs = (tiled.groupBy("block", low.alias("low"), high.alias("high"))
             .agg(F.collect_list(F.when(F.col("tile") == low, F.col("bits"))).alias("left"),
                  F.collect_list(F.when((F.col("tile") == high) & (low < high), F.col("bits"))).alias("right")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((0, 2), np.int64)]
            for same, left, right in zip(*(batch[c] for c in ("same", "left", "right"))):
                left = np.asarray(left.values, np.int64)
                right = left if same.as_py() else np.asarray(right.values, np.int64)
                for at in range(0, len(left), 256):
                    part = left[at:at + 256]
                    i, j = np.nonzero(np.bitwise_count((part[:, None] ^ right).view(np.uint64)) <= radius)
                    found.append(np.stack([part[i], right[j]], axis=1))
            a, b = np.concatenate(found).T
            a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (pairs.select((F.col("low") == F.col("high")).alias("same"), "left", "right")
            .mapInArrow(compare, "a long, b long").distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest ``root`` reachable from every ``node`` of ``links`` (a, b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(root, "a").filter("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stored(small.union(root).distinct(), "star-links")
        before, state = state, edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in ``radius`` bits or fewer are linked,
    and ``component_id`` is the smallest ``doc_id`` reachable by links. Null
    and wordless texts share the fingerprint zero.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    roots = components(close_pairs(prints.select("bits").distinct(), radius))
    rooted = prints.join(roots, F.col("bits") == F.col("node"), "left") \
        .select("doc_id", "bits", F.coalesce("root", "bits").alias("root"))
    # Written first, so that Spark may split a component that many documents share.
    smallest = stored(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "smallest-ids")
    return rooted.join(smallest, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest id of each component."""
    return without_ids(docs, near_duplicates(docs).filter("doc_id != component_id"))


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(table(spark, data_dir, "documents"))
