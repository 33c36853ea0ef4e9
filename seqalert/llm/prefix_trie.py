"""The prefix trie of conversations, totalled by parallel tree contraction.

Conversations that open with the same turns share a path from the root, so the
trie shows how much text a prefix cache saves. Its nodes are found without
walking it: a prefix is named by the exclusive-or of 128-bit hashes of its
turns and their positions, a running aggregate that needs no join.

Totals over subtrees come from contracting the tree in join rounds. A round
rakes all leaves, adding them to their parents, and compresses chains of only
children by cutting out nodes no two of which are neighbours, so that a deep
chain takes as many rounds as its length has digits. Each node cut out of a
chain remembers its child; following these links adds up the totals afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqalert.llm.storage import stored, table

#: Conversations whose number differs only within such a group share their opening.
GROUP = 20
# Longest runs of turns and ranges of conversations that one task handles as a group.
BLOCK_TURNS = 4096
RANGE_IDS = 65536
WORD = r"[^\x20\x09-\x0D]+"


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` from 1, the turn's hashes ``a`` and ``b``, and its ``words``.

    Turns are ordered by ``turn``, nulls first, and ties by role and text. Null
    roles and texts count as empty. Rows without a ``conv_id`` are left out. The
    table is sorted as a whole, so that one long conversation spreads over many
    tasks.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    rows = (conversations.filter("conv_id IS NOT NULL").select("conv_id", "turn", role, text)
            .withColumn("copy", F.monotonically_increasing_id()))
    order = ["turn", "role", "text", "copy"]
    rows = stored(rows.repartitionByRange("conv_id", *order).select(
        "*", F.spark_partition_id().alias("part"), F.xxhash64("role", "text").alias("a"),
        F.xxhash64("text", F.lit(1), "role").alias("b"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")),
        "sorted-turns")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(rows.groupBy("conv_id", "part").count().select(
        "conv_id", "part", F.sum("count").over(earlier).alias("before")).filter("before IS NOT NULL"), "turns-before")
    position = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order))
    return (rows.withColumn("position", position.cast("long")).join(before, ["conv_id", "part"], "left")
            .select("conv_id", (F.col("position") + F.coalesce("before", F.lit(0))).alias("position"), "a", "b", "words"))


def with_shared_openings(turns: DataFrame, group: int = GROUP) -> tuple[DataFrame, DataFrame]:
    """Let conversations of a group open with the same turns.

    Of conversation c, the first h turns are replaced by those of the group's
    first conversation, c - c % ``group``; h is the CRC-32 of c's number, modulo
    4. Returns the turns with their new ``depth``, and the conversations with
    their new number of turns, ``length``, which may be zero.
    """
    h = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4
    first = F.col("conv_id") - F.col("conv_id") % group
    sizes = stored(turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("own")), "conversation-sizes")
    convs = sizes.withColumns({"h": h, "first": first}).join(
        sizes.select(F.col("conv_id").alias("first"), F.col("own").alias("opening")), "first", "left")
    opening = F.least("h", F.coalesce("opening", F.lit(0)))
    convs = stored(convs.select("conv_id", "first", "h", opening.alias("opening"),
                                (opening + F.greatest(F.col("own") - F.col("h"), F.lit(0))).alias("length")), "conversations")
    openings = (turns.filter((F.col("position") <= 3) & (first == F.col("conv_id"))).withColumnRenamed("conv_id", "first")
                .join(convs, "first").filter("position <= h").withColumn("depth", F.col("position")))
    own = turns.join(convs, "conv_id").filter("position > h").withColumn("depth", F.expr("position - h + opening"))
    columns = ["conv_id", "depth", "length", "a", "b", "words"]
    return openings.select(columns).union(own.select(columns)), convs.select("conv_id", "length")


def prefixes(turns: DataFrame) -> DataFrame:
    """Add ``x`` and ``y``, the name of the turns up to each, and ``up_x`` and ``up_y``, without it."""
    names = {"x": F.xxhash64("depth", "a", "b"), "y": F.xxhash64("b", "a", "depth")}
    turns = stored(turns.select("conv_id", "depth", "length", "words", F.floor(F.col("depth") / BLOCK_TURNS).alias("block"),
                                *[h.alias(f"turn_{c}") for c, h in names.items()]), "turns")
    # Only conversations longer than a block have something to carry over.
    blocks = turns.filter(F.col("length") >= BLOCK_TURNS).groupBy("conv_id", "block").agg(
        *[F.bit_xor(f"turn_{c}").alias(c) for c in names])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored(blocks.select("conv_id", "block", *[F.bit_xor(c).over(earlier).alias(f"carry_{c}") for c in names])
                     .filter("carry_x IS NOT NULL"), "carried")
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (turns.select("*", *[F.bit_xor(f"turn_{c}").over(so_far).alias(c) for c in names])
            .join(carried, ["conv_id", "block"], "left")
            .withColumns({c: F.col(c).bitwiseXOR(F.coalesce(f"carry_{c}", F.lit(0))) for c in names})
            .select("conv_id", "depth", "length", "words", "x", "y",
                    *[F.col(c).bitwiseXOR(F.col(f"turn_{c}")).alias(f"up_{c}") for c in names]))


def _id_digests(ends: DataFrame) -> DataFrame:
    """For each ``key``, the SHA-256 of its ids as decimals in ascending order.

    Ids are first joined within ranges, each of bounded size; the digest then
    reads the ranges of a key one after another and never holds a whole list.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ranges = (ends.groupBy("key", F.floor(F.col("conv_id") / RANGE_IDS).alias("range")).agg(ids.alias("ids"))
              .repartition("key").sortWithinPartitions("key", "range"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([key], pa.string()), pa.array([state.hexdigest()])],
                                              names=["key", "ends_sha256"])

        for batch in batches:
            done = []
            for this, part in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if this == key:
                    state.update(b"," + part.encode())
                    continue
                if state:
                    done.append(row())
                key, state = this, sha256(part.encode())
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if state:
            yield row()

    return ranges.select("key", "ids").mapInArrow(digest, "key string, ends_sha256 string")


def subtree_totals(tree: DataFrame, weights: list[str]) -> DataFrame:
    """Sum ``weights`` over the subtree of every ``node``, itself included.

    ``tree`` has a row per node with its ``parent``, null for a root. Both are
    structs with a field ``depth`` that grows from parent to child. Gives an
    empty result for an empty tree.
    """
    bits = ((tree.agg(F.max("node.depth")).first()[0] or 0).bit_length()) or 1
    contracted = []
    for step in count():
        kids = tree.groupBy("parent").agg(F.count(F.lit(1)).alias("n_kids"), F.min("node").alias("kid"))
        tree = stored(tree.join(kids.withColumnRenamed("parent", "node"), "node", "left"), "tree")
        leaf = F.col("n_kids").isNull()

        def bit(node: str) -> Column:
            return F.shiftright(F.col(node)["depth"], step % bits) % 2

        # Of two neighbours at most one is cut out: its bit is set and its parent's is not.
        cut = F.coalesce((F.col("n_kids") == 1) & (bit("node") == 1) & (bit("parent") == 0), F.lit(False))
        contracted.append(tree.filter(leaf | cut).select("node", F.col("kid").alias("next"), *weights))
        if tree.filter(~leaf).isEmpty():
            break
        moved = tree.filter(cut).select(F.col("kid").alias("node"), F.col("parent").alias("grandparent"))
        rest = tree.filter(~cut).join(moved, "node", "left").withColumn("parent", F.coalesce("grandparent", "parent"))
        gains = (rest.filter(leaf).select("parent", *weights).union(tree.filter(cut).select("parent", *weights))
                 .groupBy(F.col("parent").alias("node")).agg(*[F.sum(w).alias(f"gained_{w}") for w in weights]))
        tree = rest.filter(~leaf).join(gains, "node", "left").select(
            "node", "parent", *[(F.col(w) + F.coalesce(f"gained_{w}", F.lit(0))).alias(w) for w in weights])
    totals = stored(reduce(DataFrame.union, contracted), "contracted")
    while not totals.filter("next IS NOT NULL").isEmpty():
        below = totals.select(F.col("node").alias("next"), F.col("next").alias("after"), *[F.col(w).alias(f"below_{w}") for w in weights])
        totals = stored(totals.join(below, "next", "left").select(
            "node", F.col("after").alias("next"), *[(F.col(w) + F.coalesce(f"below_{w}", F.lit(0))).alias(w) for w in weights]),
            "expanded")
    return totals.drop("next")


def prefix_trie(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0.

    ``turns`` and ``convs`` are as :func:`with_shared_openings` returns them. A
    node's ``conv_id`` is the smallest conversation starting with it. No
    conversations give no nodes.
    """
    none = F.lit(0).cast("long")
    root = convs.select("conv_id", none.alias("depth"), "length", *[none.alias(c) for c in ("words", "x", "y", "up_x", "up_y")])
    members = stored(prefixes(turns).unionByName(root).withColumn(
        "key", F.concat_ws(".", "depth", F.hex("x"), F.hex("y"))), "members")
    up = F.when(F.col("depth") > 0, F.concat_ws(".", F.col("depth") - 1, F.hex("up_x"), F.hex("up_y")))
    nodes = stored(members.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.max("words").alias("words"), F.max(up).alias("up")), "nodes")
    parents = nodes.select(F.col("key").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(nodes.join(parents, "up", "left").withColumns({
        "node": F.struct("conv_id", "depth"),
        "parent": F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"),
                                                      (F.col("depth") - 1).alias("depth")))}), "linked-nodes")
    kids = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(kids, "node", "left").fillna(0, ["n_children"]), "nodes-with-children")
    totals = subtree_totals(nodes.select(
        "node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ends = _id_digests(members.filter("depth = length").select("key", "conv_id"))
    return nodes.join(totals, "node").join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversations_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations, with openings shared in groups."""
    return prefix_trie(*with_shared_openings(numbered_turns(table(spark, data_dir, "conversations"))))
