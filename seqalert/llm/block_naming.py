"""Exact deduplication by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes. Equal blocks get the
same integer name and different blocks never share one: blocks are dealt into
buckets by a hash, and inside its bucket a block is numbered by its position
in the sorted list of distinct blocks. Adjacent names are then paired and the
pairs named in the same way, level by level, until each document has a single
name. Two documents of equally many blocks have the same last name exactly
when their texts are identical; no step trusts a hash to tell texts apart.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqalert.llm.storage import stored, table
from seqalert.runtime import broadcast_if_small

BLOCK_BYTES = 16384
BUCKET_BITS = 64
DOCUMENT = ["doc_id", "text_sha256", "n_blocks"]


def _named(rows: DataFrame, bucket_bits: int) -> DataFrame:
    """Replace the column ``value`` by its collision-free integer ``name``.

    A bucket holding one distinct value needs no look-up: its number is 0. The
    buckets that hold more are written to a table first, so that Spark sees
    its size, nearly always zero rows, before joining the values to it.
    """
    rows = rows.withColumn("bucket", F.shiftright(F.xxhash64("value"), 64 - bucket_bits))
    crowded = (rows.groupBy("bucket").agg(F.collect_set("value").alias("values"))
               .filter(F.size("values") > 1)
               .select("bucket", F.posexplode(F.array_sort("values")).alias("number", "value")))
    return (rows.join(stored(crowded, "crowded-buckets"), ["bucket", "value"], "left")
            .withColumn("name", F.struct("bucket", F.coalesce("number", F.lit(0)).alias("number")))
            .drop("bucket", "number", "value"))


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
                   bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256``, ``n_blocks``, ``name``.

    A null text counts as empty, which is one empty block. Rows that repeat
    both the id and the text are one document. Other columns are not read.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    n_blocks = F.greatest(F.lit(1), F.ceil(F.length("data") / block_bytes)).cast("int")
    blocks = (docs.select("doc_id", data.alias("data"))
              .select("doc_id", F.sha2("data", 256).alias("text_sha256"), n_blocks.alias("n_blocks"),
                      F.posexplode(F.transform(
                          F.sequence(F.lit(0), n_blocks - 1),
                          lambda i: F.substring(F.col("data"), i * block_bytes + 1, F.lit(block_bytes))))
                      .alias("position", "value")))
    names = stored(_named(blocks, bucket_bits), "block-names")
    done, width = [], 1
    while True:
        done.append(names.filter(F.col("n_blocks") <= width).select(*DOCUMENT, "name").distinct())
        names = names.filter(F.col("n_blocks") > width)
        if names.isEmpty():
            return reduce(DataFrame.unionAll, done)
        half = F.col("position") % 2
        nothing = F.struct(F.lit(0).cast("long").alias("bucket"), F.lit(-1).alias("number"))
        pairs = (names.groupBy(*DOCUMENT, F.floor(F.col("position") / 2).cast("int").alias("position"))
                 .agg(F.max(F.when(half == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(half == 1, F.col("name"))), nothing).alias("right"))
                 .select(*DOCUMENT, "position", F.struct("left", "right").alias("value")))
        names = stored(_named(pairs, bucket_bits), "pair-names")
        width *= 2


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
                     bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Mark, in every group of identical texts, the row with the largest id.

    Returns ``doc_id``, ``keep_id`` (the id that stays), ``group_size``,
    ``kept`` and ``text_sha256``. Null texts equal empty ones. An empty table
    gives an empty result.
    """
    names = stored(document_names(docs, block_bytes, bucket_bits), "document-names")
    groups = names.groupBy("n_blocks", "name").agg(F.max("doc_id").alias("keep_id"),
                                                   F.count(F.lit(1)).alias("group_size"))
    # Written first, so that Spark may split a text that many documents share.
    groups = stored(groups, "text-groups")
    return names.join(groups, ["n_blocks", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that a document of a larger id also has.

    Rows that repeat both an id and a text are one document and stay or go
    together; different texts that share an id are judged each by itself.
    """
    dropped = stored(exact_duplicates(docs).filter(~F.col("kept")).select(
        F.col("doc_id").alias("dropped_id"), F.col("text_sha256").alias("dropped_text")), "dropped-texts")
    same_text = F.sha2(F.coalesce(docs["text"], F.lit("")), 256) == dropped["dropped_text"]
    # Few rows go, as a rule; sent to every executor, they spare a shuffle of all texts.
    return docs.join(broadcast_if_small(dropped), (docs["doc_id"] == dropped["dropped_id"]) & same_text, "left_anti")


def documents_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical texts among all documents."""
    return exact_duplicates(table(spark, data_dir, "documents"))
