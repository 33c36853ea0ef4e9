"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and all but the
last return the columns of ``documents``. :func:`run` writes every stage's
result to the shared work folder and reads it back for the next, so that a
lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqalert.llm.block_naming import without_duplicates
from seqalert.llm.packing import packed_pieces
from seqalert.llm.quality_classifier import of_good_quality
from seqalert.llm.secret_ledger import without_secrets
from seqalert.llm.simhash import without_near_duplicates
from seqalert.llm.storage import stored, table
from seqalert.runtime import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return of_good_quality(docs, table(spark, data_dir, "labels"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return without_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return without_secrets(docs, new_work_dir(spark, "secret-ledger"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into pieces of token ids and place them in training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
