"""Intermediate tables in the cluster's shared folder, and id-based row removal."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqalert.runtime import broadcast_if_small, new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs no more than rereading,
    and tells Spark the table's real size before it plans the next join.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(column: str | Column, folds: int) -> Column:
    """A row's fold: CRC-32 of the id written as text, modulo ``folds``."""
    column = F.col(column) if isinstance(column, str) else column
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``."""
    dropped = broadcast_if_small(stored(dropped.select("doc_id"), "dropped-ids"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def tokenizer_file(name: str, path: str | None = None) -> str:
    """``path``, or else the file ``name`` in the folder ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)
