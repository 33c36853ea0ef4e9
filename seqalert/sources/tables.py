"""Readers for the landed tables, with explicit schemas.

Each table is a Parquet dataset ``<data_dir>/<name>.parquet`` (one file or a
folder of files). Batch reads let Catalyst prune columns and push filters into
the scan; stream reads pick up new files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seqalert.runtime import is_directory

SEQ_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("assembly", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

SEQ_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CODON_TABLE_ROWS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# The record schema of Spark's Kafka source.
SYSLOG_RECORDS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

PUBLISHED_ALERTS_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

LOG_FILE_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "seq_files": SEQ_FILES_SCHEMA,
    "seq_lines": SEQ_LINES_SCHEMA,
    "codon_table_rows": CODON_TABLE_ROWS_SCHEMA,
    "syslog_records": SYSLOG_RECORDS_SCHEMA,
    "published_alerts": PUBLISHED_ALERTS_SCHEMA,
    "log_file_lines": LOG_FILE_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one landed table: every new Parquet file is picked up once.

    A table stored as a single file is streamed from its folder with a file
    name filter, since the file source only watches folders.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
