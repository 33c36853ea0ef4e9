"""Running micro-batch streams and the idempotent sinks they write to.

Every stream has a checkpoint, so a restart resumes from the last committed
micro-batch. Output written from ``foreachBatch`` stays exactly once even
though a batch may be replayed after a failure: :func:`upsert_writer` merges
each batch into a table keyed by some columns (update- and complete-mode
aggregates, per-file counts), replacing the rows of the keys it carries, so
replaying the merge leaves the same table; jobs that write per-batch folders
name them ``batch_id=<n>`` and overwrite them, so a replay replaces its own
earlier attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqalert.runtime import delete_written, path_exists

DEFAULT_INTERVAL_MS = 5000


def start_stream(df: DataFrame, checkpoint: str, *, fmt: str | None = None, path: str | None = None,
                 foreach_batch: Callable[[DataFrame, int], None] | None = None,
                 output_mode: str = "append", interval_ms: int = DEFAULT_INTERVAL_MS,
                 available_now: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Start a stream every ``interval_ms`` of processing time, or, with
    ``available_now``, over everything available now and then stop."""
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    elif fmt:
        w = w.format(fmt)
        if path:
            w = w.option("path", path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(
        processingTime=f"{interval_ms} milliseconds")
    return w.start()


def run_micro_batches(df: DataFrame, sink: str, checkpoint: str, interval_ms: int = DEFAULT_INTERVAL_MS,
                      path: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Run a stateless, append-only stream into ``sink`` (a format such as
    ``parquet``, ``json`` or ``kafka``) every ``interval_ms`` until stopped."""
    return start_stream(df, checkpoint, fmt=sink, path=path, interval_ms=interval_ms,
                        available_now=available_now)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


UPSERT_BUCKETS = 64


def upsert_by_key(updates: DataFrame, table: str, staging: str, keys: Sequence[str],
                  buckets: int = UPSERT_BUCKETS) -> None:
    """Merge ``updates`` into the Parquet ``table``: every existing row whose
    ``keys`` appear in ``updates`` is replaced by the update rows of that key.

    The table is partitioned into hash buckets of the keys. Only buckets the
    updates fall into are read (partition pruning); the merged buckets are
    staged, then written back with dynamic partition overwrite, so untouched
    buckets are not rewritten. Running the same merge twice gives the same
    table, which makes a replayed micro-batch harmless.
    """
    spark = updates.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    new = updates.withColumn("bucket", bucket)

    def write_buckets(df: DataFrame) -> None:
        (df.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(table))

    if not path_exists(spark, table):
        write_buckets(new)
        return
    touched = new.select("bucket").distinct()
    # At most ``buckets`` rows: a proven bound for the broadcast.
    # With a schema, the empty folder of an interrupted first merge reads as no rows.
    current = spark.read.schema(new.schema).parquet(table).join(F.broadcast(touched), "bucket", "left_semi")
    kept = current.join(new.select(*keys).distinct(), list(keys), "left_anti")
    # Stage first: the table cannot be overwritten while it is being read. A
    # finished copy was left by a merge that stopped while writing back; the
    # table may lack buckets then, so that copy is used as it is.
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        kept.unionByName(new).write.mode("overwrite").parquet(staging)
    write_buckets(spark.read.parquet(staging))
    # The staging copy was written by this merge and is no longer read.
    delete_written(spark, staging)


def upsert_writer(table: str, keys: Sequence[str],
                  transform: Callable[[DataFrame, int], DataFrame] | None = None
                  ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each batch into ``table`` by ``keys``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = (transform(batch, batch_id) if transform else batch).persist()
        # Stateful streams run extra batches that only advance the watermark;
        # an empty update changes nothing and is not merged.
        if not out.isEmpty():
            upsert_by_key(out, table, f"{table}__staging/batch_id={batch_id}", keys)
        out.unpersist()
    return write


def read_upserted(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The merged table, without its bucket column; empty before the first merge."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).drop("bucket")
