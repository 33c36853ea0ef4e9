"""Session-level helpers shared by the jobs: session builder, the shared work
folder, and size-checked broadcasting."""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookups and dimension tables up to this size are broadcast; anything larger
# goes through a shuffle join instead.
BROADCAST_MAX_BYTES = 64_000_000
# What a value takes beside its own bytes.
VALUE_OVERHEAD = 16
INPUT_PARTITIONS = "spark.seqalert.input.partitions"


def build_session(app_name: str = "seqalert", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session configured the way the jobs expect.

    AQE re-plans joins and coalesces partitions at run time, skewed shuffle
    partitions are split, and streaming state lives in RocksDB so that large
    deduplication state spills to disk instead of the JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.shuffle.compress", "true")
        .config("spark.io.compression.codec", "zstd")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset and
    Spark runs in local mode is a private folder created (and registered as
    the checkpoint dir); on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="seqalert-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below :func:`work_root` and read back, for a result that
    several later steps use: it is computed once, and a lost executor costs no
    more than reading it again."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast join for ``df`` only after checking the size of its values.

    The check is one sum over a table that is expected to be small (a codon
    lookup, a file catalogue). Above ``max_bytes`` the frame is returned as is
    and Spark plans a shuffle join; AQE may still broadcast it if the runtime
    size turns out small.
    """
    widths = (F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + VALUE_OVERHEAD for c in df.columns)
    size = df.agg(F.sum(reduce(add, widths))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def spread_input(df: DataFrame) -> DataFrame:
    """Deal the rows out over as many partitions as the session setting
    ``spark.seqalert.input.partitions`` says; without it, leave them as read.

    A table of one Parquet row group is read by one task, which would then cut
    every line into tokens on one core. Set it for such tables only: it costs a
    shuffle of the input.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def delete_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself and no longer reads."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def append_new_rows(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append to the Parquet table at ``path`` the rows whose keys it lacks, so
    that a repeated run adds nothing."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        known = spark.read.schema(rows.schema).parquet(path).select(*keys)
        rows = rows.join(known, keys, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a directory on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
