"""Text file sources and sinks: FASTA lines, codon table files, report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seqalert.functions.formats import format_report_line, format_tuple_line
from seqalert.functions.codons import FRAMES


def scan_sequence_lines(spark: SparkSession, path: str) -> DataFrame:
    """FASTA files (a file, a folder with its subfolders, or a glob) as plain text, one ``line`` per row.

    Headers are not special. Spark splits on LF, CRLF and CR.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path).withColumnRenamed("value", "line")


def read_codon_table_file(spark: SparkSession, path: str, table_name: str | None = None) -> DataFrame:
    """A codon table file as ``table_name, line_no, value`` rows.

    The file is read whole (it is tiny) so that each row keeps its 1-based
    line number, which decides the winner when a codon is listed twice.
    Sequence files are never read this way.
    """
    whole = spark.read.text(path, wholetext=True)
    name = F.lit(table_name) if table_name else F.col("_metadata.file_path")
    rows = whole.select(name.alias("table_name"),
                        F.posexplode(F.split(F.col("value"), r"\r\n?|\n")).alias("pos", "value"))
    # A trailing newline ends the last row; it does not start an empty one.
    last = F.max("pos").over(Window.partitionBy("table_name"))
    return (rows.withColumn("last", last)
            .where(~((F.col("pos") == F.col("last")) & (F.col("value") == "")))
            .select("table_name", (F.col("pos") + 1).cast("int").alias("line_no"), "value"))


def load_codon_table(spark: SparkSession, path: str, layout: str = "tolerant") -> DataFrame:
    """A codon table file as ``line_no, codon, amino_acid`` entries (one per
    listed codon, duplicates not yet resolved; see ``dedupe_codon_table``)."""
    from seqalert.operators.codon_table import codon_entries
    return codon_entries(read_codon_table_file(spark, path, "file"), layout).drop("table_name")


def ingest_log_files(spark: SparkSession, directory: str, max_files: int | None = None) -> DataFrame:
    """A stream of ``file_name, value`` lines from the log files that land in ``directory`` or below it.

    ``file_name`` is the path below ``directory``. Each new file is read once;
    lines appended to a file already read are not seen, so rotated (closed)
    files are what should land there. ``max_files`` bounds a micro-batch.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(directory).toUri().getPath().rstrip("/") + "/"
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Paths come percent-encoded, but with a plain "+".
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substring(path, F.instr(path, root) + len(root), F.length(path))
    return reader.text(directory).select(below.alias("file_name"), "value")


def frame_report_lines(wide: DataFrame) -> DataFrame:
    """``line_no, text``: the wide report's file lines, numbered in byte order of name."""
    text = format_report_line(F.col("amino_acid"), F.col("frame1"), F.col("frame2"), F.col("frame3"))
    # The report has one row per amino-acid name (tens of rows), so a global
    # ordering window is over a tiny frame.
    return wide.select(F.row_number().over(Window.orderBy("amino_acid")).cast("int").alias("line_no"),
                       text.alias("text"))


def write_frame_report(wide: DataFrame, path: str) -> None:
    """Write the wide report as one headerless tab-separated text file, sorted by
    name in byte order. Fails if ``path`` exists."""
    text = format_report_line(F.col("amino_acid"), F.col("frame1"), F.col("frame2"), F.col("frame3"))
    (wide.repartition(1).sortWithinPartitions("amino_acid").select(text.alias("value"))
     .write.mode("errorifexists").text(path))


def frame_tuple_lines(per_frame: DataFrame) -> DataFrame:
    """``frame, text`` with text ``(name,n)`` for each per-frame count."""
    return per_frame.select("frame", format_tuple_line(F.col("amino_acid"), F.col("n")).alias("text"))


def write_counts_per_frame(per_frame: DataFrame, prefix: str) -> list[str]:
    """Write ``<prefix>_RF1``, ``_RF2`` and ``_RF3``, one ``(name,n)`` line per row.

    ``per_frame`` is the small aggregate; it is written once, partitioned by
    frame, and each frame's folder is then renamed into place, so the large
    input is scanned once for all three outputs.
    """
    lines = frame_tuple_lines(per_frame)
    staging = f"{prefix}__frames"
    lines.repartition("frame").write.mode("errorifexists").partitionBy("frame").text(staging)
    spark = per_frame.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    outputs = []
    for f in FRAMES:
        src = jvm.org.apache.hadoop.fs.Path(f"{staging}/frame={f}")
        dst = jvm.org.apache.hadoop.fs.Path(f"{prefix}_RF{f}")
        fs = src.getFileSystem(conf)
        if fs.exists(dst):
            raise FileExistsError(f"{prefix}_RF{f} already exists")
        if fs.exists(src):
            fs.rename(src, dst)
        else:
            fs.mkdirs(dst)
            fs.create(jvm.org.apache.hadoop.fs.Path(f"{prefix}_RF{f}/_SUCCESS")).close()
        outputs.append(f"{prefix}_RF{f}")
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    # The staging folder was created by this call; only it is removed.
    staging_path.getFileSystem(conf).delete(staging_path, True)
    return outputs
