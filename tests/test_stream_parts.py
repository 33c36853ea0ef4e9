"""Streams keep late records and files that arrive in several parts. All rows
are made up for the tests."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from seqalert.plans import codon_tables, syslog
from seqalert.streaming import landing, sequences
from seqalert.streaming.runner import upsert_by_key

RECORDS = ("topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
           "key binary, value binary")


def record(offset, minute, text):
    return ("syslog.edge", 0, offset, datetime(2026, 1, 5, 12) + timedelta(minutes=minute), 1, None,
            bytearray(text.encode()))


def test_files_may_arrive_in_parts(spark, tmp_path):
    data, work = str(tmp_path / "data"), str(tmp_path / "work")
    spark.createDataFrame([("standard", 1, "Methionine\tM\tATG")], "table_name string, line_no int, value string") \
        .write.parquet(f"{data}/codon_table_rows.parquet")
    for n in (1, 2, 2):
        spark.createDataFrame([("c-1/web-1/messages-20260105-0001.log", n, f"2,1,x,web-1,a:,{n}")],
                              "file_name string, line_no bigint, value string") \
            .write.mode("append").parquet(f"{data}/log_file_lines.parquet")
        spark.createDataFrame([("a.fa", n, "ATG")], "file_name string, line_no bigint, line string") \
            .write.mode("append").parquet(f"{data}/seq_lines.parquet")
        landed = landing.log_file_lines_ingest(spark, data, work_dir=f"{work}-lines")
        counts = sequences.per_file_counts_upsert(spark, data, work_dir=f"{work}-counts")
    assert sorted(r.line_no for r in landed.collect()) == [1, 2]
    assert [(r.file_name, r.amino_acid, r.frame1) for r in counts.collect()] == [("a.fa", "Methionine", 2)]


def test_an_interrupted_merge_is_finished_by_its_replay(spark, tmp_path):
    table, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    before = spark.createDataFrame([(n, 1) for n in range(9)], "k int, n int")
    upsert_by_key(before, table, f"{staging}/0", ["k"], buckets=1)
    # The state after a stop between staging and the end of writing back.
    spark.createDataFrame([(n, 1 + (n == 0), 0) for n in range(9)], "k int, n int, bucket int").write.parquet(f"{staging}/1")
    spark.createDataFrame([(0, 2)], "k int, n int").withColumn("bucket", F.lit(0)).write.mode("overwrite") \
        .partitionBy("bucket").parquet(table)
    upsert_by_key(spark.createDataFrame([(0, 2)], "k int, n int"), table, f"{staging}/1", ["k"], buckets=1)
    assert sorted((r.k, r.n) for r in spark.read.parquet(table).collect()) == [(n, 1 + (n == 0)) for n in range(9)]


def test_alert_values_with_trailing_text_are_no_alerts(spark, tmp_path):
    values = ['{"crit":"2,x"}', '{"crit":"2,x"} junk', '{"a":"b"}] x', '{"a":"b"}} x', '{"a":"b"},{"c":"d"}', ' {" err":"}"} ']
    rows = [("alerts", *record(n, 0, v)[1:]) for n, v in enumerate(values)]
    spark.createDataFrame(rows, RECORDS).write.parquet(f"{tmp_path}/syslog_records.parquet")
    got = syslog.alert_topic_decode(spark, str(tmp_path)).collect()
    assert sorted((r.offset, r.label, r.line) for r in got) == [(0, "crit", "2,x"), (5, " err", "}")]


def test_quarantine_twice_adds_nothing(spark, sf0001, tmp_path):
    for job, key in ((syslog.malformed_syslog_quarantine, "offset"), (codon_tables.codon_table_validation, "line_no")):
        first = job(spark, sf0001, str(tmp_path / key)).count()
        assert first == job(spark, sf0001, str(tmp_path / key)).count() > 0
