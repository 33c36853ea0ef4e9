"""Job-level behaviour: idempotent landing, replaced backfills, and results
that do not depend on how the input is partitioned."""

from __future__ import annotations

from seqalert.plans import sequences, syslog
from seqalert.runtime import broadcast_if_small, spread_input
from seqalert.sources.tables import read_table

from conftest import rows_of


def test_sequence_ingest_rerun_adds_no_rows(spark, sf0001, work):
    first = sequences.sequence_lines_ingest(spark, sf0001, table_path=work).count()
    again = sequences.sequence_lines_ingest(spark, sf0001, table_path=work).count()
    distinct_keys = read_table(spark, sf0001, "seq_lines").select("file_name", "line_no").distinct().count()
    assert first == again == distinct_keys


def test_backfill_replaces_earlier_run_of_same_range(spark, sf0001, work):
    a = rows_of(syslog.alerts_backfill(spark, sf0001, output_root=work))
    b = rows_of(syslog.alerts_backfill(spark, sf0001, output_root=work))
    assert a == b and sum(a.values()) > 0


def test_report_independent_of_partitioning(spark, sf0001):
    base = rows_of(sequences.amino_acid_report_frame(spark, sf0001))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert rows_of(sequences.amino_acid_report_frame(spark, sf0001)) == base
        per_file = rows_of(sequences.amino_acid_report_per_file(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "31")
        assert rows_of(sequences.amino_acid_report_per_file(spark, sf0001)) == per_file
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_per_frame_counts_are_the_unpivoted_report(spark, sf0001):
    wide = {r.amino_acid: (r.frame1, r.frame2, r.frame3)
            for r in sequences.amino_acid_report_frame(spark, sf0001).collect()}
    per_frame = {(r.frame, r.amino_acid): r.n for r in sequences.counts_per_frame_frame(spark, sf0001).collect()}
    unpivoted = {(f, name): counts[f - 1] for name, counts in wide.items() for f in (1, 2, 3) if counts[f - 1]}
    assert per_frame == unpivoted


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    base = rows_of(syslog.severity_by_day(spark, sf0001))
    times = rows_of(syslog.syslog_event_time(spark, sf0001))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert rows_of(syslog.severity_by_day(spark, sf0001)) == base
        assert rows_of(syslog.syslog_event_time(spark, sf0001)) == times
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_input_is_spread_only_when_asked(spark, sf0001):
    lines = read_table(spark, sf0001, "seq_lines")
    assert spread_input(lines).rdd.getNumPartitions() == lines.rdd.getNumPartitions()
    try:
        spark.conf.set("spark.seqalert.input.partitions", "5")
        assert spread_input(lines).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset("spark.seqalert.input.partitions")


def test_broadcast_is_bounded_by_bytes(spark):
    names = spark.createDataFrame([("x" * 1000,), (None,)], "name string")
    assert "broadcast" in broadcast_if_small(names, 2000)._jdf.queryExecution().logical().toString()
    assert broadcast_if_small(names, 900) is names
