"""Physical plan checks: single scans, broadcast lookups, pruned columns,
pushed filters, and no Python evaluation in the hot path."""

from __future__ import annotations

from pyspark.sql import functions as F

from seqalert.plans import sequences, syslog


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_scans_lines_once_and_broadcasts_lookup(spark, sf0001):
    df = sequences.amino_acid_report_frame(spark, sf0001)
    text = formatted(df)
    assert text.count("seq_lines.parquet") == 1
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<line:string>" in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_per_frame_counts_scan_once(spark, sf0001):
    text = formatted(sequences.counts_per_frame_frame(spark, sf0001))
    assert text.count("seq_lines.parquet") == 1


def test_backfill_range_reaches_the_scan(spark, sf0001):
    text = formatted(syslog.alerts_between(spark, sf0001, "2026-01-01T00:00:00Z", "2026-01-08T00:00:00Z"))
    assert "GreaterThanOrEqual(timestamp" in text and "LessThan(timestamp" in text


def test_alert_rule_prunes_to_needed_columns(spark, sf0001):
    df = syslog.filter_by_severity(spark, sf0001)
    text = formatted(df)
    assert "key:binary" not in text and "timestampType" not in text


def test_host_rollup_aggregates_before_shuffle(spark, sf0001):
    text = formatted(syslog.alerts_per_host(spark, sf0001))
    assert "partial_count" in text


def test_tokens_are_cut_from_evenly_dealt_lines(spark, make_tables):
    # All long lines lie together, as in a file of transcripts.
    rows = [("a.fa", n, "ACGT" * (500 if n < 200 else 1)) for n in range(2000)]
    data_dir = make_tables(seq_lines=rows, codon_table_rows=[("standard", 1, "Valine\tV\tGTT, GTC")])
    for job in (sequences.split_all_frames, sequences.flag_codons):
        tokens = [r["count"] for r in job(spark, data_dir).groupBy(F.spark_partition_id()).count().collect()]
        assert len(tokens) == 8 and max(tokens) < 2 * sum(tokens) / 8
