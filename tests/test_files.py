"""Text file sources: FASTA lines, codon table files and a folder of log files."""

from __future__ import annotations

from seqalert.operators.codon_table import dedupe_codon_table
from seqalert.sources import files
from seqalert.streaming.runner import run_micro_batches, run_until_caught_up


def test_scan_sequence_lines_splits_all_line_endings(spark, tmp_path):
    path = tmp_path / "a.fa"
    path.write_bytes(b">hdr\r\nACGT\r\nTTT\nGGG")
    assert [r.line for r in files.scan_sequence_lines(spark, str(path)).collect()] == [">hdr", "ACGT", "TTT", "GGG"]


def test_load_codon_table_file_layouts(spark, tmp_path):
    path = tmp_path / "codons.txt"
    path.write_text("First \tF\tAAA, CCC \nLater\tL\tAAA\nValine\t\tV \tGTT, GTC\n\n")
    tolerant = files.load_codon_table(spark, str(path), "tolerant")
    assert sorted((r.line_no, r.codon) for r in tolerant.collect()) == [
        (1, "AAA"), (1, "CCC"), (2, "AAA"), (3, "GTC"), (3, "GTT")]
    lookup = {r.codon: r.amino_acid for r in dedupe_codon_table(tolerant).collect()}
    assert lookup == {"AAA": "Later", "CCC": "First", "GTT": "Valine", "GTC": "Valine"}
    positional = {r.codon: r.amino_acid for r in
                  dedupe_codon_table(files.load_codon_table(spark, str(path), "positional")).collect()}
    assert positional == {"AAA": "Later", "CCC": "First", "V": "Valine"}


def test_ingest_log_files_reads_each_new_file_once(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    (logs / "messages-1.log").write_text("3,1,Jan 05 09:00:00,h,t:,one\n6,1,Jan 05 09:00:01,h,t:,two\n")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_until_caught_up(run_micro_batches(files.ingest_log_files(spark, str(logs)), "parquet", ck,
                                          path=out, available_now=True))
    (logs / "messages-2.log").write_text("2,1,Jan 05 09:00:02,h,t:,three\n")
    run_until_caught_up(run_micro_batches(files.ingest_log_files(spark, str(logs)), "parquet", ck,
                                          path=out, available_now=True))
    assert sorted(r.value[-3:] for r in spark.read.parquet(out).collect()) == ["one", "ree", "two"]
