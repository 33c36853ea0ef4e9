"""Reports and alerts from text files give hand-counted results."""

from __future__ import annotations

import pytest

from seqalert.__main__ import main
from seqalert.plans import text_files

CODONS = "Arginine\tR\tAGG, CGC\nLeucine\tL\tCTT, TTA\nSerine\tS\tAGC\nStop\tO\tTGA, TAG\nTyrosine\tY\tTAT\n"


def lines_below(path):
    return sorted(x for p in path.glob("part-*") for x in p.read_text().splitlines())


def test_reports_of_a_fasta_file(spark, tmp_path):
    fasta, codons = tmp_path / "a.fa", tmp_path / "codons.txt"
    fasta.write_text(">one\nAGGTGACACCGCAAGCCTTATATTAGC\n")
    codons.write_text(CODONS)
    assert main(["amino_acid_report_of_files", str(fasta), str(tmp_path / "out"), "--codon-table", str(codons)]) == 0
    assert lines_below(tmp_path / "out/report") == [
        "Arginine\t2\t0\t0", "Leucine \t0\t2\t1", "Serine  \t1\t1\t0", "Stop    \t1\t0\t1", "Tyrosine\t1\t0\t1"]
    text_files.amino_acid_counts_of_files(spark, str(fasta), str(tmp_path / "n"), str(codons))
    assert lines_below(tmp_path / "n_RF2") == ["(Leucine,2)", "(Serine,1)"]


def test_alerts_of_a_log_folder_go_on_with_new_files(spark, tmp_path):
    logs = tmp_path / "logs"
    (logs / "day 1+2%").mkdir(parents=True)
    # Made-up log lines.
    (logs / "1.log").write_text("2,1,Jan 05 09:00:00,h,t:,one\n6,1,Jan 05 09:00:01,h,t:,two\n\n")
    out = str(tmp_path / "out")
    first = text_files.syslog_alerts_of_folder(spark, str(logs), out)
    assert [tuple(r) for r in first.collect()] == [("1.log", '{"crit":"2,1,Jan 05 09:00:00,h,t:,one"}')]
    (logs / "day 1+2%" / "é.log").write_text("0,1,Jan 05 09:00:02,h,t:,three\n")
    again = text_files.syslog_alerts_of_folder(spark, str(logs), out)
    assert sorted((r.file_name, r.value.rsplit(",", 1)[1]) for r in again.collect()) == [
        ("1.log", 'one"}'), ("day 1+2%/é.log", 'three"}')]


def test_both_reports_of_a_folder_refuse_to_overwrite(spark, tmp_path):
    (tmp_path / "fasta/new").mkdir(parents=True)
    (tmp_path / "fasta/a.fa").write_bytes(b"AGGTGA\rAGG\r\n")
    (tmp_path / "fasta/new/b.fa").write_text("AGG\n")
    codons, out = tmp_path / "codons.txt", str(tmp_path / "out")
    codons.write_text(CODONS)
    for fasta in (f"{tmp_path}/fasta", f"{tmp_path}/fasta/*"):
        out += "x"
        rows = text_files.amino_acid_reports_of_files(spark, fasta, out, str(codons)).collect()
        assert {r.amino_acid: tuple(r)[1:] for r in rows} == {"Arginine": (3, 0, 0), "Stop": (1, 0, 0)}
        assert lines_below(tmp_path / out / "counts_RF1") == ["(Arginine,3)", "(Stop,1)"]
    with pytest.raises(Exception, match="(?i)exists"):
        text_files.amino_acid_reports_of_files(spark, fasta, out, str(codons))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        text_files.amino_acid_reports_of_files(spark, fasta, f"{out}x", f"{tmp_path}/missing.txt")
