"""Sequence edge cases on small hand-written lines and codon tables."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from seqalert.functions.codons import AMINO_ACID_NAMES, standard_code
from seqalert.operators import codon_table as ct
from seqalert.operators.tokens import split_all_frames, split_codons
from seqalert.plans import sequences

# The standard code written as codon table rows, with stray spaces as in real files.
STANDARD_ROWS = []
_by_name: dict[str, list[str]] = {}
for _codon, _name in standard_code():
    _by_name.setdefault(_name, []).append(_codon)
_letters = {v: k for k, v in AMINO_ACID_NAMES.items()}
for _i, (_name, _codons) in enumerate(sorted(_by_name.items()), start=1):
    STANDARD_ROWS.append(("standard", _i, f"{_name} \t{_letters[_name]}\t{', '.join(_codons)} "))

# The same table with the Valine row in the original program's doubled-tab layout.
LEGACY_ROWS = [("standard_legacy", i, v.replace("Valine \tV\t", "Valine\t\tV \t"))
               for _, i, v in STANDARD_ROWS]


def lines_table(*lines):
    return [("f.fa", i, line) for i, line in enumerate(lines, start=1)]


def report(spark, make_tables, lines, rows=STANDARD_ROWS, **kw):
    data = make_tables(seq_lines=lines_table(*lines), codon_table_rows=rows + LEGACY_ROWS)
    df = sequences.amino_acid_report_frame(spark, data, **kw)
    return {r.amino_acid: (r.frame1, r.frame2, r.frame3) for r in df.collect()}


def test_worked_example(spark, make_tables):
    got = report(spark, make_tables, ["AGGTGACACCGCAAGCCTTATATTAGC"])
    assert len(got) == 15
    assert got["Arginine"] == (2, 0, 0)
    assert got["Leucine"] == (0, 2, 1)
    assert got["Valine"] == (0, 0, 1)


def test_worked_example_positional_has_no_valine(spark, make_tables):
    got = report(spark, make_tables, ["AGGTGACACCGCAAGCCTTATATTAGC"], table_name="standard_legacy",
                 layout="positional", keep_leading=True)
    assert "Valine" not in got
    assert got["Arginine"] == (2, 0, 0)


@pytest.mark.parametrize("lines, expected", [
    (["ATG"], {"Methionine": (1, 0, 0)}),
    (["AT", "GAA"], {"Glutamic acid": (1, 0, 0)}),
    (["GTT"], {"Valine": (1, 0, 0)}),
    (["atgNNN"], {}),
    ([">CAT"], {"Histidine": (0, 1, 0)}),
    (["", "A"], {}),
    (["VAAA"], {"Lysine": (0, 1, 0)}),
    (["AAAV"], {"Lysine": (1, 0, 0)}),
])
def test_line_cases(spark, make_tables, lines, expected):
    assert report(spark, make_tables, lines) == expected


@pytest.mark.parametrize("lines, expected", [
    (["GTT"], {}),
    (["VAAA"], {"Lysine": (0, 1, 0), "Valine": (0, 1, 0)}),
    (["AAAV"], {"Lysine": (1, 0, 0), "Valine": (1, 0, 0)}),
])
def test_line_cases_positional(spark, make_tables, lines, expected):
    got = report(spark, make_tables, lines, table_name="standard_legacy", layout="positional",
                 keep_leading=True)
    assert got == expected


def test_token_count_law(spark):
    # A clean line of L characters has ceil(max(0, L - f + 1) / 3) tokens in frame f.
    lines = spark.createDataFrame([(i, ("ACGTACGTAC" * 3)[:i]) for i in range(0, 30)],
                                  "id int, line string")
    counts = {(r.id, r.frame): r.n for r in
              split_all_frames(lines).groupBy("id", "frame").agg(F.count("*").alias("n")).collect()}
    for length in range(0, 30):
        for f in (1, 2, 3):
            want = -(-max(0, length - f + 1) // 3)
            assert counts.get((length, f), 0) == want


def test_split_codons_rejects_bad_frame(spark):
    lines = spark.createDataFrame([("ACGT",)], "line string")
    with pytest.raises(ValueError):
        split_codons(lines, 4)


def test_tokens_keep_carriage_return_and_code_points(spark):
    # Made-up line: a CR ending and a non-ASCII character each count as one character.
    lines = spark.createDataFrame([("ACéTG\r",)], "line string")
    toks = [r.codon for r in split_codons(lines, 1).orderBy("pos").collect()]
    assert toks == ["ACé", "TG\r"]


def test_codon_table_layouts(spark):
    rows = spark.createDataFrame([
        ("t", 1, "First \tF\tAAA, CCC "),
        ("t", 2, "Later\tL\tAAA"),
        ("t", 3, "Valine\t\tV \tGTT, GTC"),
        ("t", 4, "   "),
    ], "table_name string, line_no int, value string")
    tolerant = {r.codon: r.amino_acid for r in ct.codon_lookup(rows, "t", "tolerant").collect()}
    positional = {r.codon: r.amino_acid for r in ct.codon_lookup(rows, "t", "positional").collect()}
    assert tolerant == {"AAA": "Later", "CCC": "First", "GTT": "Valine", "GTC": "Valine"}
    assert positional == {"AAA": "Later", "CCC": "First", "V": "Valine"}


def test_malformed_codon_table_fails(spark):
    rows = spark.createDataFrame([("t", 1, "Alanine\tA\tGCT"), ("t", 2, "Broken\tB")],
                                 "table_name string, line_no int, value string")
    with pytest.raises(Exception, match="malformed codon table row"):
        ct.codon_lookup(rows, "t").collect()
    assert ct.load_codon_tables(rows).count() == 0
    assert [(r.table_name, r.line_no) for r in ct.malformed_rows(rows).collect()] == [("t", 2)]


def test_report_file_and_overwrite_refusal(spark, make_tables, work):
    data = make_tables(seq_lines=lines_table("AGGTGACACCGCAAGCCTTATATTAGC", "ATG"),
                       codon_table_rows=STANDARD_ROWS)
    sequences.amino_acid_report(spark, data, output_dir=work)
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{work}/report/part-*")))
    lines = text.splitlines()
    assert lines == sorted(lines, key=lambda s: s.split("\t")[0].rstrip(" ").encode())
    assert "Methionine\t1\t0\t0" in lines
    assert "Stop    \t1\t0\t1" in lines
    assert all(len(line.split("\t")[0]) >= 8 for line in lines)
    with pytest.raises(Exception):
        sequences.amino_acid_report(spark, data, output_dir=work)


def test_per_frame_files(spark, make_tables, work):
    data = make_tables(seq_lines=lines_table("ATGATG", "AATG"), codon_table_rows=STANDARD_ROWS)
    sequences.amino_acid_counts_per_frame(spark, data, prefix=f"{work}/out")
    rf = {f: sorted(line for p in glob.glob(f"{work}/out_RF{f}/part-*") for line in open(p).read().splitlines())
          for f in (1, 2, 3)}
    assert rf[1] == ["(Asparagine,1)", "(Methionine,2)"]
    assert rf[2] == ["(Methionine,1)", "(Stop,1)"]
    assert rf[3] == ["(Aspartic acid,1)"]


def test_wide_report_agrees_with_per_frame_counts(spark, sf0001):
    assert sequences.report_consistency_check(spark, sf0001).count() == 0


def test_clean_report_ignores_case_headers_and_endings(spark, make_tables):
    upper = report(spark, make_tables, ["ATGAAA"])
    data = make_tables(seq_lines=lines_table("atgAaa\r \t", ">hdr ATG"), codon_table_rows=STANDARD_ROWS)
    clean = {r.amino_acid: (r.frame1, r.frame2, r.frame3)
             for r in sequences.amino_acid_report_clean(spark, data).collect()}
    assert clean == upper
    assert upper["Methionine"] == (1, 0, 0)
