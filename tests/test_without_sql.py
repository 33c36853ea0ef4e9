"""Jobs whose result SQL cannot state exactly, checked against brute force."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seqalert.operators.records import distinct_records
from seqalert.operators.tokens import split_all_frames
from seqalert.plans import syslog


def test_distinct_host_estimate_within_five_percent(spark, sf0001, odd):
    for data in (sf0001, odd):
        est = {r.severity: (r.label, r.hosts) for r in syslog.alert_hosts_distinct_estimate(spark, data).collect()}
        fields = syslog.parse_syslog_fields(spark, data)
        sev = syslog.label_severity(spark, data).select("topic", "partition", "offset", F.col("severity").alias("s"))
        exact = {r.s: r.n for r in fields.join(sev, ["topic", "partition", "offset"])
                 .groupBy("s").agg(F.count_distinct("host").alias("n")).collect()}
        assert set(est) == set(exact)
        for s, n in exact.items():
            assert abs(est[s][1] - n) <= 0.05 * n


def _python_tokens(line: str) -> list[tuple[int, int, str]]:
    out = []
    for f in (1, 2, 3):
        rest = line[f - 1:]
        out += [(f, i // 3 + 1, rest[i:i + 3]) for i in range(0, len(rest), 3)]
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ACGTNacgt>\r é", max_size=14), min_size=1, max_size=6))
def test_tokens_match_plain_python(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "id int, line string")
    got = sorted((r.id, r.frame, r.pos, r.codon) for r in split_all_frames(df).collect())
    want = sorted((i, f, p, c) for i, line in enumerate(lines) for f, p, c in _python_tokens(line))
    assert got == want
