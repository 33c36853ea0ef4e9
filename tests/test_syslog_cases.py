"""Syslog edge cases on small hand-written records (all values are made up)."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seqalert.functions.syslog import syslog_event_time
from seqalert.operators.records import alert_rule, filter_by_severity, with_text
from seqalert.plans import syslog

T0 = datetime(2026, 1, 5, 9, 0, 0)


def rec(offset, value, topic="syslog.edge", ts=T0, partition=0):
    return (topic, partition, offset, ts, 0, None, value if value is None else value)


CASES = [
    rec(1, b"6,16,Jan 05 09:00:00,web1,app:,started"),
    rec(2, b"3,16,Jan 05 09:00:01,web1,app:,failed"),
    rec(3, b'2,16,Jan 05 09:00:02,db1,root:,disk "a", full'),
    rec(4, b"10,16,Jan 05 09:00:03,db1,root:,ten"),
    rec(5, b"9,16,Jan 05 09:00:04,db1,root:,nine"),
    rec(6, None),
    rec(7, b""),
    rec(8, b"x,16,Jan 05 09:00:05,db1,root:,x"),
    rec(9, " 1,16,Jan 05,h,t:,space".encode()),
    rec(10, "１,16,Jan 05,h,t:,full width".encode()),
    rec(11, b"0,1,Jan 05 09:00:06,h,t:,bad byte \xe9\r"),
    rec(12, b"1,1,Jan 05 09:00:07,h,t:,wrong topic", topic="app.metrics"),
    rec(13, b"1,1,Jan 05 09:00:08,h,t:,legacy", topic="SYSLOG.Legacy"),
    rec(14, b"2,short,record"),
    rec(2, b"3,16,Jan 05 09:00:01,web1,app:,failed"),
]


@pytest.fixture
def records(spark):
    from seqalert.sources.tables import SYSLOG_RECORDS_SCHEMA
    return spark.createDataFrame(CASES, SYSLOG_RECORDS_SCHEMA)


def test_alert_rule_cases(records):
    got = {r.offset: json.loads(r.value) for r in alert_rule(records).dropDuplicates(["offset"]).collect()}
    assert set(got) == {2, 3, 4, 11, 13, 14}
    assert got[2] == {"err": "3,16,Jan 05 09:00:01,web1,app:,failed"}
    assert got[3] == {"crit": '2,16,Jan 05 09:00:02,db1,root:,disk "a", full'}
    assert got[4] == {"alert": "10,16,Jan 05 09:00:03,db1,root:,ten"}
    assert got[11] == {"emerg": "0,1,Jan 05 09:00:06,h,t:,bad byte �\r"}


def test_alert_json_escapes(records):
    row = alert_rule(records).where("offset = 3").first()
    assert row.value == '{"crit":"2,16,Jan 05 09:00:02,db1,root:,disk \\"a\\", full"}'
    bad = alert_rule(records).where("offset = 11").first()
    assert bad.value.endswith('bad byte �\\r"}')


def test_code_labels_and_guide_format(records):
    from seqalert.functions.syslog import CODE_SEVERITY_LABELS
    code = {r.offset: r.value for r in alert_rule(records, labels=CODE_SEVERITY_LABELS).collect()}
    assert code[2].startswith('{" err":')
    guide = {r.offset: r.value for r in alert_rule(records, guide_format=True).collect()}
    assert all(v.startswith('{"alert:":') for v in guide.values())


def test_threshold_only_adds_rows(records):
    previous = set()
    for t in range(8):
        now = {r.offset for r in filter_by_severity(with_text(records), t).collect()}
        assert previous <= now
        previous = now


def test_fail_mode_raises_on_unreadable(records):
    with pytest.raises(Exception, match="readable severity"):
        filter_by_severity(with_text(records), 3, on_malformed="fail").collect()


def test_fields_keep_message_commas(spark, make_tables):
    data = make_tables(syslog_records=CASES)
    got = {r.offset: r for r in syslog.parse_syslog_fields(spark, data).collect()}
    assert got[3].message == 'disk "a", full'
    assert got[3].tag == "root:"
    assert got[4].severity == 10
    assert 14 not in got and 12 not in got
    assert got[9].severity is None


def test_extract_severity_reads_first_character(spark, make_tables):
    data = make_tables(syslog_records=CASES)
    got = {r.offset: r.severity for r in syslog.extract_severity(spark, data).collect() if r.topic == "syslog.edge"}
    assert got[4] == 1 and got[5] == 9
    assert got[6] is None and got[7] is None and got[8] is None and got[9] is None and got[10] is None


def test_quarantine_reasons(spark, make_tables, work):
    data = make_tables(syslog_records=CASES)
    got = {r.offset: r.reason for r in syslog.malformed_syslog_quarantine(spark, data, side_table=work).collect()}
    assert got == {5: "no_severity", 6: "null", 7: "empty", 8: "no_severity", 9: "no_severity",
                   10: "no_severity", 11: "not_utf8", 14: "short"}


def test_event_time_year_inference(spark):
    df = spark.createDataFrame([
        ("Dec 31 23:59:50", datetime(2026, 1, 1, 0, 0, 5)),
        ("Jan  1 00:00:05", datetime(2025, 12, 31, 23, 59, 0)),
        ("Feb 30 00:00:00", datetime(2026, 2, 1)),
        ("jan 01 00:00:00", datetime(2026, 1, 1)),
        ("Jan 5 00:00:00", datetime(2026, 1, 1)),
    ], "ts_text string, timestamp timestamp")
    got = [r.e for r in df.select(syslog_event_time(F.col("ts_text"), F.col("timestamp")).alias("e")).collect()]
    assert got[0] == datetime(2025, 12, 31, 23, 59, 50)
    assert got[1] == datetime(2026, 1, 1, 0, 0, 5)
    assert got[2:] == [None, None, None]


def test_threshold_sweep_has_all_levels(spark, make_tables):
    data = make_tables(syslog_records=CASES)
    got = {r.threshold: r.alerts for r in syslog.severity_threshold_sweep(spark, data).collect()}
    assert sorted(got) == list(range(8))
    assert [got[t] for t in range(8)] == sorted(got.values())
