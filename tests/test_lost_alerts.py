"""Lost alerts while both topics arrive in parts. All records and alerts here are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from seqalert.sources.tables import SCHEMAS
from seqalert.streaming import lost

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


@pytest.fixture
def land(spark, tmp_path):
    """Add records ``(offset, minute, text)`` and alerts ``(offset, minute, value)`` to the two topics."""
    def add(records, alerts):
        def at(minute):
            return START + timedelta(minutes=minute)
        rows = {"syslog_records": [("syslog.a", 0, o, at(m), 0, None, t.encode()) for o, m, t in records],
                "published_alerts": [(0, o, at(m), v.encode()) for o, m, v in alerts]}
        for name, new in rows.items():
            spark.createDataFrame(new, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(str(tmp_path / "data" / f"{name}.parquet"))
        return str(tmp_path / "data")
    return add


def offsets(df):
    return sorted(r["offset"] for r in df.collect())


def test_allowance_and_unreadable_alerts(spark, land, work):
    records = [(0, 0, "1,a"), (1, 59, "1,a"), (2, 61, "1,a"), (3, 0, "2,b"), (4, 0, "3,c"), (5, 0, "5,d"), (6, 0, "3,e")]
    # The first alert is 60 minutes after record 0; those of b and c can't count.
    alerts = [(0, 60, '{"x":"1,a"}'), (1, 61, '{"x":"2,b"}'), (2, 1, '{"x":"3,c","y":"3,c"}'), (3, 1, "3,c"), (4, 0, '{"":"3,e"}')]
    data_dir = land(records, alerts)
    assert offsets(lost.lost_alerts(spark, data_dir, work)) == [2, 3, 4]


def test_restarts_late_rows_and_settled_records(spark, land, work, tmp_path):
    data_dir = land([(0, 0, "1,lost"), (1, 0, "1,late"), (2, 10, "1,found")], [(0, 11, '{"x":"1,found"}')])
    assert offsets(lost.lost_alerts(spark, data_dir, work)) == [0, 1]
    # A late alert answers; a copy of a record changes nothing.
    land([(3, 150, "0,new"), (0, 0, "1,lost")], [(1, 30, '{"x":"1,late"}'), (2, 150, '{"x":"0,new"}')])
    assert offsets(lost.lost_alerts(spark, data_dir, work)) == [0]
    land([(4, 600, "0,last")], [(3, 600, '{"x":"-"}')])
    assert offsets(lost.lost_alerts(spark, data_dir, work)) == [0, 4]
    # Settled records have been reported. They are forgotten with the next batch, and their copies ignored.
    land([(5, 601, "0,last"), (0, 0, "1,lost")], [(4, 601, '{"x":"0,last"}')])
    for _ in range(2):
        assert offsets(lost.lost_alerts(spark, data_dir, work)) == [0]
    kept = spark.read.parquet(f"{work}/records/batch_id=3")
    assert offsets(kept) == [4, 5]
