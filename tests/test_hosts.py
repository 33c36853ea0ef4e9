"""Incidents, silences and last notices of hosts against plain loops."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from seqalert.plans import syslog
from seqalert.streaming import hosts
from seqalert.streaming.runner import upsert_by_key

HOUR = timedelta(hours=1)


def fielded(spark, data_dir):
    """Distinct records with a host, as (timestamp, topic, partition, offset, severity, host, text)."""
    rows = syslog._fielded(spark, data_dir, "timestamp").select(
        "timestamp", "topic", "partition", "offset", "severity", "f_host", "text").distinct().collect()
    return sorted(map(tuple, rows), key=lambda r: r[:4])


@pytest.fixture
def landing_in_parts(spark, sf0001, tmp_path):
    """The records of a folder, landing in two parts and out of order."""
    folder = tmp_path / "landing"
    records = spark.read.parquet(f"{sf0001}/syslog_records.parquet")
    part = F.pmod(F.xxhash64("offset", "timestamp"), F.lit(2))

    def land(n):
        records.where(part == n).orderBy(F.rand(1)).write.mode("append").parquet(str(folder / "syslog_records.parquet"))
        return str(folder)
    return land


def test_incidents_stay_up_to_date(spark, sf0001, landing_in_parts, work):
    for part in (0, 1):
        data_dir = landing_in_parts(part)
        got = hosts.alert_incidents_stream(spark, data_dir, work)
        want = syslog.alert_incidents(spark, data_dir)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() == syslog.alert_incidents(spark, sf0001).count() > 10


def test_silent_hosts_equal_a_plain_loop(spark, landing_in_parts, work):
    for part in (0, 1):
        data_dir = landing_in_parts(part)
        seen = defaultdict(list)
        for r in fielded(spark, data_dir):
            seen[r[5]].append(r[0])
        newest = max(t for times in seen.values() for t in times)
        want = {(host, a, b) for host, times in seen.items() for a, b in zip(times, times[1:] + [None])
                if (b or newest) - a > HOUR}
        got = list(map(tuple, hosts.silent_hosts(spark, data_dir, work).collect()))
        assert len(got) == len(want) > 10 and set(got) == want
    assert any(back is None for *_, back in got)


def test_last_notice_equals_a_plain_loop(spark, sf0001, odd):
    for data_dir in (sf0001, odd):
        want, last = [], {}
        rows = fielded(spark, data_dir)
        # Notices come before alerts of the same time.
        for time, topic, partition, offset, severity, host, text in sorted(rows, key=lambda r: (r[0], r[4] != 5, r[1:4])):
            if severity == 5:
                last[host] = (time, text)
            elif severity is not None and severity <= 3:
                want.append((topic, partition, offset, host, time, *last.get(host, (None, None))))
        got = syslog.alert_last_notice(spark, data_dir, slice_seconds=7200).collect()
        assert sorted(map(tuple, got), key=lambda r: r[:3]) == sorted(want, key=lambda r: r[:3])


def test_merge_goes_on_after_an_interrupted_first_one(spark, work, tmp_path):
    (tmp_path / "work" / "table").mkdir(parents=True)
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "host string, n long")
    upsert_by_key(rows, f"{work}/table", f"{work}/staging", ["host"])
    assert sorted(spark.read.parquet(f"{work}/table").select("host", "n").collect()) == [("a", 1), ("b", 2)]
