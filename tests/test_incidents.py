"""Incidents against a plain loop over one host's alerts."""

from collections import defaultdict
from datetime import timedelta

from seqalert.plans import syslog


def test_incidents_equal_a_plain_loop(spark, sf0001):
    rows = syslog.distinct_records(syslog._filter(syslog._fielded(spark, sf0001, "timestamp"), 3).select(
        "topic", "partition", "offset", "timestamp", "severity", "f_host")).collect()
    hosts = defaultdict(list)
    for r in rows:
        hosts[r.f_host].append((r.timestamp, r.severity))
    want = set()
    for host, alerts in hosts.items():
        run = []
        for alert in sorted(alerts) + [None]:
            if run and (alert is None or alert[0] - run[-1][0] > timedelta(hours=1)):
                want.add((host, run[0][0], run[-1][0], len(run), min(s for _, s in run)))
                run = []
            run.append(alert)
    got = [tuple(r) for r in syslog.alert_incidents(spark, sf0001).collect()]
    assert len(got) == len(want) > 10 and set(got) == want
