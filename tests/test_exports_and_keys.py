"""Exports, permanent keys and client reports against plain Python models."""
import datetime as dt
import hashlib
import json
from collections import Counter, defaultdict

import duckdb
import pytest

from helpers import rows
from tidepool.plans import access_log


@pytest.fixture(params=["sf", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(folder, name, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{folder}/{name}.parquet'").fetchall()


def test_probing_clients(spark, folder):
    found = defaultdict(list)
    for r in access_log.parse(access_log.lines(spark, folder), keep=(), with_time=True).collect():
        for target in {t for t, prefix in access_log.PROBES if r.host and (r.endpoint or "").startswith(prefix)}:
            found[r.host, target].append(r)
    wanted = []
    for key, lines in found.items():
        times = [r.event_time for r in lines if r.event_time]
        wanted.append((*key, len(lines), len({r.endpoint.split("?")[0] for r in lines}), sum(200 <= (r.status or 0) < 300 for r in lines),
                       min(times, default=None), max(times, default=None)))
    assert wanted and rows(access_log.log_probe_clients(spark, folder)) == rows(wanted)
    doubled = [*reversed(access_log.PROBES), ("login", "/wp-login")]
    assert rows(access_log.log_probe_clients(spark, folder, doubled)) == rows(wanted)


def test_visitor_retention(spark, folder):
    weeks = defaultdict(set)
    for r in access_log.parse(access_log.lines(spark, folder), keep=(), with_time=True).collect():
        if r.host and r.event_time:
            weeks[r.host].add(r.event_time.date() - dt.timedelta(r.event_time.weekday()))
    first = Counter(min(own) for own in weeks.values())
    back = Counter((min(own), (week - min(own)).days // 7) for own in weeks.values() for week in own)
    assert rows(access_log.log_visitor_retention(spark, folder)) == rows([(week, later, n, n / first[week]) for (week, later), n in back.items()])
