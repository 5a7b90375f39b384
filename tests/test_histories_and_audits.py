"""Histories, depths, audits and inventories against plain Python models of the same tables."""
import datetime as dt
import json
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from helpers import rows
from tidepool.plans import access_log, dated


@pytest.fixture(params=["sf", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(folder, name, columns="*"):
    return duckdb.sql(f"SELECT {columns} FROM '{folder}/{name}.parquet'").fetchall()


def managers(people):
    known = {p[0] for p in people}
    refs = {p[0]: int(p[1].strip()) for p in people if re.fullmatch(r"\s*[+-]?\d+\s*", p[1] or "", re.ASCII)}
    return {e: m for e, m in refs.items() if m in known}


def test_payroll_growth(spark, folder):
    months = defaultdict(lambda: [0, 0])
    for dept, salary, text in table(folder, "dated_rows", "dept, salary, date"):
        day = re.fullmatch(r"(\d+)-(\d{1,2})-(\d{1,2})", ((text or "").split() or [""])[0])
        try:
            month = dt.date(*map(int, day.groups())).replace(day=1)
        except (AttributeError, ValueError):
            continue
        months[dept, month][0] += 1
        months[dept, month][1] += salary or 0
    wanted, so_far = [], defaultdict(lambda: [0, 0])
    for (dept, month), (joined, salary) in sorted(months.items(), key=lambda x: x[0][1]):
        so_far[dept][0] += joined
        so_far[dept][1] += salary
        wanted.append((dept, month, joined, salary, *so_far[dept]))
    assert rows(dated.dept_payroll_growth(spark, folder)) == rows(wanted)


def periods(listed, updates):
    """Plays the updates in order of arrival."""
    history, top = {tuple(r[:2]): [(r[2], None)] for r in listed}, {}
    for at, number, make, model, price in sorted((u for u in updates if None not in u[2:4]), key=lambda u: (u[0], -u[1])):
        key = make, model
        if number > top.get(key, -1):
            top[key] = number
            if key not in history or history[key][-1][0] != price:
                history.setdefault(key, []).append((price, at))
    return [(*key, price, start, end) for key, own in history.items()
            for (price, start), (_, end) in zip(own, [*own[1:], (None, None)], strict=True)]


def test_status_by_endpoint(spark, folder):
    wanted = defaultdict(Counter)
    for _, endpoint, _, status in access_log.access_log_table(spark, folder).select("method", "endpoint", "protocol", "status").collect():
        if endpoint and status is not None:
            wanted[endpoint][status // 100] += 1
    assert rows(access_log.log_status_by_endpoint(spark, folder)) == rows(
        [(e, n.total(), n[2], n[3], n[4], n[5], (n[4] + n[5]) / n.total()) for e, n in wanted.items()])
