"""Loads, streams and merges that are repeated, refused or out of order, on rows that the tests make up."""
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from helpers import rows
from tidepool.functions import logs
from tidepool.operators.graph import pagerank
from tidepool.operators.spatial import kmeans_fixed_point
from tidepool.plans import access_log
from tidepool.workspace import jdbc_url, unique_table_name


def test_combined_format(spark):
    head = '192.0.2.1 - - [01/Jul/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 5 '
    lines = {'"-" "agent"': True, '"-" "a \\" b"': True, '"-" "a \\\\"': True, '"-" "a \\"': False, '"-" "a" b"': False,
             '"-" "a" ': False, '"-"  "a"': False, '"-"': False, '"-" "' + "x\\\"" * 50_000 + '"': True, '"-" "' + "x" * 100_000: False}
    rows = spark.createDataFrame([(head + x, fits) for x, fits in [*lines.items()]] + [(None, False), ("", False)], "line string, fits boolean")
    assert rows.where(logs.fits_combined_format("line") != F.col("fits")).count() == 0


def load(spark, tmp_path, lines, name):
    folder = tmp_path / name
    folder.mkdir()
    (folder / "staff.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


def test_no_silent_stop_before_convergence(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "b")], "src string, dst string")
    with pytest.raises(RuntimeError, match="still changed"):
        pagerank(edges, max_iter=10)
    points = spark.createDataFrame([(i, float(i * i % 17), float(i)) for i in range(40)], "id int, x double, y double")
    with pytest.raises(RuntimeError, match=re.escape("no fixed point in 0 rounds")):
        kmeans_fixed_point(points, "id", 3, max_rounds=0)


@pytest.mark.parametrize("place", ["files", "database"])
def test_rollup_replaces_its_keys_and_keeps_other_rows(spark, tmp_path, place):
    table, url, days = unique_table_name("hosts"), jdbc_url(spark, str(tmp_path)), [dt.date(2026, 7, n) for n in (1, 2, 3)]

    def merged(run, number):
        rollup = spark.createDataFrame(run, "day date, host string, hits long, bytes long")
        if place == "files":
            access_log.merge_rollup_files(rollup, table, f"{tmp_path}/{number}")
            return rows(spark.table(table))
        access_log.merge_rollup(rollup, url, table)
        return rows(spark.read.jdbc(url, table))

    first = [(day, host, 1, 10) for day in days[:2] for host in "abcdefgh"]
    second = [(days[1], "a", 5, 0), (days[2], "a", 2, 20)]
    both = [row for row in first if row[:2] != (days[1], "a")] + second
    for number, (run, wanted) in enumerate([(first, first), (first, first), (second, both), (second, both), ([], both)]):
        assert merged(run, number) == rows(wanted)
