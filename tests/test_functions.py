"""Column functions on small rows built here, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.functions import logs as L
from tidepool.functions.quality import is_valid_email, lenient_integer, parse_gender

import pytest

# Log lines below are made up for the test.
LINE = ('203.0.113.9 - - [01/Jul/2026:05:32:10 +0530] "GET /a/b?x=1 HTTP/2.0" 200 2512 '
        '"https://blog.example.com/p/" "Mozilla/5.0 (X11; Linux x86_64)"')


def one(spark, value, *cols):
    return spark.createDataFrame([(value,)], "value string").select(*cols).first()


def test_log_fields(spark):
    r = one(spark, LINE, *L.parse_line_columns("value"), L.event_time("value").alias("t"),
            L.log_size("value").alias("size"), L.fits_combined_format("value").alias("fits"))
    assert r.host == "203.0.113.9" and r.method == "GET" and r.endpoint == "/a/b?x=1"
    assert r.protocol == "HTTP/2.0" and r.status == 200 and r.url == "https://blog.example.com/p/"
    assert r.browser == "Mozilla" and r.others == "5.0 (X11; Linux x86_64)"
    assert r.t == dt.datetime(2026, 7, 1, 0, 2, 10) and r.size == 2512 and r.fits


@pytest.mark.parametrize("line,host,status,size,fits", [
    ("", "", None, None, False),
    ("localhost - - [01/Jul/2026:00:00:00 -0700] \"GET / HTTP/1.1\" 404 - \"-\" \"curl\"", "", 404, None, True),
    ("::1 - - [31/Jun/2026:00:00:00 +0000] \"GET /\" 200 12 \"-\" \"x\\\"y\"", "", 200, 12, True),
    ("ab.cd - - [01/Jul/2026:00:00:00 +0000] \"GET / HTTP/1.1\" 200", "ab.cd", None, None, False),
    ("a.b - - [01/Jul/2026:00:00:00 +0000] \"GET / HTTP/1.1\" 200 5", "", 200, 5, False),
])
def test_odd_log_lines(spark, line, host, status, size, fits):
    r = one(spark, line, L.log_host("value").alias("h"), L.log_status("value").alias("s"),
            L.log_size("value").alias("z"), L.fits_combined_format("value").alias("f"),
            L.event_time("value").alias("t"))
    assert (r.h, r.s, r.z, r.f) == (host, status, size, fits)
    if "31/Jun" in line:
        assert r.t is None


def test_email_and_gender(spark):
    # Addresses are made up for the test.
    cases = [("a.b+c@x-y.co.uk", True), (" a@b.co", False), ("a@b", False), ("a@@b.co", False),
             ("ä@b.co", False), ("a@b.co.", True), ("a@b.co\n", False), (None, False)]
    df = spark.createDataFrame(cases, "e string, ok boolean")
    got = [r[0] for r in df.select(is_valid_email("e")).collect()]
    assert got == [c[1] for c in cases]
    g = spark.createDataFrame([(x,) for x in ["Male", "m", "mAle", "feMale", "F", None, "x"]], "g string")
    assert [r[0] for r in g.select(parse_gender("g")).collect()] == ["M", "M", "N", "F", "F", "N", "N"]


def test_lenient_integer(spark):
    df = spark.createDataFrame([(x,) for x in [" 0723 ", "08B", "2147483648", "-5", "", None, "1.5"]], "v string")
    assert [r[0] for r in df.select(lenient_integer("v")).collect()] == [723, None, None, -5, None, None, None]


def test_parse_fields_matches_column_parser(spark, odd):
    df = spark.read.parquet(f"{odd}/access_log.parquet")
    fast = L.parse_fields(df, "value", keep=["log_file", "line_no"])
    plain = df.select("log_file", "line_no", *L.parse_line_columns("value"))
    assert fast.columns == plain.columns
    assert fast.exceptAll(plain).count() == 0 and plain.exceptAll(fast).count() == 0


def test_agent_is_the_text_between_the_last_delimiter_and_the_closing_quote(spark):
    # Damaged lines made up for this test.
    lines = {'a "x" "Agent/1.0"': "Agent/1.0", 'a "x" "b" "c"': "c", 'a "x" "': "", 'a "x" " "y"': "y", 'a "x" "b': "",
             'a "x" "é\n\U0001d4b3"': "é\n\U0001d4b3", '"x"': "", "": "", None: "", '" "' * 100_000 + '"': "", '" "' + "y" * 300_000 + '"': "y" * 300_000}
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = df.select("value", L.log_agent("value").alias("agent"), L.agent_from_tail(L.agent_tail(F.col("value")), F.col("value").contains('" "')).alias("cut"))
    for r in got.collect():
        assert r.agent == r.cut == lines[r.value]
