"""Web access-log jobs: parsing, quarantine, traffic reports, sessions,
sketches, link ranking and incremental loading.

Input table ``access_log``: ``log_file, line_no, value`` - one row per line
of a combined-format log.  All field extraction is JVM-side regular
expressions (see :mod:`tidepool.functions.logs`).  Event time is the line's
bracketed time read at its own offset and expressed in UTC.

One crawler host can send a large share of all lines; every per-host report
here aggregates with map-side partial aggregation, and sessions use the
slice-based operator in :mod:`tidepool.operators.sessions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import logs as L
from tidepool.operators.graph import pagerank
from tidepool.operators.keyed_table import create_keyed_table, replace_rows
from tidepool.operators.sessions import sessionize
from tidepool.sinks import database as db
from tidepool.sources.files import inline_table
from tidepool.workspace import read_table, run_dir, shared_database, unique_table_name


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def parse(df: DataFrame, keep=("log_file", "line_no"), with_time: bool = False,
          with_size: bool = False) -> DataFrame:
    """The nine log fields, optionally with event_time and size, beside ``keep`` columns."""
    extra = []
    if with_time:
        extra.append(L.event_time("value").alias("event_time"))
    if with_size:
        extra.append(L.log_size("value").alias("size"))
    out = L.parse_fields(df, "value", keep=list(keep), extra=extra)
    tail = [n for n in ("event_time", "size") if n in out.columns]
    return out.select(*keep, *L.LOG_FIELDS, *tail)


def nonempty(c: str):
    return F.col(c) != ""


# ------------------------------------------------------------ parsing

def access_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine text and number fields from every line, repeats and empty lines included."""
    return parse(lines(spark, data_dir), keep=())


def access_log_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most recent lines by event time (ties by file, then line number)."""
    df = lines(spark, data_dir).select("log_file", "line_no", "value",
                                       L.event_time("value").alias("event_time"))
    return (df.where(F.col("event_time").isNotNull())
            .orderBy(F.col("event_time").desc(), "log_file", "line_no").limit(n))


def access_log_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and response size of each line that has a status code."""
    df = lines(spark, data_dir).select("log_file", "line_no", L.log_status("value").alias("status"),
                                       L.log_size("value").alias("size"))
    return df.where(F.col("status").isNotNull())


def split_unparsed(df: DataFrame, reject_path: str) -> DataFrame:
    """Write lines that do not follow the combined format to ``reject_path``.

    Returns the fitting lines, unchanged, for the next stage.
    """
    df.where(~L.fits_combined_format("value")).write.mode("overwrite").parquet(reject_path)
    return df.where(L.fits_combined_format("value"))


def log_unparsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that do not follow the combined log format; return the quarantined rows."""
    reject = f"{run_dir(spark, 'log_unparsed_lines')}/rejects"
    split_unparsed(lines(spark, data_dir).select("log_file", "line_no", "value"), reject)
    return spark.read.parquet(reject)


# ------------------------------------------------------------ reports

def log_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per UTC day and status code."""
    df = lines(spark, data_dir).select(F.to_date(L.event_time("value")).alias("day"),
                                       L.log_status("value").alias("status"))
    return (df.where(F.col("day").isNotNull() & F.col("status").isNotNull())
            .groupBy("day", "status").agg(F.count(F.lit(1)).alias("hits")))


def log_top_endpoints(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most requested endpoints, ranked without gaps (ties by endpoint)."""
    ep = lines(spark, data_dir).select(L.log_request("value")[1].alias("endpoint"))
    top = (ep.where(nonempty("endpoint")).groupBy("endpoint").agg(F.count(F.lit(1)).alias("hits"))
           .orderBy(F.col("hits").desc(), "endpoint").limit(n))
    rank = F.row_number().over(Window.orderBy(F.col("hits").desc(), "endpoint")).cast("int")
    return top.select(rank.alias("rank"), "endpoint", "hits")


def log_status_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of every endpoint by class of status, and the share that ended in an error."""
    df = lines(spark, data_dir).select(L.log_request("value")[1].alias("endpoint"), L.log_status("value").alias("status"))
    classes = {f"hits_{n}xx": F.count_if(F.col("status").between(100 * n, 100 * n + 99)) for n in (2, 3, 4, 5)}
    return (df.where(nonempty("endpoint") & F.col("status").isNotNull()).groupBy("endpoint")
            .agg(F.count("*").alias("hits"), *[c.alias(name) for name, c in classes.items()])
            .withColumn("error_share", F.expr("(hits_4xx + hits_5xx) / hits")))


def log_host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: hits, bytes, first and last visit, distinct endpoints."""
    df = parse(lines(spark, data_dir), keep=(), with_time=True, with_size=True)
    return (df.where(nonempty("host")).groupBy("host").agg(
        F.count(F.lit(1)).alias("hits"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count_distinct(F.when(nonempty("endpoint"), F.col("endpoint"))).alias("endpoints")))


#: What clients ask for that look for weak spots: the target and how the endpoint starts.
PROBES = [
    ("login", "/wp-login.php"), ("login", "/xmlrpc.php"), ("admin", "/wp-admin/"), ("admin", "/admin/"),
    ("secrets", "/.env"), ("secrets", "/.git/"), ("secrets", "/config.json"), ("secrets", "/backup"),
    ("server", "/phpinfo.php"), ("server", "/server-status"), ("server", "/cgi-bin/"),
]


def log_probe_clients(spark: SparkSession, data_dir: str, rules=PROBES) -> DataFrame:
    """Per host and target: the requests that start with one of the target's prefixes.

    The rules become one expression over the endpoint, so the log isn't joined with them.
    """
    typed = inline_table(spark, rules, "target string, prefix string").collect()
    met = [F.when(F.startswith(F.col("endpoint"), F.lit(rule.prefix)), F.lit(rule.target)) for rule in typed]
    probes = (parse(lines(spark, data_dir), keep=(), with_time=True).where(nonempty("host"))
              .withColumn("target", F.explode(F.array_distinct(F.array_compact(F.array(*met))))))
    return probes.groupBy("host", "target").agg(
        F.count("*").alias("probes"), F.count_distinct(F.substring_index("endpoint", "?", 1)).alias("paths"),
        F.count_if(F.col("status").between(200, 299)).alias("answered"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))


def log_visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hosts of each first week come back in each later week."""
    seen = (lines(spark, data_dir).select(L.log_host("value").alias("host"), L.event_time("value").alias("at"))
            .where(nonempty("host") & F.col("at").isNotNull()))
    hosts = seen.groupBy("host").agg(F.collect_set(F.to_date(F.date_trunc("week", "at"))).alias("weeks"))
    first = F.array_min("weeks")
    back = (hosts.select(first.alias("first_week"), F.explode("weeks").alias("week"))
            .groupBy("first_week", (F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later")).agg(F.count("*").alias("hosts")))
    return back.withColumn("share", F.col("hosts") / F.max("hosts").over(Window.partitionBy("first_week")))


def log_hourly_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client and server error counts and rate per UTC hour."""
    df = lines(spark, data_dir).select(F.date_trunc("hour", L.event_time("value")).alias("hour"),
                                       L.log_status("value").alias("status"))
    agg = (df.where(F.col("hour").isNotNull() & F.col("status").isNotNull()).groupBy("hour").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(F.col("status").between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(F.col("status").between(500, 599), 1)).alias("server_errors")))
    return agg.withColumn("error_rate", (F.col("client_errors") + F.col("server_errors")) / F.col("hits"))


def log_browser_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's hits per browser (the empty browser is a value of its own)."""
    df = parse(lines(spark, data_dir), keep=(), with_time=True)
    per = (df.where(F.col("event_time").isNotNull())
           .groupBy(F.to_date("event_time").alias("day"), "browser")
           .agg(F.count(F.lit(1)).alias("hits")))
    day_total = F.sum("hits").over(Window.partitionBy("day"))
    return per.withColumn("share", F.col("hits") / day_total)


def log_referrer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct visiting hosts per referring domain."""
    df = lines(spark, data_dir).select(L.log_host("value").alias("host"),
                                       L.log_referrer("value").alias("url"))
    df = df.where(F.col("url").contains("://")).select("host", L.referrer_domain("url").alias("domain"))
    return (df.where(nonempty("domain")).groupBy("domain").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct(F.when(nonempty("host"), F.col("host"))).alias("hosts")))


def log_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty lines shipped more than once: copies and distinct files."""
    return (lines(spark, data_dir).where(nonempty("value")).groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("log_file").alias("files"))
            .where(F.col("copies") > 1))


def log_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per-host visits separated by more than ``gap_minutes`` of silence."""
    df = parse(lines(spark, data_dir), keep=(), with_time=True)
    ev = df.where(nonempty("host") & F.col("event_time").isNotNull()).select(
        "host", "event_time", "endpoint")
    return sessionize(ev, "host", "event_time", gap_minutes * 60, aggs=[
        F.count_distinct(F.when(nonempty("endpoint"), F.col("endpoint"))).alias("endpoints")])


def log_busy_minutes(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Host and UTC minute pairs with more than ``threshold`` requests."""
    df = lines(spark, data_dir).select(L.log_host("value").alias("host"),
                                       F.date_trunc("minute", L.event_time("value")).alias("minute"))
    return (df.where(nonempty("host") & F.col("minute").isNotNull()).groupBy("host", "minute")
            .agg(F.count(F.lit(1)).alias("hits")).where(F.col("hits") > threshold))


def log_distinct_hosts_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty hosts per UTC day."""
    df = lines(spark, data_dir).select(L.log_host("value").alias("host"),
                                       F.to_date(L.event_time("value")).alias("day"))
    return (df.where(F.col("day").isNotNull()).groupBy("day")
            .agg(F.approx_count_distinct(F.when(nonempty("host"), F.col("host")), rsd).alias("hosts")))


def log_endpoint_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Endpoints with at least ``share`` of all requests, with their counts.

    Counts are exact (a partially aggregated group-by); the total is a
    scalar subquery over the same counts.
    """
    ep = lines(spark, data_dir).select(L.log_request("value")[1].alias("endpoint"))
    counts = ep.where(nonempty("endpoint")).groupBy("endpoint").agg(F.count(F.lit(1)).alias("hits"))
    total = counts.agg(F.sum("hits"))
    return counts.where(F.col("hits") >= F.lit(share) * total.scalar())


def log_size_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile response sizes per status."""
    df = lines(spark, data_dir).select(L.log_status("value").alias("status"),
                                       L.log_size("value").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (df.where(F.col("status").isNotNull() & F.col("size").isNotNull()).groupBy("status")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
            .select("status", "lines", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


def site_link_rank(spark: SparkSession, data_dir: str,
                   prefix: str = "https://blog.example.com") -> DataFrame:
    """PageRank of the site's pages over internal referrals (referrer page -> requested page)."""
    df = lines(spark, data_dir).select(L.log_referrer("value").alias("url"),
                                       L.log_request("value")[1].alias("endpoint"))
    internal = df.where(F.col("url").startswith(prefix) & nonempty("endpoint"))
    src = F.substring(F.col("url"), len(prefix) + 1, 1 << 30)
    src = F.when(src == "", F.lit("/")).otherwise(src)
    edges = internal.select(F.regexp_replace(src, r"(?s)\?.*$", "").alias("src"),
                            F.regexp_replace("endpoint", r"(?s)\?.*$", "").alias("dst"))
    return pagerank(edges).select(F.col("node").alias("page"), "rank")


# ------------------------------------------------------------ rollup merge

def daily_host_rollup(df: DataFrame) -> DataFrame:
    parsed = df.select(L.log_host("value").alias("host"), F.to_date(L.event_time("value")).alias("day"),
                       L.log_size("value").alias("size"))
    return (parsed.where(nonempty("host") & F.col("day").isNotNull()).groupBy("day", "host")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes")))


ROLLUP_DDL = ('CREATE TABLE {table} ("day" DATE NOT NULL, "host" VARCHAR(32672) NOT NULL, '
              '"hits" BIGINT, "bytes" BIGINT, PRIMARY KEY ("day", "host"))')


def merge_rollup(rollup: DataFrame, url: str, table: str) -> None:
    """Merge a (day, host) rollup into a database table in one transaction.

    Rows are staged in parallel; one ``MERGE`` then replaces the keys of the
    run and keeps every other row, so a rerun or a restart leaves the same
    table.
    """
    spark = rollup.sparkSession
    if not db.table_exists(spark, url, table):
        db.execute(spark, url, [ROLLUP_DDL.format(table=table)])
    staging = db.stage(rollup.select("day", "host", "hits", "bytes"), url, table)
    try:
        db.execute(spark, url, [
            f'MERGE INTO {table} t USING {staging} s ON t."day" = s."day" AND t."host" = s."host" '
            f'WHEN MATCHED THEN UPDATE SET "hits" = s."hits", "bytes" = s."bytes" '
            f'WHEN NOT MATCHED THEN INSERT ("day", "host", "hits", "bytes") '
            f'VALUES (s."day", s."host", s."hits", s."bytes")'])
    finally:
        db.execute(spark, url, [f"DROP TABLE {staging}"])


def merge_rollup_files(rollup: DataFrame, table: str, base: str) -> None:
    """Merge a (day, host) rollup into a keyed table of Parquet files on shared storage.

    The keys of the run replace their rows and every other row stays, so a
    rerun or a restart leaves the same table.  A missing table is made in the
    new folder ``base``.
    """
    if not rollup.sparkSession.catalog.tableExists(table):
        create_keyed_table(rollup.limit(0), table, base, ["day", "host"])
    replace_rows(table, rollup)


def log_daily_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day, per-host hits and bytes merged into a keyed table.

    The table is in the database that ``tidepool.jdbc.url`` names, or else in
    files that every executor can reach.
    """
    rollup, url = daily_host_rollup(lines(spark, data_dir)), shared_database(spark)
    if url:
        merge_rollup(rollup, url, "HOST_DAILY")
        return spark.read.jdbc(url, "HOST_DAILY").select("day", "host", "hits", "bytes")
    table = unique_table_name("host_daily")
    merge_rollup_files(rollup, table, run_dir(spark, "log_daily_rollup_merge"))
    return spark.table(table).select("day", "host", "hits", "bytes")
