"""Dated-row jobs: quarantine of unreadable dates and calendar features.

Input table ``dated_rows``: ``id, name, dept, salary, date`` with ``date`` as
``y-M-d H:m:s`` text (often unpadded, sometimes invalid).  All calendar
columns are built-in expressions relative to a fixed ``as_of`` time, so a
rerun gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import temporal as T
from tidepool.functions.quality import strip_space
from tidepool.sinks import files as sinks
from tidepool.workspace import read_table, run_dir, unique_table_name, work_root

AS_OF = "2026-07-01 12:00:00"


def dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dated_rows")


def split_invalid_dates(df: DataFrame, reject_path: str) -> DataFrame:
    """Write rows whose date is NULL or unreadable (with a reason) to ``reject_path``.

    Returns the rows with a readable date, unchanged.
    """
    parsed = T.parse_timestamp_24h("date")
    reason = F.when(F.col("date").isNull(), F.lit("null")).when(parsed.isNull(), F.lit("unparsable"))
    df.select("id", "date", reason.alias("reason")).where(F.col("reason").isNotNull()) \
        .write.mode("overwrite").parquet(reject_path)
    return df.where(parsed.isNotNull())


def dated_rows_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows whose date cannot be read as a timestamp; returns the quarantined rows."""
    reject = f"{run_dir(spark, 'dated_rows_invalid_dates')}/rejects"
    split_invalid_dates(dated_rows(spark, data_dir), reject)
    return spark.read.parquet(reject)


def calendar_features(df: DataFrame, column: str = "date", as_of: str = AS_OF) -> DataFrame:
    """The input columns plus 24 calendar and clock columns relative to ``as_of``."""
    now = F.to_timestamp(F.lit(as_of))
    dt = T.parse_timestamp_24h(column)
    return df.select(
        "*",
        now.alias("system_date_time"),
        F.to_date(now).alias("system_date"),
        dt.alias("date_time"),
        F.unix_timestamp(now).alias("unix_timestamp"),
        F.to_date(F.lit("2020-12-31")).alias("str_to_date"),
        T.month_name(dt).alias("Month"),
        T.weekday_name(dt).alias("day_name"),
        T.add_days(dt, 10).alias("add_10days"),
        T.format_timestamp(dt, "d/M/y H:m:s").alias("date_to_string"),
        T.epoch_to_string(F.unix_timestamp(now)).alias("unix_time_to_str"),
        T.days_between(F.to_date(now), F.to_date(dt)).alias("days_diff"),
        T.subtract_hours(now, 24).alias("subtract_24hrs"),
        F.day(now).alias("day_"),
        F.hour(now).alias("extract_hr_from_date"),
        F.minute(now).alias("extract_minute"),
        F.to_date(now).alias("extract_date"),
        F.dayofweek(now).alias("day_of_week"),
        F.dayofmonth(now).alias("day_of_month"),
        F.dayofyear(now).alias("day_of_year"),
        T.to_epoch(dt).alias("convert_datetime_to_unixtime"),
        T.months_between(now, dt).alias("no_of_months"),
        T.add_months(dt, 65 * 12).alias("65_birth_date"),
        T.month_end(dt).alias("last_day_of_month"),
        T.next_weekday(dt, "WED").alias("next_wednesday"),
    )


def calendar_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features saved to a new catalog table (creation fails if it exists)."""
    table = unique_table_name("calendar_features")
    path = f"{work_root(spark)}/warehouse/{table}"
    sinks.table_create(calendar_features(dated_rows(spark, data_dir)), table, path=path)
    return spark.table(table)


def payroll_growth(df: DataFrame) -> DataFrame:
    """Per department and month of entry: who joined at what salary, and both totals up to then.

    A row's entry date is the part of ``date`` before any inner white space.  Rows are counted
    per month first, so the running totals order only one row for each month.
    """
    entered = T.parse_date(F.split(strip_space("date"), r"\s", 2)[0])
    months = (df.select("dept", F.trunc(entered, "month").alias("month"), "salary").where("month is not null")
              .groupBy("dept", "month").agg(F.count("*").alias("joined"), F.coalesce(F.sum("salary"), F.lit(0)).alias("joined_salary")))
    so_far = Window.partitionBy("dept").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select("*", F.sum("joined").over(so_far).alias("head_count"), F.sum("joined_salary").over(so_far).alias("total_salary"))


def dept_payroll_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each department's head count and salary bill grew month by month."""
    return payroll_growth(dated_rows(spark, data_dir))
