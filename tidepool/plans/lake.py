"""Landing a headed CSV extract in an object store as Parquet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.shape import normalize_column_names
from tidepool.sinks.files import object_store_sink
from tidepool.sources.files import csv_text_scan


def csv_to_lake(spark: SparkSession, src: str, uri: str,
                fs_options: Mapping[str, str] | None = None) -> DataFrame:
    """Drop lines with a wrong field count, normalise the header names, keep values as text,
    and replace Parquet at ``uri``; returns the landed rows."""
    df = normalize_column_names(csv_text_scan(spark, src, header=True, drop_malformed=True))
    object_store_sink(df, uri, fs_options)
    return spark.read.parquet(uri)
