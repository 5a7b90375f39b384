"""Keyed merges and atomic publication of table snapshots.

``upsert`` applies a batch of keyed rows to a target as one set-based
operation: the batch is reduced to one row per key with ``min``/``max`` over
structs (partial aggregates, so a key that appears in a large share of the
batch is combined map-side), then meets the target in a single outer join on
unique keys.

``publish_snapshot`` writes a new version of a catalog table to a fresh
folder and then re-points the table at it with one metastore call, so
readers see either the old or the new rows, never a partial write.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_snapshot(spark: SparkSession, table: str, df: DataFrame, base: str) -> str:
    """Write ``df`` as a new Parquet version below ``base`` and point ``table`` at it."""
    path = f"{base}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return path


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
           order_by: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Apply ``batch`` to ``target`` by ``keys``, in ``order_by`` order of the batch.

    * keys only in the target stay as they are;
    * keys in both change only ``update_cols``, to the batch's **last** row
      for the key, even when that value is NULL;
    * keys only in the batch are inserted once: ``update_cols`` from the last
      batch row, other columns from the first;
    * batch rows with a NULL key part never match and are inserted as they are.

    ``order_by`` must be unique within a key.  ``target`` keys must be unique.
    """
    columns = list(columns or target.columns)
    others = [c for c in columns if c not in keys and c not in update_cols]
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = batch.where(has_key)
    loose = batch.where(~has_key).select(*columns)
    last = F.max(F.struct(F.col(order_by).alias("__o"), *[F.col(c) for c in update_cols]))
    first = F.min(F.struct(F.col(order_by).alias("__o"), *[F.col(c) for c in others]))
    reduced = keyed.groupBy(*keys).agg(last.alias("__last"), first.alias("__first"),
                                       F.lit(True).alias("__in_batch"))
    t = target.select(*columns).withColumn("__in_target", F.lit(True))
    joined = t.join(reduced, list(keys), "full_outer")

    def pick(c: str) -> Column:
        if c in keys:
            return F.col(c)
        if c in update_cols:
            return F.when(F.col("__in_batch").isNotNull(), F.col(f"__last.{c}")).otherwise(F.col(c))
        return F.when(F.col("__in_target").isNotNull(), F.col(c)).otherwise(F.col(f"__first.{c}"))

    merged = joined.select(*[pick(c).alias(c) for c in columns])
    return merged.unionByName(loose)
