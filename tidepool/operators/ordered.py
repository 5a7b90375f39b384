"""Ordered per-key lookups that stay parallel under key skew.

``previous_value`` is ``lag(value) over (partition by keys order by order)``
without sending every row of a key to one task: rows are cut into (key,
slice of the order column) partitions; inside a slice a window gives the
predecessor, and the first row of a slice takes the last value of the key's
nearest earlier non-empty slice from a per-slice summary (one row per slice).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.workspace import ensure_checkpoint_dir


def previous_value(df: DataFrame, keys: Sequence[str], order: str, value: str,
                   slice_width: int) -> DataFrame:
    """Add ``__prev`` (the previous row's ``value`` within the key) and ``__has_prev``.

    ``order`` must be a unique integer within a key; ``slice_width`` sets how
    many consecutive order values share a window partition.
    """
    keys = list(keys)
    rows = df.withColumn("__s", F.floor(F.col(order) / F.lit(slice_width)))
    last_in_slice = F.max(F.struct(F.col(order).alias("__o"), F.col(value).alias("__v")))
    slices = rows.groupBy(*keys, "__s").agg(last_in_slice.alias("__last"))
    per_key = Window.partitionBy(*keys).orderBy("__s")
    slices = slices.select(*keys, "__s", F.lag("__last").over(per_key).alias("__before"))
    in_slice = Window.partitionBy(*keys, "__s").orderBy(order)
    rows = rows.join(slices, keys + ["__s"])
    first = F.row_number().over(in_slice) == 1
    prev_in = F.lag(value).over(in_slice)
    return (rows.withColumn("__has_prev", F.when(first, F.col("__before").isNotNull()).otherwise(F.lit(True)))
            .withColumn("__prev", F.when(first, F.col("__before.__v")).otherwise(prev_in))
            .drop("__s", "__before"))


def greatest_before(df: DataFrame, keys: Sequence[str], order: str, value: str, slice_width: int) -> DataFrame:
    """Add ``__before``: the greatest ``value`` of the key's rows that come earlier, NULL for its first row.

    The same slices as in :func:`previous_value`; ``order`` must be a unique integer within a key.
    """
    keys = list(keys)
    rows = df.withColumn("__s", F.floor(F.col(order) / F.lit(slice_width)))
    earlier = (Window.unboundedPreceding, -1)
    slices = rows.groupBy(*keys, "__s").agg(F.max(value).alias("__top"))
    slices = slices.select(*keys, "__s", F.max("__top").over(
        Window.partitionBy(*keys).orderBy("__s").rowsBetween(*earlier)).alias("__outside"))
    inside = F.max(value).over(Window.partitionBy(*keys, "__s").orderBy(order).rowsBetween(*earlier))
    return rows.join(slices, keys + ["__s"]).withColumn("__before", F.greatest(inside, "__outside")).drop("__s", "__outside")


def numbered(df: DataFrame, order: Sequence[str], name: str, start: int = 1) -> DataFrame:
    """Add consecutive numbers in the order of some columns, without one task for all rows.

    Rows are dealt to tasks in ranges of the order; only the sizes of the ranges (one row per
    task) meet in one place.  Ties must be full copies for reruns to agree.
    """
    ensure_checkpoint_dir(df.sparkSession)
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("__at", 33)
    ranges = dealt.groupBy(part.alias("__part")).agg(F.count("*").alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("__part", F.coalesce(before, F.lit(0)).alias("__before"))
    within = F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))
    return (dealt.join(F.broadcast(ranges), part == F.col("__part"))
            .withColumn(name, F.col("__before") + within + start).drop("__at", "__part", "__before"))
