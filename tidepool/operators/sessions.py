"""Gap-based sessions that stay parallel when one client sends a large share of events.

A session is a maximal run of a key's events in time order where each event
follows the previous one by at most ``gap``.  The obvious plan, a window over
each key ordered by time, sends every event of a key to one task; a crawler
holding a third of all rows would then sort in a single task.

Here events are cut into (key, time bucket) slices instead:

1. Inside a slice a window finds each event's predecessor.  The first event
   of a slice takes as predecessor the last event of the key's nearest
   earlier non-empty slice, found on a small per-slice summary table.
2. Session starts are events whose predecessor is missing or more than
   ``gap`` earlier.  Each event's session start is the latest start at or
   before it: inside the slice by a running max, otherwise carried over from
   earlier slices on the same summary table.
3. Sessions are aggregated by (key, session start) with map-side partial
   aggregation, so a long session does not land whole in one task either.

Only summaries with one row per non-empty slice are ordered per key, never
the raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_sessions(events: DataFrame, key: str, ts: str, gap_seconds: int,
                    bucket: str = "1 hour") -> DataFrame:
    """Add ``session_start`` (a timestamp) to every event row."""
    bucket_expr = F.window(F.col(ts), bucket).start
    ev = events.withColumn("__b", bucket_expr)
    slices = ev.groupBy(key, "__b").agg(F.max(ts).alias("__bmax"))
    per_key = Window.partitionBy(key).orderBy("__b")
    slices = slices.withColumn("__prev_max", F.lag("__bmax").over(per_key))

    in_slice = Window.partitionBy(key, "__b").orderBy(ts)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_seconds))
    ev = ev.join(slices.select(key, "__b", "__prev_max"), [key, "__b"])
    prev = F.coalesce(F.lag(ts).over(in_slice), F.col("__prev_max"))
    ev = ev.withColumn("__start", prev.isNull() | (F.col(ts) > prev + gap))
    ev = ev.withColumn("__run_start", F.max(F.when(F.col("__start"), F.col(ts))).over(
        in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    last_start = ev.groupBy(key, "__b").agg(F.max(F.when(F.col("__start"), F.col(ts))).alias("__ls"))
    carried = last_start.withColumn("__carry", F.last("__ls", ignorenulls=True).over(
        per_key.rowsBetween(Window.unboundedPreceding, -1)))
    ev = ev.join(carried.select(key, "__b", "__carry"), [key, "__b"])
    return (ev.withColumn("session_start", F.coalesce("__run_start", "__carry"))
            .drop("__b", "__prev_max", "__start", "__run_start", "__carry"))


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int,
               aggs: Sequence[Column] = (), bucket: str = "1 hour") -> DataFrame:
    """One row per session: key, session_start, session_end, hits, plus ``aggs``."""
    tagged = assign_sessions(events, key, ts, gap_seconds, bucket)
    return tagged.groupBy(key, "session_start").agg(
        F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("hits"), *aggs)
