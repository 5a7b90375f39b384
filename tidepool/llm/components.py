"""Connected components of links that no single task can hold.

Each round moves links towards the smallest id: first every node hands its larger
neighbours to its smallest one, then every node does so with its smaller neighbours.  The
links end as stars around the smallest id of each component.  The number of rounds grows
with the logarithm of the longest chain of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.frames import settled


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """One row (``high``, ``low``) per linked id but the smallest of each component, ``low``.

    ``links`` has two columns of ids; order, repeats and links of an id to itself don't
    matter.  Ids without links are not in the result.
    """
    one, two = links.columns
    links = settled(links.where(F.col(one) != F.col(two))
                    .select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low")).distinct())
    state = _state(links)
    while state[0]:
        both = links.union(links.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
        links = (both.where("near > node").join(least, "node")
                 .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct())
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), "least")
        links = settled(moved.union(least).toDF("high", "low").distinct())
        last, state = state, _state(links)
        if state == last:
            break
    return links
