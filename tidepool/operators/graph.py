"""PageRank over an edge table, by power iteration on DataFrames.

With uniform teleportation and the rank of dangling nodes (no out-edges)
spread evenly over all nodes, the PageRank equation

    r = (1-d)/N + d * (P^T r + (sum of dangling r)/N)

adds the same number to every node, so ``r`` is proportional to the solution
of ``x = 1 + d * P^T x`` where ``P`` ignores dangling nodes; normalising ``x``
to sum 1 gives ``r``.  That iteration needs no global scalar per step, so
``check_every`` steps chain lazily into one job: each step is a join of the
edges with ``x`` on the source node and an aggregation by target node.

Edges are hash-partitioned on their source and ``x`` on its node with the
same partition count, so the join needs no exchange; the aggregation by
target is the one shuffle per step.  A reliable checkpoint materialises every
``check_every``-th step and cuts lineage; the convergence test there returns
two numbers to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.workspace import ensure_checkpoint_dir


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
             tol: float = 1e-11, max_iter: int = 500, check_every: int = 10) -> DataFrame:
    """Ranks ``(node, rank)`` summing to 1.

    Solves ``r(v) = (1-d)/N + d * (sum over u->v of r(u)/out(u) + sum over
    dangling u of r(u)/N)``.  Duplicate edges count once and self-edges are
    dropped.  Stops when the L1 change over ``check_every`` steps, relative to
    the total, falls below ``tol``, and raises an error if ``max_iter`` steps are not enough.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = (edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
         .where(F.col("src") != F.col("dst")).distinct())
    out = e.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    weighted = (e.join(out, "src").select("src", "dst", (F.lit(1.0) / F.col("out")).alias("wt"))
                .repartition(parts, "src").checkpoint(eager=True))
    nodes = (weighted.select(F.col("src").alias("node")).union(weighted.select(F.col("dst").alias("node")))
             .distinct().repartition(parts, "node").checkpoint(eager=True))
    x = nodes.withColumn("x", F.lit(1.0))
    previous = x
    total = None
    steps = max(check_every, (max_iter // check_every) * check_every)
    for i in range(1, steps + 1):
        contrib = (weighted.join(x.select(F.col("node").alias("src"), "x"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("x") * F.col("wt")).alias("__in")))
        x = nodes.join(contrib, "node", "left").select(
            "node", (F.lit(1.0) + F.lit(damping) * F.coalesce("__in", F.lit(0.0))).alias("x"))
        if i % check_every == 0:
            x = x.checkpoint(eager=True)
            delta, total = (x.join(previous.select("node", F.col("x").alias("__old")), "node")
                            .agg(F.sum(F.abs(F.col("x") - F.col("__old"))), F.sum("x")).first())
            previous = x
            if total is None or delta <= tol * total:
                break
    else:
        raise RuntimeError(f"ranks still changed after {steps} steps")
    if not total:
        return spark.createDataFrame([], "node string, rank double")
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
