"""Spatial operators: k-means clustering to a verified fixed point, and exact
nearest neighbours on the sphere without comparing all pairs.
"""

from __future__ import annotations

from math import isclose, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.workspace import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0088
#: Columns that number the cells of a grid.
CELL = ["gx", "gy", "gz"]
#: Points that share a grid cell on average, at most, when a search for neighbours begins.
CROWD = 12
#: Grid cells don't get narrower than this (in radii; 6 micrometres on Earth).
FINEST = 1e-12


# ------------------------------------------------------------ k-means

def _nearest(k_centers: list[tuple[float, float]]) -> Column:
    """Struct of squared distance ``d`` and index ``c`` of the nearest center (ties to the lower index)."""
    cands = [F.struct((F.pow(F.col("x") - F.lit(cx), 2) + F.pow(F.col("y") - F.lit(cy), 2)).alias("d"),
                      F.lit(i).alias("c")) for i, (cx, cy) in enumerate(k_centers)]
    return F.array_min(F.array(*cands))


def _assign(k_centers: list[tuple[float, float]]) -> Column:
    return _nearest(k_centers)["c"]


def kmeans_fixed_point(points: DataFrame, key: str, k: int, seed: int = 7,
                       max_rounds: int = 200) -> DataFrame:
    """Cluster planar points ``(key, x, y)`` into ``k`` groups.

    Spark ML's k-means (k-means|| seeding) gives starting centers; Lloyd
    rounds then continue until the centers reproduce themselves, so the
    result is a fixed point up to rounding: every center is the mean of its points and no
    point is strictly closer to another center.  Empty clusters are reseeded
    at the points farthest from their centers, each at another one.  Each round is one
    aggregation returning ``k`` rows; distances are literal expressions, no UDF.
    Returns ``key, cluster, cx, cy``.  Raises an error if ``max_rounds`` are not enough.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = points.select(key, F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    ensure_checkpoint_dir(points.sparkSession)
    pts = pts.checkpoint()  # every round reads the points again
    distinct = pts.select("x", "y").distinct().limit(k).count()
    k_eff = max(1, min(k, distinct))
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="__f").transform(pts)
    model = KMeans(k=k_eff, seed=seed, featuresCol="__f", maxIter=50, tol=0.0).fit(vec)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        assigned = pts.withColumn("cluster", _assign(centers))
        stats = {r["cluster"]: (r["mx"], r["my"]) for r in
                 assigned.groupBy("cluster").agg(F.avg("x").alias("mx"), F.avg("y").alias("my")).collect()}
        empty = [i for i in range(len(centers)) if i not in stats]
        if empty:
            far = (pts.select("x", "y", _nearest(centers)["d"].alias("__d")).distinct()
                   .orderBy(F.desc("__d"), "x", "y").limit(len(empty)).collect())
            stats |= {i: (r["x"], r["y"]) for i, r in zip(empty, far)}
        new = [stats[i] for i in range(len(centers))]
        still = all(isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for n, c in zip(new, centers) for a, b in zip(n, c))
        centers = new
        if still:
            break
    else:
        raise RuntimeError(f"k-means reached no fixed point in {max_rounds} rounds")
    result = pts.withColumn("cluster", _assign(centers))
    table = points.sparkSession.createDataFrame(
        [(i, cx, cy) for i, (cx, cy) in enumerate(centers)], "cluster int, cx double, cy double")
    return result.join(F.broadcast(table), "cluster").select(key, "cluster", "cx", "cy")


# ------------------------------------------------------------ nearest neighbours

def unit_vector(lat: Column, lon: Column) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cell(coordinate: Column, width: float) -> Column:
    return F.floor((coordinate + F.lit(1.0)) / F.lit(width))


def _in_cells(points: DataFrame, axes: list[str], width: float) -> DataFrame:
    """``points`` with the grid cell ``gx, gy, gz`` that each lies in."""
    return points.select("*", *[_cell(F.col(a), width).alias(g) for a, g in zip(axes, CELL)])


def _in_cells_around(points: DataFrame, axes: list[str], width: float, reach: Column) -> DataFrame:
    """A copy of each point for every grid cell that lies within ``reach`` of it on each axis."""
    for a, g in zip(axes, CELL):
        lowest, highest = _cell(F.col(a) - reach, width), _cell(F.col(a) + reach, width)
        points = points.select("*", F.explode(F.sequence(lowest, highest)).alias(g))
    return points


def cell_width(points: DataFrame, axes: list[str]) -> float:
    """A width of grid cells at which points share theirs with at most ``CROWD`` points on average."""
    width = 2.0
    while True:
        cells = _in_cells(points, axes, width).groupBy(*CELL).agg(F.count("*").cast("double").alias("n"))
        shared = cells.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 0
        if shared <= CROWD or width < FINEST:
            return width
        width *= 0.9 * sqrt(CROWD / shared)


def nearest_neighbors(points: DataFrame, key: str = "id", lat: str = "lat", lon: str = "lon",
                      start_cell: float | None = None, growth: float = 4.0) -> DataFrame:
    """For each point, the nearest other point by great-circle distance (ties: smaller key).

    Points become unit vectors; chord length orders pairs exactly as the
    great-circle distance does.  They lie in the cells of a 3-D grid.  The nearest
    point in its own cell bounds how far a point has to look, and only cells within
    that distance are searched for a nearer one; most often there is no other.
    Points alone in their cell repeat with cells ``growth`` times larger, and
    then look around by half a cell for their bound.

    The first cells are ``start_cell`` wide, or else as the density of the points asks for,
    so dense regions don't compare all their points with each other.  Of many points at one
    place, only the two with the smallest keys are compared with others, since no
    other can be a nearest neighbour.  Returns ``key, neighbor, distance_km``.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    xyz = unit_vector(F.col(lat), F.col(lon))
    pts = points.select(F.col(key).alias("k"), F.col(lat).alias("lat"), F.col(lon).alias("lon"),
                        xyz[0].alias("x"), xyz[1].alias("y"), xyz[2].alias("z"))
    pts = pts.checkpoint(eager=True)
    total = pts.count()
    if total < 2:
        return spark.createDataFrame([], f"{key} string, neighbor string, distance_km double")
    rank = F.dense_rank().over(Window.partitionBy("x", "y", "z").orderBy("k"))
    others = (pts.where(F.col("k").isNotNull()).withColumn("rank", rank).where(F.col("rank") <= 2)
              .select(*[F.col(c).alias(f"n{c}") for c in pts.columns]).checkpoint(eager=True))
    chord2 = (F.pow(F.col("x") - F.col("nx"), 2) + F.pow(F.col("y") - F.col("ny"), 2)
              + F.pow(F.col("z") - F.col("nz"), 2))
    own, near = ["x", "y", "z"], ["nx", "ny", "nz"]
    cell = start_cell or cell_width(others, near)
    results = []
    pending = pts
    placed = _in_cells(pending, own, cell)
    while True:
        grid = _in_cells(others, near, cell)
        bounded = (placed.join(grid, CELL).where(F.col("k") != F.col("nk"))
                   .groupBy(*CELL, *pts.columns).agg(F.min(chord2).alias("bound")).drop(*CELL))
        reach = F.sqrt("bound") * F.lit(1 + 1e-9) + F.lit(1e-15)  # a little more, for rounding
        pairs = (_in_cells_around(bounded, own, cell, reach).join(grid, CELL)
                 .where((F.col("k") != F.col("nk")) & (chord2 <= F.col("bound"))))
        best = (pairs.select("k", "lat", "lon", "nk", "nlat", "nlon", chord2.alias("c2"))
                .groupBy("k").agg(F.min(F.struct("c2", "nk", "nlat", "nlon", "lat", "lon")).alias("b")))
        best = best.checkpoint(eager=True)
        results.append(best)
        pending = pending.join(best.select("k"), "k", "left_anti").checkpoint(eager=True)
        if cell > 2 or pending.isEmpty():  # beyond 2, all points share one cell
            break
        cell *= growth
        placed = _in_cells_around(pending, own, cell, F.lit(cell / 2))
    found = results[0]
    for r in results[1:]:
        found = found.unionByName(r)
    return found.select(F.col("k").alias(key), F.col("b.nk").alias("neighbor"),
                        haversine_km(F.col("b.lat"), F.col("b.lon"), F.col("b.nlat"), F.col("b.nlon"))
                        .alias("distance_km"))
