"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Two vectors whose cosine is high enough lie close together, so they lie close on any line
that both are projected on.  Vectors collide on a line if one is within a window centred on the
other.  A pair that collides on nearly all of many random lines is verified by its
cosine, and others are not.  How many collisions are needed follows from the recall wanted
for a pair just at the limit.

Projections also decide which vectors meet at all.  Sorted by one of them, vectors are
split in the middle, and those within a window of the split are copied to the other side.
Parts are split again, each by the projection that spreads it most, until they fit a task.

Equal vectors are one row throughout, however many rows share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import shards
from tidepool.llm.components import components
from tidepool.llm.frames import id_of, node_of, settled
from tidepool.workspace import read_table

#: Number of projections, and those that all pairs of a block are compared on first.
LINES, FIRST = 32, 8
#: Half a window, in standard deviations of the distance that a pair at the limit has on a line.
REACH = 3.3
#: Share of the pairs at the limit that must pass the count.
RECALL = 0.999
#: Vectors from which the splits are chosen, and those compared in one block of a task.
SAMPLE, BLOCK = 20_000, 1500


def lines(size: int) -> np.ndarray:
    """Random directions, one per column, for vectors of ``size`` components."""
    found = np.random.default_rng(7).normal(size=(size, LINES))
    return found / np.linalg.norm(found, axis=0)


def half_window(size: int, least: float) -> float:
    """How far a pair with cosine ``least`` lies apart on a line, with few exceptions."""
    apart = sqrt(max(0, 2 - 2 * least))
    return min(apart, REACH * apart / sqrt(size)) + 1e-6


def collisions_needed() -> int:
    """The largest count that a pair at the limit reaches with probability ``RECALL``."""
    hit = erf(REACH / sqrt(2))
    reached = [sum(comb(LINES, k) * hit**k * (1 - hit) ** (LINES - k) for k in range(n, LINES + 1)) for n in range(LINES + 1)]
    return max(n for n in range(LINES + 1) if reached[n] >= RECALL)


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of length one; shorter ones are filled with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    found = np.zeros((len(vectors), size))
    found[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy()
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def close_pairs(unit: np.ndarray, one: np.ndarray, other: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row in ``one`` and a row in ``other`` whose cosine is at least ``least``."""
    reach, missed = half_window(unit.shape[1], least), LINES - collisions_needed()
    on_lines = (unit @ lines(unit.shape[1])).astype(np.float32).T
    on_lines = on_lines[np.argsort(-on_lines.std(axis=1))]
    one, other = one[np.argsort(on_lines[0, one])], other[np.argsort(on_lines[0, other])]
    found = [(np.arange(0), np.arange(0))]
    for at in range(0, len(one), 128):
        asked = one[at:at + 128]
        low, high = np.searchsorted(on_lines[0, other], on_lines[0, asked[[0, -1]]] + np.float32([-reach, reach]))
        near = other[low:high]
        count = np.zeros((len(asked), len(near)), np.uint8)
        for line in on_lines[:FIRST]:
            count += np.abs(line[asked, None] - line[None, near]) <= reach
        a, b = (side[at] for side, at in zip((asked, near), np.nonzero(count >= FIRST - missed), strict=True))
        count = count[count >= FIRST - missed].astype(int) + (np.abs(on_lines[FIRST:, a] - on_lines[FIRST:, b]) <= reach).sum(axis=0)
        a, b = a[count >= LINES - missed], b[count >= LINES - missed]
        close = np.einsum("ij,ij->i", unit[a], unit[b]) >= least
        found.append((a[close], b[close]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def close_links(nodes: DataFrame, least: float) -> DataFrame:
    """Links that connect all vectors with a cosine of at least ``least``, and how many rows each links to.

    ``nodes`` has one row per distinct vector: ``node`` (an id), ``embedding`` and ``copies``.
    Returns ``node``, ``root`` and ``n_links``, perhaps several rows for a node; the counts add up.
    """
    count, size = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    directions, reach = lines(size or 1), half_window(size or 1, least)
    known = nodes.select("embedding").sample(min(1.0, SAMPLE / max(count, 1)), seed=1).limit(2 * SAMPLE).toArrow()["embedding"]
    known = _unit(known.combine_chunks(), size or 1) @ directions if len(known) else np.zeros((0, LINES))
    scale = max(count, 1) / max(len(known), 1)

    def measure(rows: np.ndarray, line: int) -> np.ndarray:
        return rows[:, line]

    tree = shards.grow(known, lambda part, depth: int(np.argsort(-part.std(axis=0))[depth % 3]), measure, max(4, int(BLOCK / scale)))
    shards.set_blocks(tree, known, measure, reach, scale, BLOCK)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            nodes = batch["node"].to_numpy()
            for leaf, home, visit in shards.deal(tree, _unit(batch["embedding"], size) @ directions, measure, reach):
                for rows, is_home in ((home, True), (visit, False)):
                    if len(rows):
                        at, i, j, first = shards.tasks(leaf, nodes[rows], is_home)
                        places = [pa.array(np.full(len(at), leaf.number), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(first)]
                        yield pa.record_batch([*places, *batch.take(pa.array(rows[at])).columns],
                                              ["shard", "i", "j", "first", *batch.schema.names])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("node").combine_chunks()
        node, copies, first = (table[c].to_numpy() for c in ("node", "copies", "first"))
        one, other = np.flatnonzero(first), np.flatnonzero(~first)
        within = table["i"][0] == table["j"][0]
        a, b = close_pairs(_unit(table["embedding"].combine_chunks(), size), one, one if within else other, least)
        if within:
            a, b = a[a < b], b[a < b]
        links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
        linked = np.flatnonzero(links)
        return pa.table({"node": node[linked], "root": node[shards.local_roots(len(node), a, b)[linked]], "n_links": links[linked].astype(np.int64)})

    kind = nodes.schema["embedding"].dataType.simpleString()
    dealt = nodes.select("node", "copies", "embedding").mapInArrow(
        deal, f"shard int, i int, j int, first boolean, node long, copies long, embedding {kind}")
    return dealt.groupBy("shard", "i", "j").applyInArrow(compare, "node long, root long, n_links long")


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``; others are ignored): ``vec_id``,
    ``n_links``, ``component_id`` and ``kept``.

    Rows link where the cosine of their vectors is ``least`` or more.  ``n_links`` counts the other rows
    that a row links to, and ``component_id`` is the smallest id that links lead to.  Vectors
    that are null, empty or zero, or hold a null, NaN or infinity, link with nothing.  Of two
    vectors of unequal length, the shorter one counts as ending in zeros.  Rows without an id link like
    others and never name a group that has a row with one.
    """
    def wrong(x):
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    usable = F.coalesce(F.exists("embedding", lambda x: x != 0) & ~F.exists("embedding", wrong), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, F.col("embedding")).alias("embedding"))
    nodes = settled(rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
                    .select(node_of(F.col("least"), F.col("embedding")).alias("node"), "copies", "embedding"))
    links = settled(close_links(nodes, least))
    roots = components(links.select("node", "root"))
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    # Joined by vectors alone, rows are sorted by them, and Spark normalizes all their numbers again in each comparison.
    mark = F.xxhash64("embedding").alias("mark")
    found = (nodes.join(counts, "node", "left").join(roots, F.col("node") == F.col("high"), "left")
             .select(mark, "embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     id_of(F.coalesce("low", "node")).alias("component_id")))
    linked = rows.where("embedding is not null").select("*", mark).join(found, ["mark", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("embedding is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def close_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings: cosine 0.95 or more."""
    return near_duplicates(read_table(spark, sf_dir, "embeddings"))
