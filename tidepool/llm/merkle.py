"""Merkle trees over a dataset, written as logs in postorder.

Every group of documents (a language, say) has a tree of its own.  Each run of eight nodes
has one node above it, and the roots of the groups are the leaves of one last tree.  A tree
is kept as a log to which a node is appended as soon as everything below it is complete.  The
place of a node in the log follows from the sizes of the subtrees before it, so it is computed
and never searched for.

Builders work side by side, each on an aligned part of the leaves, and write what belongs
together in the log as one piece.  Builders of the next tier go on from the nodes at the top
of those parts.  The proof of a document is the siblings along its way up: those inside its
builder's piece are cut out of it, the few above are looked up by their places.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.frames import settled, unpacked, with_columns, with_rest

#: Nodes below one node, and levels that one builder completes (4,096 leaves).
WIDTH, LEVELS = 8, 4
#: Length of a digest as hexadecimal text.
DIGEST = 64
PROOF = "array<struct<place:int,siblings:string>>"


def leaf_digest(*columns: str) -> Column:
    """SHA-256 over the values in order: ``-`` for null, else the length in bytes, a colon and the value."""
    def value(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(value, columns)).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    def above(node: Column, run: Column) -> Column:
        cut = run["place"] * DIGEST
        return F.sha2(F.concat(F.substring(run["siblings"], F.lit(1), cut), node,
                               F.substring(run["siblings"], cut + 1, F.length(run["siblings"]))).cast("binary"), 256)

    return F.aggregate(proof, leaf, above)


def height(leaves: int) -> int:
    """Levels above the leaves."""
    levels = 0
    while WIDTH ** levels < leaves:
        levels += 1
    return levels


def position(level: int, number: int, leaves: int) -> int:
    """Place in the log of the ``number``-th node of a level, from 0.

    Before the subtree of the node come all nodes that end left of it, and the node itself is
    the last of its subtree.
    """
    first = number * WIDTH ** level
    within = min(WIDTH ** level, leaves - first)
    before = sum(first // WIDTH ** n for n in range(height(leaves) + 1))
    return before + sum(-(-within // WIDTH ** n) for n in range(level + 1)) - 1


def completed(nodes: Iterable[str], levels: int) -> Iterator[tuple[int, str]]:
    """All nodes of a subtree with their levels, each as soon as it is complete."""
    runs = [[] for _ in range(levels + 1)]

    def add(node: str, level: int) -> Iterator[tuple[int, str]]:
        yield level, node
        runs[level].append(node)
        if len(runs[level]) == WIDTH and level < levels:
            yield from close(level)

    def close(level: int) -> Iterator[tuple[int, str]]:
        node = hashlib.sha256("".join(runs[level]).encode()).hexdigest()
        runs[level].clear()
        yield from add(node, level + 1)

    for node in nodes:
        yield from add(node, 0)
    for level in range(levels):
        if runs[level]:
            yield from close(level)


def placed(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, from 0 in the order of the columns, and ``leaves``, the rows of the tree.

    Rows are dealt in ranges of that order, so that a tree with most of the rows is spread over
    many tasks; only the numbers of rows per range meet.
    """
    dealt = settled(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                    .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    counts = dealt.groupBy(F.col(tree).alias("of"), part.alias("part")).agg(F.min("at").alias("start"), F.count("*").alias("rows"))
    whole = Window.partitionBy("of")
    before = F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("of", "part", (F.coalesce(before, F.lit(0)) - F.col("start")).alias("shift"), F.sum("rows").over(whole).alias("leaves"))
    return (dealt.join(counts, F.col(tree).eqNullSafe(F.col("of")) & (part == F.col("part")))
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "of", "part", "shift"))


def _build(tier: int):
    """A builder of one tier: appends the nodes above an aligned part of the nodes below."""
    low = tier * LEVELS

    def build(part: pa.Table) -> pa.Table:
        part = part.sort_by("place")
        tree, leaves, first = part["tree"][0], part["leaves"][0].as_py(), part["place"][0].as_py()
        levels = min(height(leaves) - low, LEVELS)
        nodes = list(completed(part["node"].to_pylist(), levels))
        found = []
        if tier == 0:  # all nodes below the top one follow each other in the log
            found.append((position(0, first, leaves), -1, first // WIDTH ** LEVELS, "".join(node for _, node in nodes[:-1])))
            nodes = nodes[-1:]
        made = {}
        for level, node in nodes:
            number = first // WIDTH ** level + made.get(level, 0)
            made[level] = made.get(level, 0) + 1
            if level or not tier:  # the tier below wrote its own nodes
                found.append((position(low + level, number, leaves), low + level, number, node))
        spots, heights, numbers, digests = zip(*found, strict=True)
        return pa.table({"tree": pa.array([tree.as_py()] * len(found), part.schema.field("tree").type), "leaves": [leaves] * len(found),
                         "position": pa.array(spots, pa.int64()), "level": pa.array(heights, pa.int32()),
                         "number": pa.array(numbers, pa.int64()), "node": digests})

    return build


def append_log(leaves: DataFrame) -> DataFrame:
    """The log of each tree, from ``tree``, ``place``, ``leaves`` and ``node``.

    One row per piece: its first ``position``, and ``node``, the digests that follow each other
    from there.  Pieces of level -1 hold all nodes of a builder but the top one, which has a row
    of its own, as all nodes above have.
    """
    most = leaves.agg(F.max("leaves")).first()[0] or 1
    schema = f"tree {leaves.schema['tree'].dataType.simpleString()}, leaves long, position long, level int, number long, node string"
    log, below, tier = None, leaves.select("tree", "place", "leaves", "node"), 0
    while log is None or WIDTH ** (tier * LEVELS) < most:
        made = settled(below.groupBy("tree", F.shiftright("place", 3 * LEVELS)).applyInArrow(_build(tier), schema))
        log, tier = made if log is None else log.union(made), tier + 1
        below = made.where((F.col("level") == tier * LEVELS) & (F.col("leaves") > WIDTH ** (tier * LEVELS))).withColumn("place", F.col("number"))
    return log


def _siblings_above(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places in the log of all siblings that the top node of a builder meets on its way up."""
    for batch in batches:
        rows, spots, levels = [], [], []
        for at, (leaves, part) in enumerate(zip(batch["leaves"].to_pylist(), batch["number"].to_pylist(), strict=True)):
            for level in range(LEVELS, height(leaves)):
                own = part // WIDTH ** (level - LEVELS)
                start, end = own // WIDTH * WIDTH, -(-leaves // WIDTH ** level)
                for number in range(start, min(start + WIDTH, end)):
                    if number != own:
                        rows.append(at)
                        spots.append(position(level, number, leaves))
                        levels.append(level)
        chosen = batch.take(pa.array(rows, pa.int64()))
        yield pa.record_batch([chosen["tree"], chosen["number"], pa.array(spots, pa.int64()), pa.array(levels, pa.int32())],
                              ["tree", "part", "position", "level"])


def with_proofs(leaves: DataFrame, log: DataFrame) -> DataFrame:
    """``leaves`` with ``proof``: for each level, the node's place in its run and the run's other digests."""
    kind = leaves.schema["tree"].dataType.simpleString()
    pieces = log.where("level = -1").select("tree", F.col("number").alias("part"), "position", "level", "node")
    wanted = (log.where("level = -1").select("tree", "leaves", "number")
              .mapInArrow(_siblings_above, f"tree {kind}, part long, position long, level int"))
    tops = log.where("level >= 0").select(F.col("tree").alias("of"), F.col("position").alias("spot"), "node")
    above = wanted.join(tops, F.col("tree").eqNullSafe(F.col("of")) & (F.col("position") == F.col("spot"))).select(pieces.columns)

    def prove(own: pa.Table, parts: pa.Table) -> pa.Table:
        total, upper = (own["leaves"][0].as_py() if len(own) else 0), {}
        for spot, level, node in sorted(zip(*(parts[c].to_pylist() for c in ("position", "level", "node")), strict=True)):
            if level < 0:
                start, piece = spot, node
            else:
                upper[level] = upper.get(level, "") + node

        @functools.cache
        def run(level: int, first: int) -> str:
            """The digests of one run, cut out of the builder's piece by their places in the log."""
            cuts = (DIGEST * (position(level, n, total) - start) for n in range(first, min(first + WIDTH, -(-total // WIDTH ** level))))
            return "".join(piece[cut:cut + DIGEST] for cut in cuts)

        proofs = []
        for number in own["place"].to_pylist():
            proof = []
            for level in range(height(total)):
                place = number % WIDTH
                if level < LEVELS:
                    nodes = run(level, number - place)
                    nodes = nodes[:place * DIGEST] + nodes[(place + 1) * DIGEST:]
                else:
                    nodes = upper.get(level, "")
                proof.append({"place": place, "siblings": nodes})
                number //= WIDTH
            proofs.append(proof)
        return own.append_column("proof", pa.array(proofs, pa.list_(pa.struct({"place": pa.int32(), "siblings": pa.string()}))))

    part = F.shiftright("place", 3 * LEVELS)
    return (leaves.groupBy("tree", part).cogroup(above.union(pieces).groupBy("tree", "part"))
            .applyInArrow(prove, with_columns(leaves.schema, f"proof {PROOF}")))


def manifest(leaves: DataFrame, tree: str, order: str) -> DataFrame:
    """``leaves`` (digests in ``leaf``) with ``subroot``, ``root`` and ``proof``.

    The leaves of each value of ``tree`` are ordered by ``order`` (null first) and have their root in
    ``subroot``.  The subroots, ordered by ``tree`` (null first, then by bytes), have theirs in
    ``root``.  ``proof`` leads from the leaf to the root; see :func:`folded`.  Rows that repeat
    an ``order`` value are leaves of their own, ordered by their digests.  Other columns stay,
    unless they have the name of a new one.  No rows give no rows.
    """
    rows, rest = with_rest(leaves, dict.fromkeys([tree, order, "leaf"]), ["subroot", "root", "proof"])
    rows = rows.select(F.col(tree).alias("tree"), F.col(order).alias("order"), F.col("leaf").alias("node"), "rest")
    rows = settled(placed(settled(rows), "tree", "order", "node"))
    log = append_log(rows)
    last = log.where(F.col("level") >= 0).groupBy("tree").agg(F.max_by("node", "position").alias("node"))
    tops = placed(last.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "node"), "tree", "name")
    top_log = append_log(tops)
    root = top_log.where(F.col("level") >= 0).agg(F.max_by("node", "position").alias("root"))
    tops = with_proofs(tops, top_log).select("name", F.col("node").alias("subroot"), F.col("proof").alias("above")).join(F.broadcast(root))
    return (with_proofs(rows, log).join(tops, F.col("tree").eqNullSafe(F.col("name")))
            .select(F.col("tree").alias(tree), F.col("order").alias(order), F.col("node").alias("leaf"), *unpacked(rest),
                    "subroot", "root", F.concat("proof", "above").alias("proof")))
