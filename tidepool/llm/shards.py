"""Exact close pairs without all pairs: rows go to shards by their measures.

A tree splits the rows again and again by one number: a distance to a vantage point, or a
projection on a direction.  Rows that may link differ in that number by at most a known
``reach``.  So each row has one home shard, and visits another one only where the split
lies within reach of it.  Any two rows within reach at every split meet in exactly one
shard, the home of one of them.

The tree is grown from a bounded sample of the rows.  This decides only how evenly the
shards are filled, not which pairs meet.  A shard too large for one task, such as one of
thousands of near copies, is cut into blocks, and each pair of blocks is a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np


@dataclass
class Leaf:
    """A shard, with the number of blocks for its own rows and for its visitors."""
    number: int = 0
    homes: int = 1
    visits: int = 0


@dataclass
class Split:
    axis: object
    limit: float
    low: Split | Leaf
    high: Split | Leaf


Measure = Callable[[np.ndarray, object], np.ndarray]


def grow(sample: np.ndarray, axes: Iterator, measure: Measure, rows: int) -> Split | Leaf:
    """A tree whose leaves hold at most ``rows`` of the sample, where a split can do that.

    ``axes(part, depth)`` gives the next axis for a part of the sample.
    """
    def part(at: np.ndarray, depth: int) -> Split | Leaf:
        for attempt in range(3 if len(at) > rows else 0):
            axis = axes(sample[at], depth + attempt)
            values = measure(sample[at], axis)
            limit = np.median(values)
            low = values <= limit
            if low.all():
                low = values < limit
                limit = values[low].max() if low.any() else limit
            if 0.1 < low.mean() < 0.9:
                return Split(axis, float(limit), part(at[low], depth + 1), part(at[~low], depth + 1))
        return Leaf()

    return part(np.arange(len(sample)), 0)


def deal(tree: Split | Leaf, rows: np.ndarray, measure: Measure, reach: float) -> Iterator[tuple]:
    """For each leaf that rows reach: the leaf, rows at home there, rows that visit it."""
    def down(node, home, visit):
        if not len(home) and not len(visit):
            return
        if isinstance(node, Leaf):
            yield node, home, visit
            return
        at, by = measure(rows[home], node.axis), measure(rows[visit], node.axis)
        low = at <= node.limit
        yield from down(node.low, home[low],
                        np.concatenate([visit[by <= node.limit + reach], home[~low & (at <= node.limit + reach)]]))
        yield from down(node.high, home[~low], visit[by > node.limit - reach])

    yield from down(tree, np.arange(len(rows)), np.arange(0))


def set_blocks(tree: Split | Leaf, sample: np.ndarray, measure: Measure, reach: float, scale: float,
               rows: int) -> None:
    """Numbers the leaves and gives each as many blocks as its expected rows need.

    ``scale`` is the number of rows for each row of the sample.
    """
    for number, (leaf, home, visit) in enumerate(deal(tree, sample, measure, reach)):
        leaf.number = number
        leaf.homes = max(1, round(len(home) * scale / rows))
        leaf.visits = max(1, round(len(visit) * scale / rows))
    unseen = number + 1 if len(sample) else 0

    def rest(node):
        nonlocal unseen
        if isinstance(node, Split):
            rest(node.low)
            rest(node.high)
        elif not node.visits:
            node.number, node.visits, unseen = unseen, 1, unseen + 1

    rest(tree)


def tasks(leaf: Leaf, ids: np.ndarray, home: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of blocks that rows of a leaf belong to.

    Returns positions in ``ids``, the two block numbers, and whether the row stands on the
    first side.  Home blocks come first.  Task (i, j) compares home block i with block j.
    """
    block = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
    if not home:
        at = np.repeat(np.arange(len(ids)), leaf.homes)
        return (at, np.tile(np.arange(leaf.homes), len(ids)), leaf.homes + (block % np.uint64(leaf.visits))[at].astype(int),
                np.zeros(len(at), bool))
    every = leaf.homes + leaf.visits
    at = np.repeat(np.arange(len(ids)), every)
    own, other = (block % np.uint64(leaf.homes))[at].astype(int), np.tile(np.arange(every), len(ids))
    return at, np.minimum(own, other), np.maximum(own, other), own <= other


def local_roots(count: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For rows 0 to count - 1 and links between them: the smallest row that each can reach."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[one], root[two])
        new = root.copy()
        np.minimum.at(new, one, low)
        np.minimum.at(new, two, low)
        np.minimum.at(new, root[one], low)
        np.minimum.at(new, root[two], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
