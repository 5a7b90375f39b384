"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has a bit set where more than half of a text's shingle hashes have it set.
Texts that share most shingles differ in few bits.  Fingerprints within ``max_bits`` link,
and linked documents form groups.

Search.  A vantage-point tree deals out the fingerprints by their Hamming distance to
chosen fingerprints.  By the triangle inequality a fingerprint needs the other side of a
split only where its distance is within the search radius of the split; elsewhere that
branch is pruned.  Over all 64 bits most distances to a vantage point lie within three of
each other, so little would be pruned.  Of 3 differing bits, though, one half of the
fingerprint holds at most one.  So there is one tree for each half, with distances over that half
and radius 1.  Pairs that meet in a shard are compared over all bits, so the links are exact.

Equal fingerprints are one row throughout, however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import shards
from tidepool.llm.components import components
from tidepool.llm.frames import id_of, node_of, settled
from tidepool.workspace import read_table

HASH_SEED = 42
#: Parts of the fingerprint; each has a tree.
HALVES = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
#: Fingerprints from which the trees are grown, and those compared in one block of a task.
SAMPLE, BLOCK = 100_000, 1024


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: lower-cased words (ASCII rules), shingles with repeats.

    A text with fewer words than a shingle has one shingle, all its words.  A null text or
    one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    digest, seed = xxhash.xxh64_digest, HASH_SEED
    hashes = b"".join([digest(joined[a:b], seed) for a, b in
                       zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and its fingerprint as a signed long, ``bits``."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of, "doc_id long, bits long")


def _distance(rows: np.ndarray, axis: tuple[int, int]) -> np.ndarray:
    point, mask = np.uint64(axis[0]), np.uint64(axis[1])
    return np.bitwise_count((rows ^ point) & mask).astype(np.int16)


def close_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``one``, ``two``) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row per distinct fingerprint: ``node`` (an id) and ``bits``.  Within
    a task, a chain of links is replaced by links to its smallest node, so that thousands of near copies give
    thousands of links, not millions.
    """
    count = prints.count()
    sample = prints.select("bits").sample(min(1.0, SAMPLE / max(count, 1)), seed=1).limit(2 * SAMPLE).toPandas()
    known = np.sort(sample["bits"].to_numpy(np.int64)).view(np.uint64)
    scale, reach, draw = count / max(len(known), 1), max_bits // len(HALVES), np.random.default_rng(1)
    trees = []
    for mask in HALVES:
        tree = shards.grow(known, lambda part, _, m=mask: (int(part[draw.integers(len(part))]), m), _distance,
                           max(4, int(BLOCK / max(scale, 1e-9))))
        shards.set_blocks(tree, known, _distance, reach, scale, BLOCK)
        trees.append(tree)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, bits = batch["node"].to_numpy(), batch["bits"].to_numpy().view(np.uint64)
            for half, tree in enumerate(trees):
                for leaf, home, visit in shards.deal(tree, bits, _distance, reach):
                    for rows, is_home in ((home, True), (visit, False)):
                        if not len(rows):
                            continue
                        at, i, j, first = shards.tasks(leaf, nodes[rows], is_home)
                        yield pa.record_batch(
                            [pa.array(np.full(len(at), half * 2**30 + leaf.number), pa.int64()), pa.array(i, pa.int32()),
                             pa.array(j, pa.int32()), pa.array(first), pa.array(nodes[rows][at]),
                             pa.array(bits[rows][at].view(np.int64))], ["shard", "i", "j", "first", "node", "bits"])

    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(table["node"].to_numpy())
        node, bits = table["node"].to_numpy()[order], table["bits"].to_numpy()[order].view(np.uint64)
        first = table["first"].to_numpy()[order]
        one, other = np.flatnonzero(first), np.flatnonzero(~first)
        if table["i"][0] == table["j"][0]:
            other = one
        found = [(one[a + at], other[b]) for at in range(0, len(one), 256)
                 for a, b in [np.nonzero(np.bitwise_count(bits[one[at:at + 256], None] ^ bits[None, other]) <= max_bits)]]
        a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.arange(0), np.arange(0))
        roots = shards.local_roots(len(node), a, b)
        linked = np.flatnonzero(roots != np.arange(len(node)))
        return pa.table({"one": node[linked], "two": node[roots[linked]]})

    dealt = prints.select("node", "bits").mapInArrow(
        deal, "shard long, i int, j int, first boolean, node long, bits long")
    return dealt.groupBy("shard", "i", "j").applyInArrow(compare, "one long, two long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; others are ignored): ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id in its group.

    Null texts count as empty, and all texts without words link.  Rows that repeat an id
    stay.  Rows with a null id link like any other, but never name a group unless no
    other row is in it.
    """
    prints = settled(fingerprints(docs, shingle))
    nodes = settled(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id"))
                    .withColumn("node", node_of(F.col("doc_id"), F.col("bits"))))
    roots = components(close_links(nodes, max_bits))
    groups = (nodes.join(roots, nodes["node"] == roots["high"], "left")
              .select("bits", id_of(F.coalesce("low", nodes["node"])).alias("component_id")))
    return (prints.join(groups, "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the smallest id stays.

    Rows without an id can't be told apart and stay.
    """
    groups, key = near_duplicates(docs, **options), docs["doc_id"].cast("long")
    kept = groups.where("doc_id = component_id or doc_id is null").select(F.col("doc_id").alias("kept")).distinct()
    return docs.join(kept, key.eqNullSafe(kept["kept"]), "left_semi")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
