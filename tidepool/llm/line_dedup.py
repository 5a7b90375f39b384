"""Dropping lines that many documents share, such as menus, footers and licence texts.

Two Bloom filters find suspects.  A line's hash enters the first filter when it is seen,
and the second when the first already holds it.  Both are built in shards by hash, so each
task holds small filters, however many lines there are.  Only the second, of fixed size, goes to every task.
Lines it doesn't hold are in one document only and never leave their task.  The others are
grouped by their full text for an exact count and for the document that keeps them.  A
fuller filter lets more single lines through to that count; it never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.frames import unpacked, with_columns, with_rest
from tidepool.workspace import read_table

#: Shards of the filters, bits of a shard and bits set for each line: 32 MB in all, which
#: suits some 30 million different lines.
SHARDS, SHARD_BITS, PROBES = 64, 1 << 22, 4
#: Hashes that a task gathers before it sends them to the shards.
GATHERED = 1 << 20
BLANKS = " \t\n\x0b\x0c\r"


def line_keys(text: str | None, least: int) -> list[bytes | None]:
    """For each line its key, stripped and lower-cased by ASCII rules; None for short lines."""
    stripped = [line.strip(BLANKS) for line in (text or "").split("\n")]
    return [x.encode("utf-8", "surrogatepass").lower() if len(x) >= least else None for x in stripped]


def _probes(hashes: np.ndarray) -> np.ndarray:
    """Bit positions of each hash inside its shard, one row per probe."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([(hashes + np.uint64(i) * step) % np.uint64(SHARD_BITS) for i in range(PROBES)])


def _holds(bits: np.ndarray, probes: np.ndarray) -> np.ndarray:
    return ((bits[probes >> np.uint64(3)] >> (probes & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def _add(bits: np.ndarray, probes: np.ndarray) -> None:
    np.bitwise_or.at(bits, (probes >> np.uint64(3)).ravel(), np.uint8(1) << (probes & np.uint64(7)).ravel().astype(np.uint8))


def _shard(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SHARDS)).astype(np.int32)


def _hashes(keys: set[bytes]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(k) for k in keys]


def twice_seen(docs: DataFrame, least: int) -> list[bytes]:
    """The second filter, by shard: it holds every key found in two documents or more."""
    def send(gathered: list[int]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.array(gathered, np.uint64), return_counts=True)
        shard = _shard(hashes)
        rows = [(s, hashes[shard == s].tobytes(), hashes[(shard == s) & (counts > 1)].tobytes()) for s in np.unique(shard)]
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()),
                                                               strict=True)], ["shard", "seen", "again"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[int] = []
        for batch in batches:
            for text in batch["text"]:
                gathered += _hashes({k for k in line_keys(text.as_py(), least) if k})
                if len(gathered) >= GATHERED:
                    yield send(gathered)
                    gathered = []
        if gathered:
            yield send(gathered)

    def build(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(SHARD_BITS // 8, np.uint8), np.zeros(SHARD_BITS // 8, np.uint8)
        for batch in batches:
            for seen, again in zip(batch["seen"], batch["again"], strict=True):
                probes = _probes(np.frombuffer(seen.as_py(), np.uint64))
                _add(twice, probes[:, _holds(once, probes)])
                _add(once, probes)
                _add(twice, _probes(np.frombuffer(again.as_py(), np.uint64)))
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([twice.tobytes()])], ["shard", "twice"])

    shards = (docs.select("text").mapInArrow(gather, "shard int, seen binary, again binary")
              .groupBy("shard").applyInArrow(build, "shard int, twice binary"))
    found = {row["shard"]: bytes(row["twice"]) for row in shards.toLocalIterator()}
    return [found.get(s, bytes(SHARD_BITS // 8)) for s in range(SHARDS)]


def dedup_lines(docs: DataFrame, least: int = 20, documents: int = 3) -> DataFrame:
    """Drops lines of ``least`` characters or more that ``documents`` documents or more hold.

    The largest ``doc_id`` with a line keeps it, as often as it is there.  ``text`` becomes
    the lines that stay; ``n_lines`` and ``n_dropped`` count all lines and dropped ones.
    Other columns stay as they are, except any with these two names.  A null text is one empty line.
    Rows that repeat an id are one document here.  Rows without an id lose no lines and count for none.
    """
    packed, rest = with_rest(docs, ["doc_id", "text"], ["n_lines", "n_dropped"])
    packed = packed.withColumn("text", F.coalesce("text", F.lit("")))
    known = docs.sparkSession.sparkContext.broadcast(twice_seen(packed.where("doc_id is not null"), least))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = np.stack([np.frombuffer(x, np.uint8) for x in known.value])
        for batch in batches:
            keys = [list({k for k in line_keys(t.as_py(), least) if k}) for t in batch["text"]]
            hashes = np.array([xxhash.xxh3_64_intdigest(k) for own in keys for k in own], np.uint64)
            shard, probes = _shard(hashes), _probes(hashes)
            bits = filters[shard[None], probes >> np.uint64(3)] >> (probes & np.uint64(7)).astype(np.uint8)
            held = iter((bits & 1).all(axis=0).tolist())
            suspects = [[k for k in own if next(held)] for own in keys]
            yield batch.append_column("suspects", pa.array(suspects, pa.list_(pa.binary())))

    marked = packed.mapInArrow(mark, with_columns(packed.schema, "suspects array<binary>"))
    suspected = marked.where("doc_id is not null").select("doc_id", F.explode("suspects").alias("line")).distinct()
    shared = (suspected.groupBy("line").agg(F.count("*").alias("held"), F.max("doc_id").alias("keeper"))
              .where(F.col("held") >= documents))
    drops = (suspected.join(shared, "line").where("doc_id <> keeper")
             .groupBy("doc_id").agg(F.collect_list("line").alias("drops")))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, dropped = [], []
            for text, drops in zip(batch["text"], batch["drops"], strict=True):
                text, gone = text.as_py(), set(drops.as_py() or ())
                lines = text.split("\n")
                kept = [x for x, k in zip(lines, line_keys(text, least), strict=True) if k not in gone] if gone else lines
                texts.append("\n".join(kept))
                dropped.append(len(lines) - len(kept))
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["drops"])
            yield batch.append_column("n_dropped", pa.array(dropped, pa.int64()))

    lines = (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long")
    suspicious = F.size("suspects") > 0
    clean = marked.where(~suspicious).drop("suspects").withColumn("n_dropped", F.lit(0).cast("long"))
    searched = marked.where(suspicious).drop("suspects").withColumn("n_lines", lines).join(drops, "doc_id", "left")
    searched = searched.select(*packed.columns, "n_lines", "drops")
    stripped = searched.mapInArrow(strip, with_columns(packed.schema, "n_lines long, n_dropped long"))
    both = clean.withColumn("n_lines", lines).unionByName(stripped)
    return both.select("doc_id", "text", *unpacked(rest), "n_lines", "n_dropped")


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document once lines found in three documents or more are dropped."""
    kept = dedup_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
