"""A compact store of token ids: range asymmetric numeral systems with shared frequencies.

Layout.  A store is a folder of Parquet files whose rows are blocks of whole documents, in
ascending order of their ids over files and rows.  A block holds the ids of its documents,
entropy-coded with one static frequency table for the whole store.  Consecutive ids go to
consecutive lanes, each a coder of its own, so one array operation handles all lanes.
Every ``SECTION`` steps a checkpoint keeps the lanes' states and the place in the words:
decoding can start there, and the sections of a block are decoded side by side.  Each
section has a CRC-32 of its ids.  The table is a Parquet file beside the blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.frames import settled
from tidepool.llm.tokens import encoder, tokenizer_path
from tidepool.workspace import read_table, run_dir

#: Frequencies add up to 2 ** PRECISION.  A state has at least 31 bits and gives off 32 at a time.
PRECISION, LEAST, WORD = 20, 1 << 31, 32
LANES, SECTION = 512, 128
#: Ids after which a block ends, at the end of a document.
BLOCK = 1 << 18
BLOCKS = ("start long, doc_ids array<long>, lengths array<long>, states binary, places array<long>, "
          "checksums array<long>, words binary")


def share_out(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to 2 ** PRECISION, at least 1 for each id that occurs."""
    counts = counts.astype(np.int64)
    there = counts > 0
    if not there.any():
        return counts
    spare = (1 << PRECISION) - int(there.sum())
    frequencies = there + (counts * (spare / counts.sum())).astype(np.int64)
    frequencies[np.argmax(counts)] += (1 << PRECISION) - frequencies.sum()
    return frequencies


def encode_block(ids: np.ndarray, frequencies: np.ndarray) -> tuple[bytes, list[int], list[int], bytes]:
    """States at each checkpoint, places in the words, checksums and the words."""
    ends = np.cumsum(frequencies).astype(np.uint64)
    padded = np.full(-(-len(ids) // LANES) * LANES, np.argmax(frequencies), np.int64)
    padded[:len(ids)] = ids
    steps = padded.reshape(-1, LANES)
    state, words, states = np.full(LANES, LEAST, np.uint64), [], []
    shift, word = np.uint64(PRECISION), np.uint64(WORD)
    for at in range(len(steps) - 1, -1, -1):
        often = frequencies[steps[at]].astype(np.uint64)
        full = state >= often << np.uint64(31 - PRECISION + WORD)
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> word, state)
        whole, part = np.divmod(state, often)
        state = (whole << shift) + part + ends[steps[at]] - often
        if at % SECTION == 0:
            states.append(state.astype("<u8"))
    words.reverse()
    places = np.concatenate([[0], np.cumsum([len(w) for w in words])])[:-1:SECTION]
    checks = [zlib.crc32(padded[i:i + SECTION * LANES].astype("<u4").tobytes())
              for i in range(0, len(padded), SECTION * LANES)]
    return b"".join(s.tobytes() for s in reversed(states)), places.tolist(), checks, b"".join(w.tobytes() for w in words)


def decode_block(count: int, states: bytes, places: list[int], checksums: list[int], words: bytes,
                 frequencies: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ``count`` ids of a block, all sections side by side.  Raises ValueError on a wrong checksum."""
    starts = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
    often = frequencies.astype(np.uint64)
    state = np.frombuffer(states, "<u8").reshape(-1, LANES).copy()
    stream = np.concatenate([np.frombuffer(words, "<u4"), [0]]).astype(np.uint64)
    place = np.array(places, np.int64)
    total = -(-count // LANES)
    ids = np.zeros((len(state), SECTION, LANES), np.uint32)
    shift, mask = np.uint64(PRECISION), np.uint64((1 << PRECISION) - 1)
    for step in range(min(SECTION, total)):
        live = len(state) if (len(state) - 1) * SECTION + step < total else len(state) - 1
        now = state[:live]
        slot = now & mask
        ids[:live, step] = found = symbols[slot]
        now = often[found] * (now >> shift) + slot - starts[found]
        low = now < LEAST
        next_words = place[:live, None] + np.cumsum(low, axis=1) - 1
        state[:live] = np.where(low, now << np.uint64(WORD) | stream[np.where(low, next_words, 0)], now)
        place[:live] += low.sum(axis=1)
    flat = ids.reshape(-1)[:total * LANES]
    for section, check in enumerate(checksums):
        if zlib.crc32(flat[section * SECTION * LANES:(section + 1) * SECTION * LANES].astype("<u4").tobytes()) != check:
            raise ValueError(f"section {section} of a block has a wrong checksum")
    return flat[:count]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes each row's ids and ``end_id`` to a new store at ``path``, in ascending ``doc_id`` order.

    Null texts are empty.  Null ids come first.  Rows that repeat an id follow each other.
    Tokenizers with up to 65,536 ids are supported.  Other columns than ``doc_id`` and
    ``text`` are ignored.  An empty table gives an empty store.
    """
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end, before = encoder(tokenizer, 2), encoder(tokenizer, 2).pack(end_id), 0
        for batch in batches:
            ids = [own.encode(t.as_py()) + end for t in batch["text"]]
            sizes = np.array([len(x) // 2 for x in ids], np.int64)
            yield pa.record_batch([pa.array(np.full(len(ids), TaskContext.get().partitionId()), pa.int32()), batch["doc_id"],
                                   pa.array(before + np.cumsum(sizes) - sizes), pa.array(ids, pa.binary())],
                                  ["part", "doc_id", "before", "ids"])
            before += int(sizes.sum())

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    tokens = settled(ordered.mapInArrow(tokenize, "part int, doc_id long, before long, ids binary"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), "<u2"), minlength=1 << 16)
        there = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(there), pa.array(counts[there])], ["id", "often"])

    counts = np.zeros(1 << 16, np.int64)
    for row in tokens.select("ids").mapInArrow(count, "id long, often long").groupBy("id").agg(F.sum("often")).collect():
        counts[row[0]] = row[1]  # one row for each id of the vocabulary
    sizes = dict(tokens.groupBy("part").agg(F.max(F.col("before") + F.length("ids") / 2).cast("long")).collect())
    bases, total = {}, 0
    for part in sorted(sizes):
        bases[part], total = total, total + sizes[part]
    frequencies = share_out(counts)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in BLOCKS.split(", ")]
        held, size = [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x[3] for x in held), "<u2").astype(np.int64)
            row = [bases[held[0][0]] + held[0][2], [x[1] for x in held], [len(x[3]) // 2 for x in held],
                   *encode_block(ids, frequencies)]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([pa.array([x], t) for x, t in zip(row, kinds, strict=True)], names)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append(row)
                size += len(row[3]) // 2
                if size >= BLOCK:
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    table = [(i, int(f)) for i, f in enumerate(frequencies.tolist()) if f]
    docs.sparkSession.createDataFrame(table, "id int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")
    tokens.mapInArrow(encode, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit) of a store."""
    frequencies = np.zeros(1 << 16, np.int64)
    for row in spark.read.parquet(f"{path}/frequencies").collect():  # at most one row for each id
        frequencies[row["id"]] = row["frequency"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = np.repeat(np.arange(1 << 16, dtype=np.uint32), frequencies)
        for batch in batches:
            for block in batch.to_pylist():
                lengths = np.array(block["lengths"], np.int64)
                ids = decode_block(int(lengths.sum()), block["states"], block["places"], block["checksums"],
                                   block["words"], frequencies, symbols)
                ends = np.cumsum(lengths)
                yield pa.record_batch(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(block["start"] + ends - lengths),
                     pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - lengths, ends, strict=True)])],
                    ["doc_id", "start", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(decode, "doc_id long, start long, ids binary")


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents to a token store and reads it back: place, length and checksum of each."""
    path = run_dir(spark, "token-store")
    write_tokens(read_table(spark, sf_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                           F.crc32("ids").alias("ids_crc32"))
