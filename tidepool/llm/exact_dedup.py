"""Exact duplicates of whole texts, compared as recipes of content-defined chunks.

A text without its white space is cut where the last eight bytes have a certain hash.  Cuts
depend on nearby bytes only, so texts that share a passage share its chunks.  Each distinct
chunk travels once, to be checked: its digest becomes its identifier when no other chunk
has the same one.  From then on a text is the ordered list of its chunks' identifiers, some
16 bytes for each kilobyte, and equal lists mean equal texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.frames import settled
from tidepool.workspace import read_table

BLANKS = b" \t\n\x0b\x0c\r"
#: A cut follows about one byte in this many, and the last bytes that decide on it.
CHUNK, WINDOW = 1024, 8
#: Bytes without a cut, such as one repeated letter, are cut at this length.
LONGEST = 1 << 16
#: Sizes in bytes of the digests, tried until all chunks have their own.
DIGESTS = (16, 32, 64)


def chunks(data: bytes) -> list[bytes]:
    """The content-defined chunks of ``data``; none for no data."""
    if len(data) <= WINDOW:
        return [data] if data else []
    window = np.lib.stride_tricks.as_strided(np.frombuffer(data, np.uint8), (len(data) - WINDOW + 1, WINDOW), (1, 1))
    recent = np.ascontiguousarray(window).view("<u8").ravel()
    mixed = (recent * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CHUNK.bit_length() + 1)
    cuts, start = [], 0
    for cut in [*(np.flatnonzero(mixed == 0) + WINDOW).tolist(), len(data)]:
        while cut - start > LONGEST:
            start += LONGEST
            cuts.append(start)
        if cut > start:
            cuts.append(cut)
            start = cut
    return [data[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]


def _plain(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(None, BLANKS)


def recipes(docs: DataFrame, digest_bytes: int) -> DataFrame:
    """``doc_id``, ``n_chars`` (of the original text), ``text_sha256`` and ``recipe`` of each row."""
    def cook(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            plain = [_plain(t) for t in texts]
            yield pa.record_batch([
                batch["doc_id"], pa.array([len(t or "") for t in texts], pa.int64()),
                pa.array([hashlib.sha256(p).hexdigest() for p in plain]),
                pa.array([[_digest(c, digest_bytes) for c in chunks(p)] for p in plain], pa.list_(pa.binary()))],
                ["doc_id", "n_chars", "text_sha256", "recipe"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        cook, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars long, text_sha256 string, recipe array<binary>")


def _digest(chunk: bytes, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


def digests_differ(docs: DataFrame, digest_bytes: int) -> bool:
    """Whether different chunks always have different digests; compares the chunks themselves."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {c for t in batch["text"] for c in chunks(_plain(t.as_py()))}
            yield pa.record_batch([pa.array([_digest(c, digest_bytes) for c in found], pa.binary()),
                                   pa.array(list(found), pa.binary())], ["digest", "chunk"])

    different = docs.select("text").mapInArrow(cut, "digest binary, chunk binary").distinct()
    return different.groupBy("digest").count().where("count > 1").isEmpty()


def equal_texts(docs: DataFrame, digests: tuple = DIGESTS) -> DataFrame:
    """Groups of rows whose texts are equal apart from ASCII white space.

    Per row of ``docs`` (``doc_id``, ``text``; others are ignored): ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white space.  The row
    with the longest original text stays, then the one with the smallest id.  Null texts
    are empty, and all empty texts are equal.  Rows that repeat an id count in
    ``group_size`` and share a decision.  A null id is the last choice.
    """
    size = next((n for n in digests if digests_differ(docs, n)), None)
    if size is None:
        raise ValueError("different chunks have equal digests at every size tried")
    rows = settled(recipes(docs, size))
    first = F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    groups = rows.groupBy("recipe").agg(F.min(first).alias("first"), F.count("*").alias("group_size"))
    return (rows.join(groups, "recipe")
            .select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                    F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"), "text_sha256"))


def equal_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return equal_texts(read_table(spark, sf_dir, "documents"))
