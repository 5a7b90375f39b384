"""Packing tokenized documents into training sequences: vector bin packing.

A sequence has three limits: tokens, segments (pieces of documents) and loss-bearing
tokens.  Each piece needs some of each.  The next piece for a sequence is the one whose
needs, each as a share of its limit, have the largest dot product with the shares still free.  Thus
many short pieces go together with few long ones, before one limit blocks the others.

Documents may be cut.  Whole sequences are cut from long documents at once.  When no
waiting piece fits any more, one is cut to fill the sequence.  Each task packs its own
rows, in lots of bounded size, without a shuffle.  The rest of a task is cut at powers of
two, which are sequence lengths that need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tokens import encoder, tokenizer_path
from tidepool.workspace import read_table

#: Pieces that wait at most before sequences are formed of them.
WAITING = 2048
SCHEMA = ("doc_id long, start long, length long, doc_tokens long, loss_tokens long, sequence_id long, "
          "offset long, ids binary")


@dataclass(frozen=True)
class Piece:
    """Tokens of a document from ``start`` on; its last ``loss`` tokens bear loss."""
    doc_id: int | None
    ids: bytes
    start: int
    length: int
    loss: int
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        behind = min(self.loss, self.length - at)
        return (replace(self, ids=self.ids[:4 * at], length=at, loss=self.loss - behind),
                replace(self, ids=self.ids[4 * at:], start=self.start + at, length=self.length - at, loss=behind))

    def within(self, tokens: int, loss: int) -> int:
        """The longest first part that has at most so many tokens and loss-bearing tokens."""
        return min(tokens, self.length if self.loss <= loss else self.length - self.loss + loss)


class Packer:
    """Forms sequences of the pieces it is given."""

    def __init__(self, limits: tuple[int, int, int]):
        self.limits, self.waiting = limits, []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        tokens, _, loss = self.limits
        while piece.within(tokens, loss) == tokens and piece.length >= tokens:
            whole, piece = piece.cut(tokens)
            yield [whole]
        if piece.length:
            self.waiting.append(piece)
        if len(self.waiting) >= WAITING:
            yield from self.form(WAITING // 4)

    def form(self, leave: int) -> Iterator[list[Piece]]:
        """Sequences of the waiting pieces, until at most ``leave`` wait or those left can't fill one."""
        limits = np.array(self.limits, float)
        pieces = self.waiting
        needs = np.array([(p.length, 1, p.loss) for p in pieces], float).reshape(-1, 3)
        there = np.ones(len(pieces), bool)
        while there.sum() > leave and needs[there, 0].sum() >= limits[0]:
            free, chosen = limits.copy(), []
            while free[0] and free[1]:
                fits = there & (needs <= free).all(axis=1)
                if fits.any():
                    at = int(np.argmax(np.where(fits, (needs / limits) @ (free / limits), -1)))
                    taken, there[at] = pieces[at], False
                else:  # cut the longest one that can give something
                    gives = np.minimum(free[0], np.where(needs[:, 2] <= free[2], needs[:, 0],
                                                         needs[:, 0] - needs[:, 2] + free[2]))
                    gives = np.where(there, gives, 0)
                    if gives.max() < 1:
                        break
                    at = int(np.argmax(np.where(gives == gives.max(), needs[:, 0], -1)))
                    taken, pieces[at] = pieces[at].cut(int(gives[at]))
                    needs[at] = pieces[at].length, 1, pieces[at].loss
                chosen.append(taken)
                free -= taken.length, 1, taken.loss
            yield chosen
        self.waiting = [p for p, still in zip(pieces, there, strict=True) if still]

    def finish(self) -> Iterator[list[Piece]]:
        """The rest, as sequences whose lengths are powers of two where the limits allow."""
        yield from self.form(0)
        tokens, segments, loss = self.limits
        while self.waiting:
            total = sum(p.length for p in self.waiting)
            room, free_loss, chosen = min(tokens, 1 << (total.bit_length() - 1)), loss, []
            while room and self.waiting and len(chosen) < segments:
                piece = self.waiting.pop()
                size = min(piece.length, piece.within(room, free_loss))
                if size < piece.length:
                    piece, rest = piece.cut(size)
                    self.waiting.append(rest)
                if not size:
                    break
                chosen.append(piece)
                room, free_loss = room - size, free_loss - piece.loss
            yield chosen


def pack(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int = 2048, max_segments: int = 512,
         max_loss: int | None = None) -> DataFrame:
    """Packs all rows of ``docs`` (``doc_id``, ``text``; an optional ``loss_tokens``).

    Each text's ids by the ``tokenizer`` file, then ``end_id``, lie in one or more pieces,
    each id in exactly one.  Null texts are empty: only the end id.  ``loss_tokens`` says how many of a
    document's last ids bear loss, such as an answer's; without it or where it is null,
    all do.  Rows are packed one by one, so repeated rows are packed repeatedly.  Other columns are ignored.

    Per piece: ``doc_id``, ``start`` and ``length`` in its document, ``doc_tokens`` (with the end
    id), ``loss_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids``
    (little-endian unsigned 32-bit).
    """
    limits = (max_tokens, max_segments, max_loss or max_tokens)
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    loss = F.col("loss_tokens") if "loss_tokens" in docs.columns else F.lit(None)

    def rows(sequences: Iterator[list[Piece]], number: list[int]) -> Iterator[tuple]:
        for sequence in sequences:
            offset = 0
            for p in sequence:
                yield (p.doc_id, p.start, p.length, p.doc_tokens, p.loss, number[0], offset, p.ids)
                offset += p.length
            number[0] += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        types = [pa.int64()] * 7 + [pa.binary()]
        encode, end = encoder(tokenizer).encode, encoder(tokenizer).pack(end_id)
        packer, number, out, held = Packer(limits), [TaskContext.get().partitionId() << 33], [], 0

        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

        for batch in batches:
            for doc_id, text, loss in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "loss_tokens")), strict=True):
                ids = encode(text) + end
                count = len(ids) // 4
                piece = Piece(doc_id, ids, 0, count, count if loss is None else min(max(loss, 0), count), count)
                for row in rows(packer.add(piece), number):
                    out.append(row)
                    held += len(row[-1])
                if held > 1 << 24:
                    yield batch_of(out)
                    out, held = [], 0
        out += rows(packer.finish(), number)
        if out:
            yield batch_of(out)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       loss.cast("long").alias("loss_tokens")).mapInArrow(run, SCHEMA)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 2048 tokens."""
    return packed(read_table(spark, sf_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """The places of all pieces of ``docs``, with a checksum of each piece's ids."""
    pieces = pack(docs.drop("loss_tokens"), tokenizer_path("word_bpe_49k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
