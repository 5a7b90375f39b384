"""What the text classifiers share: labelled samples, and scoring whole texts in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.frames import with_columns

#: Texts are scored so many bytes at a time, or one by one where they are longer.
TOGETHER = 1 << 20
#: Bytes of text that a classifier learns from at most, about.
SAMPLE_BYTES = 64 << 20


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fitted(docs: DataFrame, labels: DataFrame, label: str, each: int, fit: Callable[[list[bytes], np.ndarray], object], most: int = SAMPLE_BYTES) -> object:
    """The model that ``fit`` makes of texts and labels (0 or 1), at most ``each`` documents of each label, none held out.

    A task fits the model, so no text reaches Spark's driver.  The documents are chosen by a hash of
    their ids, so reruns choose the same ones; beyond ``most`` bytes of text no more are taken.  Rows that
    repeat an id count as documents of their own and take the highest label of that id.
    """
    known = (labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    chosen = reduce(DataFrame.union, [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each)
                                      for value in (0, 1)])
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id").limit(2 * each)
              .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text").select("text", "label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, found, size = [], [], 0
        for batch in batches:
            for text, value in zip(batch["text"], batch["label"].to_pylist(), strict=True):
                if size < most:
                    texts.append(text.as_py())
                    found.append(value)
                    size += len(texts[-1])
        yield pa.record_batch([pa.array([cloudpickle.dumps(fit(texts, np.array(found, int)))])], ["model"])

    model = sample.mapInArrow(run, "model binary").first()
    return cloudpickle.loads(model[0]) if model else fit([], np.array([], int))


def in_batches(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The texts in lists of about ``TOGETHER`` bytes."""
    waiting, size = [], 0
    for text in texts:
        waiting.append(text)
        size += len(text)
        if size >= TOGETHER:
            yield waiting
            waiting, size = [], 0
    if waiting:
        yield waiting


def with_scores(docs: DataFrame, score: Callable[[list[bytes]], np.ndarray], name: str = "score") -> DataFrame:
    """All columns of ``docs`` and a double from its ``text``; an older column ``name`` goes.

    ``score`` gets a list of texts in UTF-8; null texts are empty.
    """
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() or b"" for t in batch["text"].cast(pa.large_binary()))
            scores = np.concatenate([*map(score, in_batches(texts)), np.zeros(0)])
            yield batch.append_column(name, pa.array(scores.astype(np.float64)))

    return docs.mapInArrow(run, with_columns(docs.schema, f"{name} double"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
