"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and the folder of
the input tables.  ``run`` writes each stage's result as Parquet and reads it back for the
next one, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import line_dedup, mixing, packing, simhash, toxicity
from tidepool.workspace import read_table, run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic documents, by a classifier that learns from the labelled ones."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that three documents or more hold, except from the last of them."""
    stripped = line_dedup.dedup_lines(docs)
    if "n_chars" in docs.columns:
        stripped = stripped.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return stripped.select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as its source's weight asks for."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packed(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_shared_lines),
    ("near-duplicate documents", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the packed sequences."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
