"""Mixing the sources of a corpus to target weights by systematic sampling.

Every document of a source expects the same number of copies: the source's target
divided by its size.  Laid end to end, the expected copies of a source's documents cut a
line into pieces.  One random offset is added, and a document is emitted once for each
whole number that its piece crosses.  So its copies differ from what it expects by less
than one, and a source's total by about one document.

The position on the line is a rank times a constant.  Ranks come from counts per cell (a
source, a narrow band of sizes and a slice of the ids) and from row numbers inside the
cells, so that a source with most of the documents is spread over many tasks.  The line
runs from long documents to short ones, so what a source takes too much or too little at its
end is a short document, and the words taken stay near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.frames import settled, unpacked, with_rest
from tidepool.workspace import read_table

#: What separates words: ASCII white space only.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix, and of a source's part at most, as a multiple of what is there.
SHARE, MOST = 1.5, 2.0
#: Bands of sizes in each doubling, and slices of the ids in each band.
BANDS, SLICES = 16, 64


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """The ``target`` of each row of ``sizes`` (source, source_size: one row per source).

    ``share`` times all sizes is dealt by weight.  What a source can't take, being over
    ``most`` times its size, goes to the others by weight.  This ends where each target is
    the smaller of that limit and ``level * weight``; the level follows from running sums
    over the sources in the order in which they reach their limits.
    """
    by_name = Window.orderBy(F.col("source").isNotNull().desc(), "source")
    reached = Window.orderBy("limit_per_weight", "place")
    before, everywhere = reached.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    level = (F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / (F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (sizes.withColumn("place", F.row_number().over(by_name)).withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit_per_weight"), F.col("level")))
                        .over(everywhere))
            .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST,
                seed: int = 0) -> DataFrame:
    """Adds to each row how often the mix takes it.

    ``docs`` has ``doc_id``, ``source`` and ``size`` and may have more columns, which are
    kept, except ``source_size``, ``target``, ``copies`` and ``taken``: these are the
    result.  ``taken`` is ``copies`` times the size.  Null sources are one source, the
    last.  Null sizes count as 0.  Each row counts, rows with a repeated or null id too.
    An empty table gives an empty result.  The same table and ``seed`` give the same mix.
    """
    docs, rest = with_rest(docs, ["doc_id", "source", "size"], ["source_size", "target", "copies", "taken"])
    docs = (docs if rest else docs.drop("rest")).withColumn("size", F.coalesce("size", F.lit(0)))
    # Never null, so that joins and windows on it share one shuffle.
    name = F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), "source"))
    cell = ["_source", "_band", "_slice"]
    dealt = (docs.withColumn("_source", name)
             .withColumn("_band", F.floor(F.log2(F.col("size") + F.lit(1.0)) * BANDS).cast("int"))
             .withColumn("_slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int")))
    cells = settled(dealt.groupBy(*cell).agg(F.count("*").alias("_rows"), F.sum("size").alias("_words"),
                                             F.first("source").alias("source")))
    sizes = cells.groupBy("_source").agg(F.sum("_words").alias("source_size"), F.first("source").alias("source"))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, most)
    offset = F.pmod(F.xxhash64(name, F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    targets = targets.select(name.alias("_source"), "source_size", "target", offset.alias("_offset"))
    ahead = Window.partitionBy("_source").orderBy(F.desc("_band"), "_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cells.withColumn("_ahead", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)))
              .join(targets, "_source").drop("source", "_rows", "_words"))
    inside = Window.partitionBy(*cell).orderBy(F.desc("size"), "doc_id")
    per_row = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rank = F.col("_ahead") + F.row_number().over(inside)
    crossed = F.floor(F.col("_offset") + per_row * rank) - F.floor(F.col("_offset") + per_row * (rank - 1))
    return (dealt.join(starts, cell).withColumn("copies", crossed)
            .select("doc_id", "source", "size", *unpacked(rest), "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    taken = mix_sources(rows, **options).where("copies > 0")
    return taken.select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, repeats counted."""
    docs = read_table(spark, sf_dir, "documents")
    words = settled(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(words).select("doc_id", "size", "source_size", "target", "taken", "copies")
