"""Supervised scoring with Spark ML.

Categorical inputs are indexed and one-hot encoded (values unseen in
training get their own slot), then a logistic regression is fitted on the
cluster.  Only the small category dictionaries and the model coefficients
pass through the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def categorical_logistic(train: DataFrame, score: DataFrame, features: Sequence[str], label: str,
                         reg: float = 0.001, max_iter: int = 100) -> DataFrame:
    """Fit on ``train`` and return ``score`` rows with ``probability`` of label 1."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    idx = [f"__{c}_i" for c in features]
    vec = [f"__{c}_v" for c in features]
    stages = [StringIndexer(inputCols=list(features), outputCols=idx, handleInvalid="keep"),
              OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep", dropLast=False),
              VectorAssembler(inputCols=vec, outputCol="__features"),
              LogisticRegression(featuresCol="__features", labelCol=label, regParam=reg,
                                 maxIter=max_iter, probabilityCol="__prob")]
    model = Pipeline(stages=stages).fit(train)
    if model.stages[-1].summary.totalIterations >= max_iter:
        warnings.warn(f"training stopped after {max_iter} steps, before it converged", RuntimeWarning, stacklevel=2)
    out = model.transform(score)
    return out.withColumn("probability", vector_to_array("__prob")[1]).drop(
        *idx, *vec, "__features", "__prob", "rawPrediction", "prediction")


def roc_auc(df: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve (ties counted half), computed with a rank sum."""
    from pyspark.sql import Window

    ranked = df.select(F.col(score).alias("s"), F.col(label).cast("double").alias("y"))
    counts = ranked.groupBy("s").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos"))
    w = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("below", F.coalesce(F.sum("n").over(w), F.lit(0)))
    counts = counts.withColumn("mid_rank", F.col("below") + (F.col("n") + 1) / 2.0)
    agg = counts.agg(F.sum(F.col("pos") * F.col("mid_rank")), F.sum("pos"), F.sum("n")).first()
    rank_sum, pos, n = agg
    neg = n - pos
    if not pos or not neg:
        return float("nan")
    return (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg)
