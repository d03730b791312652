"""Gradient-boosted trees with isotonic calibration over a column of features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import saved


def calibrated_trees(rows: DataFrame, names: list[str], trees: int = 20, depth: int = 4
                     ) -> Callable[[DataFrame], DataFrame]:
    """Learn from ``rows`` (the named features, a 0/1 ``label`` and ``part``).

    Trees learn from rows of part 0, calibration from those of part 1.  Returns a function
    that adds ``score``, a probability.  Where a part lacks one of the labels, every score
    is the share of label 1.
    """
    rows = saved(rows.select(*names, F.col("label").cast("double"), "part").coalesce(2))
    seen = {(r["part"], r["label"]): r["count"] for r in rows.groupBy("part", "label").count().collect()}
    if not all(seen.get((part, label)) for part in (0, 1) for label in (0.0, 1.0)):
        ones = sum(n for (_, label), n in seen.items() if label == 1.0)
        share = ones / max(1, sum(seen.values()))
        return lambda df: df.withColumn("score", F.lit(share))
    gather = VectorAssembler(inputCols=names, outputCol="_features")
    model = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=trees, maxDepth=depth,
                          stepSize=0.2, subsamplingRate=0.9, seed=5, checkpointInterval=-1,
                          predictionCol="_predicted").setRawPredictionCol(
        "_raw").setProbabilityCol("_probability").fit(gather.transform(rows.where("part = 0")))

    def raw(df: DataFrame) -> DataFrame:
        return model.transform(gather.transform(df)).withColumn(
            "_score", vector_to_array("_probability")[1])

    steps = IsotonicRegression(featuresCol="_score", labelCol="label", predictionCol="_level").fit(
        raw(rows.where("part = 1")))

    def score(df: DataFrame) -> DataFrame:
        # the trees' own score breaks ties within a level
        level = 0.99 * F.col("_level") + 0.01 * F.col("_score")
        return steps.transform(raw(df)).withColumn(
            "score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), level))).drop(
            "_features", "_raw", "_probability", "_predicted", "_score", "_level")

    return score
