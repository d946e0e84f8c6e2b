"""A small weighted sample that stands for all rows in k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, functions as F

from tessera.session import materialize


def _squared_distance(features_col: str, point: Column) -> Column:
    squares = F.zip_with(vector_to_array(features_col), point, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)


def _numbers(values) -> Column:
    return F.expr(f"array({', '.join(f'{float(v)!r}D' for v in values)})")


def coreset(df: DataFrame, size: int, features_col: str = "features", seed: int = 1) -> DataFrame:
    """About ``size`` rows (features, weight) of ``df``, drawn in two passes over it.

    Half of a row's chance is the same for all, half grows with its squared distance from
    the mean, so far-off groups are met too. A row weighs the inverse of its chance: the
    weighted cost of any centres then comes close to their cost over all rows. Iterative
    fits read the sample instead of the table. An empty table gives an empty sample."""
    # Grouped by a constant, an empty table gives no row.
    summary = (df.groupBy(F.lit(1)).agg(Summarizer.metrics("mean", "variance", "count").summary(F.col(features_col)).alias("s")).first())
    if summary is None:
        return df.select(features_col, F.lit(1.0).alias("weight")).limit(0)
    n = summary["s"]["count"]
    spread = float(sum(summary["s"]["variance"])) * max(n - 1, 1)
    far = _squared_distance(features_col, _numbers(summary["s"]["mean"])) / F.lit(spread) if spread > 0 else F.lit(1.0 / n)
    chance = F.least(F.lit(1.0), F.lit(size / 2) * (F.lit(1.0 / n) + far))
    drawn = (df.select(features_col, chance.alias("_chance"), F.rand(seed).alias("_draw")).where(F.col("_draw") < F.col("_chance"))
             .select(features_col, (1 / F.col("_chance")).alias("weight")))
    return materialize(drawn, "coreset")


def clustering_cost(model: KMeansModel, df: DataFrame) -> float:
    """Sum of squared distances from every row to its centre."""
    centres = F.array(*[_numbers(c) for c in model.clusterCenters()])
    own = F.get(centres, F.col(model.getPredictionCol()))
    return model.transform(df).agg(F.sum(_squared_distance(model.getFeaturesCol(), own))).first()[0] or 0.0
