"""Factors for users that a recommendation model has never seen.

With the item factors held fixed, a user's factors are the answer to a small least-squares
problem over that user's ratings. Its sums are plain column aggregates, so a user's ratings
never gather in one task; the tiny systems are then solved in batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F


def fold_in_users(ratings: DataFrame, item_factors: DataFrame, rank: int, ridge: float) -> DataFrame:
    """Rows (user_id, factors) for all users of ``ratings`` (user_id, item_id, deviation) who
    rated an item of ``item_factors`` (id, features). The first factor is the user's own offset,
    the others belong to the item factors. ``ridge`` counts like so many ratings that say nothing."""
    n = rank + 1
    x = ratings.join(item_factors.withColumnRenamed("id", "item_id"), "item_id").select(
        "user_id", F.concat(F.array(F.lit(1.0)), F.col("features").cast("array<double>")).alias("x"),
        F.col("deviation").cast("double").alias("y"))
    products = [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"a{i}_{j}") for i in range(n) for j in range(i, n)]
    sums = x.groupBy("user_id").agg(*products, *[F.sum(F.col("x")[i] * F.col("y")).alias(f"b{i}") for i in range(n)])
    upper = np.triu_indices(n)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch.drop(columns="user_id").to_numpy(float)
            a = np.zeros((len(batch), n, n))
            a[:, upper[0], upper[1]] = a[:, upper[1], upper[0]] = values[:, :len(upper[0])]
            a += ridge * np.eye(n)
            factors = np.linalg.solve(a, values[:, len(upper[0]):, None])[:, :, 0]
            yield pd.DataFrame({"user_id": batch["user_id"], "factors": list(factors)})

    return sums.mapInPandas(solve, f"user_id {ratings.schema['user_id'].dataType.simpleString()}, factors array<double>")


def affinity(user_factors: str, item_factors: str) -> Column:
    """What a user's factors add to an item's mean rating."""
    return F.aggregate(F.zip_with(F.slice(user_factors, 2, 1 << 30), F.col(item_factors).cast("array<double>"), lambda a, b: a * b),
                       F.col(user_factors)[0], lambda total, part: total + part)
