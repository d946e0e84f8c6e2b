"""Factors of users that join after the model was fitted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.fold_in import affinity, fold_in_users
from tessera.plans import ratings


def test_folded_factors_equal_a_ridge_regression(spark):
    rng = np.random.default_rng(1)
    items = {i: rng.normal(size=3).astype(np.float32) for i in range(12)}
    rated = [(user, int(i), float(rng.normal())) for user in range(5) for i in rng.integers(0, 14, user * 3)]
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "id int, features array<float>")
    found = {r["user_id"]: r["factors"] for r in fold_in_users(
        spark.createDataFrame(rated, "user_id int, item_id int, deviation double"), factors, 3, 0.5).collect()}
    for user in range(5):
        rows = [([1.0, *items[i]], y) for u, i, y in rated if u == user and i in items]
        assert (user in found) == bool(rows)
        if rows:
            x, y = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
            assert np.allclose(found[user], np.linalg.solve(x.T @ x + 0.5 * np.eye(4), x.T @ y))
    one = spark.createDataFrame([([0.5, 1.0, -2.0], [3.0, 0.25])], "u array<double>, v array<float>").select(affinity("u", "v"))
    assert one.first()[0] == 0.5 + 3.0 - 0.5


def test_first_ratings_beat_the_item_means(spark, data_root):
    rows = ratings.new_user_predictions(spark, f"{data_root}/sf0.1")
    errors = rows.agg(F.count(F.lit(1)), F.avg((F.col("rating") - F.col("prediction")) ** 2),
                      F.avg((F.col("rating") - F.col("item_mean")) ** 2), F.count_if(F.isnan("prediction"))).first()
    assert errors[0] > 2000 and errors[1] < 0.8 * errors[2] and errors[3] == 0


def test_hidden_ratings_change_no_prediction(spark, sf001, scratch):
    before = ratings.new_user_predictions(spark, sf001)
    hidden = before.select("user_id", "item_id").distinct()
    table = spark.read.parquet(f"{sf001}/ratings.parquet")
    kept = table.join(hidden, ["user_id", "item_id"], "left_anti").select(table.columns)
    kept.union(hidden.selectExpr("user_id", "item_id", "0.5D")).write.parquet(f"{scratch}/ratings.parquet")
    predicted = lambda df: {(r["user_id"], r["item_id"]): round(r["prediction"], 4) for r in df.collect()}
    first, second = predicted(before), predicted(ratings.new_user_predictions(spark, scratch))
    assert first.keys() == second.keys() and all(abs(first[k] - second[k]) < 0.01 for k in first)
