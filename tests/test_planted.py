"""Planted structure is recovered, and model scores follow from the fitted
parameters."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tessera.operators.clustering import assignments, fit_kmeans
from tessera.plans import message_models, ratings


def test_als_scores_are_factor_dot_products(spark):
    rng = np.random.default_rng(1)
    rows = [(u, i, float(np.clip(round(rng.normal(3, 1) * 2) / 2, 0.5, 5.0)))
            for u in range(30) for i in range(20) if rng.random() < 0.5]
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    model = ratings.fit_als(df, rank=4, max_iter=5)
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    for r in model.transform(df).limit(50).collect():
        assert abs(r["prediction"] - float(users[r["user_id"]] @ items[r["item_id"]])) < 1e-4


def test_kmeans_recovers_separated_clusters(spark):
    rng = np.random.default_rng(2)
    centres = [(0.0, 0.0), (10.0, 0.0), (0.0, 10.0)]
    rows = [(g, float(cx + rng.normal(0, 0.3)), float(cy + rng.normal(0, 0.3)))
            for g, (cx, cy) in enumerate(centres) for _ in range(60)]
    df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        spark.createDataFrame(rows, "g int, x double, y double"))
    model = fit_kmeans(df, 3, 20, seeds=(1, 2))
    pairs = assignments(model, df, out_col="c").select("g", "c").distinct().collect()
    assert len(pairs) == 3 and len({r["g"] for r in pairs}) == 3 and len({r["c"] for r in pairs}) == 3


def test_text_pipeline_separates_separable_messages(spark):
    # Made-up messages: spam always mentions prizes, ham never does.
    spam = [f"WIN a free prize now {i}" for i in range(40)]
    ham = [f"see you at lunch {i}" for i in range(40)]
    rows = [(1.0, t) for t in spam] + [(0.0, t) for t in ham]
    df = spark.createDataFrame(rows, "label double, text string")
    model = message_models.spam_pipeline().fit(df)
    scored = model.transform(df)
    assert scored.where(F.col("prediction") != F.col("label")).count() == 0
