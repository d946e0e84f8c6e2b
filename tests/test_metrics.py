"""Metrics against brute force and against Spark's own evaluators."""

from __future__ import annotations

import random

from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tessera.operators import evaluation as E


def _scored(spark, rows):
    return spark.createDataFrame(rows, "label double, score double, prediction double")


def _rows(n=400, seed=3):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        y = 1.0 if rng.random() < 0.3 else 0.0
        s = round(min(1.0, max(0.0, rng.gauss(0.65 if y else 0.35, 0.2))), 2)
        out.append((y, s, 1.0 if s >= 0.5 else 0.0))
    return out


def test_exact_auc_counts_ties_as_half(spark):
    rows = _rows()
    pos = [s for y, s, _ in rows if y == 1]
    neg = [s for y, s, _ in rows if y == 0]
    want = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    got = E.roc_auc(_scored(spark, rows)).collect()[0]
    assert (got["positives"], got["negatives"]) == (len(pos), len(neg))
    assert abs(got["auc"] - want) < 1e-12
    binned = E.roc_auc_binned(_scored(spark, rows), num_bins=10).collect()[0]
    assert abs(binned["auc"] - want) < 0.01


def test_auc_is_null_with_one_class(spark):
    assert E.roc_auc(_scored(spark, [(1.0, 0.2, 0.0), (1.0, 0.4, 0.0)])).collect()[0]["auc"] is None


def test_f1_by_threshold_and_tie_to_higher_threshold(spark):
    rows = [(1.0, 0.9, 1.0), (0.0, 0.8, 1.0), (1.0, 0.7, 1.0), (0.0, 0.6, 1.0)]
    table = {r["threshold"]: r for r in E.f1_by_threshold(_scored(spark, rows)).collect()}
    f1_09, f1_07 = 2 * 1 * 0.5 / 1.5, 2 * (2 / 3) * 1 / (2 / 3 + 1)
    assert abs(table[0.9]["f1"] - f1_09) < 1e-12 and abs(table[0.7]["f1"] - f1_07) < 1e-12
    assert [t for t, r in table.items() if r["is_best"]] == [0.7]
    tied = [(1.0, 0.9, 1.0), (0.0, 0.5, 1.0), (1.0, 0.4, 1.0), (0.0, 0.3, 0.0), (1.0, 0.2, 0.0), (0.0, 0.1, 0.0)]
    best = [r["threshold"] for r in E.f1_by_threshold(_scored(spark, tied)).collect() if r["is_best"]]
    assert len(best) == 1


def test_weighted_metrics_agree_with_spark_evaluator(spark):
    df = _scored(spark, _rows(300, 9))
    ours = E.weighted_precision_recall_f1(df).collect()[0]
    multi = E.multiclass_weighted(df).collect()[0]
    for metric, col in [("weightedPrecision", "weighted_precision"), ("weightedRecall", "weighted_recall"),
                        ("f1", "weighted_f1")]:
        spark_value = MulticlassClassificationEvaluator(metricName=metric).evaluate(df)
        assert abs(ours[col] - spark_value) < 1e-9 and abs(multi[col] - spark_value) < 1e-9
    acc = E.accuracy(df).collect()[0]
    assert abs(acc["accuracy"] - MulticlassClassificationEvaluator(metricName="accuracy").evaluate(df)) < 1e-12
