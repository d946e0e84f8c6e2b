"""Model metrics as DataFrames over any scored table.

Inputs carry a 0/1 ``label``, a numeric ``score`` and/or a 0/1
``prediction``. Every metric is an aggregation (or a running total over
distinct scores), so it runs distributed and returns one small table."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, functions as F

from tessera.operators.sequence import running_totals


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) != 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """rows, accuracy and error = 1 - accuracy."""
    agg = scored.agg(F.count(F.lit(1)).alias("rows"),
                     F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))
    return agg.select("rows", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error"))


def weighted_precision_recall_f1(scored: DataFrame, label: str = "label",
                                 prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall and F1 averaged with weights equal to each
    true class's share of rows (classes 0 and 1)."""
    y, p = F.col(label), F.col(prediction)
    c = scored.agg(
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"), F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"), F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"))
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    w1, w0 = _safe_div(tp + fn, n), _safe_div(tn + fp, n)
    out = c.select(
        (w0 * p0 + w1 * p1).alias("weighted_precision"),
        (w0 * r0 + w1 * r1).alias("weighted_recall"),
        (w0 * _f1(p0, r0) + w1 * _f1(p1, r1)).alias("weighted_f1"))
    return out.withColumn("test_error", F.lit(1.0) - F.col("weighted_f1"))


def _score_groups(scored: DataFrame, label: str, score: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"), F.count(F.when(F.col(label) == 0, 1)).alias("neg"))


def _auc_from_groups(groups: DataFrame, order_col: str) -> DataFrame:
    """AUC from groups of tied scores in ascending order: each positive counts
    the negatives below its group plus half of those tied with it."""
    cum = running_totals(groups, order_col, ["neg"], inclusive=False, prefix="below_")
    return cum.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"), F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"),
        F.sum(F.col("pos") * (F.col("below_neg") + 0.5 * F.col("neg"))).cast("double").alias("_wins"),
    ).select("positives", "negatives",
             F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                    F.col("_wins") / F.col("positives").cast("double") / F.col("negatives")).alias("auc"))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve with ties counted as one half."""
    return _auc_from_groups(_score_groups(scored, label, score), "score")


def roc_auc_binned(scored: DataFrame, label: str = "label", score: str = "score", num_bins: int = 1000,
                   relative_error: float = 1e-4) -> DataFrame:
    """Area under the ROC curve over at most ``num_bins`` groups of consecutive
    scores cut at approximate quantiles, so each group holds about
    1/num_bins of the rows. Only the cut points (``num_bins`` values) reach
    the driver."""
    probs = [i / num_bins for i in range(1, num_bins)]
    cuts = scored.approxQuantile(score, probs, relative_error) if num_bins > 1 else []
    splits = [float("-inf")] + sorted(set(cuts)) + [float("inf")]
    present = scored.where(F.col(score).isNotNull())
    binned = (Bucketizer(splits=splits, inputCol=score, outputCol="_bin", handleInvalid="keep").transform(present)
              if len(splits) > 2 else present.withColumn("_bin", F.lit(0.0)))
    groups = binned.groupBy("_bin").agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"), F.count(F.when(F.col(label) == 0, 1)).alias("neg"))
    return _auc_from_groups(groups, "_bin")


def f1_by_threshold(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Precision, recall and F1 when predicting positive at ``score >= t`` for
    every distinct score ``t``; ``is_best`` marks the highest F1, ties going
    to the higher threshold."""
    groups = _score_groups(scored, label, score)
    cum = running_totals(groups, "score", ["pos", "neg"], descending=True, prefix="at_")
    total_pos = scored.agg(F.count(F.when(F.col(label) == 1, 1))).scalar()
    tp, fp = F.col("at_pos").cast("double"), F.col("at_neg").cast("double")
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, total_pos.cast("double"))
    table = cum.select(F.col("score").cast("double").alias("threshold"), precision.alias("precision"),
                       recall.alias("recall")).withColumn("f1", _f1(F.col("precision"), F.col("recall")))
    best = table.agg(F.max(F.struct("f1", "threshold"))).scalar()
    return table.withColumn("is_best", F.struct("f1", "threshold") == best)


def rmse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    err = F.col(label) - F.col(prediction)
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse")).withColumn(
        "rmse", F.sqrt("mse"))


def multiclass_weighted(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Weighted precision, recall and F1 over any number of classes, weights
    being each true class's share of rows; plus test_error = 1 - weighted F1.
    Works from the confusion counts, one row per (label, prediction) pair."""
    conf = scored.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    per_true = conf.groupBy("y").agg(F.sum("n").alias("actual"), F.sum(F.when(F.col("y") == F.col("p"), F.col("n"))
                                                                       .otherwise(0)).alias("hit"))
    per_pred = conf.groupBy(F.col("p").alias("y")).agg(F.sum("n").alias("predicted"))
    classes = per_true.join(per_pred, "y", "left").fillna(0, ["predicted"])
    p = _safe_div(F.col("hit").cast("double"), F.col("predicted").cast("double"))
    r = _safe_div(F.col("hit").cast("double"), F.col("actual").cast("double"))
    per_class = classes.select("actual", p.alias("p"), r.alias("r")).withColumn("f", _f1(F.col("p"), F.col("r")))
    total = F.sum("actual").cast("double")
    out = per_class.agg((F.sum(F.col("p") * F.col("actual")) / total).alias("weighted_precision"),
                        (F.sum(F.col("r") * F.col("actual")) / total).alias("weighted_recall"),
                        (F.sum(F.col("f") * F.col("actual")) / total).alias("weighted_f1"))
    return out.withColumn("test_error", F.lit(1.0) - F.col("weighted_f1"))
