"""Quality of the legacy spam filter's scores against message labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import evaluation as E
from tessera.sources.tables import read_table


def filter_scores(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Each distinct message once, with 0/1 label (spam = 1), the filter's
    score and its prediction at ``threshold``; unlabelled or unscored rows
    are left out."""
    m = read_table(spark, data_dir, "messages").select("message_id", "label", "filter_score")
    m = m.dropDuplicates(["message_id"]).where(F.col("label").isNotNull() & F.col("filter_score").isNotNull())
    return m.select(
        "message_id",
        (F.col("label") == "spam").cast("double").alias("label"),
        F.col("filter_score").alias("score"),
        (F.col("filter_score") >= F.lit(threshold)).cast("double").alias("prediction"))


def filter_accuracy(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return E.accuracy(filter_scores(spark, data_dir, threshold))


def filter_weighted_f1(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return E.weighted_precision_recall_f1(filter_scores(spark, data_dir, threshold))


def filter_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_auc(filter_scores(spark, data_dir))


def filter_roc_auc_binned(spark: SparkSession, data_dir: str, num_bins: int = 1000) -> DataFrame:
    return E.roc_auc_binned(filter_scores(spark, data_dir), num_bins=num_bins)


def filter_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.f1_by_threshold(filter_scores(spark, data_dir))


_SCORED_SQL = """
WITH s AS (
  SELECT DISTINCT message_id, CASE WHEN label = 'spam' THEN 1.0 ELSE 0.0 END AS y, filter_score AS score,
         CASE WHEN filter_score >= 0.5 THEN 1.0 ELSE 0.0 END AS p
  FROM messages WHERE label IS NOT NULL AND filter_score IS NOT NULL)
"""

FILTER_ACCURACY_SQL = _SCORED_SQL + """
SELECT count(*)::BIGINT AS rows, avg(CASE WHEN y = p THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
       1.0 - avg(CASE WHEN y = p THEN 1.0 ELSE 0.0 END)::DOUBLE AS error FROM s
"""

FILTER_WEIGHTED_F1_SQL = _SCORED_SQL + """
, c AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1)::DOUBLE AS tp, count(*) FILTER (WHERE y = 0 AND p = 1)::DOUBLE AS fp,
               count(*) FILTER (WHERE y = 1 AND p = 0)::DOUBLE AS fn, count(*) FILTER (WHERE y = 0 AND p = 0)::DOUBLE AS tn
        FROM s),
m AS (SELECT CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
             (tp + fn) / (tp + fp + fn + tn) AS w1, (tn + fp) / (tp + fp + fn + tn) AS w0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0 FROM m)
SELECT w0 * p0 + w1 * p1 AS weighted_precision, w0 * r0 + w1 * r1 AS weighted_recall,
       w0 * f0 + w1 * f1 AS weighted_f1, 1 - (w0 * f0 + w1 * f1) AS test_error FROM f
"""

FILTER_ROC_AUC_SQL = _SCORED_SQL + """
, pos AS (SELECT score FROM s WHERE y = 1), neg AS (SELECT score FROM s WHERE y = 0)
SELECT (SELECT count(*) FROM pos)::BIGINT AS positives, (SELECT count(*) FROM neg)::BIGINT AS negatives,
       (SELECT sum(CASE WHEN pos.score > neg.score THEN 1.0 WHEN pos.score = neg.score THEN 0.5 ELSE 0 END)
        FROM pos, neg) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg))::DOUBLE AS auc
"""

FILTER_BEST_THRESHOLD_SQL = _SCORED_SQL + """
, g AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY score),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
             (SELECT count(*) FROM s WHERE y = 1) AS npos FROM g),
m AS (SELECT score AS threshold, tp / (tp + fp) AS precision, CASE WHEN npos > 0 THEN tp / npos ELSE 0 END AS recall FROM c),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m)
SELECT threshold, precision::DOUBLE AS precision, recall::DOUBLE AS recall, f1::DOUBLE AS f1,
       row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS is_best FROM f
"""
