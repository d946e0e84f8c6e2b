"""LIBSVM text lines: parsing into sparse labelled points and a multinomial
logistic model over them."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.util import seeded_unit_draw
from tessera.functions.vectors import sparse_vector
from tessera.sources.lines import Parsed, parse_libsvm_lines
from tessera.sources.tables import read_table


def parsed_points(spark: SparkSession, data_dir: str) -> Parsed:
    return parse_libsvm_lines(read_table(spark, data_dir, "libsvm_lines"))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_points(spark, data_dir).accepted


def to_sparse_vectors(df: DataFrame, out_col: str = "features") -> DataFrame:
    """Build ``SparseVector`` features from ``num_features``, ``indices`` and
    ``values`` inside the JVM, so wide inputs are never densified."""
    return df.withColumn(out_col, sparse_vector("num_features", "indices", "values"))


def sparse_logistic_accuracy(spark: SparkSession, data_dir: str, seed: int = 11, train_fraction: float = 0.6,
                             max_iter: int = 100) -> DataFrame:
    """Seeded 60/40 split, unregularised multinomial logistic regression
    without intercept, and the test accuracy."""
    pts = to_sparse_vectors(points(spark, data_dir)).withColumn("_draw", seeded_unit_draw(seed, "line_id"))
    pts = pts.cache()
    train, test = pts.where(F.col("_draw") < train_fraction), pts.where(F.col("_draw") >= train_fraction)
    lr = LogisticRegression(family="multinomial", regParam=0.0, fitIntercept=False, maxIter=max_iter,
                            featuresCol="features", labelCol="label")
    model = lr.fit(train)
    scored = model.transform(test)
    n_train = train.count()
    return scored.agg(
        F.lit(n_train).cast("long").alias("train_rows"), F.count(F.lit(1)).cast("long").alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


PARSED_POINTS_SQL = """
WITH t AS (SELECT line_id, trim(value, ' ' || chr(9) || chr(13)) AS v FROM libsvm_lines),
b AS (SELECT line_id, regexp_split_to_array(v, ' +') AS p FROM t WHERE v <> '' AND NOT starts_with(v, '#')),
parsed AS (
  SELECT line_id, try_cast(p[1] AS DOUBLE) AS label,
         list_transform(p[2:], lambda x: {'i': CASE WHEN regexp_full_match(x, '[0-9]+:[^:]+')
                                                     THEN try_cast(split_part(x, ':', 1) AS INTEGER) END,
                                           'x': CASE WHEN regexp_full_match(x, '[0-9]+:[^:]+')
                                                     THEN try_cast(split_part(x, ':', 2) AS DOUBLE) END}) AS pairs
  FROM b),
ok AS (
  SELECT * FROM parsed
  WHERE label IS NOT NULL
    AND NOT coalesce(list_bool_or(list_transform(pairs, lambda q: q.i IS NULL OR q.x IS NULL OR q.i < 1)), false)
    AND (len(pairs) < 2 OR list_bool_and(list_transform(range(2, len(pairs) + 1),
                                                        lambda k: pairs[k].i > pairs[k - 1].i))))
SELECT line_id, label, list_transform(pairs, lambda q: q.i - 1) AS indices,
       list_transform(pairs, lambda q: q.x) AS "values",
       (SELECT coalesce(max(list_max(list_transform(pairs, lambda q: q.i))), 0) FROM ok)::INT AS num_features,
       len(list_filter(pairs, lambda q: q.x <> 0))::INT AS num_nonzeros
FROM ok
"""


def libsvm_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed LIBSVM lines with the reason."""
    return parsed_points(spark, data_dir).rejected
