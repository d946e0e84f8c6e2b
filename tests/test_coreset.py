"""The weighted sample for k-means against fits on all rows. The points are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors

from tessera.operators.coreset import clustering_cost, coreset


@pytest.fixture(scope="module")
def points(spark):
    """Four groups of very different sizes, one of them far off and small, and many copies of one point."""
    rng = np.random.default_rng(6)
    groups = [((0, 0), 12000), ((6, 0), 4000), ((0, 7), 900), ((60, 60), 40)]
    rows = [(Vectors.dense(rng.normal(centre, 1.0)),) for centre, n in groups for _ in range(n)] + [(Vectors.dense([1.0, 1.0]),)] * 5000
    return spark.createDataFrame(rows, ["features"]).repartition(6).cache()


def test_fits_on_the_sample_cost_little_more(points):
    fit = lambda df, **options: min((KMeans(k=4, seed=seed, maxIter=50, **options).fit(df) for seed in (1, 2, 3)),
                                    key=lambda m: m.summary.trainingCost)
    sample = coreset(points, 1500)
    assert 700 < sample.count() < 1800  # far-off points have a chance of 1 at most
    assert sample.agg({"weight": "sum"}).first()[0] == pytest.approx(points.count(), rel=0.1)
    full, small = fit(points), fit(sample, weightCol="weight")
    assert clustering_cost(full, points) == pytest.approx(full.summary.trainingCost)
    assert clustering_cost(small, points) < 1.05 * clustering_cost(full, points)


def test_odd_tables(spark, points):
    assert coreset(points.limit(0), 100).count() == 0
    same = spark.createDataFrame([(Vectors.sparse(3, [1], [2.0]),)] * 50, ["features"])
    assert {r["weight"] for r in coreset(same, 1000).collect()} == {1.0}
