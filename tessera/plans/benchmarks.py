"""Timed k-means over sparse vectors, and a generator of seeded ones."""

from __future__ import annotations

import time

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.util import seeded_unit_draw
from tessera.functions.vectors import sparse_vector
from tessera.operators.coreset import clustering_cost, coreset
from tessera.plans.libsvm_points import points, to_sparse_vectors


def generated_sparse_vectors(keys: DataFrame, key_col: str, dim: int = 10, fill_fraction: float = 1.0,
                             seed: int = 7) -> DataFrame:
    """One sparse vector per key with ``int(dim * fill_fraction)`` filled slots:
    the slots are the ones with the smallest hash draws, and indices and
    values are both sorted ascending. Values are uniform in [0, 1) and depend
    only on (seed, key, slot), so any partitioning yields the same vectors."""
    filled = int(dim * fill_fraction)
    key = F.col(key_col)
    slots = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                        lambda s: F.struct(seeded_unit_draw(seed, key, s).alias("u"), s.alias("s")))
    chosen = F.array_sort(F.transform(F.slice(F.array_sort(slots), 1, filled), lambda x: x["s"]))
    values = F.array_sort(F.transform(F.sequence(F.lit(0), F.lit(filled - 1)),
                                      lambda i: seeded_unit_draw(seed + 1, key, i)))
    return keys.select(key_col, sparse_vector(dim, chosen, values).alias("features"))


def kmeans_vector_benchmark(spark: SparkSession, data_dir: str, partitions: int = 100, k: int = 5,
                            max_iter: int = 1000, seed: int = 7, sample_size: int = 5000) -> DataFrame:
    """Take the vectors of ``libsvm_lines``, cache them over ``partitions`` slices and time
    k-means from random initial centres. The iterations run over a weighted sample of about
    ``sample_size`` vectors, so the table itself is read a fixed number of times. One row:
    vectors, partitions, k, iterations run, cost over all vectors, seconds for sample and
    fit, and the number of non-zero coordinates of each centre."""
    vectors = to_sparse_vectors(points(spark, data_dir)).select("features").repartition(partitions).cache()
    n = vectors.count()
    start = time.perf_counter()
    model = KMeans(k=k, initMode="random", maxIter=max_iter, seed=seed, weightCol="weight").fit(coreset(vectors, sample_size, seed=seed))
    seconds = time.perf_counter() - start
    cost = clustering_cost(model, vectors)
    vectors.unpersist()
    nonzeros = [int(c.nonzero()[0].size) for c in model.clusterCenters()]
    row = (n, partitions, k, int(model.summary.numIter), float(cost), seconds, nonzeros)
    return spark.createDataFrame([row], "vectors long, partitions int, k int, iterations int, training_cost double, "
                                        "fit_seconds double, centre_nonzeros array<int>")
