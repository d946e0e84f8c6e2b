"""Centroid clustering of vectors with built-in array expressions.

Vectors are scaled to integers, so every distance, sum and centroid is exact and
does not depend on how rows are spread over tasks. In each round, ``zip_with`` and
``aggregate`` measure the distance to every centroid, ``array_min`` picks the
nearest, and plain column sums give the new centroids: each task sends one row for
each cluster. No Python code runs on the rows.
"""

from __future__ import annotations

import hashlib
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.session import materialize
from tessera.sources.tables import read_table

Centroids = list[list[int]]


def integer_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int, dimensions: int) -> DataFrame:
    """Rows (id, vector) with components ``floor(scale * x)``. Only vectors with exactly
    ``dimensions`` components, none null or non-finite, are kept. A component so large
    that a squared distance could pass 64 bits is an error, never changed."""
    largest = isqrt((1 << 63) - 1) // isqrt(4 * dimensions - 1) // 2
    x = F.col(vector_col).cast("array<double>")
    whole = (F.size(x) == dimensions) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    fits = F.forall(x, lambda v: F.abs(v * scale) < largest)
    scaled = F.transform(x, lambda v: F.floor(v * scale).cast("long"))
    too_large = F.raise_error(F.concat(F.lit("a component is too large for exact distances in the vector "), F.col(id_col)))
    return df.filter(whole).select(F.col(id_col).alias("id"), F.when(fits, scaled).otherwise(too_large).alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> Centroids:
    """The ``k`` vectors with the smallest SHA-256 of ``seed:id``, in that order (all, if fewer).
    Rows that share an id follow each other by vector; rows without an id come last.

    Only rows below a hash that about ``4 * k`` rows reach are sorted, so what the
    tasks send does not grow with the table."""
    hashed = vectors.withColumn("hash", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256))
    share = 4 * k / max(1, vectors.count())
    while True:
        near = hashed.filter(F.col("hash") < f"{int(share * 2 ** 64):016x}") if share < 1 else hashed
        found = near.orderBy(F.asc_nulls_last("hash"), "vector").limit(k).collect()
        if len(found) == k or share >= 1:
            return [row["vector"] for row in found]
        share *= 8


def _longs(values: list[int]) -> str:
    return f"array({', '.join(f'{v}L' for v in values)})"


def with_nearest(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Adds ``cluster``, the number of the nearest centroid (ties: the smaller), and the squared ``distance`` to it."""
    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with("vector", F.expr(_longs(centroid)), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    nearest = F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster"))
                                    for i, c in enumerate(centroids)]))
    return vectors.withColumn("_nearest", nearest).select(*vectors.columns, "_nearest.cluster", "_nearest.distance")


def moved_centroids(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""
    sums = [F.sum(F.col("vector")[i]).alias(f"sum_{i}") for i in range(len(centroids[0]))]
    rows = with_nearest(vectors, centroids).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), *sums).collect()
    moved = {r["cluster"]: [r[f"sum_{i}"] // r["size"] for i in range(len(centroids[0]))] for r in rows}
    return [moved.get(i, c) for i, c in enumerate(centroids)]


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, seed: int = 1) -> tuple[DataFrame, Centroids]:
    """Cluster the result of :func:`integer_vectors`: its rows as (id, cluster, distance),
    written once, and the final centroids. Repeated rows each count. Without
    vectors there are no centroids and no rows."""
    centroids = first_centroids(vectors, k, seed)
    if not centroids:
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), []
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    return materialize(with_nearest(vectors, centroids).drop("vector"), "clusters"), centroids


def cluster_embeddings(spark: SparkSession, data_dir: str, k: int = 16, rounds: int = 3, scale: int = 64,
                       dimensions: int = 64) -> DataFrame:
    """Every embedding's cluster and distance, with the summed distances of its cluster
    and of all, and a digest of its centroid for comparing runs."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale, dimensions)
    assigned, centroids = cluster_vectors(vectors, k, rounds)
    inertia = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)"))).collect())
    by_cluster = [int(inertia.get(i, 0)) for i in range(max(1, len(centroids)))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids] or [""]
    return assigned.select(
        F.col("id").alias("vec_id"), "cluster", "distance",
        F.expr(_longs(by_cluster))[F.col("cluster")].alias("cluster_inertia"),
        F.expr(f"{sum(by_cluster)}L").alias("inertia"),
        F.array(*map(F.lit, digests))[F.col("cluster")].alias("centroid_sha256"))
