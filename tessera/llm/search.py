"""Exact top-k inner-product search by term-at-a-time accumulation.

Vector components are the terms. Each task turns its candidates into postings:
for every component, the candidates that have it and their values. A query walks
its non-zero components, adds each one's weighted postings to a dense array of
scores, and keeps the k best of the task; the tasks' selections are merged.
Queries reach the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.session import materialize
from tessera.sources.tables import read_table

#: Queries that one pass over the candidates answers, and candidates scored at once.
QUERY_BLOCK, CANDIDATE_BLOCK = 16384, 16384
#: Scores from here on can't be returned; they are held as this until it is known whether they must be.
LIMIT = (1 << 63) - 1


def scaled_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Rows (id, vector) with components ``floor(scale * x)``. Rows whose id or
    vector is null, or that hold a null or non-finite component, are left out. A
    component that doesn't fit 64 bits is an error."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    fits = F.forall(x, lambda v: F.abs(v * scale) < float(1 << 63))
    too_large = F.raise_error(F.concat(F.lit("a component is too large in the vector "), F.col(id_col)))
    ints = F.when(fits, F.transform(x, lambda v: F.floor(v * scale).cast("long"))).otherwise(too_large)
    return df.filter(F.col(id_col).isNotNull() & finite).select(F.col(id_col).cast("long").alias("id"), ints.alias("vector"))


def _postings(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each component: the rows that have it, and their values."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.repeat(np.arange(len(lengths)), lengths)
    component = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = np.argsort(component, kind="stable")
    ends = np.cumsum(np.bincount(component)) if len(values) else np.zeros(0, int)
    return [(rows[p], values[p]) for p in np.split(order, ends[:-1])] if len(values) else []


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k highest scores, the first ones of those that tie."""
    if len(scores) <= k:
        return np.arange(len(scores))
    limit = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > limit)
    return np.concatenate([above, np.flatnonzero(scores == limit)[:k - len(above)]])


def _scores(vector: np.ndarray, postings: list[tuple[np.ndarray, np.ndarray]], n: int, largest: int) -> np.ndarray:
    """The query's product with each of ``n`` candidates, whose components reach ``largest``.
    Where a sum could pass 64 bits, Python's integers are used."""
    exact = object if sum(map(abs, vector.tolist())) * largest >= 1 << 63 else np.int64
    scores = np.zeros(n, exact)
    vector = vector.astype(exact)
    for term in np.flatnonzero(vector[:len(postings)]):
        rows_with, values = postings[term]
        products = vector[term] * values.astype(exact, copy=False)
        if len(rows_with) == n:
            scores += products
        else:
            scores[rows_with] += products
    return scores


def top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, ties to
    the smaller id: (query_id, rank, id, score). Both tables come from
    :func:`scaled_vectors`, and queries are also candidates: one row with the query's id
    and vector is its own and never returned, other rows that repeat the id are. Of
    queries that repeat an id, the one with the smallest vector counts. A vector
    shorter than the other counts as zero in the rest. A score to return that doesn't
    fit 64 bits is an error."""
    spark = candidates.sparkSession
    distinct = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-distinct.count() * 5 // (QUERY_BLOCK * 4)))
    partial = None
    for block in range(blocks):
        rows = distinct.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        asked = list(zip(rows["id"].to_pylist(), (np.array(v, np.int64) for v in rows["vector"].to_pylist())))
        shared = spark.sparkContext.broadcast(asked)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, whole.num_rows, CANDIDATE_BLOCK):
                    batch = whole.slice(start, CANDIDATE_BLOCK).sort_by("id")
                    ids, postings = batch["id"].to_numpy(), _postings(batch["vector"])
                    largest = max((max(-int(v.min()), int(v.max())) for _, v in postings if len(v)), default=0)
                    out = []
                    for query_id, vector in shared.value:
                        scores = _scores(vector, postings, len(ids), largest)
                        best = _best(scores, k + 1)
                        own = [bool(i == query_id) and batch["vector"][int(at)].as_py() == vector.tolist()
                               for at, i in zip(best, ids[best])]
                        held = np.clip(scores[best], -LIMIT, LIMIT).astype(np.int64)
                        out.append((np.full(len(best), query_id), ids[best], held, np.array(own, bool)))
                    if out:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                         ["query_id", "id", "score", "own"])

        found = candidates.mapInArrow(search, "query_id long, id long, score long, own boolean")
        if blocks > 1:  # one block at a time is held
            found = materialize(found, "search-block")
            shared.destroy()
        partial = found if partial is None else partial.union(found)
    order = [F.col("score").desc(), F.col("id")]
    numbered = (partial.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
                .filter(F.col("rank") <= k + 1)
                .withColumn("copy", F.row_number().over(Window.partitionBy("query_id", "own").orderBy(*order))))
    return (numbered.filter(~F.col("own") | (F.col("copy") > 1))
            .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", F.when(F.abs("score") < LIMIT, F.col("score")).otherwise(
                F.raise_error(F.concat(F.lit("a score is too large for the query "), F.col("query_id")))).alias("score")))


def similar_vectors(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The five highest-scoring other vectors for each vector whose id ``every`` divides."""
    vectors = scaled_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 256)
    return top_k(vectors, vectors.filter(F.col("id") % every == 0), k).withColumnRenamed("id", "vec_id")
