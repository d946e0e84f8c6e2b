"""Word vectors from the company that words keep.

Words are counted beside each other within a short distance. Neighbours are dealt to a
fixed number of columns by hash, a random projection, so the table of words by columns has
bounded rows however many words there are. Its entries say how much more often a word meets
a column than chance has it; the directions in which the words differ most give the vectors.
All of it is sums, so the vectors don't depend on how the texts are spread over tasks."""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from tessera.functions.vectors import sparse_vector
from tessera.session import materialize

COLUMNS = 512


def neighbour_counts(texts: DataFrame, tokens_col: str, distance: int, columns: int) -> DataFrame:
    """Rows (word, column, n): how often a word stands within ``distance`` words of one that belongs to the column."""
    tokens = F.col(tokens_col)

    def apart(d: int):
        length = F.greatest(F.size(tokens) - d, F.lit(0))
        return F.zip_with(F.slice(tokens, 1, length), F.slice(tokens, 1 + d, length), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    pairs = texts.select(F.inline(F.flatten(F.array(*[apart(d) for d in range(1, distance + 1)])))).groupBy("a", "b").count()
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("beside"), "count"),
                                         F.struct(F.col("b").alias("word"), F.col("a").alias("beside"), "count"))))
    column = F.pmod(F.xxhash64("beside"), F.lit(columns)).cast("int")
    return both.groupBy("word", column.alias("column")).agg(F.sum("count").alias("n"))


def word_vectors(texts: DataFrame, tokens_col: str, size: int, distance: int = 5, columns: int = COLUMNS) -> DataFrame:
    """Rows (word, vector) for every word that has a neighbour; ``vector`` is an array of ``size`` numbers."""
    counts = materialize(neighbour_counts(texts, tokens_col, distance, columns), "neighbours")
    by_column = dict(counts.groupBy("column").agg(F.sum("n")).collect())
    if not by_column:
        return counts.select("word", F.array().cast("array<double>").alias("vector"))
    shares = F.array(*[F.lit(by_column.get(i, 0) / sum(by_column.values())) for i in range(columns)])
    rows = counts.groupBy("word").agg(F.sum("n").alias("total"), F.array_sort(F.collect_list(F.struct("column", "n"))).alias("met"))
    excess = F.transform("met", lambda m: F.greatest(F.log(m["n"] / (F.col("total") * F.get(F.col("shares"), m["column"]))), F.lit(0.0)))
    table = rows.withColumn("shares", shares).select("word", sparse_vector(F.lit(columns), F.col("met.column"), excess).alias("row"))
    table = materialize(table, "word-rows")
    return PCA(k=size, inputCol="row", outputCol="found").fit(table).transform(table).select("word", vector_to_array("found").alias("vector"))


def mean_vectors(texts: DataFrame, id_col: str, tokens_col: str, vectors: DataFrame, size: int) -> DataFrame:
    """Rows (id, vector): the mean of the vectors of each text's words. Words without a
    vector count as zeros, and so do texts without words. Ids must be unique."""
    words = texts.select(id_col, F.explode_outer(tokens_col).alias("word"))
    means = [F.coalesce(F.sum(F.col("vector")[i]) / F.count(F.lit(1)), F.lit(0.0)) for i in range(size)]
    return words.join(vectors, "word", "left").groupBy(id_col).agg(F.array(*means).alias("vector"))
