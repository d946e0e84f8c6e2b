"""Categorical feature helpers built on ``pyspark.ml.feature``."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame, functions as F


def category_slots(df: DataFrame, columns: list[str], max_categories: int = 20) -> DataFrame:
    """Per numeric column (vector slot): its number of distinct values, whether
    a ``VectorIndexer`` with ``max_categories`` treats it as categorical, and
    for categorical slots the values in category-index order (0.0 first,
    then ascending). Only the indexer's category maps (at most
    ``max_categories`` values per slot) and one row of counts reach the
    driver."""
    spark = df.sparkSession
    distinct = df.agg(*[F.count_distinct(c).alias(c) for c in columns]).first()
    vectors = VectorAssembler(inputCols=columns, outputCol="_v").transform(df).select("_v")
    maps = VectorIndexer(inputCol="_v", outputCol="_i", maxCategories=max_categories).fit(vectors).categoryMaps
    rows = []
    for slot, name in enumerate(columns):
        cats = [float(v) for v, _ in sorted(maps[slot].items(), key=lambda kv: kv[1])] if slot in maps else None
        rows.append((slot, name, int(distinct[name]), slot in maps, cats))
    return spark.createDataFrame(
        rows, "slot int, feature string, distinct_values bigint, categorical boolean, categories array<double>")
