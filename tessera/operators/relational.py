"""Relational building blocks: keyed counts, top-k, lookups, cogrouping and
set algebra with the duplicate semantics callers usually need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def count_by(df: DataFrame, keys: list[str], count_col: str = "count") -> DataFrame:
    """Rows per key combination, largest first, ties by key ascending."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .orderBy(F.desc(count_col), *[F.asc(k) for k in keys]))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based rank. Sort plus limit plans
    as one top-k; the rank window only sees the ``k`` surviving rows."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns)


def first_row_by(df: DataFrame, order: list[str]) -> DataFrame:
    """The first row in ascending ``order`` (nulls first), or no row."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(1)


def collect_sorted_with_counts(df: DataFrame, key: str, side_col: str, value_col: str,
                               sides: dict, value_type: str) -> DataFrame:
    """Per key, one ascending list of values for each side (repeats kept, an
    empty list when a side has none). Values are first counted per
    (key, side, value) with map-side combining; only those counts are
    shuffled and expanded back into lists."""
    counted = df.groupBy(key, side_col, value_col).agg(F.count(F.lit(1)).alias("_n"))
    aggs = []
    for side_value, name in sides.items():
        picked = F.when(F.col(side_col) == F.lit(side_value), F.struct(value_col, "_n"))
        expanded = F.flatten(F.transform(F.sort_array(F.collect_list(picked)),
                                         lambda s: F.array_repeat(s[value_col], s["_n"].cast("int"))))
        aggs.append(F.coalesce(expanded, F.array().cast(f"array<{value_type}>")).alias(name))
    return counted.groupBy(key).agg(*aggs)


def subtract_keep_duplicates(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Left rows with no equal row on the right; repeated left rows stay
    repeated (unlike ``subtract``) and nulls compare equal."""
    cond = None
    for c in on:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return left.join(right, cond, "left_anti")
