"""Keyed "latest record wins" tables maintained by merging batches.

The winner of a key is the record with the greatest ordering tuple, taken
with ``max`` over a struct. ``max`` is associative, commutative and
idempotent, so merging batches in any order, or merging one twice, gives the
same table, and the reduction runs with map-side partial aggregation (a key
with many records never gathers them in one task)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def latest_per_key(records: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the record whose ``order`` columns are greatest."""
    rest = [c for c in records.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_w")
    best = records.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + rest]).select(*keys, *[
        c for c in records.columns if c not in keys])


def merge_batch(current: DataFrame | None, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Upsert ``batch`` into ``current``: a record replaces the stored one for
    its key only when its ordering tuple is greater."""
    merged = batch if current is None else current.unionByName(batch)
    return latest_per_key(merged, keys, order)


def write_current(table: DataFrame, path: str) -> None:
    """Write a new version of the current table (never over the one read)."""
    table.write.mode("errorifexists").parquet(path)


def merge_into_current(spark: SparkSession, current_path: str | None, batch: DataFrame, out_path: str,
                       keys: list[str], order: list[str]) -> DataFrame:
    """Read the current version (if any), upsert ``batch``, write the next
    version to ``out_path`` and return it read back."""
    current = spark.read.parquet(current_path) if current_path else None
    write_current(merge_batch(current, batch, keys, order), out_path)
    return spark.read.parquet(out_path)
