"""Named input tables stored as one Parquet dataset each under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``. With ``schema`` (DDL), the
    declared schema is used instead of the file's and nothing is inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names: list[str]) -> None:
    """Register each named table as a temporary view of the same name."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
