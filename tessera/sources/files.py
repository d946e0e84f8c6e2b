"""Readers and writers for the file formats the jobs consume and produce:
plain text lines, headerless tab-separated records, headed CSV with
space-padded fields, semicolon CSV with decimal commas, LIBSVM, rating
triples and JSON lines. All take an explicit schema; nothing is inferred.

Reading a raw file into the ``(line_id, value)`` shape the line parsers in
:mod:`tessera.sources.lines` expect is done with :func:`read_numbered_lines`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators.sequence import with_position


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``)."""
    return spark.read.text(path)


def read_numbered_lines(spark: SparkSession, path: str, start: int = 0) -> DataFrame:
    """Lines with ``file_name``, 0-based ``line_no`` within the file and a
    ``line_id`` unique over all files in (file, line) order. Line numbers come
    from the distributed positional operator over (file, split start, row
    sequence within the split), so a file read in several splits keeps its
    line order."""
    raw = (spark.read.format("text").load(path)
           .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
                   F.col("value"), F.monotonically_increasing_id().alias("_seq")))
    numbered = with_position(raw, ["file_name", "_block", "_seq"], "line_id", start=start).drop("_block", "_seq")
    first = numbered.groupBy("file_name").agg(F.min("line_id").alias("_first"))
    return (numbered.join(first, "file_name")
            .select("line_id", "file_name", (F.col("line_id") - F.col("_first")).cast("int").alias("line_no"),
                    "value"))


def read_tsv_records(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Headerless tab-separated records cut into ``names``; later fields are
    ignored and missing ones are null (no quoting)."""
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def read_csv_with_schema(spark: SparkSession, path: str, schema: str, header: bool = False, sep: str = ",",
                         trim: bool = True, mode: str = "FAILFAST", **options) -> DataFrame:
    """CSV with a declared schema (DDL). ``trim`` strips padding around
    fields; ``mode='FAILFAST'`` refuses malformed rows, ``'PERMISSIVE'``
    nulls them."""
    reader = (spark.read.schema(schema).option("header", header).option("sep", sep).option("mode", mode)
              .option("ignoreLeadingWhiteSpace", trim).option("ignoreTrailingWhiteSpace", trim))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_semicolon_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Semicolon CSV with a header where empty fields are null; text fields
    such as decimal-comma prices are kept as text for the typed parsers."""
    return (spark.read.schema(schema).option("header", True).option("sep", ";").option("nullValue", "")
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_libsvm_file(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM points as ``label, features`` (sparse vectors, 0-based)."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", int(num_features))
    return reader.load(path)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """``user,item,rating`` lines; a line with more or fewer fields fails."""
    return read_csv_with_schema(spark, path, "user_id int, item_id int, rating double", mode="FAILFAST",
                                enforceSchema=True)


def write_text_lines(df: DataFrame, path: str, column: str, single_file: bool = False) -> None:
    """Write one column as text lines; ``single_file`` is for small outputs."""
    out = df.select(column)
    (out.coalesce(1) if single_file else out).write.mode("errorifexists").text(path)
