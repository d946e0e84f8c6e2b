"""Hashed term counts in long form.

Buckets come from ``pyspark.ml.feature.HashingTF`` (MurmurHash3 x86_32 of the
term's UTF-8 bytes, seed 42, non-negative modulo the bucket count). The sparse
vector's fields are read inside the JVM, giving one
``(bucket, count)`` entry per non-empty bucket without densifying."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, functions as F

#: Buckets that words are mapped to before word vectors are learned.
WORD_BUCKETS = 1 << 18


def word_buckets(words_col: str, num_buckets: int = WORD_BUCKETS) -> Column:
    """Each word of an array as the text of its hash bucket. A vocabulary learned
    from buckets has a bounded size, and no word is left out of it."""
    return F.transform(words_col, lambda w: F.pmod(F.xxhash64(w), F.lit(num_buckets)).cast("string"))


def vector_entries(df: DataFrame, vector_col: str, out_col: str = "entries") -> DataFrame:
    """Replace a vector column by an array of ``(index, value)`` structs holding
    its stored entries (dense vectors list every slot). The vector is
    unpacked once into its own column, so the conversion is not repeated
    for each use."""
    unpacked = df.withColumn("_unpacked", F.unwrap_udt(vector_col)).drop(vector_col)
    v = F.col("_unpacked")
    dense_idx = F.sequence(F.lit(0), F.size(v["values"]) - 1)
    indices = F.when(v["type"] == 1, F.when(F.size(v["values"]) > 0, dense_idx)
                     .otherwise(F.array().cast("array<int>"))).otherwise(v["indices"])
    entries = F.arrays_zip(indices.alias("index"), v["values"].alias("value"))
    return unpacked.withColumn(out_col, entries).drop("_unpacked")


def hashed_counts(df: DataFrame, terms_col: str, num_features: int, id_cols: list[str],
                  bucket_col: str = "bucket", count_col: str = "count") -> DataFrame:
    """One row per id and non-empty bucket with the number of terms hashed
    into it (colliding terms add up)."""
    tf = HashingTF(inputCol=terms_col, outputCol="_tf", numFeatures=num_features)
    vec = tf.transform(df.select(*id_cols, terms_col)).drop(terms_col)
    ent = vector_entries(vec, "_tf", "_e")
    # Spark filters out empty arrays below an inner explode, and that filter hashes all terms again for each of its
    # parts. The outer explode has none: it gives an empty array one null, which is dropped here.
    return (ent.select(*id_cols, F.explode_outer("_e").alias("_x")).where(F.col("_x").isNotNull())
            .select(*id_cols, F.col("_x.index").cast("int").alias(bucket_col),
                    F.col("_x.value").cast("long").alias(count_col)))
