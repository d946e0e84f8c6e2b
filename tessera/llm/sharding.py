"""Shards of near-equal bytes from sampled splitters.

Records are ordered by a hash of their text. Splitters are quantiles of a sample
in which a record's chance grows with its size, so the ranges between them hold
like numbers of bytes. A text whose copies fill a range has one of its own. Ranges that
turn out overfull are subdivided: by text, or by record id where one text overfills a range
alone. There are many more ranges than shards; whole ranges go, largest first, to the
emptiest shard.

Copies of a text share a shard unless they alone overfill a range.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators.sequence import with_position
from tessera.session import materialize
from tessera.sources.tables import read_table

RANGES_PER_SHARD = 64
SAMPLED_PER_RANGE = 16
#: A range is overfull beyond so many times its fair share, an eighth of a shard.
OVERFULL = 8


def shard_by_size(rows: DataFrame, key: str, size: str, tie: str, n_shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in each
    shard). ``key`` is a hash (long) that orders the records, ``size`` a positive
    long, ``tie`` subdivides the records of overfull ranges. An empty table gives
    an empty result; columns called shard or slot are replaced."""
    rows = materialize(rows.drop("shard", "slot"), "shard-sizes")
    n_ranges = n_shards * RANGES_PER_SHARD
    fair = max(1.0, (rows.agg(F.sum(size)).first()[0] or 0) / n_ranges)
    # The smallest of exponential draws with the sizes as rates: a size-weighted sample. Draws that
    # can't be among them are left out first, so what the tasks send doesn't grow with the table.
    wanted = n_ranges * SAMPLED_PER_RANGE
    draw = (F.pmod(F.xxhash64(F.lit("splitter"), key, tie), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
    sample = (rows.select(F.col(key).alias("key"), (-F.log(draw) / F.col(size)).alias("turn"))
              .filter(F.col("turn") < 2 * SAMPLED_PER_RANGE / fair)
              .orderBy("turn", "key").limit(wanted).toPandas()["key"].to_numpy(np.int64))
    sample.sort()
    splitters = np.unique(sample[np.arange(1, n_ranges) * len(sample) // n_ranges]) if len(sample) else sample
    # Texts that fill a range by themselves, fewer than there are ranges, each get one of their own.
    hot = np.sort(rows.groupBy(F.col(key).alias("key")).agg(F.sum(size).alias("size")).filter(F.col("size") > fair)
                  .toPandas()["key"].to_numpy(np.int64))

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        values = keys.to_numpy(np.int64)
        ranges = np.searchsorted(splitters, values, side="right")
        if len(hot):
            at = np.minimum(np.searchsorted(hot, values), len(hot) - 1)
            ranges = np.where(hot[at] == values, len(splitters) + 1 + at, ranges)
        return pd.Series(ranges.astype(np.int32))

    ranged = rows.withColumn("_range", range_of(key))
    filled = dict(ranged.groupBy("_range").agg(F.sum(size)).collect())
    parts = np.ones(len(splitters) + 1 + len(hot), np.int64)
    for r, total in filled.items():
        parts[r] = 1 if total <= OVERFULL * fair else int(np.ceil(total / fair))
    first_piece = np.concatenate([[0], np.cumsum(parts)])

    @F.pandas_udf("int")
    def piece_of(ranges: pd.Series, ties: pd.Series) -> pd.Series:
        r = ranges.to_numpy(np.int64)
        return pd.Series((first_piece[r] + ties.to_numpy(np.int64) % parts[r]).astype(np.int32))

    # A text is only parted from its copies where it overfills a range alone.
    divider = F.when(F.col("_range") > len(splitters), F.xxhash64(F.lit("part"), tie)).otherwise(F.xxhash64(F.lit("part"), key))
    spread = F.pmod(divider, F.lit(1 << 31))
    pieces = ranged.withColumn("_piece", piece_of("_range", spread)).drop("_range")
    totals = pieces.groupBy("_piece").agg(F.sum(size).alias("size"), F.count(F.lit(1)).alias("n")).toPandas()
    load, shard_of = [(0, s) for s in range(n_shards)], np.zeros(int(first_piece[-1]), np.int32)
    counts = np.zeros(n_shards + 1, np.int64)
    for piece, total, n in sorted(totals.itertuples(index=False), key=lambda x: (-x[1], x[0])):
        filled_to, shard = load[0]
        heapq.heapreplace(load, (filled_to + int(total), shard))
        shard_of[int(piece)] = shard
        counts[shard + 1] += int(n)
    before = np.cumsum(counts)

    @F.pandas_udf("int")
    def dealt(piece: pd.Series) -> pd.Series:
        return pd.Series(shard_of[piece.to_numpy(np.int64)])

    placed = with_position(pieces.withColumn("shard", dealt("_piece")), ["shard", "_piece", tie], "_pos")
    starts = F.array(*[F.lit(int(b)) for b in before[:n_shards]])
    return placed.withColumn("slot", F.col("_pos") - starts[F.col("shard")]).drop("_pos", "_piece")


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Shard and slot of every document; sizes are the UTF-8 bytes of the text plus one."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_key"))
    return shard_by_size(sized, "_key", "size", "doc_id", n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
