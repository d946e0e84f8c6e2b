"""Positional operators over an explicit total order.

A DataFrame has no physical row order, so every operator here takes the
ordering columns from the caller. Positions are computed without funnelling
the table through one task: the table is range-partitioned on the order,
each partition numbers its rows locally, the numbered table is staged once
in the shared checkpoint folder, and a per-partition offset table (one row per
partition, so its size is bounded by the partition count) is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.session import materialize


def _range_partitioned(df: DataFrame, num_buckets: int | None, *order: Column) -> DataFrame:
    """Range-partition on ``order``. Without an explicit count the session's
    shuffle partition count applies and adaptive execution may merge
    neighbouring small ranges (which keeps the order); a count given by the
    caller is used as is."""
    if num_buckets:
        return df.repartitionByRange(int(num_buckets), *order)
    return df.repartitionByRange(*order)


def with_position(df: DataFrame, order: list[Column | str], pos_col: str = "pos", start: int = 0,
                  num_buckets: int | None = None, seed: int = 17) -> DataFrame:
    """Add a consecutive position (``start``, ``start + 1``, ...) following
    ``order``. Rows equal in every ordering column get positions in an
    arbitrary order among themselves; the result does not depend on the input
    partitioning otherwise.

    A random salt is the last range and sort key: rows tied on the order are
    spread over several partitions instead of all landing in one, so a value
    held by a large share of the rows does not make one task sort them all.
    The salt is drawn once per row before the shuffle and staged with it."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    pid = F.spark_partition_id()
    salted = df.withColumn("_salt", F.rand(seed))
    numbered = (
        _range_partitioned(salted, num_buckets, *order_cols, F.col("_salt"))
        .sortWithinPartitions(*order_cols, F.col("_salt"))
        .withColumn("_bucket", pid)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
        .drop("_salt")
    )
    numbered = materialize(numbered, "positions")
    sizes = numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(pos_col, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )


def slice_of(pos, n, k: int) -> Column:
    """Slice number of 0-based position ``pos`` among ``n`` rows cut into ``k``
    consecutive slices: ``floor(((pos + 1) * k - 1) / n)``."""
    pos = F.col(pos) if isinstance(pos, str) else pos
    n = F.col(n) if isinstance(n, str) else F.lit(n) if isinstance(n, int) else n
    return F.floor(((pos + 1) * F.lit(k) - 1) / n).cast("int")


def slice_start(slice_col, n, k: int) -> Column:
    """First 0-based position of a slice: ``ceil((s * n + 1) / k) - 1``."""
    s = F.col(slice_col) if isinstance(slice_col, str) else slice_col
    n = F.col(n) if isinstance(n, str) else n
    return (F.floor((s.cast("long") * n + F.lit(k)) / F.lit(k)) - 1).cast("long")


def with_slices(df: DataFrame, order: list[Column | str], k: int, slice_col: str = "slice",
                index_col: str = "j", pos_col: str = "pos") -> DataFrame:
    """Cut the ordered table into ``k`` consecutive slices; add the slice number
    and the 0-based index within the slice (computed arithmetically, so no
    per-slice window is needed)."""
    positioned = with_position(df, order, pos_col)
    total = positioned.groupBy().agg(F.count(F.lit(1))).scalar()
    out = positioned.withColumn(slice_col, slice_of(pos_col, total, k))
    return out.withColumn(index_col, F.col(pos_col) - slice_start(slice_col, total, k))


def zip_by_position(left: DataFrame, right: DataFrame, left_order: list, right_order: list,
                    left_cols: dict[str, str], right_cols: dict[str, str], pos_col: str = "pos") -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``. Both sides
    must have the same number of rows; otherwise a ``ValueError`` is raised
    before anything is returned."""
    n_left, n_right = left.count(), right.count()
    if n_left != n_right:
        raise ValueError(f"cannot zip sequences of different lengths: {n_left} and {n_right}")
    lp = with_position(left.select(*left_order, *[F.col(c).alias(a) for c, a in left_cols.items()]),
                       left_order, pos_col).select(pos_col, *left_cols.values())
    rp = with_position(right.select(*right_order, *[F.col(c).alias(a) for c, a in right_cols.items()]),
                       right_order, pos_col).select(pos_col, *right_cols.values())
    return lp.join(rp, pos_col, "inner")


def zip_padded(left: DataFrame, right: DataFrame, left_order: list, right_order: list,
               left_value: str, right_value: str, k: int, left_pad, right_pad,
               left_name: str = "left_value", right_name: str = "right_value") -> DataFrame:
    """Cut both ordered sides into ``k`` slices and pair rows within each
    slice by their index in it. Where one side runs short, its value is
    padded; real values, nulls included, are never replaced."""
    ls = with_slices(left.select(*left_order, F.col(left_value).alias("_lv")), left_order, k)
    rs = with_slices(right.select(*right_order, F.col(right_value).alias("_rv")), right_order, k)
    lsel = ls.select("slice", "j", "_lv", F.lit(True).alias("_lhas"))
    rsel = rs.select("slice", "j", "_rv", F.lit(True).alias("_rhas"))
    joined = lsel.join(rsel, ["slice", "j"], "full_outer")
    return joined.select(
        "slice", "j",
        F.when(F.col("_lhas").isNull(), F.lit(left_pad)).otherwise(F.col("_lv")).alias(left_name),
        F.when(F.col("_rhas").isNull(), F.lit(right_pad)).otherwise(F.col("_rv")).alias(right_name),
    )


def slice_contents(df: DataFrame, value_col: str, k: int, slice_col: str = "slice",
                   items_col: str = "ids", size_col: str = "size") -> DataFrame:
    """Order ``value_col`` ascending, cut it into ``k`` slices and list each
    slice's values in order; empty slices give an empty list."""
    sliced = with_slices(df.select(value_col), [value_col], k, slice_col)
    grouped = sliced.groupBy(slice_col).agg(
        F.sort_array(F.collect_list(F.struct("pos", value_col))).alias("_items"))
    spark = df.sparkSession
    all_slices = spark.range(k).select(F.col("id").cast("int").alias(slice_col))
    out = all_slices.join(grouped, slice_col, "left")
    items = F.coalesce(F.transform("_items", lambda s: s[value_col]),
                       F.array().cast(f"array<{dict(df.dtypes)[value_col]}>"))
    return out.select(slice_col, items.alias(items_col)).withColumn(size_col, F.size(items_col).cast("long"))


def with_unique_id(df: DataFrame, id_col: str = "uid") -> DataFrame:
    """Attach a unique, non-null 64-bit id to every row; ids may have gaps and
    are not repeatable between runs."""
    return df.withColumn(id_col, F.monotonically_increasing_id())


def running_totals(df: DataFrame, order_col: str, value_cols: list[str], descending: bool = False,
                   prefix: str = "cum_", inclusive: bool = True, num_buckets: int | None = None) -> DataFrame:
    """Cumulative sums of ``value_cols`` along ``order_col`` (whose values must
    be distinct). Each range partition sums locally under a window partitioned
    by the partition number; a broadcast table of per-partition totals, one row
    per partition, supplies the offsets."""
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    bucketed = materialize(_range_partitioned(df, num_buckets, order).withColumn("_bucket", F.spark_partition_id()),
                           "running")
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                         for c in value_cols])
    frame_end = 0 if inclusive else -1
    local = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    out = bucketed.join(F.broadcast(offsets), "_bucket")
    for c in value_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(local), F.lit(0)))
    return out.drop("_bucket", *[f"_o_{c}" for c in value_cols])
