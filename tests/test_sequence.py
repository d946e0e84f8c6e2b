"""Positions, slices, zips and running totals against direct computations,
under different input partitionings."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tessera.operators.sequence import (running_totals, slice_contents, with_position, with_slices,
                                        zip_by_position, zip_padded)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_positions_are_consecutive_and_follow_the_order(spark, partitions):
    rows = [(i % 7, (i * 37) % 11, f"r{i}") for i in range(200)] + [(None, 1, "n1"), (None, None, "n2")]
    df = spark.createDataFrame(rows, "a int, b int, name string").repartition(partitions)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("name")]
    got = [(r["pos"], r["name"]) for r in with_position(df, order, "pos", num_buckets=5).orderBy("pos").collect()]
    key = lambda r: ((r[0] is not None, r[0] or 0), (r[1] is not None, r[1] or 0), r[2])
    want = [(i, r[2]) for i, r in enumerate(sorted(rows, key=key))]
    assert got == want


def test_positions_of_an_empty_table(spark):
    df = spark.createDataFrame([], "x int")
    assert with_position(df, ["x"]).count() == 0


def test_slices_of_ten_rows_in_four(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "n int").repartition(3)
    got = sorted((r["slice"], r["j"], r["n"]) for r in with_slices(df, ["n"], 4).collect())
    sizes = [sum(1 for s, _, _ in got if s == k) for k in range(4)]
    assert sizes == [2, 3, 2, 3]
    assert all(j == [x for x in got if x[0] == s].index((s, j, n)) for s, j, n in got)


def test_slice_contents_lists_empty_slices(spark):
    df = spark.createDataFrame([(5,), (3,)], "message_id long")
    got = {r["slice"]: (r["ids"], r["size"]) for r in slice_contents(df, "message_id", 4).collect()}
    assert got == {0: ([], 0), 1: ([3], 1), 2: ([], 0), 3: ([5], 1)}


def test_zip_by_position_pairs_in_order_and_refuses_unequal_lengths(spark):
    left = spark.createDataFrame([(i, f"l{i}") for i in range(6)], "k int, v string").repartition(2)
    right = spark.createDataFrame([(100 - i, f"r{i}") for i in range(6)], "k int, v string").repartition(3)
    got = sorted(tuple(r) for r in zip_by_position(left, right, ["k"], ["k"], {"v": "lv"}, {"v": "rv"}).collect())
    assert got == [(i, f"l{i}", f"r{5 - i}") for i in range(6)]
    with pytest.raises(ValueError):
        zip_by_position(left, right.limit(5), ["k"], ["k"], {"v": "lv"}, {"v": "rv"})


def test_zip_padded_pads_only_missing_rows(spark):
    letters = [(i, chr(ord("a") + i)) for i in range(12)] + [(12, None)]
    left = spark.createDataFrame(letters, "k int, c string")
    right = spark.createDataFrame([(1,), (2,)], "n int")
    got = {(r["slice"], r["j"]): (r["left_value"], r["right_value"])
           for r in zip_padded(left, right, ["k"], ["n"], "c", "n", 2, " ", 0).collect()}
    assert got[(0, 0)] == ("a", 1)
    assert got[(1, 0)] == ("g", 2)
    assert got[(1, 6)] == (None, 0)
    assert sum(1 for v in got.values() if v[1] == 0) == 11


def test_running_totals_match_cumulative_sums(spark):
    rows = [(float(s), s % 3, 1) for s in range(50)]
    df = spark.createDataFrame(rows, "score double, a long, b long").repartition(4)
    got = {r["score"]: (r["cum_a"], r["cum_b"]) for r in running_totals(df, "score", ["a", "b"], num_buckets=6).collect()}
    acc = list(itertools.accumulate(r[1] for r in rows))
    assert all(got[float(s)] == (acc[s], s + 1) for s in range(50))
    down = {r["score"]: r["below_a"] for r in
            running_totals(df, "score", ["a"], descending=True, inclusive=False, prefix="below_").collect()}
    assert down[49.0] == 0 and down[0.0] == sum(r[1] for r in rows[1:])


def test_positions_with_a_value_held_by_most_rows(spark):
    rows = [(7,)] * 3000 + [(i,) for i in range(1000)]
    df = spark.createDataFrame(rows, "k int").repartition(4)
    out = with_position(df, ["k"], "pos", num_buckets=8).collect()
    assert sorted(r["pos"] for r in out) == list(range(len(rows)))
    assert [r["k"] for r in sorted(out, key=lambda r: r["pos"])] == sorted(k for (k,) in rows)
