"""Set algebra and grouping semantics that differ between engines."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.relational import collect_sorted_with_counts, first_row_by, subtract_keep_duplicates, top_k


def test_subtract_keeps_left_duplicates_and_matches_nulls(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "n int")
    right = spark.createDataFrame([(1,), (None,)], "n int")
    assert sorted(r["n"] for r in subtract_keep_duplicates(left, right, ["n"]).collect()) == [2, 2]


def test_subtract_with_an_empty_side(spark):
    left = spark.createDataFrame([(1,), (1,)], "n int")
    empty = spark.createDataFrame([], "n int")
    assert subtract_keep_duplicates(left, empty, ["n"]).count() == 2
    assert subtract_keep_duplicates(empty, left, ["n"]).count() == 0


def test_cogroup_gives_sorted_lists_and_empty_sides(spark):
    rows = [("A", 5, False), ("A", 1, False), ("A", 5, False), ("A", -2, True), ("B", -1, True), ("C", 3, False)]
    df = spark.createDataFrame(rows, "code string, q int, c boolean")
    got = {r["code"]: (r["sold"], r["cancelled"])
           for r in collect_sorted_with_counts(df, "code", "c", "q", {False: "sold", True: "cancelled"}, "int").collect()}
    assert got == {"A": ([1, 5, 5], [-2]), "B": ([], [-1]), "C": ([3], [])}


def test_first_row_orders_nulls_first(spark):
    df = spark.createDataFrame([("x", 2), ("x", None), (None, 5)], "a string, b int")
    assert first_row_by(df, ["a", "b"]).collect()[0].asDict() == {"a": None, "b": 5}
    assert first_row_by(df.where("a = 'x'"), ["a", "b"]).collect()[0].asDict() == {"a": "x", "b": None}


def test_top_k_ranks_with_tie_break(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 9), ("d", 1)], "k string, n long")
    got = [tuple(r) for r in top_k(df, [F.desc("n"), F.asc("k")], 3).orderBy("rank").collect()]
    assert got == [(1, "c", 9), (2, "a", 3), (3, "b", 3)]
