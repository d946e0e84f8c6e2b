"""Inputs at the edges of what jobs promise: tables stored as folders, very wide
lines, empty and single-valued columns, large counts. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera import session
from tessera.functions.numbers import is_unsigned_decimal, parse_decimal_comma
from tessera.operators import evaluation
from tessera.plans import messages, retail, streams, trips
from tessera.sources.lines import parse_libsvm_lines


def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, scratch):
    single = spark.read.parquet(f"{sf0001}/feed_messages.parquet")
    single.repartition(3).write.parquet(f"{scratch}/feed_messages.parquet")
    totals = lambda folder: {(r["word"], r["count"]) for r in streams.stream_word_totals(spark, folder).collect()}
    assert totals(scratch) == totals(sf0001)


def test_wide_libsvm_lines_parse_and_type_suffixes_are_refused(spark):
    wide = "1 " + " ".join(f"{i}:0.5" for i in range(1, 50_001))
    parsed = parse_libsvm_lines(spark.createDataFrame([(0, wide), (1, "5d 1:2"), (2, "5 1:2f")], "line_id long, value string"))
    assert [(r["line_id"], len(r["indices"])) for r in parsed.accepted.collect()] == [(0, 50_000)]
    assert {r["line_id"] for r in parsed.rejected.collect()} == {1, 2}


def test_roc_area_of_very_large_classes_and_of_no_rows(spark):
    groups = spark.createDataFrame([(0.2, 0, 8_000_000_000), (0.8, 8_000_000_000, 0)], "score double, pos long, neg long")
    assert evaluation._auc_from_groups(groups, "score").first()["auc"] == 1.0
    nothing = spark.createDataFrame([], "label int, score double")
    for area in (evaluation.roc_auc(nothing), evaluation.roc_auc_binned(nothing)):
        assert tuple(area.first()) == (0, 0, None)
    some = spark.createDataFrame([(1, 0.9), (0, 0.1)], "label int, score double")
    assert evaluation.roc_auc_binned(some, num_bins=1).first()["auc"] == 0.5


def test_numbers_match_the_whole_text(spark):
    row = spark.createDataFrame([("123\n", "2,55\n")], "a string, b string").select(is_unsigned_decimal("a"), parse_decimal_comma("b")).first()
    assert tuple(row) == (False, None)


def test_one_hot_of_a_single_base_is_empty(spark, scratch):
    rows = [(dt.datetime(2026, 3, 1), 1.0, 2.0, "D1")] * 2
    spark.createDataFrame(rows, "dt timestamp, lat double, lon double, base string").write.parquet(f"{scratch}/trips.parquet")
    assert [r["one_hot"] for r in trips.base_one_hot(spark, scratch).collect()] == [[], []]


def test_staged_tables_are_deleted(spark):
    staged = session.materialize(spark.range(3), "short-lived")
    folder = staged.inputFiles()[0].removeprefix("file://").rpartition("/")[0]
    assert os.path.isdir(folder)
    session.release_staged(spark)
    assert not os.path.exists(folder)


def test_word_vectors_have_a_bounded_vocabulary(spark, sf0001):
    from tessera.functions.hashing import word_buckets
    words = spark.range(500).select(F.array(F.concat(F.lit("w"), F.col("id"))).alias("words"))
    assert words.select(F.explode(word_buckets("words", 16))).distinct().count() <= 16
    assert messages.message_word2vec(spark, sf0001).count() > 0


def test_month_sets_scan_the_lines_once(spark, sf0001):
    for job in (retail.stock_codes_union_all, retail.stock_codes_in_both_months):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 1


def test_long_forms_hold_what_the_wide_forms_hold(spark, sf0001):
    slices = {r["slice"]: r["ids"] for r in messages.message_id_slices(spark, sf0001).collect()}
    members = sorted((r["slice"], r["index"], r["message_id"]) for r in messages.message_slice_members(spark, sf0001).collect())
    assert members == [(s, i, m) for s in sorted(slices) for i, m in enumerate(slices[s])]
    wide = {r["stock_code"]: len(r["sold"]) + len(r["cancelled"]) for r in retail.stock_code_cogroup(spark, sf0001).collect()}
    long = {r["stock_code"]: r["n"] for r in retail.stock_code_quantities(spark, sf0001).groupBy("stock_code").agg(F.sum("lines").alias("n")).collect()}
    assert wide == long


def test_rule_file_has_a_line_for_each_rule(spark, sf0001):
    rules = {r["rule_id"]: r["report_line"] for r in retail.retail_rule_report(spark, sf0001).collect()}
    assert {r["line_no"]: r["line"] for r in retail.retail_rule_report_file(spark, sf0001).collect()} == rules


def test_cluster_reports_count_every_positioned_trip(spark, sf0001):
    rows = trips.trip_cluster_reports(spark, sf0001).collect()
    assert sum(r["count"] for r in rows) == trips.trips(spark, sf0001).where("lat is not null and lon is not null").count()
    assert len({(r["cid"], r["centre_lat"], r["centre_lon"]) for r in rows}) == len({r["cid"] for r in rows})
