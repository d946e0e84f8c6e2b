"""File readers round-trip the tables written in their formats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.sources import files


def test_numbered_lines_follow_files_and_lines(spark, tmp_path):
    d = tmp_path / "lines"
    d.mkdir()
    (d / "a.csv").write_text("Full Name, Sex\nAnn, f\n\nBo, m\n")
    (d / "b.csv").write_text("Full Name, Sex\nCy, m\n")
    rows = files.read_numbered_lines(spark, str(d)).orderBy("line_id").collect()
    assert [(os.path.basename(r["file_name"]), r["line_no"], r["value"]) for r in rows] == [
        ("a.csv", 0, "Full Name, Sex"), ("a.csv", 1, "Ann, f"), ("a.csv", 2, ""), ("a.csv", 3, "Bo, m"),
        ("b.csv", 0, "Full Name, Sex"), ("b.csv", 1, "Cy, m")]
    assert [r["line_id"] for r in rows] == list(range(6))


def test_tsv_and_csv_readers(spark, sf0001, tmp_path):
    apps = spark.read.parquet(f"{sf0001}/application_lines.parquet")
    text_dir = str(tmp_path / "apps")
    files.write_text_lines(apps, text_dir, "value")
    got = files.read_tsv_records(spark, text_dir, ["chnl_code", "id_num"])
    want = apps.select(F.get(F.split("value", "\t", -1), 0).alias("chnl_code"),
                       F.get(F.split("value", "\t", -1), 1).alias("id_num"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    ratings = spark.read.parquet(f"{sf0001}/ratings.parquet").dropna()
    csv_dir = str(tmp_path / "ratings")
    ratings.write.csv(csv_dir)
    assert files.read_ratings_csv(spark, csv_dir).exceptAll(ratings).count() == 0


def test_semicolon_csv_keeps_text_prices(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
    out = str(tmp_path / "retail")
    lines.write.option("header", True).option("sep", ";").option("nullValue", "").option(
        "ignoreTrailingWhiteSpace", False).csv(out)
    schema = ", ".join(f"{n} {t}" for n, t in lines.dtypes)
    back = files.read_semicolon_csv(spark, out, schema)
    assert back.exceptAll(lines.where("description IS NULL OR description <> ''")).count() == 0


def test_libsvm_file_reader_matches_line_parser(spark, tmp_path):
    from tessera.sources.lines import parse_libsvm_lines
    # Made-up LIBSVM lines.
    text = ["1 1:0.5 3:2", "0 2:1.5", "2 3:-1"]
    path = tmp_path / "points.txt"
    path.write_text("\n".join(text) + "\n")
    from_file = {r["label"]: list(r["features"].indices) for r in files.read_libsvm_file(spark, str(path), 3).collect()}
    lines = spark.createDataFrame(list(enumerate(text)), "line_id long, value string")
    parsed = {r["label"]: r["indices"] for r in parse_libsvm_lines(lines).accepted.collect()}
    assert from_file == parsed


def test_numbered_lines_of_a_file_read_in_several_splits(spark, tmp_path):
    d = tmp_path / "big"
    d.mkdir()
    (d / "one.txt").write_text("".join(f"line {i:05d}\n" for i in range(20000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = files.read_numbered_lines(spark, str(d)).orderBy("line_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["value"] for r in rows] == [f"line {i:05d}" for i in range(20000)]
    assert [r["line_no"] for r in rows] == list(range(20000))
