"""Line parsers and field parsers on hand-made malformed input."""

from __future__ import annotations

from decimal import Decimal


from tessera.functions.numbers import parse_decimal_comma, parse_grouped_amount, parse_percent
from tessera.sources.lines import (drop_header_lines, parse_application_lines, parse_libsvm_lines,
                                   parse_occupation_lines, parse_people_lines)


def _lines(spark, values, with_file=False):
    rows = [(i, "f.csv", i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string")
    return df if with_file else df.select("line_id", "value")


def test_people_parser_accepts_and_quarantines(spark):
    # Made-up people lines, including deliberately broken ones.
    values = ["Full Name, Sex, Age, Date of Birth", "Ann Lee, female, 29, 05/09/1995",
              "  Bo\tKim ,  male , 31, 01/02/1990, extra", "", "   ", "Full Name, Sex, Age, Date of Birth",
              "Cy Doe, male, x1, 01/01/1990", "Di Fox, female, 40, 31/02/1980", "Ed Gray, male, 50",
              "Flo Ng, f, +7, 29/02/2000"]
    parsed = parse_people_lines(_lines(spark, values, True))
    acc = {r["line_id"]: r for r in parsed.accepted.collect()}
    assert sorted(acc) == [1, 2, 9]
    assert acc[2]["full_name"] == "Bo\tKim" and acc[2]["sex"] == "male" and acc[2]["age"] == 31
    assert acc[1]["dob_millis"] == 810259200000
    assert acc[9]["age"] == 7
    rej = {r["line_id"]: r["reason"] for r in parsed.rejected.collect()}
    assert rej == {6: "age is not an integer", 7: "invalid date of birth", 8: "fewer than four fields"}


def test_occupation_parser_cuts_quoted_address(spark):
    values = ["Full Name, Occupation, Address", 'Ann Lee, , "12 High St, Town"', "Bo Kim, pilot"]
    parsed = parse_occupation_lines(_lines(spark, values, True))
    acc = parsed.accepted.collect()
    assert [(r["full_name"], r["occupation"], r["address"]) for r in acc] == [("Ann Lee", "", '"12 High St')]
    assert [r["line_id"] for r in parsed.rejected.collect()] == [2]


def test_drop_header_lines_removes_every_copy(spark):
    values = ["H, x", "a", "H, x", "", " H, x", "b"]
    got = [r["value"] for r in drop_header_lines(_lines(spark, values)).orderBy("line_id").collect()]
    assert got == ["a", "", " H, x", "b"]


def test_application_parser(spark):
    # Made-up channel and id values.
    values = ["WEB01\t1234", "web01 \t99\textra", "NOTAB", "", "KIOSK\t", "\t55"]
    parsed = parse_application_lines(_lines(spark, values))
    assert [(r["chnl_code"], r["id_num"]) for r in parsed.accepted.orderBy("line_id").collect()] == [
        ("WEB01", "1234"), ("web01 ", "99"), ("", "55")]
    assert {r["line_id"]: r["reason"] for r in parsed.rejected.collect()} == {
        2: "no tab separator", 3: "blank line", 4: "empty id number"}


def test_libsvm_parser(spark):
    values = ["1 2:0.5 10:-1", "2.0  3:0 4:1e-2  ", "", "# comment", "3", "0 5:1 2:1", "x 1:1", "1 3:a", "4 0:1"]
    parsed = parse_libsvm_lines(_lines(spark, values))
    acc = {r["line_id"]: r for r in parsed.accepted.collect()}
    assert sorted(acc) == [0, 1, 4]
    assert acc[0]["indices"] == [1, 9] and acc[0]["values"] == [0.5, -1.0] and acc[0]["num_nonzeros"] == 2
    assert acc[1]["label"] == 2.0 and acc[1]["num_nonzeros"] == 1
    assert acc[4]["indices"] == [] and all(r["num_features"] == 10 for r in acc.values())
    assert {r["line_id"]: r["reason"] for r in parsed.rejected.collect()} == {
        5: "indices not strictly ascending", 6: "label is not a number", 7: "malformed index:value pair",
        8: "malformed index:value pair"}


def test_number_fields(spark):
    df = spark.createDataFrame([("2,55", "162,754.99", "35.5%"), ("1.234,56", "16.2755万", "0.3550"),
                                ("3", "", "-"), ("12,5", None, "5%"), ("2.5", "abc", None), (".", "1,2万", "7")],
                               "p string, f string, c string")
    got = df.select(parse_decimal_comma("p").alias("p"), parse_grouped_amount("f").alias("f"),
                    parse_percent("c").alias("c")).collect()
    assert [tuple(r) for r in got] == [
        (Decimal("2.55"), Decimal("162754.99"), Decimal("0.355000")),
        (Decimal("1234.56"), Decimal("162755.00"), Decimal("0.355000")),
        (Decimal("3.00"), None, None), (Decimal("12.50"), None, Decimal("0.050000")),
        (None, None, None), (None, Decimal("120000.00"), Decimal("7.000000"))]


def test_invoice_dates_and_prices_quarantine(spark, tmp_path):
    from tessera.plans.retail import parsed_invoice_lines
    rows = [("1", "A", "MUG  ", 2, "01.03.2026 0:04", "2,5", 1, "UK"),
            ("C2", "A", None, -2, "13.04.2026 13:59", None, None, "UK"),
            ("3", "B", "X", 1, "31.02.2026 1:00", "1", 2, "UK"),
            ("4", "B", "X", 1, "01.03.2026 1:00", "1,2,3", 2, "UK")]
    spark.createDataFrame(rows, "invoice_no string, stock_code string, description string, quantity int, "
                                "invoice_date string, unit_price string, customer_id int, country string").write.parquet(
        str(tmp_path / "invoice_lines.parquet"))
    parsed = parsed_invoice_lines(spark, str(tmp_path))
    acc = {r["invoice_no"]: r for r in parsed.accepted.collect()}
    assert sorted(acc) == ["1", "C2"] and acc["C2"]["is_cancellation"] and acc["1"]["unit_price"] == Decimal("2.50")
    assert acc["1"]["description"] == "MUG  "
    assert {r["invoice_no"]: r["reason"] for r in parsed.rejected.collect()} == {
        "3": "unparsable invoice date", "4": "unparsable unit price"}
    assert str(acc["C2"]["invoice_ts"]) == "2026-04-13 13:59:00"
