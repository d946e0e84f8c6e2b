"""Frequent itemsets and rules against brute-force enumeration; the rule
report's wording, numbering and descriptions."""

from __future__ import annotations

import itertools
import math
import os

import pytest

from tessera.operators import baskets as B


def _brute_force(baskets, min_count):
    items = sorted({i for b in baskets for i in b})
    freq = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, size):
            c = sum(1 for b in baskets if set(combo) <= b)
            if c >= min_count:
                freq[combo] = c
                found = True
        if not found:
            break
    return freq


def _lines(spark, baskets, descriptions=None):
    rows = []
    for n, b in enumerate(baskets):
        for code in sorted(b):
            rows.append((f"{n:04d}", code, (descriptions or {}).get(code, f"desc {code}")))
        if b:
            code = sorted(b)[0]
            rows.append((f"{n:04d}", code, (descriptions or {}).get(code, f"desc {code}")))
    return spark.createDataFrame(rows, "invoice_no string, stock_code string, description string")


def test_itemsets_and_rules_match_brute_force(spark):
    baskets = [{"a", "b", "c"}, {"a", "b"}, {"a", "c"}, {"b", "c", "d"}, {"a", "b", "c", "d"}, {"d"}, {"a", "b"},
               {"b"}, {"a", "b", "d"}, {"c", "d"}]
    lines = _lines(spark, baskets)
    bk = B.build_baskets(lines, "invoice_no", "stock_code").select("items")
    model = B.fit_fpgrowth(bk, min_support=0.2, min_confidence=0.6)
    got = {tuple(r["items"]): r["freq"] for r in B.frequent_itemsets(model).collect()}
    assert got == _brute_force(baskets, math.ceil(0.2 * len(baskets)))
    rules = {(tuple(r["antecedent"]), r["consequent"][0]): r["confidence"] for r in B.association_rules(model).collect()}
    want = {}
    for items, c in got.items():
        for cons in items:
            ante = tuple(x for x in items if x != cons)
            if ante and c / got[ante] >= 0.6:
                want[(ante, cons)] = c / got[ante]
    assert rules.keys() == want.keys()
    assert all(abs(rules[k] - v) < 1e-12 for k, v in want.items())


def test_items_at_the_minimum_count_stay_frequent(spark):
    bk = spark.createDataFrame([(["a"],)] * 7 + [(["b"],)] * 93, "items array<string>")
    assert {tuple(r["items"]) for r in B.frequent_itemsets(B.fit_fpgrowth(bk, min_support=0.07)).collect()} == {("a",), ("b",)}


def test_itemsets_are_mined_once(spark):
    """A fitted model must hold its itemsets, not the steps that mine them."""
    bk = spark.createDataFrame([(["a", "b"],)] * 9 + [([],), (None,)], "items array<string>")
    model = B.fit_fpgrowth(bk, min_support=0.5)
    assert "FileScan parquet" in model.freqItemsets._jdf.queryExecution().executedPlan().toString()
    assert {(tuple(r["items"]), r["freq"]) for r in B.frequent_itemsets(model).collect()} == {
        (("a",), 9), (("b",), 9), (("a", "b"), 9)}


def test_baskets_are_split_where_no_frequent_set_is_cut(spark):
    rows = [["b", "a", "x", "rare"], ["a", "b"], ["a", "x"], ["x", "b"], ["x"], ["a", "b", "y"], ["y"], ["y"], [], None]
    bk = spark.createDataFrame([(r,) for r in rows], "items array<string>")
    parts = [r["items"] for r in B.split_baskets(bk, 3).collect()]
    assert sorted(p for p in parts if p) == [["a"], ["a", "b"], ["a", "b"], ["a", "b"], ["b"]] + [["x"]] * 4 + [["y"]] * 3
    assert len(parts) >= len(rows)


@pytest.mark.parametrize("rows", [
    [["a", "b", "c"], ["b", "a"], ["c", "a"], ["d", "c", "b"], ["a", "b", "c", "d"], ["d"], ["a", "b"], ["e", "a"], ["e"]],
    [["a"], ["b"], ["a", "b"], ["a", "b"], [], None], [["a"], ["b"], ["c"], []], [[], [], None]])
def test_split_baskets_give_the_same_itemsets_and_rules(spark, rows):
    bk = spark.createDataFrame([(r,) for r in rows], "items array<string>")
    whole, split = (B.fit_fpgrowth(bk, 2 / len(rows), 0.6, split=s) for s in (False, True))
    for table in (B.frequent_itemsets, B.association_rules):
        assert sorted(map(tuple, table(split).collect())) == sorted(map(tuple, table(whole).collect()))


def test_refuses_support_of_a_single_basket(spark):
    bk = spark.createDataFrame([(["a", "b"],)] * 50, "items array<string>")
    with pytest.raises(ValueError):
        B.fit_fpgrowth(bk, min_support=0.01)


def test_rule_report_lines(spark, tmp_path):
    baskets = [{"10", "20"}] * 9 + [{"10"}, {"30"}, {"20", "30"}]
    descriptions = {"10": "MUG  ", "20": None, "30": "TIN"}
    lines = _lines(spark, baskets, descriptions)
    extra = spark.createDataFrame([("9999", "10", "CUP")], "invoice_no string, stock_code string, description string")
    lines = lines.unionByName(extra)
    bk = B.build_baskets(lines, "invoice_no", "stock_code").select("items")
    rules = B.association_rules(B.fit_fpgrowth(bk, min_support=0.5, min_confidence=0.8))
    report = B.rule_report(rules, lines, "stock_code", "description").orderBy("rule_id").collect()
    assert [r["report_line"] for r in report] == ["Rule:0 [CUP, MUG  ] = > null", "Rule:1 [null] = > CUP, MUG  "]
    out = str(tmp_path / "report")
    B.write_report_text(B.rule_report(rules, lines, "stock_code", "description"), out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    assert open(os.path.join(out, parts[0])).read().splitlines() == [r["report_line"] for r in report]
