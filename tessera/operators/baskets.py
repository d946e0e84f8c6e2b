"""Market-basket mining: baskets, frequent itemsets, single-consequent rules
and a readable rule report. Mining is ``pyspark.ml.fpm.FPGrowth``, which
partitions the conditional FP-trees by item across the cluster."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame, functions as F

from tessera.models import save_model
from tessera.operators.sequence import with_position


def build_baskets(lines: DataFrame, txn_col: str, item_col: str, items_col: str = "items") -> DataFrame:
    """One row per transaction with its distinct items sorted ascending."""
    return (lines.groupBy(txn_col).agg(F.array_sort(F.collect_set(item_col)).alias(items_col))
            .withColumn(f"n_{items_col}", F.size(items_col).cast("int")))


def min_basket_count(num_baskets: int, min_support: float) -> int:
    return int(math.ceil(min_support * num_baskets - 1e-12))


def split_baskets(baskets: DataFrame, min_count: int, items_col: str = "items") -> DataFrame:
    """Cut baskets of distinct items into parts that are quicker to mine.
    One part holds the basket's items that form a frequent pair with some item;
    each other frequent item is a part of its own. No set that ``min_count``
    baskets hold is cut, so all of them keep their counts."""
    found = baskets.select(F.explode(items_col).alias("a")).groupBy("a").count().where(F.col("count") >= min_count)
    frequent = {r["a"] for r in found.collect()}
    short = baskets.select(F.sort_array(F.filter(items_col, lambda i: i.isin(frequent))).alias(items_col))
    firsts = short.select(items_col, F.posexplode(items_col).alias("_pos", "a"))
    later = F.slice(items_col, F.col("_pos") + 2, F.size(items_col))
    pairs = (firsts.select("a", F.explode(later).alias("b")).groupBy("a", "b").count()
             .where(F.col("count") >= min_count))
    paired = {r["i"] for r in pairs.select(F.explode(F.array("a", "b")).alias("i")).distinct().collect()}
    together = F.filter(items_col, lambda i: i.isin(paired))
    alone = F.transform(F.filter(items_col, lambda i: ~i.isin(paired)), lambda i: F.array(i))
    return short.select(F.explode_outer(F.concat(F.array(together), alone)).alias(items_col))


def fit_fpgrowth(baskets: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8,
                 items_col: str = "items", num_partitions: int | None = None, split: bool = False) -> FPGrowthModel:
    """Fit FP-growth. Refuses when the minimum basket count is below 2: at a
    count of 1 every subset of every basket is frequent, which is exponential
    in the widest basket. With ``split``, the parts from :func:`split_baskets`
    are mined: itemsets, rules and confidences stay the same, but the model's
    own support and lift are then shares of parts. The itemsets are mined once
    and kept in a scratch folder: a model just fitted mines them anew at each
    use, and rules use them twice."""
    n = baskets.count()
    min_count = min_basket_count(n, min_support)
    if min_count < 2:
        raise ValueError(f"minimum basket count {min_count} is below 2 for {n} baskets at support {min_support}; "
                         "raise the support")
    if split:
        baskets = split_baskets(baskets, min_count, items_col)
        n = baskets.count()
    # Half a basket less than the minimum count: rounding can't move it to the next whole number.
    fp = FPGrowth(itemsCol=items_col, minSupport=(min_count - 0.5) / n, minConfidence=min_confidence)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(baskets.select(items_col))
    return FPGrowthModel.load(save_model(baskets.sparkSession, model, "itemsets"))


def frequent_itemsets(model: FPGrowthModel) -> DataFrame:
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def association_rules(model: FPGrowthModel) -> DataFrame:
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent"), F.col("confidence"))


def numbered_rules(rules: DataFrame) -> DataFrame:
    """Rules numbered 0, 1, ... by sorted antecedent (element-wise, shorter
    first on a shared prefix) and then consequent, so ids are repeatable."""
    flat = rules.select("antecedent", F.col("consequent")[0].alias("consequent"), "confidence")
    return with_position(flat, ["antecedent", "consequent"], "rule_id")


def suggest_items(baskets: DataFrame, rules: DataFrame, key: str, items_col: str = "items") -> DataFrame:
    """Items that rules imply but a basket lacks: (key, item, rules, confidence),
    with the number of rules that suggest the item and their highest confidence.
    A rule meets only baskets that hold the first code of its antecedent."""
    flat = rules.select(F.col("antecedent")[0].alias("_first"), "antecedent", F.col("consequent")[0].alias("item"), "confidence")
    met = baskets.select(key, items_col, F.explode(items_col).alias("_first")).join(flat, "_first")
    applies = ((F.size(F.array_except("antecedent", items_col)) == 0)
               & ~F.array_contains(items_col, F.col("item")))
    return met.where(applies).groupBy(key, "item").agg(F.count(F.lit(1)).alias("rules"), F.max("confidence").alias("confidence"))


def describe_code_sets(sets: DataFrame, set_id: str, codes_col: str, code_descriptions: DataFrame,
                       out_col: str) -> DataFrame:
    """For each set, the distinct (code, description) pairs of its codes,
    sorted by description then code, descriptions joined with ', '."""
    exploded = sets.select(set_id, F.explode(codes_col).alias("code"))
    pairs = exploded.join(code_descriptions, "code")
    return pairs.groupBy(set_id).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("description", "code"))),
                                 lambda s: s["description"]), ", ").alias(out_col))


def rule_report(rules: DataFrame, lines: DataFrame, code_col: str, desc_col: str) -> DataFrame:
    """``Rule:<id> [<antecedent descriptions>] = > <consequent descriptions>``
    for every numbered rule; a null description is written ``null``."""
    code_desc = lines.select(F.col(code_col).alias("code"),
                             F.coalesce(F.col(desc_col), F.lit("null")).alias("description")).distinct()
    numbered = numbered_rules(rules)
    ante = describe_code_sets(numbered, "rule_id", "antecedent", code_desc, "_ante")
    cons = describe_code_sets(numbered.select("rule_id", F.array("consequent").alias("_c")), "rule_id", "_c",
                              code_desc, "_cons")
    out = numbered.join(ante, "rule_id").join(cons, "rule_id")
    line = F.concat(F.lit("Rule:"), F.col("rule_id").cast("string"), F.lit(" ["), F.col("_ante"),
                    F.lit("] = > "), F.col("_cons"))
    return out.select("rule_id", "antecedent", "consequent", "confidence", line.alias("report_line"))


def write_report_text(report: DataFrame, path: str, column: str = "report_line", single_file: bool = True) -> None:
    """Write report lines as text, in rule order. ``single_file`` funnels the
    (already aggregated, rule-sized) report through one writer task."""
    out = report.orderBy("rule_id").select(column)
    if single_file:
        out = out.coalesce(1)
    out.write.text(path)
