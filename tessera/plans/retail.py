"""Retail invoice lines: typed lines, amounts, per-country and per-code
reports, month set algebra, baskets and association rules.

Input ``invoice_lines`` keeps every field as it arrives from a semicolon file:
``unit_price`` has a decimal comma and ``invoice_date`` is ``dd.MM.yyyy H:mm``.
"""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.numbers import parse_decimal_comma
from tessera.operators import baskets as B
from tessera.operators.clustering import assignments, fit_kmeans
from tessera.operators.relational import collect_sorted_with_counts, first_row_by
from tessera.operators.sequence import with_unique_id
from tessera.session import materialize, pin_utc, scratch_path
from tessera.sources.files import read_numbered_lines
from tessera.sources.lines import Parsed, write_parsed
from tessera.sources.tables import read_table

DATE_PATTERN = "dd.MM.yyyy H:mm"


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def _with_parsed(df: DataFrame) -> DataFrame:
    return df.withColumn("_price", parse_decimal_comma("unit_price")).withColumn(
        "_ts", F.try_to_timestamp("invoice_date", F.lit(DATE_PATTERN)))


def with_month(df: DataFrame, month_col: str = "month") -> DataFrame:
    """Add ``yyyy-MM`` of the invoice date (null when it does not parse)."""
    return df.withColumn(month_col, F.date_format(F.try_to_timestamp("invoice_date", F.lit(DATE_PATTERN)), "yyyy-MM"))


def parsed_invoice_lines(spark: SparkSession, data_dir: str) -> Parsed:
    """Typed lines and a quarantine of lines whose price or date does not parse."""
    pin_utc(spark)
    tagged = _with_parsed(invoice_lines(spark, data_dir)).withColumn(
        "_reason",
        F.when(F.col("unit_price").isNotNull() & F.col("_price").isNull(), F.lit("unparsable unit price"))
        .when(F.col("_ts").isNull(), F.lit("unparsable invoice date")),
    )
    accepted = tagged.where(F.col("_reason").isNull()).select(
        "invoice_no", "stock_code", "description", "quantity", F.col("_ts").alias("invoice_ts"),
        F.col("_price").alias("unit_price"), "customer_id", "country",
        F.col("invoice_no").startswith("C").alias("is_cancellation"))
    rejected = tagged.where(F.col("_reason").isNotNull()).drop("_price", "_ts").withColumnRenamed("_reason", "reason")
    return Parsed(accepted, rejected, tagged)


def typed_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_invoice_lines(spark, data_dir).accepted


def store_typed_invoice_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the lines once, write the typed table and the quarantine under
    ``out_dir`` and return the typed table read back."""
    return write_parsed(parsed_invoice_lines(spark, data_dir), out_dir or scratch_path(spark, "typed-invoices")).accepted


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """quantity * parsed unit price, exact in decimal; null when no price."""
    price = parse_decimal_comma("unit_price")
    return invoice_lines(spark, data_dir).select(
        "invoice_no", "stock_code", "quantity", price.alias("unit_price"),
        (F.col("quantity") * price).alias("amount"))


def country_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: lines, distinct invoices, quantity, revenue, mean price and
    largest quantity, in one aggregation with map-side partial aggregates."""
    lines = invoice_lines(spark, data_dir)
    price = parse_decimal_comma("unit_price")
    return lines.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        F.sum(F.col("quantity") * price).cast("decimal(38,2)").alias("revenue"),
        F.avg(price.cast("double")).alias("avg_unit_price"),
        F.max("quantity").alias("max_quantity"),
    )


def stock_code_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct description of each code, ascending, joined with ', '."""
    pairs = invoice_lines(spark, data_dir).select(
        "stock_code", F.coalesce("description", F.lit("null")).alias("description")).distinct()
    return pairs.groupBy("stock_code").agg(
        F.count(F.lit(1)).cast("int").alias("n_descriptions"),
        F.array_join(F.array_sort(F.collect_list("description")), ", ").alias("descriptions"))


def stock_code_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold and cancelled quantities of each code side by side. Quantities are
    first counted per (code, side, quantity), so a code on a large share of
    lines is pre-aggregated before the shuffle."""
    lines = invoice_lines(spark, data_dir).select(
        "stock_code", "quantity", F.col("invoice_no").startswith("C").alias("_cancelled"))
    return collect_sorted_with_counts(lines, "stock_code", "_cancelled", "quantity",
                                      {False: "sold", True: "cancelled"}, "int")


def stock_code_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sold and cancelled lines each stock code has of each quantity: the
    cogroup in long form, in which no row grows with the table."""
    side = F.when(F.col("invoice_no").startswith("C"), "cancelled").otherwise("sold")
    return (invoice_lines(spark, data_dir).groupBy("stock_code", side.alias("side"), "quantity")
            .agg(F.count(F.lit(1)).alias("lines")))


def lookup_invoice_first_line(spark: SparkSession, data_dir: str, invoice_no: str | None = None) -> DataFrame:
    """The first line of one invoice in the order stock_code, quantity,
    description, unit_price, customer_id (nulls first). Without an invoice
    number, the smallest invoice number is looked up."""
    lines = invoice_lines(spark, data_dir)
    key = F.lit(invoice_no) if invoice_no is not None else lines.agg(F.min("invoice_no")).scalar()
    return first_row_by(lines.where(F.col("invoice_no") == key),
                        ["stock_code", "quantity", "description", "unit_price", "customer_id"])


def _codes_by_month(spark: SparkSession, data_dir: str, *months: str) -> DataFrame:
    """Stock code and month of each line for every time that ``months`` names its month, in one scan."""
    named = F.filter(F.array(*map(F.lit, months)), lambda m: m == F.col("month"))
    return with_month(invoice_lines(spark, data_dir).select("stock_code", "invoice_date")).where(
        F.col("month").isin(*months)).select("stock_code", F.explode(named).alias("month"))


def stock_codes_union_all(spark: SparkSession, data_dir: str, month_a: str = "2026-03",
                          month_b: str = "2026-04") -> DataFrame:
    pin_utc(spark)
    return _codes_by_month(spark, data_dir, month_a, month_b)


def stock_codes_union_distinct(spark: SparkSession, data_dir: str, month_a: str = "2026-03",
                               month_b: str = "2026-04") -> DataFrame:
    return stock_codes_union_all(spark, data_dir, month_a, month_b).select("stock_code").distinct()


def stock_codes_in_both_months(spark: SparkSession, data_dir: str, month_a: str = "2026-03",
                               month_b: str = "2026-04") -> DataFrame:
    pin_utc(spark)
    seen = [F.max(F.col("month") == month) for month in (month_a, month_b)]
    return (_codes_by_month(spark, data_dir, month_a, month_b).groupBy("stock_code")
            .agg((seen[0] & seen[1]).alias("both")).where("both").select("stock_code"))


def lines_without_cancelled_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold lines whose code never appears on a cancellation (duplicates kept);
    an anti join, unlike set subtraction, keeps repeated left rows."""
    lines = invoice_lines(spark, data_dir).select("invoice_no", "stock_code")
    sold = lines.where(~F.col("invoice_no").startswith("C"))
    cancelled_codes = lines.where(F.col("invoice_no").startswith("C")).select("stock_code").distinct()
    return sold.join(cancelled_codes, sold["stock_code"].eqNullSafe(cancelled_codes["stock_code"]), "left_anti")


def invoice_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique 64-bit id per distinct invoice number (gaps allowed)."""
    return with_unique_id(invoice_lines(spark, data_dir).select("invoice_no").distinct(), "uid")


def country_index_skip_unseen(spark: SparkSession, data_dir: str, fit_month: str = "2026-03") -> DataFrame:
    """Index countries by line count in one month (ties alphabetical) and apply
    the index to every line, dropping lines of countries not seen then."""
    pin_utc(spark)
    lines = invoice_lines(spark, data_dir).select("invoice_no", "stock_code", "country", "invoice_date")
    fit_rows = with_month(lines).where(F.col("month") == fit_month)
    indexer = StringIndexer(inputCol="country", outputCol="country_index", handleInvalid="skip",
                            stringOrderType="frequencyDesc")
    model = indexer.fit(fit_rows)
    return model.transform(lines).select("invoice_no", "stock_code", "country", "country_index")


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stock codes of every invoice (cancellations included)."""
    return B.build_baskets(invoice_lines(spark, data_dir), "invoice_no", "stock_code")


def _fpgrowth(spark: SparkSession, data_dir: str, min_support: float, min_confidence: float):
    baskets = invoice_baskets(spark, data_dir).select("items").cache()
    try:
        return B.fit_fpgrowth(baskets, min_support, min_confidence, split=True)
    finally:
        baskets.unpersist()


def invoice_frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    return B.frequent_itemsets(_fpgrowth(spark, data_dir, min_support, 0.8))


def invoice_association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                              min_confidence: float = 0.8) -> DataFrame:
    return B.association_rules(_fpgrowth(spark, data_dir, min_support, min_confidence))


def invoice_rule_suggestions(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                             min_confidence: float = 0.8) -> DataFrame:
    """Products that the mined rules imply for an invoice but that it lacks, with
    the number of rules behind each and their highest confidence."""
    # Staged, so that Spark knows how small the rules are before it joins them.
    rules = materialize(invoice_association_rules(spark, data_dir, min_support, min_confidence), "rules")
    return B.suggest_items(invoice_baskets(spark, data_dir), rules, "invoice_no").select(
        "invoice_no", F.col("item").alias("stock_code"), "rules", "confidence")


def customer_measures(lines: DataFrame) -> DataFrame:
    """Per customer with a purchase: days since the last one (counted from the
    latest line of all), number of invoices, and revenue net of cancellations."""
    bought = ~F.coalesce("is_cancellation", F.lit(False))
    latest = lines.agg(F.max(F.to_date("invoice_ts"))).first()[0]
    return (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(F.when(bought, F.to_date("invoice_ts"))).alias("_last"),
        F.count_distinct(F.when(bought, F.col("invoice_no"))).alias("invoices"),
        F.sum(F.coalesce(F.col("quantity") * F.col("unit_price"), F.lit(0))).cast("decimal(38,2)").alias("revenue"))
        .where(F.col("_last").isNotNull())
        .select("customer_id", F.datediff(F.lit(latest), "_last").alias("recency_days"), "invoices", "revenue"))


def customer_segments(spark: SparkSession, data_dir: str, k: int = 3, max_iter: int = 100,
                      seeds: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Customers in ``k`` segments by recency, frequency and revenue: k-means on the
    standardised measures, the best of several seeded fits."""
    customers = materialize(customer_measures(typed_invoice_lines(spark, data_dir)), "customers")
    measures = customers.withColumn("revenue", F.col("revenue").cast("double"))
    raw = VectorAssembler(inputCols=["recency_days", "invoices", "revenue"], outputCol="raw").transform(measures)
    scaled = StandardScaler(withMean=True, inputCol="raw", outputCol="features").fit(raw).transform(raw)
    features = scaled.select("customer_id", "features").cache()
    model = fit_kmeans(features, k, max_iter, seeds=seeds, init_steps=5)
    features.unpersist()
    segments = assignments(model, features, out_col="segment").select("customer_id", F.col("segment").cast("int"))
    return customers.join(segments, "customer_id")


def retail_rule_report(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                       min_confidence: float = 0.8, report_dir: str | None = None) -> DataFrame:
    """Numbered rules with a readable report line naming the products. The
    rules are staged once; the report lines are written from them as one
    text file under ``report_dir`` and the staged rules are returned."""
    rules = invoice_association_rules(spark, data_dir, min_support, min_confidence)
    report = materialize(B.rule_report(rules, invoice_lines(spark, data_dir), "stock_code", "description"),
                         "rule-report")
    B.write_report_text(report, report_dir or scratch_path(spark, "rule-report-text"))
    return report


def retail_rule_report_file(spark: SparkSession, data_dir: str, min_support: float = 0.01, min_confidence: float = 0.8,
                            report_dir: str | None = None) -> DataFrame:
    """The rule report written as one text file and read back line by line. Line
    breaks within descriptions become spaces, so each rule stays on its line."""
    rules = invoice_association_rules(spark, data_dir, min_support, min_confidence)
    report = B.rule_report(rules, invoice_lines(spark, data_dir), "stock_code", "description")
    path = report_dir or scratch_path(spark, "rule-report-text")
    B.write_report_text(report.withColumn("report_line", F.translate("report_line", "\n\r", "  ")), path)
    return read_numbered_lines(spark, path).select(F.col("line_no").cast("long"), F.col("value").alias("line"))


_PRICE_SQL = """CASE WHEN regexp_full_match(unit_price, '-?([0-9]{1,3}(\\.[0-9]{3})+|[0-9]+)(,[0-9]+)?')
  THEN CAST(replace(replace(unit_price, '.', ''), ',', '.') AS DECIMAL(12,2)) END"""

_MONTH_SQL = "strftime(try_strptime(invoice_date, '%d.%m.%Y %H:%M'), '%Y-%m')"

PARSED_INVOICE_LINES_SQL = f"""
SELECT invoice_no, stock_code, description, quantity, try_strptime(invoice_date, '%d.%m.%Y %H:%M') AS invoice_ts,
       {_PRICE_SQL} AS unit_price, customer_id, country, starts_with(invoice_no, 'C') AS is_cancellation
FROM invoice_lines
WHERE try_strptime(invoice_date, '%d.%m.%Y %H:%M') IS NOT NULL AND (unit_price IS NULL OR {_PRICE_SQL} IS NOT NULL)
"""

LINE_AMOUNTS_SQL = f"""
SELECT invoice_no, stock_code, quantity, {_PRICE_SQL} AS unit_price, quantity * {_PRICE_SQL} AS amount
FROM invoice_lines
"""

COUNTRY_SALES_SUMMARY_SQL = f"""
SELECT country, count(*)::BIGINT AS lines, count(DISTINCT invoice_no)::BIGINT AS invoices,
       sum(quantity)::BIGINT AS total_quantity, CAST(sum(quantity * {_PRICE_SQL}) AS DECIMAL(38,2)) AS revenue,
       avg(CAST({_PRICE_SQL} AS DOUBLE)) AS avg_unit_price, max(quantity) AS max_quantity
FROM invoice_lines GROUP BY country
"""

STOCK_CODE_DESCRIPTIONS_SQL = """
WITH p AS (SELECT DISTINCT stock_code, coalesce(description, 'null') AS d FROM invoice_lines)
SELECT stock_code, count(*)::INT AS n_descriptions, string_agg(d, ', ' ORDER BY d) AS descriptions
FROM p GROUP BY stock_code
"""

STOCK_CODE_COGROUP_SQL = """
SELECT stock_code,
       coalesce(list(quantity ORDER BY quantity) FILTER (WHERE NOT starts_with(invoice_no, 'C')), []::INT[]) AS sold,
       coalesce(list(quantity ORDER BY quantity) FILTER (WHERE starts_with(invoice_no, 'C')), []::INT[]) AS cancelled
FROM invoice_lines GROUP BY stock_code
"""

LOOKUP_INVOICE_FIRST_LINE_SQL = """
SELECT * FROM invoice_lines WHERE invoice_no = (SELECT min(invoice_no) FROM invoice_lines)
ORDER BY stock_code NULLS FIRST, quantity NULLS FIRST, description NULLS FIRST, unit_price NULLS FIRST,
         customer_id NULLS FIRST
LIMIT 1
"""

STOCK_CODES_UNION_ALL_SQL = f"""
SELECT stock_code, '2026-03' AS month FROM invoice_lines WHERE {_MONTH_SQL} = '2026-03'
UNION ALL
SELECT stock_code, '2026-04' AS month FROM invoice_lines WHERE {_MONTH_SQL} = '2026-04'
"""

STOCK_CODES_UNION_DISTINCT_SQL = f"""
SELECT DISTINCT stock_code FROM invoice_lines WHERE {_MONTH_SQL} IN ('2026-03', '2026-04')
"""

STOCK_CODES_IN_BOTH_MONTHS_SQL = f"""
SELECT stock_code FROM invoice_lines WHERE {_MONTH_SQL} = '2026-03'
INTERSECT
SELECT stock_code FROM invoice_lines WHERE {_MONTH_SQL} = '2026-04'
"""

LINES_WITHOUT_CANCELLED_CODES_SQL = """
SELECT invoice_no, stock_code FROM invoice_lines l
WHERE NOT starts_with(invoice_no, 'C')
  AND NOT EXISTS (SELECT 1 FROM invoice_lines c WHERE starts_with(c.invoice_no, 'C') AND c.stock_code = l.stock_code)
"""

COUNTRY_INDEX_SKIP_UNSEEN_SQL = f"""
WITH idx AS (
  SELECT country, (row_number() OVER (ORDER BY count(*) DESC, country) - 1)::DOUBLE AS country_index
  FROM invoice_lines WHERE {_MONTH_SQL} = '2026-03' GROUP BY country)
SELECT l.invoice_no, l.stock_code, l.country, idx.country_index FROM invoice_lines l JOIN idx USING (country)
"""

INVOICE_BASKETS_SQL = """
SELECT invoice_no, list_sort(list(DISTINCT stock_code)) AS items, count(DISTINCT stock_code)::INT AS n_items
FROM invoice_lines GROUP BY invoice_no
"""

# Frequent itemsets by level-wise self-joins; exact while no set of four codes
# reaches the minimum count.
_ITEMSETS_SQL = """
WITH b AS (SELECT DISTINCT invoice_no, stock_code AS code FROM invoice_lines),
mc AS (SELECT ceil(0.01 * count(DISTINCT invoice_no)) AS m FROM invoice_lines),
f1 AS (SELECT code AS a, count(*) AS c FROM b GROUP BY code HAVING count(*) >= (SELECT m FROM mc)),
b1 AS (SELECT b.invoice_no, b.code FROM b JOIN f1 ON b.code = f1.a),
f2 AS (SELECT x.code AS a, y.code AS b, count(*) AS c FROM b1 x JOIN b1 y
       ON x.invoice_no = y.invoice_no AND x.code < y.code GROUP BY 1, 2 HAVING count(*) >= (SELECT m FROM mc)),
f3 AS (SELECT x.code AS a, y.code AS b, z.code AS c3, count(*) AS c FROM b1 x
       JOIN b1 y ON x.invoice_no = y.invoice_no AND x.code < y.code
       JOIN b1 z ON x.invoice_no = z.invoice_no AND y.code < z.code
       WHERE (x.code, y.code) IN (SELECT (a, b) FROM f2)
       GROUP BY 1, 2, 3 HAVING count(*) >= (SELECT m FROM mc)),
itemsets AS (
  SELECT [a] AS items, c::BIGINT AS freq FROM f1
  UNION ALL SELECT [a, b], c::BIGINT FROM f2
  UNION ALL SELECT [a, b, c3], c::BIGINT FROM f3),
rules AS (
  SELECT list_filter(s.items, lambda x: x <> t.c) AS antecedent, [t.c] AS consequent,
         s.freq / a.freq AS confidence
  FROM itemsets s, LATERAL (SELECT unnest(s.items) AS c) t
  JOIN itemsets a ON a.items = list_filter(s.items, lambda x: x <> t.c)
  WHERE len(s.items) >= 2 AND s.freq / a.freq >= 0.8)
"""

INVOICE_FREQUENT_ITEMSETS_SQL = _ITEMSETS_SQL + "SELECT items, freq FROM itemsets"

INVOICE_ASSOCIATION_RULES_SQL = _ITEMSETS_SQL + "SELECT antecedent, consequent, confidence FROM rules"

INVOICE_RULE_SUGGESTIONS_SQL = _ITEMSETS_SQL + """
, held AS (SELECT invoice_no, list(DISTINCT stock_code) AS codes FROM invoice_lines GROUP BY invoice_no)
SELECT held.invoice_no, r.consequent[1] AS stock_code, count(*)::BIGINT AS rules, max(r.confidence) AS confidence
FROM held JOIN rules r ON list_has_all(held.codes, r.antecedent) AND NOT list_contains(held.codes, r.consequent[1])
GROUP BY held.invoice_no, r.consequent[1]
"""

CUSTOMER_MEASURES_SQL = f"""
WITH lines AS ({PARSED_INVOICE_LINES_SQL})
SELECT customer_id, datediff('day', max(invoice_ts::DATE) FILTER (WHERE NOT is_cancellation),
                             (SELECT max(invoice_ts::DATE) FROM lines))::INT AS recency_days,
       count(DISTINCT invoice_no) FILTER (WHERE NOT is_cancellation)::BIGINT AS invoices,
       CAST(sum(coalesce(quantity * unit_price, 0)) AS DECIMAL(38,2)) AS revenue
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) FILTER (WHERE NOT is_cancellation) > 0
"""

RETAIL_RULE_REPORT_SQL = _ITEMSETS_SQL + """
, numbered AS (SELECT (row_number() OVER (ORDER BY antecedent, consequent) - 1)::BIGINT AS rule_id,
                      antecedent, consequent[1] AS consequent, confidence FROM rules),
cd AS (SELECT DISTINCT stock_code AS code, coalesce(description, 'null') AS d FROM invoice_lines),
ante AS (SELECT n.rule_id, string_agg(cd.d, ', ' ORDER BY cd.d, cd.code) AS txt
         FROM numbered n, LATERAL (SELECT unnest(n.antecedent) AS code) u JOIN cd ON cd.code = u.code
         GROUP BY n.rule_id),
cons AS (SELECT n.rule_id, string_agg(cd.d, ', ' ORDER BY cd.d, cd.code) AS txt
         FROM numbered n JOIN cd ON cd.code = n.consequent GROUP BY n.rule_id)
SELECT n.rule_id, n.antecedent, n.consequent, n.confidence,
       'Rule:' || n.rule_id || ' [' || ante.txt || '] = > ' || cons.txt AS report_line
FROM numbered n JOIN ante USING (rule_id) JOIN cons USING (rule_id)
"""


def invoice_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines whose price or date does not parse, with the reason."""
    return parsed_invoice_lines(spark, data_dir).rejected


INVOICE_LINE_REJECTS_SQL = f"""
SELECT *, CASE WHEN unit_price IS NOT NULL AND {_PRICE_SQL} IS NULL THEN 'unparsable unit price'
               ELSE 'unparsable invoice date' END AS reason
FROM invoice_lines
WHERE (unit_price IS NOT NULL AND {_PRICE_SQL} IS NULL) OR try_strptime(invoice_date, '%d.%m.%Y %H:%M') IS NULL
"""
