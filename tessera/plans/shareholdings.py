"""Company shareholder records from repeated registry queries: a SQL preview,
typed fields, numeric fields and the current record per company and holder.

Every column of ``shareholdings`` is text; rows sharing an ``id`` are copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.numbers import is_unsigned_decimal, parse_grouped_amount, parse_percent
from tessera.operators.sequence import with_position
from tessera.operators.upsert import latest_per_key, merge_into_current
from tessera.session import pin_utc, scratch_path
from tessera.sources.tables import read_table

COLUMNS = ["id", "batch_seq_num", "name", "contributive_fund", "contributive_percent", "currency",
           "contributive_date", "corp_basic_info_id", "query_time"]
KEY = ["corp_basic_info_id", "name"]
RECENCY = ["query_time", "batch_seq_num", "id"]

# Currency spellings and the ISO code each stands for.
CURRENCY_CODES = {"人民币": "CNY", "CNY": "CNY", "RMB": "CNY", "美元": "USD", "USD": "USD", "HKD": "HKD"}

DATE_PREFIX = r"^([0-9]{4})([-/]?)([0-9]{2})\2([0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"


def shareholdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shareholdings")


def shareholding_preview(spark: SparkSession, data_dir: str, view: str = "shareholdings", limit: int = 10) -> DataFrame:
    """Register the table as a view and take ``limit`` rows through SQL."""
    shareholdings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT {', '.join(COLUMNS)} FROM {view} LIMIT {int(limit)}")


def _date(text) -> F.Column:
    c = F.col(text)
    ymd = F.concat_ws("-", F.regexp_extract(c, DATE_PREFIX, 1), F.regexp_extract(c, DATE_PREFIX, 3),
                      F.regexp_extract(c, DATE_PREFIX, 4))
    return F.when(c.rlike(DATE_PREFIX), F.to_date(F.try_to_timestamp(ymd, F.lit("yyyy-MM-dd"))))


def _currency(text) -> F.Column:
    c = F.col(text)
    out = None
    for spelling, code in CURRENCY_CODES.items():
        out = F.when(c == spelling, F.lit(code)) if out is None else out.when(c == spelling, F.lit(code))
    return out


def parse_shareholdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record once with typed amount, percent, dates and currency code."""
    pin_utc(spark)
    s = shareholdings(spark, data_dir).dropDuplicates(["id"])
    return s.select(
        "id", "batch_seq_num", "name",
        parse_grouped_amount("contributive_fund", 20, 2).alias("fund_yuan"),
        parse_percent("contributive_percent", 12, 6).alias("percent"),
        _currency("currency").alias("currency_code"),
        _date("contributive_date").alias("contributed_on"),
        "corp_basic_info_id",
        F.try_to_timestamp("query_time", F.lit("yyyy-MM-dd HH:mm:ss")).alias("queried_at"))


def shareholding_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, the fields that are plain unsigned decimals, as doubles, in
    column order."""
    s = shareholdings(spark, data_dir).dropDuplicates(["id"])
    values = F.array(*[F.when(is_unsigned_decimal(c), F.col(c).cast("double")) for c in COLUMNS])
    return s.select("id", F.filter(values, lambda x: x.isNotNull()).alias("numeric_fields"))


def shareholding_fund_changes(spark: SparkSession, data_dir: str, least_change: int = 1) -> DataFrame:
    """Every change of a holder's fund by ``least_change`` yuan or more between one
    record and the next. All records are numbered in order and each meets the one
    before it, so a holder with very many records is spread over many tasks."""
    records = shareholdings(spark, data_dir).dropDuplicates(["id"]).select(
        *KEY, *RECENCY, parse_grouped_amount("contributive_fund", 20, 2).alias("fund")).where(F.col("fund").isNotNull())
    placed = with_position(records, [*KEY, *RECENCY], "position")
    before = placed.select(F.col("corp_basic_info_id").alias("_company"), F.col("name").alias("_holder"),
                           (F.col("position") + 1).alias("position"), F.col("fund").alias("fund_before"))
    same = F.col("corp_basic_info_id").eqNullSafe(F.col("_company")) & F.col("name").eqNullSafe(F.col("_holder"))
    return (placed.join(before, "position")
            .where(same & (F.abs(F.col("fund") - F.col("fund_before")) >= least_change))
            .select(*KEY, "id", "query_time", "fund_before", F.col("fund").alias("fund_after")))


def shareholding_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current table after merging every query batch: per (company,
    holder), the record with the latest query time, then the larger batch
    number, then the larger id. Merging batch by batch (see
    ``tessera.operators.upsert.merge_batch``) gives the same table."""
    s = shareholdings(spark, data_dir)
    return latest_per_key(s, KEY, RECENCY).select(*KEY, "id", "batch_seq_num", "contributive_fund",
                                                   "contributive_percent", "currency", "contributive_date",
                                                   "query_time")


def store_latest_shareholdings(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                               current_dir: str | None = None) -> DataFrame:
    """Upsert every record into the keyed current table at ``current_dir``
    (none for a first load) and write the new version to ``table_dir``.
    Because the merge is order-independent and idempotent, merging all
    batches in one pass equals merging them one by one."""
    out = table_dir or scratch_path(spark, "shareholding-current")
    records = shareholdings(spark, data_dir).select(*KEY, *[c for c in COLUMNS if c not in KEY])
    merged = merge_into_current(spark, current_dir, records, out, KEY, RECENCY)
    return merged.select(*KEY, "id", "batch_seq_num", "contributive_fund", "contributive_percent", "currency",
                         "contributive_date", "query_time")


SHAREHOLDING_LATEST_SQL = """
SELECT corp_basic_info_id, name, id, batch_seq_num, contributive_fund, contributive_percent, currency,
       contributive_date, query_time
FROM (SELECT *, row_number() OVER (PARTITION BY corp_basic_info_id, name
                                   ORDER BY query_time DESC, batch_seq_num DESC, id DESC) AS rn
      FROM shareholdings)
WHERE rn = 1
"""

_UNSIGNED = "'[0-9]+(\\.[0-9]+)?'"

SHAREHOLDING_NUMERIC_FIELDS_SQL = f"""
SELECT DISTINCT id, list_filter([{', '.join(f"CASE WHEN regexp_full_match({c}, {_UNSIGNED}) THEN CAST({c} AS DOUBLE) END"
                                             for c in COLUMNS)}], lambda x: x IS NOT NULL) AS numeric_fields
FROM shareholdings
"""

PARSED_SHAREHOLDINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shareholdings),
f AS (SELECT *, replace(contributive_fund, ',', '') AS fund_txt FROM d)
SELECT id, batch_seq_num, name,
       CAST(CASE WHEN regexp_full_match(fund_txt, '[0-9]+(\\.[0-9]+)?万')
                 THEN CAST(rtrim(fund_txt, '万') AS DECIMAL(30,8)) * 10000
                 WHEN regexp_full_match(fund_txt, '[0-9]+(\\.[0-9]+)?') THEN CAST(fund_txt AS DECIMAL(30,8)) END
            AS DECIMAL(20,2)) AS fund_yuan,
       CAST(CASE WHEN regexp_full_match(contributive_percent, '-?[0-9]+(\\.[0-9]+)?%')
                 THEN CAST(rtrim(contributive_percent, '%') AS DECIMAL(30,10)) / 100
                 WHEN regexp_full_match(contributive_percent, '-?[0-9]+(\\.[0-9]+)?')
                 THEN CAST(contributive_percent AS DECIMAL(30,10)) END AS DECIMAL(12,6)) AS percent,
       CASE WHEN currency IN ('人民币', 'CNY', 'RMB') THEN 'CNY' WHEN currency IN ('美元', 'USD') THEN 'USD'
            WHEN currency = 'HKD' THEN 'HKD' END AS currency_code,
       CASE WHEN regexp_full_match(contributive_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}' || '([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?)?')
            THEN CAST(try_strptime(substr(contributive_date, 1, 10), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(contributive_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}' || '([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?)?')
            THEN CAST(try_strptime(substr(contributive_date, 1, 10), '%Y/%m/%d') AS DATE)
            WHEN regexp_full_match(contributive_date, '[0-9]{8}' || '([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?)?')
            THEN CAST(try_strptime(substr(contributive_date, 1, 8), '%Y%m%d') AS DATE) END AS contributed_on,
       corp_basic_info_id,
       try_strptime(query_time, '%Y-%m-%d %H:%M:%S') AS queried_at
FROM f
"""

SHAREHOLDING_FUND_CHANGES_SQL = f"""
WITH typed AS ({PARSED_SHAREHOLDINGS_SQL}),
times AS (SELECT DISTINCT id, query_time FROM shareholdings),
steps AS (SELECT corp_basic_info_id, name, id, query_time, fund_yuan AS fund_after,
                 lag(fund_yuan) OVER (PARTITION BY corp_basic_info_id, name
                                      ORDER BY query_time NULLS FIRST, batch_seq_num NULLS FIRST, id) AS fund_before
          FROM typed JOIN times USING (id) WHERE fund_yuan IS NOT NULL)
SELECT corp_basic_info_id, name, id, query_time, fund_before, fund_after
FROM steps WHERE abs(fund_after - fund_before) >= 1
"""
