"""Loan applications per channel, from raw headerless tab-separated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.sources.lines import Parsed, parse_application_lines
from tessera.sources.tables import read_table


def parsed_applications(spark: SparkSession, data_dir: str) -> Parsed:
    """Accepted ``(line_id, chnl_code, id_num)`` rows and the quarantine."""
    return parse_application_lines(read_table(spark, data_dir, "application_lines"))


def parse_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_applications(spark, data_dir).accepted


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per channel, largest first. Map-side partial counts keep a
    dominant channel from landing in one task."""
    apps = parse_applications(spark, data_dir)
    return (apps.groupBy("chnl_code").agg(F.count(F.lit(1)).alias("intpc_sum"))
            .orderBy(F.desc("intpc_sum"), F.asc("chnl_code")))


def top_channels(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest channels with their 1-based rank. The sort and limit
    plan as a single top-k, and the rank window runs over at most ``k`` rows."""
    top = channel_counts(spark, data_dir).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("intpc_sum"), F.asc("chnl_code")))
    return top.select(rank.cast("int").alias("rank"), "chnl_code", "intpc_sum")


_ACCEPTED_APPLICATIONS = """
WITH parts AS (SELECT line_id, value, string_split(value, chr(9)) AS p FROM application_lines),
accepted AS (SELECT line_id, p[1] AS chnl_code, p[2] AS id_num FROM parts WHERE len(p) >= 2 AND p[2] <> '')
"""

PARSED_APPLICATIONS_SQL = _ACCEPTED_APPLICATIONS + "SELECT line_id, chnl_code, id_num FROM accepted"

CHANNEL_COUNTS_SQL = _ACCEPTED_APPLICATIONS + """
SELECT chnl_code, count(*)::BIGINT AS intpc_sum FROM accepted GROUP BY chnl_code
ORDER BY intpc_sum DESC, chnl_code
"""

TOP_CHANNELS_SQL = _ACCEPTED_APPLICATIONS + """
SELECT (row_number() OVER (ORDER BY count(*) DESC, chnl_code))::INT AS rank, chnl_code, count(*)::BIGINT AS intpc_sum
FROM accepted GROUP BY chnl_code ORDER BY rank LIMIT 20
"""


def application_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined application lines with the reason each was refused."""
    return parsed_applications(spark, data_dir).rejected


APPLICATION_LINE_REJECTS_SQL = """
WITH parts AS (SELECT line_id, value, string_split(value, chr(9)) AS p FROM application_lines)
SELECT line_id, value,
       CASE WHEN value = '' THEN 'blank line' WHEN len(p) < 2 THEN 'no tab separator' ELSE 'empty id number' END
       AS reason
FROM parts WHERE NOT (len(p) >= 2 AND p[2] <> '')
"""
