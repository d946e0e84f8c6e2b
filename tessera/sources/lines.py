"""Parsers for raw text lines held one per row (``line_id``, ``value``).

Each parser returns a :class:`Parsed` pair: the typed accepted rows and a
quarantine of rejected lines with ``line_id``, ``value`` and a ``reason``.
Both halves are lazy DataFrames derived from one tagged projection, so a
caller that needs both can persist the input once."""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

SPACE_TAB = " \t"


class Parsed(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame
    tagged: DataFrame | None = None  # every parsed line with its reason; both halves derive from it


def write_parsed(parsed: Parsed, out_dir: str) -> Parsed:
    """Write the typed rows to ``<out_dir>/accepted`` and the quarantine to
    ``<out_dir>/rejected`` (Parquet; fails if they exist) and return both
    read back, so later reads do not parse again. The tagged lines are kept
    on executor disk for the two writes, so the input is parsed once."""
    spark = parsed.accepted.sparkSession
    if parsed.tagged is not None:
        parsed.tagged.persist(StorageLevel.DISK_ONLY)
    try:
        parsed.accepted.write.mode("errorifexists").parquet(f"{out_dir}/accepted")
        parsed.rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    finally:
        if parsed.tagged is not None:
            parsed.tagged.unpersist()
    return Parsed(spark.read.parquet(f"{out_dir}/accepted"), spark.read.parquet(f"{out_dir}/rejected"))


def trim_chars(col: Column, chars: str = SPACE_TAB) -> Column:
    """Trim any of ``chars`` from both ends."""
    return F.btrim(col, F.lit(chars))


def _split_by_reason(tagged: DataFrame, accepted_cols: list, reject_cols: list = ("line_id", "value")) -> Parsed:
    accepted = tagged.where(F.col("_reason").isNull()).select(*accepted_cols)
    rejected = tagged.where(F.col("_reason").isNotNull()).select(*reject_cols, F.col("_reason").alias("reason"))
    return Parsed(accepted, rejected, tagged)


def drop_header_lines(lines: DataFrame, order_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """Remove every line equal to the first line (the header), wherever it
    occurs in concatenated files. The header is found with a scalar subquery,
    so the filter stays a plain predicate over the scan."""
    header = lines.groupBy().agg(F.min_by(value_col, order_col)).scalar()
    return lines.where(F.col(value_col) != header)


def parse_application_lines(lines: DataFrame) -> Parsed:
    """Headerless tab-separated ``channel TAB id number`` lines. Accepted when a
    non-empty second field exists; later fields are ignored; the channel is
    kept exactly as stored."""
    parts = F.split(F.col("value"), "\t", -1)
    tagged = lines.select(
        "line_id", "value",
        F.get(parts, 0).alias("chnl_code"),
        F.get(parts, 1).alias("id_num"),
    ).withColumn(
        "_reason",
        F.when(F.col("value") == "", F.lit("blank line"))
        .when(F.col("id_num").isNull(), F.lit("no tab separator"))
        .when(F.col("id_num") == "", F.lit("empty id number")),
    )
    return _split_by_reason(tagged, ["line_id", "chnl_code", "id_num"])


def _comma_fields(value: Column) -> Column:
    return F.transform(F.split(value, ",", -1), lambda f: trim_chars(f))


def parse_people_lines(lines: DataFrame, header: str = "Full Name, Sex, Age, Date of Birth",
                       date_pattern: str = "dd/MM/yyyy") -> Parsed:
    """People records ``full name, sex, age, date of birth``. Headers (anywhere)
    and blank lines are skipped; fields are comma-separated without quoting and
    trimmed of spaces and tabs; fields after the fourth are ignored. Lines that
    are short, have a non-integer age or an impossible date are quarantined."""
    trimmed = trim_chars(F.col("value"))
    body = lines.where((trimmed != "") & (trimmed != header))
    age_text = F.get("_f", 2)
    tagged = (
        body.select("line_id", "file_name", "line_no", "value", _comma_fields(F.col("value")).alias("_f"))
        .select("*", F.get("_f", 0).alias("full_name"), F.get("_f", 1).alias("sex"),
                F.when(age_text.rlike(r"^[+-]?[0-9]+\z"), age_text.try_cast("int")).alias("age"),
                F.to_date(F.try_to_timestamp(F.get("_f", 3), F.lit(date_pattern))).alias("dob"))
        .withColumn(
            "_reason",
            F.when(F.size("_f") < 4, F.lit("fewer than four fields"))
            .when(F.col("age").isNull(), F.lit("age is not an integer"))
            .when(F.col("dob").isNull(), F.lit("invalid date of birth")),
        )
    )
    dob_millis = (F.unix_date("dob").cast("long") * F.lit(86_400_000)).alias("dob_millis")
    return _split_by_reason(tagged, ["line_id", "file_name", "line_no", "full_name", "sex", "age", "dob", dob_millis])


def parse_occupation_lines(lines: DataFrame, header: str = "Full Name, Occupation, Address") -> Parsed:
    """Occupation records ``full name, occupation, address``. Same rules as
    people; a quoted address containing a comma keeps its part before the
    comma. Lines with fewer than three fields are quarantined."""
    trimmed = trim_chars(F.col("value"))
    body = lines.where((trimmed != "") & (trimmed != header))
    tagged = (
        body.select("line_id", "file_name", "line_no", "value", _comma_fields(F.col("value")).alias("_f"))
        .select("*", F.get("_f", 0).alias("full_name"), F.get("_f", 1).alias("occupation"),
                F.get("_f", 2).alias("address"))
        .withColumn("_reason", F.when(F.size("_f") < 3, F.lit("fewer than three fields")))
    )
    return _split_by_reason(tagged, ["line_id", "file_name", "line_no", "full_name", "occupation", "address"])


def _plain_double(text: Column) -> Column:
    """Text as a double; the type suffixes that a cast would accept (``5d``, ``2f``) are refused."""
    return F.when(~text.rlike(r"[0-9.][dDfF]\z"), text.try_cast("double"))


def parse_libsvm_lines(lines: DataFrame) -> Parsed:
    """LIBSVM lines ``label index:value ...`` with 1-based ascending indices.

    Values are trimmed; empty and ``#`` comment lines are skipped; fields are
    separated by runs of spaces. Accepted rows carry 0-based ``indices``,
    ``values``, ``num_nonzeros`` and ``num_features`` (largest 1-based index
    over the whole input, one scalar aggregate). Lines with a bad label, a
    malformed pair or indices that do not strictly ascend are quarantined.

    Indices and values are pulled out with two regular-expression scans of
    the line; the ascending check compares the indices with their sorted,
    de-duplicated copy, so no element is accessed by position."""
    v = trim_chars(F.col("value"), " \t\r")
    norm = F.regexp_replace(v, " +", " ")
    tagged = lines.select("line_id", "value", norm.alias("_v")).where(
        (F.col("_v") != "") & ~F.col("_v").startswith("#"))
    idx = F.transform(F.regexp_extract_all("_v", F.lit(" ([0-9]+):"), 1), lambda x: x.try_cast("int"))
    vals = F.transform(F.regexp_extract_all("_v", F.lit(":([^ ]+)"), 1), _plain_double)
    # Possessive repeats: the match neither recurses nor backtracks, however wide the line is.
    tagged = tagged.select(
        "line_id", "value", _plain_double(F.substring_index("_v", " ", 1)).alias("label"),
        F.col("_v").rlike(r"^[^ ]++(?: [0-9]++:[^ :]++)*+\z").alias("_shape"), idx.alias("_idx"), vals.alias("_vals"))
    malformed = (~F.col("_shape") | F.exists("_idx", lambda i: i.isNull() | (i < 1))
                 | F.exists("_vals", lambda x: x.isNull()))
    tagged = tagged.withColumn(
        "_reason",
        F.when(F.col("label").isNull(), F.lit("label is not a number"))
        .when(malformed, F.lit("malformed index:value pair"))
        .when(F.col("_idx") != F.array_sort(F.array_distinct("_idx")), F.lit("indices not strictly ascending")),
    )
    accepted = tagged.where(F.col("_reason").isNull()).select(
        "line_id", "label", F.transform("_idx", lambda i: i - 1).alias("indices"), F.col("_vals").alias("values"))
    width = accepted.groupBy().agg(F.coalesce(F.max(F.array_max("indices") + 1), F.lit(0))).scalar()
    accepted = accepted.select(
        "line_id", "label", "indices", "values",
        width.cast("int").alias("num_features"),
        F.size(F.filter("values", lambda x: x != 0)).cast("int").alias("num_nonzeros"),
    )
    rejected = tagged.where(F.col("_reason").isNotNull()).select("line_id", "value", F.col("_reason").alias("reason"))
    return Parsed(accepted, rejected, tagged)
