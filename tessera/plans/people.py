"""People and occupation files: typed records, reports, joins and pairings.

Both inputs are raw lines of comma-separated files (``line_id``, ``file_name``,
``line_no``, ``value``); the two file sets are parallel, line for line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators.sequence import with_position, zip_by_position, zip_padded
from tessera.session import scratch_path
from tessera.sources.lines import (Parsed, drop_header_lines, parse_occupation_lines, parse_people_lines,
                                   write_parsed)
from tessera.sources.tables import read_table


def parsed_people(spark: SparkSession, data_dir: str) -> Parsed:
    return parse_people_lines(read_table(spark, data_dir, "people_lines"))


def parsed_occupations(spark: SparkSession, data_dir: str) -> Parsed:
    return parse_occupation_lines(read_table(spark, data_dir, "occupation_lines"))


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed people records: full_name, sex, age, dob and dob in epoch millis."""
    return parsed_people(spark, data_dir).accepted


def occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed occupation records: full_name, occupation and address."""
    return parsed_occupations(spark, data_dir).accepted


def store_typed_people(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the people lines once, write the typed table and the quarantine
    under ``out_dir`` and return the typed table read back."""
    return write_parsed(parsed_people(spark, data_dir), out_dir or scratch_path(spark, "typed-people")).accepted


def people_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of male records, mean and maximum age over all records."""
    p = people(spark, data_dir)
    return p.agg(
        F.count(F.when(F.col("sex") == "male", F.lit(1))).alias("males"),
        F.avg("age").cast("double").alias("average_age"),
        F.max("age").alias("max_age"),
    )


def _first_two_names(p: DataFrame) -> tuple[str, str]:
    """Default pair of names: those of the first and the last accepted record."""
    row = p.agg(F.min_by("full_name", "line_id").alias("a"), F.max_by("full_name", "line_id").alias("b")).first()
    return row["a"], row["b"]


def people_day_gap(spark: SparkSession, data_dir: str, name_a: str | None = None,
                   name_b: str | None = None) -> DataFrame:
    """Whole days between the birth dates of two named people (each name's
    first record by ``line_id``). No row when either name is unknown."""
    p = people(spark, data_dir)
    if name_a is None or name_b is None:
        first, last = _first_two_names(p)
        name_a, name_b = first if name_a is None else name_a, last if name_b is None else name_b
    picked = p.where(F.col("full_name").isin(name_a, name_b)).groupBy("full_name").agg(
        F.min_by("dob", "line_id").alias("dob"))
    both = picked.agg(
        F.max(F.when(F.col("full_name") == name_a, F.col("dob"))).alias("dob_a"),
        F.max(F.when(F.col("full_name") == name_b, F.col("dob"))).alias("dob_b"),
    )
    return both.where(F.col("dob_a").isNotNull() & F.col("dob_b").isNotNull()).select(
        F.lit(name_a).alias("name_a"), F.lit(name_b).alias("name_b"),
        F.abs(F.datediff("dob_b", "dob_a")).cast("long").alias("days"))


def people_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records from oldest to youngest with a 1-based position (ties by
    ``line_id``). Positions come from the distributed numbering operator."""
    p = people(spark, data_dir).select("line_id", "full_name", "sex", "age", "dob_millis")
    ranked = with_position(p, [F.col("age").desc(), F.col("line_id").asc()], "position", start=1)
    return ranked.select("position", "line_id", "full_name", "sex", "age", "dob_millis").orderBy("position")


def male_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male people joined with occupations on the trimmed full name; every
    matching pair is a row (namesakes multiply)."""
    males = people(spark, data_dir).where(F.col("sex") == "male").select("full_name", "age")
    occ = occupations(spark, data_dir).select("full_name", "occupation")
    return males.join(occ, "full_name", "inner").select("full_name", "age", "occupation")


def people_without_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw people lines with every copy of the first line removed."""
    return drop_header_lines(read_table(spark, data_dir, "people_lines").select("line_id", "value"))


def zip_people_occupation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the i-th people line with the i-th occupation line (both ordered by
    ``line_id``); fails when the two files differ in length."""
    left = read_table(spark, data_dir, "people_lines").select("line_id", "value")
    right = read_table(spark, data_dir, "occupation_lines").select("line_id", "value")
    return zip_by_position(left, right, ["line_id"], ["line_id"],
                           {"value": "people_value"}, {"value": "occupation_value"})


def zip_padded_slices(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """People line values (by ``line_id``) and specimen ids (ascending) cut
    into ``k`` slices each and paired within slices; a short side is padded
    with ``' '`` on the left or ``0`` on the right."""
    left = read_table(spark, data_dir, "people_lines").select("line_id", "value")
    right = read_table(spark, data_dir, "specimens").select("specimen_id")
    out = zip_padded(left, right, ["line_id"], ["specimen_id"], "value", "specimen_id", k,
                     left_pad=" ", right_pad=0)
    return out.select("slice", "j", "left_value", F.col("right_value").cast("long"))


_PEOPLE_SQL = """
WITH body AS (
  SELECT line_id, file_name, line_no, list_transform(string_split(value, ','), lambda f: trim(f, ' ' || chr(9))) AS f
  FROM people_lines
  WHERE trim(value, ' ' || chr(9)) NOT IN ('', 'Full Name, Sex, Age, Date of Birth')
), typed AS (
  SELECT line_id, file_name, line_no, f[1] AS full_name, f[2] AS sex,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS age,
         CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(f[4], '%d/%m/%Y') AS DATE) END AS dob,
         len(f) AS nf
  FROM body
), people AS (
  SELECT line_id, file_name, line_no, full_name, sex, age, dob,
         CAST(datediff('day', DATE '1970-01-01', dob) AS BIGINT) * 86400000 AS dob_millis
  FROM typed WHERE nf >= 4 AND age IS NOT NULL AND dob IS NOT NULL
)
"""

_OCCUPATIONS_SQL = """
, occ_body AS (
  SELECT line_id, file_name, line_no, list_transform(string_split(value, ','), lambda f: trim(f, ' ' || chr(9))) AS f
  FROM occupation_lines
  WHERE trim(value, ' ' || chr(9)) NOT IN ('', 'Full Name, Occupation, Address')
), occupations AS (
  SELECT line_id, file_name, line_no, f[1] AS full_name, f[2] AS occupation, f[3] AS address
  FROM occ_body WHERE len(f) >= 3
)
"""

PARSED_PEOPLE_SQL = _PEOPLE_SQL + "SELECT * FROM people"

PARSED_OCCUPATIONS_SQL = _PEOPLE_SQL + _OCCUPATIONS_SQL + "SELECT * FROM occupations"

PEOPLE_SUMMARY_SQL = _PEOPLE_SQL + """
SELECT count(*) FILTER (WHERE sex = 'male')::BIGINT AS males, avg(age)::DOUBLE AS average_age, max(age) AS max_age
FROM people
"""

PEOPLE_DAY_GAP_SQL = _PEOPLE_SQL + """
, names AS (SELECT arg_min(full_name, line_id) AS a, arg_max(full_name, line_id) AS b FROM people),
firsts AS (SELECT full_name, arg_min(dob, line_id) AS dob FROM people GROUP BY full_name)
SELECT n.a AS name_a, n.b AS name_b, abs(datediff('day', fa.dob, fb.dob))::BIGINT AS days
FROM names n JOIN firsts fa ON fa.full_name = n.a JOIN firsts fb ON fb.full_name = n.b
"""

PEOPLE_BY_AGE_SQL = _PEOPLE_SQL + """
SELECT row_number() OVER (ORDER BY age DESC, line_id)::BIGINT AS position, line_id, full_name, sex, age, dob_millis
FROM people ORDER BY position
"""

MALE_OCCUPATIONS_SQL = _PEOPLE_SQL + _OCCUPATIONS_SQL + """
SELECT p.full_name, p.age, o.occupation FROM people p JOIN occupations o ON p.full_name = o.full_name
WHERE p.sex = 'male'
"""

PEOPLE_WITHOUT_HEADERS_SQL = """
SELECT line_id, value FROM people_lines
WHERE value <> (SELECT arg_min(value, line_id) FROM people_lines)
"""

ZIP_PEOPLE_OCCUPATION_LINES_SQL = """
WITH l AS (SELECT row_number() OVER (ORDER BY line_id) - 1 AS pos, value FROM people_lines),
r AS (SELECT row_number() OVER (ORDER BY line_id) - 1 AS pos, value FROM occupation_lines)
SELECT l.pos::BIGINT AS pos, l.value AS people_value, r.value AS occupation_value FROM l JOIN r USING (pos)
"""

ZIP_PADDED_SLICES_SQL = """
WITH l0 AS (SELECT row_number() OVER (ORDER BY line_id) - 1 AS i, value FROM people_lines),
r0 AS (SELECT row_number() OVER (ORDER BY specimen_id) - 1 AS i, specimen_id FROM specimens),
nl AS (SELECT count(*) AS n FROM people_lines), nr AS (SELECT count(*) AS n FROM specimens),
l AS (SELECT floor(((i + 1) * 8 - 1) / n)::INT AS s, i, value FROM l0, nl),
r AS (SELECT floor(((i + 1) * 8 - 1) / n)::INT AS s, i, specimen_id FROM r0, nr),
lj AS (SELECT s, i - min(i) OVER (PARTITION BY s) AS j, value FROM l),
rj AS (SELECT s, i - min(i) OVER (PARTITION BY s) AS j, specimen_id FROM r)
SELECT coalesce(lj.s, rj.s) AS slice, coalesce(lj.j, rj.j)::BIGINT AS j,
       CASE WHEN lj.s IS NULL THEN ' ' ELSE lj.value END AS left_value,
       CASE WHEN rj.s IS NULL THEN 0 ELSE rj.specimen_id END::BIGINT AS right_value
FROM lj FULL OUTER JOIN rj ON lj.s = rj.s AND lj.j = rj.j
"""


def people_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined people lines (not headers or blanks) with their reason."""
    return parsed_people(spark, data_dir).rejected


def occupation_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined occupation lines with their reason."""
    return parsed_occupations(spark, data_dir).rejected


PEOPLE_LINE_REJECTS_SQL = """
WITH body AS (
  SELECT line_id, value, list_transform(string_split(value, ','), lambda f: trim(f, ' ' || chr(9))) AS f
  FROM people_lines
  WHERE trim(value, ' ' || chr(9)) NOT IN ('', 'Full Name, Sex, Age, Date of Birth')
), typed AS (
  SELECT line_id, value, len(f) AS nf,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS age,
         CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(f[4], '%d/%m/%Y') END AS dob
  FROM body)
SELECT line_id, value,
       CASE WHEN nf < 4 THEN 'fewer than four fields' WHEN age IS NULL THEN 'age is not an integer'
            ELSE 'invalid date of birth' END AS reason
FROM typed WHERE nf < 4 OR age IS NULL OR dob IS NULL
"""

OCCUPATION_LINE_REJECTS_SQL = """
SELECT line_id, value, 'fewer than three fields' AS reason FROM occupation_lines
WHERE trim(value, ' ' || chr(9)) NOT IN ('', 'Full Name, Occupation, Address') AND len(string_split(value, ',')) < 3
"""
