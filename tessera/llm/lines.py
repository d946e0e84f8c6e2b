"""Drop boilerplate lines by their frequency within a site.

For each site, the pages that contain a line are divided by the site's pages;
lines above a ratio are boilerplate there and are dropped from its pages. Long
lines hardly repeat by chance, so a far lower ratio holds for them. Pages with the
same text count once, so copies of a page don't condemn its lines. Near copies do;
therefore each line stays on one page of the site, and no content is lost.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.session import materialize
from tessera.sources.tables import read_table

RATIO = 0.005
#: For lines of at least ``LONG_CHARS`` characters.
LONG_RATIO = 0.001
LONG_CHARS = 20
#: A line on fewer pages of a site is kept, whatever its share of a small site.
LEAST_PAGES = 4


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site_col: str, text_col: str,
                      ratio: float = RATIO, least_pages: int = LEAST_PAGES, long_ratio: float = LONG_RATIO) -> DataFrame:
    """Rows (site, lines): hashes of each site's boilerplate lines, each with the
    hash of the page text that keeps it. Lines of the same pages stay on the same one. A page holds a
    bounded number of lines on average, so at most that number divided by
    the lower ratio can be boilerplate of one site. Blank lines never are."""
    texts = docs.select(F.col(site_col).alias("site"), F.xxhash64(text_col).alias("page"),
                        F.split(text_col, "\n").alias("lines"))
    pages = texts.select("site", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    filled = F.filter("lines", lambda line: F.trim(line) != "")
    keyed = F.transform(filled, lambda line: F.struct(
        _line_key(line).alias("line"), (F.char_length(F.trim(line)) >= LONG_CHARS).alias("long")))
    counted = (texts.select("site", "page", F.inline(F.array_distinct(keyed)))
               .distinct().groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"), F.first("long").alias("long"),
                                                         F.min("page").alias("keeper"))
               .filter(F.col("n") >= least_pages))
    sites = pages.withColumnRenamed("site", "_site")
    return (counted.join(sites, F.col("site").eqNullSafe(F.col("_site")))
            .filter(F.col("n") > F.col("pages") * F.when(F.col("long"), long_ratio).otherwise(ratio))
            .groupBy("site").agg(F.map_from_entries(F.collect_list(F.struct("line", "keeper"))).alias("lines")))


def drop_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text", dropped_col: str | None = None,
                     ratio: float = RATIO, least_pages: int = LEAST_PAGES, long_ratio: float = LONG_RATIO) -> DataFrame:
    """``docs`` with boilerplate lines taken out of the text, except on the one page
    of the site (and its exact copies) that keeps the line; ``dropped_col``, if
    named, holds their number. Pages without a site form a site of their own. Null
    texts stay null; a page made only of boilerplate stays with an empty text."""
    # Written first, so that Spark knows its size: while it is small, it is sent to the texts instead of dealing them by site.
    found = materialize(boilerplate_lines(docs, site_col, text_col, ratio, least_pages, long_ratio).toDF("_site", "_boilerplate"), "boilerplate")
    # Hashed below the join: above it, the hash would be taken anew for every line.
    joined = docs.withColumn("_page", F.xxhash64(text_col)).join(found, F.col(site_col).eqNullSafe(F.col("_site")), "left")
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda line: F.coalesce(F.try_element_at("_boilerplate", _line_key(line)) == F.col("_page"), F.lit(True)))
    touched = F.col("_boilerplate").isNotNull() & F.col(text_col).isNotNull()
    out = joined.withColumn("_kept", F.when(touched, kept))
    if dropped_col:
        out = out.withColumn(dropped_col, F.when(touched, F.size(lines) - F.size("_kept")).otherwise(0))
    return (out.withColumn(text_col, F.when(touched, F.array_join("_kept", "\n")).otherwise(F.col(text_col)))
            .drop("_site", "_boilerplate", "_page", "_kept"))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without its source's boilerplate lines, and how many were dropped."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, dropped_col="lines_dropped")


def drop_document_boilerplate(docs: DataFrame) -> DataFrame:
    """The documents without their sources' boilerplate lines; ``n_chars`` follows the text."""
    cleaned = drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
