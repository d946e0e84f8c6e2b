"""Mix sources to target weights with Pareto order sampling.

Each source gets a target number of words. Dividing it by the source's words
gives the copies that every document is due: the whole part is taken for certain,
and the fraction is an inclusion probability. A document draws a uniform number u,
and the ranking is by its odds u/(1-u) over the odds of inclusion; the first ones
are taken until they hold the words that are still wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.session import materialize
from tessera.sources.tables import read_table

#: A source is taken at most this many times over.
MAX_COPIES = 3
#: The ranking is cut in one of so many steps; only documents of that step are put in exact order.
STEPS = 4096
#: Repeats of one row that a task makes at once.
REPEATS = 1000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Targets for ``sizes`` (source, source_size): sources in code-point order,
    null last, get ``weights`` in turn and share the total size accordingly. A
    target stops at ``MAX_COPIES`` times the source; what it leaves goes to the
    others by weight. So every target is the lower of that stop and one common
    rate times the weight; the rate follows from the sources in the order in
    which a growing rate reaches their stops."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.select("source", "source_size",
                            F.array(*[F.lit(float(w)) for w in weights])[turn].alias("weight"),
                            (F.col("source_size") * F.lit(float(MAX_COPIES))).alias("stop"))
    total = Window.partitionBy()
    by_stop = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    rates = weighted.withColumn(
        "rate", (F.sum("source_size").over(total) - F.coalesce(F.sum("stop").over(earlier), F.lit(0.0)))
        / (F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    common = F.max(F.when(F.col("rate") <= F.col("stop") / F.col("weight"), F.col("rate"))).over(total)
    return rates.withColumn("rate", common).select(
        "source", "source_size", F.coalesce(F.least("stop", F.col("rate") * F.col("weight")), "stop").alias("target"))


def _shares(due: Column, row_id: Column, content: Column, seed: int) -> tuple[Column, Column]:
    """Certain copies of rows that are ``due`` so many, and their place (0 to 1) in
    the ranking for one more: null if they are due none."""
    whole = F.floor(due + 1e-9)
    part = due - whole
    u = (F.pmod(F.xxhash64(F.lit(seed), row_id, content), F.lit(1 << 50)) + 0.5) / F.lit(float(1 << 50))
    odds = u / (1 - u) * (1 - part) / part
    return whole, F.when(part > 1e-9, odds / (1 + odds))


def _is_taken(rank: Column, last: Column, filler: Column) -> Column:
    return F.coalesce(rank <= last, F.lit(False)) | F.coalesce(rank == filler, F.lit(False))


def mix_to_targets(rows: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 5) -> tuple[DataFrame, DataFrame]:
    """Copies to take of ``rows`` (id, content, source, size), ``content`` being a hash
    of all that tells rows of one id apart.

    Returns the distinct rows with their number ``n`` and the ``copies`` that all n
    take together (up to ``MAX_COPIES`` each), and a small table by source: its
    ``source_size``, ``target``, the copies ``due`` to each row, and where its ranking ends.

    Equal rows are due n times the copies of one, so they need no draws of their own.
    Draws hash the id and the content: reruns agree, and different rows that lack an id
    or share one are drawn apart. The ranking is filled up to the last row that fits;
    then the one whose size comes nearest to what is still missing is added if it
    helps. An empty table gives empty results."""
    # Tables with a row for each source are written first, so that Spark knows their size: while they are small,
    # they are sent to the rows, and a source with a large share of these isn't gathered in one task.
    distinct = materialize(rows.groupBy("id", "content", "source", "size").agg(F.count(F.lit(1)).alias("n")), "mixing-rows")
    targets = source_targets(distinct.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights)
    targets = materialize(targets.withColumn(
        "due", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "mixing-targets")
    whole, rank = _shares(F.col("due") * F.col("n"), F.col("id"), F.col("content"), seed)
    ranked = materialize(_by_source(distinct, targets).select("id", "content", "source", "size", "n", "target", whole.alias("whole"), rank.alias("rank"))
                         .withColumn("step", F.floor(F.col("rank") * STEPS)), "mixing")
    # Words before each step of the ranking, and the step in which the wanted number is reached.
    before = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (ranked.groupBy("source", "step")
             .agg(F.sum(F.when(F.col("step").isNotNull(), F.col("size")).otherwise(0)).alias("words"),
                  F.sum(F.col("size") * F.col("whole")).alias("certain"), F.max("target").alias("target"))
             .withColumn("wanted", F.col("target") - F.sum("certain").over(Window.partitionBy("source")))
             .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
             .filter((F.col("before") <= F.col("wanted")) & (F.col("wanted") < F.col("before") + F.col("words"))))
    cuts = materialize(steps.select("source", F.col("step").alias("cut"), "before", "wanted"), "mixing-cuts")
    in_step = (_by_source(ranked, cuts)
               .filter(F.col("step") == F.col("cut"))
               .withColumn("sum", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))))
    fits = F.col("sum") <= F.col("wanted")
    bounds = materialize(in_step.groupBy("source").agg(
        F.coalesce(F.max(F.when(fits, F.col("rank"))), F.max("cut") / STEPS - 1e-12).alias("last"),
        (F.max("wanted") - F.coalesce(F.max(F.when(fits, F.col("sum"))), F.max("before"))).alias("gap")), "mixing-bounds")
    fillers = (_by_source(ranked, bounds)
               .filter((F.col("rank") > F.col("last")) & (F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")))
               .groupBy("source").agg(F.min_by("rank", F.struct(F.abs(F.col("size") - F.col("gap")), "rank")).alias("filler")))
    choice = materialize(_by_source(_by_source(targets, bounds), fillers).drop("gap"), "mixing-choice")
    taken = _is_taken(F.col("rank"), F.col("last"), F.col("filler")).cast("long")
    copies = _by_source(ranked.drop("target"), choice).withColumn("copies", F.col("whole") + taken)
    return copies.select("id", "content", "source", "size", "n", "source_size", "target", "copies"), choice


def _repeat(rows: DataFrame, times: str, number: str = "_number") -> DataFrame:
    """Every row ``times`` times, numbered from 0. Many repeats of one row are made in several tasks."""
    last = F.greatest(F.col(times) - 1, F.lit(0))
    blocks = (rows.filter(F.col(times) > 0).withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last / REPEATS))))
              .repartition("_block", F.xxhash64(*rows.columns)))
    first = F.col("_block") * REPEATS
    return blocks.withColumn(number, F.explode(F.sequence(first, F.least(last, first + REPEATS - 1)))).drop("_block")


def _by_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on the source, where null equals null. ``right`` has a row for each source."""
    named = right.withColumnRenamed("source", "_source")
    return left.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    mixed, _ = mix_to_targets(docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"), "source",
                                          word_count(F.col("text")).alias("size")))
    equal = _repeat(mixed.filter("n > 1"), "n")
    each = F.floor(F.col("copies") / F.col("n")) + (F.col("_number") < F.col("copies") % F.col("n")).cast("long")
    shown = lambda rows, copies: rows.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                                             (F.col("size") * copies).alias("taken"))
    return shown(mixed.filter("n = 1"), F.col("copies")).union(shown(equal, each))


def repeat_to_targets(docs: DataFrame, seed: int = 5) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with all its
    columns. Each row decides for itself by its source's part of the ranking, so texts
    aren't shuffled; only rows that are equal in all columns are gathered first."""
    content = F.xxhash64(*docs.columns)
    mixed, choice = mix_to_targets(docs.select(F.col("doc_id").alias("id"), content.alias("content"), "source",
                                               word_count(F.col("text")).alias("size")), seed=seed)
    marked = docs.withColumn("_content", content)
    equal = mixed.filter("n > 1").select(F.col("id").alias("_id"), F.col("content").alias("_equal"), F.col("copies").alias("_copies"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_content") == F.col("_equal"))
    some_equal = not equal.isEmpty()
    single = marked.join(equal, same, "left_anti") if some_equal else marked
    named = choice.select(*[F.col(c).alias(f"_{c}") for c in ("source", "due", "last", "filler")])
    whole, rank = _shares(F.col("_due"), F.col("doc_id"), F.col("_content"), seed)
    taken = (single.join(named, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_copies", whole + _is_taken(rank, F.col("_last"), F.col("_filler")).cast("long"))
             .filter("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*docs.columns))
    if some_equal:
        taken = taken.union(_repeat(marked.join(equal, same).dropDuplicates(docs.columns), "_copies").select(*docs.columns))
    return taken
