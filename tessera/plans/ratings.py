"""Explicit user-item ratings: validation, an item-mean baseline and
alternating least squares."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.functions.util import seeded_unit_draw
from tessera.operators.fold_in import affinity, fold_in_users
from tessera.session import materialize
from tessera.sources.lines import Parsed
from tessera.sources.tables import read_table


def parsed_ratings(spark: SparkSession, data_dir: str) -> Parsed:
    """Usable triples and a quarantine of rows with a missing field or a
    rating outside 0.5 to 5.0."""
    r = read_table(spark, data_dir, "ratings")
    usable = (F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
              & (F.col("rating") >= 0.5) & (F.col("rating") <= 5.0))
    reason = (F.when(F.col("user_id").isNull() | F.col("item_id").isNull(), F.lit("missing user or item"))
              .when(F.col("rating").isNull(), F.lit("missing rating")).otherwise(F.lit("rating out of range")))
    # The accepted side is a plain conjunction, so it is pushed into the scan.
    return Parsed(r.where(usable), r.where(~usable).withColumn("reason", reason))


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_ratings(spark, data_dir).accepted.select("user_id", "item_id", "rating")


def item_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting every rating by its item's mean. Per item, the sum
    of squared deviations is n * population variance, so one aggregation
    with map-side partial states covers it: a popular item never gathers
    its rows in one task and nothing is joined back."""
    per_item = valid_ratings(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("rating").alias("v"))
    out = per_item.agg(F.sum("n").alias("rows"), (F.sum(F.col("n") * F.col("v")) / F.sum("n")).alias("mse"))
    return out.select(F.col("rows").cast("long"), "mse", F.sqrt("mse").alias("rmse"))


def fit_als(train: DataFrame, rank: int = 10, max_iter: int = 10, reg_param: float = 0.01, seed: int = 11,
            num_blocks: int = 10):
    """``num_blocks`` user and item blocks bound how many tasks work at once."""
    als = ALS(numUserBlocks=num_blocks, numItemBlocks=num_blocks, rank=rank, maxIter=max_iter, regParam=reg_param, userCol="user_id", itemCol="item_id",
              ratingCol="rating", coldStartStrategy="nan", seed=seed, nonnegative=False)
    return als.fit(train)


def als_error(spark: SparkSession, data_dir: str, seed: int = 42, train_fraction: float = 0.8, rank: int = 10,
              max_iter: int = 10, reg_param: float = 0.01, num_blocks: int = 10) -> DataFrame:
    """Seeded 80/20 split of valid rows, explicit ALS on the 80%, and the mean
    squared error on the held-out rows it can score. Held-out rows whose
    user or item never appears in training are dropped and counted."""
    rows = valid_ratings(spark, data_dir).withColumn(
        "_draw", seeded_unit_draw(seed, "user_id", "item_id", "rating"))
    train = rows.where(F.col("_draw") < train_fraction).drop("_draw")
    test = rows.where(F.col("_draw") >= train_fraction).drop("_draw")
    model = fit_als(train, rank, max_iter, reg_param, num_blocks=num_blocks)
    scored = model.transform(test)
    unseen = F.isnan("prediction")
    err = F.col("rating") - F.col("prediction")
    return scored.agg(
        F.count(F.when(~unseen, 1)).cast("long").alias("test_pairs"),
        F.count(F.when(unseen, 1)).cast("long").alias("dropped_pairs"),
        F.avg(F.when(~unseen, err * err)).alias("mse"))


def rating_recommendations(spark: SparkSession, data_dir: str, n: int = 10, rank: int = 10, max_iter: int = 10,
                           reg_param: float = 0.01, num_blocks: int = 10) -> DataFrame:
    """The ``n`` items with the highest predicted ratings among those that a user
    has not rated, for every user.

    A user with r rated items needs the best n + r to be left with n. Users are
    served in classes of doubling r, so that one with many ratings does not make
    the lists of all others long."""
    rated = valid_ratings(spark, data_dir)
    model = fit_als(rated, rank, max_iter, reg_param, num_blocks=num_blocks)
    pairs = rated.select("user_id", "item_id").distinct()
    users = materialize(pairs.groupBy("user_id").agg(F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("size_class")),
                        "rating-users")
    classes = [r["size_class"] for r in users.select("size_class").distinct().orderBy("size_class").collect()]
    found = [model.recommendForUserSubset(users.where(F.col("size_class") == c), n + 2 ** c) for c in classes]
    if not found:
        return spark.createDataFrame([], "user_id int, position int, item_id int, predicted_rating double")
    best = reduce(DataFrame.unionAll, found).select("user_id", F.inline("recommendations"))
    by_rating = Window.partitionBy("user_id").orderBy(F.desc("rating"), "item_id")
    return (best.join(pairs, ["user_id", "item_id"], "left_anti")
            .withColumn("position", F.row_number().over(by_rating)).where(F.col("position") <= n)
            .select("user_id", "position", "item_id", F.col("rating").cast("double").alias("predicted_rating")))


def new_user_predictions(spark: SparkSession, data_dir: str, seed: int = 17, new_share: float = 0.1,
                         hidden_share: float = 0.5, rank: int = 10, max_iter: int = 10, reg_param: float = 0.1,
                         ridge: float = 1.0, num_blocks: int = 10) -> DataFrame:
    """Predicted ratings of users who joined after the model was fitted, for trying it out.

    A share of the users counts as new, and a share of their user-item pairs is hidden. The
    model learns how the other users' ratings deviate from each item's mean. A new user's
    factors come from their ratings that aren't hidden; without any, the item's mean is
    predicted. Items that no other user rated have the mean of all their ratings."""
    rated = valid_ratings(spark, data_dir)
    is_new = seeded_unit_draw(seed, "user_id") < new_share
    hidden = seeded_unit_draw(seed + 1, "user_id", "item_id") < hidden_share
    known, new = rated.where(~is_new), rated.where(is_new).withColumn("hidden", hidden)
    sums = known.groupBy("item_id").agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"))
    item_means = materialize(sums.select("item_id", (F.col("total") / F.col("n")).alias("item_mean")), "item-means")
    overall = known.agg(F.avg("rating")).first()[0]
    if overall is None:
        raise ValueError("there are no ratings to learn from")
    deviation = (F.col("rating") - F.coalesce("item_mean", F.lit(overall))).alias("rating")
    model = fit_als(known.join(item_means, "item_id").select("user_id", "item_id", deviation), rank, max_iter, reg_param,
                    num_blocks=num_blocks)
    factors = materialize(model.itemFactors, "item-factors")
    shown = (new.where(~F.col("hidden")).join(item_means, "item_id", "left")
             .select("user_id", "item_id", deviation.alias("deviation")))
    users = fold_in_users(shown, factors, rank, ridge)
    added = F.coalesce(affinity("factors", "features"), F.col("factors")[0], F.lit(0.0))
    mean = F.coalesce("item_mean", F.lit(overall))
    return (new.where("hidden").join(item_means, "item_id", "left").join(users, "user_id", "left")
            .join(factors.withColumnRenamed("id", "item_id"), "item_id", "left")
            .select("user_id", "item_id", "rating", mean.alias("item_mean"),
                    F.least(F.greatest(mean + added, F.lit(0.5)), F.lit(5.0)).alias("prediction")))


VALID_RATINGS_SQL = """
SELECT user_id, item_id, rating FROM ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
"""

ITEM_MEAN_RMSE_SQL = """
WITH v AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
           AND rating BETWEEN 0.5 AND 5.0),
p AS (SELECT rating, avg(rating) OVER (PARTITION BY item_id) AS pred FROM v)
SELECT count(*)::BIGINT AS rows, avg((rating - pred) * (rating - pred)) AS mse,
       sqrt(avg((rating - pred) * (rating - pred))) AS rmse FROM p
"""


def rating_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows that cannot be used, with the reason."""
    return parsed_ratings(spark, data_dir).rejected


RATING_REJECTS_SQL = """
SELECT user_id, item_id, rating,
       CASE WHEN user_id IS NULL OR item_id IS NULL THEN 'missing user or item'
            WHEN rating IS NULL THEN 'missing rating' ELSE 'rating out of range' END AS reason
FROM ratings
WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL OR rating < 0.5 OR rating > 5.0
"""
