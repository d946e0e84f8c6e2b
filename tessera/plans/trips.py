"""Ride pickups: nearest-centre assignment, calendar reports, positions,
splits, JSON round trips, k-means scoring and base encodings.

Input ``trips`` is ``dt timestamp, lat double, lon double, base string``. All
calendar fields are taken in UTC."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.functions.util import seeded_unit_draw
from tessera.models import save_model
from tessera.operators.clustering import assignments, fit_kmeans, nearest_centre
from tessera.operators.sequence import with_position
from tessera.session import materialize, pin_utc, scratch_path
from tessera.sources.tables import read_table

TRIPS_SCHEMA = "dt timestamp, lat double, lon double, base string"

# Default centres: a 4 x 5 grid of (cid, lat, lon) over the service area,
# rows 0.1 degrees of latitude apart and columns 0.075 degrees of longitude.
DEFAULT_CENTRES = [(r * 5 + c, round(-34.75 + 0.1 * r, 4), round(-58.60 + 0.075 * c, 4))
                   for r in range(4) for c in range(5)]

#: Positions in one part of the table that clusters are learned from.
PART_ROWS = 1_000_000

JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips read with the declared schema; nothing is inferred."""
    pin_utc(spark)
    return read_table(spark, data_dir, "trips", schema=TRIPS_SCHEMA)


def with_nearest_centre(df: DataFrame, centres: list[tuple] | None = None, out_col: str = "cid") -> DataFrame:
    return df.withColumn(out_col, nearest_centre([F.col("lat"), F.col("lon")], centres or DEFAULT_CENTRES))


def trip_nearest_centre(spark: SparkSession, data_dir: str, centres: list[tuple] | None = None) -> DataFrame:
    """Every trip with the id of its nearest given centre (null without a
    position); ties go to the smaller id."""
    return with_nearest_centre(trips(spark, data_dir), centres)


def _hour(col: str = "dt"):
    return F.hour(col)


def calendar_counts(scored: DataFrame, cluster_col: str = "cid") -> DataFrame:
    """Rows per (month, day of month, hour, cluster), ordered by day, hour,
    cluster and month."""
    return (scored.where(F.col(cluster_col).isNotNull())
            .groupBy(F.month("dt").alias("month"), F.dayofmonth("dt").alias("day"), _hour().alias("hour"),
                     F.col(cluster_col).alias("cid"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("day", "hour", "cid", "month"))


def busiest_hour_centre(scored: DataFrame, cluster_col: str = "cid") -> DataFrame:
    """(hour, cluster) combinations ranked by trips. The rank window runs over
    the grouped table, at most 24 rows per cluster."""
    grouped = (scored.where(F.col(cluster_col).isNotNull())
               .groupBy(_hour().alias("hour"), F.col(cluster_col).alias("cid"))
               .agg(F.count(F.lit(1)).alias("count")))
    rank = F.row_number().over(Window.orderBy(F.desc("count"), "hour", "cid")).cast("int")
    return grouped.select(rank.alias("rank"), "hour", "cid", "count")


def centre_sizes(scored: DataFrame, cluster_col: str = "cid") -> DataFrame:
    return (scored.where(F.col(cluster_col).isNotNull()).groupBy(F.col(cluster_col).alias("cid"))
            .agg(F.count(F.lit(1)).alias("count")))


def hour_counts(scored: DataFrame, cluster_col: str = "cid") -> DataFrame:
    """Per hour of day present in the data, the number of rows with a cluster."""
    return scored.groupBy(_hour().alias("hr")).agg(F.count(cluster_col).alias("ct"))


def trip_calendar_counts(spark: SparkSession, data_dir: str, centres: list[tuple] | None = None) -> DataFrame:
    return calendar_counts(trip_nearest_centre(spark, data_dir, centres))


def trip_busiest_hour_centre(spark: SparkSession, data_dir: str, centres: list[tuple] | None = None) -> DataFrame:
    return busiest_hour_centre(trip_nearest_centre(spark, data_dir, centres))


def trip_centre_sizes(spark: SparkSession, data_dir: str, centres: list[tuple] | None = None) -> DataFrame:
    return centre_sizes(trip_nearest_centre(spark, data_dir, centres))


def trip_hour_counts(spark: SparkSession, data_dir: str, centres: list[tuple] | None = None) -> DataFrame:
    return hour_counts(trip_nearest_centre(spark, data_dir, centres))


def base_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips for every (base, hour) pair, zeros included. One aggregation per
    base computes all 24 hourly counts with map-side partial sums, so neither
    a dominant base nor a grid join is a bottleneck."""
    t = trips(spark, data_dir).where(F.col("base").isNotNull()).select("base", _hour().alias("h"))
    per_base = t.groupBy("base").agg(
        F.array(*[F.count_if(F.col("h") == h) for h in range(24)]).alias("_c"))
    return per_base.select("base", F.posexplode("_c").alias("hour", "trips")).select(
        "base", F.col("hour").cast("int"), F.col("trips").cast("long"))


def trip_row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of every trip ordered by dt, lat, lon, base (nulls
    first), computed without a single-task window."""
    order = [F.col(c).asc_nulls_first() for c in ["dt", "lat", "lon", "base"]]
    return with_position(trips(spark, data_dir), order, "pos").select("dt", "lat", "lon", "base", "pos")


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips(spark, data_dir).distinct()


def trip_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """[lat, lon] as a dense vector (returned as an array) for trips with both."""
    assembled = VectorAssembler(inputCols=["lat", "lon"], outputCol="features", handleInvalid="skip").transform(
        trips(spark, data_dir))
    return assembled.select("dt", "lat", "lon", "base", vector_to_array("features").alias("features"))


def split_trips(df: DataFrame, seed: int = 5043, train_fraction: float = 0.7) -> DataFrame:
    """Label each row 'train' or 'test' by a hash of the seed and the row, so
    the assignment survives repartitioning and re-execution."""
    draw = seeded_unit_draw(seed, "dt", "lat", "lon", "base")
    return df.withColumn("split", F.when(draw < F.lit(train_fraction), "train").otherwise("test"))


def trip_train_test_split(spark: SparkSession, data_dir: str, seed: int = 5043,
                          train_fraction: float = 0.7) -> DataFrame:
    return split_trips(trips(spark, data_dir), seed, train_fraction)


def write_json_lines(df: DataFrame, path: str, order_col: str = "dt") -> None:
    """Write rows as JSON lines ordered by ``order_col``, microseconds and zone
    offset kept; fails if ``path`` exists."""
    (df.orderBy(order_col).write.mode("errorifexists")
     .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path))


def read_json_lines(spark: SparkSession, path: str, schema: str = TRIPS_SCHEMA, order_col: str = "dt",
                    files_in_order: bool = False) -> DataFrame:
    """Read JSON lines ordered by ``order_col``. ``files_in_order`` says that
    :func:`write_json_lines` wrote the folder in this order: then each numbered file
    is sorted by itself, and the lines aren't read once more to find ranges."""
    rows = spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
    if not files_in_order:
        return rows.orderBy(order_col)
    # Named part-<number>-<job>, where rows of a lower number come first.
    last = max((int(file.rsplit("/", 1)[-1].split("-")[1]) for file in rows.inputFiles()), default=0)
    number = F.substring_index(F.substring("_metadata.file_name", len("part-") + 1, 20), "-", 1).cast("int")
    return (rows.withColumn("_file", number).repartitionById(last + 1, "_file")
            .sortWithinPartitions(order_col).drop("_file"))


def trips_json_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all trips as time-ordered JSON lines to a new folder and return
    the folder read back."""
    path = out_dir or scratch_path(spark, "trips-json")
    write_json_lines(trips(spark, data_dir), path)
    return read_json_lines(spark, path, files_in_order=True)


def _features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(
        df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))


def fit_trip_clusters(train: DataFrame, k: int = 20, max_iter: int = 5, seeds: tuple[int, ...] = (1, 2),
                      init_steps: int = 5):
    """k-means on (lat, lon) in degrees; the better of the seeded fits, each
    seeded with ``init_steps`` k-means|| rounds since only five iterations
    follow. Each pass reads the cached positions in parts of ``PART_ROWS`` rows at most,
    however large the table's own files are."""
    positions = train.select("lat", "lon")
    parts = positions.count() // PART_ROWS + 1
    if parts > 1:
        positions = positions.repartition(max(parts, train.sparkSession.sparkContext.defaultParallelism))
    feats = _features(positions).select("features").cache()
    try:
        return fit_kmeans(feats, k, max_iter, seeds=seeds, init_steps=init_steps)
    finally:
        feats.unpersist()


def run_trip_clustering(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                        export_dir: str | None = None, seed: int = 5043, k: int = 20, max_iter: int = 5,
                        reports_dir: str | None = None):
    """Split positioned trips 70/30, fit k-means on the 70%, save the model
    in a new folder, label the 30% and optionally export them as JSON lines
    and write the four reports as Parquet. Returns ``(model, labelled
    held-out rows, reports)``."""
    positioned = trips(spark, data_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    split = split_trips(positioned, seed, 0.7)
    model = fit_trip_clusters(split.where(F.col("split") == "train"), k, max_iter)
    save_model(spark, model, "trip-kmeans", model_dir)
    held_out = _features(split.where(F.col("split") == "test").drop("split"))
    scored = assignments(model, held_out, out_col="cid").select(
        "dt", "lat", "lon", "base", F.col("cid").cast("int"))
    if export_dir or reports_dir:
        scored = materialize(scored, "trip-scores")
    if export_dir:
        write_json_lines(scored, export_dir)
    reports = {
        "calendar": calendar_counts(scored),
        "hour_cluster": busiest_hour_centre(scored),
        "cluster": centre_sizes(scored),
        "hour": hour_counts(scored),
    }
    if reports_dir:
        for name, report in reports.items():
            report.write.mode("errorifexists").parquet(f"{reports_dir}/{name}")
    return model, scored, reports


def trip_cluster_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clustering job with its outputs under ``out_dir``: model, JSON
    lines of the labelled held-out trips and the four reports."""
    base = out_dir or scratch_path(spark, "trip-clusters")
    return run_trip_clustering(spark, data_dir, f"{base}/model", f"{base}/held_out_json",
                               reports_dir=f"{base}/reports")[1]


def trip_cluster_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 5043,
                         k: int = 20, max_iter: int = 5) -> DataFrame:
    """Learn pickup clusters on 70% of the trips and count all positioned trips by
    month, day, hour and cluster. The model and the reports by hour and cluster,
    by cluster and by hour are saved under ``out_dir``."""
    base = out_dir or scratch_path(spark, "trip-reports")
    positioned = trips(spark, data_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    model = fit_trip_clusters(split_trips(positioned, seed, 0.7).where(F.col("split") == "train"), k, max_iter)
    save_model(spark, model, "trip-kmeans", f"{base}/model")
    labelled = materialize(assignments(model, _features(positioned), out_col="cid")
                           .select("dt", F.col("cid").cast("int")), "trip-labels")
    for name, report in (("hour_cluster", busiest_hour_centre), ("cluster", centre_sizes), ("hour", hour_counts)):
        report(labelled).write.parquet(f"{base}/reports/{name}")
    centres = spark.createDataFrame([(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
                                    "cid int, centre_lat double, centre_lon double")
    counts = labelled.groupBy(F.month("dt").alias("month"), F.dayofmonth("dt").alias("day"), F.hour("dt").alias("hour"),
                              "cid").agg(F.count(F.lit(1)).alias("count"))
    return (counts.join(F.broadcast(centres), "cid")
            .select("month", "day", "hour", "cid", "centre_lat", "centre_lon", "count")
            .orderBy("day", "hour", "cid", "month"))


def trip_model_save_reload(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                           k: int = 20, max_iter: int = 5) -> DataFrame:
    """Fit on all positioned trips, save, load back and score every positioned
    trip with both models."""
    positioned = trips(spark, data_dir)
    model = fit_trip_clusters(positioned, k, max_iter, seeds=(1,), init_steps=2)
    path = save_model(spark, model, "trip-kmeans", model_dir)
    reloaded = KMeansModel.load(path)
    feats = _features(positioned)
    before = assignments(model, feats, out_col="cid_before")
    both = assignments(reloaded, before, out_col="cid_after")
    return both.select("dt", "lat", "lon", "base", F.col("cid_before").cast("int"), F.col("cid_after").cast("int"))


def trip_demand_forecast(spark: SparkSession, data_dir: str, weeks: int = 12) -> DataFrame:
    """Pickups of every base in every hour of the table's last seven days, with the
    number expected from earlier trips: the base's mean for that hour of the week over
    the ``weeks`` before (or as many as the table covers). An hour of the week that no
    earlier trip's time covers gets the base's mean over all hours. Base codes are
    compared trimmed and in upper case; trips without a base are left out."""
    t = trips(spark, data_dir)
    first, last = t.agg(F.unix_timestamp(F.min("dt")), F.unix_timestamp(F.max("dt"))).first()
    start = (last or 0) // 86400 * 86400 - 6 * 86400
    # Hours before the last seven days that the table covers.
    history = min(168 * weeks, max(0, (start - (first or 0)) // 3600 + 1))
    # Hours from the start of the last seven days: negative ones lie before it.
    hour = F.floor((F.unix_timestamp("dt") - start) / 3600)
    counts = (t.where(F.col("base").isNotNull()).select(F.upper(F.trim("base")).alias("base"), hour.alias("hour"))
              .groupBy("base", F.pmod("hour", F.lit(168)).cast("int").alias("slot"))
              .agg(F.count_if(F.col("hour") >= 0).alias("trips"),
                   F.count_if(F.col("hour").between(-history, -1)).alias("before")))
    # At most 168 entries for each base; hours without any trip are filled in.
    by_base = counts.groupBy("base").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", F.struct("trips", "before")))).alias("slots"))
    hours = by_base.select("base", "slots", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot"))
    found = F.col("slots")[F.col("slot")]
    covered = F.floor((F.col("slot") + history) / 168)
    all_before = F.aggregate(F.map_values("slots"), F.lit(0).cast("long"), lambda n, slot: n + slot["before"])
    expected = F.when(covered > 0, F.coalesce(found["before"], F.lit(0)) / covered).otherwise(all_before / max(1, history))
    return hours.select("base", F.timestamp_seconds(F.lit(start) + F.col("slot") * 3600).alias("hour_start"),
                        F.coalesce(found["trips"], F.lit(0)).cast("long").alias("trips"),
                        expected.cast("double").alias("forecast"))


def base_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bases indexed by trip count (ties alphabetical) and one-hot encoded
    without the last category."""
    t = trips(spark, data_dir).where(F.col("base").isNotNull()).select("dt", "base")
    indexer = StringIndexer(inputCol="base", outputCol="base_index", stringOrderType="frequencyDesc").fit(t)
    indexed = indexer.transform(t)
    if len(indexer.labels) < 2:  # nothing is left of a single category without the last one
        return indexed.select("dt", "base", F.col("base_index").cast("int"), F.array().cast("array<double>").alias("one_hot"))
    encoded = OneHotEncoder(inputCols=["base_index"], outputCols=["_vec"], dropLast=True).fit(indexed).transform(indexed)
    return encoded.select("dt", "base", F.col("base_index").cast("int"),
                          vector_to_array("_vec").alias("one_hot"))


def _centres_sql(centres: list[tuple]) -> str:
    return "[" + ", ".join(f"{{'cid': {c}, 'lat': {la}, 'lon': {lo}}}" for c, la, lo in centres) + "]"


# Trips with dt as a UTC wall-clock timestamp, the form Spark returns.
_TRIPS_UTC = "trips_utc AS (SELECT dt AT TIME ZONE 'UTC' AS dt, lat, lon, base FROM trips)"

_SCORED_SQL = f"""
WITH {_TRIPS_UTC}, scored AS (
  SELECT dt, lat, lon, base,
         CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN list_min(list_transform({_centres_sql(DEFAULT_CENTRES)},
              lambda c: {{'d': (lat - c.lat) * (lat - c.lat) + (lon - c.lon) * (lon - c.lon), 'cid': c.cid}})).cid
         END::INT AS cid,
         dt AS utc
  FROM trips_utc)
"""

TRIP_NEAREST_CENTRE_SQL = _SCORED_SQL + "SELECT dt, lat, lon, base, cid FROM scored"

TRIP_CALENDAR_COUNTS_SQL = _SCORED_SQL + """
SELECT month(utc)::INT AS month, day(utc)::INT AS day, hour(utc)::INT AS hour, cid, count(*)::BIGINT AS count
FROM scored WHERE cid IS NOT NULL GROUP BY ALL ORDER BY day, hour, cid, month
"""

TRIP_BUSIEST_HOUR_CENTRE_SQL = _SCORED_SQL + """
SELECT (row_number() OVER (ORDER BY count(*) DESC, hour(utc), cid))::INT AS rank, hour(utc)::INT AS hour, cid,
       count(*)::BIGINT AS count
FROM scored WHERE cid IS NOT NULL GROUP BY hour(utc), cid
"""

TRIP_CENTRE_SIZES_SQL = _SCORED_SQL + """
SELECT cid, count(*)::BIGINT AS count FROM scored WHERE cid IS NOT NULL GROUP BY cid
"""

TRIP_HOUR_COUNTS_SQL = _SCORED_SQL + """
SELECT hour(utc)::INT AS hr, count(cid)::BIGINT AS ct FROM scored GROUP BY hour(utc)
"""

BASE_HOUR_GRID_SQL = f"""
WITH {_TRIPS_UTC}, b AS (SELECT DISTINCT base FROM trips_utc WHERE base IS NOT NULL),
h AS (SELECT range::INT AS hour FROM range(24)),
c AS (SELECT base, hour(dt)::INT AS hour, count(*) AS n FROM trips_utc WHERE base IS NOT NULL
      GROUP BY ALL)
SELECT b.base, h.hour, coalesce(c.n, 0)::BIGINT AS trips FROM b CROSS JOIN h LEFT JOIN c USING (base, hour)
"""

TRIP_ROW_POSITIONS_SQL = f"""
WITH {_TRIPS_UTC}
SELECT dt, lat, lon, base,
       (row_number() OVER (ORDER BY dt NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, base NULLS FIRST) - 1)::BIGINT
       AS pos
FROM trips_utc
"""

DISTINCT_TRIPS_SQL = f"WITH {_TRIPS_UTC} SELECT DISTINCT dt, lat, lon, base FROM trips_utc"

TRIP_FEATURE_VECTORS_SQL = f"""
WITH {_TRIPS_UTC}
SELECT dt, lat, lon, base, [lat, lon] AS features FROM trips_utc WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

TRIPS_JSON_EXPORT_SQL = f"WITH {_TRIPS_UTC} SELECT dt, lat, lon, base FROM trips_utc ORDER BY dt"

BASE_ONE_HOT_SQL = f"""
WITH {_TRIPS_UTC}, idx AS (SELECT base, (row_number() OVER (ORDER BY count(*) DESC, base) - 1)::INT AS base_index
             FROM trips_utc WHERE base IS NOT NULL GROUP BY base),
m AS (SELECT count(*) AS m FROM idx)
SELECT t.dt, t.base, idx.base_index,
       list_transform(range(m.m - 1), lambda i: CASE WHEN i = idx.base_index THEN 1.0 ELSE 0.0 END::DOUBLE)
       AS one_hot
FROM trips_utc t JOIN idx USING (base), m
"""
