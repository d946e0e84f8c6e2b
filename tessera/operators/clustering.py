"""k-means clustering and nearest-centre assignment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def fit_kmeans(df: DataFrame, k: int, max_iter: int, features_col: str = "features", seeds: tuple[int, ...] = (1,),
               init_mode: str = "k-means||", prediction_col: str = "prediction", init_steps: int = 2) -> KMeansModel:
    """Fit k-means once per seed and keep the model with the lowest training
    cost (within-cluster sum of squared distances). The input should be
    cached by the caller when more than one seed is tried. With few
    iterations the seeding decides most of the cost, so more k-means||
    seeding rounds (``init_steps``) pay off."""
    best, best_cost = None, None
    for seed in seeds:
        km = KMeans(k=k, maxIter=max_iter, seed=seed, initMode=init_mode, featuresCol=features_col,
                    predictionCol=prediction_col, initSteps=init_steps)
        model = km.fit(df)
        cost = model.summary.trainingCost
        if best is None or cost < best_cost:
            best, best_cost = model, cost
    return best


def centre_table(spark: SparkSession, model: KMeansModel, names: list[str] | None = None) -> DataFrame:
    """Centres as rows: cluster id, coordinates and number of non-zero
    coordinates. The table has ``k`` rows."""
    rows = []
    for cid, centre in enumerate(model.clusterCenters()):
        coords = [float(x) for x in centre]
        rows.append((cid, coords, sum(1 for x in coords if x != 0.0)))
    df = spark.createDataFrame(rows, "cluster int, centre array<double>, num_nonzeros int")
    if names:
        df = df.select("cluster", *[F.col("centre")[i].alias(n) for i, n in enumerate(names)], "num_nonzeros")
    return df


def nearest_centre(point: list[Column], centres: list[tuple]) -> Column:
    """Id of the centre nearest to ``point`` in Euclidean distance, ties to the
    smaller id; null when a coordinate is null. ``centres`` is a caller-given
    list of ``(id, coord, ...)`` tuples. Each centre becomes one
    ``(squared distance, id)`` struct and ``least`` picks the smallest, so the
    assignment is a plain projection that whole-stage code generation
    compiles; no join and no lambda."""
    candidates = []
    for c in centres:
        d2 = None
        for i, p in enumerate(point):
            diff = p - F.lit(float(c[1 + i]))
            d2 = diff * diff if d2 is None else d2 + diff * diff
        candidates.append(F.struct(d2.alias("d"), F.lit(int(c[0])).alias("cid")))
    nearest = (F.least(*candidates) if len(candidates) > 1 else candidates[0])["cid"]
    present = None
    for p in point:
        present = p.isNotNull() if present is None else present & p.isNotNull()
    return F.when(present, nearest)


def assignments(model: KMeansModel, df: DataFrame, features_col: str = "features",
                out_col: str = "cluster") -> DataFrame:
    """Score rows with a fitted model; the prediction becomes ``out_col``."""
    m = model.copy()
    m.setFeaturesCol(features_col)
    m.setPredictionCol(out_col)
    return m.transform(df)


def vector_as_array(col: str) -> Column:
    return vector_to_array(F.col(col))
