"""Flower specimens: label indexing, categorical slot detection, k-means,
logistic models, decision trees and their reports.

Rows of ``specimens`` that share a ``specimen_id`` are copies; models train on
every row (copies included) and splits hash the id, so copies stay together."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.util import seeded_unit_draw
from tessera.models import save_model
from tessera.operators import evaluation as E
from tessera.operators.clustering import assignments, centre_table, fit_kmeans
from tessera.operators.features import category_slots
from tessera.session import scratch_path
from tessera.sources.tables import read_table

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with all four measurements."""
    cond = None
    for c in MEASUREMENTS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return specimens(spark, data_dir).where(cond)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a species and all four measurements."""
    return measured(spark, data_dir).where(F.col("species").isNotNull())


def _assembler(out: str = "raw_features") -> VectorAssembler:
    return VectorAssembler(inputCols=MEASUREMENTS, outputCol=out)


def split_by_id(df: DataFrame, seed: int, train_fraction: float, id_col: str = "specimen_id"):
    draw = seeded_unit_draw(seed, id_col)
    return df.where(draw < train_fraction), df.where(draw >= train_fraction)


def species_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species mapped to 0, 1, ... by row count (ties alphabetical)."""
    rows = specimens(spark, data_dir).where(F.col("species").isNotNull()).select("specimen_id", "species")
    model = StringIndexer(inputCol="species", outputCol="label_index", stringOrderType="frequencyDesc").fit(rows)
    return model.transform(rows)


def specimen_category_slots(spark: SparkSession, data_dir: str, max_categories: int = 4) -> DataFrame:
    """Per measurement slot: distinct values, whether a vector indexer with
    ``max_categories`` treats it as categorical, and then its values in
    category-index order (0.0 first, then ascending)."""
    return category_slots(measured(spark, data_dir), MEASUREMENTS, max_categories)


def fit_specimen_kmeans(spark: SparkSession, data_dir: str, k: int = 3, max_iter: int = 100,
                        seeds: tuple[int, ...] = (1, 2, 3)):
    feats = _assembler("features").transform(measured(spark, data_dir)).select("specimen_id", "features").cache()
    model = fit_kmeans(feats.select("features"), k, max_iter, seeds=seeds)
    feats.unpersist()
    return model, feats


def specimen_kmeans(spark: SparkSession, data_dir: str, k: int = 3, max_iter: int = 100) -> DataFrame:
    """Every measured row with its cluster (the lowest-cost of three seeded
    k-means fits: a single seed can settle in a much worse local optimum)."""
    model, feats = fit_specimen_kmeans(spark, data_dir, k, max_iter)
    return assignments(model, feats, out_col="cluster").select("specimen_id", F.col("cluster").cast("int"))


def specimen_centres(spark: SparkSession, data_dir: str, k: int = 3, max_iter: int = 100) -> DataFrame:
    """Cluster centres with their number of non-zero coordinates."""
    model, _ = fit_specimen_kmeans(spark, data_dir, k, max_iter)
    return centre_table(spark, model, MEASUREMENTS)


def _classifier_pipeline(estimator, rows: DataFrame, max_categories: int = 4) -> Pipeline:
    """Label indexer and vector indexer are fitted on all rows (so held-out
    rows never hold an unseen category), then the estimator, then decoding
    of the predicted index back to the species name."""
    label_model = StringIndexer(inputCol="species", outputCol="label", stringOrderType="frequencyDesc").fit(rows)
    feature_model = VectorIndexer(inputCol="raw_features", outputCol="features",
                                  maxCategories=max_categories).fit(_assembler().transform(rows))
    return Pipeline(stages=[
        label_model, _assembler(), feature_model, estimator,
        IndexToString(inputCol="prediction", outputCol="predicted_species", labels=label_model.labels),
    ])


def fit_species_logistic(spark: SparkSession, data_dir: str, seed: int = 7, train_fraction: float = 0.7,
                         max_iter: int = 10, reg_param: float = 0.3, elastic_net: float = 0.8):
    rows = labelled(spark, data_dir)
    train, test = split_by_id(rows, seed, train_fraction)
    lr = LogisticRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net, family="auto")
    model = _classifier_pipeline(lr, rows).fit(train)
    return model, model.transform(test)


def species_logistic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out specimens with their true and predicted species."""
    _, scored = fit_species_logistic(spark, data_dir)
    return scored.select("specimen_id", "species", "predicted_species")


def species_logistic_test_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out weighted precision, recall, F1 and test error = 1 - weighted F1."""
    _, scored = fit_species_logistic(spark, data_dir)
    return E.multiclass_weighted(scored, "label", "prediction")


def species_binary_logistic(spark: SparkSession, data_dir: str, max_iter: int = 10, reg_param: float = 0.3,
                            elastic_net: float = 0.8, model_dir: str | None = None) -> DataFrame:
    """Two-class model (rubra 0, lutea 1) fitted and evaluated on the same
    rows: exact ROC area of the predicted probability and the F1-best
    threshold, which is then set on the model before it is saved."""
    model, scored = fit_species_binary(spark, data_dir, max_iter, reg_param, elastic_net)
    best = E.f1_by_threshold(scored).where("is_best").first()
    model.setThreshold(float(best["threshold"]))
    save_model(spark, model, "species-binary", model_dir)
    scored.unpersist()
    return E.roc_auc(scored).select(
        (F.col("positives") + F.col("negatives")).alias("rows"), F.col("auc").alias("area_under_roc"),
        F.lit(float(best["threshold"])).alias("best_threshold"), F.lit(float(best["f1"])).alias("best_f1"))


def fit_species_binary(spark: SparkSession, data_dir: str, max_iter: int = 10, reg_param: float = 0.3,
                       elastic_net: float = 0.8):
    rows = labelled(spark, data_dir).where(F.col("species").isin("rubra", "lutea")).withColumn(
        "label", (F.col("species") == "lutea").cast("double"))
    feats = _assembler("features").transform(rows)
    model = LogisticRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net,
                               family="binomial").fit(feats)
    scored = model.transform(feats).select("label", vector_to_array("probability")[1].alias("score")).cache()
    return model, scored


def species_binary_coefficients(spark: SparkSession, data_dir: str, max_iter: int = 100) -> DataFrame:
    """Weight of each measurement and intercept of the two-class model, fitted to convergence."""
    model, scored = fit_species_binary(spark, data_dir, max_iter)
    scored.unpersist()
    terms = [*zip(MEASUREMENTS, map(float, model.coefficients.toArray())), ("intercept", float(model.intercept))]
    return spark.createDataFrame(terms, "term string, weight double")


def fit_species_multinomial(spark: SparkSession, data_dir: str, max_iter: int = 10, reg_param: float = 0.3,
                            elastic_net: float = 0.8):
    rows = labelled(spark, data_dir)
    label_model = StringIndexer(inputCol="species", outputCol="label", stringOrderType="frequencyDesc").fit(rows)
    feats = _assembler("features").transform(label_model.transform(rows))
    lr = LogisticRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net, family="multinomial")
    return lr.fit(feats), label_model.labels


def species_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the multinomial model per (class, feature) with the class
    intercept and the class and feature counts."""
    model, labels = fit_species_multinomial(spark, data_dir)
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = [(ci, labels[ci], fi, MEASUREMENTS[fi], float(matrix[ci][fi]), float(intercepts[ci]),
             model.numClasses, model.numFeatures)
            for ci in range(matrix.shape[0]) for fi in range(matrix.shape[1])]
    return spark.createDataFrame(rows, "class_index int, species string, feature_index int, feature string, "
                                       "weight double, intercept double, num_classes int, num_features int")


def training_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective value of the multinomial logistic model after each iteration."""
    model, _ = fit_species_multinomial(spark, data_dir)
    history = model.summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, objective double")


def fit_species_trees(spark: SparkSession, data_dir: str, seed: int = 7, train_fraction: float = 0.7,
                      max_depth: int = 5, max_bins: int = 32):
    """A Gini classification tree and a variance regression tree on the label
    index; both pipelines are returned for inspection with the test rows."""
    rows = labelled(spark, data_dir)
    train, test = split_by_id(rows, seed, train_fraction)
    clf = DecisionTreeClassifier(impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed)
    classifier = _classifier_pipeline(clf, rows).fit(train)
    reg = DecisionTreeRegressor(impurity="variance", maxDepth=max_depth, maxBins=max_bins, seed=seed,
                                predictionCol="regressed")
    stages = _classifier_pipeline(reg, rows).getStages()[:-1]
    regressor = Pipeline(stages=stages).fit(train)
    return classifier, regressor, test


def species_tree_report(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Held-out classifier error and regressor RMSE on the label index. Both fitted
    chains are saved, as ``classifier`` and ``regressor`` under ``model_dir``."""
    classifier, regressor, test = fit_species_trees(spark, data_dir)
    base = model_dir or scratch_path(spark, "species-trees")
    save_model(spark, classifier, "classifier", f"{base}/classifier")
    save_model(spark, regressor, "regressor", f"{base}/regressor")
    c = classifier.transform(test).select((F.col("label") != F.col("prediction")).cast("double").alias("wrong"))
    r = regressor.transform(test).select(((F.col("label") - F.col("regressed")) ** 2).alias("sq"))
    errs = c.agg(F.count(F.lit(1)).alias("test_rows"), F.avg("wrong").alias("classifier_test_error"))
    rm = r.agg(F.sqrt(F.avg("sq")).alias("regressor_rmse")).scalar()
    return errs.select(F.col("test_rows").cast("long"), "classifier_test_error", rm.alias("regressor_rmse"))


def specimen_tree_nodes(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The classification tree's nodes as a table, read from the saved model:
    node id, prediction (index and species), impurity, gain, children and the
    split feature and threshold (null for leaves)."""
    classifier, _, _ = fit_species_trees(spark, data_dir)
    tree = classifier.stages[3]
    labels = classifier.stages[0].labels
    path = save_model(spark, tree, "species-tree", model_dir)
    nodes = spark.read.parquet(f"{path}/data")
    names = F.array(*[F.lit(n) for n in MEASUREMENTS])
    label_names = F.array(*[F.lit(n) for n in labels])
    leaf = F.col("leftChild") < 0
    return nodes.select(
        F.col("id").alias("node_id"),
        F.col("prediction"), F.get(label_names, F.col("prediction").cast("int")).alias("predicted_species"),
        "impurity", F.when(~leaf, F.col("gain")).alias("gain"),
        F.when(~leaf, F.col("leftChild")).alias("left_child"), F.when(~leaf, F.col("rightChild")).alias("right_child"),
        F.when(~leaf, F.col("split.featureIndex")).alias("feature_index"),
        F.when(~leaf, F.get(names, F.col("split.featureIndex"))).alias("feature"),
        F.when(~leaf & (F.col("split.numCategories") < 0), F.col("split.leftCategoriesOrThreshold")[0])
        .alias("threshold"),
        leaf.alias("is_leaf"),
    ).orderBy("node_id")


SPECIES_LABEL_INDEX_SQL = """
WITH idx AS (SELECT species, (row_number() OVER (ORDER BY count(*) DESC, species) - 1)::DOUBLE AS label_index
             FROM specimens WHERE species IS NOT NULL GROUP BY species)
SELECT s.specimen_id, s.species, idx.label_index FROM specimens s JOIN idx USING (species)
"""

SPECIMEN_CATEGORY_SLOTS_SQL = """
WITH m AS (SELECT * FROM specimens WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL
           AND petal_length IS NOT NULL AND petal_width IS NOT NULL),
slots AS (
  SELECT 0 AS slot, 'sepal_length' AS feature, list(DISTINCT sepal_length) AS v FROM m
  UNION ALL SELECT 1, 'sepal_width', list(DISTINCT sepal_width) FROM m
  UNION ALL SELECT 2, 'petal_length', list(DISTINCT petal_length) FROM m
  UNION ALL SELECT 3, 'petal_width', list(DISTINCT petal_width) FROM m)
SELECT slot::INT AS slot, feature, len(v)::BIGINT AS distinct_values, len(v) <= 4 AS categorical,
       CASE WHEN len(v) <= 4 THEN list_transform(list_sort(list_transform(v, lambda x: {'z': x <> 0, 'x': x})),
                                                 lambda s: s.x) END AS categories
FROM slots
"""
