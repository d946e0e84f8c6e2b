"""Models over messages: a hashed-token spam classifier, a word-vector
feed-forward classifier and character-bigram text clustering."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.hashing import word_buckets
from tessera.functions.text import char_bigrams, split_words
from tessera.functions.util import seeded_unit_draw
from tessera.models import save_model
from tessera.operators.clustering import assignments, fit_kmeans
from tessera.plans.messages import distinct_messages


def spam_pipeline(num_features: int = 1000, max_iter: int = 10, reg_param: float = 0.01) -> Pipeline:
    """Lower-case whitespace tokens, hashed counts, logistic regression."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\s", gaps=True, minTokenLength=1,
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        LogisticRegression(maxIter=max_iter, regParam=reg_param, featuresCol="features", labelCol="label"),
    ])


def fit_text_classifier(spark: SparkSession, data_dir: str, seed: int = 42, train_fraction: float = 0.8,
                        model_dir: str | None = None):
    """Fit on a seeded share of the labelled messages and save the fitted
    chain for reuse on new text. Returns (model, held-out rows, unlabelled rows)."""
    m = distinct_messages(spark, data_dir).select("message_id", "label", "text")
    labelled = m.where(F.col("label").isNotNull()).withColumn("label", (F.col("label") == "spam").cast("double"))
    draw = seeded_unit_draw(seed, "message_id")
    train, held_out = labelled.where(draw < train_fraction), labelled.where(draw >= train_fraction)
    model = spam_pipeline().fit(train)
    save_model(spark, model, "spam-classifier", model_dir)
    unlabelled = m.where(F.col("label").isNull()).withColumn("label", F.lit(None).cast("double"))
    return model, held_out, unlabelled


def message_text_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Spam probability and 0/1 prediction for held-out and unlabelled messages."""
    model, held_out, unlabelled = fit_text_classifier(spark, data_dir, seed)
    return score_texts(model, held_out.unionByName(unlabelled)).select("message_id", "probability", "prediction")


def score_texts(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the spam ``probability`` of each text and the 0/1 ``prediction``. Null
    texts count as empty. Works on streams; ``PipelineModel.load`` gives a saved
    classifier back."""
    scored = model.transform(df.withColumn("text", F.coalesce(F.col(text_col), F.lit(""))))
    p = vector_to_array("probability")[1]
    return scored.select(*df.columns, p.alias("probability"), F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def message_classifier_selection(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = 42,
                                 model_dir: str | None = None) -> DataFrame:
    """Area under the ROC curve of four spam classifier settings, each the mean over
    ``folds`` parts that models fitted on the other parts score. The best setting is
    fitted on all labelled messages and saved."""
    labelled = distinct_messages(spark, data_dir).where(F.col("label").isNotNull()).select(
        (F.col("label") == "spam").cast("double").alias("label"), "text",
        F.floor(seeded_unit_draw(seed, "message_id") * folds).cast("int").alias("fold"))
    pipeline = spam_pipeline()
    _, hashing, regression = pipeline.getStages()
    # Of equally good settings the first is kept: fewer buckets, then less regularisation.
    settings = (ParamGridBuilder().addGrid(hashing.numFeatures, [1000, 2000])
                .addGrid(regression.regParam, [0.01, 0.3]).build())
    settings.sort(key=lambda s: (s[hashing.numFeatures], s[regression.regParam]))
    selection = CrossValidator(estimator=pipeline, estimatorParamMaps=settings, numFolds=folds, foldCol="fold",
                               evaluator=BinaryClassificationEvaluator(numBins=0), parallelism=len(settings)).fit(labelled)
    save_model(spark, selection.bestModel, "selected-spam-classifier", model_dir)
    areas = [float(a) for a in selection.avgMetrics]
    return spark.createDataFrame(
        [(s[hashing.numFeatures], s[regression.regParam], area, i == areas.index(max(areas)))
         for i, (s, area) in enumerate(zip(settings, areas))],
        "num_features int, regularisation double, area_under_roc double, best boolean")


def word_vector_shares(messages: int, cores: int) -> int:
    """Shares that word vectors are learned from side by side: one for each core if it
    then has 50,000 messages or more to learn from, but at least four."""
    return max(4, min(cores, messages // 50_000))


def message_mlp_classifier(spark: SparkSession, data_dir: str, seed: int = 42, train_fraction: float = 0.8,
                           vector_size: int = 100, max_iter: int = 128, num_partitions: int | None = None) -> DataFrame:
    """Averaged word vectors (learned from all labelled messages, words split
    at single spaces) into a 100-6-4-2 network; the predicted index is
    decoded back to the label text and compared on the held-out share."""
    m = distinct_messages(spark, data_dir).where(F.col("label").isNotNull()).select(
        "message_id", "label", split_words("text").alias("words")).withColumn("words", word_buckets("words")).cache()
    indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc").fit(m)
    # Word vectors train in parallel: each partition learns on its share and
    # the vectors are averaged. Words count by hash bucket, which bounds the vocabulary.
    num_partitions = num_partitions or word_vector_shares(m.count(), spark.sparkContext.defaultParallelism)
    w2v = Word2Vec(vectorSize=vector_size, minCount=1, inputCol="words", outputCol="features", seed=seed,
                   numPartitions=num_partitions).fit(m)
    draw = seeded_unit_draw(seed, "message_id")
    train, test = m.where(draw < train_fraction), m.where(draw >= train_fraction)
    mlp = MultilayerPerceptronClassifier(layers=[vector_size, 6, 4, 2], blockSize=512, seed=1234, maxIter=max_iter,
                                         labelCol="label_index", featuresCol="features")
    model = Pipeline(stages=[indexer, w2v, mlp, IndexToString(inputCol="prediction", outputCol="predicted_label",
                                                              labels=indexer.labels)]).fit(train)
    m.unpersist()
    scored = model.transform(test)
    result = scored.agg(F.count(F.lit(1)).cast("long").alias("test_rows"),
                        F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("accuracy"))
    return result


def fit_bigram_clusters(spark: SparkSession, data_dir: str, k: int = 10, max_iter: int = 100,
                        num_features: int = 1000, seed: int = 42, fit_fraction: float = 0.8):
    """k-means over hashed character-bigram counts, fitted on a seeded share
    of the messages. Returns the model and every message's features with
    its role ('fit' or 'new')."""
    m = distinct_messages(spark, data_dir).select("message_id", char_bigrams("text").alias("bigrams"))
    feats = HashingTF(inputCol="bigrams", outputCol="features", numFeatures=num_features).transform(m)
    feats = feats.withColumn("role", F.when(seeded_unit_draw(seed, "message_id") < fit_fraction, "fit")
                             .otherwise("new")).select("message_id", "features", "role").cache()
    model = fit_kmeans(feats.where(F.col("role") == "fit"), k, max_iter, seeds=(seed,))
    feats.unpersist()
    return model, feats


def sentence_bigram_clusters(spark: SparkSession, data_dir: str, k: int = 10, max_iter: int = 100,
                             num_features: int = 1000, seed: int = 42, fit_fraction: float = 0.8) -> DataFrame:
    """Cluster message texts by hashed character-bigram counts: fit k-means on
    a seeded share of the messages, then assign every message, the rest
    being new texts for the fitted model."""
    model, feats = fit_bigram_clusters(spark, data_dir, k, max_iter, num_features, seed, fit_fraction)
    return assignments(model, feats, out_col="cluster").select("message_id", F.col("cluster").cast("int"), "role")
