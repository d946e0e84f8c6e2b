"""Jobs without a SQL statement, checked on the real tables against brute
force, held-out accuracy or their stated laws."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from test_hashing import murmur3_x86_32
from tessera.models import current_model
from tessera.plans import benchmarks, libsvm_points, message_models, messages, ratings, retail, specimens, streams, trips


def test_hashed_counts_on_real_messages(spark, sf0001):
    got = Counter({(r["message_id"], r["bucket"]): r["count"]
                   for r in messages.message_hashed_term_counts(spark, sf0001).collect()})
    want = Counter()
    for r in messages.message_tokens(spark, sf0001).collect():
        for t in r["tokens"]:
            want[(r["message_id"], murmur3_x86_32(t.encode("utf-8")) % 1000)] += 1
    assert got == want


def test_bigram_counts_on_real_messages(spark, sf0001):
    got = Counter({(r["message_id"], r["bucket"]): r["count"]
                   for r in messages.message_bigram_features(spark, sf0001).collect()})
    want = Counter()
    for r in messages.message_char_bigrams(spark, sf0001).collect():
        for b in r["bigrams"]:
            want[(r["message_id"], murmur3_x86_32(b.encode("utf-8")) % 1000)] += 1
    assert got == want


def test_species_report_and_test_error(spark, sf001):
    model, scored = specimens.fit_species_logistic(spark, sf001)
    report = specimens.species_logistic_report(spark, sf001)
    rows = specimens.labelled(spark, sf001).count()
    assert abs(report.count() / rows - 0.3) < 0.04
    train_species = {r[0] for r in specimens.labelled(spark, sf001).select("species").distinct().collect()}
    assert {r[0] for r in report.select("predicted_species").distinct().collect()} <= train_species
    err = specimens.species_logistic_test_error(spark, sf001).first()
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(scored)
    assert abs(err["weighted_f1"] - f1) < 1e-9 and abs(err["test_error"] - (1 - f1)) < 1e-9


def test_sparse_logistic_accuracy_beats_the_majority_class(spark, sf001):
    out = libsvm_points.sparse_logistic_accuracy(spark, sf001).first()
    assert out["train_rows"] + out["test_rows"] == libsvm_points.points(spark, sf001).count()
    assert abs(out["test_rows"] / (out["train_rows"] + out["test_rows"]) - 0.4) < 0.04
    labels = Counter(r["label"] for r in libsvm_points.points(spark, sf001).collect())
    assert out["accuracy"] > max(labels.values()) / sum(labels.values())


def test_mlp_accuracy_at_least_the_majority_share(spark, sf001):
    out = message_models.message_mlp_classifier(spark, sf001).first()
    labelled = messages.distinct_messages(spark, sf001).where("label IS NOT NULL")
    share = labelled.where("label = 'ham'").count() / labelled.count()
    assert abs(out["test_rows"] / labelled.count() - 0.2) < 0.03
    assert out["accuracy"] >= max(share, 1 - share) - 0.01


def test_bigram_clusters_assign_every_message_to_its_nearest_centre(spark, sf0001):
    model, feats = message_models.fit_bigram_clusters(spark, sf0001)
    centres = np.array(model.clusterCenters())
    out = message_models.sentence_bigram_clusters(spark, sf0001)
    assert out.count() == messages.distinct_messages(spark, sf0001).count()
    clusters = {r["message_id"]: r["cluster"] for r in out.collect()}
    for r in feats.limit(100).collect():
        d = ((centres - r["features"].toArray()) ** 2).sum(axis=1)
        assert d[clusters[r["message_id"]]] <= d.min() + 1e-9


def test_generated_vectors_are_repeatable_and_sorted(spark, sf0001):
    keys = spark.read.parquet(f"{sf0001}/libsvm_lines.parquet").select("line_id")
    a = {r["line_id"]: r["features"] for r in benchmarks.generated_sparse_vectors(keys, "line_id", 10, 0.5).collect()}
    b = {r["line_id"]: r["features"] for r in
         benchmarks.generated_sparse_vectors(keys.repartition(5), "line_id", 10, 0.5).collect()}
    assert a == b
    for v in a.values():
        assert len(v.indices) == 5 and list(v.indices) == sorted(v.indices) and list(v.values) == sorted(v.values)
    out = benchmarks.kmeans_vector_benchmark(spark, sf0001, partitions=4).first()
    assert out["vectors"] == keys.count() and len(out["centre_nonzeros"]) == 5 and 1 <= out["iterations"] <= 1000


def test_segments_are_nearest_their_means(spark, sf001):
    rows = retail.customer_segments(spark, sf001).toPandas()
    x = rows[["recency_days", "invoices", "revenue"]].astype(float).to_numpy()
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    means = np.stack([x[rows["segment"] == s].mean(axis=0) for s in range(3)])
    distance = np.linalg.norm(x[:, None] - means, axis=2)
    assert (distance[np.arange(len(x)), rows["segment"]] <= distance.min(axis=1) + 1e-3).all()


def test_reloaded_models_score_alike(spark, sf0001, scratch):
    report = specimens.species_tree_report(spark, sf0001, f"{scratch}/trees").first()
    _, _, held_out = specimens.fit_species_trees(spark, sf0001)
    again = PipelineModel.load(current_model(spark, f"{scratch}/trees/classifier")).transform(held_out)
    assert again.where("label != prediction").count() / again.count() == report["classifier_test_error"]
    assert PipelineModel.load(current_model(spark, f"{scratch}/trees/regressor")).transform(held_out).count() == report["test_rows"]
    best = specimens.species_binary_logistic(spark, sf0001, model_dir=f"{scratch}/binary").first()["best_threshold"]
    assert LogisticRegressionModel.load(current_model(spark, f"{scratch}/binary")).getThreshold() == best


def test_stream_scores_cover_every_message(spark, sf0001):
    scored = streams.stream_spam_scores(spark, sf0001).toPandas()
    decoded = streams.stream_decoded_values(spark, sf0001).toPandas()
    key = ["topic", "kafka_partition", "msg_offset"]
    assert sorted(map(tuple, scored[[*key, "value"]].to_numpy())) == sorted(map(tuple, decoded[[*key, "value"]].to_numpy()))
    assert scored["probability"].between(0, 1).all()
    assert ((scored["probability"] > 0.5) == (scored["prediction"] == 1)).all()


def test_recommended_items_are_the_best_unrated_ones(spark, sf0001):
    got = ratings.rating_recommendations(spark, sf0001).toPandas()
    rated = ratings.valid_ratings(spark, sf0001).distinct()
    model = ratings.fit_als(ratings.valid_ratings(spark, sf0001))
    pairs = rated.select("user_id").distinct().join(rated.select("item_id").distinct())
    open_pairs = model.transform(pairs.join(rated, ["user_id", "item_id"], "left_anti")).toPandas()
    expected = (open_pairs.sort_values(["user_id", "prediction", "item_id"], ascending=[True, False, True])
                .groupby("user_id").head(10))
    got = got.sort_values(["user_id", "position"])
    assert got["user_id"].tolist() == expected["user_id"].tolist()
    assert np.allclose(got["predicted_rating"], expected["prediction"], atol=1e-3)
    assert (got["position"] == got.groupby("user_id").cumcount() + 1).all()
    assert not got.duplicated(["user_id", "item_id"]).any()
    assert got.merge(rated.toPandas(), on=["user_id", "item_id"]).empty


def test_demand_forecast_beats_the_week_before(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = trips.trip_demand_forecast(spark, folder).toPandas()
    assert (rows.groupby("base").size() == 168).all() and (rows["forecast"] >= 0).all()
    start = rows["hour_start"].min()
    t = trips.trips(spark, folder).where("base is not null").selectExpr("upper(trim(base)) base", "date_trunc('hour', dt) hour_start")
    counts = t.groupBy("base", "hour_start").count().toPandas()
    assert rows["trips"].sum() == counts.loc[counts["hour_start"] >= start, "count"].sum()
    counts["hour_start"] += pd.Timedelta(days=7)
    both = rows.merge(counts, "left", ["base", "hour_start"]).fillna({"count": 0})
    rmse = lambda guess: ((guess - both["trips"]) ** 2).mean() ** 0.5
    assert rmse(both["forecast"]) <= 0.8 * rmse(both["count"])
    assert abs(rows["forecast"].sum() / rows["trips"].sum() - 1) < 0.25


def test_selected_classifier_is_saved(spark, sf0001, scratch):
    rows = message_models.message_classifier_selection(spark, sf0001, model_dir=f"{scratch}/best").collect()
    assert [(r["num_features"], r["regularisation"]) for r in rows] == [(1000, 0.01), (1000, 0.3), (2000, 0.01), (2000, 0.3)]
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["area_under_roc"] == max(r["area_under_roc"] for r in rows) > 0.8
    assert PipelineModel.load(current_model(spark, f"{scratch}/best")).stages[1].getNumFeatures() == best[0]["num_features"]


def test_word_vectors_are_learned_on_all_cores_of_large_tables():
    assert [message_models.word_vector_shares(n, 12) for n in (0, 25_000, 300_000, 10_000_000)] == [4, 4, 6, 12]
