"""Operators on document texts against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import imatch, lines, mixing, sharding, toxicity
from tessera.llm.neighbours import map_with_next

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(n: int, seed: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with copies, a null, empty texts and a very long one, and columns that operators also name."""
    texts = [words(60, i) for i in range(60)] + [words(60, 3)] * 20 + [None, "", "", words(30_000, 99)]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumns({"size": F.lit("x"), "shard": F.lit("x"), "part": F.lit("x")}).repartition(4)


def saved(frame, folder: str) -> str:
    frame.write.parquet(f"{folder}/documents.parquet")
    return folder


def test_each_row_meets_the_next_one(spark, docs):
    found = map_with_next(docs, "doc_id", "text", lambda i, a, b: (i, a, b), "id long, a string, b string").collect()
    texts = [r["text"] or "" for r in docs.orderBy("doc_id").collect()]
    assert sorted(map(tuple, found)) == [(i, t, texts[(i + 1) % len(texts)]) for i, t in enumerate(texts)]
    alone = map_with_next(docs.filter("doc_id = 5"), "doc_id", "text", lambda i, a, b: (i, a == b), "id long, same boolean")
    assert [tuple(r) for r in alone.collect()] == [(5, True)]
    assert map_with_next(docs.limit(0), "doc_id", "text", lambda i, a, b: (i,), "id long").count() == 0


def test_fingerprints_tell_edits_from_other_texts(spark, docs, scratch):
    rows = {r["doc_id"]: r for r in imatch.fingerprint_documents(spark, saved(docs, scratch)).collect()}
    assert len(rows) == docs.count()
    assert len({rows[i]["fingerprint"] for i in [3, *range(60, 80)]}) == 1
    edited, following = ([rows[i][c] for i in range(59)] for c in ("near_edited", "near_next"))
    assert np.mean(edited) > 0.3 > 0.15 > np.mean(following)
    assert rows[81]["near_next"] == 1 and rows[81]["n_chars"] == 0


def test_toxicity_recognises_unseen_misspellings():
    rng = random.Random(6)
    syllables = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "u", "an", "er")]
    plain = lambda n: " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 5))) for _ in range(n))
    insults = ["blockhead", "nitwit", "dimwit"]
    texts = [plain(20) + (f" {insults[i % 3]} {insults[i % 2]} " if i % 2 else " ") + plain(20) for i in range(1000)]
    model = toxicity.fit(texts, [i % 2 for i in range(1000)])
    clean, misspelt, exact = ([model.score(f"{t} {word}") for t in map(str, texts[:100:2])] for word in ("dolo", "blockheadd", "nitwit"))
    assert np.mean(np.array(clean) >= toxicity.THRESHOLD) < 0.05 < 0.9 < np.mean(np.array(exact) >= toxicity.THRESHOLD)
    assert np.mean(np.array(misspelt) > np.array(clean)) > 0.9
    assert model.score(None) == model.score("") == 0.0
    assert all(model.score(f"and {t}") >= model.score(t) - 1e-9 for t in texts[:100])  # no word in front hides a passage
    assert 0 < toxicity.fit(["only one class"], [0]).score("some words") < toxicity.THRESHOLD


def test_held_out_labels_are_predicted(spark, sf001):
    rows = toxicity.score_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)
    held = [r for r in rows if r["held_out"]]
    found, flagged = (np.mean([r["predicted"] for r in held if r["toxic"] == label]) for label in (1, 0))
    assert found > 0.3 and flagged < 0.05


def test_copies_are_parted_only_where_one_text_overfills_a_range(spark, scratch):
    texts = [words(20, i) for i in range(3000)] * 2 + [words(20, 5000)] * 4000
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = sharding.shard_documents(spark, saved(frame, scratch)).toPandas()
    shards = rows.groupby("text_crc32")["shard"].nunique()
    assert (shards > 1).sum() == 1 and shards.max() > 4
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() < 1.05 * sizes.min()


def test_shards_are_even_and_copies_stay_together(spark, docs, scratch):
    rows = sharding.shard_documents(spark, saved(docs.filter("doc_id < 83"), scratch), 4).toPandas()
    assert len(rows) == 83
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() < 1.1 * sizes.mean() and len(sizes) == 4
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    empty = spark.createDataFrame([], "key long, size long, id long")
    assert sharding.shard_by_size(empty, "key", "size", "id", 4).count() == 0


def test_mix_meets_its_targets(spark, docs, scratch):
    mixed = mixing.mix_documents(spark, saved(docs.filter("doc_id < 83"), scratch))
    rows = mixed.join(docs.select("doc_id", "source"), "doc_id").toPandas()
    sources = rows.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert sources["target"].sum() == pytest.approx(rows["size"].sum())
    assert (abs(sources["taken"] - sources["target"]) <= 60).all()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    assert mixing.repeat_to_targets(docs.limit(0)).columns == docs.columns


def test_rows_without_or_with_repeated_ids_meet_the_target(spark, scratch):
    texts = [words(20 + i % 30, i) for i in range(2000)]
    rows = [(None if i % 2 else i % 50, t, "a" if i % 4 < 2 else "b") for i, t in enumerate(texts)] + [(None, texts[0], "b")] * 2500
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    result = mixing.mix_documents(spark, saved(frame, scratch)).toPandas()
    assert len(result) == len(rows) and (result["taken"] <= 3 * result["size"]).all()
    totals = result.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert (abs(totals["taken"] - totals["target"]) <= 50).all()
    mixed = mixing.repeat_to_targets(frame).groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).toPandas()
    assert sorted(abs(mixed["n"].sort_values().to_numpy() - totals["target"].sort_values().to_numpy()) <= 50) == [True, True]


def test_source_that_stops_at_three_copies_is_not_ranked(spark):
    rows = [(i, i, "small", 10) for i in range(100)] + [(i, i, "large", 10) for i in range(100, 2000)]
    mixed, choice = mixing.mix_to_targets(spark.createDataFrame(rows, "id long, content long, source string, size long"), weights=(1, 2))
    ends = {r["source"]: r["last"] for r in choice.collect()}
    assert ends["small"] is None and ends["large"] is not None
    assert {r["copies"] for r in mixed.filter("source = 'small'").collect()} == {3}


def test_mixing_sends_small_tables_to_the_texts(spark, docs):
    plan = mixing.repeat_to_targets(docs.filter("doc_id < 80"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 10), (None, 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": pytest.approx(960.0), "b": 30.0, "c": 30.0, None: 0.0}


def test_lines_common_on_a_site_go(spark):
    body = lambda i: f"own line {i}\nsubscribe now\n\nend {i}"
    rows = [(i, body(i), "big") for i in range(20)] + [(i, "same page\nsame text", "copies") for i in range(20, 40)]
    rows += [(40, None, "big"), (41, "", None), (42, "subscribe now", "small")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r["text"] for r in lines.drop_boilerplate(frame).collect()}
    assert found[3] == "own line 3\n\nend 3"
    assert found[25] == "same page\nsame text" and found[42] == "subscribe now"
    assert found[40] is None and found[41] == ""
    assert lines.drop_boilerplate(frame.limit(0)).count() == 0


def test_rare_long_lines_of_a_large_site_go(spark):
    notice = "This work is licensed under the terms named below."
    rows = [(i, f"own line {i}" + (f"\n{notice}\nYes." if i % 100 == 0 else ""), "big") for i in range(1000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = [r["text"] for r in lines.drop_boilerplate(frame, ratio=0.05).collect()]
    assert sum(notice in t for t in texts) <= 1
    assert sum("Yes." in t for t in texts) == 10


def test_near_copies_leave_their_text_on_one_page(spark):
    article = "\n".join(f"line {k} of an article that was copied" for k in range(5))
    rows = [(i, f"{article}\nedited by {i}", "s") for i in range(10)] + [(i, f"own line {i}", "s") for i in range(10, 40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = [r["text"] for r in lines.drop_boilerplate(frame).collect()]
    assert sum(article in t for t in texts) == 1
    assert sum("of an article" in t for t in texts) == 1
    assert sum("edited by" in t for t in texts) == 10
