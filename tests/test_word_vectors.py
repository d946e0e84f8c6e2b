"""Word vectors from neighbours. The texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from tessera.operators.word_vectors import mean_vectors, neighbour_counts, word_vectors
from tessera.plans import messages

SCHEMA = "id long, tokens array<string>"


def made_up_texts(n: int) -> list[tuple]:
    """Sentences in which animals do one kind of thing and tools another."""
    rng = random.Random(4)
    kinds = [(["cat", "dog", "cow"], ["eats", "sleeps", "runs", "drinks"]), (["saw", "drill", "axe"], ["cuts", "breaks", "rusts", "turns"])]
    texts = []
    for i in range(n):
        names, verbs = rng.choice(kinds)
        texts.append((i, ["the", rng.choice(names), rng.choice(verbs), "and", rng.choice(verbs)]))
    return texts + [(n, []), (n + 1, None), (n + 2, ["alone"])]


def vectors_of(spark, rows: list[tuple], partitions: int) -> dict[str, np.ndarray]:
    frame = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    return {r["word"]: np.array(r["vector"]) for r in word_vectors(frame, "tokens", 3).collect()}


def test_neighbours_equal_a_plain_count(spark):
    rows = made_up_texts(40)
    expected = Counter((a, b) for _, tokens in rows for i, a in enumerate(tokens or [])
                       for j, b in enumerate(tokens) if 0 < abs(i - j) <= 2)
    found = neighbour_counts(spark.createDataFrame(rows, SCHEMA), "tokens", 2, 1 << 30).collect()
    assert sorted(r["n"] for r in found) == sorted(expected.values())
    assert Counter({w: sum(r["n"] for r in found if r["word"] == w) for w in {r["word"] for r in found}}) == \
        Counter(a for (a, b), n in expected.items() for _ in range(n))


def test_vectors_follow_use_and_not_the_partitions(spark):
    rows = made_up_texts(500)
    few, many = vectors_of(spark, rows, 2), vectors_of(spark, rows, 16)
    assert few.keys() == many.keys() and all(np.allclose(few[w], many[w], atol=1e-6) for w in few)
    apart = lambda a, b: np.linalg.norm(few[a] - few[b])
    assert max(apart("cat", "dog"), apart("saw", "axe"), apart("cat", "cow")) < 0.5 * min(apart("cat", "saw"), apart("dog", "axe"))


def test_texts_are_the_means_of_their_words(spark, sf0001):
    rows = made_up_texts(60)
    frame = spark.createDataFrame(rows, SCHEMA)
    vectors = word_vectors(frame, "tokens", 3)
    known = {r["word"]: np.array(r["vector"]) for r in vectors.collect()}
    for r in mean_vectors(frame, "id", "tokens", vectors, 3).collect():
        tokens = rows[r["id"]][1]
        expected = np.mean([known.get(t, np.zeros(3)) for t in tokens], axis=0) if tokens else np.zeros(3)
        assert np.allclose(r["vector"], expected)
    found = messages.message_word2vec(spark, sf0001)
    assert found.count() == messages.distinct_messages(spark, sf0001).count() and len(found.first()["vector"]) == 3
    assert word_vectors(frame.limit(0), "tokens", 3).count() == 0
