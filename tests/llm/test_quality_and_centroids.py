"""Quality rules and exact clustering against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from tessera.llm import centroids, quality


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


ODD_TEXTS = [None, "", " \n\t ", "a", "a b", "a a a", "a a a a", "x y z x y z", "é é\n é é\n\n é é", "#<> 100% & \x0b c | $*\r\n#",
             "one two three one two three four one two", "line\nline\n line\nLINE\n\nline", " 　 a b\x85c", "w " * 40_000]


def test_measures_match_a_plain_count():
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("ab \n#") for _ in range(rng.randrange(80))) for _ in range(300)]
    for text in texts:
        assert quality.measure(text)[:5] == plain_measures(text), text


def test_documents_depleted_by_common_lines_are_rejected(spark, scratch):
    letters = lambda i: "".join(chr(97 + i // 26 ** k % 26) for k in range(3))
    own = lambda i, n: " ".join(f"{letters(i)}{letters(k)}" for k in range(n))
    footer = " ".join(map(letters, range(40)))
    rows = [(i, f"{own(i, 60)}\n{footer} {i % 10}", "a", "x") for i in range(12)]              # lose 41 of 101 words
    rows += [(100 + i, f"{own(100 + i, 30)}\n{footer.upper()}  {i % 10}", "a", "x") for i in range(12)]  # lose 41 of 71
    rows += [(200 + i, f"{own(200 + i, 30)}\n{footer} 7", None, "x") for i in range(9)]    # too few on their host
    rows += [(300, own(300, 60), None, "x")] * 20 + [(None, own(301, 60), "b", "x"), (302, None, "b", "x"), (303, "", "a", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, page string").repartition(5)
    frame.write.parquet(f"{scratch}/documents.parquet")
    found = quality.judge_documents(spark, scratch).collect()
    assert len(found) == len(rows)
    verdicts = {r["doc_id"]: r for r in found}
    assert all(verdicts[i]["kept"] for i in [*range(12), *range(200, 209), 300, None])
    # One page keeps the footer: here one of the 24 that have it.
    lost = Counter(r["n_boilerplate_words"] for r in found)
    assert lost[41] == 23 and lost[0] == len(rows) - 23
    assert all(verdicts[100 + i]["kept"] == (verdicts[100 + i]["n_boilerplate_words"] == 0) for i in range(12))
    assert [verdicts[i]["base_failed"] for i in (302, 303)] == [True, True] and not verdicts[302]["kept"]
    assert quality.judge_quality(frame.limit(0), "doc_id", "source", "text").count() == 0


def plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [vectors[i] for i in order[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        members = {n: [v for v in vectors.values() if nearest(v)[1] == n] for n in range(len(centres))}
        centres = [[sum(x) // len(members[n]) for x in zip(*members[n])] if members[n] else c for n, c in enumerate(centres)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centres


def test_clusters_equal_plain_integer_ones(spark):
    rng = random.Random(2)
    vectors = {i: [rng.gauss(i % 5, 0.5) for _ in range(6)] for i in range(60)} | {i: [-1.5] * 6 for i in range(60, 70)}
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, [float("nan")] * 6), (904, [float("inf")] + [0.0] * 5), (905, [])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "i long, v array<double>").repartition(7)
    ready = centroids.integer_vectors(frame, "i", "v", 64, 6)
    scaled = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    for k, rounds in ((5, 3), (1, 1), (75, 1)):
        assigned, centres = centroids.cluster_vectors(ready, k, rounds)
        expected = plain_clusters(scaled, k, rounds)
        assert ({r["id"]: (r["cluster"], r["distance"]) for r in assigned.collect()}, centres) == expected
    assert centroids.cluster_vectors(ready.limit(0), 3, 1)[0].count() == 0


def test_components_too_large_for_exact_distances_are_refused(spark):
    frame = spark.createDataFrame([(1, [2.0 ** 22, 0.0]), (2, [-2.0 ** 22, 1.0])], "i long, v array<double>")
    assigned, _ = centroids.cluster_vectors(centroids.integer_vectors(frame, "i", "v", 64, 2), 1, 0)
    assert max(r["distance"] for r in assigned.collect()) == (2 ** 29) ** 2 + 64 ** 2
    with pytest.raises(Exception, match="too large"):
        centroids.integer_vectors(spark.createDataFrame([(1, [1e300, 0.0])], "i long, v array<double>"), "i", "v", 64, 2).collect()


def test_embeddings_without_vectors_give_no_rows(spark, scratch):
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert centroids.cluster_embeddings(spark, scratch).count() == 0
