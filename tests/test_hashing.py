"""Hashed term counts agree with a plain MurmurHash3 x86_32 computation, and
TF-IDF weights agree with a hand computation."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from tessera.functions.hashing import hashed_counts, vector_entries


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    h = seed & mask
    n_blocks = len(data) // 4
    for i in range(n_blocks):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[4 * n_blocks:]
    k = 0
    for shift, b in enumerate(tail):
        k ^= b << (8 * shift)
    if tail:
        h ^= rotl((k * c1) & mask, 15) * c2 & mask
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_bucket_counts_match_plain_murmur3(spark):
    docs = [(1, ["free", "call", "free", "a", "ab", "abc", "abcd", "abcde"]), (2, []),
            (3, ["café", "中文", "😀", ""]), (4, ["x"] * 5)]
    df = spark.createDataFrame(docs, "id long, toks array<string>")
    got = {(r["id"], r["bucket"]): r["count"] for r in hashed_counts(df, "toks", 1000, ["id"]).collect()}
    want = Counter()
    for doc_id, toks in docs:
        for t in toks:
            want[(doc_id, murmur3_x86_32(t.encode("utf-8")) % 1000)] += 1
    assert got == dict(want)


def test_terms_are_hashed_once(spark):
    df = spark.createDataFrame([(1, "a b")], "id long, t string").select("id", F.split("t", " ").alias("toks"))
    plan = hashed_counts(df, "toks", 1000, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("UDF(") == 1


def test_rows_without_terms_have_no_counts_and_repeated_ids_stay_apart(spark):
    df = spark.createDataFrame([(1, []), (None, ["x", "x"]), (2, ["x"]), (2, ["x", "y"]), (2, [])],
                               "id long, toks array<string>")
    x, y = (murmur3_x86_32(t) % 1000 for t in (b"x", b"y"))
    got = Counter(map(tuple, hashed_counts(df, "toks", 1000, ["id"]).collect()))
    assert got == Counter([(None, x, 2), (2, x, 1), (2, x, 1), (2, y, 1)])


def test_vector_entries_for_dense_and_sparse(spark):
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(1, Vectors.dense([0.0, 2.0])), (2, Vectors.sparse(5, [1, 3], [4.0, 5.0]))],
                               ["id", "v"])
    rows = {r["id"]: [(e["index"], e["value"]) for e in r["e"]] for r in vector_entries(df, "v", "e").collect()}
    assert rows == {1: [(0, 0.0), (1, 2.0)], 2: [(1, 4.0), (3, 5.0)]}


def test_tf_idf_by_hand(spark, tmp_path):
    from tessera.plans.messages import message_tf_idf
    # Made-up messages; id 2 appears twice, so it counts as two documents.
    rows = [(1, "ham", "free call now", 0.1), (2, "spam", "free free win", 0.9), (2, "spam", "free free win", 0.9),
            (3, "ham", "", 0.2)]
    spark.createDataFrame(rows, "message_id long, label string, text string, filter_score double").write.parquet(
        str(tmp_path / "messages.parquet"))
    got = {(r["message_id"], r["bucket"]): (r["tf"], r["idf"]) for r in message_tf_idf(spark, str(tmp_path)).collect()}
    n = 4
    df_count = Counter()
    for _, _, text, _ in rows:
        for b in {murmur3_x86_32(t.encode()) % 2000 for t in text.split()}:
            df_count[b] += 1
    want = {}
    for mid, _, text, _ in rows:
        for b, c in Counter(murmur3_x86_32(t.encode()) % 2000 for t in text.split()).items():
            want[(mid, b)] = (c, math.log((n + 1) / (df_count[b] + 1)))
    assert got.keys() == want.keys()
    for key, (tf, idf) in want.items():
        assert got[key][0] == tf and abs(got[key][1] - idf) < 1e-12
