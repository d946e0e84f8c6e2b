"""Token files, packing, archives and vector search against round trips and brute
force. All rows are made up for the tests."""

from __future__ import annotations

import bisect
import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import packing, search, token_files, warc
from tessera.llm.tokenize import END_ID, WordTokenizer, tokenizer_file
from tessera.session import materialize

TEXTS = ["It's a  test,\n\n\twith   odd spaces ", "", None, "naïve café — 12,345 ΣΑΣ", "x" * 5000, "<|endoftext|> \n \n a", " b  ",
         "a b   c　d", "word " * 9000, "repeated text", "repeated text"]


def direct_ids(name: str) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, END_ID], "<u4") for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", 0, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, start string").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_as_whole_texts_do(name):
    encoded = WordTokenizer(tokenizer_file(name)).encode(TEXTS)
    assert encoded == [ids.tobytes() for ids in direct_ids(name)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_need_only_the_merges(name):
    """Latin words get the same ids without the library's slower way from text to ids."""
    draw = random.Random(5)
    texts = ["".join(draw.choices("'sreTvtldmSREaZé1 2!.\xe0ßÿ<|>", k=60)) for _ in range(2000)] + ["<|endoftext|> it'S !'s ''ll x're"]
    whole = Tokenizer.from_str(tokenizer_file(name))
    whole.encode_special_tokens = True
    words = WordTokenizer(tokenizer_file(name))
    words.known.tokenizer = None
    texts = [" ".join(t.split()) for t in texts]
    assert words.encode(texts) == [np.array([*whole.encode(t, add_special_tokens=False).ids, END_ID], "<u4").tobytes() for t in texts]


def test_any_token_is_read_alone():
    ids = np.random.default_rng(2).choice([3, 255, 256, 50_000, 70_000, 2**32 - 1], 3000).astype(np.uint32)
    file = token_files.TokenFile.from_bytes(token_files.TokenFile.of([7, 8], [ids[:10], ids[10:]]).to_bytes())
    assert np.array_equal(file.tokens(), ids)
    assert [file.token(i) for i in range(len(ids))] == ids.tolist()
    assert len(token_files.TokenFile.from_bytes(token_files.TokenFile.of([], []).to_bytes()).tokens()) == 0


def test_documents_come_back_from_token_files(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = sorted(map(tuple, token_files.tokenize_documents(spark, scratch, folder=f"{scratch}/tokens").collect()))
    expected, start = [], 0
    for i, ids in enumerate(direct_ids("byte_bpe_50k.json")):
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == expected


def test_texts_without_an_id_end_the_token_files(spark, scratch):
    rows = [(None, "no id"), (5, "five"), (None, "none either"), (2, "two")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = token_files.tokenize_documents(spark, scratch, folder=f"{scratch}/tokens").orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [2, 5, None, None]


def test_pieces_fill_windows(spark, docs):
    rows = packing.pack_texts(docs).toPandas().sort_values(["sequence_id", "offset"])
    ids = direct_ids("word_bpe_49k.json")
    assert all(zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in rows.itertuples())
    assert rows.groupby("doc_id")["length"].sum().tolist() == [len(i) for i in ids]
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= packing.WINDOW
    assert packing.pack_texts(docs.limit(0)).count() == 0


def test_texts_of_half_a_window_are_cut_to_fill_it(spark):
    texts = [" ".join(f"{(i * 7 + k) % 10}" for k in range(2100)) for i in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_texts(frame).toPandas().sort_values(["sequence_id", "offset"])
    encoded = WordTokenizer(tokenizer_file("word_bpe_49k.json")).encode(texts)
    assert packing.WINDOW / 2 < len(encoded[0]) / 4 < packing.WINDOW * 0.6
    assert all(zlib.crc32(encoded[r.doc_id][4 * r.start:4 * (r.start + r.length)]) == r.ids_crc32 for r in rows.itertuples())
    assert rows.groupby("doc_id")["length"].sum().tolist() == [len(e) // 4 for e in encoded]
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= packing.WINDOW
    assert rows["sequence_id"].nunique() == rows["sequence_id"].max() + 1 <= -(-sum(map(len, encoded)) // 4 // packing.WINDOW) + 1


def test_plans_place_every_piece_once_with_little_padding():
    rng = np.random.default_rng(3)
    lengths = np.minimum(1024, rng.lognormal(4.5, 1, 20_000).astype(int) + 1)
    histogram = np.bincount(lengths, minlength=1025)
    plan = packing.plan_windows(histogram)
    placed = np.zeros(1025, int)
    filled: dict[int, int] = {}
    for c, first, repeats, window, _ in plan:
        assert first == placed[c]
        placed[c] += repeats
        for w in range(window, window + repeats):
            filled[w] = filled.get(w, 0) + c
    assert np.array_equal(placed, histogram) and max(filled.values()) <= 1024
    assert lengths.sum() / (1024 * len(filled)) > 0.995


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(4)
    for k in (0, 1, 2, 3, 7, 16):
        runs = [sorted(str(rng.randrange(50)) for _ in range(rng.randrange(20))) for _ in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(sum(runs, []))


def test_equal_payloads_are_stored_once(spark, scratch):
    body = "<p>é" + "text " * 40
    rows = [(5, "http://B.example/x", body), (3, "http://a.example/y?q=1", body), (9, "http://b.example/x", body), (1, None, "short"),
            (2, "not a url\r\nX: 1", "short"), (4, "http://[bad", None), (None, "http://a.example/", body)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(f"{scratch}/pages.parquet")
    found = warc.archive_pages(spark, scratch, f"{scratch}/archive").orderBy("index_part", "index_row").collect()
    keys = [(r["url_key"], r["captured_at"]) for r in found]
    assert keys == sorted(keys)
    by_id = {r["page_id"]: r for r in found}
    assert {i: r["refers_to"] for i, r in by_id.items()} == {1: None, 2: None, 3: None, 4: None, 5: 3, 9: 3, None: None}
    assert all(by_id[i]["payload_digest"] == hashlib.sha256((h or "").encode()).hexdigest()
               and by_id[i]["payload_bytes"] == len((h or "").encode()) for i, _, h in rows)
    assert warc.merged_index(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch), scratch).count() == 0


def test_search_finds_the_highest_products(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(0, 1, 8).round(1).tolist() for i in range(300)} | {i: [1.0] * 8 for i in range(300, 340)}
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (904, []), (905, [9.0] * 12), (None, [1.0])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "id long, v array<double>").repartition(5)
    scaled = search.scaled_vectors(frame, "id", "v", 256)
    found = search.top_k(scaled, scaled.filter("id % 50 = 0"), 5).collect()
    known = {i: np.floor(256 * np.array(v)).astype(int) for i, v in [*vectors.items(), (904, []), (905, [9.0] * 12)]}
    product = lambda a, b: int(np.dot(a[:min(len(a), len(b))], b[:min(len(a), len(b))]))
    for q in range(0, 340, 50):
        best = sorted((-product(known[q], v), i) for i, v in known.items() if i != q)[:5]
        assert [(-r["score"], r["id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == best


def test_large_components_keep_their_exact_products(spark):
    rows = [(0, [2.0 ** 21, 1.0]), (1, [2.0 ** 21, 0.0]), (2, [2.0 ** 22, 0.0]), (3, [-2.0 ** 40, 2.0 ** 40])]
    scaled = search.scaled_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", 256)
    found = search.top_k(scaled, scaled.filter("id = 0"), 2).collect()
    assert [(r["id"], r["score"]) for r in found] == [(2, 2 ** 59), (1, 2 ** 58)]
    with pytest.raises(Exception, match="too large"):
        search.top_k(scaled, scaled.filter("id = 3"), 4).collect()


def test_only_the_querys_own_row_is_left_out(spark):
    rows = [(0, [1.0]), (0, [1.0]), (0, [3.0]), (1, [1.0]), (2, [0.0])]
    scaled = search.scaled_vectors(spark.createDataFrame(rows, "id long, v array<double>").repartition(3), "id", "v", 1)
    found = search.top_k(scaled, scaled.filter("id = 0"), 3).orderBy("rank").collect()
    assert [(r["id"], r["score"]) for r in found] == [(0, 3), (0, 1), (1, 1)]


def test_index_sample_does_not_grow_with_runs_or_lines(spark):
    runs = lambda n_runs, length: spark.range(n_runs).select(
        F.transform(F.sequence(F.lit(1), F.lit(length)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256)).alias("lines"))
    for n_runs, length in ((10, 4000), (200, 200), (200, 2000)):
        table = runs(n_runs, length)
        splitters = warc.index_splitters(table, range_lines=1000, max_ranges=20)
        assert len(splitters) == 19 and splitters == sorted(splitters)
        lines = sorted(r[0] for r in table.select(F.explode("lines")).collect())
        cuts = [0, *(bisect.bisect_left(lines, s) for s in splitters), len(lines)]
        assert max(b - a for a, b in zip(cuts, cuts[1:])) < 3 * len(lines) / 20
    assert warc.index_splitters(runs(1, 5)) == warc.index_splitters(runs(1, 5).limit(0)) == []
