"""Whole results of the text-corpus jobs against plain loops. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tessera.llm import imatch, lines

ODD = [None, "", " \n ", "One", "ΣΑΣ naïve　café", "tab\tand\x0bfeed", "x" * 3000]


def saved(spark, rows: list[tuple], schema: str, folder: str) -> str:
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random texts that share common words, with copies and edited copies, and odd ones."""
    rng = random.Random(8)
    plain = [" ".join(["the", "of", *(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(5, 90)))]) for _ in range(150)]
    edited = [t.replace("the", "The", 1) if i % 2 else f"{t} more" for i, t in enumerate(plain[:50])]
    return [*plain, *edited, *ODD, *plain[:10], plain[3]]


def test_fingerprints_hash_each_subset_of_the_lexicon(spark, texts, scratch):
    found = {r["doc_id"]: r for r in imatch.fingerprint_documents(
        spark, saved(spark, list(enumerate(texts)), "doc_id long, text string", scratch)).collect()}
    terms = [set(imatch.TERM.findall((t or "").lower())) for t in texts]
    shares = Counter(t for some in terms for t in some)
    low, high = (share * len(texts) for share in imatch.DOCUMENT_SHARE)
    lexicon = {t for t, n in shares.items() if low <= n <= high}
    assert "the" not in lexicon and "w5" in lexicon

    def printed(own: set[str]) -> str:
        hashes = sorted(xxhash.xxh64_intdigest(t) for t in own)
        out = []
        for salt, limit in zip(map(int, imatch._SALTS), map(int, imatch._LIMITS)):
            kept = [h for h in hashes if h * salt % (1 << 64) >> 32 < limit]
            joined = b"".join(h.to_bytes(8, "little") for h in kept)
            out.append(xxhash.xxh32_intdigest(joined) % 65535 + 1 if kept else 0)
        return np.array(out, "<u2").tobytes().hex()

    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        if len(terms[i] & lexicon) * 2 >= len(terms[i]):
            assert found[i]["fingerprint"] == printed(terms[i] & lexicon)


def test_boilerplate_lines_equal_plain_counts(spark, scratch):
    rng = random.Random(9)
    common = ["Menu", " Share this ", "All rights are reserved by the owner.", "Log in", ""]
    page = lambda i: "\n".join(rng.choice(common) if rng.random() < 0.3 else f"line {rng.randrange(3000)} of a page" for _ in range(8))
    rows = [(i, page(i), rng.choice(["a", "a", "a", "b", None])) for i in range(900)]
    rows += [(900 + i, rows[0][1], rows[0][2]) for i in range(30)] + [(930 + i, t, "a") for i, t in enumerate(ODD)]
    found = {r["doc_id"]: r for r in lines.clean_documents(
        spark, saved(spark, rows, "doc_id long, text string, source string", scratch)).collect()}
    pages, holders = defaultdict(set), defaultdict(set)
    for _, text, site in rows:
        pages[site].add(text)
        for line in (text or "").split("\n"):
            if line.strip(" "):
                holders[site, line.strip(" ")].add(text)

    def is_boilerplate(site: str | None, line: str) -> bool:
        n = len(holders[site, line])
        return n >= lines.LEAST_PAGES and n > len(pages[site]) * (lines.LONG_RATIO if len(line) >= lines.LONG_CHARS else lines.RATIO)

    keepers = defaultdict(set)
    for doc_id, text, site in rows:
        before, after = (text or "").split("\n"), (found[doc_id]["text"] or "").split("\n")
        assert (found[doc_id]["text"] is None) == (text is None)
        gone = Counter(before) - Counter(after)
        assert found[doc_id]["lines_dropped"] == gone.total() or not found[doc_id]["text"]
        assert all(is_boilerplate(site, line.strip(" ")) for line in gone if line.strip(" "))
        for line in after:
            if is_boilerplate(site, line.strip(" ")):
                keepers[site, line.strip(" ")].add(text)
    dropped = [key for key in holders if is_boilerplate(*key)]
    assert len(dropped) > 10 and all(len(keepers[key]) == 1 for key in dropped)
