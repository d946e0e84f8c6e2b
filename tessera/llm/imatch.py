"""I-Match fingerprints: hashes of a text's terms under randomised lexicons.

The lexicon holds the terms whose share of documents lies in a band: neither
everywhere nor almost nowhere. A fingerprint sorts a text's distinct lexicon
terms and hashes those that each of several random subsets of the lexicon keeps.
Subsets come in groups from dense to sparse: an edit changes most dense hashes
of a long text, while sparse ones still agree in proportion to the shared terms.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.neighbours import map_with_next
from tessera.sources.tables import read_table

TERM = re.compile(r"\w+")
#: Terms are counted in this many hash buckets, so the lexicon is a bitmap of fixed size.
BUCKETS = 1 << 22
#: Shares of documents between which a term belongs to the lexicon: idf from 3 to 6.9.
DOCUMENT_SHARE = (0.001, 0.05)
#: Shares of the lexicon that the subsets of each group keep, and subsets in a group.
KEPT, SUBSETS = (1 / 2, 1 / 8, 1 / 32, 1 / 128, 1 / 512), 16
CACHED_TERMS = 300_000

_SALTS = np.random.default_rng(11).integers(0, 1 << 63, len(KEPT) * SUBSETS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LIMITS = np.repeat(np.array([int(k * (1 << 32)) for k in KEPT], np.uint64), SUBSETS)


class _TermHashes(dict):
    def __missing__(self, term: str) -> int:
        value = xxhash.xxh64_intdigest(term)
        if len(self) < CACHED_TERMS:
            self[term] = value
        return value


_HASHES = _TermHashes()


def term_hashes(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's distinct lower-case terms."""
    terms = set(TERM.findall((text or "").lower()))
    return np.unique(np.fromiter(map(_HASHES.__getitem__, terms), np.uint64, len(terms)))


def build_lexicon(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Bitmap over the term buckets: which ones lie in the document-share band,
    counted over all documents. No documents: an empty lexicon."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(BUCKETS, np.int32), 0
        for batch in batches:
            for text in batch.column(0):
                counts[np.unique(term_hashes(text.as_py()) % np.uint64(BUCKETS)).astype(np.int64)] += 1
                n += 1
        used = np.flatnonzero(counts).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1), pa.int32()),
                                          pa.array(np.append(counts[used], n), pa.int32())], ["bucket", "n"])

    totals = (docs.select(F.col(text_col)).mapInArrow(count, "bucket int, n int")
              .groupBy("bucket").agg(F.sum("n").alias("n")))
    n_docs = F.lit(docs.count())
    low, high = DOCUMENT_SHARE
    kept = totals.filter((F.col("bucket") >= 0) & (F.col("n") >= n_docs * low) & (F.col("n") <= n_docs * high))
    lexicon = np.zeros(BUCKETS, bool)
    lexicon[kept.select("bucket").toPandas()["bucket"].to_numpy(np.int64)] = True
    return np.packbits(lexicon)


def fingerprint(text: str | None, lexicon: np.ndarray) -> np.ndarray:
    """One two-byte hash for each lexicon subset; 0 where it keeps none of the
    terms. A text of which the lexicon has less than a quarter is fingerprinted by all its terms."""
    terms = term_hashes(text)
    bucket = terms % np.uint64(BUCKETS)
    known = terms[(lexicon[(bucket >> np.uint64(3)).astype(np.int64)] >> (7 - (bucket & np.uint64(7))).astype(np.uint8)) & 1 == 1]
    terms = known if 4 * len(known) >= len(terms) else terms
    out = np.zeros(len(_SALTS), np.uint16)
    kept = (terms[:, None] * _SALTS[None, :]) >> np.uint64(32) < _LIMITS[None, :]
    for k in np.flatnonzero(kept.any(axis=0)):
        out[k] = xxhash.xxh32_intdigest(terms[kept[:, k]].tobytes()) % 65535 + 1
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal hashes among the subsets that keep a term of either text. It
    reads the sparsest group in which at least half of the subsets do, else the
    densest, and the groups sparser than it. Equal fingerprints: 1."""
    if np.array_equal(a, b):
        return 1.0
    a, b = a.reshape(len(KEPT), SUBSETS), b.reshape(len(KEPT), SUBSETS)
    told = ((a != 0) | (b != 0)).sum(axis=1)
    group = max([0, *np.flatnonzero(told >= SUBSETS // 2)])
    return float(((a[group:] == b[group:]) & (a[group:] != 0)).sum() / max(1, told[group:].sum()))


def edit(text: str, following: str) -> str:
    """The text with its last quarter replaced by the start of the one that follows."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy of it, with the likeness
    of the fingerprint to that of the copy and of the next document by id."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = build_lexicon(docs)
    prints: dict[str, np.ndarray] = {}

    def own(text: str) -> np.ndarray:
        if text not in prints:  # each text is wanted twice: for itself and for the one before
            while len(prints) > 1:
                prints.pop(next(iter(prints)))
            prints[text] = fingerprint(text, lexicon)
        return prints[text]

    def compare(doc_id: int | None, text: str, following: str) -> tuple:
        mine, edited = own(text), edit(text, following)
        changed = fingerprint(edited, lexicon)
        return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), mine.tobytes().hex(),
                changed.tobytes().hex(), likeness(mine, changed), likeness(mine, own(following)))

    return map_with_next(docs, "doc_id", "text", compare,
                         "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                         "edited_fingerprint string, near_edited double, near_next double")
