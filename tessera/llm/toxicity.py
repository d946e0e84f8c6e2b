"""Toxicity scores from subword-bag embeddings under a linear softmax.

A word's vector is the mean of the vectors of its character n-grams and of the
word itself, a passage's vector the mean of its words' vectors, and a two-class
softmax reads it. Embeddings and softmax weights are learned together in numpy
on a bounded sample of labelled texts. As words share n-grams, a misspelling
never seen in training still lands near the words it resembles.

A text scores as its worst passage, so an insult weighs as much in a long text
as in a short one. Null and empty texts, and texts without a letter, score 0.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DoubleType

from tessera.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
NGRAM_LENGTHS = (3, 4)
BUCKETS = 1 << 17
DIMENSIONS = 16
PASSAGE_WORDS = 2
#: The model learns from at most so many toxic and so many clean labelled texts.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 3000
#: Only texts of up to so many characters teach, and together they hold at most SAMPLE_CHARS. Texts are never cut.
TEXT_CHARS, SAMPLE_CHARS = 20_000, 9_000_000
EPOCHS = 50
#: Step sizes for the embeddings, the softmax weights and its offsets.
RATES = (300.0, 0.5, 0.2)
#: Training weighs both classes alike; scores assume this share of toxic texts.
TOXIC_SHARE = 0.25
THRESHOLD = 0.7
CACHED_WORDS = 150_000


def subwords(word: str) -> set[int]:
    """Buckets of the word and of its character n-grams, ``<`` and ``>`` marking its ends."""
    marked = f"<{word}>"
    parts = {marked}
    for n in NGRAM_LENGTHS:
        parts.update([marked[i:i + n] for i in range(len(marked) - n + 1)])
    return {h % BUCKETS for h in map(xxhash.xxh32_intdigest, parts)}


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class _Subwords:
    """The n-grams of every word of a vocabulary; a word's vector is the mean of theirs."""

    def __init__(self, words: list[str]):
        parts = [sorted(subwords(w)) for w in words]
        self.sizes = np.array([len(p) for p in parts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.buckets = np.fromiter((b for p in parts for b in p), np.int32, int(self.sizes.sum()))

    def means(self, values: np.ndarray) -> np.ndarray:
        """Mean of each word's ``values``, one number for each bucket."""
        return np.add.reduceat(values[self.buckets], self.starts) / self.sizes

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets of some words, the row of ``words`` each belongs to, and its share in the mean."""
        sizes = self.sizes[words]
        rows = np.repeat(np.arange(len(words)), sizes)
        within = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.buckets[self.starts[words][rows] + within], rows, (1 / sizes)[rows]


def _passages(words: np.ndarray) -> np.ndarray:
    """All runs of ``PASSAGE_WORDS`` words, overlapping; a shorter text is repeated to fill one."""
    return np.lib.stride_tricks.sliding_window_view(np.resize(words, max(len(words), PASSAGE_WORDS)), PASSAGE_WORDS)


class _WordScores(dict):
    """Mean weight of each word's n-grams; the first words met are kept."""

    def __init__(self, weights: list[float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        buckets = subwords(word)
        score = sum(map(self.weights.__getitem__, buckets)) / len(buckets)
        if len(self) < CACHED_WORDS:
            self[word] = score
        return score

    def __reduce__(self) -> tuple:
        return _WordScores, (self.weights,)


class ToxicityModel:
    """``weights`` holds each n-gram's share in the difference of the two softmax
    outputs and ``bias`` their offset; that is all that scoring needs."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.bias = bias
        self._words = _WordScores(weights.tolist())

    def score(self, text: str | None) -> float:
        """Probability that the text's worst passage is toxic."""
        words = words_of(text)
        if not words:
            return 0.0
        scores = np.fromiter(map(self._words.__getitem__, words), np.float64, len(words))
        if len(scores) < PASSAGE_WORDS:
            scores = np.resize(scores, PASSAGE_WORDS)
        logit = np.convolve(scores, np.full(PASSAGE_WORDS, 1 / PASSAGE_WORDS), "valid").max() + self.bias
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def fit(texts: list[str], labels: list[int], seed: int = 7) -> ToxicityModel:
    """Learn from texts labelled 1 (toxic) or 0. Without texts of both classes
    there is nothing to tell apart, and every text with words scores alike."""
    vocabulary: dict[str, int] = {}
    passages, classes = [], []
    for text, label in zip(texts, labels):
        words = [vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text)]
        if words:
            passages.append(_passages(np.array(words, np.int32)))
            classes.append(int(label))
    prior = float(np.log(TOXIC_SHARE / (1 - TOXIC_SHARE)))
    y = np.array(classes, int)
    if len(set(classes)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), prior)
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    outputs = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    ends = np.cumsum([len(p) for p in passages])
    passages, parts = np.concatenate(passages), _Subwords(list(vocabulary))
    share = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    parameters = [embeddings, outputs, bias]
    steps = [np.zeros_like(p) for p in parameters]
    for _ in range(EPOCHS):
        # All is linear up to the softmax, so one number for each word finds the worst passages; only these have gradients.
        margin = parts.means(embeddings @ (outputs[:, 1] - outputs[:, 0]))[passages].mean(axis=1) + (bias[1] - bias[0])
        worst = np.array([a + int(np.argmax(margin[a:b])) for a, b in zip([0, *ends[:-1]], ends)])
        miss = (1 / (1 + np.exp(-np.clip(margin[worst], -50, 50))) - y) * share
        d_logits = np.stack([-miss, miss], axis=1)
        buckets, rows, weight = parts.of(passages[worst].ravel())
        texts_of, weight = rows // PASSAGE_WORDS, (weight / PASSAGE_WORDS)[:, None]
        hidden, d_embeddings = np.zeros((len(y), DIMENSIONS)), np.zeros_like(embeddings)
        np.add.at(hidden, texts_of, embeddings[buckets] * weight)
        np.add.at(d_embeddings, buckets, ((d_logits @ outputs.T)[texts_of] * weight).astype(np.float32))
        for parameter, gradient, step, rate in zip(parameters, [d_embeddings, hidden.T @ d_logits, d_logits.sum(0)], steps, RATES):
            step *= 0.9
            step -= (rate * gradient).astype(np.float32)
            parameter += step
    return ToxicityModel(embeddings @ (outputs[:, 1] - outputs[:, 0]), float(bias[1] - bias[0]) + prior)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a third, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on whole texts that ``labels`` (doc_id, toxic) marks, but for held-out
    ones. The labels to learn from are drawn first, by a hash of their id, so that
    only a bounded number of ids meets the documents and only their texts leave
    them. Of documents that repeat an id, one text teaches."""
    usable = labels.filter(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    drawn = [usable.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
             for value, n in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))]
    so_far = F.sum(F.char_length("text")).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
            .filter(F.char_length("text") <= TEXT_CHARS)
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
            .withColumn("so_far", so_far).filter(F.col("so_far") <= SAMPLE_CHARS).toPandas().sort_values("doc_id"))
    return fit(rows["text"].tolist(), rows["toxic"].tolist())


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Column of scores between 0 and 1 for whole texts."""
    @F.pandas_udf(DoubleType())
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")
    return scores(text)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``THRESHOLD``, with all their columns."""
    return docs.filter(toxicity_score(train(docs, labels), F.col("text")) < THRESHOLD)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: score and the label it predicts."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
