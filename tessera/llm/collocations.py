"""Phrases whose words keep company far more often than they appear apart.

Texts are read once and kept as arrays of word hashes. A phrase can only be frequent if
all phrases inside it are, so for two, three and four words in turn, windows over likely
phrases are added up under short hashes, and those that reach the least count are marked
in a bit table of fixed size. Such sums are never too low, so no frequent phrase is
missed. From every position the longest phrase that remains is sent to the task that has
its first two words. There double-array tries of bounded size hold the phrases, and numpy
walks them from all these positions at once and counts exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.llm.tries import PhraseTrie
from tessera.session import materialize
from tessera.sources.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one has this percentage of its occurrences.
ABSORBED_PERCENT = 80
TOP = 2000
SCORE_SCALE = 2_000_000
#: Different positions' phrases that fill a trie. Those with the same first two words stay together.
TRIE_PHRASES = 500_000
#: Words whose counts are added up before they are sent, and words in one stored text.
CHUNK_WORDS, TEXT_WORDS = 1_000_000, 250_000
TABLE_BITS = 27

#: Lower-cases A-Z and puts a byte that UTF-8 never has where a phrase must end.
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"\xff" * 10)
_END = b"\xff"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PHRASE = [f"w{i}" for i in range(LONGEST)]


class _Chunk:
    """Words of one language: the distinct ones, and the text as their numbers."""

    def __init__(self) -> None:
        self.number: defaultdict[bytes, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str) -> None:
        words = text.encode().translate(_FOLDED).replace(_END, b" \xff ").split()
        words.append(_END)
        self.texts.append(np.fromiter(map(self.number.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def rows(self, lang: str) -> Iterator[pa.RecordBatch]:
        """The texts as word hashes, zeros between phrases, and the count of every word."""
        seed = xxhash.xxh32_intdigest(lang)
        words = list(self.number)
        hashes = np.fromiter((0 if w == _END else xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64,
                             len(words)).view(np.int64)
        ends = np.cumsum([len(t) for t in self.texts])
        cuts = np.flatnonzero(np.diff(ends // TEXT_WORDS, prepend=0)) + 1
        counts = np.zeros(len(words), np.int64)
        for start, end in zip([0, *cuts], [*cuts, len(self.texts)]):
            if start < end:
                text = np.concatenate(self.texts[start:end])
                counts += np.bincount(text, minlength=len(words))
                yield _batch(1, lang=[lang], text=[hashes[text].tobytes()])
        counts[self.number[_END]] = 0
        for start in range(0, len(words), 50_000):
            at = start + np.flatnonzero(counts[start:start + 50_000])
            yield _batch(len(at), lang=[lang] * len(at), word=[words[i].decode() for i in at], key=hashes[at], n=counts[at])


_HASHED = pa.schema([("lang", pa.string()), ("text", pa.binary()), ("word", pa.string()), ("key", pa.int64()), ("n", pa.int64())])


def _batch(size: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
                                       for f in _HASHED], schema=_HASHED)


def hashed_texts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Two kinds of rows: (lang, text) with many texts' words as 64-bit hashes, and
    (lang, word, key, n) with the counts of the words in them. The language is part of
    a hash, so languages never mix. Null texts hold no words; null languages are ``und``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: defaultdict[str, _Chunk] = defaultdict(_Chunk)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                chunks[lang].add(text.as_py())
                if chunks[lang].size >= CHUNK_WORDS or len(chunks) > 16:
                    yield from chunks.pop(lang).rows(lang)
        for lang, chunk in chunks.items():
            yield from chunk.rows(lang)

    return docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")
                       ).mapInArrow(hashed, "lang string, text binary, word string, key long, n long")


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Send rows that hold many words to the workers a few at a time: each executor core needs three times a batch."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "4m")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _words_table(words: DataFrame) -> np.ndarray:
    """A bit table with the bits of all ``key`` values set."""
    bit = F.col("key").bitwiseAND((1 << TABLE_BITS) - 1)
    rows = (words.groupBy(F.shiftright(bit, 15).alias("part"))
            .agg(F.bitmap_construct_agg(bit.bitwiseAND(32767)).alias("bits")).toArrow())
    table = np.zeros((1 << (TABLE_BITS - 15), 4096), np.uint8)
    for part, bits in zip(rows["part"].to_pylist(), rows["bits"].to_pylist()):
        table[part] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _is_marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = keys & np.uint64((1 << TABLE_BITS) - 1)
    return (table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _likely_windows(text: np.ndarray, table: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: where windows start whose parts are all marked, and the windows' keys."""
    words, at = text.view(np.uint64), np.flatnonzero(text)
    keys = words[at]
    yield at, keys
    for length in range(2, longest + 1):
        at = at[_is_marked(table, keys)]
        at = at[:-1][np.diff(at) == 1]
        keys = words[at]
        for i in range(1, length):
            keys = keys * _MIX + words[at + i]
            keys ^= keys >> np.uint64(29)
        yield at, keys


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for text in batch["text"]:
            yield np.frombuffer(text.as_buffer(), np.int64)


def _mark_windows(texts: DataFrame, table: np.ndarray, length: int, least: int) -> None:
    """Mark the windows of ``length`` words that can have ``least`` occurrences.

    Windows are counted under 5 bits more than the table has. Each part of the table
    has its own counters, a fixed number, and goes to one task with what all texts add to it."""
    shared = texts.sparkSession.sparkContext.broadcast(table)
    part_bits = TABLE_BITS - 8
    small = np.min_scalar_type(2 * least)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in _texts(batches):
            *_, (_, keys) = _likely_windows(text, shared.value, length)
            counters = (keys & np.uint64((1 << TABLE_BITS) - 1)) << np.uint64(5) | keys >> np.uint64(59)
            counters, n = np.unique(counters, return_counts=True)
            part = (counters >> np.uint64(part_bits + 5)).astype(np.int64)
            ends = np.searchsorted(part, np.arange(257))
            rows = [(p, counters[a:b].astype("<u4").tobytes(), np.minimum(n[a:b], least).astype(small).tobytes())
                    for p, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "counters", "n"])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = None, np.zeros(1 << (part_bits + 5), small)

        def bits() -> pa.RecordBatch:
            found = np.packbits((sums.reshape(-1, 32) >= least).any(axis=1), bitorder="little")
            return pa.RecordBatch.from_arrays([pa.array([current]), pa.array([found.tobytes()])], ["part", "bits"])

        for batch in batches:
            for part, counters, n in zip(*(batch[c] for c in ("part", "counters", "n"))):
                if part.as_py() != current:
                    if current is not None:
                        yield bits()
                    current = part.as_py()
                    sums[:] = 0
                at = np.frombuffer(counters.as_buffer(), "<u4") & np.uint32(len(sums) - 1)
                sums[at] = np.minimum(sums[at] + np.frombuffer(n.as_buffer(), small), least)
        if current is not None:
            yield bits()

    rows = (texts.select("text").mapInArrow(counted, "part long, counters binary, n binary")
            .repartition("part").sortWithinPartitions("part").mapInArrow(marked, "part long, bits binary").toArrow())
    shared.destroy()
    parts = table.reshape(256, -1)
    for part, bits in zip(rows["part"].to_pylist(), rows["bits"].to_pylist()):
        parts[part] |= np.frombuffer(bits, np.uint8)


def _likely_starts(texts: DataFrame, table: np.ndarray) -> DataFrame:
    """The longest likely phrase at every position of the texts, with its number of
    positions: (w0, w1, ..., n). Every frequent phrase begins one of these wherever it stands."""
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in _texts(batches):
            longest, key = np.zeros(len(text), np.int8), np.zeros(len(text), np.uint64)
            for length, (at, keys) in enumerate(_likely_windows(text, shared.value, LONGEST), 1):
                if length > 1:
                    marked = _is_marked(shared.value, keys)
                    longest[at[marked]], key[at[marked]] = length, keys[marked]
            starts = np.flatnonzero(longest)
            _, first, n = np.unique(key[starts], return_index=True, return_counts=True)
            starts = starts[first]
            words = [np.where(longest[starts] > i, text[np.minimum(starts + i, len(text) - 1)], 0) for i in range(LONGEST)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in [*words, n]], [*_PHRASE, "n"])

    return (texts.select("text").mapInArrow(found, ", ".join(f"{w} long" for w in [*_PHRASE, "n"]))
            .groupBy(*_PHRASE).agg(F.sum("n").alias("n")))


def _count_beginnings(rows: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All phrases of two words or more that begin the sorted ``rows``, and how often, if row i stands for ``n[i]``."""
    phrases, is_new = [], np.append(True, rows[1:, 0] != rows[:-1, 0])
    for length in range(2, LONGEST + 1):
        is_new[1:] |= rows[1:, length - 1] != rows[:-1, length - 1]
        phrases.append(rows[is_new & (rows[:, length - 1] != 0)])
        phrases[-1][:, length:] = 0
    trie = PhraseTrie(np.concatenate(phrases))
    text = np.pad(rows, ((0, 0), (0, 1))).ravel()
    return trie.phrases, trie.count(text, np.arange(len(rows)) * (LONGEST + 1), n)


def count_phrases(texts: DataFrame, words: DataFrame, least: int, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """All phrases of 2 to ``LONGEST`` words with at least ``least`` occurrences, and their
    exact number: (w0, w1, ..., n), 0 after the last word. Phrases that share their first two
    words are counted in one task by one trie, so the texts are not read again for each trie."""
    table = _words_table(words)
    for length in range(2, LONGEST + 1):
        _mark_windows(texts, table, length, least)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def frequent(rows: np.ndarray) -> pa.RecordBatch:
            phrases, n = _count_beginnings(rows[:, :-1], rows[:, -1])
            enough = n >= least
            return pa.RecordBatch.from_arrays([pa.array(c) for c in [*phrases[enough].T, n[enough]]], [*_PHRASE, "n"])

        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns], axis=1))
            size += len(held[-1])
            if size >= trie_phrases:
                rows = np.concatenate(held)
                cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1))
                if len(cuts):
                    yield frequent(rows[:cuts[-1] + 1])
                    rows = rows[cuts[-1] + 1:]
                held, size = [rows], len(rows)
        if size:
            yield frequent(np.concatenate(held))

    starts = _likely_starts(texts, table).repartition("w0", "w1").sortWithinPartitions(*_PHRASE)
    return materialize(starts.mapInArrow(counted, ", ".join(f"{w} long" for w in [*_PHRASE, "n"])), "phrase-counts")


def _exact(n: str) -> Column:
    return F.col(n).cast("decimal(20,0)")


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Rows (phrase, a, l, r, score) from (phrase, n) and the words' (phrase, n): the
    lowest of ``floor(scale * a / (l + r))`` over all cuts of a phrase in two, ties to the
    first cut. Phrases that a longer one absorbs are left out."""
    longer = phrases.filter(F.size("phrase") > 2)
    inside = F.flatten(F.transform(F.sequence(F.lit(2), F.size("phrase") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("phrase") - size + 1), lambda start: F.slice("phrase", start, size))))
    absorbing = (longer.select(F.explode(inside).alias("within"), "n").groupBy("within").agg(F.max("n").alias("longest")))
    kept = (phrases.join(absorbing, F.col("phrase") == F.col("within"), "left")
            .filter(F.col("longest").isNull() | (_exact("longest") * 100 < _exact("n") * ABSORBED_PERCENT)))
    known = phrases.union(words)
    cuts = kept.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut"))
    for name, part in (("l", F.slice("phrase", 1, F.col("cut"))), ("r", F.slice("phrase", F.col("cut") + 1, LONGEST))):
        cuts = cuts.withColumn("part", part).join(known.toDF("part", name), "part").drop("part")
    score = F.expr(f"cast(a as decimal(20,0)) * {SCORE_SCALE} div (cast(l as decimal(20,0)) + r)")
    return (cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least"))
            .select("phrase", "a", "least.l", "least.r", "least.score"))


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT,
                      top: int = TOP, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language by score: (lang, rank, phrase, a, l, r, n, score).
    ``a`` is the phrase's count, ``l`` and ``r`` those of its two parts, ``n`` all words of
    the language. An empty table, or one without a frequent phrase, gives no rows."""
    hashed = materialize(hashed_texts(docs, text_col, lang_col), "hashed-texts", compression="zstd")
    texts, counted = hashed.filter(F.col("text").isNotNull()), hashed.filter(F.col("word").isNotNull())
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n")).withColumnRenamed("lang", "of_lang")
    words = materialize(counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least), "words")
    with _small_batches(docs.sparkSession):
        counts = count_phrases(texts, words, least, trie_phrases)
    phrases = counts.select(F.array_remove(F.array(*_PHRASE), 0).alias("phrase"), "n")
    scored = materialize(score_phrases(phrases, words.select(F.array("key").alias("phrase"), "n")), "scored-phrases")
    spelled = (scored.select("*", F.posexplode("phrase").alias("position", "key")).join(words.select("lang", "word", "key"), "key")
               .groupBy("phrase", "a", "l", "r", "score", "lang")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "word"))), lambda w: w["word"]), " ")
                    .alias("text")))
    # Ranked within slices of a language first, so that no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("text")]
    slices = Window.partitionBy("lang", F.pmod(F.xxhash64("text"), F.lit(64))).orderBy(*order)
    ranked = (spelled.withColumn("rank", F.row_number().over(slices)).filter(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top))
    return (ranked.join(F.broadcast(totals), F.col("lang") == F.col("of_lang"))
            .select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))


def mine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
