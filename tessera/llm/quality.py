"""Quality rules for documents, with lines that many pages of a host repeat.

Every text is measured once: words, symbols, repeated lines and repeated phrases,
and for each of its lines a hash of the normalised line and its words. Lines are then
counted over the distinct documents of their host. A line above the limits is
boilerplate there; a document that has lost most of its words to such lines is
rejected, as is one that fails the plain rules.

Copies of a text on a host count as one document, so copying a text doesn't condemn
its lines. Near copies do count; therefore each line stays in one document of its host.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.session import materialize
from tessera.sources.tables import read_table

#: Characters that are rare in prose.
SYMBOLS = b"#*$%&|<>"
_OTHER_BYTES = bytes(set(range(256)) - set(SYMBOLS))
_DIGITS = bytes.maketrans(b"123456789", b"000000000")
PHRASE_WORDS = 3
LEAST_WORDS = 50
MOST_REPEATED_SHARE = 0.5
#: A line is boilerplate on more than so many documents of a host and more than this share of them.
LINE_DOCUMENTS, LINE_SHARE = 9, 0.001
#: A document must keep this share of its words.
LEAST_KEPT_SHARE = 0.5

_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_LINES = "lines array<struct<line: long, words: int>>"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a phrase of ``PHRASE_WORDS`` words found twice or more. Phrases are told apart by 64-bit hashes."""
    n = len(words) - PHRASE_WORDS + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    phrases = hashes[:n]
    for i in range(1, PHRASE_WORDS):
        phrases = phrases * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    ordered = np.sort(phrases)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    found = np.isin(phrases, repeated)
    covered = np.zeros(len(words), bool)
    for i in range(PHRASE_WORDS):
        covered[i:i + n] |= found
    return int(covered.sum())


def line_hash(words: list[bytes]) -> int:
    """Signed 64-bit hash of a line in lower case, with single spaces and every digit alike."""
    normal = b" ".join(words).decode().lower().encode().translate(_DIGITS)
    return xxhash.xxh64_intdigest(normal) - (1 << 63)


def measure(text: str | None) -> tuple:
    """Words, characters in words, symbols, repeated lines and repeated words of a text
    (null: none), and its lines as {hash: words}. Words end at ASCII white space."""
    data = (text or "").encode()
    words: list[bytes] = []
    seen: set[bytes] = set()
    lines: Counter[int] = Counter()
    repeats = 0
    for line in data.split(b"\n"):
        of_line = line.split()
        if of_line:
            repeats += line in seen
            seen.add(line)
            words += of_line
            lines[line_hash(of_line)] += len(of_line)
    symbols = len(data.translate(None, _OTHER_BYTES))
    return len(words), len(b"".join(words).decode()), symbols, repeats, repeated_words(words), lines


def measured_documents(docs: DataFrame, id_col: str, host_col: str, text_col: str) -> DataFrame:
    """Rows (id, host, page, measures, lines), one for each document; ``page`` is a hash of the text."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"),
                       F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("page"), F.col(text_col).alias("text"))
    kept = StructType(rows.schema.fields[:3])
    schema = StructType([*kept, *StructType.fromDDL(f"{_MEASURES}, {_LINES}")])
    arrow = to_arrow_schema(schema)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *numbers, lines = zip(*(measure(text.as_py()) for text in batch["text"])) if batch.num_rows else [()] * 6
            lists = [[{"line": k, "words": n} for k, n in of_text.items()] for of_text in lines]
            columns = [*batch.columns[:3], *map(pa.array, numbers), pa.array(lists, arrow.field("lines").type)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return rows.mapInArrow(measured, schema)


def lost_words(measured: DataFrame, line_documents: int = LINE_DOCUMENTS, line_share: float = LINE_SHARE) -> DataFrame:
    """Rows (host, page, lost): the words that each distinct document of a host loses to
    lines found on more than ``line_documents`` of the host's documents and on more than
    ``line_share`` of them. Documents without a host form a host of their own."""
    pages = measured.select("host", "page", "lines").dropDuplicates(["host", "page"])
    lines = pages.select("host", "page", F.inline("lines"))
    hosts = pages.groupBy(F.col("host").alias("of_host")).agg(F.count(F.lit(1)).alias("pages"))
    counted = (lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"), F.min("page").alias("keeper"))
               .filter(F.col("n") > line_documents))
    # Written first, so that Spark knows its size and sends it to the lines while it is small.
    common = materialize(counted.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
                         .filter(F.col("n") > line_share * F.col("pages"))
                         .select("of_host", F.col("line").alias("common"), "keeper"), "common-lines")
    found = lines.join(common, (F.col("line") == F.col("common")) & F.col("host").eqNullSafe(F.col("of_host"))
                       & (F.col("page") != F.col("keeper")))
    return found.groupBy("host", "page").agg(F.sum("words").alias("lost"))


def judge_quality(docs: DataFrame, id_col: str, host_col: str, text_col: str, least_words: int = LEAST_WORDS,
                  least_kept_share: float = LEAST_KEPT_SHARE, **limits) -> DataFrame:
    """For each row of ``docs``: (id, measures, lost, base_failed, kept). ``base_failed`` marks
    documents with few words or mostly repeated ones; ``kept`` is false for these and for
    documents that keep less than ``least_kept_share`` of their words. ``limits`` go to
    :func:`lost_words`. Ids play no part, so null and repeated ones are fine."""
    measured = materialize(measured_documents(docs, id_col, host_col, text_col), "measured")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > MOST_REPEATED_SHARE * F.col("n_words"))
    lost = materialize(lost_words(measured, **limits).toDF("of_host", "of_page", "lost"), "lost-words")
    lost_here = F.coalesce("lost", F.lit(0))
    return (measured.drop("lines")
            .join(lost, (F.col("page") == F.col("of_page")) & F.col("host").eqNullSafe(F.col("of_host")), "left")
            .select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", lost_here.alias("lost"),
                    failed.alias("base_failed"),
                    (~failed & (F.col("n_words") - lost_here >= least_kept_share * F.col("n_words"))).alias("kept")))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with its source as the host."""
    docs = read_table(spark, data_dir, "documents")
    return judge_quality(docs, "doc_id", "source", "text").withColumnsRenamed({"id": "doc_id", "lost": "n_boilerplate_words"})
