"""Labelled short messages: lines, words, tokens, hashed and weighted term
counts, vocabularies, character bigrams, word vectors and slices.

Rows of ``messages`` that share a ``message_id`` are copies; jobs that
describe messages use each id once, jobs that count documents count every
row."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.functions.hashing import hashed_counts
from tessera.functions.text import char_bigrams, line_words, split_lines, tokenize_lower
from tessera.operators.sequence import slice_contents, with_slices
from tessera.operators.word_vectors import mean_vectors, word_vectors
from tessera.session import scratch_path
from tessera.sources.tables import read_table

DEFAULT_VOCABULARY = ["free", "call", "now", "you", "win"]


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message id once (its rows are copies)."""
    return messages(spark, data_dir).dropDuplicates(["message_id"])


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every single-space-separated word over all lines of all
    rows; counting combines map-side, so frequent words do not skew."""
    words = messages(spark, data_dir).select(F.explode(line_words("text")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def message_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    m = distinct_messages(spark, data_dir).select("message_id", F.posexplode(split_lines("text")))
    return m.select("message_id", F.col("pos").cast("int").alias("line_index"), F.col("col").alias("line"))


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_messages(spark, data_dir).select("message_id", tokenize_lower("text").alias("tokens"))


def message_hashed_term_counts(spark: SparkSession, data_dir: str, num_features: int = 1000) -> DataFrame:
    return hashed_counts(message_tokens(spark, data_dir), "tokens", num_features, ["message_id"])


def _multiplicities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message id once with its text and the number of rows carrying it."""
    return messages(spark, data_dir).groupBy("message_id").agg(
        F.first("text").alias("text"), F.count(F.lit(1)).alias("_rows"))


def message_tf_idf(spark: SparkSession, data_dir: str, num_features: int = 2000) -> DataFrame:
    """Hashed term counts weighted by ln((N + 1) / (df + 1)) where every row is
    a document. The document-frequency table has at most ``num_features``
    rows, which bounds the broadcast that joins it back."""
    docs = _multiplicities(spark, data_dir).select("message_id", "_rows", tokenize_lower("text").alias("tokens"))
    counts = hashed_counts(docs, "tokens", num_features, ["message_id", "_rows"])
    n_docs = messages(spark, data_dir).agg(F.count(F.lit(1))).scalar()
    df_table = counts.groupBy("bucket").agg(F.sum("_rows").alias("_df"))
    idf = df_table.select("bucket", F.ln((n_docs + 1) / (F.col("_df") + 1)).alias("idf"))
    out = counts.join(F.broadcast(idf), "bucket")
    return out.select("message_id", "bucket", F.col("count").alias("tf"), "idf",
                      (F.col("count") * F.col("idf")).alias("tf_idf"))


def learned_vocabulary(spark: SparkSession, data_dir: str, vocab_size: int = 5, min_df: int = 2) -> DataFrame:
    """The ``vocab_size`` most frequent tokens among those in at least
    ``min_df`` rows, ranked by total occurrences then term: (term, term_index).
    Ranking is a top-k, so only ``vocab_size`` rows are ever sorted globally."""
    docs = _multiplicities(spark, data_dir).select("message_id", "_rows", F.explode(tokenize_lower("text")).alias("term"))
    per_doc = docs.groupBy("message_id", "_rows", "term").agg(F.count(F.lit(1)).alias("_c"))
    stats = per_doc.groupBy("term").agg(F.sum("_rows").alias("_df"), F.sum(F.col("_c") * F.col("_rows")).alias("_tot"))
    top = stats.where(F.col("_df") >= min_df).orderBy(F.desc("_tot"), F.asc("term")).limit(vocab_size)
    return top.select("term", (F.row_number().over(Window.orderBy(F.desc("_tot"), F.asc("term"))) - 1)
                      .cast("int").alias("term_index"))


def _term_counts(spark: SparkSession, data_dir: str, vocabulary: DataFrame) -> DataFrame:
    toks = message_tokens(spark, data_dir).select("message_id", F.explode("tokens").alias("term"))
    hits = toks.join(F.broadcast(vocabulary), "term")
    return hits.groupBy("message_id", "term", "term_index").agg(F.count(F.lit(1)).alias("count"))


def keep_vocabulary(vocab: DataFrame, vocab_dir: str) -> DataFrame:
    """Write the vocabulary table (term, term_index) and a
    ``CountVectorizerModel`` over the same terms for reuse on new text;
    returns the table read back."""
    vocab.write.mode("errorifexists").parquet(f"{vocab_dir}/terms")
    kept = vocab.sparkSession.read.parquet(f"{vocab_dir}/terms")
    terms = [r["term"] for r in kept.orderBy("term_index").collect()]
    CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="counts").save(
        f"{vocab_dir}/model")
    return kept


def message_vocabulary_counts(spark: SparkSession, data_dir: str, vocab_size: int = 5, min_df: int = 2,
                              vocab_dir: str | None = None) -> DataFrame:
    """Counts of the learned vocabulary's terms in each message. The
    vocabulary has ``vocab_size`` rows, a proven bound for its broadcast; it
    is kept under ``vocab_dir`` with its term indices."""
    vocab = keep_vocabulary(learned_vocabulary(spark, data_dir, vocab_size, min_df),
                            vocab_dir or scratch_path(spark, "vocabulary"))
    return _term_counts(spark, data_dir, vocab).select("message_id", "term", "term_index", "count")


def message_fixed_vocab_counts(spark: SparkSession, data_dir: str,
                               vocabulary: list[str] | None = None) -> DataFrame:
    """Counts of a caller-given vocabulary's terms in each message."""
    vocab = vocabulary or DEFAULT_VOCABULARY
    vdf = spark.createDataFrame([(t, i) for i, t in enumerate(vocab)], "term string, term_index int")
    return _term_counts(spark, data_dir, vdf).select("message_id", "term", "term_index", "count")


def message_char_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_messages(spark, data_dir).select("message_id", char_bigrams("text").alias("bigrams"))


def message_bigram_features(spark: SparkSession, data_dir: str, num_features: int = 1000) -> DataFrame:
    return hashed_counts(message_char_bigrams(spark, data_dir), "bigrams", num_features, ["message_id"])


def message_word2vec(spark: SparkSession, data_dir: str, vector_size: int = 3, distance: int = 5) -> DataFrame:
    """Each message as the mean of its tokens' word vectors, learned from which tokens stand
    within ``distance`` of each other in all messages (zeros for a message without tokens)."""
    tokens = message_tokens(spark, data_dir)
    vectors = word_vectors(tokens, "tokens", vector_size, distance)
    return mean_vectors(tokens, "message_id", "tokens", vectors, vector_size)


def message_id_slices(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Ordered message ids (repeats kept) cut into ``k`` consecutive slices."""
    return slice_contents(messages(spark, data_dir).select("message_id"), "message_id", k, "slice", "ids", "size")


def message_slice_members(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The slices of the ordered message ids in long form: slice, index in it and id."""
    return with_slices(messages(spark, data_dir).select("message_id"), ["message_id"], k).select(
        "slice", F.col("j").alias("index"), "message_id")


_WORDS_SQL = """
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM messages),
words AS (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                             ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM lines)
"""

BATCH_WORD_COUNT_SQL = _WORDS_SQL + "SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word"

MESSAGE_LINES_SQL = """
WITH d AS (SELECT DISTINCT message_id, string_split(text, chr(10)) AS l FROM messages)
SELECT message_id, (generate_subscripts(l, 1) - 1)::INT AS line_index, unnest(l) AS line FROM d
"""

_TOKENS_SQL = """
WITH d AS (SELECT DISTINCT message_id, text FROM messages),
tok AS (SELECT message_id,
               list_filter(regexp_split_to_array(lower(text), '[ \\t\\n\\x0B\\f\\r]'), lambda x: x <> '') AS tokens
        FROM d)
"""

MESSAGE_TOKENS_SQL = _TOKENS_SQL + "SELECT message_id, tokens FROM tok"

_TERM_HITS_SQL = _TOKENS_SQL + """
, hits AS (SELECT message_id, unnest(tokens) AS term FROM tok)
"""

MESSAGE_FIXED_VOCAB_COUNTS_SQL = _TERM_HITS_SQL + """
, v AS (SELECT * FROM (VALUES ('free', 0), ('call', 1), ('now', 2), ('you', 3), ('win', 4)) t(term, term_index))
SELECT message_id, term, term_index::INT AS term_index, count(*)::BIGINT AS count
FROM hits JOIN v USING (term) GROUP BY ALL
"""

MESSAGE_VOCABULARY_COUNTS_SQL = """
WITH rows_tok AS (SELECT list_filter(regexp_split_to_array(lower(text), '[ \\t\\n\\x0B\\f\\r]'), lambda x: x <> '')
                         AS tokens, row_number() OVER () AS rid FROM messages),
occ AS (SELECT rid, unnest(tokens) AS term FROM rows_tok),
stats AS (SELECT term, count(DISTINCT rid) AS df, count(*) AS tot FROM occ GROUP BY term),
v AS (SELECT term, (row_number() OVER (ORDER BY tot DESC, term) - 1)::INT AS term_index
      FROM stats WHERE df >= 2 ORDER BY tot DESC, term LIMIT 5),
d AS (SELECT DISTINCT message_id, text FROM messages),
hits AS (SELECT message_id,
                unnest(list_filter(regexp_split_to_array(lower(text), '[ \\t\\n\\x0B\\f\\r]'), lambda x: x <> ''))
                AS term FROM d)
SELECT message_id, term, term_index, count(*)::BIGINT AS count FROM hits JOIN v USING (term) GROUP BY ALL
"""

MESSAGE_CHAR_BIGRAMS_SQL = """
WITH d AS (SELECT DISTINCT message_id, text FROM messages)
SELECT message_id,
       CASE WHEN length(text) = 1 THEN [text]
            ELSE list_transform(range(1, length(text)), lambda i: substring(text, i, 2)) END AS bigrams
FROM d
"""

MESSAGE_ID_SLICES_SQL = """
WITH o AS (SELECT message_id, row_number() OVER (ORDER BY message_id) - 1 AS i FROM messages),
n AS (SELECT count(*) AS n FROM messages),
s AS (SELECT floor(((i + 1) * 4 - 1) / n)::INT AS slice, i, message_id FROM o, n),
g AS (SELECT slice, list(message_id ORDER BY i) AS ids FROM s GROUP BY slice)
SELECT r.range::INT AS slice, coalesce(g.ids, []::BIGINT[]) AS ids, len(coalesce(g.ids, []::BIGINT[]))::BIGINT AS size
FROM range(4) r LEFT JOIN g ON g.slice = r.range
"""
