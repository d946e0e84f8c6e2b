"""Streaming jobs over the ``feed_messages`` topic dump, run to completion.

Each job replays the dump as a stream (``availableNow``), with its checkpoint
and output in fresh folders under the shared checkpoint folder, and returns
the job's final output read back. For a live topic, call the ``start_*``
functions in :mod:`tessera.streaming.words` with a processing-time trigger."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tessera.models import current_model
from tessera.plans.message_models import fit_text_classifier, score_texts
from tessera.session import pin_utc, scratch_path
from tessera.sources.tables import read_table
from tessera.sources.topics import cut_by_offset, read_topic_stream
from tessera.streaming import words as W
from tessera.streaming.sessions import ROCKSDB, read_device_sessions, start_device_sessions


def _records(spark: SparkSession, data_dir: str, topics: list[str],
             max_files_per_trigger: int | None = None) -> DataFrame:
    """The dump as a stream. Braces make the path a pattern, which a stream reads
    alike whether the table is one file or a folder of files."""
    pin_utc(spark)
    return read_topic_stream(spark, topics, dump_dir=f"{data_dir}/{{feed_messages.parquet}}",
                             max_files_per_trigger=max_files_per_trigger)


def _folders(spark: SparkSession, name: str) -> W.StreamFolders:
    base = scratch_path(spark, name)
    return W.StreamFolders(checkpoint=f"{base}/checkpoint", output=f"{base}/output")


def _run(spark: SparkSession, start, state_partitions: int | None = None) -> None:
    """Start a query and wait for it to drain the input. Stateful operators
    take their partition count from ``spark.sql.shuffle.partitions`` when a
    query first starts and keep it in the checkpoint; the replay uses
    ``state_partitions`` (default: the cluster's default parallelism) and
    restores the session settings afterwards. State is kept in RocksDB, outside
    the executors' heaps."""
    settings = {"spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism),
                "spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = start()
        query.awaitTermination()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    if query.exception() is not None:
        raise query.exception()


def stream_word_totals(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> DataFrame:
    folders = _folders(spark, "word-totals")
    _run(spark, lambda: W.start_word_totals(_records(spark, data_dir, topics or ["words-in"]), folders,
                                            trigger="available_now"))
    return W.read_word_totals(spark, folders)


def stream_top_words_preview(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> DataFrame:
    folders = _folders(spark, "word-totals")
    _run(spark, lambda: W.start_word_totals(_records(spark, data_dir, topics or ["words-in"]), folders,
                                            trigger="available_now"))
    return W.read_latest_preview(spark, folders)


def stream_decoded_values(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> DataFrame:
    folders = _folders(spark, "decoded")
    _run(spark, lambda: W.start_decoded_values(_records(spark, data_dir, topics or ["words-in"]), folders,
                                               trigger="available_now"))
    return W.read_decoded_values(spark, folders)


def stream_words(spark: SparkSession, data_dir: str) -> DataFrame:
    folders = _folders(spark, "words")
    _run(spark, lambda: W.start_words(_records(spark, data_dir, ["words-in"]), folders, trigger="available_now"))
    return W.read_words(spark, folders).select("kafka_partition", "msg_offset", "word_pos", "word")


def stream_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    folders = _folders(spark, "key-counts")
    _run(spark, lambda: W.start_key_counts(_records(spark, data_dir, ["words-in"]), folders, trigger="available_now"))
    return W.read_key_counts(spark, folders)


def stream_key_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device key: messages, words, first and last message time."""
    folders = _folders(spark, "key-activity")
    _run(spark, lambda: W.start_key_activity(_records(spark, data_dir, ["words-in"]), folders,
                                             trigger="available_now"))
    return W.read_key_activity(spark, folders)


def stream_device_sessions(spark: SparkSession, data_dir: str, silence: str = "7 days",
                           offsets_per_batch: int | None = None) -> DataFrame:
    """Sessions of every device, closed by a silence, with their longest run of growing
    messages. The dump is cut by offset first and taken in several batches."""
    pin_utc(spark)
    folders, arrivals = _folders(spark, "device-sessions"), scratch_path(spark, "arrivals")
    cut_by_offset(read_table(spark, data_dir, "feed_messages"), arrivals, offsets_per_batch)
    _run(spark, lambda: start_device_sessions(read_topic_stream(spark, ["words-in"], arrivals, max_files_per_trigger=1),
                                              folders, silence, trigger="available_now"))
    return read_device_sessions(spark, folders)


def stream_spam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam probability of every message of the stream, by a classifier that learned
    from all labelled messages, was saved with its text preparation and loaded again."""
    folders, model_dir = _folders(spark, "spam-scores"), scratch_path(spark, "spam-classifier")
    fit_text_classifier(spark, data_dir, train_fraction=1.0, model_dir=model_dir)
    model = PipelineModel.load(current_model(spark, model_dir))
    _run(spark, lambda: W.start_scored_values(_records(spark, data_dir, ["words-in"]), folders,
                                              lambda messages: score_texts(model, messages, "value"), trigger="available_now"))
    return W.read_scored_values(spark, folders).select(
        "topic", "kafka_partition", "msg_offset", "value", "probability", "prediction")


_DISTINCT_SQL = """
WITH d AS (SELECT DISTINCT topic, kafka_partition, msg_offset, msg_key, msg_value,
                  msg_time AT TIME ZONE 'UTC' AS msg_time
           FROM feed_messages WHERE topic = 'words-in')
"""

_WORDS_SQL = _DISTINCT_SQL + """
, w AS (SELECT kafka_partition, msg_offset, decode(msg_key) AS key,
               CASE WHEN decode(msg_value) = '' THEN ['']
                    WHEN rtrim(decode(msg_value), ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(decode(msg_value), ' '), ' ') END AS words FROM d)
"""

STREAM_WORD_TOTALS_SQL = _WORDS_SQL + """
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(words) AS word FROM w) GROUP BY word
"""

STREAM_TOP_WORDS_PREVIEW_SQL = _WORDS_SQL + """
SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS rank, word, count(*)::BIGINT AS count
FROM (SELECT unnest(words) AS word FROM w) GROUP BY word ORDER BY rank LIMIT 10
"""

STREAM_DECODED_VALUES_SQL = _DISTINCT_SQL + """
SELECT topic, kafka_partition, msg_offset, decode(msg_key) AS key, decode(msg_value) AS value,
       msg_time FROM d
"""

STREAM_WORDS_SQL = _WORDS_SQL + """
SELECT kafka_partition, msg_offset, (generate_subscripts(words, 1) - 1)::INT AS word_pos, unnest(words) AS word FROM w
"""

STREAM_KEY_COUNTS_SQL = _WORDS_SQL + """
SELECT key, count(*)::BIGINT AS messages, sum(len(words))::BIGINT AS words FROM w WHERE key IS NOT NULL GROUP BY key
"""

STREAM_KEY_ACTIVITY_SQL = _DISTINCT_SQL + """
, w AS (SELECT decode(msg_key) AS key, msg_time,
               CASE WHEN decode(msg_value) = '' THEN 1
                    WHEN rtrim(decode(msg_value), ' ') = '' THEN 0
                    ELSE len(string_split(rtrim(decode(msg_value), ' '), ' ')) END AS n FROM d)
SELECT key, count(*)::BIGINT AS messages, sum(n)::BIGINT AS words, min(msg_time) AS first_seen,
       max(msg_time) AS last_seen
FROM w WHERE key IS NOT NULL GROUP BY key
"""
