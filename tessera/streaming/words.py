"""Running word counts and per-key state over a message topic.

Every job is a ``start_*`` function returning a running ``StreamingQuery``
(checkpointed, so a restart with the same folders resumes where it stopped
without losing or repeating input) plus a reader for the job's output."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import split_words
from tessera.operators.upsert import latest_per_key
from tessera.session import delete_own_folder
from tessera.sources.topics import decode_messages

PREVIEW_ROWS = 10


@dataclass
class StreamFolders:
    """Checkpoint and output folders of one streaming job."""
    checkpoint: str
    output: str


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_query(writer, folders: StreamFolders, trigger: str | None) -> StreamingQuery:
    """Start a job whose progress and state are kept in its checkpoint folder."""
    return _trigger(writer.option("checkpointLocation", folders.checkpoint), trigger).start()


def word_stream(records: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """One row per word occurrence of each distinct message: partition,
    offset, position of the word and the word (split at single spaces)."""
    msgs = decode_messages(records, redelivery_horizon)
    return msgs.select("kafka_partition", "msg_offset", F.posexplode(split_words("value")).alias("word_pos", "word"))


def word_totals(records: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """All-time count per word (64-bit)."""
    return word_stream(records, redelivery_horizon).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(totals: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` largest totals, ties by word; the rank window sees ``n`` rows."""
    top = totals.orderBy(F.desc("count"), F.asc("word")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))).cast("int").alias("rank"),
                      "word", "count")


def start_word_totals(records: DataFrame, folders: StreamFolders, trigger: str | None = "5 seconds",
                      redelivery_horizon: str | None = None) -> StreamingQuery:
    """Complete-mode running totals: each micro-batch emits the totals of all
    words so far to a new folder under ``<output>/totals``; the batch's ten largest
    totals are appended to ``<output>/preview`` with the batch id. Totals that this
    run wrote are deleted two batches later, so that readers can finish; nothing
    else in the output folder is touched."""
    run, written = uuid.uuid4().hex, []

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{folders.output}/totals/batch_id={batch_id}/run=run-{run}"
        batch.write.parquet(path)
        written.append(path)
        preview = top_words(spark.read.parquet(path))
        preview.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{folders.output}/preview")
        while len(written) > 2:
            delete_own_folder(spark, written.pop(0))

    writer = (word_totals(records, redelivery_horizon).writeStream.outputMode("complete").foreachBatch(emit)
              .option("checkpointLocation", folders.checkpoint))
    return _trigger(writer, trigger).start()


def read_word_totals(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The totals written by the last completed batch. A batch that a restart
    repeated is there twice, with the same totals."""
    totals = spark.read.parquet(f"{folders.output}/totals")
    last = totals.agg(F.max("batch_id")).scalar()
    return totals.where(F.col("batch_id") == last).select("word", "count").dropDuplicates(["word"])


def read_latest_preview(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The preview written by the last completed batch."""
    preview = spark.read.parquet(f"{folders.output}/preview")
    last = preview.agg(F.max("batch_id")).scalar()
    return preview.where(F.col("batch_id") == last).select("rank", "word", "count").dropDuplicates(["rank"])


def start_decoded_values(records: DataFrame, folders: StreamFolders, trigger: str | None = "5 seconds",
                         redelivery_horizon: str | None = None) -> StreamingQuery:
    """Distinct decoded messages appended to a Parquet folder (exactly once
    through the file sink's log and the checkpoint)."""
    writer = (decode_messages(records, redelivery_horizon).writeStream.outputMode("append").format("parquet")
              .option("path", f"{folders.output}/decoded").option("checkpointLocation", folders.checkpoint))
    return _trigger(writer, trigger).start()


def read_decoded_values(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return spark.read.parquet(f"{folders.output}/decoded")


def start_scored_values(records: DataFrame, folders: StreamFolders, score: Callable[[DataFrame], DataFrame],
                        trigger: str | None = "5 seconds", redelivery_horizon: str | None = None) -> StreamingQuery:
    """Distinct decoded messages with the columns that ``score`` adds, appended to a
    Parquet folder, each exactly once."""
    writer = (score(decode_messages(records, redelivery_horizon)).writeStream.outputMode("append").format("parquet")
              .option("path", f"{folders.output}/scored").option("checkpointLocation", folders.checkpoint))
    return _trigger(writer, trigger).start()


def read_scored_values(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return spark.read.parquet(f"{folders.output}/scored")


def start_words(records: DataFrame, folders: StreamFolders, trigger: str | None = "5 seconds",
                redelivery_horizon: str | None = None) -> StreamingQuery:
    """Stateless split of each distinct message into positioned words."""
    writer = (word_stream(records, redelivery_horizon).writeStream.outputMode("append").format("parquet")
              .option("path", f"{folders.output}/words").option("checkpointLocation", folders.checkpoint))
    return _trigger(writer, trigger).start()


def read_words(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return spark.read.parquet(f"{folders.output}/words")


def key_counts(records: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Per device key: messages and words, over distinct messages with a key."""
    msgs = decode_messages(records, redelivery_horizon).where(F.col("key").isNotNull())
    return msgs.groupBy("key").agg(F.count(F.lit(1)).alias("messages"),
                                   F.sum(F.size(split_words("value")).cast("long")).alias("words"))


def start_key_counts(records: DataFrame, folders: StreamFolders, trigger: str | None = "5 seconds",
                     redelivery_horizon: str | None = None) -> StreamingQuery:
    """Update-mode per-key state: each batch appends the new totals of the
    keys it touched, tagged with the batch id, to a change log."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            f"{folders.output}/key_changes")

    writer = (key_counts(records, redelivery_horizon).writeStream.outputMode("update").foreachBatch(emit)
              .option("checkpointLocation", folders.checkpoint))
    return _trigger(writer, trigger).start()


def read_key_counts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Current state per key: its row from the latest batch that touched it."""
    changes = spark.read.parquet(f"{folders.output}/key_changes")
    return latest_per_key(changes, ["key"], ["batch_id"]).select("key", "messages", "words")


def start_key_activity(records: DataFrame, folders: StreamFolders, trigger: str | None = "5 seconds",
                       redelivery_horizon: str | None = None) -> StreamingQuery:
    """Per device key: messages, words, first and last message time. Each batch
    appends the new state of the keys it touched, tagged with the batch id, to a
    change log."""
    msgs = decode_messages(records, redelivery_horizon).where(F.col("key").isNotNull())
    activity = msgs.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.size(split_words("value")).cast("long")).alias("words"),
        F.min("msg_time").alias("first_seen"), F.max("msg_time").alias("last_seen"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            f"{folders.output}/activity_changes")

    writer = activity.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", folders.checkpoint)
    return _trigger(writer, trigger).start()


def read_key_activity(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    changes = spark.read.parquet(f"{folders.output}/activity_changes")
    return latest_per_key(changes, ["key"], ["batch_id"]).select("key", "messages", "words", "first_seen", "last_seen")
