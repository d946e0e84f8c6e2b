"""Sessions of devices: messages without a long silence between them.

A message can arrive late and still join two sessions or break a run, so the stream
keeps what it needs of every message. It keeps it by device and day, as the state of a
plain aggregation: a late message touches the state of one day only, and a busy device is
spread over many tasks. Each day that a batch touches is folded into its stretches of
messages without a silence; these are joined over the days when the sessions are read."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import split_words
from tessera.streaming.words import StreamFolders, start_query

# Days are folded in Python workers: ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DAY = 86_400_000_000
_STRETCH = "first_at long, last_at long, messages long, first_words int, last_words int, head long, tail long, longest long"
_COLUMNS = [*(field.split()[0] for field in _STRETCH.split(", ")), "key", "day"]
_TYPES = [pa.int32() if c.endswith("_words") else pa.string() if c == "key" else pa.int64() for c in _COLUMNS]


def fold_stretches(messages: dict[tuple, int], silence: int) -> list[tuple]:
    """Cut messages {(at, kafka_partition, msg_offset): words} where the next one is more
    than ``silence`` microseconds later. Of each stretch: first and last time, messages,
    words of the first and last message, and the lengths of its first, last and longest
    run of messages with ever more words."""
    stretches: list[list] = []
    for (at, _, _), words in sorted(messages.items()):
        if stretches and at - stretches[-1][1] <= silence:
            s = stretches[-1]
            s[6] = s[6] + 1 if words > s[4] else 1
            s[1], s[2], s[4] = at, s[2] + 1, words
            s[5] += s[6] == s[2]
            s[7] = max(s[7], s[6])
        else:
            stretches.append([at, at, 1, words, words, 1, 1, 1])
    return [tuple(s) for s in stretches]


def _day_stretches(days: DataFrame, silence: int) -> DataFrame:
    """The stretches of each row (key, day, messages), its messages in any order."""
    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("messages")
            ends = np.cumsum(lists.value_lengths().to_numpy()).tolist()
            at, partition, offset, words = (c.to_pylist() for c in lists.flatten().flatten())
            messages = list(zip(zip(at, partition, offset), words))
            rows = [(*stretch, key, day) for key, day, start, end in zip(
                batch.column("key").to_pylist(), batch.column("day").to_pylist(), [0, *ends], ends)
                    for stretch in fold_stretches(dict(messages[start:end]), silence)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _COLUMNS)

    return days.select("key", "day", "messages").mapInArrow(folded, f"{_STRETCH}, key string, day long")


def start_device_sessions(records: DataFrame, folders: StreamFolders, silence: str = "7 days",
                          trigger: str | None = "5 seconds", latest: str | None = None) -> StreamingQuery:
    """Fold the keyed messages of ``records`` by device and day; each batch appends the
    stretches of the days that it touched, tagged with its id, to a change log. A
    redelivered message changes nothing.

    State is kept for good, so every message counts however late it is. With ``latest``
    (e.g. ``"30 days"``), days that ended that long before the newest message are forgotten
    and their late messages dropped, which bounds the state of a long-running stream."""
    spark = records.sparkSession
    after_silence = F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"interval {silence}"))
    micros = spark.range(1).select(after_silence).first()[0]
    at = F.unix_micros("msg_time")
    messages = (records.withWatermark("msg_time", latest) if latest else records).where(F.col("msg_key").isNotNull()).select(
        F.col("msg_key").cast("string").alias("key"), F.floor(at / DAY).alias("day"), "msg_time", at.alias("at"),
        "kafka_partition", "msg_offset", F.size(split_words(F.col("msg_value").cast("string"))).alias("words"))
    # The window lets Spark forget days behind the newest message.
    days = messages.groupBy("key", "day", *([F.window("msg_time", "1 day")] if latest else [])).agg(
        F.collect_set(F.struct("at", "kafka_partition", "msg_offset", "words")).alias("messages"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        (_day_stretches(batch, micros).withColumns({"batch_id": F.lit(batch_id).cast("long"), "silence": F.lit(micros)})
         .write.mode("append").parquet(f"{folders.output}/stretches"))

    return start_query(days.writeStream.outputMode("update").foreachBatch(emit), folders, trigger)


def read_device_sessions(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """One row for each session of a device: its first and last message time, its messages,
    and the longest run of messages that each have more words than the one before."""
    changes = spark.read.parquet(f"{folders.output}/stretches").distinct()
    of_day = Window.partitionBy("key", "day")
    of_key = Window.partitionBy("key").orderBy("first_at")
    newest = changes.withColumn("newest", F.max("batch_id").over(of_day)).where(F.col("batch_id") == F.col("newest"))
    starts = F.coalesce(F.col("first_at") - F.lag("last_at").over(of_key) > F.col("silence"), F.lit(True))
    sessions = (newest.withColumn("starts", starts).withColumn("session", F.count_if("starts").over(of_key))
                .groupBy("key", "session").agg(F.array_sort(F.collect_list(F.struct(
                    "first_at", "last_at", "messages", "first_words", "last_words", "head", "tail", "longest"))).alias("parts")))
    none = F.struct(F.lit(0).cast("long").alias("longest"), F.lit(0).cast("long").alias("tail"), F.lit(1 << 30).alias("words"))

    def join(run, part):
        grows = part["first_words"] > run["words"]
        joined = run["tail"] + part["head"]
        return F.struct(
            F.greatest(run["longest"], part["longest"], F.when(grows, joined)).alias("longest"),
            F.when(grows & (part["head"] == part["messages"]), joined).otherwise(part["tail"]).alias("tail"),
            part["last_words"].alias("words"))

    return sessions.select(
        "key", F.timestamp_micros(F.col("parts")[0]["first_at"]).alias("session_start"),
        F.timestamp_micros(F.element_at("parts", -1)["last_at"]).alias("session_end"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda n, part: n + part["messages"]).alias("messages"),
        F.aggregate("parts", none, join)["longest"].alias("longest_growth"))
