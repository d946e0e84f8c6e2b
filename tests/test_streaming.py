"""Streaming jobs equal their batch counterparts, also when the stream is
stopped and restarted from its checkpoint part-way through."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from tessera.sources.topics import decode_messages, read_topic_stream
from tessera.streaming import words as W
from tessera.streaming.state import fold_by_key

SCHEMA = ("topic string, kafka_partition int, msg_offset bigint, msg_key binary, msg_value binary, "
          "msg_time timestamp")


def _msg(topic, part, off, key, text, minute):
    return (topic, part, off, key.encode() if key else None, text.encode("utf-8"),
            dt.datetime(2026, 3, 1, 0, minute, tzinfo=dt.timezone.utc))


# Made-up topic records in four arrival chunks; chunk 2 is empty, chunk 3
# redelivers a message and carries a record of a topic nobody subscribed to.
CHUNKS = [
    [_msg("words-in", 0, 0, "dev-1", "the cat  sat", 1), _msg("words-in", 1, 0, "dev-2", "The cat", 2)],
    [_msg("words-in", 0, 1, "dev-1", "", 3), _msg("words-in", 1, 1, None, "   ", 4),
     _msg("words-in", 0, 2, "dev-3", "café\tbar ", 5)],
    [],
    [_msg("words-in", 0, 1, "dev-1", "", 3), _msg("words-audit", 0, 0, "dev-9", "the the", 6),
     _msg("words-in", 1, 2, "dev-2", "cat 😀", 7)],
]


def _write_chunk(spark, folder, n):
    spark.createDataFrame(CHUNKS[n], SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"chunk-{n}"))


def _split(text):
    return [""] if text == "" else [] if text.rstrip(" ") == "" else text.rstrip(" ").split(" ")


def _distinct_messages():
    seen = {}
    for chunk in CHUNKS:
        for topic, part, off, key, value, _ in chunk:
            if topic == "words-in" and (part, off) not in seen:
                seen[(part, off)] = (key.decode() if key else None, value.decode())
    return seen


def _expected_words():
    counts = Counter()
    for _, text in _distinct_messages().values():
        counts.update(_split(text))
    return counts


def _expected_keys():
    keys = {}
    for key, text in _distinct_messages().values():
        if key is not None:
            m, w = keys.get(key, (0, 0))
            keys[key] = (m + 1, w + len(_split(text)))
    return keys


def _records(spark, folder):
    return read_topic_stream(spark, ["words-in"], dump_dir=folder + "/*", max_files_per_trigger=1)


def test_word_totals_survive_a_restart(spark, scratch):
    feed = os.path.join(scratch, "feed")
    folders = W.StreamFolders(os.path.join(scratch, "ckpt"), os.path.join(scratch, "out"))
    for n in (0, 1):
        _write_chunk(spark, feed, n)
    W.start_word_totals(_records(spark, feed), folders, trigger="available_now").awaitTermination()
    first = {r["word"]: r["count"] for r in W.read_word_totals(spark, folders).collect()}
    assert first["cat"] == 2 and first[""] == 2 and "😀" not in first
    for n in (2, 3):
        _write_chunk(spark, feed, n)
    W.start_word_totals(_records(spark, feed), folders, trigger="available_now").awaitTermination()
    final = {r["word"]: r["count"] for r in W.read_word_totals(spark, folders).collect()}
    assert final == dict(_expected_words())
    preview = W.read_latest_preview(spark, folders).orderBy("rank").collect()
    ranked = sorted(_expected_words().items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r["word"], r["count"]) for r in preview] == ranked


def test_key_counts_and_decoded_values_across_a_restart(spark, scratch):
    feed = os.path.join(scratch, "feed")
    kc = W.StreamFolders(os.path.join(scratch, "kc-ckpt"), os.path.join(scratch, "kc-out"))
    dv = W.StreamFolders(os.path.join(scratch, "dv-ckpt"), os.path.join(scratch, "dv-out"))
    _write_chunk(spark, feed, 0)
    W.start_key_counts(_records(spark, feed), kc, trigger="available_now").awaitTermination()
    W.start_decoded_values(_records(spark, feed), dv, trigger="available_now").awaitTermination()
    for n in (1, 2, 3):
        _write_chunk(spark, feed, n)
    W.start_key_counts(_records(spark, feed), kc, trigger="available_now").awaitTermination()
    W.start_decoded_values(_records(spark, feed), dv, trigger="available_now").awaitTermination()
    keys = {r["key"]: (r["messages"], r["words"]) for r in W.read_key_counts(spark, kc).collect()}
    assert keys == _expected_keys() and keys["dev-3"] == (1, 1)
    decoded = W.read_decoded_values(spark, dv).collect()
    assert len(decoded) == 6 and {r["value"] for r in decoded} >= {"café\tbar ", "cat 😀"}


def test_key_activity_survives_a_restart(spark, scratch):
    feed = os.path.join(scratch, "feed")
    folders = W.StreamFolders(os.path.join(scratch, "ckpt"), os.path.join(scratch, "out"))
    _write_chunk(spark, feed, 0)
    W.start_key_activity(_records(spark, feed), folders, trigger="available_now").awaitTermination()
    for n in (1, 2, 3):
        _write_chunk(spark, feed, n)
    W.start_key_activity(_records(spark, feed), folders, trigger="available_now").awaitTermination()
    got = {r["key"]: (r["messages"], r["words"], r["first_seen"].minute, r["last_seen"].minute)
           for r in W.read_key_activity(spark, folders).collect()}
    keys = _expected_keys()
    assert {k: v[:2] for k, v in got.items()} == keys
    assert got["dev-1"][2:] == (1, 3) and got["dev-2"][2:] == (2, 7)


def test_user_fold_state_survives_a_restart(spark, scratch):
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")

    def longest(state, batch):
        return (max([state[0] if state else 0, *batch["value"].str.len()]),)

    def run():
        folded = fold_by_key(decode_messages(_records(spark, feed)).where("key is not null"), "key", longest,
                             "longest long", "key string, longest long")
        (folded.writeStream.outputMode("update").option("checkpointLocation", os.path.join(scratch, "ckpt"))
         .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(out))
         .trigger(availableNow=True).start().awaitTermination())

    _write_chunk(spark, feed, 0)
    run()
    for n in (1, 2, 3):
        _write_chunk(spark, feed, n)
    run()
    rows = [(r["key"], r["longest"]) for r in spark.read.parquet(out).collect()]
    # The later, shorter texts of dev-1 and dev-2 meet the state that the first run kept.
    assert set(rows) == {("dev-1", 12), ("dev-2", 7), ("dev-3", 9)} and len(rows) == 5


def test_totals_leave_other_files_in_the_output_folder_alone(spark, scratch):
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    os.makedirs(os.path.join(out, "totals", "batch_id=0"))
    kept = os.path.join(out, "totals", "batch_id=0", "_notes.txt")
    with open(kept, "w") as file:
        file.write("kept")
    for n in range(4):
        _write_chunk(spark, feed, n)
    folders = W.StreamFolders(os.path.join(scratch, "ckpt"), out)
    W.start_word_totals(_records(spark, feed), folders, trigger="available_now").awaitTermination()
    assert os.path.exists(kept)
    assert len([run for _, runs, _ in os.walk(os.path.join(out, "totals")) for run in runs if run.startswith("run=")]) == 2


def test_bounded_redelivery_state_gives_the_same_totals_for_prompt_redeliveries(spark, scratch):
    feed = os.path.join(scratch, "feed")
    folders = W.StreamFolders(os.path.join(scratch, "ckpt"), os.path.join(scratch, "out"))
    for n in range(4):
        _write_chunk(spark, feed, n)
    W.start_word_totals(_records(spark, feed), folders, trigger="available_now",
                        redelivery_horizon="1 day").awaitTermination()
    assert {r["word"]: r["count"] for r in W.read_word_totals(spark, folders).collect()} == dict(_expected_words())


def test_replay_restores_the_shuffle_partition_setting(spark, sf0001):
    from tessera.plans import streams
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert streams.stream_key_counts(spark, sf0001).count() > 0
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
