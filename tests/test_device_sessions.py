"""Device sessions against a plain fold, with late messages, copies and a restart. The messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from tessera.sources.topics import cut_by_offset, read_topic_stream
from tessera.streaming.sessions import read_device_sessions, start_device_sessions
from tessera.streaming.words import StreamFolders

SCHEMA = "topic string, kafka_partition int, msg_offset bigint, msg_key binary, msg_value binary, msg_time timestamp"
START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def made_up_messages() -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for offset in range(120):
        for partition in (0, 1):
            key = rng.choice([b"dev-1", b"dev-1", b"dev-2", b"d\xc3\xa9v 3", None])
            time = START + dt.timedelta(minutes=rng.choice([offset * 60, rng.randrange(7200)]))
            text = " ".join("w" * rng.randrange(1, 9)).encode()
            rows.append(("words-in" if offset % 11 else "words-audit", partition, offset, key, text, time))
    return rows + rows[10:40]


def plain_sessions(rows: list[tuple], silence: dt.timedelta) -> set[tuple]:
    ordered = sorted({(key.decode(), time, partition, offset, len(text.split()))
                      for topic, partition, offset, key, text, time in rows if topic == "words-in" and key is not None})
    sessions: list[list] = []
    before = None
    for key, time, _, _, words in ordered:
        if before and before[0] == key and time - before[1] <= silence:
            run = run + 1 if words > before[2] else 1
            sessions[-1][2:] = [time, sessions[-1][3] + 1, max(sessions[-1][4], run)]
        else:
            run = 1
            sessions.append([key, time, time, 1, 1])
        before = (key, time, words)
    return {tuple(s) for s in sessions}


def found_sessions(spark, folders: StreamFolders) -> list[tuple]:
    utc = lambda t: dt.datetime.fromtimestamp(t, dt.timezone.utc)
    rows = read_device_sessions(spark, folders).selectExpr(
        "key", "unix_timestamp(session_start) a", "unix_timestamp(session_end) b", "messages", "longest_growth").collect()
    return [(r["key"], utc(r["a"]), utc(r["b"]), r["messages"], r["longest_growth"]) for r in rows]


def test_sessions_equal_a_plain_fold_across_a_restart(spark, scratch):
    rows = made_up_messages()
    folders = StreamFolders(f"{scratch}/checkpoint", f"{scratch}/out")
    files = cut_by_offset(spark.createDataFrame(rows, SCHEMA).coalesce(1), f"{scratch}/arrivals", offsets_per_batch=40)
    assert files == 3

    def stream():
        records = read_topic_stream(spark, ["words-in"], f"{scratch}/arrivals", max_files_per_trigger=1)
        return start_device_sessions(records, folders, silence="5 hours", trigger="available_now")

    first = stream()
    while first.isActive and first.lastProgress is None:  # stop in the middle, after the first batch
        first.awaitTermination(0.2)
    first.stop()
    stream().awaitTermination()
    found = found_sessions(spark, folders)
    expected = plain_sessions(rows, dt.timedelta(hours=5))
    assert len(found) == len(expected) > 10 and set(found) == expected
    assert max(s[4] for s in expected) > 2
    assert spark.read.parquet(f"{scratch}/out/stretches").select("batch_id").distinct().count() >= 3


def test_old_days_are_forgotten_on_request(spark, scratch):
    """With a bound on lateness, messages behind it are left out and prompt ones all count."""
    folders = StreamFolders(f"{scratch}/checkpoint", f"{scratch}/out")
    at = lambda day, offset: ("words-in", 0, offset, b"dev-1", b"a b", START + dt.timedelta(days=day))
    for n, chunk in enumerate([[at(0, 0), at(0, 1)], [at(20, 2)], [at(21, 3), at(0, 4)]]):
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/chunk-{n}")
        records = read_topic_stream(spark, ["words-in"], f"{scratch}/feed/*")
        start_device_sessions(records, folders, silence="2 days", trigger="available_now", latest="5 days").awaitTermination()
    assert sorted(s[3] for s in found_sessions(spark, folders)) == [2, 2]


def test_messages_are_kept_by_a_built_in_aggregation(spark, scratch):
    """Calls into Python for the state of every device and day would take far longer than the work itself."""
    spark.createDataFrame(made_up_messages(), SCHEMA).write.parquet(f"{scratch}/feed")
    query = start_device_sessions(read_topic_stream(spark, ["words-in"], f"{scratch}/feed"),
                                  StreamFolders(f"{scratch}/checkpoint", f"{scratch}/out"), trigger="available_now")
    query.awaitTermination()
    assert {s["operatorName"] for p in query.recentProgress for s in p["stateOperators"]} == {"stateStoreSave"}
