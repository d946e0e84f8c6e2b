"""The current table does not depend on the merge order of batches, and
merging a batch twice changes nothing."""

from __future__ import annotations

import itertools

from tessera.operators.upsert import latest_per_key, merge_batch, merge_into_current

KEYS, ORDER = ["corp", "name"], ["query_time", "batch", "id"]


def _batches(spark):
    schema = "id string, batch string, name string, fund string, corp string, query_time string"
    b1 = spark.createDataFrame([("1", "b1", "Ann", "10", "c1", "2026-03-01 10:00:00"),
                                ("2", "b1", "Bo", "20", "c1", "2026-03-01 10:00:00")], schema)
    b2 = spark.createDataFrame([("3", "b2", "Ann", "11", "c1", "2026-04-01 10:00:00"),
                                ("4", "b2", "Bo", None, "c2", "2026-04-01 10:00:00")], schema)
    b3 = spark.createDataFrame([("5", "b3", "Ann", "9", "c1", "2026-04-01 10:00:00"),
                                ("0", "b3", "Bo", "21", "c1", "2026-03-01 10:00:00")], schema)
    return [b1, b2, b3]


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_order_does_not_matter_and_repeats_are_harmless(spark):
    batches = _batches(spark)
    results = set()
    for perm in itertools.permutations(batches):
        current = None
        for b in perm + (perm[0],):
            current = merge_batch(current, b, KEYS, ORDER)
        results.add(tuple(_table(current)))
    assert len(results) == 1
    table = {(r[0], r[1]): r for r in results.pop()}
    assert table[("c1", "Ann")][2] == "5"
    assert table[("c1", "Bo")][2] == "0"
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    assert _table(latest_per_key(everything, KEYS, ORDER)) == sorted(table.values())


def test_versions_on_disk(spark, tmp_path):
    b1, b2, _ = _batches(spark)
    v1 = str(tmp_path / "v1")
    v2 = str(tmp_path / "v2")
    merge_into_current(spark, None, b1, v1, KEYS, ORDER)
    merged = merge_into_current(spark, v1, b2, v2, KEYS, ORDER)
    assert merged.count() == 3
