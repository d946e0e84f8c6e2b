"""Jobs that write their results: typed tables with quarantines, the keyed
current table, the rule report text file and the trip clustering outputs."""

from __future__ import annotations

import os

from pyspark.ml.clustering import KMeansModel

from tessera.models import current_model
from tessera.plans import people, retail, shareholdings, trips


def test_typed_tables_and_quarantines_are_written(spark, sf0001, tmp_path):
    typed = people.store_typed_people(spark, sf0001, str(tmp_path / "people"))
    assert typed.count() == people.people(spark, sf0001).count()
    rejected = spark.read.parquet(str(tmp_path / "people" / "rejected"))
    assert rejected.columns == ["line_id", "value", "reason"]
    assert rejected.count() == people.people_line_rejects(spark, sf0001).count()
    lines = retail.store_typed_invoice_lines(spark, sf0001, str(tmp_path / "invoices"))
    assert lines.count() + spark.read.parquet(str(tmp_path / "invoices" / "rejected")).count() == \
        retail.invoice_lines(spark, sf0001).count()


def test_current_table_is_written_and_a_second_merge_changes_nothing(spark, sf0001, tmp_path):
    first = shareholdings.store_latest_shareholdings(spark, sf0001, str(tmp_path / "v1"))
    second = shareholdings.store_latest_shareholdings(spark, sf0001, str(tmp_path / "v2"), str(tmp_path / "v1"))
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert first.exceptAll(shareholdings.shareholding_latest(spark, sf0001)).count() == 0


def test_rule_report_is_one_text_file(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    report = retail.retail_rule_report(spark, sf0001, report_dir=out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    lines = open(os.path.join(out, parts[0])).read().splitlines()
    assert lines == [r["report_line"] for r in report.orderBy("rule_id").collect()]
    assert all(line.startswith(f"Rule:{i} [") and "] = > " in line for i, line in enumerate(lines))


def test_trip_clustering_writes_model_json_and_reports(spark, sf0001, tmp_path):
    base = str(tmp_path / "clusters")
    scored = trips.trip_cluster_scoring(spark, sf0001, base)
    assert len(KMeansModel.load(current_model(spark, f"{base}/model")).clusterCenters()) == 20
    exported = trips.read_json_lines(spark, f"{base}/held_out_json", trips.TRIPS_SCHEMA + ", cid int")
    assert exported.exceptAll(scored).count() == 0 and exported.count() == scored.count()
    for name in ["calendar", "hour_cluster", "cluster", "hour"]:
        assert spark.read.parquet(f"{base}/reports/{name}").count() > 0


def test_vocabulary_is_kept_with_its_indices(spark, sf0001, tmp_path):
    from pyspark.ml.feature import CountVectorizerModel

    from tessera.plans import messages
    out = str(tmp_path / "vocab")
    counts = messages.message_vocabulary_counts(spark, sf0001, vocab_dir=out)
    kept = {r["term"]: r["term_index"] for r in spark.read.parquet(f"{out}/terms").collect()}
    assert sorted(kept.values()) == list(range(len(kept))) and 0 < len(kept) <= 5
    assert CountVectorizerModel.load(f"{out}/model").vocabulary == sorted(kept, key=kept.get)
    assert {(r["term"], r["term_index"]) for r in counts.collect()} <= set(kept.items())


def test_both_halves_read_the_persisted_tagged_lines(spark, sf0001):
    parsed = people.parsed_people(spark, sf0001)
    parsed.tagged.persist()
    try:
        for half in (parsed.accepted, parsed.rejected):
            assert "InMemoryTableScan" in half._jdf.queryExecution().executedPlan().toString()
    finally:
        parsed.tagged.unpersist()
