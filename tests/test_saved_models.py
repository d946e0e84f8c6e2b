"""A saved model is replaced by the next one, and nothing else in its folder is."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import Bucketizer

from tessera.models import current_model, save_model
from tessera.plans import trips


def splits(spark, folder: str) -> list[float]:
    return Bucketizer.load(current_model(spark, folder)).getSplits()


def test_a_second_save_replaces_the_first(spark, scratch):
    folder = f"{scratch}/model"
    os.makedirs(folder)
    with open(f"{folder}/notes.txt", "w") as file:
        file.write("kept")
    with pytest.raises(FileNotFoundError):
        current_model(spark, folder)
    for n in range(1, 5):
        path = save_model(spark, Bucketizer(splits=[0.0, float(n), 9.0]), "buckets", folder)
        assert current_model(spark, folder) == path and splits(spark, folder) == [0.0, float(n), 9.0]
    assert open(f"{folder}/notes.txt").read() == "kept"
    assert sum(name.startswith("version-") for name in os.listdir(folder)) == 2


def test_a_save_that_breaks_off_leaves_the_current_model(spark, scratch):
    folder = f"{scratch}/model"
    save_model(spark, Bucketizer(splits=[0.0, 1.0, 9.0]), "buckets", folder)

    class Broken:
        def write(self):
            return self

        def save(self, path):
            os.makedirs(f"{path}/metadata")
            raise OSError("disk full")

    with pytest.raises(OSError):
        save_model(spark, Broken(), "buckets", folder)
    assert splits(spark, folder) == [0.0, 1.0, 9.0]


def test_a_job_saves_its_model_again(spark, sf0001, scratch):
    for k in (3, 4):
        rows = trips.trip_model_save_reload(spark, sf0001, f"{scratch}/model", k=k).collect()
        assert rows and all(r["cid_before"] == r["cid_after"] for r in rows)
        assert len(KMeansModel.load(current_model(spark, f"{scratch}/model")).clusterCenters()) == k
