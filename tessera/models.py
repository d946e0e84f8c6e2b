"""Saved models that a later save replaces.

A model folder holds every saved version in a folder of its own and a small file that
names the current one. The file is switched in one step after the new version is
complete, so a reader never meets half a model, and other files in the folder stay."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tessera.session import delete_own_folder, scratch_path

CURRENT = "current-version"
#: Versions that this process saved, by model folder.
_SAVED: dict[str, list[str]] = {}


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def save_model(spark: SparkSession, model, name: str, model_dir: str | None = None) -> str:
    """Save a fitted model as the current version of ``model_dir`` (default: a fresh scratch
    folder) and return the folder of this version. Of the versions that this process saved
    there, the last two are kept, as readers may still load the one before; versions of
    earlier runs are never deleted."""
    if model_dir is None:
        path = scratch_path(spark, name)
        model.write().save(path)
        return path
    model_dir = model_dir.rstrip("/")
    version = f"version-{uuid.uuid4().hex}"
    path = f"{model_dir}/{version}"
    model.write().save(path)
    _switch(spark, model_dir, version)
    saved = _SAVED.setdefault(model_dir, [])
    saved.append(path)
    while len(saved) > 2:
        delete_own_folder(spark, saved.pop(0))
    return path


def _switch(spark: SparkSession, model_dir: str, version: str) -> None:
    """Name the current version in a new file, then put that in the old one's place in one step."""
    context = spark.sparkContext
    fs, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
    part, target = _hadoop_path(spark, f"{model_dir}/.{version}"), _hadoop_path(spark, f"{model_dir}/{CURRENT}")
    out = part.getFileSystem(conf).create(part)
    out.write(version.encode())
    out.close()
    replace = context._gateway.new_array(getattr(fs, "Options$Rename"), 1)
    replace[0] = getattr(fs, "Options$Rename").OVERWRITE
    fs.FileContext.getFileContext(part.getFileSystem(conf).getUri(), conf).rename(part, target, replace)


def current_model(spark: SparkSession, model_dir: str) -> str:
    """The folder of the current version, for the ``load`` of the model's class."""
    model_dir = model_dir.rstrip("/")
    pointer = _hadoop_path(spark, f"{model_dir}/{CURRENT}")
    system = pointer.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(pointer):
        raise FileNotFoundError(f"no model was saved in {model_dir}")
    file = system.open(pointer)
    try:
        return f"{model_dir}/{spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, 'UTF-8')}"
    finally:
        file.close()
