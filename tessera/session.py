"""Session helpers: a tuned local session for scripts and tests, UTC pinning,
and the shared scratch folder used to cut lineage and stage outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_SCRATCH: dict[str, str] = {}
#: Folders that this process staged tables in.
_STAGED: list[str] = []


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "tessera",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect: UTC,
    adaptive execution with skew handling, Arrow transfer and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def pin_utc(spark: SparkSession) -> None:
    """All times in this library are UTC: hours, days and parsed wall-clock
    times are interpreted in UTC whatever the machine's zone is."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Uses the checkpoint folder already set on the context, else the
    ``spark.checkpoint.dir`` setting. Only a local-mode session with neither
    gets a private temporary folder; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    key = sc.applicationId
    if key not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[key] = tempfile.mkdtemp(prefix="tessera-checkpoint-")
    sc.setCheckpointDir(_LOCAL_SCRATCH[key])
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage", **options: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder, with the given
    writer options, and read it back. This fixes non-deterministic columns (partition ids, generated ids)
    and cuts lineage, so that later uses and task retries see the same rows."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    _STAGED.append(path)
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)


def release_staged(spark: SparkSession) -> None:
    """Delete the tables that :func:`materialize` has staged in this process. Call
    it when the results that were built on them have been written or read."""
    while _STAGED:
        delete_own_folder(spark, _STAGED.pop())


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on any file system. Only for folders that the caller has
    itself written in the same run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
