"""Message-topic sources for Structured Streaming.

A topic is read either from Kafka (``kafka.bootstrap.servers`` given) or from
a folder of Parquet dump files holding the same fields as Kafka records:
``topic, kafka_partition, msg_offset, msg_key, msg_value, msg_time``. Both
yield the same columns; dump files are taken in arrival (file) order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

TOPIC_SCHEMA = ("topic string, kafka_partition int, msg_offset bigint, msg_key binary, msg_value binary, "
                "msg_time timestamp")

MESSAGE_ID = ["topic", "kafka_partition", "msg_offset"]


def read_topic_stream(spark: SparkSession, topics: list[str], dump_dir: str | None = None,
                      file_glob: str | None = None, bootstrap_servers: str | None = None,
                      max_files_per_trigger: int | None = None, kafka_options: dict | None = None) -> DataFrame:
    """A streaming DataFrame of the subscribed topics' records."""
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest"))
        for key, value in (kafka_options or {}).items():
            reader = reader.option(key, value)
        raw = reader.load()
        return raw.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
                          F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
                          F.col("timestamp").alias("msg_time"))
    if dump_dir is None:
        raise ValueError("either bootstrap_servers or dump_dir is required")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(dump_dir).where(F.col("topic").isin(*topics))


def cut_by_offset(dump: DataFrame, folder: str, offsets_per_batch: int | None = None) -> int:
    """Write a topic dump as arrival files that each hold one range of offsets of all its
    partitions, so that :func:`read_topic_stream` with ``max_files_per_trigger=1`` takes a
    bounded part at a time, however large the dump's own files are. Returns the number of
    files. ``offsets_per_batch`` defaults to a quarter of the offsets, a million at most.

    The files' times follow the offsets, so the stream takes them in that order (on stores
    that cannot set times, in the order in which they were written)."""
    spark = dump.sparkSession
    highest = dump.agg(F.max("msg_offset")).first()[0]
    if highest is None:
        dump.limit(0).coalesce(1).write.parquet(folder)
        return 0
    step = offsets_per_batch or min(1_000_000, highest // 4 + 1)
    cut = dump.withColumn("arrival", F.floor(F.col("msg_offset") / step))
    cut.repartition(highest // step + 1, "arrival").write.partitionBy("arrival").parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = system.listFiles(path, True)
    files = []
    while found.hasNext():
        file = found.next()
        if file.getPath().getName().endswith(".parquet"):
            files.append((int(file.getPath().getParent().getName().split("=")[1]), file.getModificationTime(), file.getPath()))
    first = min((time for _, time, _ in files), default=0)
    for arrival, _, file in files:
        system.setTimes(file, first + arrival, -1)
    return len(files)


def decode_messages(records: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Drop redelivered copies (same topic, partition and offset) and decode
    key and value bytes as UTF-8 text.

    Without ``redelivery_horizon`` every message id stays in the state store
    for good, which is exact whatever the delay of a redelivery. With a
    horizon such as ``"3 days"``, ids are kept only that long past the
    event-time watermark of ``msg_time``, which bounds the state of a
    long-running stream."""
    if redelivery_horizon:
        unique = records.withWatermark("msg_time", redelivery_horizon).dropDuplicatesWithinWatermark(MESSAGE_ID)
    else:
        unique = records.dropDuplicates(MESSAGE_ID)
    return unique.select(
        *MESSAGE_ID, F.col("msg_key").cast("string").alias("key"), F.col("msg_value").cast("string").alias("value"),
        "msg_time")
