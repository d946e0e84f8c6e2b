"""Apply a function to every row together with the row that follows it in id order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NO_ID = (1 << 63) - 1
ROWS_OUT = 2000


def map_with_next(df: DataFrame, id_col: str, text_col: str, fn: Callable[[int | None, str, str], tuple],
                  schema: str) -> DataFrame:
    """Rows ``fn(id, text, next text)`` of ``schema``; the first row follows the last.

    Texts move once: ids are cut into ranges, each range is sorted and read as a
    stream, and the first row of a range also goes to the end of the range before.
    Null texts count as empty, a null id comes last, rows that share an id follow
    each other by text; an empty table gives an empty result."""
    spark = df.sparkSession
    rows = df.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    n = max(2, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.approxQuantile("id", [i / n for i in range(1, n)], 0.25 / n)
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    located = rows.withColumn("_id", F.col("id").cast("double"))
    if len(splits) > 2:
        located = Bucketizer(splits=splits, inputCol="_id", outputCol="part").transform(located)
    else:
        located = located.withColumn("part", F.lit(0.0))
    located = located.drop("_id").withColumn("part", F.col("part").cast("int"))
    firsts = sorted(located.groupBy("part").agg(F.min("id")).collect())
    ahead = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    copies = (located.join(F.broadcast(spark.createDataFrame(ahead, "id long, before int")), "id", "left")
              .select("id", "text", F.explode(F.array_compact(F.array(
                  F.struct("part", F.lit(0).alias("ahead")),
                  F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("part"), F.lit(1).alias("ahead")))
              ))).alias("at"))
              .select("at.part", "at.ahead", "id", "text"))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held, part = [], None, None
        for batch in batches:
            for at, is_ahead, row_id, text in zip(*(batch.column(i) for i in range(4))):
                at, text = at.as_py(), text.as_py()
                if held is not None and at == part:
                    out.append(fn(*held, text))
                held, part = None if is_ahead.as_py() else (None if row_id.as_py() == NO_ID else row_id.as_py(), text), at
                if len(out) >= ROWS_OUT:
                    yield pa.RecordBatch.from_pylist([dict(zip(arrow_schema.names, r)) for r in out], arrow_schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(arrow_schema.names, r)) for r in out], arrow_schema)

    return (copies.repartition(n // 4, "part").sortWithinPartitions("part", "ahead", "id", "text")
            .mapInArrow(stream, schema))
