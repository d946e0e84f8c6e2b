"""Vector columns built inside the JVM."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, functions as F, types as T

_VECTOR_JSON = T.StructType([T.StructField("v", VectorUDT())])


def sparse_vector(size, indices, values) -> Column:
    """A ``SparseVector`` column from a size and 0-based ascending ``indices``
    with their ``values`` (array columns). The vector is assembled through
    its JSON form, so no Python function runs and nothing is densified."""
    size = F.lit(size) if isinstance(size, int) else (F.col(size) if isinstance(size, str) else size)
    indices = F.col(indices) if isinstance(indices, str) else indices
    values = F.col(values) if isinstance(values, str) else values
    as_json = F.to_json(F.struct(F.struct(F.lit(0).alias("type"), size.alias("size"), indices.alias("indices"),
                                          values.alias("values")).alias("v")))
    return F.from_json(as_json, _VECTOR_JSON)["v"]
