"""Small shared helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_unit_draw(seed: int, *cols) -> Column:
    """A repeatable pseudo-random number in [0, 1) per row, derived from a hash
    of the seed and the given columns. Unlike ``rand``/``randomSplit`` it does
    not depend on partitioning or file layout, and equal keys draw equally."""
    h = F.xxhash64(F.lit(int(seed)), *[as_col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)
