"""User-defined per-key folds over a stream, with state kept in the
checkpoint (``applyInPandasWithState``).

A fold is a function ``(state, batch) -> state`` where ``state`` is a tuple
matching the state schema (``None`` for a new key) and ``batch`` is a pandas
DataFrame holding the key's new rows of one micro-batch. State never
expires; each micro-batch emits the new state of every key it touched.

Counts, sums and extremes need no fold: Spark's own streaming aggregates keep
them without Python (see :mod:`tessera.streaming.words`)."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The fold runs in Python workers: ship this module's functions with the
# task instead of requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_by_key(stream: DataFrame, key: str, fold: Callable[[tuple | None, pd.DataFrame], tuple],
                state_schema: str, output_schema: str) -> DataFrame:
    """Apply ``fold`` to each key's rows batch by batch; emits
    ``(key, *state)`` rows matching ``output_schema``."""

    def step(key_values: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        current = state.get if state.exists else None
        for batch in batches:
            current = fold(current, batch)
        state.update(current)
        yield pd.DataFrame([(*key_values, *current)], columns=[f.strip().split(" ")[0]
                                                               for f in output_schema.split(",")])

    return stream.groupBy(key).applyInPandasWithState(step, output_schema, state_schema, "update",
                                                      GroupStateTimeout.NoTimeout)
