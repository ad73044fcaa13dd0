"""Whole groups out of sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def _values(column: pa.Array) -> np.ndarray:
    if pa.types.is_integer(column.type):
        return column.to_numpy(zero_copy_only=False)
    values = np.empty(len(column), dtype=object)
    values[:] = column.to_pylist()
    return values


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each run of rows that agree in the integer ``keys``. The
    rows must come sorted by them; a group may span several batches."""
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {name: _values(batch.column(name)) for name in batch.schema.names}
        if held:
            rows = {name: np.concatenate([held[name], values]) for name, values in rows.items()}
        changes = np.any([rows[k][1:] != rows[k][:-1] for k in keys], axis=0)
        bounds = [0, *(np.flatnonzero(changes) + 1).tolist()]
        for start, end in pairwise(bounds):
            yield {name: values[start:end] for name, values in rows.items()}
        held = {name: values[bounds[-1] :] for name, values in rows.items()}
    if held:
        yield held
