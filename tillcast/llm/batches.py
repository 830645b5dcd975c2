"""Reading sorted partitions group by group inside `mapInArrow`."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables that hold only whole groups, with the row offsets at which groups begin (and the end).

    The rows must be sorted by `keys`, columns without nulls. A group is held back until the next one begins,
    so memory is bounded by one batch plus the largest group.
    """
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        if not table.num_rows:
            continue
        starts = _starts(table, keys)
        cut = starts[-1]
        held = table.slice(cut)
        if cut:
            yield table.slice(0, cut).combine_chunks(), starts
    if held is not None and held.num_rows:
        yield held.combine_chunks(), np.array([0, held.num_rows])


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for k in keys:
        column = table[k].to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def share_smaller_key(keys: np.ndarray, key: int) -> np.ndarray:
    """Which pairs of rows of `keys` have a key below `key` in common, as a square matrix.

    Rows that meet in several buckets can so be left to the bucket with the smallest key.
    """
    shared = np.zeros((len(keys), len(keys)), bool)
    row, column = np.nonzero(keys < key)
    smaller = keys[row, column]
    order = np.argsort(smaller, kind="stable")
    for same in np.split(row[order], np.flatnonzero(np.diff(smaller[order])) + 1):
        if len(same) > 1:
            shared[np.ix_(same, same)] = True
    return shared
