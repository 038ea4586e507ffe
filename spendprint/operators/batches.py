"""Views of Arrow batches for the few operators that do array arithmetic inside their tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def rebatch_into_tables(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """A task's batches regrouped into tables of exactly ``rows`` rows, and one of the remainder."""
    waiting = None
    for batch in batches:
        arrived = pa.Table.from_batches([batch])
        waiting = arrived if waiting is None else pa.concat_tables([waiting, arrived])
        while waiting.num_rows >= rows:
            yield waiting.slice(0, rows)
            waiting = waiting.slice(rows)
    if waiting:
        yield waiting


def extract_numeric_columns(
    table: pa.Table | pa.RecordBatch, names: Sequence[str]
) -> list[np.ndarray]:
    """The named columns as arrays of doubles. Null becomes NaN."""
    return [
        np.asarray(table[name].to_numpy(zero_copy_only=False), dtype=float)
        for name in names
    ]
