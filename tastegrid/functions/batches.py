"""Moving between Arrow batches and NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """A column of equally long vectors as a matrix with one row per vector."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and size of each stretch of rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), dtype=bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... starting again for each size: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def rebatch(
    batches: Iterable[pa.RecordBatch], rows: int, keys: Sequence[str] = ()
) -> Batches:
    """Gather batches into ones of about ``rows`` rows, keeping adjacent equal keys together."""
    held, held_rows, wanted = [], 0, rows
    for batch in batches:
        held.append(batch)
        held_rows += batch.num_rows
        if held_rows < wanted:
            continue
        whole = pa.concat_batches(held)
        cut = (
            find_runs(*(whole[key].to_numpy() for key in keys))[0][-1]
            if keys
            else held_rows
        )
        if cut:
            yield whole.slice(0, cut)
        held = [whole.slice(cut)]
        held_rows = held_rows - cut
        wanted = max(rows, 2 * held_rows)
    if held_rows:
        yield pa.concat_batches(held)
