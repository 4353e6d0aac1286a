"""NumPy utilities for 64-bit hashing and ragged arrays, used to process record batches on executors."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from timegrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_columns(columns: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """Compute an element-wise hash of integer arrays with the same shape. Column order affects the result."""
    first, *rest = columns
    state = first.astype(np.uint64) ^ mix(np.array([seed], np.uint64))
    for column in rest:
        state *= HASH_INCREMENT
        state += column.astype(np.uint64, copy=False)
    return mix(state)


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given sizes (an exclusive prefix sum)."""
    return np.cumsum(sizes) - sizes


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and position within the run for every element of runs with the given sizes."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - run_offsets(sizes)[run_idx]


def to_list_array(values: np.ndarray, sizes: np.ndarray | None = None) -> pa.ListArray:
    """Build an Arrow list array with one list per run of ``sizes`` values, or per matrix row if ``sizes`` is None."""
    if sizes is None:
        sizes = np.full(len(values), values.shape[1])
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values.ravel()
    )
