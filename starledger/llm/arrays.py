"""NumPy helpers for processing a batch of rows within a task."""

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Multipliers from the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    return itertools.pairwise(
        [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
    )


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row across 64-bit columns. The hash depends on column order."""
    hashes = _GOLDEN
    for column in columns:
        hashes = (column.view(np.uint64) + hashes) * _MIXER
        hashes ^= hashes >> 29
    hashes *= _GOLDEN
    return hashes ^ (hashes >> 32)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split 64-bit values at `offsets` into an Arrow list array (Spark type `array<long>`)."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))
