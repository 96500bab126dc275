"""Small NumPy helpers for ragged and grouped data inside tasks."""

from collections.abc import Iterator

import numpy as np


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after another."""
    lengths = lengths.astype(np.int64, copy=False)
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def is_group_start(*keys: np.ndarray) -> np.ndarray:
    """True where any of the keys differs from the place before, and at the first place."""
    opens = np.zeros(len(keys[0]), bool)
    opens[:1] = True
    for key in keys:
        opens[1:] |= key[1:] != key[:-1]
    return opens


def group_bounds(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of every run of equal keys."""
    starts = np.flatnonzero(is_group_start(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def slice_by_weight(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive runs of items; each weighs less than `size` without its last item."""
    starts, lengths = group_bounds(
        (np.cumsum(weights, dtype=np.int64) - weights) // size
    )
    for start, length in zip(starts.tolist(), lengths.tolist()):
        yield slice(start, start + length)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every bit depends on all others (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
