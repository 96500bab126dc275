"""Task-local routines that split texts into runs of windows and find equal windows with a depth-limited radix sort.

A window is the first `depth` bytes of a suffix. Its anchor (minimizer) is the minimum hash of its 16-byte substrings,
so equal windows have equal anchors and adjacent windows usually share one. A run is a sequence of consecutive windows
with the same anchor; a run of n windows takes only `n + depth - 1` bytes.
"""

from typing import NamedTuple

import numpy as np

from wearwatch.llm.arrays import group_bounds, is_group_start, concat_ranges

ANCHOR_BYTES = 16
RUN_DTYPE = np.dtype(
    [
        ("anchor", "<u8"),
        ("doc_key", "<i8"),
        ("text_key", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
    ]
)

_WORD_BYTES = 8
_PLACES_AT_ONCE = 32_768


class Runs(NamedTuple):
    """`RUN_DTYPE` records and their start offsets (`places`) in the `data` buffer, which ends with 8 padding bytes."""

    data: bytes
    records: np.ndarray
    places: np.ndarray

    @classmethod
    def of_pieces(cls, pieces: list[bytes], records: np.ndarray, depth: int) -> "Runs":
        """Build runs from their records and their bytes, stored contiguously in `pieces`."""
        lengths = records["windows"].astype(np.int64) + depth - 1
        return cls(
            b"".join([*pieces, bytes(_WORD_BYTES)]),
            records,
            np.cumsum(lengths) - lengths,
        )

    def take(self, indexer: np.ndarray | slice) -> "Runs":
        """Select a subset of the runs, sharing the same buffer."""
        return Runs(self.data, self.records[indexer], self.places[indexer])

    def plus(self, *others: "Runs") -> "Runs":
        """Concatenate these runs with others that share the same buffer."""
        _, records, offsets = zip(self, *others)
        return Runs(self.data, np.concatenate(records), np.concatenate(offsets))

    def parts(
        self,
        run_indices: np.ndarray,
        window_offsets: np.ndarray,
        windows: np.ndarray | int,
    ) -> "Runs":
        """Return sub-runs of `windows` windows each, starting `window_offsets` into the runs at `run_indices`."""
        records = self.records[run_indices]
        records["start"] += window_offsets
        records["windows"] = windows
        return Runs(self.data, records, self.places[run_indices] + window_offsets)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's run index and its offset within that run."""
        counts = self.records["windows"]
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(0, counts)

    def pieces(self, depth: int) -> list[bytes]:
        """Return the bytes of each run."""
        ends = self.places + self.records["windows"] + depth - 1
        return [
            self.data[start:end]
            for start, end in zip(self.places.tolist(), ends.tolist())
        ]

    def in_order(self) -> "Runs":
        """Return the runs sorted by anchor, then by position in the corpus."""
        return self.take(
            np.lexsort(
                [
                    self.records[name]
                    for name in ("start", "text_key", "doc_key", "anchor")
                ]
            )
        )


def split_into_runs(
    texts: list[bytes], doc_keys: np.ndarray, text_keys: np.ndarray, depth: int
) -> Runs:
    """Split texts into runs so that every window contained in a single text belongs to exactly one run."""
    lengths = np.array([len(text) for text in texts], np.int64)
    data = b"".join([*texts, bytes(depth + _WORD_BYTES)])
    text_starts = np.cumsum(lengths) - lengths
    past_last_window = text_starts + np.maximum(lengths - depth + 1, 0)
    change_offsets, anchors = _find_anchor_changes(data, int(lengths.sum()) + 1, depth)

    boundaries = np.sort(
        np.concatenate([change_offsets, text_starts, past_last_window])
    )
    text_indices = np.searchsorted(text_starts, boundaries[:-1], side="right") - 1
    valid_indices = np.flatnonzero(
        (boundaries[:-1] < boundaries[1:])
        & (boundaries[:-1] < past_last_window[text_indices])
    )
    offsets = boundaries[valid_indices]
    text_indices = text_indices[valid_indices]
    records = np.empty(len(valid_indices), RUN_DTYPE)
    records["anchor"] = anchors[
        np.searchsorted(change_offsets, offsets, side="right") - 1
    ]
    records["doc_key"], records["text_key"] = (
        doc_keys[text_indices],
        text_keys[text_indices],
    )
    records["start"], records["windows"] = (
        offsets - text_starts[text_indices],
        boundaries[valid_indices + 1] - offsets,
    )
    return Runs(data, records, offsets)


def _sliding_uint64(data: bytes) -> np.ndarray:
    """Return a strided view of `data` with one little-endian uint64 starting at every byte offset."""
    return np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1)


def _find_anchor_changes(
    data: bytes, count: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets below `count` where the anchor may change, and the anchor that starts at each."""
    words = _sliding_uint64(data)
    hashes_per_window = depth - ANCHOR_BYTES + 1
    change_offsets = []
    anchors = []
    for start in range(0, count, _PLACES_AT_ONCE):
        mixed = words[
            start : min(start + _PLACES_AT_ONCE, count) + depth - _WORD_BYTES
        ] * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> 32
        min_hashes = (
            mixed[:-_WORD_BYTES] * np.uint64(0xBF58476D1CE4E5B9) + mixed[_WORD_BYTES:]
        )
        width = 1
        while width < hashes_per_window:
            step = min(width, hashes_per_window - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        change_indices = np.flatnonzero(is_group_start(min_hashes))
        change_offsets.append(start + change_indices)
        anchors.append(min_hashes[change_indices])
    return np.concatenate(change_offsets), np.concatenate(anchors)


def find_equal_suffixes(
    data: bytes, offsets: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """MSD radix sort suffixes by their first `depth` bytes within `groups`, which must be in ascending order.

    Each pass sorts every group by its next digit (as many bytes as fit in a 64-bit word alongside the group id) and
    splits the group where the digit changes. Singleton groups are fully sorted and are dropped. Returns the indices of
    the remaining suffixes in stable sorted order, and group ids that identify equal windows.
    """
    words = _sliding_uint64(data)
    indices = np.arange(len(offsets))
    groups = groups.astype(np.uint64)
    sorted_bytes = 0
    while sorted_bytes < depth and len(indices):
        digit_bytes = min(
            (63 - int(groups[-1]).bit_length()) // 8, depth - sorted_bytes
        )
        digits = words[sorted_bytes:][offsets].byteswap() >> 8 * (
            _WORD_BYTES - digit_bytes
        )
        sorted_bytes += digit_bytes
        if ((digits[1:] != digits[:-1]) & (groups[1:] == groups[:-1])).any():
            keys = groups << 8 * digit_bytes | digits
            order = np.argsort(keys, kind="stable")
            is_start = is_group_start(keys[order])
            is_tied = ~(is_start & np.append(is_start[1:], True))
            indices = indices[order[is_tied]]
            offsets = offsets[order[is_tied]]
            groups = np.cumsum(is_start[is_tied], dtype=np.uint64)
    return indices, groups


def split_duplicate_windows(runs: Runs, depth: int) -> tuple[Runs, Runs]:
    """Split runs sorted by `in_order` into the first occurrence of each window and its later duplicates.

    Extra copies of a first occurrence at the same offset of the same document are excluded from both results.
    """
    run_indices, window_offsets = runs.windows()
    anchor_ids = np.cumsum(is_group_start(runs.records["anchor"]))
    tied_indices, groups = find_equal_suffixes(
        runs.data,
        runs.places[run_indices] + window_offsets,
        anchor_ids[run_indices],
        depth,
    )
    doc_ordinals = np.cumsum(
        is_group_start(runs.records["doc_key"], runs.records["text_key"])
    )
    positions = ((doc_ordinals << 32) + runs.records["start"])[
        run_indices[tied_indices]
    ] + window_offsets[tied_indices]
    starts, lengths = group_bounds(groups)
    is_duplicate = positions > np.repeat(
        np.minimum.reduceat(positions, starts), lengths
    )

    first_mask = np.ones(len(run_indices), bool)
    duplicate_mask = np.zeros(len(run_indices), bool)
    first_mask[tied_indices], duplicate_mask[tied_indices] = False, is_duplicate
    first_mask[tied_indices[~is_duplicate][is_group_start(groups[~is_duplicate])]] = (
        True
    )

    def mask_to_runs(mask: np.ndarray) -> Runs:
        run_starts, counts = group_bounds(run_indices, mask)
        run_starts, counts = run_starts[mask[run_starts]], counts[mask[run_starts]]
        return runs.parts(run_indices[run_starts], window_offsets[run_starts], counts)

    return mask_to_runs(first_mask), mask_to_runs(duplicate_mask)
