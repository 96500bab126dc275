"""Word shingle hashing and SimHash fingerprints over sliding windows of shingles.

Votes are stored in bit-sliced (vertical) counters: bit plane d is a 64-bit word holding bit d of all 64 counts. One
array operation therefore updates every count of every window, and larger windows reuse the counts of smaller ones.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from wearwatch.llm.arrays import concat_ranges, mix64
from wearwatch.llm.hamming import BITS

_NON_ASCII_SEPARATORS = re.compile(r"[^\x00-\x7f\w]")
_ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

# Bit planes, least significant first. Each is an array with one 64-bit word per window.
BitSlicedCounts = list[np.ndarray]


def hash_shingles(
    texts: Sequence[str], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the shingle count of each text.

    Words are runs of letters and digits, compared case-insensitively.
    """
    casefolded = (
        (
            text.casefold()
            if text.isascii()
            else _NON_ASCII_SEPARATORS.sub(" ", text.casefold())
        )
        for text in texts
    )
    encoded = [text.encode() for text in casefolded]
    word_starts, word_hashes = _hash_words(
        b" ".join([b"", *encoded, b" " * 8]).translate(_ASCII_SEPARATORS)
    )
    word_counts = np.diff(
        np.searchsorted(
            word_starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
        )
    )
    padded_hashes = np.append(word_hashes, np.zeros(shingle_words, np.uint64))
    shingle_hashes = np.zeros(word_counts.sum(), np.uint64)
    for offset in range(shingle_words):
        shingle_hashes = (
            shingle_hashes * np.uint64(0x9E3779B97F4A7C15)
            + padded_hashes[offset : offset + len(shingle_hashes)]
        )
    shingle_counts = np.maximum(word_counts - shingle_words + 1, 0)
    return (
        mix64(
            shingle_hashes[
                concat_ranges(np.cumsum(word_counts) - word_counts, shingle_counts)
            ]
        ),
        shingle_counts,
    )


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and hash of every word in `data`, which must start with one space and end with eight.

    A word's hash is the sum of one term per 8-byte block.
    """
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T + 1
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_blocks(offsets: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        return mix64(
            blocks[offsets]
            << (8 * np.maximum(offsets + 8 - word_ends, 0)).view(np.uint64)
        )

    hashes = hash_blocks(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    extra_blocks = (ends[long_words] - starts[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_blocks)
    block_indices = concat_ranges(1, extra_blocks)
    np.add.at(
        hashes,
        word_indices,
        mix64(
            hash_blocks(starts[word_indices] + 8 * block_indices, ends[word_indices])
            + block_indices.view(np.uint64)
        ),
    )
    return starts, hashes


def compute_simhash(shingles: np.ndarray) -> np.uint64:
    """Return the SimHash: the bits set in more than half of the shingle hashes."""
    votes = np.unpackbits(shingles.view(np.uint8)).reshape(-1, BITS).sum(axis=0)
    return np.packbits(2 * votes > len(shingles)).view(np.uint64)[0]


def iter_sliding_simhashes(
    shingles: np.ndarray, sizes: Iterable[int]
) -> Iterator[np.ndarray]:
    """For each of the increasing `sizes`, yield `compute_simhash` of every window of that size, ordered by start."""
    votes, prev_size = [], 0
    for size in sizes:
        votes = _add_votes(
            votes, _count_window_votes(shingles[prev_size:], size - prev_size), size
        )
        prev_size = size
        yield _threshold_votes(votes, size // 2 + 1)


def _count_window_votes(shingles: np.ndarray, size: int) -> BitSlicedCounts:
    """Count the votes of every window of `size` shingles by recursively summing its two halves."""
    if size == 1:
        return [shingles]
    half_votes = _count_window_votes(shingles, size // 2)
    votes = _add_votes(half_votes, [plane[size // 2 :] for plane in half_votes], size)
    return _add_votes(votes, [shingles[size - 1 :]], size) if size % 2 else votes


def _add_votes(
    left: BitSlicedCounts, right: BitSlicedCounts, max_count: int
) -> BitSlicedCounts:
    """Add two bit-sliced counts, truncating to the number of windows in `right`. No sum may exceed `max_count`."""
    num_windows, total, carry = len(right[0]), [], []
    for bit in range(max_count.bit_length()):
        plane, *addends = [
            votes[bit][:num_windows] for votes in (left, right) if bit < len(votes)
        ] + carry
        carry = []
        for addend in addends:
            if bit + 1 < max_count.bit_length():
                carry = [plane & addend | carry[0] if carry else plane & addend]
            plane = plane ^ addend
        total.append(plane)
    return total


def _threshold_votes(votes: BitSlicedCounts, threshold: int) -> np.ndarray:
    """Return the bits whose count is at least a positive `threshold`. Planes below its lowest set bit have no effect."""
    lowest_bit = (threshold & -threshold).bit_length() - 1
    mask = votes[lowest_bit]
    for bit in range(lowest_bit + 1, len(votes)):
        mask = mask & votes[bit] if threshold >> bit & 1 else mask | votes[bit]
    return mask
