"""Executor-side routines for the sparse suffix sort: suffix selection and per-bucket sorting.

A *window* is a substring of the minimum repeat length. Its *anchor* is the position of its minimizer
(the n-gram with the smallest hash), so equal windows have their anchor at the same offset. Consecutive
windows usually share an anchor, and together form a *segment*. Only suffixes that start at anchors are
sorted; each carries its segment, which is enough to compare all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from basketlift.llm.arrays import concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_STEP = 2**16
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def anchor_prefix_length(window: int) -> int:
    """Return the number of bytes of a window guaranteed to lie at or after its anchor."""
    return max(1, window // 4)


def find_segments(
    text: bytes, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each segment's anchor and the starts of its first and last window, in bounded chunks."""
    gram_size = min(8, anchor_prefix_length(window))
    grams_per_window = window - anchor_prefix_length(window) + 1
    for base in range(0, len(text) - window + 1, _WINDOWS_PER_STEP):
        chunk = text[base : base + _WINDOWS_PER_STEP + window - 1]
        num_grams = len(chunk) - window + grams_per_window
        grams = np.ndarray(num_grams, "<u8", chunk + bytes(8), strides=1) << np.uint64(
            64 - 8 * gram_size
        )
        minimizers = (grams * _HASH_MULTIPLIER & ~_LOW_32_BITS_MASK) | np.arange(
            num_grams, dtype=np.uint64
        )
        width = 1
        while width < grams_per_window:
            step = min(width, grams_per_window - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        bounds = np.concatenate(
            (
                [0],
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                [len(minimizers)],
            )
        )
        anchors = (minimizers[bounds[:-1]] & _LOW_32_BITS_MASK).astype(np.int64)
        yield base + anchors, base + bounds[:-1], base + bounds[1:] - 1


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix, using three-way radix quicksort.

    Rows are compared one eight-byte word at a time. Each round partitions every unsorted range, and
    the partition equal to the pivot advances to the next word.
    """
    words = np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8))).view(">u8")
    order = np.arange(len(words))
    start, size, depth = np.array([[0], [len(words)], [0]])
    rng = np.random.default_rng(0)
    while (unsorted := (size > 1) & (depth < words.shape[1])).any():
        start = start[unsorted]
        size = size[unsorted]
        depth = depth[unsorted]
        indices = concat_ranges(start, size)
        range_ids = np.repeat(np.arange(len(start)), size)
        pivot = words[order[start + rng.integers(size)], depth][range_ids]
        word = words[order[indices], depth[range_ids]]
        partition_ids = 3 * range_ids + (word >= pivot) + (word > pivot)
        order[indices] = order[indices[np.argsort(partition_ids, kind="stable")]]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(start)).reshape(
            -1, 3
        )
        start = (
            start[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        size = partition_sizes.ravel()
        depth = (depth[:, None] + [0, 1, 0]).ravel()
    return order


class SortedBucket:
    """The segments of one bucket, sorted both forward and backward from their anchors.

    Two windows with the same anchor offset are equal if and only if they fall in the same common-prefix
    run in both sort orders. Bytes outside a segment may affect the order, but never window equality.
    """

    def __init__(
        self, data: np.ndarray, lengths: np.ndarray, before: np.ndarray, window: int
    ):
        self._window = window
        self._before = before
        self._after = lengths - before
        self._strings = sliding_window_view(np.pad(data, window), window)
        self._anchors = window + np.cumsum(lengths) - self._after
        self._forward = _build_suffix_array(self._strings[self._anchors])
        reversed_prefixes = self._strings[self._anchors - window, ::-1]
        self._backward = _build_suffix_array(
            reversed_prefixes[:, : window - anchor_prefix_length(window) + 1]
        )

    def shared_with(self, splitter: bytes) -> np.ndarray:
        """Return the length of the longest common prefix of each suffix and `splitter`."""
        padded = np.frombuffer(splitter.ljust(self._window, b"\0"), np.uint8)
        return np.minimum(
            _common_prefix_lengths(self._strings[self._anchors], padded), len(splitter)
        )

    def equal_windows(self, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows with a window starting `offset` bytes before the anchor, and their content ids."""
        rows = np.flatnonzero(
            (offset <= self._before) & (self._window - offset <= self._after)
        )
        forward_ids = _assign_run_ids(*self._forward, self._window - offset)[rows]
        backward_ids = _assign_run_ids(*self._backward, offset)[rows]
        return rows, forward_ids * len(self._before) + backward_ids

    def windows(self, rows: np.ndarray, offset: int) -> list[bytes]:
        """Return the window starting `offset` bytes before the anchor for each of `rows`."""
        return [
            string.tobytes() for string in self._strings[self._anchors[rows] - offset]
        ]


def _build_suffix_array(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's rank in sorted order, and the longest common prefix (LCP) array."""
    order = multikey_quicksort(strings)
    sorted_strings = strings[order]
    return np.argsort(order), _common_prefix_lengths(
        sorted_strings[1:], sorted_strings[:-1]
    )


def _assign_run_ids(
    ranks: np.ndarray, lcp: np.ndarray, prefix_length: int
) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lcp < prefix_length)))[ranks]


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = left != right
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), left.shape[1])
