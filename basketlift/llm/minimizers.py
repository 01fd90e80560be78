"""Minimizers over sliding word windows, used to find candidate duplicates with one row per few words.

A window's *anchor* is its minimizer, the smallest hash among its word n-grams (Roberts et al., 2004), so equal
windows have equal anchors. Consecutive windows usually share a minimizer position and then form one *segment*.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from basketlift.llm.arrays import concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Segment `i` covers `size[i]` windows that share `anchor[i]`, starting at word `start[i]` of text `text[i]`.

    `variant` is a hash of all the segment's words, and `is_crowded` flags hot anchors with many variants.
    """

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    variant: np.ndarray
    is_crowded: np.ndarray

    def take(self, rows: np.ndarray) -> Segments:
        return Segments(*[column[rows] for column in self])


def find_segments(texts: Sequence[bytes], window: int, phrase_words: int) -> Segments:
    """Group the windows of each text into segments, in order. Texts shorter than `window` words yield none."""
    hashes_by_text = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in texts
    ]
    lengths = np.fromiter(map(len, hashes_by_text), int)
    word_hashes = np.concatenate([np.empty(0, np.uint64), *hashes_by_text])
    text_starts = lengths.cumsum() - lengths
    phrases_per_window = window - phrase_words + 1
    # Replace the low bits of each hash with its offset in the window, so the leftmost phrase wins ties.
    offset_mask = np.uint64(2 ** (phrases_per_window - 1).bit_length() - 1)
    phrase_hashes = _hash_phrases(word_hashes, phrase_words) & ~offset_mask
    window_hashes = _hash_phrases(word_hashes, window)
    minimizers = phrase_hashes[: len(window_hashes)].copy()
    for offset in range(1, phrases_per_window):
        np.minimum(
            minimizers,
            phrase_hashes[offset : offset + len(minimizers)] | np.uint64(offset),
            out=minimizers,
        )

    window_starts = concat_ranges(text_starts, np.maximum(lengths - window + 1, 0))
    boundaries = np.flatnonzero(
        np.diff(
            window_starts + (minimizers[window_starts] & offset_mask).astype(int),
            prepend=-1,
        )
    )
    segment_starts = window_starts[boundaries]
    sizes = np.diff(boundaries, append=len(window_starts))
    text_indices = np.searchsorted(text_starts, segment_starts, "right") - 1
    # The first and last windows overlap, so together they cover the whole segment.
    variants = _combine_hashes(
        _combine_hashes(
            window_hashes[segment_starts], window_hashes[segment_starts + sizes - 1]
        ),
        sizes.astype(np.uint64),
    )
    anchors = minimizers[segment_starts] & ~offset_mask
    return Segments(
        text_indices,
        segment_starts - text_starts[text_indices],
        sizes,
        anchors,
        variants,
        np.zeros(len(boundaries), bool),
    )


def salt_hot_anchors(segments: Segments, few_variants: int, salt: int) -> Segments:
    """Re-key one batch of segments, given in position order, to reduce skew on hot anchors.

    If a variant occurs three or more times, its first occurrence is the representative. The others only need
    to match that one, so they are grouped with it under an anchor salted with the batch's `salt`. If an anchor
    has more than `few_variants` variants, all are flagged `is_crowded`. One keeps the anchor to propagate
    the flag, and the others are keyed by their variant.
    """
    sorted_segments = segments.take(np.lexsort((segments.variant, segments.anchor)))
    is_anchor_start = _is_run_start(sorted_segments.anchor)
    is_variant_start = is_anchor_start | _is_run_start(sorted_segments.variant)
    anchor_run_ids = is_anchor_start.cumsum()
    variant_run_ids = is_variant_start.cumsum()
    is_hot = (
        np.bincount(anchor_run_ids, is_variant_start)[anchor_run_ids] > few_variants
    )
    is_frequent = np.bincount(variant_run_ids)[variant_run_ids] > 2

    anchors = np.where(
        is_hot & ~is_anchor_start, sorted_segments.variant, sorted_segments.anchor
    )
    unsalted = sorted_segments._replace(anchor=anchors, is_crowded=is_hot).take(
        is_variant_start | ~is_frequent
    )
    salted = sorted_segments._replace(
        anchor=_combine_hashes(sorted_segments.variant, np.uint64(salt))
    ).take(is_frequent)
    return Segments(*map(np.concatenate, zip(unsalted, salted)))


def _hash_phrases(word_hashes: np.ndarray, size: int) -> np.ndarray:
    hashes = word_hashes[: max(len(word_hashes) - size + 1, 0)]
    for offset in range(1, size):
        hashes = _combine_hashes(hashes, word_hashes[offset : offset + len(hashes)])
    return hashes


def _combine_hashes(hashes: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER + other


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.r_[True, values[1:] != values[:-1]][: len(values)]
