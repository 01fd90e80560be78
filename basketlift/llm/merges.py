"""Apply BPE merges within a task, using a linked list of tokens and a bitmap-indexed bucket queue of ranks.

All pre-tokens in a batch share one list, and the pairs in a rank's bucket are merged in one vectorised step.
The cost of a merge is therefore the same in a megabyte of text without whitespace as in a short word.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from basketlift.llm.arrays import concat_ranges

# Greater than every rank, so a pair that does not form a token is never the minimum.
_NO_TOKEN = 2**31 - 1
_LOW_32_BITS_MASK = 2**32 - 1
_POSITIONS_PER_STEP = 4096
_POSITIONS_QUEUED_AT_ONCE = 2**17


class RankQueue:
    """Bucket queue of positions by merge rank. A hierarchical bitmap of 64-bit words tracks non-empty buckets."""

    def __init__(self, size: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = []
        while size > 1:
            size = (size + 63) // 64
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def push(self, rank: int, positions: np.ndarray) -> None:
        """Add `positions`, which must be in ascending order, to the bucket for `rank`."""
        if rank in self._buckets:
            self._buckets[rank].append(positions)
            return
        self._buckets[rank] = [positions]
        for words in self._levels:
            words[rank >> 6] |= 1 << (rank & 63)
            rank >>= 6

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its sorted positions, using find-first-set from the root down."""
        rank = 0
        for words in reversed(self._levels):
            word = words[rank]
            rank = (rank << 6) + (word & -word).bit_length() - 1
        bit = rank
        for words in self._levels:
            words[bit >> 6] ^= 1 << (bit & 63)
            bit >>= 6
            if words[bit]:
                break
        runs = self._buckets.pop(rank)
        return rank, runs[0] if len(runs) == 1 else np.sort(np.concatenate(runs))


def build_merge_table(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Build a two-row lookup table of mergeable pairs (`left << 32 | right`) and their merged token ranks."""
    entries = sorted(
        (left << 32 | right, rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if (left := ranks.get(token[:split])) is not None
        and (right := ranks.get(token[split:])) is not None
    )
    # Append the largest possible pair as a sentinel, so binary search always returns a valid index.
    return np.array([*entries, (_NO_TOKEN << 32 | _NO_TOKEN, _NO_TOKEN)]).T.copy()


class TokenLinkedList:
    """Doubly linked list of tokens, indexed by the position of their first byte, with gaps between pre-tokens."""

    def __init__(self, byte_ids: np.ndarray, sizes: np.ndarray, table: np.ndarray):
        self._pairs, self._merged = table
        self._gaps = np.r_[0, np.cumsum(sizes + 1)]
        self._token = np.full(self._gaps[-1] + 1, _NO_TOKEN)
        self._token[concat_ranges(self._gaps[:-1] + 1, sizes)] = byte_ids
        length = len(self._token)
        self._following = np.arange(1, length + 1)
        self._preceding = np.arange(-1, length - 1)
        self._pair_rank = np.full(length, _NO_TOKEN, np.int32)
        self._queue = RankQueue(int(self._merged[:-1].max(initial=0)) + 1)
        for offset in range(0, length - 1, _POSITIONS_QUEUED_AT_ONCE):
            starts = np.arange(
                offset, min(offset + _POSITIONS_QUEUED_AT_ONCE, length - 1)
            )
            self._pair_rank[starts] = ranks = self._rank_of(
                self._token[starts], self._token[starts + 1]
            )
            self._enqueue(starts, ranks)

    def merge_all(self) -> pa.ListArray:
        """Apply all merges, lowest rank first and leftmost on ties, and return each pre-token's token ids.

        A queued position is skipped as stale if the pair starting there no longer has the rank it was
        queued with.
        """
        while self._queue:
            rank, pending = self._queue.pop()
            batch = pending[:_POSITIONS_PER_STEP]
            starts = batch[self._pair_rank[batch] == rank]
            last_processed = (
                self._merge(rank, self._without_overlaps(starts))
                if len(starts)
                else batch[-1]
            )
            if last_processed < pending[-1]:
                self._queue.push(
                    rank, pending[pending.searchsorted(last_processed, "right") :]
                )
        token_starts = np.flatnonzero(self._token != _NO_TOKEN)
        return pa.ListArray.from_arrays(
            token_starts.searchsorted(self._gaps),
            self._token[token_starts].astype(np.int32),
        )

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs (as in `aaaa`), starting with the first."""
        overlaps = self._following[starts[:-1]] == starts[1:]
        if not overlaps.any():
            return starts
        indices = np.arange(len(starts))
        run_start = np.maximum.accumulate(np.where(np.r_[False, overlaps], 0, indices))
        return starts[(indices - run_start) % 2 == 0]

    def _merge(self, rank: int, starts: np.ndarray) -> int:
        """Merge pairs as if sequentially from left to right, and return the last merged position.

        Stops after any merge that creates a lower-ranked pair, because that pair must be merged next.
        """
        tokens = self._token
        next_positions = self._following
        right_starts = next_positions[starts]
        prev_starts = self._preceding[starts]
        ends = next_positions[right_starts]
        left_tokens = tokens[prev_starts]
        adjacent = np.flatnonzero(ends[:-1] == starts[1:])
        prev_starts[adjacent + 1], left_tokens[adjacent + 1] = starts[adjacent], rank
        left_ranks = self._rank_of(left_tokens, rank)
        right_ranks = self._rank_of(rank, tokens[ends])
        if (has_lower_rank := np.minimum(left_ranks, right_ranks) < rank)[:-1].any():
            return self._merge(rank, starts[: has_lower_rank.argmax() + 1])

        tokens[starts], next_positions[starts], self._preceding[ends] = (
            rank,
            ends,
            starts,
        )
        tokens[right_starts] = self._pair_rank[right_starts] = _NO_TOKEN
        # Write order matters: for adjacent merges, the later one sets the rank of the pair between them.
        self._pair_rank[starts] = right_ranks
        self._pair_rank[prev_starts] = left_ranks
        self._enqueue(
            np.concatenate([prev_starts, starts]),
            np.concatenate([left_ranks, right_ranks]),
        )
        return starts[-1]

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_TOKEN)

    def _enqueue(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        entries = np.sort((ranks << 32 | positions)[ranks != _NO_TOKEN])
        if len(entries):
            ranks = entries >> 32
            positions = entries & _LOW_32_BITS_MASK
            boundaries = [
                0,
                *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(),
                len(entries),
            ]
            for start, end in pairwise(boundaries):
                self._queue.push(ranks.item(start), positions[start:end])
