"""Patience diff and common block detection for two sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[range]:
    """Return the index ranges of `right` that align with `left` and are contiguous in both, in order.

    A single diff preserves order and matches each item at most once, so it misses moved or repeated items of
    `right`. These are diffed again with recursive halving, so even a reversed text needs few rounds.
    """
    left_positions = defaultdict(list)
    for index, item in enumerate(left):
        left_positions[item].append(index)
    alignment = {j: i for i, j in patience_diff(left, right)}
    pending = [
        [
            j
            for j, item in enumerate(right)
            if item in left_positions and j not in alignment
        ]
    ]
    while pending:
        right_indices = pending.pop()
        left_indices = sorted(
            i
            for item in {right[j] for j in right_indices}
            for i in left_positions[item]
        )
        matches = patience_diff(
            [left[i] for i in left_indices], [right[j] for j in right_indices]
        )
        alignment.update((right_indices[j], left_indices[i]) for i, j in matches)
        # A single item is only diffed against equal items, so halving terminates with every item aligned.
        if len(right_indices) > 1 and (
            unmatched := [j for j in right_indices if j not in alignment]
        ):
            pending += [
                unmatched[: len(unmatched) // 2],
                unmatched[len(unmatched) // 2 :],
            ]
    starts = [j for j in sorted(alignment) if alignment.get(j - 1) != alignment[j] - 1]
    ends = [
        j + 1 for j in sorted(alignment) if alignment.get(j + 1) != alignment[j] + 1
    ]
    return list(map(range, starts, ends))


def patience_diff(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the sorted index pairs matched by patience diff.

    The common prefix and suffix are matched first, then the longest common subsequence of the items between
    them that are unique on both sides. The gaps around those matches are aligned recursively.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and left[i_end - 1] == right[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        left_unique, right_unique = _find_unique_positions(
            left, i, i_end
        ), _find_unique_positions(right, j, j_end)
        lcs = _longest_increasing_subsequence(
            [
                (index, right_unique[item])
                for item, index in left_unique.items()
                if item in right_unique
            ]
        )
        if lcs:
            matches += lcs
            for next_i, next_j in [*lcs, (i_end, j_end)]:
                gaps.append((i, next_i, j, next_j))
                i, j = next_i + 1, next_j + 1
    return sorted(matches)


def _find_unique_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(items[start:end])
    return {
        items[index]: index for index in range(start, end) if counts[items[index]] == 1
    }


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of `pairs` whose second element increases, using patience sorting."""
    pile_tops, pile_indices = [], []
    for _, value in pairs:
        pile = bisect_left(pile_tops, value)
        pile_tops[pile : pile + 1] = [value]
        pile_indices.append(pile)
    subsequence = []
    for pair, pile in zip(reversed(pairs), reversed(pile_indices)):
        if pile == len(pile_tops) - len(subsequence) - 1:
            subsequence.append(pair)
    return subsequence[::-1]
