"""Word-level suffix automata. A task builds one from a reference shard and matches texts against it."""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import chain, count, repeat
from typing import NamedTuple

import numpy as np

# These sentinels differ from each other and from every word id, so no match crosses an excerpt boundary.
_UNKNOWN, _SEPARATOR = -1, -2


class SuffixAutomaton(NamedTuple):
    """Minimal automaton that recognises every substring of a sequence, stored as flat arrays.

    State `s` has a transition on `symbols[i]` to `targets[i]` for each `i` in
    `range(first_edge[s], first_edge[s + 1])`, sorted by symbol. A state represents substrings that are longer
    than those of its suffix `link`, have at most `length` symbols, and first end at position `first_end`.
    """

    first_edge: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    length: np.ndarray
    first_end: np.ndarray

    @classmethod
    def of(cls, sequence: Iterable[int]) -> SuffixAutomaton:
        """Build the automaton with the online linear-time algorithm (Blumer et al., 1985)."""
        edges = [{}]
        link = [-1]
        length = [0]
        first_end = [0]
        last = 0
        for position, symbol in enumerate(sequence):
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            length.append(position + 1)
            first_end.append(position)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = link[state]
            if state < 0:
                continue
            next_state = link[last] = edges[state][symbol]
            if length[next_state] > length[state] + 1:
                clone = len(edges)
                edges.append(edges[next_state].copy())
                link.append(link[next_state])
                length.append(length[state] + 1)
                first_end.append(first_end[next_state])
                link[next_state] = link[last] = clone
                while state >= 0 and edges[state][symbol] == next_state:
                    edges[state][symbol] = clone
                    state = link[state]

        degrees = np.fromiter(map(len, edges), np.int32)
        symbols = np.fromiter(chain.from_iterable(edges), np.int32)
        targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int32)
        order = np.lexsort((symbols, np.repeat(np.arange(len(edges)), degrees)))
        arrays = (
            np.r_[0, degrees.cumsum()],
            symbols[order],
            targets[order],
            [0, *link[1:]],
            length,
            first_end,
        )
        return cls(*[np.asarray(array, np.int32) for array in arrays])

    def matching_statistics(
        self, sequence: Iterable[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest matching substring that ends at each position."""
        first_edge, symbols, targets, link, length, _ = map(memoryview, self)
        lengths = []
        states = []
        match_length = 0
        state = 0
        for symbol in sequence:
            while True:
                end = first_edge[state + 1]
                edge = bisect_left(symbols, symbol, first_edge[state], end)
                if edge < end and symbols[edge] == symbol:
                    match_length = match_length + 1
                    state = targets[edge]
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            lengths.append(match_length)
            states.append(state)
        return np.array(lengths, int), np.array(states, int)

    def shortened(self, size: int) -> np.ndarray:
        """Map each state of length at least `size` to the state of its suffix of `size` symbols."""
        states = np.where(
            self.length[self.link] >= size, self.link, np.arange(len(self.link))
        )
        while not np.array_equal(ancestors := states[states], states):
            states = ancestors
        return states


class ReferenceShard(NamedTuple):
    """Suffix automaton over document excerpts, with a mapping from its positions to document locations.

    A *location* (a row of `places`) is a document's integer sort key followed by a word offset within it.
    """

    automaton: SuffixAutomaton
    vocabulary: bytes
    places: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], locations: np.ndarray) -> ReferenceShard:
        """Index excerpts in order of their start `locations`, so that the first match is the earliest."""
        order = np.lexsort(locations.T[::-1])
        excerpts = [texts[index].split() for index in order]
        word_ids = dict(zip(dict.fromkeys(chain.from_iterable(excerpts)), count()))
        sequence, starts = _encode_excerpts(excerpts, word_ids, _SEPARATOR)
        return cls(
            SuffixAutomaton.of(sequence), b" ".join(word_ids), locations[order], starts
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> ReferenceShard:
        arrays, *other_fields = pickle.loads(serialized)
        return cls(SuffixAutomaton(*arrays), *other_fields)

    def to_bytes(self) -> bytes:
        return pickle.dumps((tuple(self.automaton), *self[1:]))

    def repeats(
        self, texts: Sequence[bytes], locations: np.ndarray, window: int
    ) -> np.ndarray:
        """Find maximal runs of `window`-word n-grams in `texts` that occur at an earlier location in the shard.

        Return one row per run: the location of its first word, followed by its exclusive end word offset.
        """
        word_ids = dict(zip(self.vocabulary.split(), count()))
        sequence, starts = _encode_excerpts(map(bytes.split, texts), word_ids, _UNKNOWN)
        lengths, states = self.automaton.matching_statistics(sequence)
        ends = np.flatnonzero(lengths >= window)
        first_ends = self.automaton.first_end[
            self.automaton.shortened(window)[states[ends]]
        ]
        ref_locations = _positions_to_locations(first_ends, self.places, self.starts)
        ends = ends[
            _is_lexicographically_less(
                ref_locations, _positions_to_locations(ends, locations, starts)
            )
        ]
        run_firsts = ends[np.diff(ends, prepend=-2) != 1]
        run_lasts = ends[np.diff(ends, append=-2) != 1]
        firsts, lasts = (
            _positions_to_locations(pos, locations, starts)
            for pos in (run_firsts - window + 1, run_lasts)
        )
        return np.c_[firsts, lasts[:, -1] + 1]


def _encode_excerpts(
    excerpts: Iterable[list[bytes]], word_ids: dict[bytes, int], separator: int
) -> tuple[list[int], np.ndarray]:
    """Return the concatenated word ids of the excerpts and the start position of each excerpt."""
    sequence, starts = [], []
    for words in excerpts:
        starts.append(len(sequence))
        sequence += map(word_ids.get, words, repeat(_UNKNOWN))
        sequence.append(separator)
    return sequence, np.array(starts, int)


def _positions_to_locations(
    positions: np.ndarray, excerpt_locations: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    excerpt_indices = np.searchsorted(starts, positions, "right") - 1
    locations = excerpt_locations[excerpt_indices]
    locations[:, -1] += positions - starts[excerpt_indices]
    return locations


def _is_lexicographically_less(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    first_mismatch = np.arange(len(left)), (left != right).argmax(axis=1)
    return left[first_mismatch] < right[first_mismatch]
