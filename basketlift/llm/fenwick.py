"""Count and locate code points, words or lines in UTF-8 text using a Fenwick tree over fixed-size blocks."""

from __future__ import annotations

import numpy as np

from basketlift.llm.arrays import IS_SPACE

# A word includes its trailing whitespace, and a line includes its line break.
CODE_POINT = "code_point"
WORD = "word"
LINE = "line"
UNITS = (CODE_POINT, WORD, LINE)


class BlockFenwickTree:
    """Fenwick tree over concatenated texts, split into blocks of `block_bytes` that may end mid-character.

    For each block and byte, `marks[0]` flags the start of a unit and `marks[1]` the start of a code point.
    Node `i` of `tree` stores both counts for the `i & -i` blocks ending at the i-th block.
    """

    def __init__(self, texts: list[bytes], unit: str, block_bytes: int) -> None:
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.bounds = np.r_[0, np.fromiter(map(len, texts), int).cumsum()]
        n_blocks = len(data) // block_bytes + 1
        start_flags = np.zeros((2, n_blocks * block_bytes), bool)
        start_flags[1, : len(data)] = data & 0xC0 != 0x80
        if unit == WORD:
            is_space = IS_SPACE[data]
            start_flags[0, 1 : len(data)] = is_space[:-1] > is_space[1:]
        elif unit == LINE:
            start_flags[0, 1 : len(data)] = data[:-1] == ord("\n")
        else:
            start_flags[0] = start_flags[1]
        # Start a unit at each text and after the last one, so that the end of every text is also a boundary.
        start_flags[0, self.bounds] = True

        self.marks = start_flags.reshape(2, n_blocks, block_bytes)
        self.tree = np.pad(self.marks.sum(axis=2), ((0, 0), (1, 0)))
        self._steps = [2**power for power in range(n_blocks.bit_length())]
        for step in self._steps:
            self.tree[:, 2 * step :: 2 * step] += self.tree[
                :, step : n_blocks + 1 - step : 2 * step
            ]

    def counts_before(self, offsets: np.ndarray) -> np.ndarray:
        """Count the units (row 0) and code points (row 1) that start before each byte offset."""
        nodes, offsets_in_block = np.divmod(offsets, self.marks.shape[2])
        counts = (
            self.marks[:, nodes]
            & (np.arange(self.marks.shape[2]) < offsets_in_block[:, None])
        ).sum(axis=2)
        while nodes.any():
            counts += self.tree[:, nodes]
            nodes &= nodes - 1
        return counts

    def points_before(self, unit_indices: np.ndarray) -> np.ndarray:
        """Count the code points before each of the given units.

        Binary lifting skips as many whole blocks as possible without passing the target unit, summing their
        code points. Only the block where the search ends is scanned.
        """
        block = np.zeros_like(unit_indices)
        code_points = np.zeros_like(unit_indices)
        remaining = unit_indices.copy()
        for step in reversed(self._steps):
            node = np.where(block + step < self.tree.shape[1], block + step, 0)
            node[self.tree[0, node] > remaining] = 0
            block = np.maximum(block, node)
            remaining -= self.tree[0, node]
            code_points += self.tree[1, node]
        is_before_target = (
            self.marks[0, block].cumsum(axis=1, dtype=np.int32) <= remaining[:, None]
        )
        return code_points + (self.marks[1, block] & is_before_target).sum(axis=1)
