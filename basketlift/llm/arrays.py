"""NumPy helpers that run on executors."""

from __future__ import annotations

import numpy as np

# Lookup table indexed by byte value: True for ASCII whitespace.
IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size pair."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(sizes.sum())
