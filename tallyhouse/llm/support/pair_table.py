"""Vectorized lookups keyed by pairs of small integers."""

from collections.abc import Mapping

import numpy as np
import pandas as pd


class PairLookupTable:
    """An immutable mapping from integer pairs to integers."""

    def __init__(self, entries: Mapping[tuple[int, int], int], missing: int = -1):
        self._keys = pd.Index(
            [left << 32 | right for left, right in entries], dtype=np.int64
        )
        self._values = np.array([*entries.values(), missing])

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or ``missing`` if the pair is not in the table."""
        keys = left.astype(np.int64, copy=False) << 32 | right
        return self._values.take(self._keys.get_indexer(keys.ravel())).reshape(
            keys.shape
        )
