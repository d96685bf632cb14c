"""Best-fit decreasing bin packing with a segment tree over capacities (Ding et al., 2024)."""

from collections import defaultdict

import numpy as np


class WindowCapacityTree:
    """A segment tree that indexes open windows by remaining capacity.

    Leaf ``c`` holds ``c`` if some window has exactly that capacity left, else 0, and an internal
    node holds the maximum of its subtree. The tree's size depends only on the window length.
    """

    def __init__(self, length: int):
        self._first_leaf = 1 << length.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def add(self, window: int, capacity: int) -> None:
        self._by_room[capacity].append(window)
        self._set(capacity, capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``size``; return it and its capacity, or None if none fit."""
        if self._tree[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._tree[2 * node] < size)
        capacity = node - self._first_leaf
        window = self._by_room[capacity].pop()
        if not self._by_room[capacity]:
            self._set(capacity, 0)
        return window, capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._first_leaf + capacity
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])


def best_fit_decreasing(
    sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based window index and offset. Sizes must be 1 to ``length``.

    Items are placed in descending order of size, with ties kept in input order.
    """
    windows, offsets = np.empty((2, len(sizes)), np.int64)
    open_windows = WindowCapacityTree(length)
    num_windows = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        window, capacity = open_windows.take_tightest(size) or (num_windows, length)
        num_windows += window == num_windows
        windows[item], offsets[item] = window, length - capacity
        if capacity > size:
            open_windows.add(window, capacity - size)
    return windows, offsets
