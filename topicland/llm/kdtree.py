"""K-d trees over points: range searches inside a task, and cells that deal points to tasks.

Every node has a box. A search walks down with all its queries at once and drops those whose range
misses the box.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

Near = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Tree:
    """``points`` (one a row) split at medians until at most ``leaf`` are left or all are equal.

    Boxes hold exactly the given points. With ``regions`` they divide the whole space instead, so
    that the tree of a sample has a cell for any point; coordinates are then whole numbers
    (``step`` 1) or not (``step`` 0).
    """

    def __init__(self, points: np.ndarray, leaf: int, regions: bool = False, step: int = 0):
        self.leaf, self.regions, self.step = leaf, regions, step
        self.low, self.high, self.split, self.rows, self.last = [], [], [], [], []
        self.cells = 0  # cells are numbered from left to right
        if regions:
            least, most = (-np.inf, np.inf) if points.dtype.kind == "f" else (np.iinfo(points.dtype).min // 2, np.iinfo(points.dtype).max // 2)
            box = np.full(points.shape[1], least, points.dtype), np.full(points.shape[1], most, points.dtype)
        else:
            box = None
        self._grow(points, np.arange(len(points)), box)

    def _grow(self, points: np.ndarray, rows: np.ndarray, box) -> int:
        own, node = points[rows], len(self.split)
        low, high = box or (own.min(0), own.max(0)) if len(rows) else (points[:0].sum(0), points[:0].sum(0))
        self.low.append(low)
        self.high.append(high)
        self.split.append(None)
        self.rows.append(rows)
        self.last.append(None)
        values = None
        if len(rows) > self.leaf:
            axis = int(np.argmax(own.var(0, dtype=np.float64)))
            values = own[:, axis]
            at = np.partition(values, (len(rows) - 1) // 2)[(len(rows) - 1) // 2]
            if at == values.max():
                below = values[values < at]
                at = below.max() if len(below) else None
        if values is None or at is None:
            self.split[node] = self.last[node] = self.cells
            self.cells += 1
            return node
        left, boxes = values <= at, (None, None)
        if self.regions:
            boxes = (low, high.copy()), (low.copy(), high)
            boxes[0][1][axis], boxes[1][0][axis] = at, at + self.step
        first = self._grow(points, rows[left], boxes[0])
        second = self._grow(points, rows[~left], boxes[1])
        self.split[node], self.rows[node], self.last[node] = (axis, at, first, second), None, self.cells - 1
        return node

    def home(self, points: np.ndarray) -> np.ndarray:
        """The cell that each point belongs to."""
        cell, waiting = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while waiting:
            node, some = waiting.pop()
            if isinstance(self.split[node], int):
                cell[some] = self.split[node]
            elif len(some):
                axis, at, first, second = self.split[node]
                left = points[some, axis] <= at
                waiting += [(first, some[left]), (second, some[~left])]
        return cell

    def reach(self, points: np.ndarray, near: Near, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Cell, the tree's own rows in it and the ``points`` whose range meets it, for every such cell.

        ``near(low, high, points)`` tells for which points the range meets a box. A point only sees
        cells from its ``least`` on.
        """
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, some = waiting.pop()
            some = some[least[some] <= self.last[node]]
            some = some[near(self.low[node], self.high[node], points[some])]
            if not len(some):
                continue
            if isinstance(self.split[node], int):
                yield self.split[node], self.rows[node], some
            else:
                waiting += [(self.split[node][2], some), (self.split[node][3], some)]
