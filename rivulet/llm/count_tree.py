"""An R-tree over group-count vectors, for finding sets that may overlap enough.

The members of a set are hashed into a fixed number of groups; the counts per group are the set's point. Two
sets share at most the sum over all groups of the smaller count, so a point, or a whole box of points, whose sum
of coordinate minima with a query falls short of the needed overlap can be left out without looking at the sets.
"""

from __future__ import annotations

import numpy as np

GROUPS = 64
LEAF = 32


def needed_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The least intersection of sets of sizes a and b with 100 * intersection >= percent * union."""
    return -((-percent * (a + b)) // (100 + percent))


class CountTree:
    """A packed tree of one level of boxes: points ordered by size, ``LEAF`` to a box."""

    def __init__(self, points: np.ndarray, percent: int):
        self.percent = percent
        self.points = points
        self.sizes = points.sum(axis=1, dtype=np.int64)
        self.order = np.lexsort((points[:, 0], self.sizes))
        self.packed = points[self.order]
        self.packed_sizes = self.sizes[self.order]
        starts = np.arange(0, len(points), LEAF)
        self.corners = np.maximum.reduceat(self.packed, starts, axis=0)
        self.least = self.packed_sizes[starts]

    def near(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the points whose bound reaches the needed overlap with ``point``, and their bounds."""
        size = int(point.sum())
        bound = np.minimum(self.corners, point).sum(axis=1, dtype=np.int64)
        boxes = np.flatnonzero(bound >= needed_overlap(self.least, size, self.percent))
        if not len(boxes):
            return boxes, boxes
        at = (boxes[:, None] * LEAF + np.arange(LEAF)).ravel()
        at = at[at < len(self.packed)]
        bound = np.minimum(self.packed[at], point).sum(axis=1, dtype=np.int64)
        keep = bound >= needed_overlap(self.packed_sizes[at], size, self.percent)
        return self.order[at[keep]], bound[keep]

    def groups(self) -> np.ndarray:
        """Labels the points so that any two within reach of each other, directly or over others, share one."""
        label = np.full(len(self.points), -1, dtype=np.int64)
        for seed in range(len(label)):
            if label[seed] >= 0:
                continue
            label[seed], queue = seed, [seed]
            while queue and (label < 0).any():
                found, _ = self.near(self.points[queue.pop()])
                found = found[label[found] < 0]
                label[found] = seed
                queue.extend(found.tolist())
        return label
