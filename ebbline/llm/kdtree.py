"""A k-d tree with batched search over a bounded number of low-dimensional points."""

from collections.abc import Iterator

import numpy as np


class KdTree:
    """Splits points, even duplicates, at the median of the highest-variance axis until at most `leaf_size` remain."""

    def __init__(
        self, points: np.ndarray, leaf_size: int, members: np.ndarray | None = None
    ):
        self.members = np.arange(len(points)) if members is None else members
        node_points = points[self.members]
        self.low = node_points.min(axis=0)
        self.high = node_points.max(axis=0)
        self.halves = ()
        if len(node_points) > leaf_size:
            self.axis = int(np.argmax(node_points.var(axis=0)))
            left, right = np.array_split(
                self.members[np.argsort(node_points[:, self.axis], kind="stable")], 2
            )
            self.cut = points[right[0], self.axis]
            self.halves = KdTree(points, leaf_size, left), KdTree(
                points, leaf_size, right
            )
            self.members = None

    def descend(
        self, queries: np.ndarray, query_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's point indices and the subset of `query_indices` routed to that leaf."""
        if not self.halves:
            yield self.members, query_indices
            return
        left_mask = queries[query_indices, self.axis] < self.cut
        yield from self.halves[0].descend(queries, query_indices[left_mask])
        yield from self.halves[1].descend(queries, query_indices[~left_mask])

    def leaf_numbers(self, queries: np.ndarray) -> np.ndarray:
        leaf_ids = np.zeros(len(queries), np.int32)
        for leaf_id, (_, query_indices) in enumerate(
            self.descend(queries, np.arange(len(queries)))
        ):
            leaf_ids[query_indices] = leaf_id
        return leaf_ids

    def within(
        self, queries: np.ndarray, query_indices: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield point indices and matching query indices for each leaf whose bounding box is within a query radius."""
        query_indices = query_indices[
            squared_distance_to_box(queries[query_indices], self.low, self.high)
            <= squared_radii[query_indices]
        ]
        if len(query_indices) and not self.halves:
            yield self.members, query_indices
        elif len(query_indices):
            for child in self.halves:
                yield from child.within(queries, query_indices, squared_radii)


def squared_distance_to_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return np.square(points - np.minimum(np.maximum(points, low), high)).sum(axis=1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of `left` and `right`."""
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    )
