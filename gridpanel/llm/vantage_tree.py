"""The vantage-point tree (Yianilos, 1993) that a task builds of its points and searches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

from gridpanel.llm.common.arrays import TopK, lengths_to_offsets

QUERIES_PER_TRAVERSAL = 2048
# Bounds are loosened by this share, so that rounding never prunes a true neighbour.
ROUNDING_TOLERANCE = 1e-9

type Node = _SplitNode | np.ndarray
type Visits = Iterator[tuple[np.ndarray, np.ndarray]]


class _SplitNode(NamedTuple):
    """``inner`` lies at most ``radius`` from the vantage point, and ``outer`` at least."""

    vantage: np.ndarray
    radius: float
    inner: Node
    outer: Node


class VantagePointTree:
    """A balanced tree of distance splits, whose leaves hold the positions of their points."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> None:
        self._ids = ids
        self._points = points
        self._leaf_size = leaf_size
        self._root = self._grow(np.arange(len(points)))

    def search(
        self, ids: np.ndarray, queries: np.ndarray, relaxation: float, best: TopK
    ) -> int:
        """Offer the neighbours of all queries to ``best``; return how many pairs were compared."""
        visits = self._visits(ids, queries, relaxation, best)
        return sum(len(leaf) * len(who) for leaf, who in visits)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf in which each new point would lie, named by the position of its first point."""
        leaves = np.empty(len(points), np.int32)
        pending = [(self._root, np.arange(len(points)))]
        while pending:
            node, who = pending.pop()
            if not isinstance(node, _SplitNode):
                leaves[who] = node[0]
            elif len(who):
                is_inside = (
                    _euclidean_distances(points[who], node.vantage) < node.radius
                )
                pending += [(node.inner, who[is_inside]), (node.outer, who[~is_inside])]
        return leaves

    def leaves_near(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The leaves in which a new point could be as near to a query as its k-th neighbour.

        Returns where those of each query start, and their names end to end.
        """
        leaves, visitors = zip(*self._visits(ids, queries, 1, TopK(len(queries), k)))
        names = np.repeat(
            np.int32([leaf[0] for leaf in leaves]), list(map(len, visitors))
        )
        who = np.concatenate(visitors)
        return (
            lengths_to_offsets(np.bincount(who)),
            names[np.argsort(who, kind="stable")],
        )

    def _visits(
        self, ids: np.ndarray, queries: np.ndarray, relaxation: float, best: TopK
    ) -> Visits:
        """Scan the leaves that cannot be ruled out, and yield each with the queries that came.

        Many queries walk the tree together, twice: first each to its own leaf, which gives it a
        search radius, and then to the other leaves that this radius does not rule out.
        """

        def walk(node: Node, who: np.ndarray, bounds: np.ndarray, away: bool) -> Visits:
            """A bound is the least distance to the node, or -1 on the way to one's own leaf."""
            is_leaf = not isinstance(node, _SplitNode)
            wanted = bounds * relaxation <= best.worst[who] if away else bounds < 0
            if is_leaf and away:
                wanted &= bounds >= 0
            who, bounds = who[wanted], bounds[wanted]
            if not len(who):
                return
            if is_leaf:
                self._scan(node, who, ids[who], queries[who], best)
                yield node, who
                return
            reach = _euclidean_distances(queries[who], node.vantage)
            gap = np.abs(reach - node.radius) - ROUNDING_TOLERANCE * (
                reach + node.radius
            )
            across = np.fmax(np.maximum(bounds, 0), gap)
            is_inside = reach < node.radius
            yield from walk(node.inner, who, np.where(is_inside, bounds, across), away)
            yield from walk(node.outer, who, np.where(is_inside, across, bounds), away)

        parties = np.array_split(
            np.arange(len(queries)), len(queries) // QUERIES_PER_TRAVERSAL + 1
        )
        for who, away in product(parties, (False, True)):
            yield from walk(self._root, who, np.full(len(who), -1.0), away)

    def _grow(self, members: np.ndarray) -> Node:
        """Split at the median distance from the member that lies farthest from the last vantage."""
        if len(members) <= self._leaf_size:
            return members
        vantage = self._points[members[-1]]
        reach = _euclidean_distances(self._points[members], vantage)
        order = np.argsort(reach, kind="stable")
        half = len(members) // 2
        inner = members[order[:half]]
        outer = members[order[half:]]
        return _SplitNode(
            vantage, reach[order[half]], self._grow(inner), self._grow(outer)
        )

    def _scan(
        self,
        leaf: np.ndarray,
        who: np.ndarray,
        ids: np.ndarray,
        queries: np.ndarray,
        best: TopK,
    ) -> None:
        """Estimate all distances by a matrix product, and measure the promising ones."""
        points = self._points[leaf]
        k = best.costs.shape[1]
        lengths = (queries * queries).sum(axis=1)[:, None] + (points * points).sum(
            axis=1
        )
        is_other = ids[:, None] != self._ids[leaf]
        squares = np.where(is_other, lengths - 2 * queries @ points.T, np.inf)
        limits = best.worst[who] ** 2
        if len(leaf) > k:
            limits = np.fmin(
                limits,
                np.partition(squares + ROUNDING_TOLERANCE * lengths, k - 1)[:, k - 1],
            )
        query, point = np.nonzero(
            is_other & ~(squares - ROUNDING_TOLERANCE * lengths > limits[:, None])
        )
        for start in range(0, len(query), k * len(queries)):
            part = slice(start, start + k * len(queries))
            exact = _euclidean_distances(queries[query[part]], points[point[part]])
            best.offer(who[query[part]], self._ids[leaf[point[part]]], exact)


def _euclidean_distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(first - second).sum(axis=1))
