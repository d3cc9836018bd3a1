"""Burkhard-Keller trees over 64-bit fingerprints, many trees at once, with numpy.

In a BK-tree every child hangs on an edge that carries its Hamming distance to the
parent, at most one child per distance.  Whatever lies within ``radius`` of a query at
distance d from a node is below edges d - radius to d + radius, so a search follows only
those.  Trees are built and searched level by level for whole arrays of fingerprints.
"""

from __future__ import annotations

import numpy as np

_SPAN = 65  # edge distances run from 0 to 64
_FRONTIER = 1 << 20  # (query, node) pairs looked at together


class Forest:
    """One tree per run of equal ``shard`` values; fingerprints are distinct within a shard."""

    def __init__(self, shard: np.ndarray, prints: np.ndarray):
        self.prints = prints
        n = len(prints)
        starts = np.flatnonzero(np.diff(shard, prepend=shard[:1] - 1)) if n else np.empty(0, np.int64)
        self.root = np.repeat(starts, np.diff(np.append(starts, n)))
        parent_edge = np.full(n, -1, dtype=np.int64)
        item = np.flatnonzero(self.root != np.arange(n))
        at = self.root[item]
        while len(item):
            edge = at * _SPAN + np.bitwise_count(prints[item] ^ prints[at])
            order = np.argsort(edge, kind="stable")
            item, edge = item[order], edge[order]
            first = np.diff(edge, prepend=-1) != 0
            child = item[first]
            parent_edge[child] = edge[first]
            at = child[np.cumsum(first) - 1]
            item, at = item[~first], at[~first]
        self.child = np.flatnonzero(parent_edge >= 0)
        self.child = self.child[np.argsort(parent_edge[self.child], kind="stable")]
        self.edge = parent_edge[self.child]

    def links(self, radius: int):
        """Yields arrays (i, j) of positions within ``radius`` of each other in one shard."""
        alone = np.bincount(self.root, minlength=len(self.root))[self.root] == 1 if len(self.root) else self.root
        query = np.flatnonzero(alone == 0)
        waiting = [(query, self.root[query])]
        while waiting:
            query, node = waiting.pop()
            if len(query) > _FRONTIER:
                half = len(query) // 2
                waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
            near = (distance <= radius) & (query < node)
            if near.any():
                yield query[near], node[near]
            low = np.searchsorted(self.edge, node * _SPAN + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edge, node * _SPAN + np.minimum(distance + radius, _SPAN - 1), side="right")
            width = high - low
            if width.any():
                within = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
                waiting.append((np.repeat(query, width), self.child[np.repeat(low, width) + within]))


def joined(n: int, links) -> np.ndarray:
    """For each of ``n`` positions the smallest position its links lead to."""
    label = np.arange(n)
    for i, j in links:
        while True:
            a, b = label[i], label[j]
            open_ = a != b
            if not open_.any():
                break
            i, j, a, b = i[open_], j[open_], a[open_], b[open_]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := label[label], label):
                label = up
    return label
