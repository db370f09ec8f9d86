"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a small Hamming distance.

Each node partitions its fingerprints by distance to a vantage point. By the triangle inequality, two fingerprints
within ``radius`` of each other differ by at most ``radius`` in that distance. The two branches overlap by that
much at the boundary, so every close pair is contained in one branch and all cross-branch pairs can be pruned.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 256
_SPLIT_ATTEMPTS = 8
_COMPARISON_BATCH_SIZE = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Split(NamedTuple):
    """A node split. The outer branch starts at distance ``border`` from the vantage point; the inner overlaps it."""

    vantage: np.uint64
    border: int

    def branches(
        self, points: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks selecting the points of the inner and outer branches."""
        distance = np.bitwise_count(points ^ self.vantage)
        return distance < self.border + radius, distance >= self.border


def choose_split(
    points: np.ndarray, radius: int, rng: np.random.Generator
) -> Split | None:
    """Return a split that meaningfully reduces the pairs to compare, or None if the points are too dense."""
    for _ in range(_SPLIT_ATTEMPTS):
        vantage = points[rng.integers(len(points))]
        histogram = np.bincount(
            np.bitwise_count(points ^ vantage) + 1, minlength=66 + radius
        ) / len(points)
        cdf = np.cumsum(histogram)
        remaining_fraction = cdf[radius : 65 + radius] ** 2 + (1 - cdf[:65]) ** 2
        if remaining_fraction.min() < 0.95:
            return Split(vantage, int(remaining_fraction.argmin()))
    return None


class ShardTree:
    """The top levels of the tree, whose leaves map to shards. Built from a sample, which affects only shard balance.

    An oversized leaf that is too dense to split is hashed into blocks, and each pair of blocks forms a shard.
    """

    def __init__(self, sample: np.ndarray, leaf_size: float, radius: int) -> None:
        self.radius, self.shard_count = radius, 0
        self._root = self._grow(sample, leaf_size, np.random.default_rng(0))

    def _grow(
        self, points: np.ndarray, leaf_size: float, rng: np.random.Generator
    ) -> tuple:
        split = (
            choose_split(points, self.radius, rng) if len(points) > leaf_size else None
        )
        if split:
            return split, [
                self._grow(points[mask], leaf_size, rng)
                for mask in split.branches(points, self.radius)
            ]
        first_shard = self.shard_count
        num_blocks = max(math.ceil(len(points) / leaf_size), 2)
        self.shard_count += math.comb(num_blocks, 2)
        return None, (first_shard, num_blocks)

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (point indices, shard ids) for each leaf reached. Every pair within the radius shares a shard."""
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            (split, payload), indices = stack.pop()
            if split:
                masks = split.branches(points[indices], self.radius)
                stack += [
                    (child, indices[mask])
                    for child, mask in zip(payload, masks)
                    if mask.any()
                ]
                continue
            first_shard, num_blocks = payload
            block_ids = (points[indices] * _HASH_MULTIPLIER >> np.uint64(32)).astype(
                np.int64
            ) % num_blocks
            for offset in range(1, num_blocks):
                low, high = np.sort(
                    [block_ids, (block_ids + offset) % num_blocks], axis=0
                )
                yield indices, first_shard + high * (high - 1) // 2 + low


def find_pairs_within_radius(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within ``radius`` in bounded-size batches. Pairs may be duplicated."""
    rng = np.random.default_rng(0)
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        split = (
            choose_split(node_points, radius, rng)
            if len(node_points) > _LEAF_SIZE
            else None
        )
        if split:
            stack += [indices[mask] for mask in split.branches(node_points, radius)]
            continue
        batch_rows = _COMPARISON_BATCH_SIZE // len(node_points) + 1
        for start in range(0, len(node_points), batch_rows):
            is_close = (
                np.bitwise_count(
                    node_points[start : start + batch_rows, None] ^ node_points[start:]
                )
                <= radius
            )
            left, right = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
            if (upper_triangle := left < right).any():
                yield indices[start + left[upper_triangle]], indices[
                    start + right[upper_triangle]
                ]


def label_connected_components(points: np.ndarray, radius: int) -> np.ndarray:
    """Label each point with the lowest index in its component, using union-find over pairs within ``radius``."""
    parent = np.arange(len(points))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        roots = parent[nodes]
        while ((ancestors := parent[roots]) != roots).any():
            parent[nodes] = roots = ancestors
        return roots

    for left, right in find_pairs_within_radius(points, radius):
        while len(left):
            low, high = np.sort([find_roots(left), find_roots(right)], axis=0)
            left, right = low[low < high], high[low < high]
            np.minimum.at(parent, right, left)
    return find_roots(np.arange(len(points)))
