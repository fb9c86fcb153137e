"""Exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees.

Each node partitions its points by their distance to a vantage point. By the triangle inequality,
these distances differ by at most r for two points within r of each other. Extending the inner
branch r beyond the split threshold therefore keeps every close pair together in some branch, so no
cross-branch comparisons are needed.

The overlap replicates points at each level, and replication soon dominates if r is the full
distance. To limit it, the root forks into one tree per half of the bits: for any split of the bits,
a pair within distance d is within d // 2 in one half. A large node whose points are too similar to
split on the current half forks again, dividing the bits that do vary between two new masks.

The top of the tree is fitted on a bounded sample and partitions all fingerprints into overlapping
shards. Each task builds the subtree for its shard and compares full fingerprints within each leaf.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_ALL_BITS = _BIT_MASKS.sum()
_LEAF_SIZE = 256
_LARGE_NODE_SIZE = 4096
_SAMPLES_PER_SHARD = 32
_VANTAGE_TRIALS = 4

# Maximum fraction of a node's pairs left after a split. A fork doubles them, so its limit is lower.
_MAX_SPLIT_PAIR_RATIO = 0.95
_MAX_POST_FORK_PAIR_RATIO = 0.8


class Node(NamedTuple):
    """A split on the distance to `vantage` over the `mask` bits. Fields may be per-point arrays."""

    mask: np.uint64
    vantage: np.uint64
    cut: int
    radius: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner and outer branches. A point may be in both."""
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distances <= self.cut + self.radius, distances > self.cut


# Routes every point to both branches.
_FORK = Node(np.uint64(0), np.uint64(0), cut=-1, radius=1)


@dataclass(frozen=True)
class ShardTree:
    """The top levels of a vantage-point tree, stored as arrays indexed by node.

    Attributes:
        splits: One array per `Node` field.
        halves: The bit mask used to search each node's subtree.
        inner: Index of each node's inner child, or 0 for a leaf. The outer child follows it.
    """

    splits: tuple[np.ndarray, ...]
    halves: np.ndarray
    inner: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_distance: int) -> Self:
        """Fit the tree by splitting the sample until each leaf represents about one shard."""
        queue = [(sample, half_mask) for half_mask in _split_bit_masks(sample)]
        nodes = [(*_FORK, _ALL_BITS, 1)]
        for points, half_mask in queue:
            should_split = len(points) > _SAMPLES_PER_SHARD
            split = (
                _split(points, half_mask, max_distance, 2 * _SAMPLES_PER_SHARD)
                if should_split
                else None
            )
            node, child_masks = split or (_FORK, ())
            nodes.append((*node, half_mask, len(queue) + 1 if split else 0))
            queue += [
                (points[in_branch], mask)
                for in_branch, mask in zip(node.branches(points), child_masks)
            ]
        *splits, half_masks, inner_children = map(np.array, zip(*nodes, strict=True))
        return cls(tuple(splits), half_masks, inner_children)

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the points that reach a leaf at each level, along with their leaf IDs."""
        node_ids = np.zeros(len(points), np.int64)
        while len(points):
            is_leaf = self.inner[node_ids] == 0
            yield points[is_leaf], node_ids[is_leaf]
            points, node_ids = points[~is_leaf], node_ids[~is_leaf]
            in_inner, in_outer = Node(
                *(field[node_ids] for field in self.splits)
            ).branches(points)
            points = np.concatenate([points[in_inner], points[in_outer]])
            node_ids = np.concatenate(
                [self.inner[node_ids[in_inner]], self.inner[node_ids[in_outer]] + 1]
            )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int, sample_size: int
) -> DataFrame:
    """Return edges (`one`, `other`) spanning the components of pairs within `max_distance` bits.

    `fingerprints` must be unique on `fingerprint` and should be cheap to rescan. Each shard emits
    fewer edges than it has points, regardless of how many pairs match. Shards are fitted on at most
    `sample_size` fingerprints; the sample affects load balancing but not the result.
    """
    total_count = fingerprints.count()
    target_sample_size = min(
        sample_size, _SAMPLES_PER_SHARD * total_count // shard_size
    )
    sampled = fingerprints.filter(
        f"pmod(xxhash64(fingerprint), {max(total_count, 1)}) < {target_sample_size}"
    )
    sample = _fingerprints_as_uint64(
        sampled.select("fingerprint").limit(sample_size).toArrow()
    )
    tree = ShardTree.fit(sample, max_distance)
    half_masks = tree.halves

    def assign_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for points, leaf_ids in tree.route(_fingerprints_as_uint64(batch)):
                yield pa.record_batch(
                    [leaf_ids, points.view(np.int64)], ["shard", "fingerprint"]
                )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = _fingerprints_as_uint64(shard)
        forest = np.arange(len(points))
        for left, right in find_close_pairs(
            points, half_masks[shard["shard"][0].as_py()], max_distance
        ):
            _union_sets(forest, left, right)
        roots = points[_find_roots(forest, np.arange(len(points)))]
        endpoints = [
            endpoint[roots != points].view(np.int64) for endpoint in (points, roots)
        ]
        return pa.table(endpoints, ["one", "other"])

    sharded = fingerprints.select("fingerprint").mapInArrow(
        assign_shards, "shard bigint, fingerprint bigint"
    )
    return sharded.groupBy("shard").applyInArrow(
        find_shard_edges, "one bigint, other bigint"
    )


def find_close_pairs(
    points: np.ndarray, half_mask: np.uint64, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs within `max_distance`.

    Only pairs that are also within `max_distance // 2` on `half_mask` are guaranteed to be found.
    """
    stack = [(np.arange(len(points)), half_mask)]
    while stack:
        indices, half_mask = stack.pop()
        node_points = points[indices]
        if len(node_points) > _LEAF_SIZE and (
            split := _split(node_points, half_mask, max_distance, _LARGE_NODE_SIZE)
        ):
            node, child_masks = split
            stack += [
                (indices[in_branch], mask)
                for in_branch, mask in zip(node.branches(node_points), child_masks)
            ]
            continue
        batch_size = _LEAF_SIZE**2 // len(node_points) + 1
        for start in range(0, len(node_points), batch_size):
            distances = np.bitwise_count(
                node_points[start : start + batch_size, None] ^ node_points[start:]
            )
            left, right = np.nonzero(distances <= max_distance)
            yield indices[start + left[left < right]], indices[
                start + right[left < right]
            ]


def _split(
    points: np.ndarray, half_mask: np.uint64, max_distance: int, fork_threshold: int
) -> tuple[Node, tuple[np.uint64, np.uint64]] | None:
    """Return a split node and each child's bit mask, or None if no split prunes enough pairs.

    Only nodes with more than `fork_threshold` points may fork.
    """
    radius = max_distance // 2
    if node := _find_best_split(points, half_mask, radius):
        return node, (half_mask, half_mask)
    if len(points) > fork_threshold:
        half_masks = _split_bit_masks(points)
        if all(
            _find_best_split(points, mask, radius, _MAX_POST_FORK_PAIR_RATIO)
            for mask in half_masks
        ):
            return _FORK, half_masks
    if node := _find_best_split(points, _ALL_BITS, max_distance):
        return node, (half_mask, half_mask)
    return None


def _find_best_split(
    points: np.ndarray,
    mask: np.uint64,
    radius: int,
    max_pair_ratio: float = _MAX_SPLIT_PAIR_RATIO,
) -> Node | None:
    """Return the split leaving the fewest pairs, if their fraction is below `max_pair_ratio`."""
    best_node = None
    min_pairs = max_pair_ratio * len(points) ** 2
    for vantage in points[:: len(points) // _VANTAGE_TRIALS + 1]:
        distances = np.bitwise_count((points ^ vantage) & mask)
        cumulative_counts = np.cumsum(
            np.bincount(distances, minlength=65 + radius), dtype=float
        )
        pair_counts = (
            cumulative_counts[radius:] ** 2
            + (len(points) - cumulative_counts[:65]) ** 2
        )
        if pair_counts.min() < min_pairs:
            best_node = Node(mask, vantage, int(pair_counts.argmin()), radius)
            min_pairs = pair_counts.min()
    return best_node


def _split_bit_masks(points: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """Split the 64 bits into two masks, assigning them alternately by descending variance."""
    set_bit_counts = np.array([np.count_nonzero(points & bit) for bit in _BIT_MASKS])
    first_mask = _BIT_MASKS[
        np.argsort(np.abs(2 * set_bit_counts - len(points)), kind="stable")[::2]
    ].sum()
    return first_mask, ~first_mask


def _fingerprints_as_uint64(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch["fingerprint"], np.int64).view(np.uint64)


def _find_roots(forest: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(parents := forest[nodes], nodes):
        forest[nodes] = forest[parents]
        nodes = forest[nodes]
    return nodes


def _union_sets(forest: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(forest, left)
        right = _find_roots(forest, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(forest, np.maximum(left, right), np.minimum(left, right))
