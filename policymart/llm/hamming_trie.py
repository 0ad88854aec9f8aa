"""Link 64-bit values within a Hamming distance threshold by self-joining their binary trie.

Each trie node is a prefix. The join traverses pairs of nodes, accumulates their Hamming distance,
and prunes a pair as soon as it exceeds the threshold. Spark traverses the upper levels as a
DataFrame of node pairs. Once both subtrees of a pair are small, a single task traverses them to
the leaves. Skewed prefixes are therefore split further, and no subtree exceeds `SUBTREE_SIZE`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymart.llm import ragged, tasks
from policymart.operators.frames import union_all
from policymart.operators.joins import lookup
from policymart.scratch import materialize

SUBTREE_SIZE = 65_536

_BITS = 64
_BITS_PER_PASS = 4
_PAIRS_PER_BATCH = 1 << 17
_SIDES = ("left", "right")


def link_near_values(values_df: DataFrame, max_distance: int) -> DataFrame:
    """Return (``left``, ``right``) edges with the same connected components as all near pairs.

    ``values_df`` must be materialized and have one column of distinct longs. Two values are near
    if their Hamming distance is at most ``max_distance``. Each task returns a spanning forest of
    the near pairs it finds, to avoid emitting every pair in a dense cluster.
    """
    values_df = values_df.toDF("value")
    pairs_df = values_df.sparkSession.range(1).selectExpr(
        "id AS left", "id AS right", "0 AS errors"
    )
    subtree_pairs = []
    for depth in range(_BITS_PER_PASS, _BITS + 1, _BITS_PER_PASS):
        node_values_df = values_df.select(
            "value", F.shiftrightunsigned("value", _BITS - depth).alias("node")
        )
        is_small = (F.count("*") <= SUBTREE_SIZE).alias("small")
        nodes_df = node_values_df.groupBy("node").agg(is_small)
        pairs_df = materialize(
            _expand_child_pairs(pairs_df, nodes_df, max_distance), "node-pairs"
        )
        subtree_pairs.append(
            _with_subtrees(pairs_df.filter("small"), node_values_df, depth)
        )
        pairs_df = pairs_df.filter("NOT small")
        if pairs_df.isEmpty():
            break
        values_df = materialize(_below(node_values_df, pairs_df), "crowded-values")

    def traverse_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *sides, depth, distance in zip(*batch.columns):
                subtrees = (
                    np.sort(side.values.to_numpy().view(np.uint64)) for side in sides
                )
                yield _build_spanning_forest(
                    *subtrees, _BITS - depth.as_py(), max_distance - distance.as_py()
                )

    tasks.ship_package(values_df.sparkSession)
    return union_all(subtree_pairs).mapInArrow(
        traverse_subtrees, "left long, right long"
    )


def _expand_child_pairs(
    pairs_df: DataFrame, nodes_df: DataFrame, max_distance: int
) -> DataFrame:
    for side in _SIDES:
        children_df = nodes_df.select(
            F.shiftrightunsigned("node", _BITS_PER_PASS).alias(side),
            F.struct("node", "small").alias(f"{side}_child"),
        )
        pairs_df = pairs_df.join(children_df, side)
    left = F.col("left_child")
    right = F.col("right_child")
    differing_bits = (
        left["node"].bitwiseXOR(right["node"]).bitwiseAND(2**_BITS_PER_PASS - 1)
    )
    return (
        pairs_df.filter(
            (F.col("left") != F.col("right")) | (left["node"] <= right["node"])
        )
        .select(
            left["node"].alias("left"),
            right["node"].alias("right"),
            (F.col("errors") + F.bit_count(differing_bits)).alias("errors"),
            (left["small"] & right["small"]).alias("small"),
        )
        .filter(F.col("errors") <= max_distance)
    )


def _below(node_values_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return the values in the subtree of any node in ``pairs_df``."""
    nodes_df = materialize(
        pairs_df.select(F.explode(F.array(*_SIDES)).alias("node")).distinct(), "nodes"
    )
    return lookup(node_values_df, nodes_df, ["node"], "semi", row_id=["value"])


def _with_subtrees(
    pairs_df: DataFrame, node_values_df: DataFrame, depth: int
) -> DataFrame:
    subtrees_df = (
        _below(node_values_df, pairs_df).groupBy("node").agg(F.collect_list("value"))
    )
    for side in _SIDES:
        pairs_df = pairs_df.join(
            subtrees_df.toDF(side, f"{side}_values").hint("merge"), side
        )
    return pairs_df.select(
        "left_values", "right_values", F.lit(depth).alias("depth"), "errors"
    )


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray, bits: int, max_distance: int
) -> pa.RecordBatch:
    """Run union-find on two subtrees' near pairs and link each non-root value to its root."""
    is_self_join = left[0] == right[0]
    values = left if is_self_join else np.concatenate([left, right])
    root = np.arange(len(values))
    for left_idx, right_idx in _find_near_pairs(
        left, right, bits, max_distance, is_self_join
    ):
        right_idx = right_idx + len(values) - len(right)
        while (disjoint := root[left_idx] != root[right_idx]).any():
            left_idx = root[left_idx[disjoint]]
            right_idx = root[right_idx[disjoint]]
            np.minimum.at(
                root, np.maximum(left_idx, right_idx), np.minimum(left_idx, right_idx)
            )
            while (root[root] != root).any():
                root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(values)))
    signed = values.view(np.int64)
    return pa.record_batch(
        {"left": signed[non_roots], "right": signed[root[non_roots]]}
    )


def _find_near_pairs(
    left: np.ndarray,
    right: np.ndarray,
    bits: int,
    max_distance: int,
    is_self_join: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of values that differ in at most ``max_distance`` of their low ``bits``.

    A trie node is a range in a sorted array. The frontier has one column per node pair: both ranges
    and the accumulated distance. It is traversed depth-first in batches to bound its size.
    """
    suffix_mask = np.uint64(2**bits - 1)
    stack = [(bits, np.array([[0], [len(left)], [0], [len(right)], [0]], np.int32))]
    while stack:
        bits, frontier = stack.pop()
        is_leaf_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        left_idx = frontier[0, is_leaf_pair]
        right_idx = frontier[2, is_leaf_pair]
        is_near = (
            np.bitwise_count((left[left_idx] ^ right[right_idx]) & suffix_mask)
            <= max_distance
        )
        yield left_idx[is_near], right_idx[is_near]
        if is_leaf_pair.all():
            continue

        inner = frontier.compress(~is_leaf_pair, axis=1)
        left_ranges, right_ranges = _split_ranges_by_bit(
            left, *inner[:2], bits
        ), _split_ranges_by_bit(right, *inner[2:4], bits)
        frontier = np.concatenate(
            [
                [*left_ranges[a], *right_ranges[b], inner[4] + (a != b)]
                for a in (0, 1)
                for b in (0, 1)
            ],
            axis=1,
        )
        is_candidate = (
            (frontier[0] < frontier[1])
            & (frontier[2] < frontier[3])
            & (frontier[4] <= max_distance)
        )
        if is_self_join:
            is_candidate &= frontier[0] <= frontier[2]
        frontier = frontier.compress(is_candidate, axis=1)
        for start in range(0, frontier.shape[1], _PAIRS_PER_BATCH):
            stack.append((bits - 1, frontier[:, start : start + _PAIRS_PER_BATCH]))


def _split_ranges_by_bit(
    values: np.ndarray, start: np.ndarray, end: np.ndarray, bits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split each range into the values with bit ``bits - 1`` unset and those with it set."""
    cumulative_ones = ragged.lengths_to_offsets(
        values >> np.uint64(bits - 1) & np.uint64(1) == 1
    ).astype(np.int32)
    split = end - (cumulative_ones[end] - cumulative_ones[start])
    return [(start, split), (split, end)]
