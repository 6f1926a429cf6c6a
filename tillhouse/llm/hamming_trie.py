"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

The trie is traversed in pairs of nodes. Each pair accumulates the Hamming distance between its two prefixes,
and is pruned with all its descendants once that exceeds the distance budget. Spark traverses the top levels
with joins until both nodes of a pair are small; a task then traverses the two subtrees locally. Dense regions
are therefore split further, and no task holds more than two subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.links import EDGE_SCHEMA, spanning_edges, union_components
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import semi_join
from tillhouse.operators.sizing import spread
from tillhouse.sources.scratch import materialize

FINGERPRINT_BITS = 64
SUBTREE_SIZE = 2**18

_LEVELS_PER_JOIN = 4
_PAIRS_PER_STEP = 2**15


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    folder: str,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Return edges (`left`, `right`) with the same connected components as all pairs within `max_distance`.

    Args:
        fingerprints: Distinct values in a long column `fingerprint`.
        folder: Shared scratch folder, from which the result is read.
        subtree_size: Maximum number of fingerprints in a subtree that is traversed within a task.
    """
    pairs = fingerprints.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS left", "id AS right", "0 AS errors"
    )
    edge_dfs = []
    for depth in range(_LEVELS_PER_JOIN, FINGERPRINT_BITS + 1, _LEVELS_PER_JOIN):
        members = fingerprints.select(
            "fingerprint",
            F.shiftrightunsigned("fingerprint", FINGERPRINT_BITS - depth).alias("node"),
        )
        nodes = members.groupBy("node").agg(
            (F.count("*") > subtree_size).alias("large")
        )
        pairs = materialize(_expand_child_pairs(pairs, nodes, max_distance), folder)
        large_flags = {row.large for row in pairs.select("large").distinct().collect()}
        if False in large_flags:
            edge_dfs.append(
                materialize(
                    _find_subtree_edges(
                        pairs.where("NOT large"), members, depth, max_distance
                    ),
                    folder,
                )
            )
        if True not in large_flags:
            break
        pairs = pairs.where("large")
        fingerprints = (
            materialize(_filter_subtree_members(members, pairs), folder)
            if False in large_flags
            else fingerprints
        )
    return union_by_name(edge_dfs or [pairs.select("left", "right")])


def _expand_child_pairs(pairs: DataFrame, nodes: DataFrame, budget: int) -> DataFrame:
    """Return the pairs of existing child nodes within the distance budget, each unordered pair once."""
    radix = 2**_LEVELS_PER_JOIN
    flip_masks = F.lit([mask for mask in range(radix) if mask.bit_count() <= budget])
    right_digit = F.col("node").bitwiseAND(radix - 1).bitwiseXOR(F.col("flip"))
    in_unsigned_order = F.col("left").bitwiseXOR(-(2**63)) <= F.col(
        "right"
    ).bitwiseXOR(-(2**63))
    return (
        nodes.join(
            pairs.drop("large"),
            F.shiftrightunsigned("node", _LEVELS_PER_JOIN) == F.col("left"),
        )
        .withColumn("flip", F.explode(flip_masks))
        .select(
            F.col("node").alias("left"),
            F.shiftleft("right", _LEVELS_PER_JOIN)
            .bitwiseOR(right_digit)
            .alias("right"),
            (F.col("errors") + F.bit_count("flip")).alias("errors"),
            F.col("large").alias("left_large"),
        )
        .where((F.col("errors") <= budget) & in_unsigned_order)
        .join(nodes.toDF("right", "right_large"), "right")
        .select(
            "left",
            "right",
            "errors",
            (F.col("left_large") | F.col("right_large")).alias("large"),
        )
    )


def _filter_subtree_members(members: DataFrame, pairs: DataFrame) -> DataFrame:
    return semi_join(
        members,
        pairs.select(F.explode(F.array("left", "right")).alias("node")),
        ["node"],
    )


def _find_subtree_edges(
    pairs: DataFrame, members: DataFrame, depth: int, budget: int
) -> DataFrame:
    subtrees = (
        _filter_subtree_members(members, pairs)
        .groupBy("node")
        .agg(F.collect_list("fingerprint"))
    )
    with_left_leaves = pairs.join(
        subtrees.toDF("left", "left_leaves").hint("merge"), "left"
    )
    return (
        spread(with_left_leaves, "right")
        .join(subtrees.toDF("right", "right_leaves").hint("merge"), "right")
        .select(
            "errors",
            "left_leaves",
            F.when(F.col("errors") > 0, F.col("right_leaves")).alias("right_leaves"),
        )
        .mapInArrow(
            partial(_traverse_subtrees, depth=depth, budget=budget), EDGE_SCHEMA
        )
    )


def _traverse_subtrees(
    batches: Iterator[pa.RecordBatch], depth: int, budget: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for distance, *sides in zip(*batch.columns):
            subtrees = [
                np.sort(side.values.to_numpy().view(np.uint64))
                for side in sides
                if side.is_valid
            ]
            leaves = np.concatenate(subtrees)
            initial_pair = [
                0,
                len(subtrees[0]),
                len(leaves) - len(subtrees[-1]),
                len(leaves),
                distance.as_py(),
            ]
            roots = np.arange(len(leaves))
            for left, right in _find_leaf_pairs(
                leaves,
                np.array(initial_pair)[:, None],
                FINGERPRINT_BITS - depth,
                budget,
            ):
                union_components(roots, left, right)
            yield spanning_edges(leaves, roots)


def _find_leaf_pairs(
    leaves: np.ndarray, pairs: np.ndarray, bits_left: int, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of leaf pairs within `budget` under `pairs`, which have `bits_left` levels below them.

    A node is a range of the sorted leaves, and each column of `pairs` holds two ranges and their prefix
    distance. Pairs are expanded depth-first in fixed-size batches to bound memory use.
    """
    stack = [(pairs, bits_left)]
    while stack:
        pairs, bits_left = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        within_budget = np.bitwise_count(leaves[left] ^ leaves[right]) <= budget
        yield left[within_budget], right[within_budget]
        if not is_leaf_pair.all():
            children = _descend_level(
                leaves, pairs[:, ~is_leaf_pair], bits_left - 1, budget
            )
            batch_starts = range(0, children.shape[1], _PAIRS_PER_STEP)
            stack += [
                (children[:, start : start + _PAIRS_PER_STEP], bits_left - 1)
                for start in batch_starts
            ]


def _descend_level(
    leaves: np.ndarray, pairs: np.ndarray, bit: int, budget: int
) -> np.ndarray:
    left_start, left_end, right_start, right_end, distances = pairs
    left_split, right_split = (
        np.searchsorted(leaves, (leaves[start] >> bit | 1) << bit)
        for start in (left_start, right_start)
    )
    children = np.hstack(
        [
            [left_start, left_split, right_start, right_split, distances],
            [left_split, left_end, right_split, right_end, distances],
            [left_start, left_split, right_split, right_end, distances + 1],
            [left_split, left_end, right_start, right_split, distances + 1],
        ]
    )
    non_empty = (children[0] < children[1]) & (children[2] < children[3])
    return children[
        :, non_empty & (children[0] <= children[2]) & (children[4] <= budget)
    ]
