"""Exact Hamming-distance self-join of 64-bit fingerprints, using a Gray-ordered tree index.

When sorted by Gray rank, adjacent fingerprints share most of their leading bits. Each internal node
stores a mask of the bits on which all its members agree, and their values as a bit pattern. More
bits become known at each level down, and a pair of nodes is pruned with its subtrees once their
differing bits exceed the maximum distance. See Tang et al., "Efficient processing of
Hamming-distance-based similarity-search queries over MapReduce" (2015).

The levels above blocks of consecutive fingerprints are traversed with Spark joins. The levels
within a pair of blocks are traversed by a single task. Blocks are split by rank and row count, so a
dense region simply spans more blocks.

Fingerprints within distance ``d`` match exactly on at least one of ``d + 1`` bit segments. The tree
is therefore built once per segment, with the bits rotated to make that segment a prefix that must
match. This keeps the number of comparisons per block from growing with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    explode,
    expr,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from tabcast.llm.components import UnionFind
from tabcast.sources.scratch import materialize

BLOCK_SIZE = 8192

_BITS = 64
_UPPER_FANOUT = 32
_LOWER_FANOUT = 4
_PAIRS_PER_BATCH = 16384
_BLOCK_SCHEMA = (
    "turn int, part bigint, place bigint, mask bigint, pattern bigint, members binary"
)


@dataclass(frozen=True)
class _HammingSearch:
    """A maximum Hamming distance with its prefix length (``stretch``) and rotations (``turns``)."""

    distance: int

    @property
    def stretch(self) -> int:
        return _BITS // (self.distance + 1)

    @property
    def turns(self) -> range:
        return range(0, self.stretch * (self.distance + 1), self.stretch)

    def allows(self, diff_bits: np.ndarray) -> np.ndarray:
        prefix_diff = diff_bits >> np.uint64(_BITS - self.stretch)
        return (prefix_diff == 0) & (np.bitwise_count(diff_bits) <= self.distance)

    def allows_column(self, diff_bits: Column) -> Column:
        prefix_diff = shiftrightunsigned(diff_bits, _BITS - self.stretch)
        return (prefix_diff == 0) & (bit_count(diff_bits) <= self.distance)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the components of pairs within ``max_distance``.

    ``fingerprints`` must have a single column of distinct bigints.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(
            f"The bit distance must lie in 0..{_BITS - 1}, not {max_distance}"
        )
    search = _HammingSearch(max_distance)
    sorted_df = _sort_by_gray_code(fingerprints.toDF("bits"), search)
    blocks_df = materialize(
        sorted_df.mapInArrow(partial(_split_into_blocks, block_size), _BLOCK_SCHEMA)
    )
    max_partition_id, max_block_idx = blocks_df.agg(
        F.max("part"), F.max("place")
    ).first()
    stride = (max_block_idx or 0) + 1
    blocks_df = blocks_df.withColumn("node", col("part") * stride + col("place"))
    pairs_df = _find_candidate_block_pairs(
        blocks_df, ((max_partition_id or 0) + 1) * stride, search
    )
    for side in ("left", "right"):
        members_df = blocks_df.select("turn", col("node").alias(side), "members")
        pairs_df = pairs_df.join(
            members_df.withColumnRenamed("members", f"{side}_members"), ["turn", side]
        )
    return pairs_df.mapInArrow(partial(_link_blocks, search), "a bigint, b bigint")


def _sort_by_gray_code(fingerprints: DataFrame, search: _HammingSearch) -> DataFrame:
    def rotate_left(rotation: int) -> Column:
        bits = shiftleft("bits", rotation).bitwiseOR(
            shiftrightunsigned("bits", -rotation % _BITS)
        )
        return struct(lit(rotation).alias("turn"), bits.alias("bits"))

    ranked_df = fingerprints.select(inline(array(*map(rotate_left, search.turns))))
    ranked_df = ranked_df.withColumn("rank", col("bits"))
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        ranked_df = ranked_df.withColumn("rank", prefix_xor)
    sort_cols = ("turn", "rank")
    return (
        ranked_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("rank")
    )


def _split_into_blocks(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    block_idx = 0
    for batch in batches:
        rotations = batch["turn"].to_numpy()
        bits = batch["bits"].to_numpy()
        for rotation in np.unique(rotations):
            fingerprints = bits[rotations == rotation]
            for members in np.array_split(
                fingerprints, -(-len(fingerprints) // block_size)
            ):
                pattern = np.bitwise_and.reduce(members)
                mask = ~(pattern ^ np.bitwise_or.reduce(members))
                block = {
                    "turn": rotation,
                    "part": partition_id,
                    "place": block_idx,
                    "mask": mask,
                }
                block |= {"pattern": pattern, "members": members.tobytes()}
                yield pa.RecordBatch.from_pylist([block])
                block_idx += 1


def _find_candidate_block_pairs(
    blocks_df: DataFrame, node_count: int, search: _HammingSearch
) -> DataFrame:
    """Traverse the tree top-down and return the block pairs that their common bits cannot prune."""
    spans = [1]
    while spans[-1] * _UPPER_FANOUT < node_count:
        spans.append(spans[-1] * _UPPER_FANOUT)
    root = lit(0).cast("bigint")
    pairs_df = blocks_df.sparkSession.range(1).select(
        explode(lit(list(search.turns))).alias("turn"),
        root.alias("left"),
        root.alias("right"),
    )
    for span in reversed(spans):
        level_df = _build_tree_level(blocks_df, span)
        for side in ("left", "right"):
            parent = expr(f"node DIV {_UPPER_FANOUT}").alias(side)
            child = struct("node", "mask", "pattern").alias(f"{side}_child")
            pairs_df = pairs_df.join(
                level_df.select("turn", parent, child), ["turn", side]
            )
        left = col("left_child")
        right = col("right_child")
        common_mask = left.mask.bitwiseAND(right.mask)
        is_candidate = search.allows_column(
            left.pattern.bitwiseXOR(right.pattern).bitwiseAND(common_mask)
        )
        pairs_df = pairs_df.filter((left.node <= right.node) & is_candidate)
        pairs_df = pairs_df.select(
            "turn", left.node.alias("left"), right.node.alias("right")
        )
    return pairs_df


def _build_tree_level(blocks_df: DataFrame, span: int) -> DataFrame:
    """Aggregate every ``span`` consecutive blocks into one tree node."""
    if span == 1:
        return blocks_df
    common_mask = bitwise_not(bit_and("pattern").bitwiseXOR(bit_or("pattern")))
    return blocks_df.groupBy("turn", expr(f"node DIV {span}").alias("node")).agg(
        bit_and("mask").bitwiseAND(common_mask).alias("mask"),
        bit_and("pattern").alias("pattern"),
    )


def _link_blocks(
    search: _HammingSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            [pair] = batch.slice(row_idx, 1).to_pylist()
            left = np.frombuffer(pair["left_members"], np.uint64)
            right = np.frombuffer(pair["right_members"], np.uint64)
            members = (
                left if pair["left"] == pair["right"] else np.concatenate([left, right])
            )
            union_find = UnionFind(len(members))
            for left_idx, right_idx in _find_close_pairs(left, right, search):
                union_find.link(left_idx, right_idx + len(members) - len(right))
            rotation = pair["turn"]
            unrotated = (members >> rotation | members << (-rotation % _BITS)).view(
                np.int64
            )
            has_parent = union_find.roots != np.arange(len(members))
            yield pa.record_batch(
                {
                    "a": unrotated[has_parent],
                    "b": unrotated[union_find.roots[has_parent]],
                }
            )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, search: _HammingSearch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching pairs in two blocks, searching depth-first to bound memory."""
    depth = 1
    while _LOWER_FANOUT**depth < max(len(left), len(right)):
        depth += 1
    levels = list(zip(_iter_tree_levels(left, depth), _iter_tree_levels(right, depth)))
    stack = [(depth, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, left_idx, right_idx = stack.pop()
        if height == 0:
            yield left_idx, right_idx
            continue
        (left_masks, left_patterns), (right_masks, right_patterns) = levels[height - 1]
        diff_bits = (
            left_patterns[left_idx, :, None] ^ right_patterns[right_idx, None, :]
        )
        diff_bits &= left_masks[left_idx, :, None] & right_masks[right_idx, None, :]
        pair_idx, left_child, right_child = np.nonzero(search.allows(diff_bits))
        left_idx = left_idx[pair_idx] * _LOWER_FANOUT + left_child
        right_idx = right_idx[pair_idx] * _LOWER_FANOUT + right_child
        span = _LOWER_FANOUT ** (height - 1)
        in_bounds = (left_idx * span < len(left)) & (right_idx * span < len(right))
        left_idx = left_idx[in_bounds]
        right_idx = right_idx[in_bounds]
        for start in range(0, len(left_idx), _PAIRS_PER_BATCH):
            chunk = slice(start, start + _PAIRS_PER_BATCH)
            stack.append((height - 1, left_idx[chunk], right_idx[chunk]))


def _iter_tree_levels(
    members: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each level's masks and patterns from the leaves up, with one row per sibling group."""
    masks, patterns = ~np.zeros_like(members), members
    for _ in range(depth):
        sibling_idx = np.arange(len(masks) + -len(masks) % _LOWER_FANOUT).reshape(
            -1, _LOWER_FANOUT
        )
        masks = masks.take(sibling_idx, mode="clip")
        patterns = patterns.take(sibling_idx, mode="clip")
        yield masks, patterns
        masks = np.bitwise_and.reduce(masks & ~(patterns ^ patterns[:, :1]), axis=1)
        patterns = patterns[:, 0] & masks
