"""Link 64-bit fingerprints within a small Hamming distance using a Gray-order hierarchical index.

Fingerprints that are adjacent in Gray order share most of their leading bits. Consecutive ones are
grouped under a node that stores their common masked bit pattern, and nodes are grouped recursively.
A search accumulates Hamming distance as it descends and prunes any subtree that exceeds the limit
(Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce", 2015).

A single sort order would replicate each fingerprint to hundreds of partitions, so the index uses
``max_distance + 1`` orders, each rotating a different band of bits to the front. Linked
fingerprints match exactly on at least one band and sort close together in that band's order, so
there are no false negatives.

Spark sorts the fingerprints, splits them into blocks and prunes block pairs by their bit patterns.
The levels below a block are built and searched within a task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.ranking import rank_in_large_groups
from meterlake.sources.scratch import materialize

_FANOUT = 4
_SHARD_ROWS = 2048
_FRONTIER_ROWS = 1 << 16


def _build_levels(fingerprints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build each level's masks and patterns, root first, excluding bits covered by ancestors."""
    ones = fingerprints
    zeros = ~fingerprints
    levels = []
    while len(ones) > 1:
        group_starts = np.arange(0, len(ones), _FANOUT)
        shared_ones, shared_zeros = np.bitwise_and.reduceat(
            [ones, zeros], group_starts, axis=1
        )
        mask = (ones | zeros) & ~np.repeat(shared_ones | shared_zeros, _FANOUT)[
            : len(ones)
        ]
        levels.append((mask, ones & mask))
        ones, zeros = shared_ones, shared_zeros
    return [(ones | zeros, ones), *reversed(levels)]


def _find_near_pairs(
    probes: np.ndarray, indexed: np.ndarray, band_mask: np.uint64, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs within ``max_distance`` that match on ``band_mask``."""
    levels = _build_levels(indexed)
    zeros = np.zeros(len(probes), np.int64)
    stack = [(0, np.arange(len(probes)), zeros, zeros)]
    while stack:
        depth, probe, node, distance = stack.pop()
        masks, patterns = levels[depth]
        diff_bits = (probes[probe] & masks[node]) ^ patterns[node]
        distance = distance + np.bitwise_count(diff_bits)
        is_near = (distance <= max_distance) & (diff_bits & band_mask == 0)
        probe = probe[is_near]
        node = node[is_near]
        distance = distance[is_near]
        if depth + 1 == len(levels):
            yield probe, node
            continue
        children = (node[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
        valid_indices = np.flatnonzero(children < len(levels[depth + 1][0]))
        for start in range(0, len(valid_indices), _FRONTIER_ROWS):
            chunk = valid_indices[start : start + _FRONTIER_ROWS]
            parents = chunk // _FANOUT
            stack.append(
                (depth + 1, probe[parents], children[chunk], distance[parents])
            )


def _component_roots(
    size: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest index in each node's connected component, using union-find."""
    roots = np.arange(size)
    for left, right in pairs:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
    return roots


def _link_blocks(
    block_pairs: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for band_mask, left, right in zip(
        block_pairs["band"].to_numpy().view(np.uint64), *block_pairs.columns[1:]
    ):
        probes, indexed = (
            block.values.to_numpy().view(np.uint64) for block in (left, right)
        )
        distinct, inverse = np.unique(
            np.concatenate([probes, indexed]), return_inverse=True
        )
        near_pairs = _find_near_pairs(probes, indexed, band_mask, max_distance)
        edges = (
            (inverse[probe], inverse[len(probes) + match])
            for probe, match in near_pairs
        )
        members = distinct.view(np.int64)
        roots = members[_component_roots(len(members), edges)]
        if (is_linked := members != roots).any():
            yield pa.record_batch(
                {"left": members[is_linked], "right": roots[is_linked]}
            )


def _build_gray_blocks(
    fingerprints: DataFrame, num_bands: int, block_rows: int
) -> DataFrame:
    """Split each band's Gray order into blocks, with masks of their common one and zero bits."""
    band_width = 64 // num_bands
    # Sharding only limits the block self-join. Near fingerprints share a shard at any prefix length.
    shard_bits = min(
        band_width, max(1, (fingerprints.count() // _SHARD_ROWS).bit_length())
    )
    rotations = [
        F.struct(
            F.shiftrightunsigned(
                F.lit(-1 << (64 - band_width)).cast("long"), shift
            ).alias("band"),
            F.shiftleft("fingerprint", shift)
            .bitwiseOR(F.shiftrightunsigned("fingerprint", -shift % 64))
            .alias("gray_rank"),
        )
        for shift in range(0, num_bands * band_width, band_width)
    ]
    entries = fingerprints.select("fingerprint", F.inline(F.array(*rotations)))
    rank = F.col("gray_rank")
    # Decode the Gray code with a prefix XOR: each rank bit is the parity of that and all higher bits.
    for shift in (1, 2, 4, 8, 16, 32):
        parity = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
        entries = entries.withColumn("gray_rank", parity)
    shard = F.struct(
        "band", F.shiftrightunsigned(rank, 64 - shard_bits).alias("prefix")
    )
    entries = entries.select(shard.alias("shard"), "gray_rank", "fingerprint")
    ranked = rank_in_large_groups(entries, "shard", ["gray_rank"])
    sorted_members = F.sort_array(F.collect_list(F.struct("gray_rank", "fingerprint")))
    blocks = ranked.groupBy(
        "shard", F.ceil(F.col("rank") / block_rows).alias("block")
    ).agg(
        F.bit_and("fingerprint").alias("ones"),
        F.bitwise_not(F.bit_or("fingerprint")).alias("zeros"),
        sorted_members["fingerprint"].alias("members"),
    )
    return materialize(blocks, "gray-blocks")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, *, block_rows: int = 32_768
) -> DataFrame:
    """Return edges (``left``, ``right``) among a materialized table's distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` bits. Each
    block pair emits only a spanning forest, which avoids quadratic output for dense clusters.
    ``block_rows`` bounds the memory used by a search and does not affect connectivity.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    blocks = _build_gray_blocks(fingerprints, max_distance + 1, block_rows)
    nodes = blocks.select("shard", F.struct("block", "ones", "zeros"))
    a, b = F.col("a"), F.col("b")
    conflicting_bits = a.ones.bitwiseAND(b.zeros).bitwiseOR(a.zeros.bitwiseAND(b.ones))
    members = blocks.select("shard", "block", "members")
    block_pairs = (
        nodes.toDF("shard", "a")
        .join(nodes.toDF("shard", "b"), "shard")
        .filter(a.block <= b.block)
        .filter(F.bit_count(conflicting_bits) <= max_distance)
        .filter(conflicting_bits.bitwiseAND(F.col("shard.band")) == 0)
        .select("shard", a.block.alias("probe_block"), b.block.alias("index_block"))
        .join(members.toDF("shard", "probe_block", "probes"), ["shard", "probe_block"])
        .join(members.toDF("shard", "index_block", "indexed"), ["shard", "index_block"])
    )
    return block_pairs.select("shard.band", "probes", "indexed").mapInArrow(
        lambda batches: (
            edges for batch in batches for edges in _link_blocks(batch, max_distance)
        ),
        "left long, right long",
    )
