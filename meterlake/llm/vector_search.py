"""Approximate nearest-neighbour search by inner product, using multiprobe cross-polytope LSH.

Queries under a size limit are broadcast, and each index partition is searched in place. Above the
limit, indexed vectors and queries are both shuffled by the hash cells they belong to or probe, so
neither side has to fit in memory, and skewed cells are split into a grid of tiles that run in
separate tasks. Both strategies rank the same candidates by exact inner product. Ties between
duplicate vectors are resolved once up front, so per-query work does not grow with their number.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.cross_polytope import CrossPolytopeHash
from meterlake.llm.reranking import MATCH_SCHEMA, TILE_ROWS, as_matrix, rerank
from meterlake.operators.joins import broadcast_if_small
from meterlake.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20

_BUCKET_ROWS = 256
_SHARD_ROWS = 16_384
_BATCH_ELEMENTS = 1 << 18


class VectorIndex(NamedTuple):
    """The hash functions and a materialized table of ``vec_id``, ``embedding`` and ``cells``."""

    hasher: CrossPolytopeHash
    rows: DataFrame


def _squared_norm(vector: str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # A null component makes the norm null, and NaN sorts above infinity.
    has_valid_norm = _squared_norm("embedding").between(
        np.finfo(float).tiny, np.finfo(float).max
    )
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(F.col("vec_id").isNotNull() & has_valid_norm)


def _prune_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Return the distinct index rows that can appear in the top ``k`` of any query.

    Duplicate vectors have equal scores, and ties go to the smaller id. So only a vector's ``k`` + 1
    smallest ids are needed, one of which may be the query's own. Only vectors that have duplicates
    are shuffled.
    """
    keyed_df = df.withColumn("key", F.xxhash64("embedding"))
    duplicate_keys_df = (
        keyed_df.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    duplicate_keys_df = broadcast_if_small(
        materialize(duplicate_keys_df, "repeated-vectors")
    )
    id_rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    top_duplicates_df = (
        keyed_df.join(duplicate_keys_df, "key", "left_semi")
        .withColumn("place", id_rank)
        .filter(F.col("place") <= k + 1)
        .select(*df.columns)
        .distinct()
    )
    unique_df = keyed_df.join(duplicate_keys_df, "key", "left_anti").select(*df.columns)
    return unique_df.unionByName(materialize(top_duplicates_df, "leading-copies"))


def _assign_cells(
    hash_fn: Callable[[np.ndarray], np.ndarray], dimension: int, row_cost: int
) -> Column:
    chunk_size = max(1, _BATCH_ELEMENTS // row_cost)

    @F.arrow_udf("array<long>")
    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), chunk_size):
                cells = hash_fn(
                    as_matrix(vectors[start : start + chunk_size], dimension)
                )
                yield pa.array(list(cells.reshape(len(cells), -1)))

    return hash_batches("embedding")


def build_index(vectors: DataFrame, *, tables: int = 8, seed: int = 0) -> VectorIndex:
    """Index ``vectors`` (``vec_id``, ``embedding``), scaling the bucket count with the row count.

    Rows are skipped if the id is null or the vector is null, zero, or has a null or non-finite
    component. Duplicate rows count once. Shorter vectors are zero-padded. The input is read twice:
    once to size the hash tables and once to populate them.
    """
    valid_df = _filter_valid_vectors(vectors)
    row_count, dimension, max_squared_norm = valid_df.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(_squared_norm("embedding"))
    ).first()
    num_buckets = math.ceil(row_count / _BUCKET_ROWS)
    hasher = CrossPolytopeHash(
        dimension or 1, math.sqrt(max_squared_norm or 1), tables, num_buckets, seed
    )
    hashed_df = valid_df.withColumn(
        "cells", _assign_cells(hasher.cells, hasher.dimension, hasher.width)
    )
    return VectorIndex(hasher, materialize(hashed_df, "vector-index"))


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    # dense_rank gives a match found in several hash tables a single rank. Spark applies the top-k
    # limit before the shuffle.
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = matches.withColumn("rank", F.dense_rank().over(score_window)).filter(
        F.col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score").distinct()


def _match_by_broadcast(
    index: VectorIndex, queries: pa.Table, k: int, tile_rows: int
) -> DataFrame:
    """Return each partition's top matches for a query set small enough to broadcast."""
    broadcast_queries = index.rows.sparkSession.sparkContext.broadcast(queries)
    dimension = index.hasher.dimension

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield rerank(broadcast_queries.value, batches, k, dimension, tile_rows)

    return index.rows.mapInArrow(match_partition, MATCH_SCHEMA)


def tune_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.96,
    sample: int = 256,
) -> int:
    """Return the minimum number of probes per table that reaches the target ``recall`` at ``k``.

    Recall is measured on at most ``sample`` queries, selected by a hash of their id, against a
    brute-force search over all indexed rows.
    """
    hasher = index.hasher
    deduped_df = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    single_cell = {"cells": F.array(F.lit(0))}
    sampled = (
        deduped_df.withColumns(single_cell).orderBy(F.xxhash64("vec_id")).limit(sample)
    )
    sampled = sampled.toArrow().sort_by("vec_id")
    flat_index = index._replace(rows=index.rows.withColumns(single_cell))
    nearest_df = _top_k_matches(
        _match_by_broadcast(flat_index, sampled, k, TILE_ROWS), k
    )
    ground_truth = (
        index.rows.join(F.broadcast(nearest_df), "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("cells").alias("cells"))
        .toArrow()
    )
    if not len(ground_truth):
        return 1
    neighbour_cells = (
        pc.list_flatten(ground_truth["cells"])
        .to_numpy()
        .reshape(len(ground_truth), -1, 1)
    )
    query_indices = np.searchsorted(
        sampled["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    vectors = as_matrix(sampled["embedding"], hasher.dimension)
    num_probes = 1
    while num_probes < hasher.buckets:
        num_probes = min(4 * num_probes, hasher.buckets)
        hits = (
            hasher.probes(vectors, num_probes)[query_indices] == neighbour_cells
        ).any(axis=1)
        meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
        if meets_recall.any():
            return int(meets_recall.argmax()) + 1
    return num_probes


def _assign_tiles(
    index_df: DataFrame, queries_df: DataFrame, tile_rows: int
) -> list[DataFrame]:
    """Key both sides by ``tile``, salting skewed cells.

    Within a cell, each pair of query and index row lands in exactly one tile.
    """
    sides = {
        axis: side.select("vec_id", "embedding", F.explode("cells").alias("cell"))
        for axis, side in (("down", index_df), ("across", queries_df))
    }
    tile_counts = [
        side.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias(axis))
        for axis, side in sides.items()
    ]
    skewed_cells_df = (
        tile_counts[0].join(tile_counts[1], "cell").filter("down > 1 OR across > 1")
    )
    skewed_cells_df = broadcast_if_small(materialize(skewed_cells_df, "crowded-cells"))
    return [
        sides[axis]
        .join(skewed_cells_df, "cell", "left")
        .fillna(1, [axis, other_axis])
        .withColumn(axis, F.pmod(F.xxhash64("vec_id", "embedding"), F.col(axis)))
        .withColumn(other_axis, F.explode(F.sequence(F.lit(0), F.col(other_axis) - 1)))
        .select(
            "vec_id", "embedding", F.xxhash64("cell", "down", "across").alias("tile")
        )
        for axis, other_axis in (("down", "across"), ("across", "down"))
    ]


def _match_by_shuffle(
    index: VectorIndex, queries_df: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return the top matches in each shard of tiles, for a query set of any size."""
    dimension = index.hasher.dimension
    entry_count_df = (
        index.rows.select("cells")
        .union(queries_df.select("cells"))
        .agg(F.sum(F.size("cells")))
    )
    num_partitions = int(
        queries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Tiles are small, so batch many of them into each shard sent to Python.
    num_shards = max(
        4 * num_partitions, (entry_count_df.first()[0] or 0) // _SHARD_ROWS
    )
    shard_columns = {
        "shard": F.pmod("tile", F.lit(num_shards)),
        "cells": F.array("tile"),
    }
    index_groups, query_groups = (
        side.withColumns(shard_columns).drop("tile").groupBy("shard")
        for side in _assign_tiles(index.rows, queries_df, tile_rows)
    )

    def match_shard(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        return pa.table(rerank(query_rows, [index_rows], k, dimension, tile_rows))

    return index_groups.cogroup(query_groups).applyInArrow(match_shard, MATCH_SCHEMA)


def _probe_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    tile_rows: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    hasher = index.hasher
    cells = _assign_cells(
        lambda vectors: hasher.probes(vectors, probes),
        hasher.dimension,
        hasher.width * probes,
    )
    probes_df = materialize(queries.withColumn("cells", cells), "probes")
    # Each task holds every query's vector and cells, plus three values per match.
    num_values = (
        probes_df.agg(F.sum(F.size("embedding") + F.size("cells") + 3 * k)).first()[0]
        or 0
    )
    if 8 * num_values <= max_broadcast_bytes:
        return _top_k_matches(
            _match_by_broadcast(index, probes_df.toArrow(), k, tile_rows), k
        )
    return _top_k_matches(_match_by_shuffle(index, probes_df, k, tile_rows), k)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    *,
    tile_rows: int = TILE_ROWS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    ``queries`` are validated as in `build_index`, and each probes ``probes`` cells per table. The
    score is the exact inner product in double precision, and ties go to the smaller ``vec_id``.
    Rows with the query's own id are excluded; queries that share an id share one result list. A
    query with fewer than ``k`` matches is retried with more probes until it has ``k`` or has probed
    every bucket. The result is empty if there are no valid rows or queries. ``tile_rows`` and
    ``max_broadcast_bytes`` bound memory usage and do not affect the result.
    """
    if k < 1 or probes < 1:
        raise ValueError("k and probes must be at least 1")
    index = index._replace(rows=_prune_duplicate_vectors(index.rows, k))
    pending_df = _filter_valid_vectors(queries).distinct()
    results = []
    while True:
        probes = min(probes, index.hasher.buckets)
        matches_df = _probe_index(
            index, pending_df, k, probes, tile_rows, max_broadcast_bytes
        )
        matches_df = materialize(matches_df, "neighbours")
        completed_df = matches_df.filter(F.col("rank") == k).select("query_id")
        pending_df = materialize(
            pending_df.join(completed_df.toDF("vec_id"), "vec_id", "left_anti"),
            "queries",
        )
        if probes == index.hasher.buckets or pending_df.isEmpty():
            return reduce(DataFrame.unionByName, results, matches_df)
        results.append(matches_df.join(completed_df, "query_id", "left_semi"))
        probes *= 8
