"""Tests for cross-polytope LSH search, using brute-force search as the ground truth."""

import math

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from meterlake.llm.queries import nearest_embeddings
from meterlake.llm.reranking import rerank
from meterlake.llm.vector_search import (
    MAX_BROADCAST_BYTES,
    build_index,
    search,
    tune_probes,
)
from tests.llm.corpus import (
    collect_records,
    read_sample_rows,
    table,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>"

parametrize_broadcast_and_shuffle = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, 0], ids=["in place", "shuffled"]
)


def inner_product(left, right):
    return float(np.cumsum([a * b for a, b in zip(left, right)])[-1])


def brute_force_search(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scored = [
            (-inner_product(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        rows += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return rows


def collect_tuples(results_df):
    return [
        tuple(row.values()) for row in collect_records(results_df, "query_id", "rank")
    ]


def compute_recall(results, ground_truth):
    return len(
        {(row[0], *row[2:]) for row in results}
        & {(row[0], *row[2:]) for row in ground_truth}
    ) / len(ground_truth)


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    columns = np.random.default_rng(0).standard_normal((16, 5))
    np.testing.assert_allclose(
        hadamard_transform(columns), matrix @ columns, atol=1e-12
    )


def test_probes_start_at_hashed_bucket_and_visit_each_bucket_once():
    unit_vectors = np.random.default_rng(0).standard_normal((20, 7))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    hasher = CrossPolytopeHash(7, 1.0, tables=3, buckets=1000, seed=0)
    probes = hasher.probes(unit_vectors, hasher.buckets)
    assert np.array_equal(probes[:, :, 0], hasher.cells(unit_vectors))
    assert np.array_equal(probes[:, :, :9], hasher.probes(unit_vectors, 9))
    assert sorted(probes[0].ravel()) == list(range(3 * 1024))


@pytest.mark.parametrize(
    ("batch_rows", "tile_rows"), [(300, 1024), (7, 1024), (100, 4)]
)
def test_rerank_is_exact_for_candidates_sharing_a_bucket(batch_rows, tile_rows):
    rng = np.random.default_rng(3)
    vectors = (rng.integers(-3, 4, (300, 3)) / 10).tolist()
    cells = rng.integers(0, 9, (300, 2))
    arrow_table = pa.table(
        {"vec_id": range(300), "embedding": vectors, "cells": cells.tolist()}
    )
    batches = arrow_table.take(rng.permutation(300)).to_batches(batch_rows)
    expected = []
    for query_id in range(30):
        candidates = {
            n: vectors[n] for n in range(300) if set(cells[n]) & set(cells[query_id])
        }
        expected += [
            (query_id, *row[2:])
            for row in brute_force_search(candidates, [query_id], 5)
        ]
    results = rerank(arrow_table.slice(0, 30), batches, 5, 3, tile_rows)
    assert [tuple(row.values()) for row in results.to_pylist()] == expected


def test_recall_and_exact_scores_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample_dir, "embeddings")
    }
    ground_truth = brute_force_search(
        vectors, sorted(n for n in vectors if n % 20 == 0), 20
    )
    results = collect_tuples(nearest_embeddings(spark, sample_dir))
    assert [row[:2] for row in results] == [row[:2] for row in ground_truth]
    assert compute_recall(results, ground_truth) >= 0.9


def test_search_handles_varying_norms_and_tiles_a_skewed_bucket(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((600, 12)) * rng.lognormal(size=(600, 1))
    matrix[::3] = 5 * matrix[0] / np.abs(matrix[0]).mean()
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, vectors.items(), SCHEMA)
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    num_probes = tune_probes(index, queries_df, 10, sample=40)
    results = collect_tuples(
        search(index, queries_df, 10, num_probes, tile_rows=32, max_broadcast_bytes=0)
    )
    assert num_probes < index.hasher.buckets / 2
    assert (
        compute_recall(results, brute_force_search(vectors, range(0, 600, 5), 10))
        >= 0.9
    )
    assert results == collect_tuples(search(index, queries_df, 10, num_probes))


@parametrize_broadcast_and_shuffle
def test_duplicate_vectors_beyond_lowest_ids_do_not_affect_results(
    spark, several_partitions, limit
):
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((240, 3))
    matrix[::3] = [4.0, 4.0, 4.0]
    matrix[1::3] = [-4.0, 4.0, 0.0] + rng.standard_normal((80, 3)) / 1e6
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, [*vectors.items(), *[(3, vectors[3])] * 9], SCHEMA)
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 2 = 0")
    results_df = search(
        index,
        queries_df,
        4,
        index.hasher.buckets,
        tile_rows=32,
        max_broadcast_bytes=limit,
    )
    assert collect_tuples(results_df) == brute_force_search(
        vectors, range(0, 240, 2), 4
    )


@parametrize_broadcast_and_shuffle
def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, limit
):
    valid_vectors = {
        1: [1.0, 2.0],
        2: [1.0, 2.0],
        3: [-1.0, -2.0],
        4: [3.0],
        5: [1.0, 2.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_clashing_columns(table(spark, rows, SCHEMA))
    results_df = search(
        build_index(vectors_df), vectors_df, 20, 1, max_broadcast_bytes=limit
    )
    assert collect_tuples(results_df) == brute_force_search(
        valid_vectors, valid_vectors, 20
    )


def test_empty_table_returns_no_neighbours(spark):
    empty_df = table(spark, [], SCHEMA)
    index = build_index(empty_df)
    assert search(index, empty_df, 20, tune_probes(index, empty_df, 20)).count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        search(index, empty_df, 20, 0)
