"""Tests for global windows, connected components, cross-partition sums and table reads."""

import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterlake.llm.batches import chunk_slices, sum_over_partitions
from meterlake.llm.ordered import with_adjacent_rows, with_running_totals
from meterlake.llm.queries.inputs import read
from meterlake.operators.components import connected_components
from tests.llm.corpus import (
    rows_to_arrow,
    find_connected_components,
    get_executed_plan,
    collect_records,
    table,
)


def test_running_totals_continue_across_partitions(spark, several_partitions):
    totals_df = with_running_totals(
        spark.range(100), ["id"], {"total": F.col("id"), "n": F.lit(1)}
    )
    expected = zip(range(100), accumulate(range(100)), range(1, 101))
    assert [tuple(row.values()) for row in collect_records(totals_df, "id")] == list(
        expected
    )


def test_finds_adjacent_rows_across_partitions(spark, several_partitions):
    rows = collect_records(with_adjacent_rows(spark.range(9), ["id"]), "id")
    assert [row["previous"] for row in rows] == [None, *({"id": n} for n in range(8))]
    assert [row["following"] for row in rows] == [
        *({"id": n} for n in range(1, 9)),
        None,
    ]


def test_connected_components_handle_chains_stars_duplicates_self_loops_and_nulls(
    spark,
):
    edges = list(pairwise(random.Random(1).sample(range(60), 60)))
    edges += [(500, leaf) for leaf in range(100, 300)] + [
        (701, 700),
        (700, 701),
        (700, 701),
    ]
    edges_df = table(spark, [*edges, (900, 900), (None, 901)], "left long, right long")
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )


def test_chunk_slices_cover_all_items_and_allow_oversized_items():
    assert chunk_slices(np.array([4, 4, 4, 50, 1]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert chunk_slices(np.array([], int), 10) == []


def test_sums_arrays_across_partitions(spark):
    def count_ids(batch):
        return [np.bincount(batch["id"].to_numpy() % 5000, minlength=9000)]

    total = sum_over_partitions(spark.range(15_000, numPartitions=7), count_ids, 9000)
    assert total.tolist() == [3] * 5000 + [0] * 4000


def test_read_repartitions_only_single_file_tables(spark, tmp_path):
    rng = random.Random(2)
    table_dir = tmp_path / "documents.parquet"
    texts = [rng.randbytes(20_000).hex() for _ in range(100)]
    arrow_table = rows_to_arrow(enumerate(texts), "doc_id long, text string")
    table_dir.mkdir()
    pq.write_table(arrow_table, table_dir / "0.parquet")
    single_file_df = read(spark, str(tmp_path), "documents")
    assert collect_records(single_file_df, "doc_id") == arrow_table.to_pylist()
    assert single_file_df.rdd.getNumPartitions() == min(
        3, spark.sparkContext.defaultParallelism
    )

    pq.write_table(arrow_table, table_dir / "1.parquet")
    assert "Exchange" not in get_executed_plan(read(spark, str(tmp_path), "documents"))
