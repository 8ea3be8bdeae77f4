"""Tests for source mixing, checked against a sequential fair-queueing simulation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterlake.llm.fair_queueing import (
    MixConfig,
    cycling_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from meterlake.llm.queries import source_mix
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_records,
    table,
    with_clashing_columns,
    words,
)

SCHEMA = "doc_id long, source string, text string"
MIX = MixConfig(cycling_weights(1, 2, 3))


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: 1 + index % 3 for index, name in enumerate(names)}, {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in newly_capped
        }


def simulate_fair_queueing(docs_df):
    """Return the document IDs in dequeue order and the target size of each source."""
    shuffled = docs_df.orderBy(F.xxhash64("doc_id", F.lit(MIX.seed))).collect()
    sizes = Counter()
    cumulative_sizes = Counter()
    candidates = []
    for doc in shuffled:
        sizes[doc.source] += len(words(doc.text))
    targets = compute_expected_targets(sizes)
    for doc in shuffled * 3:
        cumulative_sizes[doc.source] += len(words(doc.text))
        candidates.append(
            (cumulative_sizes[doc.source] / targets[doc.source], doc.source or "", doc)
        )
    budget, selected_ids = sum(sizes.values()), []
    for *_, doc in sorted(candidates):
        if (budget := budget - len(words(doc.text))) >= 0:
            selected_ids.append(doc.doc_id)
    return selected_ids, targets


@pytest.fixture(scope="module")
def docs(spark):
    """Skewed documents: one dominant source, several too small for their share, and one null."""
    rng = random.Random(2)
    counts = {"hot": 200, "B": 3, "a": 14, "\uffee": 30, "😀": 1, None: 25}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [(n, source, "w " * rng.randint(1, 40)) for n, source in enumerate(sources)]
    return table(spark, rows, SCHEMA)


def test_mix_plan_matches_simulation(docs, several_partitions, assert_no_python):
    expected_ids, targets = simulate_fair_queueing(docs)
    plan_df = plan_mix(docs.repartition(5), MIX)
    rows = collect_records(plan_df)
    assert len(rows) == docs.count()
    assert +Counter({row["doc_id"]: row["copies"] for row in rows}) == Counter(
        expected_ids
    )
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert all(row["taken"] == row["copies"] * row["size"] for row in rows)
    assert_no_python(plan_df)


def test_mixed_document_order_matches_simulation(docs, assert_no_python):
    mixed_df = mix_documents(
        with_clashing_columns(docs), MIX, position_column="position"
    )
    rows = collect_records(mixed_df, "position")
    assert [row["doc_id"] for row in rows] == simulate_fair_queueing(docs)[0]
    assert [row["position"] for row in rows] == list(range(1, len(rows) + 1))
    assert_clashing_columns_preserved(rows)
    assert_no_python(mixed_df)


def test_duplicate_and_edge_case_rows_count_as_separate_documents(spark):
    rows = (
        [(1, "a", "x y")] * 6 + [(None, "b", "z")] * 2 + [(2, "c", None), (3, "c", "")]
    )
    rows += [(4, "unwanted", "w " * 200_000)]
    config = MixConfig(
        named_weights({"a": 1, "b": 2, "c": 1}), budget_share=14.5 / 200_014
    )
    plan_df = plan_mix(table(spark, rows, SCHEMA), config)
    target = F.round(F.max("target"), 6)
    by_source_df = plan_df.groupBy("source").agg(F.count("*"), F.sum("taken"), target)
    assert sorted(map(tuple, by_source_df.collect())) == [
        ("a", 6, 8, 8.5),
        ("b", 2, 6, 6),
        ("c", 2, 0, 0),
        ("unwanted", 1, 0, 0),
    ]
    mixed_df = mix_documents(table(spark, rows, SCHEMA), config)
    assert Counter(map(tuple, mixed_df.collect())) == {
        (1, "a", "x y"): 4,
        (None, "b", "z"): 6,
    }


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(table(spark, [], SCHEMA), MIX).count() == 0


def test_each_sample_source_is_within_one_document_of_target(spark, sample_dir):
    rows = collect_records(source_mix(spark, sample_dir))
    targets = compute_expected_targets(
        {row["source"]: row["source_size"] for row in rows}
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert source_rows[0]["target"] == pytest.approx(target)
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )
