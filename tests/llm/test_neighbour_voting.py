"""Tests for the k-nearest-neighbour quality classifier."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm.neighbour_voting import (
    classify_quality,
    fit_neighbour_model,
    latent_vectors,
)
from meterlake.llm.queries import inputs, quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents_df,
    junk,
    get_executed_plan,
    prose,
    collect_records,
    read_sample_rows,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
TEXTS = [*map(prose, range(40)), *map(junk, range(20))]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = table(spark, [(n, int(n < 37)) for n in range(60)], LABELS_SCHEMA)
    return fit_neighbour_model(make_documents_df(spark, TEXTS), labels_df, dimensions=8)


def test_score_is_weighted_vote_of_nearest_neighbours(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(90, 99)),
        junk(99),
        junk(99),
        prose(1, 200_000),
    ]
    scored_df = classify_quality(
        with_clashing_columns(make_documents_df(spark, texts)), model, neighbours=9
    )
    rows = collect_records(scored_df, "doc_id")
    for text, row in zip(texts, rows, strict=True):
        similarities = (
            model.examples
            @ latent_vectors(pa.array([text or ""]), model.idf, model.axes)[0]
        )
        nearest = np.argsort(-similarities)[:9]
        expected_score = model.labels.mean()
        if similarities.max() > 1e-9:
            expected_score = np.average(
                model.labels[nearest], weights=similarities[nearest].clip(0) ** 8
            )
        assert row["score"] == pytest.approx(expected_score) and row["predicted"] == (
            expected_score >= 0.3
        )
    assert [row["predicted"] for row in rows[-4:]] == [1, 0, 0, 1]
    assert_clashing_columns_preserved(rows)
    assert "Exchange" not in get_executed_plan(scored_df)


def test_includes_ties_averages_conflicting_labels_and_drops_invalid_labels(spark):
    docs_df = make_documents_df(spark, ["same words"] * 5)
    labels = [(0, 1), (1, 0), (2, 0), (3, 0), (3, 1), (4, None), (None, 1), (77, 1)]
    fitted_model = fit_neighbour_model(
        docs_df.union(docs_df), table(spark, labels, LABELS_SCHEMA)
    )
    assert fitted_model.labels.tolist() == [1, 0, 0, 0.5]
    scores = [
        row["score"]
        for row in collect_records(
            classify_quality(docs_df, fitted_model, neighbours=1)
        )
    ]
    assert scores == pytest.approx([0.375] * 5)


def test_max_examples_limits_training_set_size(spark):
    labels_df = table(spark, [(n, 1) for n in range(600)], LABELS_SCHEMA)
    fitted_model = fit_neighbour_model(
        make_documents_df(spark, TEXTS), labels_df, max_examples=7, dimensions=4
    )
    assert fitted_model.examples.shape == (7, 4)


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_neighbour_model(
        make_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert (
        classify_quality(make_documents_df(spark, [None]), empty_model).first().score
        == 0.5
    )
    assert collect_records(classify_quality(make_documents_df(spark, []), model)) == []


def test_held_out_labels_are_excluded_from_training_and_predicted_accurately(
    spark, sample_dir
):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    rows = collect_records(quality_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out_rows])
        >= 0.97
    )
    assert len(inputs.fit_quality_model(spark, sample_dir).labels) == len(labels) - len(
        held_out_rows
    )
