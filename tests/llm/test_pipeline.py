"""Tests for each corpus pipeline stage, using synthetic documents with known defects."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from meterlake.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    rows_to_arrow,
    assert_clashing_columns_preserved,
    junk,
    prose,
    collect_records,
    with_clashing_columns,
)


def write_corpus(corpus_dir, docs, labels):
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, source string"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
    ):
        pq.write_table(rows_to_arrow(rows, schema), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def make_doubled_word_text(seed):
    """Return prose with every word doubled: labelled low quality despite its clean vocabulary."""
    return " ".join(f"{word} {word}" for word in prose(seed, 60).split())


def test_each_stage_filters_or_resamples_expected_documents(spark, tmp_path):
    clean = {n: prose(n) for n in range(300)}
    duplicates = {300 + n: prose(n).replace(" ", "\n") for n in range(10)}
    doubled = {n: make_doubled_word_text(n) for n in range(400, 420)}
    invalid = dict(
        enumerate([*map(junk, range(30)), *EDGE_CASE_TEXTS, "ta " * 99], 500)
    )
    texts = clean | duplicates | doubled | invalid
    rows = [(n, text, ["a", "b", None][n % 3]) for n, text in texts.items()]
    labels = [(n, int(n < 400), 0) for n in texts if n % 4]
    corpus_dir = write_corpus(tmp_path, rows + rows[:3], labels)

    docs_df = with_clashing_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("mine") for name in ("score", "kept", "position")}
    )
    columns, results = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        results.append(collect_records(docs_df))
    rule_filtered, classified, deduplicated, mixed, encoded = (
        Counter(row["doc_id"] for row in result) for result in results
    )

    assert (
        rule_filtered.keys() == (clean | duplicates | doubled).keys()
        and rule_filtered[0] == 2
    )
    assert classified.keys() == (clean | duplicates).keys()
    assert deduplicated == Counter(clean.keys())
    assert Counter(row["source"] for row in results[3]) == {
        "a": 50,
        "b": 100,
        None: 150,
    }
    assert encoded == mixed
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["token_ids"])
        for row in results[4]
    )
    assert all(
        row["score"] == row["kept"] == row["position"] == "mine" for row in results[4]
    )
    assert_clashing_columns_preserved(results[4])


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert result_df.count() == 0 and "token_ids" in result_df.columns
