"""Tests for the HMM language model, using brute-force path enumeration and held-out text."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from meterlake.llm import hidden_markov
from meterlake.llm.hidden_markov import (
    NUM_WORD_CLASSES,
    DISCOUNT,
    END_SYMBOL,
    score_texts,
    train_language_model,
)
from meterlake.llm.markov_chain import HmmParameters, expected_counts, log10_likelihoods
from meterlake.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    tokenize_lowercase,
    prose,
    collect_records,
    read_sample_rows,
    table,
    with_clashing_columns,
)

OTHER_LANGUAGE = "ba zo gu fé"
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *map(prose, range(40)),
    *(prose(n, 120, OTHER_LANGUAGE) for n in range(40)),
]


def tokens(text):
    return [*tokenize_lowercase(text), None]


def assert_base_metrics(row, text, counts):
    denominator = counts.total() + len(counts) + 1
    base_score = sum(
        math.log10((counts[token] + 1) / denominator) for token in tokens(text)
    )
    assert (
        row["n_tokens"] == len(tokens(text)) and row["train_tokens"] == counts.total()
    )
    assert row["n_known"] == sum(token in counts for token in tokens(text))
    assert row["base_score"] == pytest.approx(base_score, rel=1e-10)


def score_in_log_space(model, counts, text):
    """Compute the reference log10 likelihood with an unscaled, token-by-token forward pass."""
    word_to_symbol = {
        word: END_SYMBOL + n
        for n, word in enumerate([None, *model.symbol_words.to_pylist()])
    }

    def get_symbol(token):
        return (
            word_to_symbol[token]
            if token in word_to_symbol
            else zlib.crc32(token[-3:].encode()) % NUM_WORD_CLASSES
        )

    symbol_counts = Counter(map(get_symbol, counts.elements()))
    forward, transition, emission = map(np.log, model.chain)
    for token in tokens(text):
        weight = counts[token] - DISCOUNT if token in counts else DISCOUNT
        word_prob = (
            1
            if token in word_to_symbol
            else weight / max(symbol_counts[get_symbol(token)], 1)
        )
        forward = forward + emission[get_symbol(token)] + math.log(word_prob)
        forward = np.logaddexp.reduce(forward[:, None] + transition)
    return np.logaddexp.reduce(forward) / math.log(10)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(spark, TRAINING_TEXTS), states=4, passes=3, symbol_words=150
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    params = HmmParameters(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[1, 0], [3], [2, 2, 0, 3, 1], [0, 1]]
    counts = HmmParameters(*map(np.zeros_like, params))
    log_likelihoods = []
    for symbols in sequences:
        paths = list(product(range(3), repeat=len(symbols)))
        path_probs = [
            params.start[path[0]]
            * math.prod(params.transition[state_pair] for state_pair in pairwise(path))
            * params.emission[symbols, path].prod()
            for path in paths
        ]
        log_likelihoods.append(math.log10(sum(path_probs)))
        for path, posterior in zip(paths, np.divide(path_probs, sum(path_probs))):
            counts.start[path[0]] += posterior
            np.add.at(counts.emission, (symbols, path), posterior)
            for state_pair in pairwise(path):
                counts.transition[state_pair] += posterior
    batch = np.concatenate(sequences), np.array(list(map(len, sequences)))
    np.testing.assert_allclose(log10_likelihoods(params, *batch), log_likelihoods)
    np.testing.assert_allclose(
        np.vstack(expected_counts(params, *batch)), np.vstack(counts)
    )


@pytest.mark.parametrize("held_words", [0, 100, 10_000])
def test_scores_match_reference_for_any_broadcast_vocabulary_size(
    spark, model, held_words
):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    texts = [*EDGE_CASE_TEXTS, "quite unseen words", prose(99), prose(98, 20_000)]
    docs_df = with_clashing_columns(make_documents_df(spark, texts))
    rows = collect_records(score_texts(docs_df, model, held_words=held_words), "doc_id")
    for text, row in zip(texts, rows, strict=True):
        assert_base_metrics(row, text, counts)
        assert row["score"] == pytest.approx(
            score_in_log_space(model, counts, text), rel=1e-9
        )


def test_trained_model_is_sensitive_to_word_order(spark, model):
    first = prose(99).split()
    second = prose(99, 120, OTHER_LANGUAGE).split()
    interleaved_words = [word for pair in zip(first, second) for word in pair]
    docs_df = make_documents_df(
        spark, [" ".join(first + second), " ".join(interleaved_words)]
    )
    concatenated, interleaved = collect_records(score_texts(docs_df, model), "doc_id")
    assert concatenated["base_score"] == pytest.approx(interleaved["base_score"])
    assert (
        concatenated["score"] > concatenated["base_score"] + 30
        and concatenated["score"] > interleaved["score"] + 30
    )


def test_training_is_independent_of_partitioning_and_batch_size(
    spark, model, monkeypatch
):
    monkeypatch.setattr(hidden_markov, "_BATCH_TOKENS", 300)
    docs_df = make_documents_df(spark, TRAINING_TEXTS).repartition(3)
    retrained = train_language_model(docs_df, states=4, passes=3, symbol_words=150)
    np.testing.assert_allclose(
        np.vstack(retrained.chain), np.vstack(model.chain), rtol=1e-9
    )
    np.testing.assert_allclose(retrained.chain.emission.sum(axis=0), 1)
    assert 100 < len(retrained.symbol_words) <= 150


def test_handles_empty_input_and_duplicate_or_null_ids(spark, model):
    empty_model = train_language_model(make_documents_df(spark, []), passes=1)
    rows = [(1, "a b"), (1, "a b"), (None, None)]
    scored_df = score_texts(table(spark, rows, "doc_id long, text string"), empty_model)
    for (_, text), row in zip(rows, collect_records(scored_df, "doc_id"), strict=True):
        assert_base_metrics(row, text, Counter())
        assert row["score"] == pytest.approx(
            score_in_log_space(empty_model, Counter(), text)
        )
    assert collect_records(score_texts(make_documents_df(spark, []), model)) == []


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    rows = collect_records(language_model_scores(spark, sample_dir))
    held_out_rows = [row for row in rows if row["held_out"]]
    assert (
        len(rows) == len(texts)
        and {row["doc_id"] for row in held_out_rows} == held_out_ids
    )
    for row in rows:
        assert_base_metrics(row, texts[row["doc_id"]], counts)
    gain = sum(row["score"] - row["base_score"] for row in held_out_rows)
    assert gain > 0.2 * sum(row["n_tokens"] for row in held_out_rows)
