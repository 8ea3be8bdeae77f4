"""k-nearest-neighbour document quality classifier in a latent semantic space.

A document's features are its hashed words, word shapes and log-scale length bucket. The latent
space is spanned by the leading singular vectors of the labelled examples' TF-IDF matrix
(Deerwester et al., "Indexing by Latent Semantic Analysis", 1990). Scoring is a single pass over
the corpus, with no shuffle.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import (
    split_words,
    sum_over_partitions,
    iter_text_chunks,
    text_udf,
    to_utf8_bytes,
)
from meterlake.llm.expressions import sanitize_text
from meterlake.sources.scratch import materialize

# Each feature group's column range in the term matrix and its weight in the document vector.
_WORDS = slice(0, 4096)
_SHAPES = slice(4096, 4224)
_LENGTHS = slice(4224, 4256)
_FEATURE_GROUPS = ((_WORDS, 1.0), (_SHAPES, 1.0), (_LENGTHS, 0.25))
_NUM_TERMS = _LENGTHS.stop

_SUBSPACE_PASSES = 3
_EXAMPLES_PER_TASK = 2000
_BLOCK_PRODUCTS = 1 << 20
# Similarities within this tolerance are ties, so rounding error cannot affect neighbour selection.
_TIE_MARGIN = 1e-9


class NeighbourModel(NamedTuple):
    """IDF weights, LSA components, and each training example's unit vector and label."""

    idf: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def _word_shape_features(words: pa.Array) -> np.ndarray:
    """Encode six shape features per word as a bitmask, reserving the lowest bit."""
    stripped = pc.utf8_rtrim(words, ".,")
    flags = (
        pc.utf8_is_lower(words),
        pc.utf8_is_upper(words),
        pc.utf8_is_title(words),
        pc.utf8_is_alpha(stripped),
        pc.utf8_is_alnum(stripped),
        pc.equal(stripped, words),
    )
    return sum(
        flag.cast(pa.int64()).to_numpy() << bit for bit, flag in enumerate(flags, 1)
    )


def _term_counts(texts: pa.Array) -> np.ndarray:
    distinct_words, word_ids, text_ids = split_words(texts)
    buckets = (
        np.fromiter(map(zlib.crc32, to_utf8_bytes(distinct_words)), np.int64)
        % _WORDS.stop
    )
    shapes = _word_shape_features(distinct_words)[word_ids] + _SHAPES.start
    # Set the lowest shape bit when a word repeats the previous word in the same text.
    shapes[1:] += (word_ids[1:] == word_ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    _, length_buckets = np.frexp(np.bincount(text_ids, minlength=len(texts)))
    row_offsets = np.arange(len(texts)) * _NUM_TERMS
    length_indices = row_offsets + _LENGTHS.start + length_buckets
    flat_indices = (
        row_offsets[text_ids] + buckets[word_ids],
        row_offsets[text_ids] + shapes,
        length_indices,
    )
    return np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _NUM_TERMS
    ).reshape(-1, _NUM_TERMS)


def _normalize_rows(matrix: np.ndarray, target_norm: float = 1.0) -> np.ndarray:
    """Scale rows in place to an L2 norm of ``target_norm``; near-zero rows are set to zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    matrix *= (target_norm / np.where(norms > _TIE_MARGIN, norms, np.inf))[:, None]
    return matrix


def _tfidf_weights(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    weights = np.sqrt(_term_counts(texts))
    weights *= idf
    for columns, group_weight in _FEATURE_GROUPS:
        _normalize_rows(weights[:, columns], group_weight)
    return weights


def latent_vectors(
    texts: pa.Array, idf: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Project each text to a unit vector in the latent space."""
    return _normalize_rows(_tfidf_weights(texts, idf) @ components)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    sampled_labels = (
        labels.filter(F.col("label").between(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(limit)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text()).alias("text"))
    )
    return materialize(
        examples.repartition(math.ceil(limit / _EXAMPLES_PER_TASK)), "examples"
    )


def _sum_over_texts(
    docs: DataFrame, map_fn: Callable[[pa.Array], np.ndarray], *shape: int
) -> np.ndarray:
    def map_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (map_fn(texts).ravel() for texts in iter_text_chunks(batch.columns))

    return sum_over_partitions(
        docs.select("text"), map_batch, math.prod(shape)
    ).reshape(shape)


def _subspace_iteration_step(
    examples: DataFrame, idf: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Run one step of subspace iteration towards the leading right singular vectors."""

    def compute_gram_product(texts: pa.Array) -> np.ndarray:
        weights = _tfidf_weights(texts, idf)
        return weights.T @ (weights @ components)

    return np.linalg.qr(
        _sum_over_texts(examples, compute_gram_product, *components.shape)
    )[0]


def fit_neighbour_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    dimensions: int = 64,
    seed: int = 0,
) -> NeighbourModel:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` in [0, 1]).

    At most ``max_examples`` labelled documents are sampled by a hash of their id. This bounds the
    broadcast model at ``max_examples`` times ``dimensions`` floats plus a few megabytes. Null ids
    and labels are ignored. For duplicate ids, labels are averaged and the text that sorts last is
    kept.
    """
    examples = _sample_examples(docs, labels, max_examples, seed)
    doc_freq = _sum_over_texts(
        examples, lambda texts: (_term_counts(texts) > 0).sum(0), _NUM_TERMS
    )
    idf = 1 + np.log((1 + examples.count()) / (1 + doc_freq))
    components = np.random.default_rng(seed).standard_normal((_NUM_TERMS, dimensions))
    for _ in range(_SUBSPACE_PASSES):
        components = _subspace_iteration_step(examples, idf, components)

    embed_udf = text_udf(
        lambda chunks: (
            pa.array(list(latent_vectors(texts, idf, components))) for texts in chunks
        ),
        "array<double>",
    )
    table = examples.select(
        "doc_id", "label", embed_udf("text").alias("vector")
    ).toArrow()
    table = table.sort_by("doc_id")
    vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(-1, dimensions)
    return NeighbourModel(idf, components, vectors, table["label"].to_numpy())


def _knn_scores(
    vectors: np.ndarray, model: NeighbourModel, neighbours: int, power: float
) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    kth = -min(neighbours, len(model.labels))
    batch_size = max(1, _BLOCK_PRODUCTS // len(model.labels))
    scores = np.full(len(vectors), model.labels.mean())
    for start in range(0, len(vectors), batch_size):
        similarities = vectors[start : start + batch_size] @ model.examples.T
        cutoff = np.partition(similarities, kth, axis=1)[:, [kth]] - _TIE_MARGIN
        query_ids, neighbour_ids = np.nonzero(
            similarities > np.maximum(cutoff, _TIE_MARGIN)
        )
        weights = similarities[query_ids, neighbour_ids] ** power
        total_weight = np.bincount(query_ids, weights, len(similarities))
        weighted_sum = np.bincount(
            query_ids, weights * model.labels[neighbour_ids], len(similarities)
        )
        np.divide(
            weighted_sum,
            total_weight,
            out=scores[start : start + batch_size],
            where=total_weight > 0,
        )
    return scores


def classify_quality(
    docs: DataFrame,
    model: NeighbourModel,
    *,
    neighbours: int = 15,
    power: float = 8.0,
    threshold: float = 0.3,
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full ``text``, and ``predicted`` (1 if >= ``threshold``).

    The score is the weighted mean label of the ``neighbours`` nearest examples by cosine
    similarity, including ties. Weights are the similarity raised to ``power``, so a few close
    examples of a rare class can outweigh many distant ones. A text with no similar examples gets
    the mean label, or 0.5 if the model has no examples. Null text is scored as an empty string.
    Duplicate rows get equal scores, and empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = NeighbourModel(*broadcast_model.value)
        for texts in chunks:
            vectors = latent_vectors(texts, local_model.idf, local_model.axes)
            yield pa.array(_knn_scores(vectors, local_model, neighbours, power))

    scored = docs.withColumn("score", text_udf(score_chunks, "double")(sanitize_text()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
