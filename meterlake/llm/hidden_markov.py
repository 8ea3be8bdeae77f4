"""Hidden Markov language model trained with distributed Baum-Welch.

A text is tokenized into ASCII-lowercased words followed by an end token. Each state emits a symbol:
the end token, a frequent word, or a rare word's class (a hash of its suffix). A class then emits
each of its words in proportion to its count minus a discount. This reserves probability mass for an
equal number of unseen words, each with the discount as its pseudo-count, so an unseen word is less
likely than any seen one.

This bounds the model size per task, while the full corpus vocabulary stays in a DataFrame. The most
frequent words are broadcast and the rest are joined; both paths produce the same scores.
"""

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import (
    to_list_array,
    chunk_slices,
    split_words,
    sum_over_partitions,
    iter_text_chunks,
    text_udf,
    to_utf8_bytes,
)
from meterlake.llm.expressions import sanitize_text
from meterlake.llm.markov_chain import HmmParameters, expected_counts, log10_likelihoods
from meterlake.sources.scratch import materialize

NUM_WORD_CLASSES = 2048
SUFFIX_CHARS = 3
DISCOUNT = 0.4
# Symbol id layout: word classes, then the end token, then frequent words.
END_SYMBOL = NUM_WORD_CLASSES

_MAX_BROADCAST_WORD_BYTES = 64
_BATCH_TOKENS = 1 << 18
# Total pseudo-count for smoothing each state's emissions towards the corpus distribution.
_PRIOR_TOKENS = 1000


class LanguageModel(NamedTuple):
    """A trained HMM language model with its vocabulary and corpus statistics."""

    chain: HmmParameters
    symbol_words: pa.Array  # words with a dedicated symbol, in symbol id order
    unseen_share: (
        np.ndarray
    )  # per symbol, the log10 probability of emitting a given unseen word
    vocabulary: (
        DataFrame  # word, count and gain (log10 probability ratio to an unseen word)
    )
    texts: int
    tokens: int
    distinct_tokens: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_chunks(batch.column(0) for batch in batches):
        distinct_words, word_ids, _ = split_words(pc.ascii_lower(texts))
        yield pa.record_batch({"word": distinct_words, "count": np.bincount(word_ids)})


def _frequent_word_filter(counts: DataFrame, limit: int) -> Column:
    """Build a predicate that matches at most ``limit`` of the most frequent short words."""
    is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    histogram = (
        counts.filter(is_short).groupBy("count").agg(F.count("*").alias("words"))
    )
    for count, num_words in (
        histogram.orderBy(F.desc("count")).limit(limit + 1).collect()
    ):
        if (limit := limit - num_words) < 0:
            return is_short & (F.col("count") > count)
    return is_short


def _lookup_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def _encode_sequences(
    tokenized: tuple[pa.Array, np.ndarray, np.ndarray],
    texts: int,
    symbol_words: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbol ids of all texts and the length of each sequence."""
    distinct_words, word_ids, text_ids = tokenized
    suffixes = pc.utf8_slice_codeunits(
        distinct_words, -SUFFIX_CHARS
    ).dictionary_encode()
    classes = (
        np.fromiter(map(zlib.crc32, to_utf8_bytes(suffixes.dictionary)), np.int64)
        % NUM_WORD_CLASSES
    )
    indices = _lookup_indices(distinct_words, symbol_words)
    word_symbols = np.where(
        indices >= 0, END_SYMBOL + 1 + indices, classes[suffixes.indices.to_numpy()]
    )
    symbols = np.full(len(word_ids) + texts, END_SYMBOL, np.uint16)
    symbols[np.arange(len(word_ids)) + text_ids] = word_symbols[word_ids]
    return symbols, np.bincount(text_ids, minlength=texts) + 1


def _build_training_segments(
    docs: DataFrame, symbol_words: pa.Array, segment_tokens: int
) -> DataFrame:
    """Materialize the corpus as segments of uint16 symbol ids for reuse across training passes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_chunks(batch.column(0) for batch in batches):
            tokenized = split_words(pc.ascii_lower(texts))
            symbols, lengths = _encode_sequences(tokenized, len(texts), symbol_words)
            segments = [
                sequence[start : start + segment_tokens].tobytes()
                for sequence in np.split(symbols, np.cumsum(lengths)[:-1])
                for start in range(0, len(sequence), segment_tokens)
            ]
            yield pa.record_batch({"symbols": pa.array(segments, pa.binary())})

    segments = docs.select(sanitize_text()).mapInArrow(encode, "symbols binary")
    # Batch segments of similar length so that each time step vectorizes over many sequences.
    return materialize(segments.sortWithinPartitions(F.length("symbols")), "segments")


def _baum_welch_pass(
    segments: DataFrame, chain: HmmParameters, background: np.ndarray
) -> HmmParameters:
    broadcast_chain = segments.sparkSession.sparkContext.broadcast(tuple(chain))

    def compute_counts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        lengths = pc.binary_length(batch["symbols"]).to_numpy() // 2
        for chunk in chunk_slices(lengths, _BATCH_TOKENS):
            symbols = np.frombuffer(
                b"".join(to_utf8_bytes(batch["symbols"][chunk])), np.uint16
            )
            yield np.vstack(
                expected_counts(
                    HmmParameters(*broadcast_chain.value), symbols, lengths[chunk]
                )
            ).ravel()

    states = len(chain.start)
    num_params = sum(array.size for array in chain)
    counts = sum_over_partitions(segments, compute_counts, num_params).reshape(
        -1, states
    )
    broadcast_chain.unpersist()
    transitions = counts[: 1 + states] + 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    emissions = counts[1 + states :] + _PRIOR_TOKENS * background[:, None]
    return HmmParameters(
        transitions[0], transitions[1:], emissions / emissions.sum(axis=0)
    )


def _initial_chain(background: np.ndarray, states: int, seed: int) -> HmmParameters:
    """Initialize an HMM with high self-transition probabilities and randomly perturbed emissions."""
    noise = np.random.default_rng(seed).lognormal(size=(len(background), states))
    emission = background[:, None] * noise
    transition = 0.98 * np.eye(states) + 0.02 / states
    return HmmParameters(
        np.full(states, 1 / states), transition, emission / emission.sum(axis=0)
    )


def train_language_model(
    docs: DataFrame,
    *,
    states: int = 12,
    passes: int = 5,
    symbol_words: int = 16_384,
    min_count: int = 5,
    segment_tokens: int = 4096,
    seed: int = 0,
) -> LanguageModel:
    """Train on all tokens of the ``text`` column for ``passes`` Baum-Welch iterations.

    At most ``symbol_words`` words with at least ``min_count`` occurrences get a dedicated symbol.
    To bound memory, training splits long texts into independent segments of ``segment_tokens``
    tokens; scoring does not. Null text is treated as empty and contains only the end token.
    Duplicate rows are all counted. Empty input gives a model in which all symbols are equally
    likely.
    """
    if END_SYMBOL + symbol_words > np.iinfo(np.uint16).max:
        raise ValueError(
            f"symbol_words must be at most {np.iinfo(np.uint16).max - END_SYMBOL}"
        )
    partial_counts = docs.select(sanitize_text()).mapInArrow(
        _count_words, "word string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    has_symbol = _frequent_word_filter(counts, symbol_words) & (
        F.col("count") >= min_count
    )
    frequent = counts.filter(has_symbol).toArrow().sort_by("word")

    word_class = F.crc32(F.right("word", F.lit(SUFFIX_CHARS))) % NUM_WORD_CLASSES
    class_counts = counts.filter(~has_symbol).groupBy(word_class).agg(F.sum("count"))
    gain = F.when(has_symbol, 0.0).otherwise(F.log10(F.col("count") / DISCOUNT - 1))

    num_texts = docs.count()
    symbol_counts = np.concatenate(
        [
            np.zeros(NUM_WORD_CLASSES, np.int64),
            [num_texts],
            frequent["count"].to_numpy(),
        ]
    )
    for class_id, class_count in class_counts.collect():
        symbol_counts[class_id] = class_count
    unseen_log_probs = np.zeros(len(symbol_counts))
    unseen_log_probs[:NUM_WORD_CLASSES] = np.log10(
        DISCOUNT / np.maximum(symbol_counts[:NUM_WORD_CLASSES], 1)
    )
    background = (symbol_counts + 1) / (symbol_counts + 1).sum()

    frequent_words = frequent["word"].combine_chunks()
    segments = _build_training_segments(docs, frequent_words, segment_tokens)
    chain = _initial_chain(background, states, seed)
    for _ in range(passes):
        chain = _baum_welch_pass(segments, chain, background)
    return LanguageModel(
        chain=chain,
        symbol_words=frequent_words,
        unseen_share=unseen_log_probs,
        vocabulary=counts.select("word", "count", gain.alias("gain")),
        texts=num_texts,
        tokens=int(symbol_counts.sum()),
        distinct_tokens=counts.count() + (num_texts > 0),
    )


def _compute_partial_scores(
    docs: DataFrame, model: LanguageModel, broadcast_vocab: pa.Table
) -> DataFrame:
    """Materialize per-text sums over ``broadcast_vocab``, with the rest in ``other_words``."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tuple(model.chain), model.symbol_words, model.unseen_share, broadcast_vocab)
    )

    def score_chunk(texts: pa.Array) -> pa.Array:
        chain, symbol_words, unseen_log_probs, vocab = broadcast_model.value
        tokenized = distinct_words, word_ids, text_ids = split_words(
            pc.ascii_lower(texts)
        )
        symbols, lengths = _encode_sequences(tokenized, len(texts), symbol_words)
        unseen_scores = log10_likelihoods(HmmParameters(*chain), symbols, lengths)
        unseen_scores += np.add.reduceat(
            unseen_log_probs[symbols], np.cumsum(lengths) - lengths
        )
        vocab_indices = _lookup_indices(distinct_words, vocab["word"])[word_ids]
        in_vocab = vocab_indices >= 0

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                text_ids[in_vocab], values[vocab_indices[in_vocab]], len(texts)
            ).astype(float)

        n_known = np.bincount(text_ids[in_vocab], minlength=len(texts))
        columns = {
            "n_tokens": lengths,
            "n_known": n_known,
            "log_counts": sum_per_text(np.log10(vocab["count"].to_numpy() + 1)),
            "score": unseen_scores + sum_per_text(vocab["gain"].to_numpy()),
            "other_words": to_list_array(
                distinct_words.take(word_ids[~in_vocab]), lengths - 1 - n_known
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    score_udf = text_udf(
        lambda chunks: map(score_chunk, chunks),
        "n_tokens long, n_known long, log_counts double, score double, other_words array<string>",
    )
    scored = docs.select("doc_id", score_udf(sanitize_text()).alias("sums"))
    row_id = F.monotonically_increasing_id().alias("serial")
    return materialize(scored.select(row_id, "doc_id", "sums.*"), "scores")


def score_texts(
    docs: DataFrame, model: LanguageModel, *, held_words: int = 250_000
) -> DataFrame:
    """Score each ``text`` without truncation. Returns one row per input row, with only:

    - ``doc_id``, ``n_tokens`` and ``n_known``, the number of tokens seen in training.
    - ``train_tokens``: the total number of training tokens.
    - ``base_score``: the log10 probability under a baseline unigram model with add-one smoothing.
    - ``score``: the exact log10 probability under the model, summed over all state sequences.

    At most ``held_words`` words of up to 64 bytes are broadcast. Null text is treated as empty and
    contains only the end token. Rows with null or duplicate ids are scored normally. Empty input
    returns an empty DataFrame.
    """
    is_broadcast = _frequent_word_filter(model.vocabulary, held_words)
    broadcast_vocab = model.vocabulary.filter(is_broadcast).toArrow().combine_chunks()
    partial_scores = _compute_partial_scores(docs, model, broadcast_vocab)
    log_count = F.log10(F.col("count") + 1)
    rare_word_sums = (
        partial_scores.select("serial", F.explode("other_words").alias("word"))
        .join(model.vocabulary.filter(~is_broadcast), "word")
        .groupBy("serial")
        .agg(
            F.count("*").alias("n"),
            F.sum(log_count).alias("logs"),
            F.sum("gain").alias("gain"),
        )
    )
    log_denominator = math.log10(model.tokens + model.distinct_tokens + 1)
    log_numerator = F.col("log_counts") + F.col("logs") + math.log10(model.texts + 1)
    return (
        partial_scores.join(rare_word_sums, "serial", "left")
        .fillna(0, ["n", "logs", "gain"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("n") + int(model.texts > 0)).alias("n_known"),
            F.lit(model.tokens).cast("long").alias("train_tokens"),
            (log_numerator - F.col("n_tokens") * log_denominator).alias("base_score"),
            (F.col("score") + F.col("gain")).alias("score"),
        )
    )
