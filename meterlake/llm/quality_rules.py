"""Quality filters based on simple counts and a trusted-to-raw corpus likelihood ratio.

Both corpora are modelled as multinomials over hashed unigrams and bigrams, as in Xie et al., "Data
Selection for Language Models via Importance Resampling" (2023). All text processing uses built-in,
row-level Spark expressions, so the text is never shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.expressions import (
    WORD_PATTERN,
    bind_once,
    sanitize_text,
    tokenize_words,
)
from meterlake.llm.rows import pack_row, unpack_row

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Punctuation runs are separate tokens and case is preserved: both help distinguish junk from prose.
_TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"


def _ngram_hashes(text: Column) -> Column:
    """Return a unigram hash and a bigram hash (with the preceding token) for each token."""

    def with_bigrams(tokens: Column) -> Column:
        bigrams = F.transform(
            tokens, lambda token, i: F.hash(F.get(tokens, i - 1), token)
        )
        return F.concat(tokens, bigrams)

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)
    return bind_once(F.transform(tokens, lambda token: F.hash(token)), with_bigrams)


def _bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    ngrams = docs.select(F.explode(_ngram_hashes(sanitize_text())).alias("ngram"))
    counts = dict(ngrams.groupBy(F.pmod("ngram", F.lit(buckets))).count().collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def fit_log_ratios(
    raw: DataFrame, trusted: DataFrame, *, buckets: int = 10_000, smoothing: float = 1.0
) -> list[float]:
    """Return ln(trusted probability / raw probability) for each n-gram hash bucket.

    Every ``text`` in both tables is counted. ``smoothing`` is added to each raw bucket count. The
    trusted counts get the same total pseudocount, allocated by the raw distribution, so sparse
    evidence shrinks the log ratios toward zero and an empty trusted corpus yields all zeros.

    Inputs are not deduplicated. A text that makes up much of the raw corpus and is absent from the
    trusted one gets low ratios regardless of quality, so drop such duplicates from ``raw`` first.
    """
    raw_counts = _bucket_counts(raw, buckets)
    trusted_counts = _bucket_counts(trusted, buckets)
    prior = smoothing * buckets
    raw_total = sum(raw_counts) + prior
    trusted_total = sum(trusted_counts) + prior
    raw_probs = [(count + smoothing) / raw_total for count in raw_counts]
    return [
        round(math.log((count / raw_prob + prior) / trusted_total), 4)
        for count, raw_prob in zip(trusted_counts, raw_probs)
    ]


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    # A string constant-folded into an array is much cheaper to plan than one literal per bucket.
    lookup = F.split(F.lit(",".join(map(repr, log_ratios))), ",").cast("array<double>")

    def add_log_ratio(acc: Column, ngram: Column) -> Column:
        return acc + lookup[F.pmod(ngram, F.lit(len(log_ratios)))]

    return bind_once(
        _ngram_hashes(text),
        lambda ngrams: F.aggregate(ngrams, F.lit(0.0), add_log_ratio)
        / F.greatest(F.size(ngrams), F.lit(1)),
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once."""
    n_windows = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(1), n_windows)

    def hash_windows(hashes: Column) -> Column:
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(hashes, start, WINDOW_WORDS))
        )

    def build_window(start: Column) -> Column:
        window_text = F.array_join(F.slice(words, start, WINDOW_WORDS), " ")
        return F.struct(window_text.alias("wording"), start.alias("start"))

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.wording.isin(
                [F.get(windows, i + offset).wording for offset in (-1, 1)]
            )

        return F.sort_array(F.filter(windows, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(duplicate_starts, i - 1), F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(duplicate_starts, count_new_words),
            F.lit(0),
            lambda acc, n: acc + n,
        )

    # Fast path: distinct hashes imply distinct windows. Otherwise, compare the window text.
    hashes = bind_once(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)
    duplicate_starts = bind_once(
        F.sort_array(F.transform(starts, build_window)), find_duplicate_starts
    )
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(bind_once(duplicate_starts, count_covered_words))
    )


def _word_stats(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count_repeated_words(words).cast("long").alias("n_repeat_words"),
    )


def apply_quality_rules(
    docs: DataFrame, log_ratios: Sequence[float], *, threshold: float = -0.3
) -> DataFrame:
    """Compute quality metrics over each full ``text`` and flag the rows to keep. Adds:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them.
    - ``n_symbols``: the number of `SYMBOL_PATTERN` matches.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words in repeated 8-word windows, including the first occurrence.
    - ``base_failed``: fewer than 20 words, or more than 30% of them repeated.
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams.
    - ``kept``: not ``base_failed``, and ``log_ratio`` at or above ``threshold``.

    Null text is treated as empty: all its metrics are zero and it is not kept. Rows are evaluated
    independently, so duplicate rows get identical results. Empty input yields empty output.
    """
    text = F.col("text")
    word_stats = F.transform(F.array(tokenize_words(text)), _word_stats)
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    # The generator blocks predicate pushdown, so filtering on `kept` does not recompute the counts.
    metrics = (
        docs.select(pack_row(), sanitize_text().alias("text"))
        .select("*", F.inline(word_stats))
        .withColumn("log_ratio", _mean_log_ratio(text, log_ratios))
    )
    results = {
        "n_words": F.col("n_words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long"),
        "n_dup_lines": _count_duplicate_lines(text).cast("long"),
        "n_repeat_words": F.col("n_repeat_words"),
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("log_ratio") >= threshold),
        "log_ratio": F.col("log_ratio"),
    }
    return unpack_row(metrics, results)
