"""The energy efficiency measure catalogue and recommendations based on it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.text import distinct_words, empty_to_null, contains_term
from meterlake.operators.building_reports import top_buildings
from meterlake.operators.ranking import top_n_per_group
from meterlake.operators.work_orders import is_unresolved
from meterlake.sources.scratch import materialize

# Maps the source catalogue's text fields to business column names.
_TEXT_FIELDS = {
    "document": "document",
    "cat_lev1": "category",
    "cat_lev2": "subcategory",
    "eem_name": "measure_name",
}
MEASURE_FIELDS = ("eem_id", *_TEXT_FIELDS)

# Require at least four letters, since shorter words are mostly stop words.
_WORD_PATTERN = "[A-Za-z]{4,}"
_TERM_KEY = ["category", "word"]
_TOKEN_SET_KEY = ["category", "words", "size"]


def measure_catalogue(raw: DataFrame) -> DataFrame:
    """Rename the raw catalogue's columns to business names and convert empty strings to null."""
    return raw.select(
        F.col("eem_id").cast("bigint"),
        *(empty_to_null(field).alias(name) for field, name in _TEXT_FIELDS.items()),
    )


def recommend_measures(
    readings: DataFrame,
    measures: DataFrame,
    meter_type: str,
    categories: Sequence[str] = (),
    terms: Sequence[str] = (),
    n: int = 10,
) -> DataFrame:
    """Pair the top ``n`` buildings by usage with each measure matching a category or name term."""
    is_match = F.col("category").isin(list(categories))
    for term in terms:
        is_match |= contains_term("measure_name", term)
    top_consumers = top_buildings(readings, meter_type, n)
    consumer_array = top_consumers.agg(
        F.collect_list(F.struct("building_id", "total_kwh"))
    ).scalar()
    return measures.filter(is_match).select(
        F.inline(consumer_array), "eem_id", "category", "measure_name"
    )


def _sort_words_by_rarity(texts: DataFrame, doc_freqs: DataFrame) -> DataFrame:
    """Add the token count as ``size``, then keep only catalogue ``words``, sorted rarest first."""
    sorted_words = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    return (
        texts.withColumns({"size": F.size("words"), "word": F.explode("words")})
        .join(doc_freqs, _TERM_KEY)
        .groupBy(*texts.drop("words").columns, "size")
        .agg(sorted_words.alias("words"))
    )


def _build_inverted_index(measures: DataFrame, n: int) -> DataFrame:
    """Map each category and word to the candidate measures when it is the rarest shared word.

    The score of such a match depends only on the measure's size and its more frequent words. Among
    measures that share both, only the ``n`` lowest ids can rank in the top ``n``, which keeps the
    posting lists of the most frequent words short.
    """
    postings = measures.select(
        "*", F.posexplode("words").alias("position", "word")
    ).withColumn("commoner", F.slice("words", F.col("position") + 1, F.col("size")))
    return top_n_per_group(
        postings, ["category", "commoner", "size"], ["eem_id"], n
    ).select(
        *_TERM_KEY,
        "eem_id",
        F.col("words").alias("measure_words"),
        F.size("commoner").alias("measure_words_left"),
    )


def _jaccard_similarity(intersection_size: Column) -> Column:
    return intersection_size / (
        F.col("size") + F.size("measure_words") - intersection_size
    )


def _find_top_matches(query_terms: DataFrame, index: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` measures per token set, pruning candidates that cannot score ``floor``."""
    upper_bound = _jaccard_similarity(F.least("words_left", "measure_words_left"))
    similarity = _jaccard_similarity(
        F.size(F.array_intersect("words", "measure_words"))
    )
    # dense_rank gives a measure matched by several words a single rank. Spark applies the top-n
    # limit before the shuffle.
    rank_window = Window.partitionBy(*_TOKEN_SET_KEY).orderBy(
        F.desc("similarity"), "eem_id"
    )
    return (
        query_terms.filter(F.col("words_left") / F.col("size") >= F.col("floor"))
        .join(index, _TERM_KEY)
        .filter(upper_bound >= F.col("floor"))
        .select(*_TOKEN_SET_KEY, "eem_id", similarity.alias("similarity"))
        .withColumn("rank", F.dense_rank().over(rank_window))
        .filter(F.col("rank") <= n)
        .distinct()
    )


def _find_nearest_measures(
    token_sets: DataFrame, index: DataFrame, n: int
) -> DataFrame:
    """Derive a score threshold from each token set's rarest word, then use it to prune the search."""
    query_terms = token_sets.select(
        "*", F.posexplode("words").alias("position", "word")
    )
    query_terms = query_terms.withColumn(
        "words_left", F.size("words") - F.col("position")
    )
    rarest_terms = query_terms.filter(F.col("position") == 0).withColumn(
        "floor", F.lit(0.0)
    )
    thresholds = _find_top_matches(rarest_terms, index, n).filter(F.col("rank") == n)
    thresholds = thresholds.select(*_TOKEN_SET_KEY, F.col("similarity").alias("floor"))
    return _find_top_matches(
        query_terms.join(thresholds, _TOKEN_SET_KEY, "left").fillna(0.0, ["floor"]),
        index,
        n,
    )


def ticket_measure_match(
    tickets: DataFrame, measures: DataFrame, n: int = 3
) -> DataFrame:
    """Return the ``n`` most similar measures in the same category for each unresolved ticket.

    Matches are ranked by Jaccard similarity of word sets, breaking ties by lowest ``eem_id``.
    Measures with identical word sets are deduplicated to the lowest id. The result is exact but
    avoids a cross join of tickets and measures. Out-of-vocabulary words only affect a ticket's
    token count, so tickets reduce to far fewer distinct token sets, which are looked up in an
    inverted index of the catalogue.
    """
    measure_tokens = measures.groupBy(
        "category", distinct_words("measure_name", _WORD_PATTERN).alias("words")
    )
    measure_tokens = measure_tokens.agg(F.min("eem_id").alias("eem_id"))
    doc_freqs = (
        measure_tokens.withColumn("word", F.explode("words"))
        .groupBy(*_TERM_KEY)
        .count()
    )
    doc_freqs = materialize(doc_freqs, "word-uses")
    index = materialize(
        _build_inverted_index(_sort_words_by_rarity(measure_tokens, doc_freqs), n),
        "word-index",
    )
    ticket_tokens = tickets.filter(is_unresolved()).select(
        "work_order_id",
        "category",
        distinct_words("description", _WORD_PATTERN).alias("words"),
    )
    queries = materialize(
        _sort_words_by_rarity(ticket_tokens, doc_freqs), "ticket-wordings"
    )
    token_sets = queries.select(*_TOKEN_SET_KEY).distinct()
    matches = materialize(_find_nearest_measures(token_sets, index, n), "suggestions")
    return queries.join(matches, _TOKEN_SET_KEY, "left").select(
        "work_order_id", F.col("rank").alias("match_rank"), "eem_id", "similarity"
    )
