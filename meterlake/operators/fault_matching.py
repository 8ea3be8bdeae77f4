"""Group service requests and work orders that describe the same fault.

Tenants often report a fault several times, with different wording and days apart, and maintenance
may also raise a work order for it. These reports share no join key, so they are fuzzy-matched on
building, date and text similarity. A fault is a connected component of the match graph, so it can
span months even as its description changes.

Same-day reports that are identical, or differ only in words that no other report uses (such as an
alarm's serial number), are deduplicated before matching. The rest are compared only if they are
close in time and share one of their rarest words. This prefix filter has no false negatives (Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Partitioning by date and
word also spreads a building with many reports across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.text import distinct_words, empty_to_null
from meterlake.operators.components import connected_components
from meterlake.operators.joins import broadcast_if_small
from meterlake.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_TEXT_VARIANT_COLUMNS = ["building_id", "created_date", "n_words", "words", "variant"]


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching two reports from the same building."""

    within_days: int = 21
    similarity: float = 0.6  # Minimum Jaccard similarity of the two word sets

    def __post_init__(self) -> None:
        if self.within_days < 0 or not 0 < self.similarity <= 1:
            raise ValueError(
                "within_days must be at least 0, and similarity above 0 and at most 1"
            )

    def is_similar(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check whether word sets with the given sizes and overlap meet the Jaccard threshold."""
        return overlap / (left_size + right_size - overlap) >= self.similarity


def _union_reports(requests: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Union and materialize requests and work orders, replacing descriptions with word hashes."""
    word_hashes = F.transform(
        distinct_words("description", _WORD_PATTERN), lambda word: F.xxhash64(word)
    )
    common_cols = [
        empty_to_null("building_id").alias("building_id"),
        word_hashes.alias("words"),
    ]
    request_reports = requests.filter(F.isnotnull("request_id")).select(
        *common_cols,
        "request_id",
        "created_at",
        F.col("created_at").cast("date").alias("created_date")
    )
    work_order_reports = work_orders.filter(F.isnotnull("work_order_id")).select(
        *common_cols, "work_order_id", "created_date", "closed_date", "status"
    )
    reports = request_reports.unionByName(work_order_reports, allowMissingColumns=True)
    return materialize(
        reports.withColumn("report", F.monotonically_increasing_id()), "fault-reports"
    )


def _add_match_features(reports: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Compute each report's ``n_words`` and the ``words`` it shares with others, most frequent first.

    Reports with equal values in both columns have the same similarity to any other report.
    ``variant`` prevents them from being deduplicated unless they also match each other.
    """
    report_cols = ["report", "building_id", "created_date"]
    n_words = F.col("n_words")
    tokens = reports.dropna(subset=report_cols).select(
        *report_cols, F.size("words").alias("n_words"), F.explode("words").alias("word")
    )
    word_counts = materialize(
        tokens.groupBy("word").count().filter(F.col("count") > 1), "shared-words"
    )
    words_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "word")), asc=False
    )
    can_deduplicate = criteria.is_similar(F.size("words"), n_words, n_words)
    features = (
        tokens.join(broadcast_if_small(word_counts), "word")
        .groupBy(*report_cols, n_words)
        .agg(words_by_frequency["word"].alias("words"))
        .withColumn("variant", F.when(can_deduplicate, -1).otherwise(F.col("report")))
    )
    return materialize(features, "comparable-reports")


def _find_candidate_pairs(variants: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Return candidate ``left`` and ``right`` text variant pairs, a superset of the true matches.

    The ``rank`` of the rarest word that two variants share is an upper bound on their overlap.
    """
    rank = F.col("position") + 1
    day = F.unix_date("created_date")
    tokens = variants.select("*", F.posexplode("words").alias("position", "word"))
    prefix_tokens = tokens.filter(criteria.is_similar(rank, F.col("n_words"), rank))
    period = F.floor(day / (criteria.within_days + 1))
    token_info = F.struct("wording", "n_words", rank.alias("rank"), day.alias("day"))
    earlier, later = (
        prefix_tokens.select(
            "building_id",
            "word",
            F.explode(periods).alias("period"),
            token_info.alias(side),
        )
        for side, periods in (
            ("a", F.array(period)),
            ("b", F.array(period, period - 1)),
        )
    )
    a, b = F.col("a"), F.col("b")
    return (
        earlier.join(later.hint("merge"), ["building_id", "word", "period"])
        .filter((b.day - a.day).between(0, criteria.within_days))
        .filter((a.day < b.day) | (a.wording < b.wording))
        .filter(criteria.is_similar(F.least(a.rank, b.rank), a.n_words, b.n_words))
        .select(a.wording.alias("left"), b.wording.alias("right"))
        .distinct()
    )


def _find_matching_pairs(variants: DataFrame, criteria: MatchCriteria) -> DataFrame:
    word_sets = variants.select("wording", F.struct("n_words", "words"))
    a = F.col("a")
    b = F.col("b")
    overlap = F.size(F.array_intersect(a.words, b.words))
    return (
        _find_candidate_pairs(variants, criteria)
        .join(word_sets.toDF("left", "a"), "left")
        .join(word_sets.toDF("right", "b"), "right")
        .filter(criteria.is_similar(overlap, a.n_words, b.n_words))
    )


def match_reports(
    requests: DataFrame,
    work_orders: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Assign a ``fault`` cluster ID to each request and typed work order, and materialize the result.

    Every row has ``building_id`` and ``created_date``. Requests also have ``request_id`` and
    ``created_at``; work orders have ``work_order_id``, ``closed_date`` and ``status``. Cluster IDs
    only distinguish faults and are not stable across runs.

    Words are sequences of letters and digits in any script; case and word order are ignored. A
    report with no building, date or words forms its own fault. Reports without an ID are dropped.
    """
    reports = _union_reports(requests, work_orders)
    features = _add_match_features(reports, criteria)
    variants = features.groupBy(*_TEXT_VARIANT_COLUMNS).agg(
        F.min("report").alias("wording")
    )
    variants = materialize(variants, "wordings")
    components = connected_components(_find_matching_pairs(variants, criteria)).toDF(
        "wording", "chain"
    )
    faults = features.join(
        variants.join(components, "wording", "left"), _TEXT_VARIANT_COLUMNS
    ).select("report", F.coalesce("chain", "wording").alias("fault"))
    matched = (
        reports.join(faults, "report", "left")
        .withColumn("fault", F.coalesce("fault", "report"))
        .drop("words", "report")
    )
    return materialize(matched, "matched-reports")
