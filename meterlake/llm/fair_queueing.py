"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated for up to ``max_epochs`` epochs. A document's
virtual finish time is its source's cumulative word count, including the document itself, divided by
the source's target. Sorting by finish time gives a stream in which every prefix approximates the
target mix, and the stream is truncated at the word budget (Demers, Keshav and Shenker, "Analysis
and Simulation of a Fair Queueing Algorithm", 1989).

Scheduling uses only built-in Spark functions on rows without the text column. Running totals are
computed over range partitions, so they scale with both the size and the number of sources.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.expressions import sanitize_text, tokenize_words
from meterlake.llm.ordered import with_running_totals
from meterlake.llm.rows import content_key, fetch_rows, unpack_row
from meterlake.operators.joins import left_join_null_safe
from meterlake.sources.scratch import materialize

# Maps a source's name and 1-based rank (code point order, nulls last) to its weight.
Weighting = Callable[[Column, Column], Column]


def cycling_weights(*weights: float) -> Weighting:
    """Assign ``weights`` to the sorted sources in round-robin order."""
    return lambda source, rank: F.lit(list(weights))[(rank - 1) % len(weights)]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""

    def get_weight(source: Column, rank: Column) -> Column:
        cases = [F.when(source == name, weight) for name, weight in weights.items()]
        return F.coalesce(*cases, F.lit(default))

    return get_weight


@dataclass(frozen=True)
class MixConfig:
    """Data mixing configuration. Sources without a positive weight are excluded."""

    weighting: Weighting
    budget_share: float = 1.0  # word budget as a fraction of the total word count
    max_epochs: int = 3  # maximum number of times a document can be selected
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "budget_share must be at least 0, and max_epochs at least 1"
            )


def _build_entries(
    docs: DataFrame, config: MixConfig, *extra_columns: Column
) -> DataFrame:
    """Build one narrow row per document, with a surrogate key to distinguish duplicate rows."""
    entries = docs.select(
        F.col("source").cast("string").alias("source"),
        F.xxhash64("doc_id", F.lit(config.seed)).alias("lot"),
        "doc_id",
        F.size(tokenize_words(sanitize_text())).cast("long").alias("size"),
        *extra_columns,
        F.monotonically_increasing_id().alias("serial"),
    )
    return materialize(entries, "mix-entries")


def _compute_source_targets(
    entries: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return each source's size, ``start`` offset and ``target`` in words, and the total budget."""
    size = F.col("source_size")
    weight = F.col("weight")
    sources = entries.groupBy(F.isnull("source").alias("unnamed"), "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = with_running_totals(
        sources, ["unnamed", "source"], {"number": F.lit(1), "end": size}
    )
    raw_weight = config.weighting(F.col("source"), F.col("number")).cast("double")
    limit = F.when(weight > 0, size * config.max_epochs).otherwise(0)
    sources = sources.withColumn("weight", F.greatest(raw_weight, F.lit(0.0)))
    sources = sources.withColumn("full_at", F.try_divide(limit, weight))
    sources = with_running_totals(
        sources, ["full_at", "number"], {"limits": limit, "weights": weight}
    )
    sources = materialize(sources, "mix-sources")
    total_words, total_weight = sources.agg(F.sum(size), F.max("weights")).first()
    budget = (total_words or 0) * config.budget_share

    # Water-filling: sources saturate in this order. For each, assume all earlier ones are saturated
    # and split the remaining budget by weight. The true words-per-weight rate is the maximum.
    remaining_words = budget - (F.col("limits") - limit)
    remaining_weight = F.lit(total_weight) - F.col("weights") + weight
    rate = (
        sources.filter(weight > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    target = F.least(limit.cast("double"), weight * rate).alias("target")
    return (
        sources.select("source", size, (F.col("end") - size).alias("start"), target),
        budget,
    )


def _schedule_entries(
    entries: DataFrame, targets: DataFrame, budget: float, config: MixConfig
) -> DataFrame:
    """Return the selected entries, one row per ``epoch``, with their 1-based ``position``."""
    queues = with_running_totals(
        entries.withColumn("unnamed", F.isnull("source")),
        ["unnamed", *entries.columns],
        {"end": F.col("size")},
    )
    cumulative_words = (
        F.col("epoch") * F.col("source_size") + F.col("end") - F.col("start")
    )
    candidates = (
        left_join_null_safe(queues, targets, "source")
        .filter(F.coalesce("target", F.lit(0.0)) > 0)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
        )
        .select(
            (cumulative_words / F.col("target")).alias("finish"),
            "epoch",
            *entries.columns,
        )
    )
    candidates = materialize(candidates, "mix-offers")
    totals = {"position": F.lit(1), "spent": F.col("size")}
    return with_running_totals(candidates, candidates.columns, totals).filter(
        F.col("spent") <= budget
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how often each row of ``docs`` (``doc_id``, ``source``, ``text``) is selected.

    Returns only ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the words
    ``taken``, ``source`` and the number of ``copies``. Targets split the budget by weight and are
    capped at ``max_epochs`` times the source's size, with the excess redistributed to the other
    sources. No source falls short of its target by more than one document, and the budget is never
    exceeded.

    Null text has size 0, and a null source is treated as its own source. Rows with null or
    duplicate ids are separate documents. Ties in finish time are broken by the shuffled order, so
    the result is deterministic. Empty input returns an empty DataFrame.
    """
    entries = _build_entries(docs, config)
    targets, budget = _compute_source_targets(entries, config)
    counts = (
        _schedule_entries(entries, targets, budget, config).groupBy("serial").count()
    )
    copies = F.coalesce("count", F.lit(0))
    return left_join_null_safe(
        entries.join(counts, "serial", "left"), targets, "source"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, *, position_column: str | None = None
) -> DataFrame:
    """Return the rows of ``docs``, each repeated as many times as `plan_mix` selects it.

    If ``position_column`` is set, it holds each row's 1-based position in the mixed stream.
    """
    entries = _build_entries(docs, config, content_key())
    schedule = _schedule_entries(
        entries, *_compute_source_targets(entries, config), config
    )
    selected = fetch_rows(schedule.select("content_key", "position"), docs)
    return unpack_row(
        selected, {position_column: F.col("position")} if position_column else {}
    )
