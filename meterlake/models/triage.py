"""Naive Bayes classifier that predicts a ticket's category from its description.

The model is a table with one row of weights per word, so it need not fit on a single machine.
"""

from datetime import date
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numeric import settled
from meterlake.functions.text import distinct_words
from meterlake.models.evaluation import accuracy_by_label, write_and_log_report
from meterlake.rules import TICKET_CATEGORIES
from meterlake.sources.store import Store

WORD_WEIGHTS_TABLE = "triage_word_weights"
PREDICTIONS_TABLE = "triage_predictions"
ACCURACY_TABLE = "triage_accuracy"

_CATEGORY_SIZES_TABLE = "triage_category_sizes"


def _description_words() -> Column:
    return distinct_words("description", r"\p{L}+")


def _is_labelled() -> Column:
    return F.col("category").isin(*TICKET_CATEGORIES)


def train_triage_model(tickets: DataFrame, store: Store) -> None:
    """Train on the tickets that have a valid category and persist the model.

    Most words describe a fault's location rather than its type, and their noise would dominate the
    informative words. Each word's weights are therefore shrunk by the fraction of its chi-squared
    statistic that is expected by chance.
    """
    labelled = tickets.filter(_is_labelled())
    category_sizes = dict(sorted(labelled.groupBy("category").count().collect()))
    word_counts = (
        labelled.select("category", F.explode(_description_words()).alias("word"))
        .groupBy("word")
        .agg(
            F.count("*").alias("tickets"),
            *(
                F.count_if(F.col("category") == category).alias(category)
                for category in category_sizes
            ),
        )
    )
    chi_squared, log_likelihoods = F.lit(0.0), {}
    for category, size in category_sizes.items():
        prior = size / sum(category_sizes.values())
        expected = F.col("tickets") * prior
        chi_squared += F.pow(F.col(category) - expected, 2) / expected
        log_likelihoods[category] = F.log((F.col(category) + prior) / size)
    weights = (
        word_counts.withColumn(
            "evidence", 1 - F.try_divide(F.lit(len(category_sizes) - 1), chi_squared)
        )
        .filter(F.col("evidence") > 0)
        .select(
            "word",
            *(
                (F.col("evidence") * log_prob).alias(c)
                for c, log_prob in log_likelihoods.items()
            ),
        )
    )
    with store.transaction() as txn:
        txn.replace(WORD_WEIGHTS_TABLE, weights)
        txn.properties[_CATEGORY_SIZES_TABLE] = category_sizes


def predict_categories(tickets: DataFrame, store: Store) -> DataFrame:
    """Predict each ticket's category using the stored model.

    A description with no in-vocabulary words falls back to the most frequent category. The
    prediction is null only if the training set was empty.
    """
    weights = store.read(WORD_WEIGHTS_TABLE)
    category_sizes = store.properties[_CATEGORY_SIZES_TABLE]
    key_cols = ["work_order_id", "category"]
    if not category_sizes:
        return tickets.select(
            *key_cols, F.lit(None).cast("string").alias("predicted_category")
        )
    scores = [
        F.struct(
            settled(log(size) + F.zeroifnull(F.sum(category))).alias("score"),
            F.lit(category).alias("name"),
        )
        for category, size in category_sizes.items()
    ]
    return (
        tickets.select(*key_cols, F.explode_outer(_description_words()).alias("word"))
        .join(weights, "word", "left")
        .groupBy(*key_cols)
        .agg(F.array_max(F.array(*scores))["name"].alias("predicted_category"))
    )


def triage_tickets(tickets: DataFrame, store: Store, train_before: date) -> DataFrame:
    """Train on labelled tickets created before ``train_before`` and classify the rest.

    Persists the model, the predictions and the per-category accuracy.
    """
    is_training = (_is_labelled() & (F.col("created_date") < train_before)).eqNullSafe(
        True
    )
    train_triage_model(tickets.filter(is_training), store)
    with store.transaction() as txn:
        txn.replace(
            PREDICTIONS_TABLE, predict_categories(tickets.filter(~is_training), store)
        )
        labelled = txn.read(PREDICTIONS_TABLE).filter(_is_labelled())
        write_and_log_report(
            txn,
            ACCURACY_TABLE,
            accuracy_by_label(labelled, "category", "predicted_category"),
        )
    return store.read(PREDICTIONS_TABLE)
