"""Estimate kitchen, laundry and climate usage from the main meter when submeters are offline.

Appliances have characteristic signatures in active and reactive power. The model is a hierarchical
lookup table of each zone's mean Wh per minute by signature, with levels from the whole fleet down
to a single household. An estimate starts at the coarsest level and is blended with each finer
level, weighted by that level's reading count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.dates import hour_start
from meterlake.functions.numeric import is_finite
from meterlake.models.evaluation import write_and_log_report
from meterlake.operators.household import SUBMETERS
from meterlake.sources.scratch import materialize
from meterlake.sources.store import Store

MODEL_TABLE = "zone_signatures"
ESTIMATES_TABLE = "zone_estimates"
ERRORS_TABLE = "zone_errors"

_FLEET_MEANS_TABLE = "zone_fleet_means"

# Level n of the model is grouped by the first n of these keys.
_LEVEL_KEYS = ["power_step", "reactive_step", "household_id"]
_POWER_STEP_KW = 0.25
_REACTIVE_STEP_KW = 0.05
# Weight, in readings, of the coarser estimate when it is used as a prior for the finer level.
_PRIOR_READINGS = 10
# Sentinel bin for null or non-finite power values.
_UNKNOWN_BIN = -(2**63)


def _bin_index(column: str, width: float) -> Column:
    return F.when(is_finite(column), F.floor(F.col(column) / width)).otherwise(
        _UNKNOWN_BIN
    )


def _sanitize_mean(mean: Column) -> Column:
    """Clamp a negative mean to zero, and return null if it is non-finite (its sum overflowed)."""
    return F.when(is_finite(mean), F.greatest(mean, F.lit(0.0)))


def signature_counts(staged: DataFrame) -> DataFrame:
    """Aggregate staged readings by household, hour and signature for training and estimation."""
    submeter_cols = [F.col(column) for column in SUBMETERS.values()]
    return staged.groupBy(
        "household_id",
        hour_start(F.to_date("reading_ts"), F.hour("reading_ts")).alias("hour_ts"),
        _bin_index("global_active_power_kw", _POWER_STEP_KW).alias("power_step"),
        _bin_index("global_reactive_power_kw", _REACTIVE_STEP_KW).alias(
            "reactive_step"
        ),
        is_finite(sum(submeter_cols)).eqNullSafe(True).alias("is_submetered"),
    ).agg(
        F.count("*").alias("readings"),
        *(F.sum(column).alias(f"{zone}_wh") for zone, column in SUBMETERS.items()),
    )


def train_zone_model(signatures: DataFrame, store: Store) -> None:
    """Train on the readings whose three submeter values are all finite, and store the model."""
    total_readings = F.sum("readings")
    model_df = (
        signatures.filter("is_submetered")
        .rollup(*_LEVEL_KEYS)
        .agg(
            (len(_LEVEL_KEYS) - F.bit_count(F.grouping_id())).alias("level"),
            total_readings.alias("support"),
            *(
                _sanitize_mean(F.sum(f"{zone}_wh") / total_readings).alias(
                    f"{zone}_mean"
                )
                for zone in SUBMETERS
            ),
        )
    )
    with store.transaction() as txn:
        txn.replace(MODEL_TABLE, model_df, partition_by="level")
        fleet_row = txn.read(MODEL_TABLE, [0]).first()
        fleet_means = {
            zone: fleet_row[f"{zone}_mean"] if fleet_row else None for zone in SUBMETERS
        }
        txn.properties[_FLEET_MEANS_TABLE] = fleet_means


def estimate_zones(signatures: DataFrame, store: Store) -> DataFrame:
    """Return measured and estimated Wh per zone for each household hour, using the stored model."""
    fleet_means = store.properties[_FLEET_MEANS_TABLE]
    estimates_df = signatures.withColumns(
        {z: F.lit(fleet_means[z]).cast("double") for z in SUBMETERS}
    )
    weight = F.col("support") / (F.col("support") + _PRIOR_READINGS)
    blended_cols = [
        F.coalesce(
            weight * F.col(f"{zone}_mean") + (1 - weight) * F.col(zone), zone
        ).alias(zone)
        for zone in SUBMETERS
    ]
    for level in range(1, len(_LEVEL_KEYS) + 1):
        joined_df = estimates_df.join(
            store.read(MODEL_TABLE, [level]), _LEVEL_KEYS[:level], "left"
        )
        estimates_df = joined_df.select(
            *(estimates_df[name] for name in signatures.columns), *blended_cols
        )
    return estimates_df.groupBy("household_id", "hour_ts").agg(
        F.sum("readings").alias("readings_count"),
        *(F.sum(f"{zone}_wh").alias(f"{zone}_wh") for zone in SUBMETERS),
        *(
            F.sum(F.col(zone) * F.col("readings")).alias(f"est_{zone}_wh")
            for zone in SUBMETERS
        ),
    )


def _compute_zone_errors(
    estimates: DataFrame, fleet_means: dict[str, float | None]
) -> DataFrame:
    def aggregate_errors(zone: str) -> Column:
        actual = F.col(f"{zone}_wh")
        naive = F.col("readings_count") * F.lit(fleet_means[zone]).cast("double")
        return F.struct(
            F.lit(zone).alias("zone"),
            F.count(actual).alias("hours"),
            F.sum(F.abs(F.col(f"est_{zone}_wh") - actual)).alias("model_error_wh"),
            F.sum(F.abs(naive - actual)).alias("naive_error_wh"),
        )

    errors_df = estimates.agg(F.array(*map(aggregate_errors, SUBMETERS)).alias("zones"))
    return errors_df.select(F.inline("zones"))


def disaggregate_zones(
    staged: DataFrame, store: Store, train_before: date
) -> DataFrame:
    """Train on readings before ``train_before``, and estimate every household hour from then on.

    Stores the model, the estimates, and each zone's total absolute error for both the model and a
    naive baseline (the fleet-wide mean Wh per minute).
    """
    signatures = materialize(signature_counts(staged), "signatures")
    is_training = F.to_date("hour_ts") < train_before
    train_zone_model(signatures.filter(is_training), store)
    with store.transaction() as txn:
        txn.replace(
            ESTIMATES_TABLE, estimate_zones(signatures.filter(~is_training), store)
        )
        errors_df = _compute_zone_errors(
            txn.read(ESTIMATES_TABLE), store.properties[_FLEET_MEANS_TABLE]
        )
        write_and_log_report(txn, ERRORS_TABLE, errors_df)
    return store.read(ESTIMATES_TABLE)
