"""The household layer: stored minute readings, a time dimension and metric views."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import household, quality
from meterlake.operators import household_reports as reports
from meterlake.plans.layer import Layer, get_layer_properties
from meterlake.rules import DEFAULT_RULES, Rules
from meterlake.sources.csv_files import read_household_csv
from meterlake.sources.store import Store

logger = logging.getLogger(__name__)

NAME = "household"
_READINGS_TABLE = "stg_readings"
_HOURLY_SUMS_TABLE = "hourly_sums"


def _build_relations(
    staged: DataFrame, rejected: DataFrame, hourly_sums: DataFrame, rules: Rules
) -> dict[str, DataFrame]:
    hourly = household.hourly_metrics(hourly_sums, rules)
    daily = household.daily_metrics(hourly, rules)
    return {
        "stg_readings": staged,
        "rejected_readings": rejected,
        "dim_time": household.time_dimension(hourly_sums, rules),
        "metric_hourly": hourly,
        "metric_daily": daily,
        "metric_weekly": household.weekly_metrics(daily),
        "metric_monthly": household.monthly_metrics(daily),
    }


def define_household_layer(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> Layer:
    """Define the layer as views directly over raw rows, without persisting anything."""
    staged = household.stage_readings(raw)
    rejected = household.rejected_readings(raw)
    hourly_sums = household.hourly_sums(staged)
    return Layer(NAME, _build_relations(staged, rejected, hourly_sums, rules), rules)


def open_household_layer(
    spark: SparkSession, location: str, year: int | None = None
) -> Layer:
    """Open the stored layer using the rules it was last published with.

    If ``year`` is given, readings and metrics are filtered to it and other partitions are pruned.
    """
    store = Store(spark, location)
    properties = get_layer_properties(store, NAME)
    rules = Rules(**properties["rules"])
    year_filter = F.lit(True) if year is None else F.col("year") == year
    staged = (
        store.read(_READINGS_TABLE, ["staged"])
        .filter(year_filter)
        .select(*household.STAGED_COLUMNS)
    )
    rejected = store.read(_READINGS_TABLE, ["rejected"]).select(
        "raw.*", "reject_reason"
    )
    relations = _build_relations(
        staged, rejected, store.read(_HOURLY_SUMS_TABLE).filter(year_filter), rules
    )
    return Layer(NAME, relations, rules, properties["row_counts"])


def store_household_layer(
    raw: DataFrame, location: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite the stored layer from raw rows.

    Staged and rejected rows are two partitions of a single write, so the input is parsed once.
    Staged rows are further partitioned by month. Hourly sums are also stored, partitioned by year:
    they do not depend on the rules and let the views avoid scanning minute-level rows.
    """
    is_rejected = F.isnotnull("reject_reason")
    parsed = household.stage_readings_with_rejects(raw).withColumns(
        {
            "outcome": F.when(is_rejected, "rejected").otherwise("staged"),
            "year": F.when(~is_rejected, F.year("reading_ts")),
            "month": F.when(~is_rejected, F.month("reading_ts")),
        }
    )
    reject_observation = Observation()
    observed = parsed.observe(reject_observation, F.count_if(is_rejected).alias("rows"))
    with Store(raw.sparkSession, location).transaction() as txn:
        total_count = txn.replace(
            _READINGS_TABLE, observed, "outcome", then_by=["year", "month"]
        )
        hourly_sums = household.hourly_sums(txn.read(_READINGS_TABLE, ["staged"]))
        txn.replace(
            _HOURLY_SUMS_TABLE,
            hourly_sums.withColumn("year", F.year("date_day")),
            "year",
        )
        rejected_count = reject_observation.get["rows"]
        row_counts = {
            "stg_readings": total_count - rejected_count,
            "rejected_readings": rejected_count,
        }
        txn.properties[NAME] = {"rules": asdict(rules), "row_counts": row_counts}
    logger.info("Stored the household layer in %s: %s", location, row_counts)


def build_household_layer(
    spark: SparkSession, input_path: str, location: str, rules: Rules = DEFAULT_RULES
) -> Layer:
    """Build and publish the layer from semicolon-delimited files of minute readings.

    Missing input raises before anything is written, and a failed build leaves the previous
    layer intact.
    """
    store_household_layer(read_household_csv(spark, input_path), location, rules)
    return open_household_layer(spark, location).publish()


def republish_with_rules(spark: SparkSession, location: str, rules: Rules) -> DataFrame:
    """Republish the stored layer with new rules and compare monthly metrics before and after.

    No stored table depends on the rules, so none is rewritten.
    """
    before = open_household_layer(spark, location)
    with Store(spark, location).transaction() as txn:
        txn.properties[NAME]["rules"] = asdict(rules)
    after = open_household_layer(spark, location).publish()
    return reports.compare_monthly(before["metric_monthly"], after["metric_monthly"])


def check_household_layer(layer: Layer) -> DataFrame:
    """Count violations of the layer's key constraint, metric formulas and rollup invariants."""
    return quality.household_checks(
        layer["stg_readings"],
        layer["rejected_readings"],
        layer["metric_daily"],
        layer["metric_monthly"],
        layer.rules,
    )


def stock_reports(
    spark: SparkSession, location: str, year: int | None = None
) -> dict[str, DataFrame]:
    """Return the stored layer's seven standard reports as sorted DataFrames. Nothing is written."""
    layer = open_household_layer(spark, location, year)
    hourly = layer["metric_hourly"]
    daily = layer["metric_daily"]
    return {
        "monthly_zone_consumption": reports.monthly_zone_consumption(
            layer["metric_monthly"]
        ),
        "seasonal_averages": reports.seasonal_averages(hourly, layer.rules),
        "weekday_vs_weekend": reports.weekday_vs_weekend(hourly),
        "hourly_cost_profile": reports.hourly_cost_profile(hourly),
        "top_consumption_days": reports.top_consumption_days(daily),
        "voltage_anomaly_days": reports.voltage_anomaly_days(daily),
        "yearly_totals": reports.yearly_totals(daily),
    }
