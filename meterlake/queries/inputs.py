"""Default reporting period for the saved queries, and access to the input tables at each grain."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import buildings, household
from meterlake.operators.measures import measure_catalogue
from meterlake.operators.work_orders import ticket_table, with_days_open
from meterlake.plans import buildings_layer, context_layer, meter_table
from meterlake.plans.household_layer import open_household_layer
from meterlake.rules import DEFAULT_RULES, Rules
from meterlake.sources.scratch import new_scratch_location
from meterlake.sources.store import Store
from meterlake.sources.tables import read_table

BASELINE_YEAR = 2016
REPORT_YEAR = 2017
REPORT_YEARS = range(BASELINE_YEAR, REPORT_YEAR + 1)

# Tickets without a closing date count as open up to this date.
AS_OF = date(2018, 3, 1)


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store for one job run, partitioned by month as all history is bulk-loaded."""
    return Store(spark, new_scratch_location(spark, label), grain="month")


@dataclass(frozen=True)
class Inputs:
    """Lazily read input tables from one directory."""

    spark: SparkSession
    data_dir: str

    def raw(self, table: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, table)

    def household_rules(self) -> Rules:
        """Return the tariff and peak hours used for household metrics."""
        return DEFAULT_RULES

    def household_staged(self) -> DataFrame:
        """Return typed minute-level household readings."""
        return household.stage_readings(self.raw("household_readings"))

    def household_hourly(self) -> DataFrame:
        """Return hourly household metrics."""
        return household.hourly_metrics(household.hourly_sums(self.household_staged()))

    def household_daily(self) -> DataFrame:
        """Return daily household metrics."""
        return household.daily_metrics(self.household_hourly(), self.household_rules())

    def household_monthly(self) -> DataFrame:
        """Return monthly household metrics."""
        return household.monthly_metrics(self.household_daily())

    def readings(self) -> DataFrame:
        """Return the feed of hourly building meter readings."""
        return self.raw("meter_readings")

    def meter_days(self) -> DataFrame:
        """Aggregate readings per building meter and day."""
        return buildings.meter_days(self.readings())

    def meter_months(self) -> DataFrame:
        """Aggregate readings per building meter and month."""
        return buildings.meter_months(self.readings())

    def site_months(self) -> DataFrame:
        """Aggregate readings per site, meter type and month."""
        return buildings.site_monthly_metrics(self.meter_months(), self.buildings())

    def buildings(self) -> DataFrame:
        """Return building metadata, including site, usage and area."""
        return self.raw("building_metadata")

    def dimension(self) -> DataFrame:
        """Return the building dimension with all its typed attributes."""
        return buildings.building_dimension(self.buildings())

    def targets(self) -> DataFrame:
        """Return the sites' energy use intensity targets."""
        return self.raw("site_targets")

    def tickets(self, as_of: date = AS_OF) -> DataFrame:
        """Return typed maintenance tickets."""
        return ticket_table(self.raw("work_orders"), as_of)

    def requests(self) -> DataFrame:
        """Return the service requests that tenants submitted to the help desk."""
        return self.raw("service_requests")

    def measures(self) -> DataFrame:
        """Return the catalogue of efficiency measures."""
        return measure_catalogue(self.raw("efficiency_measures"))


@dataclass(frozen=True)
class StoredInputs(Inputs):
    """Input tables read from the layers materialized in a store.

    Building readings come from the upserted readings table if it exists, and otherwise from the
    buildings layer.
    """

    store: Store

    def raw(self, table: str) -> DataFrame:
        raise ValueError(
            f"This query needs the raw table {table}, but {self.data_dir} is a store"
        )

    def household_rules(self) -> Rules:
        return open_household_layer(self.spark, self.data_dir).rules

    def household_staged(self) -> DataFrame:
        return open_household_layer(self.spark, self.data_dir)["stg_readings"]

    def household_hourly(self) -> DataFrame:
        return open_household_layer(self.spark, self.data_dir)["metric_hourly"]

    def readings(self) -> DataFrame:
        # File readings have no arrival time, so use a sentinel that sorts before any feed reading.
        min_timestamp = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
        if meter_table.READINGS_TABLE in self.store:
            upserted_df = meter_table.read_readings_with_year_month(self.store)
            return upserted_df.withColumn(
                "received_at", F.coalesce("received_at", min_timestamp)
            )
        return buildings_layer.read_stored_readings(self.store).withColumn(
            "received_at", min_timestamp
        )

    def buildings(self) -> DataFrame:
        return self.dimension()

    def dimension(self) -> DataFrame:
        return buildings_layer.read_stored_dimension(self.store)

    def targets(self) -> DataFrame:
        return context_layer.read_stored_targets(self.store)

    def tickets(self, as_of: date = AS_OF) -> DataFrame:
        return with_days_open(context_layer.read_stored_tickets(self.store), as_of)

    def requests(self) -> DataFrame:
        return context_layer.read_stored_requests(self.store)

    def measures(self) -> DataFrame:
        return context_layer.read_stored_measures(self.store)


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Open the input tables in a directory holding either a built store or raw Parquet tables."""
    store = Store(spark, data_dir)
    return (
        StoredInputs(spark, data_dir, store)
        if store.version
        else Inputs(spark, data_dir)
    )
