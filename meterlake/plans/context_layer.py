"""The context layer: maintenance tickets, service requests, efficiency measures and targets."""

import logging
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.parsing import parse_decimal, parse_iso_timestamp
from meterlake.operators.measures import MEASURE_FIELDS, measure_catalogue
from meterlake.operators.work_orders import TICKET_FIELDS, ticket_table
from meterlake.plans.layer import Layer, get_layer_properties
from meterlake.sources import filesystem
from meterlake.sources.csv_files import read_table_csv, write_table_csv
from meterlake.sources.store import Store

logger = logging.getLogger(__name__)

NAME = "context"
_TICKETS_TABLE = "work_orders"
_MEASURES_TABLE = "measures"
_TARGETS_TABLE = "site_targets"
_REQUESTS_TABLE = "service_requests"


def define_context_layer(
    tickets: DataFrame, measures: DataFrame, targets: DataFrame
) -> Layer:
    """Define the layer as views over parsed tickets, the measure catalogue and site targets."""
    return Layer(
        NAME,
        {_TICKETS_TABLE: tickets, _MEASURES_TABLE: measures, _TARGETS_TABLE: targets},
    )


def open_context_layer(spark: SparkSession, location: str) -> Layer:
    """Open the context tables that have been loaded into a store."""
    store = Store(spark, location)
    row_counts = get_layer_properties(store, NAME)["row_counts"]
    return Layer(
        NAME, {table: store.read(table) for table in row_counts}, row_counts=row_counts
    )


def read_stored_as_of(store: Store) -> date:
    """Return the as-of date used for ``days_open`` on stored tickets without a closing date."""
    return date.fromisoformat(get_layer_properties(store, NAME)["as_of"])


def read_stored_tickets(store: Store) -> DataFrame:
    """Read the parsed tickets from the store."""
    get_layer_properties(store, NAME)
    return store.read(_TICKETS_TABLE)


def read_stored_measures(store: Store) -> DataFrame:
    """Read the measure catalogue from the store."""
    return store.read(_MEASURES_TABLE)


def read_stored_targets(store: Store) -> DataFrame:
    """Read the site targets from the store."""
    return store.read(_TARGETS_TABLE)


def read_stored_requests(store: Store) -> DataFrame:
    """Read the help desk service requests from the store."""
    return store.read(_REQUESTS_TABLE)


def store_context_layer(
    store: Store, raw_tickets: DataFrame, as_of: date, **tables: DataFrame
) -> None:
    """Overwrite the stored tickets and any other parsed tables passed as keyword arguments."""
    tables = {_TICKETS_TABLE: ticket_table(raw_tickets, as_of), **tables}
    with store.transaction() as txn:
        row_counts = {table: txn.replace(table, df) for table, df in tables.items()}
        properties = txn.properties.setdefault(NAME, {"row_counts": {}})
        properties["row_counts"].update(row_counts)
        properties["as_of"] = as_of.isoformat()
    logger.info("Stored the context layer in %s: %s", store.location, row_counts)


def export_tickets(raw_tickets: DataFrame, export_dir: str) -> str:
    """Write tickets as CSV to a new directory under ``export_dir`` and return its path."""
    path = f"{export_dir}/{_TICKETS_TABLE}-{uuid4().hex}"
    write_table_csv(raw_tickets.select(*TICKET_FIELDS), path)
    return path


def read_targets(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with ``site_id`` and ``target_eui`` columns."""
    targets = read_table_csv(spark, path, ["site_id", "target_eui"])
    return targets.withColumn("target_eui", parse_decimal(targets["target_eui"]))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file of ``request_id``, ``building_id``, ``created_at`` and ``description``."""
    raw = read_table_csv(
        spark, path, ["request_id", "building_id", "created_at", "description"]
    )
    typed_cols = {
        "request_id": raw["request_id"].try_cast("bigint"),
        "created_at": parse_iso_timestamp(raw["created_at"]),
    }
    return raw.withColumns(typed_cols)


def load_context_layer(
    spark: SparkSession,
    tickets_path: str,
    measures_path: str,
    location: str,
    as_of: date,
    targets_path: str | None = None,
    requests_path: str | None = None,
) -> Layer | None:
    """Load ticket, measure, target and request CSVs into the buildings store and publish them.

    Tickets without a closing date count as open until ``as_of``. Only the tickets are required. If
    the store does not exist yet, log a warning and return None.
    """
    store = Store(spark, location)
    if not store.version:
        logger.warning(
            "Loading nothing: build the buildings layer in %s first", location
        )
        return None
    raw_tickets = read_table_csv(spark, tickets_path, TICKET_FIELDS)
    tables = {}
    if filesystem.exists(spark, measures_path):
        tables[_MEASURES_TABLE] = measure_catalogue(
            read_table_csv(spark, measures_path, MEASURE_FIELDS)
        )
    else:
        logger.warning("Skipping the measures: %s not found", measures_path)
    if targets_path:
        tables[_TARGETS_TABLE] = read_targets(spark, targets_path)
    if requests_path:
        tables[_REQUESTS_TABLE] = read_requests(spark, requests_path)
    store_context_layer(store, raw_tickets, as_of, **tables)
    return open_context_layer(spark, location).publish()


def build_context_layer(
    raw_tickets: DataFrame,
    export_dir: str,
    measures_path: str,
    location: str,
    as_of: date,
) -> Layer | None:
    """Export the maintenance system's tickets to CSV, then load that export and the measures."""
    export_path = export_tickets(raw_tickets, export_dir)
    return load_context_layer(
        raw_tickets.sparkSession, export_path, measures_path, location, as_of
    )
