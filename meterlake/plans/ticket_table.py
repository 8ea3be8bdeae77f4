"""Stored table holding the latest state of each maintenance ticket.

The table is partitioned by creation date. Most updates affect recent tickets, so a load rewrites
few partitions.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.ranking import top_n_per_group
from meterlake.operators.work_orders import TICKET_FIELDS, parse_tickets, with_days_open
from meterlake.plans.loads import Counts, Writable, apply_once
from meterlake.sources.store import PERIOD_COLUMN, Snapshot, Store, Transaction

TICKETS_TABLE = "current_work_orders"


def read_stored_tickets(store: Snapshot, as_of: date) -> DataFrame:
    """Read the tickets with ``days_open`` and ``last_update_id`` (null if never updated)."""
    return with_days_open(store.read(TICKETS_TABLE), as_of).select(
        *TICKET_FIELDS, "days_open", F.col("version.update_id").alias("last_update_id")
    )


def _parse_versioned_tickets(txn: Transaction, raw_df: DataFrame) -> DataFrame:
    """Parse tickets and key them by their raw ID, because parsing converts an empty ID to null."""
    keyed_df = raw_df.withColumns(
        {
            "ticket_key": F.col("work_order_id"),
            "version": F.struct("changed_at", "update_id"),
        }
    )
    tickets = parse_tickets(keyed_df, keep=["ticket_key", "version"])
    return tickets.withColumn(PERIOD_COLUMN, txn.period("created_date"))


def seed_tickets(store: Store, raw_tickets: DataFrame) -> Counts:
    """Seed the table from a full export. Runs only once; any update overrides a seeded row."""

    def seed(txn: Transaction) -> Counts:
        null_value = F.lit(None)
        unversioned_df = raw_tickets.withColumns(
            {
                "changed_at": null_value.cast("timestamp_ntz"),
                "update_id": null_value.cast("bigint"),
            }
        )
        tickets = _parse_versioned_tickets(txn, unversioned_df)
        return {
            "inserted": txn.replace(TICKETS_TABLE, tickets, PERIOD_COLUMN),
            "updated": 0,
        }

    return apply_once(store, TICKETS_TABLE, "full ticket export", seed)


def merge_updates(txn: Transaction, updates: DataFrame) -> tuple[Counts, DataFrame]:
    """Upsert each ticket's latest update, unless the stored version is the same or newer.

    Returns the counts and the tickets that were inserted or updated.
    """
    versions_df = _parse_versioned_tickets(txn, updates)
    latest_updates = top_n_per_group(
        versions_df, ["ticket_key"], [F.desc("version")], 1
    )
    # Semi-join on the incoming keys first so that a small load need not shuffle the whole table.
    incoming_keys = versions_df.select("ticket_key").distinct()
    matched_df = txn.read(TICKETS_TABLE).join(incoming_keys, "ticket_key", "left_semi")
    stored_versions = matched_df.select(
        "ticket_key",
        F.col("version").alias("old_version"),
        F.col(PERIOD_COLUMN).alias("old_period"),
    )
    is_new = F.isnull("old_period")
    has_newer_version = F.col("version") > F.col("old_version")
    changes_df = txn.hold(
        latest_updates.join(stored_versions, "ticket_key", "left").filter(
            is_new | has_newer_version
        )
    )
    # A corrected creation date can move a ticket between partitions, so rewrite the old one too.
    inserted_count, updated_count, periods = changes_df.agg(
        F.count_if(is_new),
        F.count_if(~is_new),
        F.array_union(F.collect_set(PERIOD_COLUMN), F.collect_set("old_period")),
    ).first()
    tickets = changes_df.drop("rank", "old_version", "old_period")
    txn.upsert(TICKETS_TABLE, tickets, changes_df.select("ticket_key"), periods)
    return {"inserted": inserted_count, "updated": updated_count}, tickets


def apply_updates(store: Writable, updates: DataFrame, load_id: str) -> Counts:
    """Upsert one load of ticket updates and return the inserted and updated counts."""
    return apply_once(
        store, TICKETS_TABLE, load_id, lambda txn: merge_updates(txn, updates)[0]
    )
