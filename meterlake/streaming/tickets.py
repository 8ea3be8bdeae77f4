"""Streaming job over the maintenance ticket change feed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.work_orders import (
    urgent_backlog,
    urgent_tickets,
    with_days_open,
)
from meterlake.plans.ticket_table import TICKETS_TABLE, merge_updates, seed_tickets
from meterlake.sources.store import Store, Transaction
from meterlake.streaming.sink import start_stream

BACKLOG_TABLE = "urgent_backlog"
URGENT = "urgent_tickets"


def start_urgent_backlog(
    updates_df: DataFrame,
    raw_tickets_df: DataFrame,
    store: Store,
    as_of: date | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each building's urgent ticket backlog, seeded from a full export.

    The backlog is recomputed from a small table of urgent tickets, so closing, reopening or moving
    a ticket needs no special handling, and buildings with an empty backlog are dropped. Overdue
    tickets are counted as of the given date, which defaults to the date on which each batch runs.
    """

    def recompute_backlog(txn: Transaction, tickets_df: DataFrame) -> None:
        txn.replace(
            URGENT, urgent_tickets(tickets_df).drop("description", "resolution_notes")
        )
        urgent_df = with_days_open(txn.read(URGENT), as_of or date.today())
        txn.replace(BACKLOG_TABLE, urgent_backlog(urgent_df))

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        _, changed_df = merge_updates(txn, batch_df)
        unchanged_df = txn.read(URGENT).join(changed_df, "ticket_key", "left_anti")
        recompute_backlog(
            txn, unchanged_df.unionByName(changed_df.select(*unchanged_df.columns))
        )

    if URGENT not in store:
        seed_tickets(store, raw_tickets_df)
        with store.transaction() as initial_txn:
            recompute_backlog(initial_txn, initial_txn.read(TICKETS_TABLE))
    return start_stream(updates_df, store, TICKETS_TABLE, apply_batch, interval)


def stored_backlog(store: Store) -> DataFrame:
    """Read the current backlog of each building that has urgent tickets."""
    return store.read(BACKLOG_TABLE)
