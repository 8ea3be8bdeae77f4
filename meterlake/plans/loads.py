"""Checkpointing for incremental loads, so each is applied exactly once across restarts.

Progress is tracked by input file rather than by arrival time, since a row that lands tomorrow may
carry today's timestamp. A *delivery* is the batch of new files found in one scan of the input.
"""

import logging
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.sources.store import Store, Transaction
from meterlake.sources.tables import list_table_files, read_table_files

logger = logging.getLogger(__name__)

Counts = dict[str, int]
Writable = Store | Transaction

LOADED_FILES_TABLE = "loaded_files"
# Larger backlogs are split into multiple deliveries.
FILES_PER_DELIVERY = 10_000
# History limit for `load_new_files`. Counts for older loads remain in earlier commits.
_MAX_LOAD_HISTORY = 100
_LOAD_PREFIX = "delivery "


def get_completed_loads(store: Writable) -> dict[str, Counts]:
    """Return the counts of each load in the store's history, keyed by load ID, oldest first."""
    return store.properties.get("loads", {})


def apply_once(
    store: Writable, job: str, load_id: str, merge_fn: Callable[[Transaction], Counts]
) -> Counts:
    """Run ``merge_fn`` unless the load has already completed, and return the load's counts.

    The load is recorded in the same commit as its changes, so it is never partially applied.
    """
    store.claim(job)
    if load_id not in get_completed_loads(store):
        with store.transaction() as txn:
            txn.properties.setdefault("loads", {})[load_id] = merge_fn(txn)
        logger.info("Applied load %s: %s", load_id, get_completed_loads(store)[load_id])
    return get_completed_loads(store)[load_id]


def _find_new_files(store: Store, listing: DataFrame) -> DataFrame:
    if LOADED_FILES_TABLE in store:
        loaded_files = store.read(LOADED_FILES_TABLE).select(
            "name", F.col("size").alias("loaded_size")
        )
        listing = listing.join(loaded_files, "name", "left")
        if changed_file := listing.filter(
            F.col("size") != F.col("loaded_size")
        ).first():
            raise ValueError(
                f"{changed_file.path} has changed since it was loaded; only add new files"
            )
        listing = listing.filter(F.isnull("loaded_size")).drop("loaded_size")
    return listing.orderBy("name").limit(FILES_PER_DELIVERY)


def _compute_split_points(df: DataFrame, arrival_col: str, loads: int) -> list[str]:
    """Return the split points that divide ``arrival_col`` into ``loads`` equal-width ranges."""
    start, end = (
        df.agg(F.min(arrival_col), F.max(arrival_col)).first()
        if loads > 1
        else (None, None)
    )
    if start == end:
        return []
    return list(
        map(str, sorted({start + (end - start) * n // loads for n in range(1, loads)}))
    )


def _is_in_split(
    df: DataFrame, arrival_col: str, split_points: list[str], split_index: int
) -> Column:
    """Return whether a row's arrival is in split ``split_index``. Null arrivals go to split 0."""
    data_type = df.schema[arrival_col].dataType
    above_flags = (
        F.when(F.col(arrival_col) > F.lit(point).cast(data_type), 1).otherwise(0)
        for point in split_points
    )
    return sum(above_flags, F.lit(0)) == split_index


def _record_progress(txn: Transaction, files: pa.Table, progress: dict) -> None:
    """Checkpoint a delivery, record its files on the first load, and prune the load history."""
    if progress["finished"] == 1:
        listing = txn.spark.createDataFrame(files).coalesce(1)
        txn.append(
            LOADED_FILES_TABLE,
            listing.withColumn("delivery", F.lit(progress["number"])),
        )
    txn.properties["delivery"] = progress
    history = get_completed_loads(txn)
    for load_id in [load_id for load_id in history if load_id.startswith(_LOAD_PREFIX)][
        :-_MAX_LOAD_HISTORY
    ]:
        del history[load_id]


def load_new_files(
    store: Store,
    data_dir: str,
    table: str,
    arrival_col: str,
    apply_load: Callable[[Writable, DataFrame, str], Counts],
    loads: int = 1,
) -> None:
    """Apply all rows from the input table's files that have not yet been loaded into the store.

    Each delivery is split by ``arrival_col`` into ``loads`` parts, so only one part is retried
    after a failure. Its file list and split points are committed with its first load. A restart
    resumes from that checkpoint before processing newer files. Files from completed deliveries
    are not reread.
    """
    if any(
        load_id.startswith(f"{arrival_col} up to ")
        for load_id in get_completed_loads(store)
    ):
        raise ValueError(
            f"{store.location} has no record of its input files; load a new store"
        )
    spark = store.spark
    listing = list_table_files(spark, data_dir, table)

    def read_files(files: pa.Table) -> DataFrame:
        return read_table_files(spark, table, files["path"].to_pylist())

    def apply_delivery(
        files: pa.Table, number: int, cuts: list[str], finished: int
    ) -> None:
        df = read_files(files)
        for split_index in range(finished, len(cuts) + 1):
            with store.transaction() as txn:
                split_df = df.filter(_is_in_split(df, arrival_col, cuts, split_index))
                apply_load(
                    txn, split_df, f"{_LOAD_PREFIX}{number}, part {split_index + 1}"
                )
                _record_progress(
                    txn,
                    files,
                    {"number": number, "cuts": cuts, "finished": split_index + 1},
                )

    checkpoint = store.properties.get("delivery")
    if checkpoint and checkpoint["finished"] <= len(checkpoint["cuts"]):
        delivery_files = store.read(LOADED_FILES_TABLE).filter(
            F.col("delivery") == checkpoint["number"]
        )
        apply_delivery(delivery_files.toArrow(), **checkpoint)
    number, has_more = checkpoint["number"] if checkpoint else 0, True
    while has_more:
        files, number = _find_new_files(store, listing).toArrow(), number + 1
        # Run the first delivery even if it has no files, so that the tables are created.
        if len(files) or number == 1:
            apply_delivery(
                files,
                number,
                _compute_split_points(read_files(files), arrival_col, loads),
                finished=0,
            )
        has_more = len(files) == FILES_PER_DELIVERY
