"""Streaming ingestion of wide-format meter files, tracked in a file ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.wide_files import build_file_ledger, stage_meter_files
from meterlake.sources.filesystem import escape_glob
from meterlake.sources.meter_files import (
    FILE_KEY,
    MeterFiles,
    from_numbered_lines,
    read_meter_files,
)
from meterlake.sources.store import Store, Transaction
from meterlake.streaming.sink import start_stream

STAGING_TABLE = "landed_meter_readings"
LEDGER_TABLE = "file_ledger"


def _ingest_new_files(txn: Transaction, files: MeterFiles) -> None:
    """Stage files not yet in the ledger, then build their ledger entries from the written rows."""
    if LEDGER_TABLE in txn:
        incoming_keys_df = files.listing.select(*FILE_KEY)
        already_ingested_df = broadcast_if_small(
            txn.hold(txn.read(LEDGER_TABLE).join(incoming_keys_df, FILE_KEY, "semi"))
        )
        files = MeterFiles(
            *(df.join(already_ingested_df, FILE_KEY, "left_anti") for df in files)
        )
    staged_df = stage_meter_files(files, keep=FILE_KEY)
    # meter_type has low cardinality, so a task can write to all of its partitions concurrently.
    txn.append(STAGING_TABLE, staged_df, partition_by="meter_type", gathered=True)
    txn.append(LEDGER_TABLE, build_file_ledger(files, txn.last_written(STAGING_TABLE)))


def start_folder_ingest(
    landing_dir: str,
    store: Store,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> StreamingQuery:
    """Stage every CSV file that arrives under the landing directory, exactly once.

    Files must arrive atomically, so write them elsewhere and move them in. The stream carries only
    file paths; the contents are then read in splits by a regular batch read.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        paths = [escape_glob(row.path) for row in batch_df.collect()]
        if paths:
            _ingest_new_files(txn, read_meter_files(store.spark, paths, names="*"))

    new_files_df = (
        store.spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_dir)
    )
    return start_stream(
        new_files_df.select("path"), store, LEDGER_TABLE, apply_batch, interval
    )


def start_line_ingest(
    lines_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Stage files that arrive as numbered lines; all lines of a file must be in the same batch."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        _ingest_new_files(txn, from_numbered_lines(batch_df))

    return start_stream(lines_df, store, LEDGER_TABLE, apply_batch, interval)


def read_stored_ledger(store: Store) -> DataFrame:
    """Read the ledger: one row per received file, with load status and cell counts by outcome."""
    return store.read(LEDGER_TABLE)
