"""An exactly-once ``foreachBatch`` sink that writes to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterlake.sources.store import Store, Transaction


def start_stream(
    stream_df: DataFrame,
    store: Store,
    job: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store in its own transaction.

    On restart, Spark replays the in-flight batch. The batch ID is committed with the batch's
    changes, so an already committed batch is detected and skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.properties.get("last_batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint in {store.location} is older than its tables"
            )
        if batch_id == last_batch_id:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction() as txn:
            apply_batch(txn, batch_df)
            txn.properties["last_batch"] = batch_id

    store.claim(job)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.location}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
