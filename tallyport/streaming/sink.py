"""Exactly-once ``foreachBatch`` sink that writes micro-batches to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyport.schemas import InputError
from tallyport.session import default_settings
from tallyport.storage.store import Revision, Store

# Streaming checkpoint directory. Without it, Spark would restart batch IDs from 0.
_PROGRESS_DIR = "_progress"

# State is never evicted, so keep it on disk and checkpoint only each batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Revision], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that calls ``process_batch`` on each batch's new or updated rows.

    The batch ID is committed together with the batch's changes, so a batch that Spark replays
    after a restart is not applied twice. If ``every`` is set to a trigger interval such as
    ``"5 minutes"``, the query runs until stopped. Otherwise it processes the available data and
    terminates.
    """
    if "batch" in store.notes and not store.folder.exists(_PROGRESS_DIR):
        raise InputError(f"cannot resume without {store.folder.locate(_PROGRESS_DIR)}")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch", -1):
            # Already committed, but the batch must still run for Spark to checkpoint its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.revise() as revision:
            process_batch(batch_df, revision)
            revision.notes["batch"] = batch_id

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with default_settings(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
        return writer.start(checkpointLocation=store.folder.locate(_PROGRESS_DIR))
