"""Exactly-once streaming writes to a store."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickframe.sources.store import TableChange, Store

# Computes table changes from one micro-batch and the store state committed by earlier batches.
BatchTransform = Callable[[DataFrame, Store], Mapping[str, TableChange]]

COMPACT_EVERY_BATCHES = 8


def start_foreach_batch(
    feed: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Call `process_batch` on every micro-batch, checkpointing the stream under `root`.

    With a trigger `interval` such as "10 seconds", the stream runs until it is stopped. Without
    one, it processes the available data and terminates; a restart resumes from the checkpoint.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        feed.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{root}/_progress")
        .trigger(**trigger)
        .start()
    )


def start_stream(
    feed: DataFrame, output: str, transform_batch: BatchTransform, interval: str | None
) -> StreamingQuery:
    """Apply `transform_batch` to every micro-batch and commit its changes together with the batch ID.

    Writes are idempotent: a committed batch that Spark replays after a restart is recognised by its
    ID and leaves the store unchanged.
    """
    store = Store(feed.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_batch:
            _compact_appends(store, batch_id)
            store.commit(transform_batch(batch_df, store), batch=batch_id)
        else:
            batch_df.write.format("noop").mode(
                "append"
            ).save()  # Spark's state store must still advance

    return start_foreach_batch(feed, output, process_batch, interval)


def _compact_appends(store: Store, batch_id: int) -> None:
    """Compact files in tiers: the last 8 batches every 8 batches, the last 64 every 64, and so on.

    Both the file count per day and the write amplification then grow only logarithmically.
    """
    tier_size = 1
    while batch_id and batch_id % (tier_size * COMPACT_EVERY_BATCHES) == 0:
        tier_size *= COMPACT_EVERY_BATCHES
    for table in store.tables if tier_size > 1 else ():
        store.compact(table, since_batch=batch_id - tier_size)
