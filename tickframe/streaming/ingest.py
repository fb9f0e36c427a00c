"""Ingest capture folders incrementally as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, split
from pyspark.sql.streaming import StreamingQuery

from tickframe.markets import FUTURES, Dataset
from tickframe.plans.ingest import ingest, tick_store
from tickframe.sources.captures import list_captures
from tickframe.streaming.sink import start_foreach_batch

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    dataset: Dataset = FUTURES,
    *,
    instruments: DataFrame | None = None,
    finished: DataFrame | None = None,
    repair_times: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Watch `source` and run batch ingestion for each capture that receives a new file.

    The stream carries only file names. Each day is accepted or rejected as a whole, so the batch
    loader reads its contents in parallel splits. The store's log of finished days makes retries
    idempotent. Files must arrive atomically. A late file triggers a reload of its entire day.
    """
    name_stream = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        # Moved dumps keep their original modification time, which may be arbitrarily old.
        .option("maxFileAge", "36500d")
        .load(str(source))
        # The capture name is the parent folder name, or the file name in a flat layout.
        .select(explode(F.slice(split("path", "/"), -2, 2)))
    )
    store = tick_store(spark, output, dataset)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        candidate_names = [name for (name,) in batch_df.distinct().collect()]
        captures = list_captures(spark, source, candidate_names)
        options = {"reload": "changed", "repair_times": repair_times}
        ingest(store, dataset, captures, instruments, finished, **options)

    return start_foreach_batch(name_stream, store.root, process_batch, interval)
