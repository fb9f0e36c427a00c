"""Read Parquet files as a tick stream, and replay historical data as such a stream."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, spark_partition_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickframe.session import setting
from tickframe.sources.files import HadoopFolder
from tickframe.workspace import new_temp_path

REPLAY_BATCHES = 3

_MIN_FILE_ROWS = 100_000
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_tick_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream ticks from Parquet files arriving anywhere under `folder`, oldest file first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(str(folder))


def replay(
    ticks: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Run a streaming job over historical ticks in file order, for backfills or testing."""
    spark = ticks.sparkSession
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    files_per_batch = min(
        shuffle_partitions, ticks.count() // (num_batches * _MIN_FILE_ROWS) + 1
    )
    staging_folder = HadoopFolder(spark, new_temp_path(spark, "replay"))
    batch_id = (spark_partition_id() / files_per_batch).cast("int")
    (
        ticks.repartitionByRange(num_batches * files_per_batch, "file_date", "seq")
        .withColumn("batch", format_string("%06d", batch_id))
        .write.parquet(staging_folder.path, partitionBy="batch")
    )
    if not staging_folder.names():
        # Produce one batch even for empty input, so that the job creates its tables.
        ticks.write.parquet(staging_folder / "empty")

    # The state partition count is fixed at first start, and every batch commits each partition.
    state_partitions = min(
        shuffle_partitions, max(spark.sparkContext.defaultParallelism, files_per_batch)
    )

    def start_from_folder(folder: str) -> StreamingQuery:
        with setting(spark, _SHUFFLE_PARTITIONS, state_partitions):
            return start_query(read_tick_stream(spark, folder, ticks.schema))

    replay_staged_files(spark, staging_folder.path, start_from_folder, num_batches)


def replay_staged_files(
    spark: SparkSession,
    staging_path: str,
    start_query: Callable[[str], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Move the entries of a staging folder into a new watched folder in batches, ordered by name.

    The query is started on the watched folder after each batch and resumes from its checkpoint.
    """
    staging_folder = HadoopFolder(spark, staging_path)
    watched_folder = HadoopFolder(spark, new_temp_path(spark, "feed"))
    watched_folder.make("")
    names = staging_folder.names()
    batch_size = max(math.ceil(len(names) / num_batches), 1)
    for offset in range(0, max(len(names), 1), batch_size):
        for name in names[offset : offset + batch_size]:
            watched_folder.move_in(staging_folder / name, name)
        start_query(watched_folder.path).awaitTermination()
