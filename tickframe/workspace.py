"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 1_000_000


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder that lasts as long as the
    process. A cluster must name one, because every executor has to reach it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickframe-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a directory at a `new_temp_path` and delete it when the `with` block exits."""
    path = new_temp_path(spark, name)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to avoid recomputing a result that is read several times."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_lookup(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise a narrow lookup table and broadcast it if it has at most `max_rows` rows.

    A larger table falls back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    lookup_df = materialize(df)
    # Count in a single task with a limit, which stops early and avoids a shuffle.
    return broadcast_if_small(
        lookup_df, lookup_df.coalesce(1).limit(max_rows + 1).count(), max_rows
    )


def broadcast_if_small(
    df: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow table if its known `row_count` is at most `max_rows`."""
    return broadcast(df) if row_count <= max_rows else df


def materialize_daily_lookup(df: DataFrame) -> DataFrame:
    """Materialise and broadcast a table with at most one row per calendar day, skipping the count."""
    return broadcast(materialize(df))
