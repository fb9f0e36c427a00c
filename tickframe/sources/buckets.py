"""Bucketed Parquet tables, which avoid a shuffle in downstream operations on the bucket columns.

Spark stores a table's bucket spec in its catalog. Here it is saved alongside the data and only
registered in the session catalog while writing or opening the table, so no metastore is needed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickframe.sources.files import HadoopFolder

_LAYOUT_FILE = "_buckets.json"


def write_bucketed(
    df: DataFrame,
    path: str,
    bucket_cols: Sequence[str],
    sort_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Write a new table, one file per bucket sorted by bucket and sort columns, and return it."""
    spark = df.sparkSession
    folder = HadoopFolder(df.sparkSession, path)
    if folder.exists(""):
        raise FileExistsError(path)
    writer = (
        df.repartition(num_buckets, *bucket_cols)
        .write.bucketBy(num_buckets, *bucket_cols)
        .sortBy(*bucket_cols, *sort_cols)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=folder.uri, compression="zstd")
    # Write the layout file last so that a partially written table cannot be opened.
    layout = {
        "schema": df.schema.toNullable().toDDL(),
        "by": list(bucket_cols),
        "buckets": num_buckets,
    }
    folder.create_text(_LAYOUT_FILE, json.dumps(layout))
    return read_bucketed(spark, path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `write_bucketed`, from any Spark session."""
    folder = HadoopFolder(spark, path)
    layout = json.loads(folder.read_text(_LAYOUT_FILE))
    bucket_cols_sql = ", ".join(f"`{name}`" for name in layout["by"])
    location = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({layout['schema']}) USING parquet "
            f"CLUSTERED BY ({bucket_cols_sql}) INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table_name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
