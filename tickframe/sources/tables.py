"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.markets import CONTRACT_SPECS

_TICK_SCHEMA = (
    "seq bigint, file_date date, local_time timestamp, exchange_time timestamp, symbol string, "
    "bp0 double, bz0 bigint, ap0 double, az0 bigint, volume bigint"
)
SCHEMAS = {
    "futures_ticks": f"{_TICK_SCHEMA}, turnover double, last double, lastsize bigint",
    "option_ticks": f"{_TICK_SCHEMA}, last double, lastsize bigint",
    "contract_specs": "product string, multiplier double, tick_size double",
    "instruments": "symbol string, instrument_class string, strike double, expiry date",
    "dump_files": (
        "file_id bigint, market string, folder string, has_metadata boolean, header_line string"
    ),
    "dump_lines": "line_id bigint, file_id bigint, line_text string",
    "finished_days": "dataset string, file_date date, finished_at timestamp",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table `name` from `<folder>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def read_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the futures ticks."""
    return read_table(spark, folder, "futures_ticks")


def read_ticks_and_specs(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the futures ticks and their contract specifications."""
    return read_tables(spark, folder, "futures_ticks", "contract_specs")


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def default_specs(spark: SparkSession) -> DataFrame:
    """Return the built-in contract specifications, for use without a `contract_specs` table."""
    return from_rows(spark, CONTRACT_SPECS, SCHEMAS["contract_specs"])


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, with size statistics so joins can broadcast it."""
    struct_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def distinct_days(df: DataFrame) -> list[date]:
    """Return the distinct `file_date` values in ascending order."""
    return sorted(day for (day,) in df.select("file_date").distinct().collect())
