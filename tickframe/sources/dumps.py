"""Parse daily capture dumps: a header line followed by one space-delimited tick per line.

Column order varies between dumps, so fields are resolved by name using a layout computed once per
dump. Dumps are represented as two DataFrames: `files` (`file_id`, `header_line`) and `lines`
(`file_id`, `line_text`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    map_from_arrays,
    rtrim,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from tickframe.functions.clock import (
    from_epoch_millis,
    from_epoch_nanos,
    to_market_time,
)
from tickframe.functions.parsing import parse_decimal, parse_integer, split_fields

REQUIRED_FIELDS = ("local_time", "exchange_time", "symbol")
NUMBER_FIELDS = {
    "bp0": parse_decimal,
    "bz0": parse_integer,
    "ap0": parse_decimal,
    "az0": parse_integer,
    "volume": parse_integer,
    "turnover": parse_decimal,
    "last": parse_decimal,
    "lastsize": parse_integer,
}


def has_text(line_col: str = "line_text") -> Column:
    """Return whether a line contains any non-space characters."""
    return rtrim(line_col) != ""


def with_header_layout(files: DataFrame) -> DataFrame:
    """Add a `layout` struct parsed from the header, or null if the header is invalid.

    The struct holds the field count (`width`), the index of each known field under that field's
    name, and the names and indices of any extra fields.
    """
    header_fields = split_fields("header_line")
    known_fields = [*REQUIRED_FIELDS, *NUMBER_FIELDS]

    def get_field_index(name: Column | str) -> Column:
        return (array_position(header_fields, name) - 1).cast("int")

    extra_fields = array_except(header_fields, lit(known_fields))
    layout = struct(
        size(header_fields).alias("width"),
        *(get_field_index(name).alias(name) for name in known_fields),
        extra_fields.alias("other_names"),
        transform(extra_fields, get_field_index).alias("other_places"),
    )
    has_required_fields = (
        size(array_except(lit(list(REQUIRED_FIELDS)), header_fields)) == 0
    )
    return files.withColumn("layout", when(has_required_fields, layout))


def with_validation_error(lines: DataFrame) -> DataFrame:
    """Add `fault`, the line's validation error or null. Requires the dump's `layout` column."""
    validation_error = (
        when(size("_fields") > col("layout.width"), "surplus_fields")
        .when(coalesce(_get_field("symbol"), lit("")) == "", "no_symbol")
        .when(
            coalesce(parse_integer(_get_field("local_time")), lit(-1)) < 0,
            "bad_local_time",
        )
    )
    return (
        lines.withColumn("_fields", split_fields("line_text"))
        .withColumn("fault", when(col("layout").isNotNull(), validation_error))
        .drop("_fields")
    )


def line_counts(position_col: str) -> list[Column]:
    """Build `line_count`, `bad_line_count` and `first_bad_line` aggregates. Requires `fault`."""
    return [
        count("*").alias("line_count"),
        count("fault").alias("bad_line_count"),
        F.min(when(col("fault").isNotNull(), col(position_col))).alias(
            "first_bad_line"
        ),
    ]


def with_dump_status(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each dump's `status` and its `line_counts`, joined from `counts` on `file_id`."""
    has_valid_header = col("layout").isNotNull()
    status = (
        when(col("header_line").isNull(), "missing")
        .when(~has_valid_header, "bad_header")
        .when(col("bad_line_count") > 0, "bad_lines")
        .otherwise("ok")
    )
    return (
        with_header_layout(files)
        .join(counts, "file_id", "left")
        .select(
            *files.columns,
            status.alias("status"),
            zeroifnull("line_count").alias("line_count"),
            when(has_valid_header, zeroifnull("bad_line_count")).alias(
                "bad_line_count"
            ),
            "first_bad_line",
        )
    )


def parse_ticks(lines: DataFrame, timezone: str) -> DataFrame:
    """Parse valid lines into typed ticks. Requires the `file_date`, `seq` and `layout` columns.

    To avoid data loss, the raw exchange timestamp is also kept as a string and unknown fields go
    into the `extras` map. `market_time` is the receive time converted to `timezone`.
    """
    extra_values = transform("layout.other_places", lambda index: get("_fields", index))
    extras = map_from_arrays("layout.other_names", extra_values)
    receive_time = from_epoch_nanos("local_time_ns")
    return (
        lines.withColumn("_fields", split_fields("line_text"))
        .withColumn("local_time_ns", parse_integer(_get_field("local_time")))
        .select(
            "file_date",
            "seq",
            "local_time_ns",
            receive_time.alias("local_time"),
            from_epoch_millis(parse_integer(_get_field("exchange_time"))).alias(
                "exchange_time"
            ),
            _get_field("symbol").alias("symbol"),
            *(
                parse(_get_field(name)).alias(name)
                for name, parse in NUMBER_FIELDS.items()
            ),
            to_market_time(receive_time, timezone).alias("market_time"),
            _get_field("exchange_time").alias("exchange_time_raw"),
            extras.alias("extras"),
        )
    )


def _get_field(name: str) -> Column:
    """Return a field's raw value, or null if it is not in the header or the line is too short."""
    return get("_fields", col("layout")[name])
