"""Window functions with bounded lookback and lookahead, over groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, floor, sequence

from tickframe.operators.scan import position, scan

# With a halo (overlap) on both sides of each tile, one eighth of the rows are duplicated.
_TILE_TO_HALO_RATIO = 16


def with_bounded_window_columns(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    reach: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add the columns from `build_columns`, which may read up to `reach` rows back or ahead.

    A median or a long lag has no compact state that `scan` could carry between blocks. If any group
    is too large for one task, the rows are therefore numbered and partitioned into tiles, each
    padded with a halo of rows from the adjacent tiles. `order_by` follows the same rules as in
    `scan`, and the result matches that of a regular window.
    """
    if reach < 1:
        raise ValueError("the reach must be at least one row")
    ordered_scan = scan(df, by, order_by)
    if not ordered_scan.blocks.split:
        group_window = Window.partitionBy(*by).orderBy(*order_by)
        return ordered_scan.blocks.gather(df).withColumns(build_columns(group_window))
    tile_size = reach * _TILE_TO_HALO_RATIO
    first_tile, owner_tile, last_tile = (
        floor((col("_place") + offset) / tile_size) for offset in (-reach, 0, reach)
    )
    return (
        ordered_scan.running(_place=position())
        .rows.withColumn("_tile", explode(sequence(first_tile, last_tile)))
        .withColumns(build_columns(Window.partitionBy(*by, "_tile").orderBy("_place")))
        .filter(col("_tile") == owner_tile)
        .drop("_place", "_tile")
    )
