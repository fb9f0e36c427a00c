"""Prices at a fixed list of time offsets, in wide or long format."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, stack

from tickframe.functions.clock import MILLISECOND
from tickframe.operators.asof import Lookup


def price_name(offset_ms: int) -> str:
    """Return the price column name for an offset, e.g. `p_m5000`, `p_0` or `p_5000`."""
    return f"p_m{-offset_ms}" if offset_ms < 0 else f"p_{offset_ms}"


def build_price_lookups(value_col: str, offsets_ms: Iterable[int]) -> dict[str, Lookup]:
    """Build as-of lookups of `value_col` at each offset, always including offset 0."""
    return {
        price_name(offset): Lookup(value_col, offset * MILLISECOND)
        for offset in sorted({0, *offsets_ms})
    }


def price_change(offset_ms: int) -> Column:
    """Return the price at `offset_ms` minus the price at offset 0."""
    return col(price_name(offset_ms)) - col(price_name(0))


def stack_offsets(values: Mapping[int, Column], output_col: str) -> Column:
    """Unpivot `values` into one row per offset, with the columns `offset_ms` and `output_col`."""
    stack_args = [
        arg for offset, value in values.items() for arg in (lit(offset), value)
    ]
    return stack(lit(len(values)), *stack_args).alias("offset_ms", output_col)
