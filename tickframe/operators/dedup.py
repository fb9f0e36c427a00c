"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str = "seq") -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the lowest `order_col`.

    `copies` is the number of input rows per key. Null keys compare equal. This uses an aggregation
    rather than a window, so heavily duplicated messages are combined before the shuffle. It also
    works on streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in keys and name != order_col]
    deduplicated_df = df.groupBy(*keys).agg(
        F.min(order_col).alias(order_col),
        *(min_by(name, order_col).alias(name) for name in value_cols),
        count("*").alias("copies"),
    )
    return deduplicated_df.select(*df.columns, "copies")
