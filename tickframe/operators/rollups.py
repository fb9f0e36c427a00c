"""Single-pass aggregates and percentiles for every combination of hierarchy levels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    grouping_id,
    lit,
    struct,
    when,
    xxhash64,
)

from tickframe.operators.scan import scan, total
from tickframe.workspace import materialize_lookup, materialize

# Maps each level name to its grouping columns.
Hierarchy = Mapping[str, Sequence[str]]


def roll_up(
    df: DataFrame, hierarchies: Mapping[str, Hierarchy], *aggregates: Column
) -> DataFrame:
    """Aggregate over the grouping sets formed by choosing one level from each hierarchy.

    Each hierarchy adds a column with the name of the row's level. Columns outside the grouping set
    are null, so use the level name to distinguish a subtotal from a group with a null key. Levels
    need not nest: a hierarchy may have both weeks and months.
    """
    combinations = list(product(*hierarchies.values()))
    grouping_sets = [
        [
            name
            for levels, level in zip(hierarchies.values(), combination)
            for name in levels[level]
        ]
        for combination in combinations
    ]
    columns = list(
        dict.fromkeys(name for group_cols in grouping_sets for name in group_cols)
    )
    # Spark's grouping ID sets a bit for each rolled-up column; the first is most significant.
    bits = {name: 1 << i for i, name in enumerate(reversed(columns))}
    grouping_ids = [
        sum(bits[name] for name in columns if name not in group_cols)
        for group_cols in grouping_sets
    ]
    if len(set(grouping_ids)) < len(grouping_ids):
        raise ValueError("two combinations of levels keep the same columns")

    grouped = df.groupingSets(grouping_sets, *columns).agg(
        grouping_id().alias("_id"), *aggregates
    )
    set_index = array_position(lit(grouping_ids), col("_id")) - 1
    labels = {
        name: lit(list(levels))[set_index]
        for name, levels in zip(hierarchies, zip(*combinations))
    }
    return grouped.withColumns(labels).drop("_id")


def roll_up_percentiles(
    df: DataFrame,
    hierarchies: Mapping[str, Hierarchy],
    value: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute the `count`, `mean` and exact percentiles of `value` for each `roll_up` group.

    `percents` maps output column names to nearest-rank percentiles: the smallest `value` that at
    least that percentage of the group does not exceed. Nulls and all-null groups are excluded.

    Percentiles are not additive across levels, but histograms are. Rows are pre-aggregated at the
    finest grain before grouping-set expansion, and a large histogram is summed by multiple tasks.
    """
    levels = (
        group_cols
        for hierarchy in hierarchies.values()
        for group_cols in hierarchy.values()
    )
    columns = list(dict.fromkeys(name for group_cols in levels for name in group_cols))
    finest_grain = df.filter(col(value).isNotNull()).groupBy(
        *columns, col(value).alias("_value")
    )
    histogram = roll_up(
        finest_grain.agg(count("*").alias("_rows")),
        {**hierarchies, "_by_value": {"always": ["_value"]}},
        F.sum("_rows").alias("_rows"),
    )
    group, key = struct(*hierarchies, *columns), [
        "_hash",
        "_group",
    ]  # struct keys are null-safe
    histogram = histogram.select(xxhash64(group), group, "_value", "_rows").toDF(
        *key, "_value", "_rows"
    )
    histogram = materialize(histogram)
    group_counts = materialize_lookup(
        histogram.groupBy(*key).agg(F.sum("_rows").alias("count"))
    )

    mean = F.sum(col("_value").cast("double") * col("_rows")) / col("count")
    percentiles = (
        F.min(when(col("_reached") * 100 >= col("count") * percent, col("_value")))
        for percent in percents.values()
    )
    return (
        scan(histogram, key, ["_value"])
        .running(_reached=total("_rows"))
        .rows.join(group_counts, key)
        .groupBy(*key, "count")
        .agg(
            mean.alias("mean"),
            *(expr.alias(name) for expr, name in zip(percentiles, percents)),
        )
        .select("_group.*", "count", "mean", *percents)
    )
