"""Purged cross-validation folds for forward-looking labels.

Neighbouring labels share most of their price path, so training on one leaks the outcome of the
next. Purging removes from a fold's training set every label whose path overlaps one of the fold's
test intervals or the embargo after it (Lopez de Prado, 2018). Purging applies across all contracts,
since their prices are correlated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    call_function,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    unix_micros,
)

from tickframe.functions.clock import MINUTE, floor_time
from tickframe.operators.intervals import Span, overlap_join
from tickframe.workspace import materialize_lookup, materialize

_PATH = Span("_start", "_end")
_TESTED = Span("start", "end")


def purged_folds(
    labels: DataFrame,
    folds: int = 5,
    period: int = 30 * MINUTE,
    embargo: int = 5 * MINUTE,
) -> DataFrame:
    """Add each label's test `fold` and a sorted array of the other folds it is `purged_from`.

    A label's path runs from its `local_time` for `held_us` microseconds, both ends inclusive; rows
    missing either value are dropped. Time periods are assigned to folds round-robin, and each
    period's test interval runs from its first label to its last exit. The `embargo` should cover
    the longest feature lookback.

    The overlap join runs on periods only. Each label is then checked against the few test intervals
    that overlap its period, so labels are not shuffled as long as the periods can be broadcast.
    """
    if folds < 2 or period < 1 or embargo < 0:
        raise ValueError(
            "it takes two folds, a positive period and an embargo of at least zero"
        )
    start, end = map(col, _PATH)
    period_start = unix_micros(floor_time("local_time", period))
    paths = materialize(
        labels.dropna(subset=["local_time", "held_us"])
        .withColumn("_period", call_function("div", period_start, lit(period)))
        .withColumn("fold", pmod("_period", lit(folds)).cast("int"))
        .withColumn(_PATH.start, unix_micros("local_time"))
        .withColumn(_PATH.end, start + col("held_us") + 1)
    )
    bounds = F.min(start).alias(_PATH.start), F.max(end).alias(_PATH.end)
    periods = materialize(paths.groupBy("_period", "fold").agg(*bounds))
    test_intervals = periods.select("fold", start, end + embargo).toDF("fold", *_TESTED)
    overlapping_intervals = (
        overlap_join(periods.drop("fold"), test_intervals, [], _PATH, _TESTED)
        .groupBy("_period")
        .agg(collect_list(struct("fold", *_TESTED)).alias("_nearby"))
    )

    def overlaps_other_fold(interval: Column) -> Column:
        return (
            (interval.fold != col("fold"))
            & (interval.start < end)
            & (start < interval.end)
        )

    purged_from = sort_array(
        array_distinct(F.filter("_nearby", overlaps_other_fold)["fold"])
    )
    return (
        paths.join(materialize_lookup(overlapping_intervals), "_period")
        .withColumn("purged_from", purged_from)
        .drop("_period", "_nearby", *_PATH)
    )


def train_test_split(labels: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Split the output of `purged_folds` into the training and test sets for `fold`."""
    is_test = col("fold") == fold
    is_train = ~is_test & ~array_contains("purged_from", fold)
    return labels.filter(is_train), labels.filter(is_test)
