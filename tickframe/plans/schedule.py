"""Selection of the days that a run needs to process."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tickframe.functions.parsing import parse_day
from tickframe.markets import Dataset


def capture_days(folders: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a tick dataset's candidate days from its capture folders (`folder`, `has_metadata`)."""
    day = parse_day("folder")
    return folders.filter(day.isNotNull()).select(
        lit(dataset.name).alias("dataset"),
        day.alias("file_date"),
        (day < lit(dataset.first_date)).alias("too_early"),
        (lit(dataset.needs_metadata) & ~col("has_metadata")).alias("no_metadata"),
    )


def stored_days(ticks: DataFrame, dataset_name: str) -> DataFrame:
    """Return a derived dataset's candidate days from its source tick table."""
    return (
        ticks.select(lit(dataset_name).alias("dataset"), "file_date")
        .distinct()
        .withColumns({"too_early": lit(False), "no_metadata": lit(False)})
    )


def day_status(finished: DataFrame, *candidates: DataFrame) -> DataFrame:
    """Classify each candidate day as `too_early`, `finished`, `no_metadata` or `pending`.

    `finished` holds (`dataset`, `file_date`) pairs and may contain duplicates.
    """
    join_keys = ["dataset", "file_date"]
    finished_days = (
        finished.select(*join_keys).distinct().withColumn("finished", lit(True))
    )
    status = (
        when(col("too_early"), "too_early")
        .when(col("finished"), "finished")
        .when(col("no_metadata"), "no_metadata")
        .otherwise("pending")
    )
    all_days = reduce(DataFrame.unionByName, candidates)
    return all_days.join(finished_days, join_keys, "left").select(
        *join_keys, status.alias("status")
    )
