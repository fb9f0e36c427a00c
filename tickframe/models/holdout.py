"""Date-based train/test splitting and persistence of fitted model parameters."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tickframe.sources.store import Store, replace_all
from tickframe.sources.tables import distinct_days

TEST_FRACTION = 0.25


@dataclass(frozen=True)
class FittedModel:
    """A model's small table of fitted `parameters` and its scored `rows`."""

    parameters: DataFrame
    rows: DataFrame

    def save(self, output_path: str) -> FittedModel:
        """Overwrite the `parameters` table under `output_path` with this model's parameters."""
        change = replace_all(self.parameters.coalesce(1), ())
        Store(self.parameters.sparkSession, output_path).commit({"parameters": change})
        return self


def is_test_day(ticks: DataFrame, test_fraction: float = TEST_FRACTION) -> Column:
    """Return whether `file_date` is in the latest `test_fraction` of days in `ticks`, rounded up."""
    days = distinct_days(ticks)
    num_test_days = math.ceil(len(days) * test_fraction)
    return col("file_date") >= days[-num_test_days] if num_test_days else lit(False)
