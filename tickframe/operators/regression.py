"""Ridge regression from cross products, computed in a single pass over any number of rows.

Examples have two arrays of doubles: `inputs`, in which null is treated as 0, and `labels`, with one
entry per target. An example whose label is null is excluded for that target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from tickframe.functions.columns import ColumnLike, column
from tickframe.operators.batches import to_list_array, as_matrix, iter_group_slices

_SLICE_ROWS = 10_000


def cross_products(examples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute Z'Z for Z = (1, inputs, label) per group and `target`, flattened into `sums`."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, rows in iter_group_slices(batches, by, _SLICE_ROWS):
            design = _design_matrix(rows["inputs"])
            labels = as_matrix(rows["labels"])
            for target in np.flatnonzero(~np.isnan(labels).all(axis=0)):
                label = labels[:, target]
                augmented = np.c_[design, label][~np.isnan(label)]
                arrays = [
                    *(rows[key][:1] for key in by),
                    [target],
                    [(augmented.T @ augmented).ravel()],
                ]
                yield pa.record_batch(arrays, names=[*by, "target", "sums"])

    df = examples.select(*by, "inputs", "labels")
    if by:
        df = df.hint("rebalance", *by).sortWithinPartitions(*by)
    sums_schema = StructType.fromDDL("target bigint, sums array<double>")
    return (
        df.mapInArrow(
            compute_partial_sums,
            StructType([*(df.schema[key] for key in by), *sums_schema]),
        )
        .groupBy(*by, "target")
        .agg(array_total("sums").alias("sums"))
    )


def array_total(values: ColumnLike, window: WindowSpec | None = None) -> Column:
    """Sum arrays of doubles element-wise, as an aggregate or over `window`."""
    summary = Summarizer.metrics("sum").summary(array_to_vector(column(values)))
    return vector_to_array((summary.over(window) if window else summary)["sum"])


def ridge_coefficients(sums: np.ndarray, penalty: float) -> np.ndarray:
    """Return the intercept and weights that minimise MSE + `penalty` * sum(weights^2)."""
    moments = _moment_matrix(sums)
    normal_matrix = moments[:-1, :-1] + np.diag([0, *[penalty] * (len(moments) - 2)])
    return np.linalg.solve(normal_matrix, moments[:-1, -1])


def predictions(coefficients: np.ndarray) -> Column:
    """Predict every target from `inputs`, giving null where its row of `coefficients` is NaN."""

    def predict(inputs: pa.Array) -> pa.Array:
        values = pa.array(
            (_design_matrix(inputs) @ coefficients.T).ravel(), from_pandas=True
        )
        return to_list_array(np.full(len(inputs), len(coefficients)), values)

    return arrow_udf(predict, "array<double>")("inputs")


def backtest(train: ColumnLike, test: ColumnLike, penalty: float) -> Column:
    """Fit on one set of cross products and score on another, without rereading the examples.

    Returns a struct of the test means of prediction^2 (`pp`), prediction * label (`py`) and
    label^2 (`yy`).
    """

    def score(train_sums: np.ndarray, test_sums: np.ndarray) -> dict[str, float]:
        coefficients = ridge_coefficients(train_sums, penalty)
        moments = _moment_matrix(test_sums)
        return {
            "pp": coefficients @ moments[:-1, :-1] @ coefficients,
            "py": coefficients @ moments[:-1, -1],
            "yy": moments[-1, -1],
        }

    def score_batch(train_sums: pa.Array, test_sums: pa.Array) -> pa.Array:
        return pa.array(map(score, as_matrix(train_sums), as_matrix(test_sums)))

    return arrow_udf(score_batch, "pp double, py double, yy double")(train, test)


def _design_matrix(inputs: pa.Array) -> np.ndarray:
    return np.c_[np.ones(len(inputs)), np.nan_to_num(as_matrix(inputs))]


def _moment_matrix(sums: np.ndarray) -> np.ndarray:
    dim = math.isqrt(len(sums))
    return np.reshape(sums, (dim, dim)) / sums[0]
