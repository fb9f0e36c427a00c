"""Detect and skip inputs whose files are missing or corrupt.

Spark's `ignoreCorruptFiles` would partially load a corrupt day without reporting which day it was.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

Input = TypeVar("Input", bound=Hashable)
Result = TypeVar("Result")

# Spark error conditions for corrupt or missing files.
_READ_ERROR_CONDITIONS = ("FAILED_READ_FILE", "PATH_NOT_FOUND")


def run_skipping_unreadable(
    job: Callable[[dict[Input, str]], Result],
    inputs: Sequence[Input],
    read_inputs: Callable[[Sequence[Input]], DataFrame],
) -> Result:
    """Call `job` with a mapping of the `inputs` to skip to their Spark error conditions.

    The first attempt skips nothing, so valid data is read only once. On a read error, the inputs
    are bisected with `read_inputs` to find the unreadable ones, and the job is retried.
    """
    try:
        return job({})
    except (Py4JJavaError, PySparkException) as error:
        _read_error_condition(error)
    return job(_find_unreadable_inputs(inputs, read_inputs))


def _find_unreadable_inputs(
    inputs: Sequence[Input], read_inputs: Callable[[Sequence[Input]], DataFrame]
) -> dict[Input, str]:
    try:
        read_inputs(inputs).write.format("noop").mode("append").save()
        return {}
    except (Py4JJavaError, PySparkException) as error:
        condition = _read_error_condition(error)
    if len(inputs) == 1:
        return {inputs[0]: condition}
    mid = len(inputs) // 2
    return _find_unreadable_inputs(inputs[:mid], read_inputs) | _find_unreadable_inputs(
        inputs[mid:], read_inputs
    )


def _read_error_condition(error: Exception) -> str:
    """Return the Spark error condition of a read failure. Re-raise any other error."""
    message = str(error)
    for condition in _READ_ERROR_CONDITIONS:
        if condition in message:
            return condition
    raise error
