"""Distinguish data errors, which fail a single dataset, from code or cluster errors, which fail the job."""

from __future__ import annotations

import re

from numpy.linalg import LinAlgError
from pyspark.errors import PySparkException, PythonException

# Spark error conditions caused by invalid values or unreadable files.
_DATA_ERROR_CONDITIONS = {
    "ARITHMETIC_OVERFLOW",
    "CAST_INVALID_INPUT",
    "CAST_OVERFLOW",
    "DIVIDE_BY_ZERO",
    "FAILED_READ_FILE.CANNOT_READ_FILE_FOOTER",
    "FAILED_READ_FILE.PARQUET_COLUMN_DATA_TYPE_MISMATCH",
}


class DataError(ValueError):
    """Raised when a step fails because of its input data and may succeed on other data."""


def is_data_error(error: BaseException) -> bool:
    """Return whether the data caused the error, based on its type or Spark error condition, never its message."""
    error_types = DataError, LinAlgError
    if isinstance(error, PythonException):
        type_names = {
            f"{cls.__module__}.{cls.__qualname__}"
            for cls in (*error_types, *DataError.__subclasses__())
        }
        return _parse_task_exception_type(error) in type_names
    return isinstance(error, error_types) or not _DATA_ERROR_CONDITIONS.isdisjoint(
        _get_error_conditions(error)
    )


def _parse_task_exception_type(error: PythonException) -> str | None:
    """Parse the exception type from a task's traceback text, where it is on the first line after the stack frames."""
    type_names = re.findall(
        r"Traceback \(most recent call last\):\n(?:[ \t].*\n)+([\w.]+)", str(error)
    )
    return type_names[-1] if type_names else None


def _get_error_conditions(error: BaseException) -> list[str]:
    """Return the Spark error conditions of an exception, including those of its causes for a raw JVM exception."""
    if isinstance(error, PySparkException):
        return [error.getCondition()]
    conditions = []
    cause = getattr(error, "java_exception", None)
    while cause is not None:
        if "getCondition" in dir(cause):
            conditions.append(cause.getCondition())
        cause = cause.getCause()
    return conditions
