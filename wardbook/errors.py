"""Exceptions raised by jobs, and the per-table errors that multi-table jobs report and skip."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns. `columns` lists every missing column."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"missing required columns: {', '.join(columns)}")
        self.columns = list(columns)


class MalformedFileError(ValueError):
    """Raised when a file cannot be parsed as a table."""


# Errors that reading or writing a single table can raise while the SparkSession is still healthy.
TABLE_ERRORS = (
    PySparkException,
    Py4JJavaError,
    OSError,
    MissingColumnsError,
    MalformedFileError,
)


def summarize_error(error: Exception) -> str:
    """Return the first line of the error message, without the stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
