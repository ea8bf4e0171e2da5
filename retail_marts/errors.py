"""Helpers for catching and reporting Spark errors."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# A failing Spark call raises one of these, depending on whether PySpark has a class for the error.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def short_error_message(error: Exception) -> str:
    """Return the first line of the error message, without Spark's query plan and stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
