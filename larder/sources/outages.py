"""Graceful degradation for serving when an auxiliary input is unavailable."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from larder.sources.folders import materialized
from larder.sources.schemas import MissingColumnError

log = logging.getLogger(__name__)

READ_ERRORS = (PySparkException, Py4JJavaError, FileNotFoundError, MissingColumnError)


def unless_lost(
    name: str, read: Callable[[], DataFrame], carry_on: bool
) -> DataFrame | None:
    """Read an input. With ``carry_on``, materialize it, or log the read error and return None."""
    if not carry_on:
        return read()
    try:
        return materialized(read())
    except READ_ERRORS as error:
        log.warning("serving without %s: %s", name, _get_root_cause(error))
        return None


def _get_root_cause(error: Exception) -> str:
    return str(error).rpartition("Caused by: ")[2].partition("\n\tat ")[0].strip()
