"""Expression helpers for operators that use only built-in Spark SQL functions."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n?|\n"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order array functions.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def constant(value: Any, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def split_paragraphs(text: Column | str, separator: str = LINE_BREAK) -> Column:
    """Split text on a separator regex, keeping empty paragraphs. Null is treated as empty text."""
    return F.split(F.coalesce(text, F.lit("")), separator)
