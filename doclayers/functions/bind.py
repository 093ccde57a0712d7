"""Names the value of an expression inside a larger one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, wherever Spark moves the expression."""
    return F.get(F.transform(F.array(value), body), 0)
