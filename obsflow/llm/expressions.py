"""Building blocks for long native expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if a lambda of ``body`` uses it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indexes_where(values: Column, holds: Callable[[Column, Column], Column]) -> Column:
    """The indexes, from 0, at which ``holds(element, index)`` is true."""
    return F.array_compact(
        F.transform(values, lambda value, index: F.when(holds(value, index), index))
    )
