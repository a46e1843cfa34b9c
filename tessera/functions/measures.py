"""Aggregate columns of the risk measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL = "decimal(38,2)"


def conditional_sum(value: Column, condition: Column) -> Column:
    """Sum of ``value`` over rows meeting ``condition``; NULL when none does or all are NULL."""
    return F.sum(F.when(condition, value)).cast(TOTAL)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when either is NULL or the denominator is 0."""
    return F.when(denominator != 0, F.try_divide(numerator.cast("double"), denominator.cast("double")))
