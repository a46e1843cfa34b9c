"""Metric classification of report lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.vocabulary import COUNT_CODES

AMOUNT = 1
COUNT = 2


def metric_type(code: Column, count_codes: Iterable[int] = COUNT_CODES) -> Column:
    """2 (a count) for the count codes, else 1 (pesos), including NULL and unlisted codes."""
    return F.when(code.isin(list(count_codes)), F.lit(COUNT)).otherwise(F.lit(AMOUNT)).cast("int")
