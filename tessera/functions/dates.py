"""Date keys and Spanish calendar names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.vocabulary import MONTHS_ES, WEEKDAYS_ES


def date_key(day: Column) -> Column:
    """The date as the integer yyyymmdd."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def required_date_key(day: Column, what: str = "fechacorte") -> Column:
    """``date_key`` that fails the query on a NULL date."""
    return F.when(day.isNull(), F.raise_error(F.lit(f"NULL {what}"))).otherwise(date_key(day)).cast("int")


def weekday_name_es(day: Column) -> Column:
    """Lower-case Spanish weekday name, with accents."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAYS_ES]), F.dayofweek(day))


def month_name_es(day: Column) -> Column:
    """Lower-case Spanish month name."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTHS_ES]), F.month(day))


def key_to_date(key: int):
    """A yyyymmdd integer as a ``datetime.date``."""
    import datetime

    return datetime.date(key // 10000, key // 100 % 100, key % 100)
