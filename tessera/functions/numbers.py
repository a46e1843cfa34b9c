"""Colombian number text ('1.234.567,89') to exact decimals, on the JVM side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(24,2)"

# An optional '-', digits either plain or grouped in threes by '.', then optionally ',' and more digits.
COLOMBIAN_NUMBER = r"^-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?\z"

# Plain decimal with '.' as the point, as the CSV extracts write amounts.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Plain integer.
PLAIN_INTEGER = r"^-?[0-9]+\z"


def is_colombian_number(text: Column) -> Column:
    """True when ``text`` is a number in Colombian notation; NULL for NULL."""
    return text.rlike(COLOMBIAN_NUMBER)


def colombian_to_decimal(text: Column, strict: bool = True, dtype: str = MONEY) -> Column:
    """Drop every '.', read ',' as the decimal point and round half up to the scale of ``dtype``.

    NULL stays NULL.  With ``strict`` a non-NULL text that is not such a
    number fails the query; otherwise it becomes NULL.
    """
    plain = F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    converted = F.when(text.isNull(), F.lit(None).cast(dtype))
    if strict:
        return converted.when(is_colombian_number(text), plain.cast(dtype)).otherwise(
            F.raise_error(F.concat(F.lit("not a Colombian number: "), text))
        ).cast(dtype)
    return converted.when(is_colombian_number(text), plain.try_cast(dtype)).cast(dtype)


def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL)


def is_plain_integer(text: Column) -> Column:
    return text.rlike(PLAIN_INTEGER)
