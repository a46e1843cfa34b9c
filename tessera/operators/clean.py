"""Generic cleaning steps: conform names, evolve the schema, patch rows, fill defaults, normalize numbers.

They replace in-place ALTER and UPDATE statements with projections of an
immutable DataFrame, so a whole cleaning sequence fuses into one stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.numbers import MONEY, colombian_to_decimal
from tessera.operators.joins import join_small


def conform_columns(df: DataFrame, rename: Mapping[str, str] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Give columns their model names and drop redundant ones."""
    out = df.withColumnsRenamed(dict(rename or {}))
    return out.drop(*list(drop))


def evolve_schema(df: DataFrame, add: Mapping[str, str] | None = None, retype: Mapping[str, str] | None = None) -> DataFrame:
    """Add nullable columns of the given types and change column types (ANSI casts fail on bad values)."""
    columns = {name: F.lit(None).cast(kind) for name, kind in (add or {}).items()}
    columns.update({name: F.col(name).cast(kind) for name, kind in (retype or {}).items()})
    return df.withColumns(columns)


def patch_rows(df: DataFrame, key: str, patches: Mapping[Any, Mapping[str, Any]]) -> DataFrame:
    """Overwrite attributes of the rows whose ``key`` is in ``patches``; other rows are unchanged."""
    columns = {}
    touched = {c for values in patches.values() for c in values}
    for column in touched:
        expr = None
        for key_value, values in patches.items():
            if column in values:
                condition = F.col(key) == F.lit(key_value)
                value = F.lit(values[column]).cast(df.schema[column].dataType)
                expr = F.when(condition, value) if expr is None else expr.when(condition, value)
        columns[column] = expr.otherwise(F.col(column))
    return df.withColumns(columns)


def patch_from(df: DataFrame, key: str, patches: DataFrame) -> DataFrame:
    """Overwrite attributes of the rows whose ``key`` is in ``patches``, a table of one row for each key.

    A NULL in ``patches`` leaves the value as it is, and so does a missing key.
    """
    columns = [c for c in df.columns if c != key and c in patches.columns]
    new = patches.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns])
    patched = join_small(df, new, on=key, how="left")
    return patched.select(*[F.coalesce(f"_new_{c}", c).cast(df.schema[c].dataType).alias(c) if c in columns else F.col(c) for c in df.columns])


def fill_default(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Give NULLs of ``column`` a default."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(df.schema[column].dataType)))


def normalize_numbers(df: DataFrame, columns: Iterable[str], strict: bool = True, dtype: str = MONEY) -> DataFrame:
    """Convert text columns in Colombian notation to exact decimals.

    Only text columns are accepted: removing every '.' from a value that is
    already numeric would multiply it, so such a column is refused.
    """
    columns = list(columns)
    for c in columns:
        if not isinstance(df.schema[c].dataType, StringType):
            raise TypeError(f"{c} is {df.schema[c].dataType.simpleString()}, not text")
    return df.withColumns({c: colombian_to_decimal(F.col(c), strict, dtype) for c in columns})
