"""Joins against small tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import broadcast_row_limit


def small_enough(df: DataFrame, rows: int | None = None) -> bool:
    """Whether ``df`` may be broadcast: its known or counted rows are within the session bound.

    Counting stops one row past the bound, so the check never scans more of
    a large table than it has to.
    """
    limit = broadcast_row_limit(df.sparkSession)
    if rows is None:
        rows = df.limit(limit + 1).count()
    return rows <= limit


def join_small(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    rows: int | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``left`` to ``right`` on named columns, broadcasting ``right`` when it is proven small.

    Beyond the bound the join is left to a shuffle join, where adaptive
    execution splits skewed keys.  With ``null_safe`` NULL keys match each
    other; the output keeps ``left``'s key columns.
    """
    keys = [on] if isinstance(on, str) else list(on)
    side = F.broadcast(right) if small_enough(right, rows) else right
    if not null_safe:
        return left.join(side, keys, how)
    renamed = side.select(
        *[F.col(c).alias(f"_tessera_r_{c}") for c in keys], *[c for c in right.columns if c not in keys]
    )
    condition = None
    for c in keys:
        term = left[c].eqNullSafe(renamed[f"_tessera_r_{c}"])
        condition = term if condition is None else condition & term
    return left.join(renamed, condition, how).drop(*[f"_tessera_r_{c}" for c in keys])


IN_LIST_LIMIT = 10_000


def restrict_to(df: DataFrame, keys: DataFrame, column: str, keep: bool = True, limit: int = IN_LIST_LIMIT) -> DataFrame:
    """Rows of ``df`` whose ``column`` is (or, with ``keep=False``, is not) among ``keys``' values.

    When the distinct values are at most ``limit`` they become a literal
    ``IN`` list, which prunes partitions of a partitioned table and reaches
    Parquet as a pushed filter; otherwise a semi- or anti-join is used.
    NULL values never match.
    """
    values = keys.select(column).where(F.col(column).isNotNull()).distinct().limit(limit + 1).collect()
    if len(values) <= limit:
        condition = F.col(column).isin([row[0] for row in values])
        return df.where(condition) if keep else df.where(~condition | F.col(column).isNull())
    joined = join_small(df, keys.select(column).distinct(), on=column, how="left_semi" if keep else "left_anti")
    return joined.select(*df.columns)
