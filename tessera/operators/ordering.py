"""Numbering distinct values in sort order without moving them to one task.

A global ``row_number()`` or ``dense_rank()`` window without a partition runs
on a single task.  Here the distinct values are range-partitioned and sorted,
checkpointed so the partitions are fixed, counted per partition (one small
number per partition) and numbered inside each partition from that
partition's offset.  The result depends only on the set of values, never on
row order, repeats or the input's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import join_small
from tessera.session import checkpointed

_PART = "_tessera_part"
_LOCAL = "_tessera_local"
_OFFSET = "_tessera_offset"


class Numbered(NamedTuple):
    frame: DataFrame
    rows: int


def _order(columns: Sequence[str], descending: bool | Sequence[bool]) -> list[Column]:
    flags = [descending] * len(columns) if isinstance(descending, bool) else list(descending)
    return [F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_last() for c, d in zip(columns, flags)]


def number_in_order(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    descending: bool | Sequence[bool] = False,
) -> Numbered:
    """Distinct combinations of ``columns`` numbered 1, 2, ... in sort order, NULLs last.

    Returns the numbered distinct values and their count.
    """
    columns = list(columns)
    order = _order(columns, descending)
    spark = df.sparkSession
    ranged = checkpointed(df.select(*columns).distinct().repartitionByRange(*order).sortWithinPartitions(*order))
    ranged = ranged.withColumn(_PART, F.spark_partition_id())
    sizes = ranged.groupBy(_PART).count().collect()  # one row per partition
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r[_PART]):
        offsets.append((row[_PART], running))
        running += row["count"]
    offset_frame = spark.createDataFrame(offsets, f"{_PART} int, {_OFFSET} long")
    local = ranged.withColumn(_LOCAL, F.row_number().over(Window.partitionBy(_PART).orderBy(*order)))
    numbered = join_small(local, offset_frame, on=_PART, rows=len(offsets)).select(
        *columns, (F.col(_OFFSET) + F.col(_LOCAL)).cast("int").alias(key)
    )
    return Numbered(numbered, running)


BOUNDS = 127


def number_by_bounds(values: DataFrame, columns: Sequence[str], key: str) -> Numbered:
    """``number_in_order`` for distinct ``values`` without storing anything.

    A sample of the values, those with the least hashes, divides them into
    ranges that are counted and then numbered each on its own.  Which range a
    value falls in depends on the value alone, so the numbers stay the same
    when Spark computes some of them again.  The values are read several times.
    """
    columns = list(columns)
    place = F.struct(*[part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])  # NULLs last
    sample = values.select(place.alias("bound")).orderBy(F.xxhash64("bound"), "bound").limit(BOUNDS)
    bounds, kind = sample.agg(F.to_json(F.collect_list("bound"))).first()[0], sample.agg(F.collect_list("bound")).schema[0].dataType
    passed = F.size(F.filter(F.from_json(F.lit(bounds), kind), lambda bound: bound <= place))
    ranged = values.select(*columns, passed.alias(_PART))
    sizes = {row[_PART]: row["count"] for row in ranged.groupBy(_PART).count().collect()}  # one row per range
    offsets = [0, *accumulate(sizes.get(part, 0) for part in range(BOUNDS + 1))]
    local = F.row_number().over(Window.partitionBy(_PART).orderBy(*_order(columns, False)))
    offset = F.get(F.array(*[F.lit(n) for n in offsets]), F.col(_PART))
    return Numbered(ranged.withColumn(_LOCAL, local).select(*columns, (offset + F.col(_LOCAL)).cast("int").alias(key)), offsets[-1])


def dense_rank(
    df: DataFrame,
    value: str,
    rank: str = "rank",
    partition_by: Sequence[str] = (),
    descending: bool = True,
) -> DataFrame:
    """``df`` with a dense rank of ``value`` within ``partition_by`` groups; NULL values get a NULL rank.

    Equal values share a rank and the next value gets the next integer.  The
    ranking runs over distinct (group, value) pairs with ``number_in_order``,
    so neither a large group nor the whole table lands on one task.
    """
    groups = list(partition_by)
    present = df.where(F.col(value).isNotNull()).select(*groups, value)
    numbered = number_in_order(present, [*groups, value], "_tessera_position", [False] * len(groups) + [descending])
    positions = numbered.frame
    if groups:
        starts = positions.groupBy(*groups).agg(F.min("_tessera_position").alias("_tessera_start"))
        positions = join_small(positions, starts, on=groups, null_safe=True).select(
            *groups, value, (F.col("_tessera_position") - F.col("_tessera_start") + 1).alias(rank)
        )
    else:
        positions = positions.withColumnRenamed("_tessera_position", rank)
    ranks = positions.select(*groups, value, F.col(rank).cast("int").alias(rank))
    joined = join_small(df, ranks, on=[*groups, value], how="left", rows=numbered.rows, null_safe=True)
    return joined.select(*df.columns, rank)
