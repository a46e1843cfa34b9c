"""Numbering all rows in sort order, repeated ones too, without moving them to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import join_small
from tessera.session import checkpointed

ROW_BITS = 33
"""Of a row's number from ``monotonically_increasing_id``, those that count within its partition."""


def in_order(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """``df`` sorted by ``keys``, with each row's position from 0 as ``at``.

    ``df`` should be a stored table: rows that are equal in ``keys`` are
    ordered as they come, which also splits a value that many rows share.
    """
    tied = df.withColumn("_row", F.monotonically_increasing_id())
    order = [*keys, F.col("_row")]
    ranged = checkpointed(tied.repartitionByRange(*order).sortWithinPartitions(*order).drop("_row"))
    numbered = ranged.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", ROW_BITS))
    starts, done = [], 0
    for part, size in sorted(map(tuple, numbered.groupBy("_part").count().collect())):  # one row per partition
        starts.append((part, done - (part << ROW_BITS)))
        done += size
    offsets = df.sparkSession.createDataFrame(starts, "_part long, _start long")
    return join_small(numbered, offsets, on="_part", rows=len(starts)).withColumn("at", F.col("_row") + F.col("_start")).drop("_row", "_part", "_start")
