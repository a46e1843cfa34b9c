"""Deal records into weighted shards so that a change of the shard count moves few of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Rendezvous hashing: the shard whose score for ``key`` is highest.

    A shard's score depends on the key, the shard's number and its weight
    alone, so a new shard takes over only the keys for which it wins, and no
    key moves between the others.
    """
    scores = []
    for shard, weight in enumerate(weights):
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        scores.append(F.struct((F.lit(-float(weight)) / F.ln(unit)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"]


def deal(records: DataFrame, key: str, weights: Sequence[float], new_weight: float = 1.0) -> DataFrame:
    """``records`` with their shard, their place in it, and their shard once one more is added.

    Adds ``shard``, ``grown_shard`` (with a further shard of ``new_weight``)
    and ``slot``, which counts the rows of each shard from 0 without gaps,
    replacing columns of those names.  Rows with equal keys share a shard, and
    so do all rows with a NULL key; repeated rows get a slot each.

    Slots are given out in two steps, because a shard may be too large for one
    task: rows are numbered within the hash groups of a shard, and each group
    starts where the one before it ends.
    """
    taken = {"shard", "grown_shard", "slot"}
    own = records.select(*[records[f"`{c}`"] for c in records.columns if c.lower() not in taken or c == key])
    groups = max(16, 4 * int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")) // len(weights))
    spread = F.pmod(F.xxhash64(*[own[f"`{c}`"] for c in own.columns]), F.lit(groups))
    dealt = checkpointed(
        own.select(
            F.struct(*[own[f"`{c}`"] for c in own.columns if c.lower() not in taken]).alias("record"),
            shard_of(own[key], weights).alias("shard"),
            shard_of(own[key], [*weights, new_weight]).alias("grown_shard"),
            spread.alias("part"),
        )
    )
    sizes = dealt.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("record"))
    numbered = dealt.withColumn("place", inside - 1).join(F.broadcast(starts), ["shard", "part"])
    return numbered.select("record.*", "shard", "grown_shard", (F.col("start") + F.col("place")).alias("slot"))
