"""A Merkle tree over a dataset, and for every record the proof that it belongs to the tree.

Records are leaves.  Within a group, and then over the groups, every sixteen
consecutive nodes are hashed together until one remains.  A proof lists what
stands beside a record on its way to the root, so that whoever holds the root
can check a single record without the others.

Proofs are found by pointer jumping: every inner node starts with the siblings
up to its parent, and each self-join doubles the distance by appending what the
node at the far end has.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.order import in_order
from tessera.operators.joins import join_small
from tessera.operators.ordering import number_in_order
from tessera.session import checkpointed

FAN_OUT = 16
BROADCAST_NODES = 4_000
"""Upper nodes sent to every task at most; each holds about 1 KB for every level above it."""
NODE = ("tree", "level", "place")
STEPS = "array<struct<left:string,right:string>>"


def digest(*columns: Column) -> Column:
    """SHA-256 over the values, each with its length in bytes in front, or ``-`` for NULL."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with its proof."""
    return F.aggregate(proof, leaf, lambda done, step: F.sha2(F.concat(step["left"], done, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof end to end, in the order of the levels."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def prove(leaves: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` (the root of its group), ``root`` and ``proof``, the siblings on each level.

    ``leaf`` holds the records' digests.  Groups are ordered by ``group`` and
    records by ``order``, NULL first; records that are equal there are ordered
    by their digests.  Repeated records are leaves of their own.  A group of one
    record has that record's digest as its root.  Columns named as the results
    are replaced, and an empty table gives none.
    """
    carried = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "proof")]
    rows = checkpointed(leaves.select(F.struct(*[leaves[f"`{c}`"] for c in carried]).alias("row")))
    keys = [F.col(f"row.`{c}`").asc_nulls_first() for c in (group, *order, leaf)]
    placed = in_order(rows, keys).withColumn("group", F.col(f"row.`{group}`"))
    groups = checkpointed(placed.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("n")))
    numbered = number_in_order(groups, ["first"], "tree")
    if not numbered.rows:
        return rows.select("row.*", *[F.lit(None).cast(kind).alias(name) for name, kind in (("subroot", "string"), ("root", "string"), ("proof", STEPS))])
    trees = join_small(groups, numbered.frame, on="first", rows=numbered.rows)
    largest = groups.agg(F.max("n")).first()[0]

    # Level 0 keeps its records beside their digests; one shuffle brings each run together.
    inside = join_small(placed, trees, on="group", rows=numbered.rows, null_safe=True).withColumn("place", F.col("at") - F.col("first"))
    runs = checkpointed(_runs(inside.withColumns({"level": F.lit(0), "digest": F.col(f"row.`{leaf}`")}), "row"))
    edges, tops = _climb(_parents(runs), -(-largest // FAN_OUT))
    subroots = checkpointed(reduce(DataFrame.unionByName, tops))
    to_group = subroots.select(*NODE, F.lit(0).alias("up_tree"), F.lit(0).alias("up_level"), (F.col("tree") - 1).alias("up_place"), F.array().cast(STEPS).alias("steps"))
    above = subroots.select(F.lit(0).alias("tree"), F.lit(0).alias("level"), (F.col("tree") - 1).alias("place"), F.lit(numbered.rows).cast("long").alias("n"), "digest")
    upper_edges, root = _climb(above, numbered.rows)
    proofs = _jump([*edges, to_group, *upper_edges], len(edges) + 1 + len(upper_edges))

    found = runs.join(proofs.where("level = 1 and tree > 0").select("tree", F.col("place").alias("run"), "steps"), ["tree", "run"])
    found = join_small(found, subroots.select("tree", F.col("digest").alias("subroot")), on="tree", rows=numbered.rows)
    one = found.select("*", F.posexplode("members").alias("i", "member"))
    own = F.when(F.col("n") > 1, F.array(_beside("members", "i"))).otherwise(F.array().cast(STEPS))
    top = reduce(DataFrame.unionByName, root).first()["digest"]
    return one.select("member.row.*", "subroot", F.lit(top).alias("root"), F.concat(own, "steps").alias("proof"))


def _runs(nodes: DataFrame, *payload: str) -> DataFrame:
    """Nodes that are hashed together, at most ``FAN_OUT`` in each row."""
    run = F.floor(F.col("place") / FAN_OUT).cast("long")
    return nodes.groupBy("tree", "level", run.alias("run"), "n").agg(
        F.array_sort(F.collect_list(F.struct("place", "digest", *payload)), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("members")
    )


def _parents(runs: DataFrame) -> DataFrame:
    """The node above each run; a tree of a single leaf has that leaf as its top."""
    together = F.when(F.col("n") > 1, F.sha2(F.array_join("members.digest", ""), 256)).otherwise(F.col("members")[0]["digest"])
    return runs.select("tree", (F.col("level") + 1).alias("level"), F.col("run").alias("place"), F.ceil(F.col("n") / FAN_OUT).alias("n"), together.alias("digest"))


def _beside(members: str, i: str) -> Column:
    """The digests left and right of member ``i`` of a run."""
    digests, at = F.col(f"{members}.digest"), F.col(i)
    left, right = F.slice(digests, F.lit(1), at), F.slice(digests, at + 2, F.lit(FAN_OUT))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _climb(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Hash runs level by level: each level's pointers to its parents, and the nodes that have become a tree's top."""
    edges, tops = [], [nodes.where("n = 1")]
    while largest > 1:
        runs = checkpointed(_runs(nodes.where("n > 1")))
        children = runs.select("*", F.posexplode("members").alias("i", "member"))
        edges.append(
            children.select(
                "tree", "level", "member.place", F.col("tree").alias("up_tree"), (F.col("level") + 1).alias("up_level"),
                F.col("run").alias("up_place"), F.array(_beside("members", "i")).alias("steps"),
            )
        )
        nodes, largest = _parents(runs), -(-largest // FAN_OUT)
        tops.append(nodes.where("n = 1"))
    return edges, tops


def _jump(edges: list[DataFrame], depth: int) -> DataFrame:
    """Every inner node with all steps up to the root, in as many joins as ``depth`` has binary digits."""
    pointers, distance = checkpointed(reduce(DataFrame.unionByName, edges)), 1
    while distance < depth:
        # Only nodes this far up can be the end of a pointer.
        ends = pointers.where((F.col("tree") == 0) | (F.col("level") > distance)).select(
            *[F.col(c).alias(f"up_{c}") for c in NODE], *[F.col(f"up_{c}").alias(f"far_{c}") for c in NODE], F.col("steps").alias("further")
        )
        ends = F.broadcast(ends) if ends.count() <= BROADCAST_NODES else ends
        joined = pointers.join(ends, [f"up_{c}" for c in NODE], "left")
        pointers = checkpointed(
            joined.select(
                *NODE, *[F.coalesce(f"far_{c}", f"up_{c}").alias(f"up_{c}") for c in NODE],
                F.when(F.col("further").isNull(), F.col("steps")).otherwise(F.concat("steps", "further")).alias("steps"),
            )
        )
        distance *= 2
    return pointers
