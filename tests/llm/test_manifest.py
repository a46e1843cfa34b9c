import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest

SCHEMA = "doc_id int, source string, text string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root over nodes, and for each node the siblings of every level, hashed level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 16 * 16
            paths[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 16])))
            at[i] = place // 16
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    groups = defaultdict(list)
    for doc_id, source, text, _ in rows:
        groups[source].append((doc_id, record(doc_id, source, text)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    found, tops = [], []
    for name in names:
        members = sorted(groups[name], key=lambda m: (m[0] is not None, m[0] or 0, m[1]))
        top, paths = climb([leaf for _, leaf in members])
        tops.append(top)
        found.append([(doc_id, name, leaf, top, path) for (doc_id, leaf), path in zip(members, paths, strict=True)])
    root, upper = climb(tops)
    return sorted(((*member[:4], root, (*member[4], *path)) for members, path in zip(found, upper, strict=True) for member in members), key=repr)


def rows_of(sizes, seed=1):
    rng = random.Random(seed)
    rows = [(i, source, f"text {rng.random()} é", "x") for source, size in sizes.items() for i in range(size)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "rows",
    [
        rows_of({"b": 1}),
        rows_of({"b": 16, None: 1, "": 17, "é": 2}),
        rows_of({"hot": 700, "a": 257, **{f"s{i}": 1 for i in range(20)}}),
        [*rows_of({"b": 3}), *rows_of({"b": 3}), (None, "b", None, None), (None, "b", None, None), (None, None, "", None)],
    ],
)
def test_proofs_equal_a_plain_tree(spark, rows, monkeypatch):
    monkeypatch.setattr(manifest, "BROADCAST_NODES", 10)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = docs.withColumn("leaf", manifest.digest(F.col("doc_id"), F.col("source"), F.col("text")))
    proved = manifest.prove(leaves, "source", ["doc_id"])
    assert proved.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "proof"]
    found = proved.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).withColumn("beside", manifest.siblings(F.col("proof"))).collect()
    assert sorted(((r.doc_id, r.source, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found), key=repr) == expected(rows)
    assert all(r.folded == r.root and r.beside == "".join(a + b for a, b in r.proof) for r in found)


def test_changed_record_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame(rows_of({"a": 40, "b": 3}), SCHEMA)
    leaves = docs.withColumn("leaf", manifest.digest(F.col("doc_id"), F.col("text")))
    changed = manifest.fold(manifest.digest(F.col("doc_id"), F.upper("text")), F.col("proof"))
    assert manifest.prove(leaves, "source", ["doc_id"]).where(changed == F.col("root")).count() == 0


def test_empty_table(spark):
    leaves = spark.createDataFrame([], "doc_id int, source string, leaf string")
    proved = manifest.prove(leaves, "source", ["doc_id"])
    assert proved.count() == 0 and proved.columns == ["doc_id", "source", "leaf", "subroot", "root", "proof"]
