"""Distributed numbering and dense ranks against brute force."""

import random


from tessera.operators.ordering import dense_rank, number_by_bounds, number_in_order


def test_number_in_order_matches_sorted_distinct(spark):
    rng = random.Random(7)
    alphabet = ["a", "b", "Z", "Á", "Á", " ", " ", "ñ"]
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 4))) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v string").repartition(13)
    numbered = number_in_order(df, ["v"], "k")
    got = {r["v"]: r["k"] for r in numbered.frame.collect()}
    distinct = sorted({v for v in values}, key=lambda s: s.encode("utf-8"))
    expected = {v: i + 1 for i, v in enumerate(distinct)}
    expected[None] = len(distinct) + 1
    assert got == expected
    assert numbered.rows == len(expected)


def test_keys_ignore_row_order_and_partitioning(spark):
    rows = [(f"name {i % 97}",) for i in range(2000)]
    first = number_in_order(spark.createDataFrame(rows, "v string").repartition(3), ["v"], "k").frame
    shuffled = rows[:]
    random.Random(1).shuffle(shuffled)
    second = number_in_order(spark.createDataFrame(shuffled, "v string").repartition(11), ["v"], "k").frame
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_numbering_without_storing_equals_numbering_in_order(spark):
    rng = random.Random(8)
    pick = lambda: rng.choice([None, "", "a", "Z", "ñ", "\U0001f600", "zz"])
    rows = [(rng.choice([None, 1, 2]), pick() if rng.random() < 0.1 else f"{pick()}{rng.randrange(400)}") for _ in range(3000)]
    for df in (spark.createDataFrame(rows, "n int, v string"), spark.createDataFrame(rows[:1], "n int, v string"), spark.createDataFrame([], "n int, v string")):
        expected, got = number_in_order(df, ["n", "v"], "k"), number_by_bounds(df.distinct(), ["n", "v"], "k")
        assert got.rows == expected.rows
        assert set(map(tuple, got.frame.collect())) == set(map(tuple, expected.frame.collect()))


def _brute_dense_rank(rows):
    """Dense rank of value descending within group; NULL value gets NULL."""
    out = []
    for g, v in rows:
        if v is None:
            out.append((g, v, None))
            continue
        higher = {w for h, w in rows if h == g and w is not None and w > v}
        out.append((g, v, len(higher) + 1))
    return sorted(out, key=repr)


def test_dense_rank_within_groups_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", None]), rng.choice([None, 0.5, 0.25, 0.25, 1.0, 0.0, -0.1])) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    ranked = dense_rank(df, "v", "r", partition_by=["g"])
    got = sorted([tuple(r) for r in ranked.select("g", "v", "r").collect()], key=repr)
    assert got == _brute_dense_rank(rows)


def test_dense_rank_without_groups(spark):
    rows = [("A", 0.2), ("B", 0.2), ("C", 0.05), ("D", 0.0), ("E", None), ("F", None)]
    ranked = dense_rank(spark.createDataFrame(rows, "n string, v double"), "v", "r")
    assert {r["n"]: r["r"] for r in ranked.collect()} == {"A": 1, "B": 1, "C": 2, "D": 3, "E": None, "F": None}
