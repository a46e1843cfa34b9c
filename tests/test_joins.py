"""Size-checked joins and key restrictions take the same rows on both of their paths."""

from tessera.operators import joins


def test_restrict_to_same_rows_with_list_and_with_join(spark):
    rows = [(i, f"k{i % 7}" if i % 11 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "n int, k string")
    keys = spark.createDataFrame([("k1",), ("k3",), (None,)], "k string")
    for keep in (True, False):
        listed = sorted(map(tuple, joins.restrict_to(df, keys, "k", keep=keep).collect()), key=repr)
        joined = sorted(map(tuple, joins.restrict_to(df, keys, "k", keep=keep, limit=1).collect()), key=repr)
        assert listed == joined
    kept = {r["k"] for r in joins.restrict_to(df, keys, "k").collect()}
    assert kept == {"k1", "k3"}
    dropped = {r["k"] for r in joins.restrict_to(df, keys, "k", keep=False).collect()}
    assert "k1" not in dropped and None in dropped


def test_join_small_null_safe_matches_nulls(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "g string, v int")
    right = spark.createDataFrame([(None, "x"), ("a", "y")], "g string, w string")
    got = sorted(map(tuple, joins.join_small(left, right, on="g", how="left", null_safe=True).collect()), key=repr)
    assert got == sorted([(None, 1, "x"), ("a", 2, "y")], key=repr)
