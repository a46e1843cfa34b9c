from collections import Counter, defaultdict

from tessera.llm.shards import deal


def test_slots_have_no_gaps_and_only_the_new_shard_gains(spark):
    rows = [(i, i % 7) for i in range(5000)] + [(3, 3), (3, 3), (None, 1), (None, 1), (None, 2)]
    frame = spark.createDataFrame(rows, "doc_id int, part int")
    before = deal(frame, "doc_id", [1.0] * 8).collect()
    after = deal(frame, "doc_id", [1.0] * 9).collect()
    slots = defaultdict(list)
    for r in before:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(before) == len(rows)
    assert {(r.doc_id, r.grown_shard) for r in before} == {(r.doc_id, r.shard) for r in after}
    moved = sum(r.grown_shard == 8 for r in before)
    assert 400 < moved < 720 and all(480 < len(s) < 780 for s in slots.values())


def test_weights_and_empty_tables(spark):
    frame = spark.range(6000).withColumnRenamed("id", "doc_id")
    sizes = Counter(r.shard for r in deal(frame, "doc_id", [1.0, 2.0, 0.0]).collect())
    assert 1.8 < sizes[1] / sizes[0] < 2.2 and not sizes[2]
    assert deal(frame.limit(0), "doc_id", [1.0]).count() == 0
