import random
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken

from tessera.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    tokens = [bytes([i]) for i in range(256)] + [b"th", b"the", b" the", b"in", b"ing", b"  ", b"\n\n", "é".encode(), b"'s", b"aa", b"aaaa"]
    return {t: i for i, t in enumerate(tokens)}


def cases():
    rng = random.Random(2)
    alphabet = ["the", "thing", " ", "  ", "\n", "\t", "'s", "'", "é", "12", "漢字", "!?", "\u00a0", "\x1c", "\x85", "\u2028", "\x00", "😀", "a", "e\u0301"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(300)]
    return [None, "", " ", "\n\n", "a" * 3000, "the thing " * 30_000, *texts, *texts[:5]]


def test_tokens_equal_those_of_each_whole_text(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "DICTIONARY_BYTES", 500)
    texts = cases()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, payload string").repartition(3, "doc_id")
    encoder = tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    assert {r.doc_id: r.tokens for r in rows} == {i: encoder.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in rows) and len(rows) == len(texts)


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).count() == 0


def test_blocks_whose_words_run_together_alike_stay_apart(spark, ranks):
    docs = spark.createDataFrame([(0, "a"), (0, "b"), (1, "ab"), (1, "ab")], "part int, text string").repartitionByRange(2, "part")
    assert docs.rdd.getNumPartitions() == 2
    assert {(r.text, bytes(r.decoded)) for r in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()} == {("a", b"a"), ("b", b"b"), ("ab", b"ab")}


def test_only_one_dictionary_is_held_at_a_time(monkeypatch):
    monkeypatch.setattr(byte_pairs, "DICTIONARY_BYTES", 400_000)
    texts = [" ".join(f"{chr(97 + i)}{n:x}" for n in range(j, 50_000, 20)) for i in range(5) for j in range(20)]

    def peak(texts):
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        tracemalloc.start()
        found = sum(1 for _ in byte_pairs._words(byte_pairs.SPLIT, 4)(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return found, most

    (one, least), (all_of_them, most) = peak(texts[:20]), peak(texts)
    assert one == 1 and all_of_them >= 4 and most < 1.3 * least
