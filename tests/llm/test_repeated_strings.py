import random
from collections import Counter

import pytest

from tessera.llm import texts
from tessera.llm.repeated_strings import COVER, PERIOD, remove_repeated_strings


def expected(docs, length):
    data = [(t or "").encode() for _, t in docs]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for (key, _), d in zip(docs, data, strict=True):
        gone = {j for i in range(len(d) - length + 1) if seen[d[i : i + length]] > 1 for j in range(i, i + length)}
        spans = sum(i - 1 not in gone for i in gone)
        result.append((key, bytes(b for i, b in enumerate(d) if i not in gone), len(d), len(gone), spans))
    return sorted(result, key=str)


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(1, 9)))
    passages = ["".join(word() for _ in range(rng.randint(2, 40))) for _ in range(12)]
    docs = []
    for i in range(150):
        text = "".join(rng.choice(passages) if rng.random() < 0.4 else word() for _ in range(rng.randint(0, 8)))
        at = rng.randrange(len(text) + 1)
        docs.append((i, text[:at] + rng.choice(["", "X", "é"]) + text[at:]))
    return docs + [(150, None), (151, ""), (152, "a" * 300), (153, "ab" * 200), (None, docs[3][1]), (3, docs[3][1]), (154, "a" * 21)]


@pytest.mark.parametrize("seed, length, period, cover", [(1, 20, 13, (0, 1, 3, 9)), (2, 20, 7, (1, 2, 4)), (3, 25, 1, (0,)), (4, 200, PERIOD, COVER)])
def test_removed_bytes_equal_a_search_of_every_string(spark, monkeypatch, seed, length, period, cover):
    monkeypatch.setattr(texts, "BLOCK_BYTES", 1000)
    docs = corpus(seed)
    frame = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id int, text string, kept string").repartition(3, "doc_id")
    rows = remove_repeated_strings(frame, length=length, period=period, cover=cover).collect()
    got = sorted([(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows], key=str)
    assert got == expected(docs, length)


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id int, text string")).count() == 0
