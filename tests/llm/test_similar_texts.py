import random
import re

import pytest

from tessera.llm import similar_texts
from tessera.llm.similar_texts import connect, link_similar


def sequences(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(docs, similarity):
    sets = [sequences(t) for _, t in docs]
    root, links = list(range(len(docs))), [0] * len(docs)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= similarity * len(a | b):
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(docs):
        least[find(i)] = min(least.get(find(i), key), key)
    return {key: (least[find(i)], links[i]) for i, (key, _) in enumerate(docs)}


def corpus(seed):
    rng = random.Random(seed)
    common = "this line stands in every single document of the corpus as it is"
    docs = []
    for _ in range(40):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.choice([3, 30, 200]))]
        for _ in range(rng.choice([1, 1, 2, 12])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                text[rng.randrange(len(text))] = f"X{rng.randrange(900)}"
            docs.append(" ".join(text) + rng.choice(["", "", ". " + common]))
    docs += [None, "", "?!", "one", "One!", "a a a a a a a", "a a a a a", common, common]
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("seed, bucket", [(1, 500), (2, 5), (3, 2)])
def test_links_and_classes_equal_comparing_all_pairs(spark, monkeypatch, seed, bucket):
    """With small buckets the recursion splits, and what stays together is compared in tiles."""
    monkeypatch.setattr(similar_texts, "BUCKET", bucket)
    docs = corpus(seed)
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id int, text string, size int, leaf string").repartition(3)
    got = {r.doc_id: (r.class_id, r.n_links) for r in link_similar(frame, recall=1 - 1e-9).collect()}
    assert got == expected(docs, 0.8)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a b"), (3, "c")], "doc_id int, text string")
    rows = sorted(((r.doc_id or 0, r.class_id, r.n_links) for r in link_similar(docs).collect()))
    assert rows == [(0, 2, 2), (2, 2, 2), (2, 2, 2), (3, 3, 0)]
    assert link_similar(docs.limit(0)).count() == 0


def test_long_chains_are_connected(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (102, 101), (7, 7)]
    random.Random(4).shuffle(edges)
    roots = {r.node: r.root for r in connect(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), **dict.fromkeys((100, 101, 102), 100)}


@pytest.mark.parametrize("shared", [0, 60])
def test_pairs_just_at_the_threshold_are_found_with_the_default_recall(spark, shared):
    """Of 100 sequences, each pair shares exactly 80; with ``shared``, all texts begin with one long notice, so that buckets are split."""
    pairs, notice = 2000, [f"n{i}" for i in range(shared)]
    docs = []
    for pair in range(pairs):
        common = notice + [f"c{pair}x{i}" for i in range(84 - shared)]
        docs += [(2 * pair + side, " ".join(common + [f"{side}e{pair}x{i}" for i in range(10)])) for side in (0, 1)]
    assert len(sequences(docs[0][1]) & sequences(docs[1][1])) * 10 == 8 * len(sequences(docs[0][1]) | sequences(docs[1][1]))
    found = link_similar(spark.createDataFrame(docs, "doc_id int, text string").repartition(8)).where("n_links = 1 and class_id = doc_id - doc_id % 2")
    assert found.count() >= 2 * pairs * 0.999
