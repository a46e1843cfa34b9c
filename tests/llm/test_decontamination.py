import random
import re

from tessera.llm.decontamination import find_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for key, item in items:
        wanted = words(item)
        size = min(10, len(wanted))
        for i in range(len(wanted) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == wanted[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(key))
    return len(own), len(hit), sorted(found)


def cases():
    rng = random.Random(5)
    pick = lambda n: [rng.choice("alpha Beta gämma d 12 e f g h i j k".split()) for _ in range(n)]
    items = [(i, " ".join(pick(rng.choice([3, 9, 10, 11, 30])))) for i in range(12)]
    items += [(0, items[0][1]), (99, items[1][1]), (100, None), (101, ""), (102, "?!")]
    docs = []
    for i in range(60):
        passage = items[rng.randrange(12)][1].split()
        cut = passage[rng.randrange(3) : len(passage) - rng.randrange(3)]
        docs.append((i, ", ".join(pick(rng.randrange(40)) + cut + pick(rng.randrange(40)))))
    return docs + [(60, None), (61, ""), (62, "."), (62, "."), (None, items[4][1].upper()), (63, "x " * 50_000 + items[5][1])], items


def test_hits_equal_a_search_of_every_window(spark):
    docs, items = cases()
    frame = spark.createDataFrame([(*d, 7) for d in docs], "doc_id int, text string, N_HIT int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for block_bytes in (1 << 20, 100):
        found = find_leaks(frame, benchmark, block_bytes=block_bytes).collect()
        got = sorted((r.text or "", r.n_words, r.n_hit, r.hit_items) for r in found)
        assert got == sorted((t or "", *expected(t, items)) for _, t in docs)
        assert all(r.n_hit == len({i for s in r.hit_spans for i in range(s.first, s.last + 1)}) for r in found)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert find_leaks(docs.limit(0), items).count() == 0
    assert find_leaks(docs, items.limit(0)).first().n_hit == 0
