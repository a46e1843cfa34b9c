import random

from tessera.llm.line_dedup import drop_repeated_lines


def expected(docs):
    first, cut = {}, {}
    for key, text in sorted(docs):
        lines = (text or "").split("\n")
        for i in range(len(lines) - 2):
            run = tuple(lines[i : i + 3])
            if "".join(run).strip(" "):
                of, at = first.setdefault(run, (key, i))
                if (of, at) != (key, i):
                    cut.setdefault(key, set()).update(range(max(i, at + 3) if of == key else i, i + 3))
    return {k: None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in cut.get(k, ())) for k, t in docs}


def test_later_passages_go_and_first_ones_stay(spark):
    rng = random.Random(3)
    docs = [(i, "\n".join(rng.choice("abcdefgh") for _ in range(rng.randrange(12)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "\n\n\n\n\n"), (63, "a\na\na\na\na\na"), (64, "x\ny\nz"), (65, "x\ny\nz"), (66, "q\nx\ny\nz\nr\n")]
    frame = spark.createDataFrame([(*d, 1, "s") for d in docs], "doc_id int, text string, at int, hash_a string")
    rows = drop_repeated_lines(frame).collect()
    assert {r.doc_id: r.text for r in rows} == expected(docs) and len(rows) == len(docs)
    before = dict(docs)
    for r in rows:
        whole, left = (before[r.doc_id] or "").count("\n") + 1, (r.text or "").count("\n") + 1 if r.text or not r.removed_lines else 0
        assert r.removed_lines == whole - left or not r.text


def test_repeated_rows_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb\nc\nd"), (2, "a\nb\nc")], "doc_id int, text string")
    assert sorted((r.doc_id or 0, r.text) for r in drop_repeated_lines(docs).collect()) == [(0, "a\nb\nc\nd"), (1, ""), (1, ""), (2, "")]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_texts_under_one_key_or_none_are_documents_of_their_own(spark):
    rows = [(1, "a\nb\nc\nd"), (1, "x\ny\nz"), (None, "a\nb\nc"), (None, "p\nq\nr\ns"), (None, "a\nb\nc\nd\ne"), (2, "x\ny\nz\n1")]
    docs = spark.createDataFrame([(*r, "c", "d") for r in rows], "doc_id int, text string, cuts string, doc string")
    found = drop_repeated_lines(docs).collect()
    lines = [line for r in found for line in r.text.split("\n") if line]
    assert sorted(lines) == sorted("abcdexyz1pqrs") and all(r.cuts == "c" and r.doc == "d" for r in found)
