import random

import corpus_pipeline
from tests.llm.test_language import sentence


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    rng = random.Random(8)  # invented words
    word = lambda: "".join(rng.choice(["th", "er", "ing", "on", "and"]) for _ in range(rng.randint(1, 4)))
    passage = lambda n: " ".join(word() for _ in range(n))
    shared = "\n".join(passage(20) for _ in range(4))
    leak, base = passage(30), passage(200)
    texts = [passage(150) for _ in range(20)]
    texts += ["12 34", None, shared + "\n" + passage(50), passage(60) + "\n" + shared, base, base + " more", passage(40) + " " + leak, shared]
    docs = [(i, t, "en" if i % 3 else None, "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = {r.doc_id: r.text for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(rows) == {*range(20), 22, 23, 24}
    assert rows[22] == texts[22] and rows[23] == texts[23].split("\n")[0] and all(rows[i] == texts[i] for i in range(20))


def test_documents_without_a_key_of_their_own_stay(spark):
    text = {name: " ".join(f"{name}{i}" for i in range(30)) for name in "abcd"}
    rows = [(1, text["a"]), (1, text["b"]), (1, text["b"]), (2, text["a"]), (None, text["c"]), (None, text["d"]), (None, text["d"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, text["a"]), (1, text["b"]), (None, text["c"]), (None, text["d"])], key=repr)


def test_documents_stay_when_none_names_its_language(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, "12", None), (3, None, None), (4, "я", None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1, 4]
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_languages_are_filled_in_and_unknown_ones_go(spark):
    rng = random.Random(3)  # invented words
    rows = [(i, language := ["en", "de", "fr"][i % 3], sentence(rng, language), None if i >= 300 else language) for i in range(360)]
    rows += [(i, "xx", sentence(rng, "xx"), None) for i in range(360, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, true string, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert all(r.lang == r.true for r in kept)
    assert {r.doc_id for r in kept} >= set(range(300)) and sum(r.doc_id >= 300 for r in kept) >= 55


def test_short_benchmark_items_take_only_documents_that_they_make_up(spark, scratch):
    items = ["Yes", "forty two", "no no", "one two three four five six seven eight nine ten eleven", *"abcdef"]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stay = ["yes, this text only has the word", "a b c d e f a b c d e f yes", "forty two is half", "yes forty two no no", "no no no is not most", None, ""]
    go = ["yes", "Yes! yes, it", "forty two then", "no no no or so", "x " * 50 + items[3][:-7]]
    docs = spark.createDataFrame(list(enumerate(stay + go)), "doc_id long, text string").coalesce(1)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()
    assert sorted(r.doc_id for r in kept) == list(range(len(stay)))
