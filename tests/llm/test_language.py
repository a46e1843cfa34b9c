import random
import tracemalloc

import numpy as np

from tessera.llm.language import BUCKETS, features, fit_languages, fit_languages_and_bound, tell_languages

SYLLABLES = {"en": "th er on an the and ing", "de": "sch ein ung der keit ü ge", "fr": "eau ou é ment la que ê", "xx": "кра зо ми ла"}


def sentence(rng, language, n=40):
    parts = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(1)  # invented words
    rows = [(i, language := rng.choice(list(SYLLABLES)), sentence(rng, language)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id int, lang string, text string")
    model = fit_languages(docs.where("doc_id % 5 <> 0"), sample=60)
    found = tell_languages(docs.where("doc_id % 5 = 0"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found) and all(0 <= r.score <= 1 for r in found)

    odd = [(1, None), (2, ""), (3, "12 .,"), (4, "é"), (5, sentence(rng, "de", 600_000)), (6, "12 th the")]
    told = {r.doc_id: r for r in tell_languages(spark.createDataFrame([(*o, 1) for o in odd], "doc_id int, text string, score int"), model).collect()}
    assert [told[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and told[1].score == 0
    assert told[4].lang_pred != "und" and told[5].lang_pred == "de" and told[6].lang_pred == "en"
    assert tell_languages(docs.limit(0), model).count() == 0


def test_one_language_and_none(spark):
    docs = spark.createDataFrame([(1, "en", "the thing"), (2, None, "x"), (None, "en", None)], "doc_id int, lang string, text string")
    model = fit_languages(docs)
    assert {r.lang_pred for r in tell_languages(docs.dropna(subset="text"), model).collect()} == {"en"}
    for unlabelled in (docs.where("lang is null"), docs.limit(0)):
        told = tell_languages(docs, fit_languages(unlabelled)).collect()
        assert [(r.lang_pred, r.score) for r in told] == [("und", 0.0)] * 3


def test_texts_beyond_the_first_sample_count(spark):
    rng = random.Random(4)  # invented words
    rows = [(i, language := ["en", "de"][i % 2], sentence(rng, language)) for i in range(800)]
    # A second kind of German, too rare for a sample of a few texts to hold much of it.
    rows += [(i, "de", sentence(rng, "fr")) for i in range(800, 840)]
    docs = spark.createDataFrame(rows, "doc_id int, lang string, text string")
    model, bound = fit_languages_and_bound(docs, sample=10)
    found = tell_languages(docs, model)
    assert found.where("lang <> lang_pred").count() == 0
    misfits = found.where(f"score < {bound}").count()
    assert 0 < bound < 1 and misfits <= 0.02 * len(rows)


def test_counting_letters_takes_little_more_than_the_counts():
    data, offsets = np.tile(np.arange(60, 124, dtype=np.uint8), 16_000), np.arange(257) * 4000
    tracemalloc.start()
    found = features(data, offsets)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.shape == (256, BUCKETS) and np.allclose((found**2).sum(axis=1), 1)
    assert most < 3 * 8 * found.size
