"""The columns that jobs derive from their operators' results, against plain Python; all rows are made up for the tests."""

import base64
import hashlib
import re
import zlib
from collections import Counter

import pytest
import tiktoken

from tessera.llm import byte_pairs, jobs

COMMON = "".join(f"the repeated string number {i} é " for i in range(12))
TEXTS = [None, "", " ", "?!", "One  two\tthree", "One two three", "ONE TWO THREE", "漢字 and é", COMMON, "a" + COMMON + "b", COMMON + "c",
         " ".join(f"w{i}" for i in range(40)), "x " + " ".join(f"W{i}" for i in range(5, 25)) + " y", "One two three"]
ITEMS = [(10, " ".join(f"w{i}" for i in range(30))), (9, " ".join(f"w{i}" for i in range(12, 40))), (2, "two three"), (3, None), (4, "?")]
PAGES = [None, "", "no scheme", "http://", "HTTP://Example.COM/en/a?b", "https://www.example.com/en/", "https://a.www.example.com/en/x#y",
         "http://example.com/EN/", "http://notexample.com/en/", "http://b.net/es/1", "http://net/fr/", "http://b.net/fr", "ftp://x.org?/en/", "x://com"]


def sha(value):
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture()
def folder(spark, scratch):
    docs = [(i, t, "s", "en", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, u, "") for i, u in enumerate(PAGES)], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    return scratch


def rows(frame, *columns):
    return {r[0]: tuple(r[1:]) for r in frame.select(*columns).collect()}


def test_pages_are_judged_by_the_longest_rule(spark, folder):
    def judge(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
        fit = [(len(h + p), h + p, v) for h, p, v in jobs.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, *(max(fit)[1:] if fit else (None,))

    got = rows(jobs.page_verdicts(spark, folder), "page_id", "host", "path", "rule", "verdict")
    for i, url in enumerate(PAGES):
        expected = judge(url)
        assert got[i][: len(expected)] == expected
        assert got[i][3] in ("allow", "block")


def test_leaks_name_their_items(spark, folder):
    def find(text):
        own, hit, found = words(text), set(), set()
        for key, item in ITEMS:
            wanted = words(item)
            size = min(10, len(wanted))
            for i in range(len(wanted) - size + 1 if size else 0):
                for j in range(len(own) - size + 1):
                    if own[j : j + size] == wanted[i : i + size]:
                        hit.update(range(j, j + size))
                        found.add(str(key))
        return len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)

    got = rows(jobs.benchmark_leaks(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == {i: find(t) for i, t in enumerate(TEXTS)}


def test_token_digests(spark, folder):
    letters = [bytes([i]) for i in range(256)] + [b"th", b"the", b" the"]
    with open(f"{folder}/{jobs.VOCABULARY}", "w") as file:
        file.writelines(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(letters))
    encoder = tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT, mergeable_ranks={t: i for i, t in enumerate(letters)}, special_tokens={})
    tokens = [encoder.encode_ordinary(t or "") for t in TEXTS]
    got = rows(jobs.token_round_trip(spark, folder, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert got == {i: (len(t), sha(",".join(map(str, t))), sha(TEXTS[i] or "")) for i, t in enumerate(tokens)}


def test_what_is_left_without_repeated_strings(spark, folder):
    data = [(t or "").encode() for t in TEXTS]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    expected = {}
    for key, d in enumerate(data):
        gone = {j for i in range(len(d) - 199) if seen[d[i : i + 200]] > 1 for j in range(i, i + 200)}
        expected[key] = len(d), len(gone), sum(i - 1 not in gone for i in gone), sha(bytes(b for i, b in enumerate(d) if i not in gone))
    assert any(removed for _, removed, _, _ in expected.values())
    assert rows(jobs.documents_without_repeated_strings(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_shards_have_gapless_slots_and_only_lose_rows_to_a_new_one(spark, folder):
    got = jobs.document_shards(spark, folder).collect()
    data = [(t or "").encode() for t in TEXTS]
    assert {r.doc_id: (r["size"], r.text_crc32, r.law) for r in got} == {i: (len(d) + 16, zlib.crc32(d), "key") for i, d in enumerate(data)}
    assert all(0 <= r.shard < jobs.SHARDS and r.grown_shard in (r.shard, jobs.SHARDS) for r in got)
    sizes = Counter(r.shard for r in got)
    assert sorted((r.shard, r.slot) for r in got) == sorted((shard, slot) for shard, n in sizes.items() for slot in range(n))


def test_equal_texts_keep_the_smallest_key(spark, folder):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    expected = {i: (plain.index(t), plain.count(t), plain.index(t) == i, sha(t)) for i, t in enumerate(plain)}
    assert rows(jobs.document_copies(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def test_held_out_documents_are_marked(spark, folder):
    got = rows(jobs.document_languages(spark, folder), "doc_id", "held_out", "lang_pred", "score")
    assert {i: held for i, (held, _, _) in got.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(TEXTS))}
    assert {i for i, (_, lang, _) in got.items() if lang == "und"} == {i for i, t in enumerate(TEXTS) if not re.search(r"[^\W\d_]", t or "")}
    assert all(0 <= score <= 1 for _, _, score in got.values())
