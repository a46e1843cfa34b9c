import hashlib
import re

import numpy as np
import pytest

from tessera.llm import exact_copies


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


TEXTS = ["a b", "a  b", "a\n\tb", "ab", " ab", "", None, "\n", " ", "é" * 40_000, "é" * 40_000, "é" * 39_999 + "e", "a\u00a0b", "b a", "a b"]


@pytest.mark.parametrize("primes", [exact_copies.PRIMES, (3, 2)])
def test_copies_equal_grouping_by_text(spark, primes):
    """With tiny moduli unequal texts share fingerprints, and must still come apart."""
    rows = [(i // 2 if i > 12 else i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "ab", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, part string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_copies.find_copies(docs, primes=primes).collect()}
    groups = {}
    for key, text, _ in rows:
        groups.setdefault(normal(text), []).append(key)
    least = {t: min((k for k in keys if k is not None), default=None) for t, keys in groups.items()}
    want = {(k, least[normal(t)], len(groups[normal(t)]), k == least[normal(t)], hashlib.sha256(normal(t).encode()).hexdigest()) for k, t, _ in rows}
    assert got == want


def test_chunk_hashes_combine_to_the_hash_of_the_whole():
    data = np.frombuffer(b"some text that is cut into pieces", np.uint8)
    base, prime = 31, 1_000_003
    whole = 0
    for b in data.tolist():
        whole = (whole * base + b + 1) % prime
    for chunk in (1, 5, 100):
        assert exact_copies.fingerprints(data, np.array([0, len(data), len(data)]), base, prime, chunk).tolist() == [whole, 0]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert exact_copies.find_copies(docs).count() == 0
