"""Find the passages that documents share with benchmark items."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import texts
from tessera.session import checkpointed

WINDOW_WORDS = 10
"""A shared run of this many words is a leak; items with fewer words leak as a whole."""
GRAM_WORDS = 5
"""Words of a fingerprint; each window holds six of them and the least is kept."""
BLOCK_BYTES = 50_000_000
"""Benchmark text matched in one scan of the documents, which bounds what is broadcast."""


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    keep: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with the words that stand in a passage shared with ``benchmark``.

    Both sides keep the least hash of five words in every sliding window of
    ten.  Two texts that share ten words in a row therefore share a
    fingerprint inside them, so only the surroundings of equal fingerprints
    are compared window by window.

    Adds ``n_words``, ``n_hit`` (words inside any shared window),
    ``hit_items`` (the keys of the items found, each once, in text order),
    ``hit_spans`` (first and last word of each hit run, counted from 0) and
    ``leaked``, replacing columns of those names; ``keep`` limits the other
    columns.  A text is ``leaked`` if it shares ten words in a row with an item,
    or if one shorter item makes up more than half of its words: a one-word
    answer is a hit wherever the word stands, but seldom a leak.
    NULL and wordless texts and items have no words and match nothing.  Items
    with a NULL key are reported under an empty one.

    The benchmark is the query set.  Its fingerprints are joined with the
    documents' in blocks of bounded size, one scan of the documents for each,
    and no document text is shuffled.
    """
    spark = docs.sparkSession
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in {"n_words", "n_hit", "hit_items", "hit_spans", "leaked"}]
    found, parts = docs.select(*[docs[f"`{c}`"] for c in dict.fromkeys([*kept, text])]), 0
    for block in _blocks(benchmark.select(item_key, item_text), block_bytes):
        results = f"n_words long, _items_{parts} array<string>, _spans_{parts} array<struct<first:long,last:long>>, _leaked_{parts} boolean"
        source = checkpointed(found) if parts else found
        found = texts.map_texts(source, text, results, _matcher(spark.sparkContext.broadcast(block)))
        parts += 1
    items = F.array_sort(F.array_distinct(F.concat(*[F.col(f"_items_{i}") for i in range(parts)])))
    spans = F.array_sort(F.concat(*[F.col(f"_spans_{i}") for i in range(parts)]))
    hit = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"]))))
    leaked = F.array_contains(F.array(*[F.col(f"_leaked_{i}") for i in range(parts)]), True)
    results = [F.size(hit).cast("long").alias("n_hit"), items.alias("hit_items"), spans.alias("hit_spans"), leaked.alias("leaked")]
    return found.select(*[found[f"`{c}`"] for c in kept], "n_words", *results)


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[dict]:
    """Lookup tables of the items, each from about ``limit`` bytes of text; one empty table for no items."""
    keys, held, size, made = [], [], 0, False
    for key, text in benchmark.toLocalIterator():
        if size > limit:
            yield _table(keys, held)
            keys, held, size, made = [], [], 0, True
        keys.append("" if key is None else str(key))
        held.append(text)
        size += len(text or "")
    if held or not made:
        yield _table(keys, held)


def _table(keys: list[str], held: list[str]) -> dict:
    """Windows of the items by their length in words, and the fingerprints of the full-length ones."""
    words, counts = texts.word_hashes(*texts.utf8(pa.array(held, pa.string())))
    owner = np.repeat(np.arange(len(held)), counts)
    first = np.cumsum(counts) - counts
    windows = {}
    for length in np.unique(np.minimum(counts[counts > 0], WINDOW_WORDS)).tolist():
        if length == WINDOW_WORDS:
            starts = np.flatnonzero(_whole(owner, length))
        else:
            starts = first[counts == length]
        hashes = texts.gram_hashes(words, length, starts)
        order = np.lexsort((owner[starts], hashes))
        hashes, owners = hashes[order], owner[starts][order]
        unique, at = np.unique(hashes, return_index=True)
        windows[length] = unique, np.append(at, len(hashes)), owners
    grams = texts.gram_hashes(words, GRAM_WORDS)
    return {"keys": np.array(keys, dtype=object), "windows": windows, "marks": np.unique(grams[_least(grams)])}


def _whole(owner: np.ndarray, length: int) -> np.ndarray:
    """Which positions begin ``length`` words of one text."""
    if len(owner) < length:
        return np.zeros(0, dtype=bool)
    return owner[: len(owner) - length + 1] == owner[length - 1 :]


def _least(grams: np.ndarray) -> np.ndarray:
    """Winnowing: which hashes are the least of a window of consecutive ones."""
    width = WINDOW_WORDS - GRAM_WORDS + 1
    n = len(grams) - width + 1
    kept = np.zeros(len(grams), dtype=bool)
    if n > 0:
        least = grams[:n].copy()
        for j in range(1, width):
            np.minimum(least, grams[j : j + n], out=least)
        for j in range(width):
            kept[j : j + n] |= grams[j : j + n] == least
    return kept


def _matcher(table):
    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        block = table.value
        words, counts = texts.word_hashes(data, offsets)
        owner = np.repeat(np.arange(len(counts)), counts)
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        leaked = np.zeros(len(counts), dtype=bool)
        pairs = []
        for length, (hashes, at, items) in block["windows"].items():
            starts = np.flatnonzero(_whole(owner, length))
            if length == WINDOW_WORDS:
                starts = _near_marks(words, starts, block["marks"])
            found = texts.gram_hashes(words, length, starts)
            place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            hit = hashes[place] == found
            starts, place = starts[hit], place[hit]
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + length, -1)
            if length == WINDOW_WORDS:
                leaked[owner[starts]] = True
            else:
                leaked[_mostly_one_item(starts, place, length, owner, counts)] = True
            text_and_window = np.unique(owner[starts] * len(hashes) + place)
            of, place = text_and_window // len(hashes), text_and_window % len(hashes)
            several = at[place + 1] - at[place]
            each = np.arange(several.sum()) - np.repeat(np.cumsum(several) - several, several)
            pairs.append(np.repeat(of, several) * len(block["keys"]) + items[np.repeat(at[place], several) + each])
        pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]))
        of, item = pairs // max(1, len(block["keys"])), pairs % max(1, len(block["keys"]))
        return [
            pa.array(counts, pa.int64()),
            texts.lists(pa.array(block["keys"][item], pa.string()), np.bincount(of, minlength=len(counts))),
            _spans(np.cumsum(edges)[:-1] > 0, owner, counts),
            pa.array(leaked),
        ]

    return compute


def _mostly_one_item(starts: np.ndarray, item: np.ndarray, length: int, owner: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Texts of which one item of ``length`` words, found at ``starts``, covers more than half of the words."""
    stride = len(owner) + length  # keeps the places of different items further apart than an item is long
    spots = np.sort(item * stride + starts)
    covered = np.minimum(np.diff(spots, append=np.iinfo(np.int64).max), length)
    item_and_text, at = np.unique(spots // stride * len(counts) + owner[spots % stride], return_inverse=True)
    of = item_and_text % max(1, len(counts))
    return of[2 * np.bincount(at, covered, len(of)) > counts[of]]


def _near_marks(words: np.ndarray, whole: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Windows of one text that hold a fingerprint of the benchmark."""
    grams = texts.gram_hashes(words, GRAM_WORDS)
    if not len(grams) or not len(marks):
        return np.zeros(0, dtype=np.int64)
    own = np.flatnonzero(_least(grams))
    known = marks[np.minimum(np.searchsorted(marks, grams[own]), len(marks) - 1)] == grams[own]
    near = np.zeros(len(words) + WINDOW_WORDS, dtype=bool)
    for j in range(WINDOW_WORDS - GRAM_WORDS + 1):
        near[own[known] - j] = True  # negative positions land in the spare places at the end
    return whole[near[whole]]


def _spans(hit: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> pa.Array:
    """First and last word of each run of hit words, counted within its text."""
    if not hit.any():
        return texts.lists(pa.StructArray.from_arrays([pa.array([], pa.int64())] * 2, ["first", "last"]), np.zeros(len(counts), int))
    new = np.append(True, owner[1:] != owner[:-1])
    opens = hit & (new | ~np.append(False, hit[:-1]))
    closes = hit & (np.append(new[1:], True) | ~np.append(hit[1:], False))
    begin = np.cumsum(counts) - counts
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    runs = [pa.array(x - begin[owner[first]], pa.int64()) for x in (first, last)]
    return texts.lists(pa.StructArray.from_arrays(runs, ["first", "last"]), np.bincount(owner[first], minlength=len(counts)))
