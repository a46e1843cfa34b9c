"""Whole texts as numpy arrays: Arrow columns in, bytes, words and hashes out.

A batch of texts is one byte array and the offset of each text in it, so every
step below is a handful of array operations for thousands of texts at once.
Words are runs of digits, letters and non-ASCII characters, compared without
regard to the case of A-Z.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20
"""Text handled at once by one task; arrays of eight bytes per text byte stay at 8 MB."""

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True

BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def pieces(batch: pa.RecordBatch, column: int, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``limit`` bytes; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offset at which each begins (and the last one ends)."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def map_texts(
    df: DataFrame,
    text: str,
    results: str,
    compute: Callable[[np.ndarray, np.ndarray], Sequence[pa.Array]],
    keep: Sequence[str] | None = None,
    limit: int = BLOCK_BYTES,
) -> DataFrame:
    """``df`` with the columns ``results`` (a DDL list) that ``compute`` derives from its whole texts.

    ``compute`` gets the bytes and offsets of some texts and returns one array
    for each result.  ``keep`` names the input columns to carry along (all by
    default); one that has a result's name gives way to the result.
    """
    new = T.StructType.fromDDL(results)
    taken = {f.name.lower() for f in new}
    carried = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    inputs = carried if text in carried else [*carried, text]
    source = df.select(*[df[f"`{c}`"] for c in inputs])
    schema = T.StructType([source.schema[c] for c in carried] + list(new))
    at, names = inputs.index(text), schema.names

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, at, limit):
                found = compute(*utf8(piece.column(at)))
                yield pa.RecordBatch.from_arrays([*piece.columns[: len(carried)], *found], names)

    return source.mapInArrow(run, schema)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2^64, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tables[0], tables[1]
    return _powers[0][:n], _powers[1][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which the hash of any span follows by one subtraction."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    terms = data.astype(np.uint64)
    terms += np.uint64(1)
    terms *= powers(len(data))[0]
    np.cumsum(terms, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans from ``starts`` to ``ends``; equal spans have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words each text has."""
    inside = IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    ends = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    first[begins] = inside[begins]
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.diff(np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and how many words each text has."""
    starts, ends, counts = word_spans(data, offsets)
    return span_hashes(prefix_sums(LOWER[data]), starts, ends), counts


def gram_hashes(words: np.ndarray, k: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hashes of ``k`` consecutive words, at every position or at the positions ``at``."""
    factor = powers(k + 1)[0]
    if at is None:
        n = max(0, len(words) - k + 1)
        total = np.zeros(n, dtype=np.uint64)
        for j in range(k):
            total += words[j : j + n] * factor[j + 1]
    else:
        total = np.zeros(len(at), dtype=np.uint64)
        for j in range(k):
            total += words[at + j] * factor[j + 1]
    return mix(total)


def lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column with ``counts`` of the ``values`` in each row."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), values)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges end to end."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value; bytes of like weight lie together, where sorted numbers pack best."""
    planes = [np.ascontiguousarray(a.view(np.uint8).reshape(len(a), -1).T) if len(a) else a for a in arrays]
    raw = pickle.dumps([(a.dtype.str, p) for a, p in zip(arrays, planes, strict=True)], protocol=5)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(payload: bytes) -> list[np.ndarray]:
    """The arrays that ``pack`` was given."""
    held = pickle.loads(pa.decompress(payload[8:], int.from_bytes(payload[:8], "little"), codec="zstd", asbytes=True))
    return [np.ascontiguousarray(p.T).view(dtype).ravel() if p.ndim == 2 else p for dtype, p in held]
