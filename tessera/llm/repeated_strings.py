"""Remove every byte of a long string that also stands elsewhere in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import texts
from tessera.session import checkpointed

LENGTH = 200
"""Bytes of the shortest string that is removed when it repeats."""
PERIOD = 133
COVER = 0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109
"""A difference cover: every distance is, modulo PERIOD, the difference of two of these numbers."""


def remove_repeated_strings(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, period: int = PERIOD, cover: Sequence[int] = COVER
) -> DataFrame:
    """One row per document: ``key``, kept (the remaining bytes), n_bytes, n_removed and n_spans.

    A byte goes if it lies in any string of ``length`` bytes that also starts
    at another place of the corpus, the same document included.  Strings never
    cross documents and are judged on the texts as given.

    The suffixes of the corpus are sorted bucket by bucket, so that one task
    holds one bucket at a time, and only as far as ``length`` bytes.  Suffixes
    are named by hashes of their first bytes.  First come those that start at
    the places of the difference cover, a small part of all: wherever two equal
    strings of ``length`` bytes stand, some place of the cover lies in both at
    the same distance from their starts, less than ``period``.  So a cover
    suffix that is alone with its first bytes settles the strings around it,
    and so does one whose surroundings repeat as a whole.  Only the suffixes
    around the remaining ties are sorted themselves.

    A text block sends each distinct hash once and gets one bit back for it, so
    a string with any number of copies weighs no more than one per block.
    NULL counts as empty, rows are kept as they are, and rows that repeat a
    document remove each other's text.  The rows are scanned three times and
    must come in the same order each time, as from a stored table.
    """
    spark = docs.sparkSession
    if period >= length or len({(a - b) % period for a in cover for b in cover}) < period:
        raise ValueError("the cover must have all differences modulo a period shorter than the strings")
    size = length, period, tuple(cover)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * parts
    source = docs.select(F.col(text).alias("text"), F.col(key).alias("key"))
    blocks = source.mapInArrow(_packed, T.StructType([T.StructField("block", T.StringType()), T.StructField("payload", T.BinaryType()), T.StructField("keys", T.ArrayType(source.schema["key"].dataType))]))

    def sort(asked: DataFrame, compare) -> DataFrame:
        ordered = asked.repartition(parts, "bucket").sortWithinPartitions("bucket")
        return ordered.mapInArrow(_one_bucket_at_a_time(compare), "block string, bucket int, payload binary")

    def with_answers(*answers: DataFrame) -> DataFrame:
        """Each block after the answers to its questions, in their order."""
        none = F.lit(None).cast(blocks.schema["keys"].dataType)
        rows = blocks.select("block", F.lit(len(answers)).alias("kind"), F.lit(0).alias("bucket"), "payload", "keys")
        for kind, answer in enumerate(answers):
            rows = rows.unionByName(answer.select("block", F.lit(kind).alias("kind"), "bucket", "payload", none.alias("keys")))
        return rows.repartition(parts, "block").sortWithinPartitions("block", "kind", "bucket")

    question = "block string, bucket int, payload binary"
    cells = checkpointed(sort(source.mapInArrow(_ask_cells(size, buckets), question), _compare_cells))
    suffixes = sort(with_answers(cells).mapInArrow(_ask_suffixes(size, buckets), question), _compare_suffixes)
    result = T.StructType([T.StructField("key", source.schema["key"].dataType), *T.StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")])
    return with_answers(cells, suffixes).mapInArrow(_remove(size), result).withColumnRenamed("key", key)


class Suffixes:
    """The suffixes of a block of texts, and the cells of those around each place of the cover."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, size: tuple[int, int, tuple[int, ...]]):
        self.length, period, cover = size
        self.sums = texts.prefix_sums(data)
        covered = np.zeros(period, bool)
        covered[list(cover)] = True
        begins, ends = np.repeat(offsets[:-1], np.diff(offsets)), np.repeat(offsets[1:], np.diff(offsets))
        at = np.flatnonzero(covered[(np.arange(len(data)) - begins) % period])
        low, begins, ends = at - period + 1, begins[at], ends[at]
        some = np.maximum(low, begins) <= np.minimum(at, ends - self.length)  # a whole string lies around the place
        high, low, begins, ends = at[some], low[some], begins[some], ends[some]
        self.high = high
        self.first, self.last = np.maximum(low, begins), np.minimum(high, ends - self.length)
        self.span_start, self.span_end = self.first, self.last + self.length
        self.shared = texts.span_hashes(self.sums, high, low + self.length) & np.uint64(0xFFFFFFFFFFFF0000)
        cut = (self.first - low) * period + (high - self.last)
        self.spanned = texts.mix(texts.span_hashes(self.sums, self.span_start, self.span_end) + cut.astype(np.uint64)) >> np.uint64(24)

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        return texts.span_hashes(self.sums, starts, starts + self.length)

    def inside(self, cells: np.ndarray) -> np.ndarray:
        """All suffixes of the given cells, each once although cells overlap."""
        edges = np.bincount(self.first[cells], minlength=len(self.sums) + 1) - np.bincount(self.last[cells] + 1, minlength=len(self.sums) + 1)
        return np.flatnonzero(np.cumsum(edges) > 0)


def _named_pieces(batches):
    for batch in batches:
        for piece in texts.pieces(batch, 0):
            data, offsets = texts.utf8(piece.column(0))
            name = hashlib.blake2b(offsets.tobytes() + data.tobytes(), digest_size=16).hexdigest()
            yield name, data, offsets, piece


def _packed(batches):
    for name, data, offsets, piece in _named_pieces(batches):
        keys = piece.column(1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([texts.pack(data, offsets)], pa.binary()), texts.lists(keys, np.array([len(keys)]))], ["block", "payload", "keys"]
        )


def _question(name: str, keys: np.ndarray, buckets: int, *more: np.ndarray) -> pa.RecordBatch:
    """Sorted keys, and what belongs to them, as one row for each bucket."""
    bucket = ((keys >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)
    at = np.flatnonzero(np.append(True, np.diff(bucket) != 0)[: len(keys)])
    payloads = [texts.pack(*[a[i:j] for a in (keys, *more)]) for i, j in zip(at, [*at[1:], len(keys)], strict=False)]
    return pa.RecordBatch.from_arrays(
        [pa.array([name] * len(at), pa.string()), pa.array(bucket[at], pa.int32()), pa.array(payloads, pa.binary())], ["block", "bucket", "payload"]
    )


def _distinct_cells(found: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (shared, spanned) pairs in order, which pair each cell has, and at how many places each stands."""
    order = np.lexsort((found.spanned, found.shared))
    shared, spanned = found.shared[order], found.spanned[order]
    new = np.append(True, (shared[1:] != shared[:-1]) | (spanned[1:] != spanned[:-1]))[: len(order)]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return shared[new], spanned[new], which, np.bincount(which, minlength=int(new.sum()))


def _ask_cells(size, buckets: int):
    def run(batches):
        for name, data, offsets, _ in _named_pieces(batches):
            shared, spanned, _, _ = _distinct_cells(Suffixes(data, offsets, size))
            yield _question(name, shared, buckets, spanned.astype("<u8"))

    return run


def _one_bucket_at_a_time(compare):
    """Sort the hashes that all blocks sent for a bucket, and answer each block in the order it asked."""

    def answers(bucket, rows):
        columns = [np.concatenate(c) for c in zip(*[held for _, held in rows], strict=True)]
        replies = np.split(compare(*columns), np.cumsum([len(held[0]) for _, held in rows])[:-1])
        return pa.RecordBatch.from_arrays(
            [pa.array([name for name, _ in rows]), pa.array([bucket] * len(rows), pa.int32()), pa.array([texts.pack(r) for r in replies], pa.binary())],
            ["block", "bucket", "payload"],
        )

    def run(batches):
        current, rows = None, []
        for batch in batches:
            for name, bucket, payload in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if bucket != current and rows:
                    yield answers(current, rows)
                    rows = []
                current = bucket
                rows.append((name, texts.unpack(payload)))
        if rows:
            yield answers(current, rows)

    return run


def _compare_cells(shared: np.ndarray, spanned: np.ndarray) -> np.ndarray:
    """1 if the whole span repeats, plus 2 if unequal spans share their middle."""
    order = np.lexsort((spanned, shared))
    a, b = shared[order], spanned[order]
    tie = a[1:] == a[:-1]
    same, mixed = tie & (b[1:] == b[:-1]), tie & (b[1:] != b[:-1])
    group = np.cumsum(np.append(0, ~tie))
    answer = np.zeros(len(a), np.uint8)
    answer[1:] |= same
    answer[:-1] |= same
    unequal = np.zeros(group[-1] + 1, np.uint8)
    unequal[group[1:][mixed]] = 2
    answer |= unequal[group]
    result = np.empty_like(answer)
    result[order] = answer
    return result


def _compare_suffixes(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    result = np.zeros(len(keys), np.uint8)
    result[order[1:][same]] = 1
    result[order[:-1][same]] = 1
    return result


def _answered(batches, kinds: int):
    """Each block with the answers to its ``kinds`` questions."""
    current, answers = None, []
    for batch in batches:
        for i, (name, kind, payload) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3), strict=True)):
            if name != current:
                current, answers = name, [{} for _ in range(kinds)]
            if kind < kinds:
                answers[kind][batch.column(2)[i].as_py()] = texts.unpack(payload.as_py())[0]
            else:
                joined = [np.concatenate([np.zeros(0, np.uint8), *a.values()]) for a in answers]
                yield name, *texts.unpack(payload.as_py()), joined, batch.column(4)[i].values


def _tied(found: Suffixes, answer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which cells repeat as a whole, and the suffixes of the cells with unequal ties."""
    shared, _, which, times = _distinct_cells(found)
    if len(answer) != len(shared):
        raise RuntimeError("the documents came in another order than before; store them as a table first")
    return (answer[which] & 1 > 0) | (times[which] > 1), found.inside(np.flatnonzero(answer[which] & 2))


def _ask_suffixes(size, buckets: int):
    def run(batches):
        for name, data, offsets, (cells,), _ in _answered(batches, 1):
            found = Suffixes(data, offsets, size)
            yield _question(name, np.unique(found.hashes(_tied(found, cells)[1])), buckets)

    return run


def _remove(size):
    def run(batches):
        for _, data, offsets, (cells, suffixes), keys in _answered(batches, 2):
            found = Suffixes(data, offsets, size)
            whole, starts = _tied(found, cells)
            _, which, times = np.unique(found.hashes(starts), return_inverse=True, return_counts=True)
            if len(times) != len(suffixes):
                raise RuntimeError("the documents came in another order than before; store them as a table first")
            starts = starts[(suffixes[which] > 0) | (times[which] > 1)]
            edges = np.zeros(len(data) + 1, np.int64)
            for begin, end in ((found.span_start[whole], found.span_end[whole]), (starts, starts + found.length)):
                edges += np.bincount(begin, minlength=len(edges)) - np.bincount(end, minlength=len(edges))
            gone = np.cumsum(edges)[:-1] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            begins = offsets[:-1][offsets[:-1] < offsets[1:]]
            opens[begins] = gone[begins]
            removed, spans = (np.concatenate(([0], np.cumsum(x)))[offsets] for x in (gone, opens))
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            columns = [pa.array(kept, pa.binary()), *[pa.array(np.diff(x), pa.int64()) for x in (offsets, removed, spans)]]
            yield pa.RecordBatch.from_arrays([keys, *columns], ["key", "kept", "n_bytes", "n_removed", "n_spans"])

    return run
