"""Encode texts as tokens of a byte-level vocabulary, each distinct word once, and decode them."""

from __future__ import annotations

import base64
import hashlib
import pickle
import zlib
from collections import defaultdict
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import texts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the vocabularies of this kind split a text into words."""
DICTIONARY_BYTES = 8 << 20
"""Text whose words share one dictionary."""
TASKS_A_PARTITION = 4
"""Tasks that put texts together, for each shuffle partition: Spark hands the tokens of up to 10,000 texts of a task to Python at once."""
ROWS_AT_ONCE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a vocabulary file: base64 text and number in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: Sequence[str] | None = None, split: str = SPLIT) -> DataFrame:
    """``docs`` with the token numbers of each whole text as ``tokens``, an array of int.

    Texts are split into words, and each word's positions stay behind as
    numbers in a dictionary for some megabytes of text.  Only the dictionaries'
    distinct words are shuffled: every word of the corpus meets in one task,
    which encodes it once.  Its tokens go back to each dictionary that asked,
    where the texts are put together by position.

    NULL and empty texts have no tokens.  All rows stay; ``keep`` limits the
    other columns, and one named ``tokens`` is replaced.  The rows are scanned
    twice and must come in the same order both times, as from a stored table.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(ranks)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    carried = [c for c in (docs.columns if keep is None else keep) if c.lower() != "tokens"]
    source = docs.select(F.col(text).alias("text"), F.struct(*[docs[f"`{c}`"] for c in carried], F.lit(0).alias("_")).alias("row"))
    row = source.schema["row"]

    asked = source.select("text").mapInArrow(_words(split, parts), "dictionary string, part int, payload binary")
    answered = asked.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_encoded(table, split), "dictionary string, payload binary")
    placed = source.mapInArrow(_positions(split), T.StructType([T.StructField("dictionary", T.StringType()), T.StructField("payload", T.BinaryType()), row]))
    both = answered.select("dictionary", F.lit(0).alias("kind"), "payload", F.lit(None).cast(row.dataType).alias("row")).unionByName(
        placed.select("dictionary", F.lit(1).alias("kind"), "payload", "row")
    )
    together = both.repartition(parts * TASKS_A_PARTITION, "dictionary").sortWithinPartitions("dictionary", "kind")
    schema = T.StructType([row, T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    return together.mapInArrow(_assembled, schema).select(*[F.col(f"row.`{c}`").alias(c) for c in carried], "tokens")


def decode(encoded: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens") -> DataFrame:
    """``encoded`` with the bytes that its tokens stand for as ``decoded`` (replacing a column of that name).

    The token-byte table is as small as the vocabulary and goes to every task.
    NULL tokens give no bytes; a number outside the vocabulary is an error.
    """
    by_rank = [b""] * (max(ranks.values(), default=0) + 1)
    for token, rank in ranks.items():
        by_rank[rank] = token
    sizes = np.array([len(t) for t in by_rank])
    table = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(by_rank), np.uint8), np.cumsum(sizes) - sizes, sizes))
    source = encoded.select(*[encoded[f"`{c}`"] for c in encoded.columns if c.lower() != "decoded"])
    at = source.columns.index(tokens)

    def run(batches):
        data, starts, sizes = table.value
        for batch in (whole.slice(i, ROWS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, ROWS_AT_ONCE)):
            column = batch.column(at)
            decoded = []
            for i in range(len(column)):
                ids = column[i].values
                ids = np.zeros(0, np.int64) if ids is None else ids.to_numpy(zero_copy_only=False)
                decoded.append(data[texts.ranges(starts[ids], sizes[ids])].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    return source.mapInArrow(run, T.StructType([*source.schema, T.StructField("decoded", T.BinaryType())]))


def _pack(value) -> bytes:
    raw = pickle.dumps(value, protocol=5)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(payload: bytes):
    return pickle.loads(pa.decompress(payload[8:], int.from_bytes(payload[:8], "little"), codec="zstd", asbytes=True))


def _numbered(find, piece: pa.RecordBatch) -> tuple[str, dict[str, int], list[np.ndarray]]:
    """A dictionary for the texts of ``piece``: its name, its words in order of appearance, and each text's words as numbers."""
    words: dict[str, int] = defaultdict(count().__next__)
    name = hashlib.blake2b(digest_size=16)
    placed = []
    for text in piece.column(0):
        found = find(text.as_py() or "")
        name.update(b"%d," % len(found))
        placed.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
    for word in map(str.encode, words):
        name.update(b"%d:" % len(word))
        name.update(word)
    return name.hexdigest(), words, placed


def _each_dictionary(split: str, use):
    """What ``use`` makes of each dictionary and its texts; a dictionary is gone before the next one is built."""

    def run(batches):
        find = regex.compile(split).findall
        for batch in batches:
            for piece in texts.pieces(batch, 0, DICTIONARY_BYTES):
                yield use(piece, *_numbered(find, piece))

    return run


def _words(split: str, parts: int):
    def asked(_, name, words, placed):
        by_part = defaultdict(list)
        for word in words:
            by_part[zlib.crc32(word.encode()) % parts].append(word)
        payloads = []
        for found in by_part.values():
            found.sort()
            payloads.append(_pack((found, np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))))
        return pa.RecordBatch.from_arrays(
            [pa.array([name] * len(payloads), pa.string()), pa.array(list(by_part), pa.int32()), pa.array(payloads, pa.binary())],
            ["dictionary", "part", "payload"],
        )

    return _each_dictionary(split, asked)


def _encoded(table, split: str):
    def run(batches):
        encoder = tiktoken.Encoding("words", pat_str=split, mergeable_ranks=table.value, special_tokens={})
        small = np.uint16 if max(table.value.values(), default=0) < 1 << 16 else np.uint32
        known, current = {}, None
        for batch in batches:
            payloads = []
            for part, payload in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                if part != current:
                    known, current = {}, part
                words, numbers = _unpack(payload.as_py())
                for word in words:
                    if word not in known:
                        known[word] = np.array(encoder.encode_ordinary(word), small).tobytes()
                ids = [known[w] for w in words]
                sizes = np.fromiter(map(len, ids), np.uint32, len(ids)) // np.uint32(np.dtype(small).itemsize)
                payloads.append(texts.pack(numbers, sizes, np.frombuffer(b"".join(ids), small)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(payloads, pa.binary())], ["dictionary", "payload"])

    return run


def _positions(split: str):
    def placed_texts(piece, name, words, placed):
        payloads = pa.array([texts.pack(p) for p in placed], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([name] * len(placed), pa.string()), payloads, piece.column(1)], ["dictionary", "payload", "row"])

    return _each_dictionary(split, placed_texts)


def _assembled(batches):
    """Texts as tokens; each dictionary's answers come before its texts."""
    current, answers, sizes, starts, ids = None, [], None, None, None
    for batch in (whole.slice(i, ROWS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, ROWS_AT_ONCE)):
        rows, found = [], []
        for i, (name, kind, payload) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True)):
            if name != current:
                current, answers, sizes = name, [], None
            value = texts.unpack(payload.as_py())
            if kind == 0:
                answers.append(value)
                continue
            if sizes is None:
                numbers, sizes, ids = (np.concatenate([a[j] for a in answers] or [np.zeros(0, np.uint32)]) for j in range(3))
                order_sizes = np.zeros(int(numbers.max()) + 1 if len(numbers) else 0, np.int64)
                starts = np.zeros(len(order_sizes), np.int64)
                order_sizes[numbers], starts[numbers] = sizes, np.cumsum(sizes, dtype=np.int64) - sizes
                sizes, answers = order_sizes, []
            words = value[0]
            found.append(ids[texts.ranges(starts[words], sizes[words])].astype(np.int32))
            rows.append(i)
        if rows:
            tokens = texts.lists(pa.array(np.concatenate(found), pa.int32()), np.array([len(f) for f in found]))
            yield pa.RecordBatch.from_arrays([batch.column(3).take(pa.array(rows)), tokens], ["row", "tokens"])
