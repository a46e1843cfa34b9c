"""Find texts that are equal but for the amount of white space."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import texts
from tessera.operators.joins import join_small
from tessera.session import checkpointed

CHUNK_BYTES = 1 << 15
PRIMES = 4294967291, 4294967279
BASES = 2654435761, 2246822519
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", primes: tuple[int, int] = PRIMES) -> DataFrame:
    """One row per document with the copy that stays: ``key``, keep_id, group_size, kept, n_bytes, text_sha256.

    Texts are equal when they are identical after each run of white space
    becomes one space; NULL counts as empty.  Of equal texts the smallest key
    stays (a NULL key only if there is no other).  Rows that repeat a key and
    a text are copies too: all of them carry the key that stays.

    Each chunk of a text gets a polynomial hash, and the hashes of a text's
    chunks combine into its fingerprint by shifting each by the length of what
    follows.  Texts with equal length and fingerprint are then compared chunk
    by chunk: if all texts of a group agree on the least and the greatest
    value of each chunk, they are equal.  Should unequal texts ever meet in a
    group, the group is divided by the texts themselves.
    """
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    results = "print long, n_bytes long, text_sha256 string"
    prints = checkpointed(texts.map_texts(named, "text", results, _fingerprints(primes), keep=["key"]))
    groups = prints.groupBy("print", "n_bytes").agg(F.min("key").alias("keep_id"), F.count("*").alias("group_size"))
    mixed = _disagreeing(named, groups.where("group_size > 1").select("print", "n_bytes"), primes)
    if mixed.isEmpty():
        return _with_keeper(prints, groups, ["print", "n_bytes"], key)
    digested = prints.join(mixed.withColumn("mixed", F.lit(True)), ["print", "n_bytes"], "left")
    divided = digested.withColumn("part", F.when(F.col("mixed"), F.col("text_sha256")).otherwise("")).drop("mixed")
    groups = divided.groupBy("print", "n_bytes", "part").agg(F.min("key").alias("keep_id"), F.count("*").alias("group_size"))
    return _with_keeper(divided, groups, ["print", "n_bytes", "part"], key)


def _with_keeper(prints: DataFrame, groups: DataFrame, by: list[str], key: str) -> DataFrame:
    # Stored first, so that Spark can split the join where one text has many copies.
    joined = prints.join(checkpointed(groups), by)
    kept = F.col("key").eqNullSafe(F.col("keep_id"))
    return joined.select(F.col("key").alias(key), "keep_id", "group_size", kept.alias("kept"), "n_bytes", "text_sha256")


def _disagreeing(named: DataFrame, repeated: DataFrame, primes: tuple[int, int]) -> DataFrame:
    """Fingerprints in ``repeated`` that stand for unequal texts, found chunk by chunk."""
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    printed = texts.map_texts(named, "text", "print long, n_bytes long, text_sha256 string", _fingerprints(primes), keep=["text"])
    candidates = join_small(printed, repeated, ["print", "n_bytes"], "left_semi").select("print", "n_bytes", normal.cast("binary").alias("text"))
    starts = F.sequence(F.lit(0), F.floor(F.col("n_bytes") / CHUNK_BYTES).cast("int"))
    chunks = candidates.select("print", "n_bytes", "text", F.explode(starts).alias("chunk")).select(
        "print", "n_bytes", "chunk", F.col("text").substr(F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)).alias("part")
    )
    compared = chunks.groupBy("print", "n_bytes", "chunk").agg(F.min("part").alias("least"), F.max("part").alias("greatest"))
    return compared.where("least <> greatest").select("print", "n_bytes").distinct()


def normalised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with each run of white space as one space."""
    space = SPACES[data]
    keep = ~space
    keep[1:] |= ~space[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    keep[begins] = True
    return np.where(space, np.uint8(32), data)[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def combine(left: int, right: int, right_length: int, base: int, prime: int) -> int:
    """Hash of two pieces end to end: the left one shifted by the length of the right one."""
    return (left * pow(base, right_length, prime) + right) % prime


def fingerprints(data: np.ndarray, offsets: np.ndarray, base: int, prime: int, chunk: int = CHUNK_BYTES) -> np.ndarray:
    """Polynomial hash of each text, from hashes of its chunks."""
    lengths = np.diff(offsets)
    several = -(-lengths // chunk)
    owner = np.repeat(np.arange(len(lengths)), several)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(several) - several, several)
    starts = offsets[owner] + number * chunk
    sizes = np.minimum(chunk, offsets[owner + 1] - starts)
    table = _table(base, prime, chunk)
    terms = (data.astype(np.uint64) + np.uint64(1)) * table[np.repeat(starts + sizes, sizes) - 1 - np.arange(len(data))]
    hashes = np.add.reduceat(terms, starts) % np.uint64(prime) if len(starts) else np.zeros(0, np.uint64)
    result = np.zeros(len(lengths), dtype=np.uint64)
    first = np.cumsum(several) - several
    result[several > 0] = hashes[first[several > 0]]
    for i in np.flatnonzero(several > 1):
        total = int(hashes[first[i]])
        for j in range(first[i] + 1, first[i] + several[i]):
            total = combine(total, int(hashes[j]), int(sizes[j]), base, prime)
        result[i] = total
    return result


_tables: dict[tuple[int, int, int], np.ndarray] = {}


def _table(base: int, prime: int, n: int) -> np.ndarray:
    """Powers of ``base`` modulo ``prime``."""
    if (base, prime, n) not in _tables:
        powers = [1]
        for _ in range(n - 1):
            powers.append(powers[-1] * base % prime)
        _tables[base, prime, n] = np.array(powers, dtype=np.uint64)
    return _tables[base, prime, n]


def _fingerprints(primes: tuple[int, int]):
    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        data, offsets = normalised(data, offsets)
        high, low = (fingerprints(data, offsets, b, p) for b, p in zip(BASES, primes, strict=True))
        view = memoryview(np.ascontiguousarray(data))
        digests = [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        both = ((high << np.uint64(32)) | low).view(np.int64)
        return [pa.array(both), pa.array(np.diff(offsets)), pa.array(digests, pa.string())]

    return compute
