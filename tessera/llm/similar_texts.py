"""Find texts that share most of their word sequences, and group them."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import texts
from tessera.operators.joins import join_small
from tessera.session import checkpointed

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99999
"""Share of the pairs just at SIMILARITY that meet in some bucket; closer pairs meet more surely."""
BUCKET = 500
"""Sets in a bucket that are compared at once."""
DEPTH = 4
SPARE = 8
"""Sampled tokens kept for splitting large buckets, beside one for each run."""


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: ``key``, class_id, n_links and n_words.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word sequences is at least ``similarity``; a text of fewer words has
    one sequence.  ``n_links`` counts the other documents linked to this one,
    copies included, and ``class_id`` is the smallest key that can be reached
    over links (a NULL key is never the smallest).  Texts without words, NULL
    among them, are linked to nothing.

    Copies are joined once, as one set.  Each run deals the sets into buckets
    by a sampled token and splits large buckets again by further tokens, so
    that similar sets keep meeting while others part.  A bucket is compared
    exactly once it is small, or when a split does not divide it because its
    sets are all alike; such a bucket is compared in tiles, which spreads it
    over tasks.  Runs repeat until pairs at the threshold meet with
    probability ``recall``.
    """
    runs = max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity)))
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = checkpointed(texts.map_texts(named, "text", "set long, n_words long, tokens array<int>", _signed(runs + SPARE), ["key"]))
    worded = signed.where("n_words > 0")
    sets = worded.groupBy("set").agg(F.count("*").alias("copies"), F.min("key").alias("least"), F.max("tokens").alias("tokens"))
    sets = checkpointed(sets)

    leaves = _choose_paths(sets.select("set", "tokens"), runs)
    found = checkpointed(_compare(named, sets, leaves, similarity))
    links = found.groupBy("set").agg(F.sum("links").alias("links"))
    roots = connect(found.select(F.col("set").alias("a"), F.col("root").alias("b")))

    grouped = sets.drop("tokens").join(links, "set", "left").join(roots.withColumnRenamed("node", "set"), "set", "left")
    grouped = checkpointed(grouped.withColumn("root", F.coalesce("root", "set")))
    classes = grouped.groupBy("root").agg(F.min("least").alias("class_id"))
    described = grouped.join(classes, "root").select("set", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = signed.withColumn("set", F.when(F.col("n_words") > 0, F.col("set"))).join(described, "set", "left")
    own = F.when(F.col("n_words") > 0, F.col("class_id")).otherwise(F.col("key"))
    return joined.select(F.col("key").alias(key), own.alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "n_words")


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all five-word sequences, how many each text has, and its number of words."""
    words, counts = texts.word_hashes(data, offsets)
    first = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = np.flatnonzero(owner[: max(0, len(owner) - WORDS + 1)] == owner[WORDS - 1 :]) if len(owner) >= WORDS else first[:0]
    hashes, owners = [texts.gram_hashes(words, WORDS, whole)], [owner[whole]]
    for few in range(1, WORDS):
        short = np.flatnonzero(counts == few)
        hashes.append(texts.gram_hashes(words, few, first[short]))
        owners.append(short)
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(hashes)[order], np.bincount(owners, minlength=len(counts)), counts


def _signed(tokens: int):
    """A name for each text's bag of sequences, and as sampled tokens the least of its hashes under several orders."""
    factors = texts.mix(np.arange(1, tokens + 1, dtype=np.uint64)) | np.uint64(1)

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        hashes, sizes, counts = shingles(data, offsets)
        some = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[some]
        name, sampled = np.zeros(len(sizes), np.uint64), np.zeros((len(sizes), tokens), np.uint32)
        if len(some):
            name[some] = np.add.reduceat(texts.mix(hashes), starts)
            for i, factor in enumerate(factors):
                sampled[some, i] = np.minimum.reduceat(hashes * factor, starts) >> np.uint64(32)
        values = pa.array(sampled.view(np.int32).ravel(), pa.int32())
        return [pa.array(name.view(np.int64)), pa.array(counts, pa.int64()), texts.lists(values, np.full(len(sizes), tokens))]

    return compute


def _choose_paths(sets: DataFrame, runs: int) -> DataFrame:
    """Buckets to compare, as rows of set, leaf and size."""
    node = lambda path, token: F.xxhash64(path, token, F.get("tokens", token))
    level = sets.select("set", F.explode(F.array(*[node(F.lit(run), F.lit(run)) for run in range(runs)])).alias("node"))
    leaves = None
    for depth in range(DEPTH):
        sizes = level.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        sized = checkpointed(level.join(sizes, "node"))
        large = sized.where(F.col("size") > BUCKET)
        if depth == DEPTH - 1 or large.isEmpty():
            done, level = sized, None
        else:
            spare = F.pmod(F.xxhash64("node"), F.lit(SPARE)).cast("int")
            chosen = [F.lit(runs) + F.pmod(spare + step, F.lit(SPARE)) for step in (0, 3)]
            split = checkpointed(
                large.join(sets, "set").select("set", "node", "size", F.explode(F.array(*[node(F.col("node"), c) for c in chosen])).alias("child"))
            )
            parts = split.groupBy("node", "size", "child").count().groupBy("node", "size").agg(F.max("count").alias("most"))
            alike = parts.where("most * 2 > size").select("node")
            done = sized.where(F.col("size") <= BUCKET).unionByName(large.join(alike, "node", "left_semi"))
            level = split.join(alike, "node", "left_anti").select("set", F.col("child").alias("node")).distinct()
        leaves = done if leaves is None else leaves.unionByName(done)
        if level is None:
            break
    same = leaves.groupBy("node").agg(
        F.bit_xor(F.xxhash64("set")).alias("members"), F.min("set").alias("low"), F.max("set").alias("high"), F.max("size").alias("size")
    )
    kept = same.groupBy("members", "low", "high", "size").agg(F.min("node").alias("node"))
    return leaves.join(kept.select("node"), "node").select("set", F.col("node").alias("leaf"), "size")


def _compare(named: DataFrame, sets: DataFrame, leaves: DataFrame, similarity: float) -> DataFrame:
    """For each linked set and group of compared sets: the documents linked to it, and the least set it is connected to."""
    leaves = checkpointed(leaves)
    met = leaves.groupBy("set").agg(F.sort_array(F.collect_list("leaf")).alias("leaves"))
    wanted = sets.select("set", "copies").join(met, "set")
    texts_of = texts.map_texts(named, "text", "set long, n_words long, tokens array<int>", _signed(1), ["text"]).select("set", "text")
    single = join_small(texts_of, met.select("set"), "set", "left_semi").groupBy("set").agg(F.first("text").alias("text"))
    held = texts.map_texts(single, "text", "sequences binary", _sequences, ["set"])

    tiles = F.ceil(F.col("size") / BUCKET).cast("int")
    tile = F.pmod(F.xxhash64("set", "leaf"), tiles)
    placed = leaves.select("set", "leaf", tile.alias("tile"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    pair = placed.select("set", "leaf", "tile", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"))
    rows = pair.join(wanted.join(held, "set"), "set").select("leaf", "one", "two", "tile", "set", "copies", "leaves", "sequences")
    parts = int(named.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = rows.repartition(parts, "leaf", "one", "two").sortWithinPartitions("leaf", "one", "two")
    return together.mapInArrow(_linked(similarity), "set long, links long, root long")


def _sequences(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    hashes, sizes, _ = shingles(data, offsets)
    return [pa.array([np.unique(part).tobytes() for part in np.split(hashes, np.cumsum(sizes)[:-1])], pa.binary())]


def _linked(similarity: float):
    def group(rows) -> pa.RecordBatch:
        leaf, one, two, tile, name, copies, leaves, sequences = zip(*rows, strict=True)
        tile, name, copies = np.array(tile), np.array(name), np.array(copies)
        held = [np.frombuffer(s, np.uint64) for s in sequences]
        sizes = np.array([len(h) for h in held])
        common = shared_counts(held)
        close = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9
        np.fill_diagonal(close, False)
        if one[0] != two[0]:  # pairs within a tile are compared where the tile meets itself
            close &= tile[:, None] != tile[None, :]
        if close.any():  # a pair that meets in several buckets counts in the first
            close &= shared_counts([np.array([x for x in own if x < leaf[0]], np.int64) for own in leaves]) == 0
        links = close @ copies
        linked = np.flatnonzero(close.any(axis=1))
        return pa.RecordBatch.from_arrays(
            [pa.array(name[linked]), pa.array(links[linked].astype(np.int64)), pa.array(_least_reached(close, name)[linked])], ["set", "links", "root"]
        )

    def run(batches):
        current, rows = None, []
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if row[:3] != current and len(rows) > 1:
                    yield group(rows)
                if row[:3] != current:
                    current, rows = row[:3], []
                rows.append(row)
        if len(rows) > 1:
            yield group(rows)

    return run


def shared_counts(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many members each two of the sets share, by products of member tables of bounded width."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = times[member] > 1
    owner, member = owner[several], np.cumsum(times > 1)[member[several]] - 1
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    total = np.zeros((n, n))
    for start in range(0, int(member[-1]) + 1 if len(member) else 0, width):
        part = slice(*np.searchsorted(member, [start, start + width]))
        table = np.zeros((n, min(width, int(member[-1]) + 1 - start)), np.float32)
        table[owner[part], member[part] - start] = 1
        total += table @ table.T
    return total


def _least_reached(close: np.ndarray, name: np.ndarray) -> np.ndarray:
    """The least name that each row reaches over any number of links."""
    least = name.copy()
    while True:
        reached = np.minimum(least, np.where(close, least[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (reached == least).all():
            return least
        least = reached


def connect(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b) with the least node connected to it, as node and root.

    Every round hangs all larger neighbours of a node on its least neighbour,
    then all smaller ones, which turns any component into a star in a few
    rounds.  Nodes with many neighbours are reduced before the shuffle.
    """
    forest, before = checkpointed(_ordered(edges)), None
    while True:
        for larger in (True, False):
            both = forest.unionByName(forest.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else forest
            least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
            hung = both.join(least, "a")
            hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger else hung.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
            forest = _ordered(hung)
        forest = checkpointed(forest)
        state = forest.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = forest.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return forest.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller."""
    high, low = F.greatest("a", "b"), F.least("a", "b")
    return edges.where("a <> b").select(high.alias("a"), low.alias("b")).distinct()
