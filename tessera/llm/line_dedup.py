"""Remove passages of lines that already stood earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 3) -> DataFrame:
    """``docs`` without the lines that repeat an earlier passage of ``window`` lines or more.

    Every run of ``window`` consecutive lines is hashed.  Of equal runs in the
    whole corpus the first, by ``key`` and then by position, stays; the lines
    of all later ones go, and overlapping runs merge into longer removed
    passages.  Runs of blank lines only never count, and a run that overlaps
    its own first occurrence removes only the lines beyond it.

    All rows and columns stay; ``text`` has the lines left over and
    ``removed_lines`` their number (replacing a column of that name).  NULL
    texts stay NULL, texts shorter than ``window`` lines stay as they are, and
    a text of which nothing is left becomes empty.  Rows with one key and one
    text are one document and keep the same lines; different texts under one key,
    or without a key, are documents of their own.  A NULL key sorts first.
    """
    text_hash = F.xxhash64(text)
    runs = _runs(docs.select(F.struct(F.col(key).alias("key"), text_hash.alias("text")).alias("doc"), F.split(text, "\n").alias("lines")), window)
    first = runs.groupBy("hash_a", "hash_b").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n"))
    # Stored first, so that Spark can split the join where a passage holds many of the rows.
    later = runs.join(checkpointed(first.where("n > 1").drop("n")), ["hash_a", "hash_b"]).where("doc <> first.doc or at <> first.at")
    beyond_first = F.greatest("at", F.col("first.at") + window)
    covered = later.select(
        "doc",
        F.when(F.col("doc") == F.col("first.doc"), beyond_first).otherwise(F.col("at")).alias("start"),
        (F.col("at") + window).alias("end"),
    )
    found = _merged(covered)

    own = docs.select(*[docs[f"`{c}`"] for c in docs.columns if c.lower() != "removed_lines"])
    cuts = found["cuts"]
    joined = own.join(found, F.struct(own[key].alias("key"), F.xxhash64(own[text]).alias("text")) == found["doc"], "left")
    result = {c: own[f"`{c}`"] for c in own.columns}
    result[text] = F.when(cuts.isNull(), own[text]).otherwise(_without(F.split(own[text], "\n"), cuts))
    removed = F.aggregate(cuts, F.lit(0), lambda n, cut: n + cut["end"] - cut["start"])
    return joined.select(*[v.alias(c) for c, v in result.items()], F.coalesce(removed, F.lit(0)).alias("removed_lines"))


def _runs(lines: DataFrame, window: int) -> DataFrame:
    """Position and hash of each run of ``window`` lines."""

    def hashed(at: Column) -> Column:
        run = [F.get("lines", at + j) for j in range(window)]
        both = F.struct(F.xxhash64(F.lit(0), *run).alias("a"), F.xxhash64(F.lit(1), *run).alias("b"))
        return F.when(F.length(F.trim(F.concat(*run))) > 0, both)

    starts = F.sequence(F.lit(0), F.size("lines") - window)
    every = lines.where(F.size("lines") >= window).select("doc", F.posexplode(F.transform(starts, hashed)).alias("at", "hash"))
    return every.where("hash is not null").select("doc", "at", F.col("hash.a").alias("hash_a"), F.col("hash.b").alias("hash_b"))


def _merged(covered: DataFrame) -> DataFrame:
    """The covered line ranges of each document as sorted, disjoint cuts."""
    order = Window.partitionBy("doc").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.when(F.col("start") <= reached, 0).otherwise(1)
    marked = covered.withColumn("opened", opened).withColumn("cut", F.sum("opened").over(order))
    cuts = marked.groupBy("doc", "cut").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return cuts.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))


def _without(lines: Column, cuts: Column) -> Column:
    """The lines between the cuts, joined again."""

    def between(i: Column) -> Column:
        start = F.coalesce(F.get(cuts, i - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(cuts, i)["start"], F.size(lines))
        return F.slice(lines, start + 1, end - start)

    return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(cuts)), between)), "\n")
