"""Allow and block pages by URL pattern rules, found through their rarest token."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import join_small
from tessera.session import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

WHOLE_TOKENS = r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*]|\z)"
"""Tokens of a rule that any fitting URL holds as whole tokens: not next to a wildcard, not cut at the rule's end."""


def host_of(url: Column) -> Column:
    """Host of a URL, with A-Z in lower case; empty without ``://``."""
    return F.translate(_after_scheme(url, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty without ``://``."""
    return _after_scheme(url, 2)


def _after_scheme(url: Column, part: int) -> Column:
    rest = F.substring_index(url, "://", 1)
    rest = url.substr(F.length(rest) + 4, F.length(url))
    found = F.regexp_extract(rest, r"^([^/?#]*+)([^?#]*+)", part)
    return F.when(F.contains(url, F.lit("://")), found).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with the host and path of each URL, the longest fitting rule and its verdict.

    ``rules`` has the strings host, path and verdict.  A rule fits its host
    and all subdomains if the URL's path starts with the rule's; an empty host
    fits every host, and ``*`` in a path stands for any text.  Each rule is
    filed under the one of its tokens that the fewest URLs hold, so a URL is
    matched only against rules filed under a token of its own.

    Every row stays, repeated ones too.  A URL that no rule fits, or that is
    NULL or without ``://``, gets ``default`` and no rule.  Of equally long
    rules the first in text order wins.  Rules with a NULL part are ignored.
    Columns of ``pages`` named like a result (host, path, rule, verdict) are
    replaced.
    """
    urls = pages.select(F.col(url).alias("url")).where(F.contains("url", F.lit("://"))).distinct()
    urls = urls.withColumn("address", F.concat(host_of(F.col("url")), path_of(F.col("url"))))
    found = F.array_distinct(F.regexp_extract_all("address", F.lit("[A-Za-z0-9]+"), 0))
    held = urls.select("url", "address", F.explode(F.concat(found, F.array(F.lit("")))).alias("token"))

    matched = join_small(held, _index(rules, held), "token").where(F.expr("address rlike pattern"))
    best = matched.groupBy("url").agg(F.min(F.struct("order", "rule", "verdict")).alias("best"))

    own = pages.select(*[pages[f"`{c}`"] for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"} or c == url])
    # Stored first, so that Spark can split the join where one URL holds many of the rows.
    judged = checkpointed(best.select("url", "best.rule", "best.verdict"))
    joined = own.join(judged, own[url] == judged["url"], "left")
    kept = [own[f"`{c}`"] for c in own.columns]
    return joined.select(
        *kept,
        host_of(own[url]).alias("host"),
        path_of(own[url]).alias("path"),
        judged["rule"],
        F.coalesce(judged["verdict"], F.lit(default)).alias("verdict"),
    )


def _index(rules: DataFrame, held: DataFrame) -> DataFrame:
    """Each rule's pattern under its rarest token, or under the empty token if it has none."""
    host, path = F.translate("host", UPPER, LOWER), F.col("path")
    literal = F.concat(host, F.when(path == "", "/").otherwise(path))
    escaped = F.regexp_replace(F.concat(host, path), r"([\\^$.|?+()\[\]{}])", r"\\$1")
    pattern = F.concat(
        F.when(host == "", r"\A[^/]*").otherwise(r"\A(?:[^/]*\.)?"),
        F.regexp_replace(escaped, r"\*", r"[\\s\\S]*"),
        F.when(path == "", r"(?![^/])").otherwise(""),
    )
    rules = rules.where("host is not null and path is not null and verdict is not null").distinct().select(
        F.concat(host, path).alias("rule"),
        "verdict",
        (-F.length(F.concat(host, path))).alias("order"),
        pattern.alias("pattern"),
        F.array_distinct(F.regexp_extract_all(literal, F.lit(WHOLE_TOKENS), 0)).alias("tokens"),
    )
    tokens = rules.select("*", F.explode_outer("tokens").alias("token"))
    counts = join_small(held.select("token"), tokens.select("token").distinct(), "token").groupBy("token").count()
    ranked = tokens.join(counts, "token", "left").groupBy("rule", "verdict", "order", "pattern").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("urls"), "token")).alias("rarest")
    )
    return ranked.select("rule", "verdict", "order", "pattern", F.coalesce("rarest.token", F.lit("")).alias("token"))
