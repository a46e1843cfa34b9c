"""The corpus operators as jobs over a folder of tables.

Each job is a function of (spark, folder) that applies one operator to its
whole table, with production parameters, and returns one row per input row.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    byte_pairs,
    conversations,
    decontamination,
    exact_copies,
    language,
    line_dedup,
    manifest,
    page_text,
    repeated_strings,
    sentence_pieces,
    shards,
    similar_texts,
    url_rules,
)

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SHARDS = 40
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be crawled, judged by host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict", "url")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and how many documents it is linked to."""
    return similar_texts.link_similar(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also stands in a benchmark item."""
    docs = table(spark, folder, "documents")
    found = decontamination.find_leaks(docs, table(spark, folder, "benchmark"), keep=["doc_id"])
    items = F.size("hit_items").cast("long")
    digest = F.sha2(F.array_join("hit_items", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", items.alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "hit_spans"
    )


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Each document's tokens and the text they decode to, as counts and digests.

    ``vocabulary`` is the folder of vocabulary files, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    ranks = byte_pairs.read_ranks(os.path.join(vocabulary or os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = byte_pairs.encode(table(spark, folder, "documents"), ranks, keep=["doc_id"])
    return byte_pairs.decode(encoded, ranks).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Each document's pieces, the bytes they cover and the text they decode to, as counts and digests.

    ``vocabulary`` is as for ``token_round_trip``.
    """
    pieces = sentence_pieces.read_vocabulary(os.path.join(vocabulary or os.environ["TOKENIZER_DIR"], PIECES))
    encoded = sentence_pieces.encode(table(spark, folder, "documents"), pieces, keep=["doc_id"])
    digested = encoded.select("doc_id", "tokens", (F.element_at("offsets", -1) - F.element_at("offsets", 1)).alias("n_bytes"))
    return sentence_pieces.decode(digested, pieces).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_bytes",
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages of three lines or more that stood earlier in the corpus."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without the strings of 200 bytes that stand elsewhere too."""
    found = repeated_strings.remove_repeated_strings(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document among 40, and its shard among 41."""
    text = F.coalesce("text", F.lit(""))
    records = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    dealt = shards.deal(records, "doc_id", [1.0] * SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_copies.find_copies(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, told by a model of four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.fit_languages(docs.where(~held_out))
    found = language.tell_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract_text(table(spark, folder, "pages"), page_text.train_labeller(), keep=["page_id", "url"])


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a Merkle tree by source, and whether it still folds to the root.

    A fifth of the documents is checked with A-Z of its text in lower case, which the proof must reveal.
    """
    docs, upper = table(spark, folder, "documents"), string.ascii_uppercase
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = manifest.digest(*fields, F.col("text"))
    changed = manifest.digest(*fields, F.translate("text", upper, upper.lower()))
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(tampered, changed).alias("changed"))
    proof = F.col("proof")
    folded = manifest.prove(leaves, "source", ["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(proof), 256).alias("proof_sha256"),
        manifest.fold(F.coalesce("changed", "leaf"), proof).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """What is wrong with each conversation once a quarter of the turns is damaged, and the cheapest repair."""
    turns = table(spark, folder, "conversations").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    name = F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("conv_id", "turn")])
    damage = turns.withColumn("damage", F.crc32(name.cast("binary")) % 20).where("damage <> 0")
    kind, text = F.col("damage"), F.col("text")
    damaged = damage.select(
        "conv_id", "turn", F.when(kind == 4, "user").otherwise(F.col("role")).alias("role"),
        F.when(kind == 1, "").when(kind == 2, F.regexp_replace(text, "[.!?]", "")).otherwise(text).alias("text"),
        F.explode(F.when(kind == 3, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))).alias("copy"),
    ).drop("copy")
    plans, repaired = conversations.repair(damaged, "conv_id", "turn")
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = damaged.groupBy("conv_id").agg(F.coalesce(numbers, F.lit(0)).alias("gaps"))
    digests = conversations.digest_turns(repaired, "conv_id")

    together = turns.select("conv_id").distinct().unionByName(gaps, True).unionByName(plans, True).unionByName(digests, True)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return together.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
