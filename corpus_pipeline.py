"""Turn raw documents into tokens for training, one written stage after another.

Each stage takes the session, the documents left by the one before and the
folder of tables, and returns the documents it keeps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_pairs, decontamination, jobs, language, line_dedup, similar_texts
from tessera.session import work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their language, which is told from the text where ``lang`` is NULL.

    Those without text or letters go, and so do those without ``lang`` that fit
    none of the languages named by the others.  If no document names its
    language, there is none to learn and all with letters stay.
    """
    model, bound = language.fit_languages_and_bound(docs)
    told = language.tell_languages(docs, model).where(F.col("text").rlike(r"\p{L}") & (F.col("lang").isNotNull() | (F.col("score") >= bound)))
    return told.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(language.UNKNOWN)))).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stood earlier; a document of which nothing is left goes."""
    left = line_dedup.drop_repeated_lines(docs).where("removed_lines = 0 or trim(text) <> ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near copies.

    Different texts under one doc_id, or without one, are documents of their own and stay.
    """
    first = similar_texts.link_similar(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("first")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("first")), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item and do not mostly consist of a shorter one."""
    found = decontamination.find_leaks(docs, jobs.table(spark, folder, "benchmark"))
    return found.where("not leaked").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as tokens, with the text that they decode to."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    encoded = byte_pairs.encode(docs, ranks, keep=["doc_id", "lang", "source"])
    decoded = byte_pairs.decode(encoded, ranks)
    return decoded.select("doc_id", "lang", "source", "tokens", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each is written to the shared folder and read again."""
    docs, written = jobs.table(spark, folder, "documents"), work_path(spark, "corpus", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
