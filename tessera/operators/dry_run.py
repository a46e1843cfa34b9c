"""What a delivery would change in the star, found without writing anything."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.audit import multiset_difference
from tessera.operators.dimensions import report_values
from tessera.operators.merge import merge_report
from tessera.operators.ordering import Numbered, number_by_bounds
from tessera.operators.star import FACT_COLUMNS, Star, fact_rules

FACT = "fact_tarjetas_credito_debito"


def cutoff_digests(fact: DataFrame) -> DataFrame:
    """Per cut-off: the number of fact rows and two sums of row hashes, equal for equal rows in any order."""
    columns = [F.col(c) for c in FACT_COLUMNS]
    parts = [*columns, *[c.isNull() for c in columns]]  # a hash passes over NULLs, so it is told where they are
    sums = [F.sum(F.xxhash64(F.lit(salt), *parts).cast("decimal(20,0)")).alias(f"digest_{salt}") for salt in (1, 2)]
    return fact.groupBy("id_fecha").agg(F.count("*").alias("rows"), *sums)


def differing_cutoffs(one: DataFrame, other: DataFrame) -> list[datetime.date]:
    """Cut-offs whose fact rows are not the same in both; at most one for each calendar day reaches the driver."""
    digests = [set(map(tuple, cutoff_digests(fact).collect())) for fact in (one, other)]
    return [datetime.datetime.strptime(str(day), "%Y%m%d").date() for day in sorted({row[0] for row in digests[0] ^ digests[1]})]


def dry_run_diff(report: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """Per star table, rows only in the star of ``report`` and only in the star after the delivery.

    Rows are compared as published, surrogate keys included.  Each cut-off of
    the fact has a digest, and only those that differ are compared row by
    row.  A new institution name moves the keys of all names after it, and
    with them most cut-offs.  Nothing is written: the extract rows and the
    distinct names are held by the executors during the comparison.
    """
    spark = report.sparkSession
    held = [extract_rows.persist()]

    def number(pairs: DataFrame, columns: list[str], key: str) -> Numbered:
        held.append(pairs.distinct().persist())
        return number_by_bounds(held[-1], columns, key)

    try:
        stars = [Star(rows, values=report_values(rows, fact_rules(), number)) for rows in (report, merge_report(report, held[0]))]
        days = differing_cutoffs(*[star.fact for star in stars])
        old, new = [
            {**star.tables(), FACT: star.fact_of(star.report.where(F.col("fechacorte").isin(days)))} for star in stars
        ]
        changes = [
            multiset_difference(old[name], new[name].select(old[name].columns)).select(F.lit(name).alias("table_name"), "only_published", "only_rebuilt")
            for name in old
        ]
        counts = reduce(DataFrame.unionByName, changes)
        rows = counts.collect()  # one for each table
    finally:
        for frame in held:
            frame.unpersist()
    return spark.createDataFrame(rows, counts.schema)
