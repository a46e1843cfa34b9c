"""Upserting validated extract rows into the flat report.

For each report key among the extract rows, the row latest by
(extraido_en, archivo, linea) wins: a ``max`` over a struct that leads with
those three fields, so partial aggregation picks each task's latest row
before the shuffle and a hot key never gathers in one task.  Base rows of
cut-offs that no extract touches pass through without a shuffle; only base
rows of touched cut-offs are anti-joined with the extract keys.  The set of
touched cut-offs is bounded by the number of calendar days in the report's
span, so it becomes a literal ``IN`` list that prunes a partitioned base and
reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import join_small, restrict_to
from tessera.sources.tables import REPORT_COLUMNS
from tessera.vocabulary import REPORT_KEY

ORIGIN = ("extraido_en", "archivo", "linea")
CHANGES = ("new_keys", "restated_keys", "changed_keys")


def latest_extract_rows(extract_rows: DataFrame, key: Sequence[str] = REPORT_KEY) -> DataFrame:
    """One row per report key: the extract row latest by (extraido_en, archivo, linea)."""
    payload = [c for c in REPORT_COLUMNS if c not in key]
    latest = extract_rows.groupBy(*key).agg(
        F.max(F.struct(*[F.col(c) for c in ORIGIN], *[F.col(c) for c in payload])).alias("_latest")
    )
    return latest.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in (*payload, *ORIGIN)])


def merge_report(base: DataFrame, extract_rows: DataFrame, key: Sequence[str] = REPORT_KEY) -> DataFrame:
    """The base report with every extract key replaced by its latest extract row.

    Base rows whose key appears in no extract stay exactly as they are,
    repeats and NULL codes included.  Merging again with the same extracts
    changes nothing.
    """
    latest = latest_extract_rows(extract_rows, key)
    touched = extract_rows.select("fechacorte").distinct()
    untouched_base = restrict_to(base, touched, "fechacorte", keep=False)
    touched_base = restrict_to(base, touched, "fechacorte")
    kept = touched_base.join(latest.select(*key), list(key), "left_anti")
    return (
        untouched_base.select(*REPORT_COLUMNS)
        .unionByName(kept.select(*REPORT_COLUMNS))
        .unionByName(latest.select(*REPORT_COLUMNS))
    )


def report_history(base: DataFrame, extract_rows: DataFrame, key: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Every version of each reported line, with the time from which and until which it was the known one.

    Rows of ``base`` were known from the start (NULL).  Each extraction's last row
    of a key is a version, unless it repeats the one before in every column.
    The rows known at a given time are the merge of all extractions up to then.
    The window holds one key's extractions.
    """
    payload = [c for c in REPORT_COLUMNS if c not in key]
    kept = F.max(F.struct("archivo", "linea", F.struct(*payload).alias("values")))["values"]
    versions = extract_rows.groupBy(*key, F.col("extraido_en").alias("known_from")).agg(kept.alias("_values"))
    times = Window.partitionBy(*key).orderBy("known_from")
    changed = versions.withColumn("_before", F.lag("_values").over(times)).where(~F.col("_values").eqNullSafe(F.col("_before")))
    later = changed.select(*key, "_values.*", "known_from", F.lead("known_from").over(times).alias("known_to"))

    first = extract_rows.groupBy(*key).agg(F.min("extraido_en").alias("known_to"))
    touched = extract_rows.select("fechacorte").distinct()
    replaced = restrict_to(base, touched, "fechacorte").join(first, list(key), "left")
    untouched = restrict_to(base, touched, "fechacorte", keep=False).withColumn("known_to", F.lit(None).cast("timestamp"))
    columns = [*REPORT_COLUMNS, F.lit(None).cast("timestamp").alias("known_from"), "known_to"]
    return untouched.select(columns).unionByName(replaced.select(columns)).unionByName(later.select(*REPORT_COLUMNS, "known_from", "known_to"))


def delivery_changes(base: DataFrame, extract_rows: DataFrame, key: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Per extract file and cut-off: keys it added, keys it restated, and those whose value it changed.

    Files count in the order of (``delivered``, ``archivo``).  A file's keys are
    compared with the last line that the latest earlier file has for them, or
    else with the rows of ``base``, where one differing row is enough.  The
    window holds one key's files.
    """
    value = F.col("total_tarjetas")
    last = extract_rows.groupBy("archivo", "delivered", *key).agg(F.max(F.struct("extraido_en", "linea", value)).alias("_last"))
    files = Window.partitionBy(*key).orderBy("delivered", "archivo")
    before = last.select("*", F.col("_last.total_tarjetas").alias("_new"), F.lag("_last").over(files).alias("_before"))
    held = base.where(F.col("subcuenta").isNotNull()).groupBy(*key).agg(
        F.min(value).alias("_least"), F.max(value).alias("_most"), F.count_if(value.isNull()).alias("_nulls")
    )
    new = F.col("_new")
    differs = F.when(new.isNull(), F.col("_most").isNotNull()).otherwise(
        (F.col("_nulls") > 0) | F.coalesce((F.col("_least") != new) | (F.col("_most") != new), F.lit(False))
    )
    restated = F.col("_before").isNotNull() | F.col("_nulls").isNotNull()
    changed = F.when(F.col("_before").isNotNull(), ~F.col("_before.total_tarjetas").eqNullSafe(new)).otherwise(F.col("_nulls").isNotNull() & differs)
    judged = before.join(held, list(key), "left")
    return judged.groupBy("archivo", "fechacorte").agg(
        *[F.count_if(rule).alias(name) for name, rule in zip(CHANGES, (~restated, restated, changed), strict=True)]
    )


def restated_values(base: DataFrame, extract_rows: DataFrame, key: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Report keys present in the base and the extracts, with old values and the kept new value.

    ``changed`` is true when some base value differs from the new one, NULL
    against a value counting as different.
    """
    latest = latest_extract_rows(extract_rows, key).select(*key, F.col("total_tarjetas").alias("new_total"))
    candidates = restrict_to(base, extract_rows.select("fechacorte").distinct(), "fechacorte")
    joined = candidates.join(latest, list(key), "inner")
    return joined.groupBy(*key).agg(
        F.count("*").alias("base_rows"),
        F.min("total_tarjetas").alias("old_min"),
        F.max("total_tarjetas").alias("old_max"),
        F.first("new_total").alias("new_total"),
        F.max((~F.col("total_tarjetas").eqNullSafe(F.col("new_total"))).cast("int")).alias("_changed"),
    ).select(*key, "base_rows", "old_min", "old_max", "new_total", (F.col("_changed") == 1).alias("changed"))


def extract_cutoff_summary(base: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """Per cut-off of the valid extract rows: lines, distinct keys, files, and whether it is new."""
    summary = extract_rows.groupBy("fechacorte").agg(
        F.count("*").alias("lines"),
        F.count_distinct(F.struct("codigoentidad", "cod_uca", "subcuenta")).alias("report_keys"),
        F.count_distinct("archivo").alias("files"),
    )
    known = base.select("fechacorte").distinct()
    flagged = join_small(summary, known.withColumn("_known", F.lit(True)), on="fechacorte", how="left")
    return flagged.select(
        "fechacorte", "lines", "report_keys", "files", F.col("_known").isNull().alias("is_new")
    )
