"""Reports over time: institutions' history and missed months, purchases through the year, one row per reported line.

Every window below holds one institution or franchise after aggregation, so
its rows are bounded by the calendar, not by the size of the report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.measures import TOTAL, ratio
from tessera.functions.numbers import colombian_to_decimal
from tessera.vocabulary import CONCEPT_CODES, PURCHASE_CODES, REPORT_KEY

AMOUNTS = ("persona_natural", "persona_juridica", "total_tarjetas")


def reporting_gaps(report: DataFrame) -> DataFrame:
    """Runs of months in which an institution did not report although others did, after its first report.

    ``next_report`` is NULL for an institution that has stopped.  The list of
    reporting months has one entry per calendar month.
    """
    month = F.trunc("fechacorte", "month")
    months = report.agg(F.array_sort(F.collect_set(month)).alias("months"))
    reported = report.groupBy("codigoentidad", month.alias("_month")).agg(
        F.min("fechacorte").alias("_first"), F.max("fechacorte").alias("last_report")
    )
    placed = reported.withColumn("_months", months.scalar()).select(
        "*", F.array_position("_months", F.col("_month")).alias("_at"), (F.size("_months") + 1).alias("_end")
    )
    history = Window.partitionBy("codigoentidad").orderBy("_at")
    missing = F.coalesce(F.lead("_at").over(history), F.col("_end")) - F.col("_at") - 1
    gaps = placed.select(
        "codigoentidad", "last_report", F.lead("_first").over(history).alias("next_report"), missing.cast("int").alias("missing_months")
    )
    return gaps.where(F.col("missing_months") > 0)


def year_to_date_purchases(report: DataFrame, codes: Sequence[int] = PURCHASE_CODES) -> DataFrame:
    """Purchases per franchise code and month, cumulated from January, beside the same months of the year before."""
    purchases = report.where(F.col("subcuenta").isin(list(codes)))
    monthly = purchases.groupBy(
        "cod_uca", F.year("fechacorte").alias("anio"), F.month("fechacorte").alias("mes_num")
    ).agg(F.sum("total_tarjetas").cast(TOTAL).alias("amount"))
    year = Window.partitionBy("cod_uca", "anio").orderBy("mes_num")
    cumulated = monthly.withColumn("year_to_date", F.sum("amount").over(year).cast(TOTAL))
    before = monthly.select(
        "cod_uca", (F.col("anio") + 1).alias("anio"), F.col("mes_num").alias("_month"), F.col("amount").alias("_amount")
    )
    same_months = F.when(F.col("_month") <= F.col("mes_num"), F.col("_amount"))
    compared = cumulated.join(before, ["cod_uca", "anio"], "left").groupBy(*cumulated.columns).agg(
        F.sum(same_months).cast(TOTAL).alias("prior_year_to_date")
    )
    return compared.withColumn("ratio", ratio(F.col("year_to_date"), F.col("prior_year_to_date")))


def entity_history(report: DataFrame) -> DataFrame:
    """One row per period in which an institution code kept its name and type.

    Names are compared in upper case with single spaces.  At each cut-off the
    name and type on most rows count; a tie goes to the lower type, then to the
    first name in code-point order.
    """
    name = F.trim(F.regexp_replace(F.upper("nombreentidad"), r"(?U)\s+", " "))
    counted = report.where(F.col("nombreentidad").isNotNull()).groupBy(
        "codigoentidad", "fechacorte", "tipoentidad", name.alias("nombre_entidad")
    ).count()
    usual = counted.groupBy("codigoentidad", "fechacorte").agg(
        F.min(F.struct(-F.col("count"), "tipoentidad", "nombre_entidad")).alias("_usual")
    ).select("codigoentidad", "fechacorte", "_usual.nombre_entidad", "_usual.tipoentidad")
    history = Window.partitionBy("codigoentidad").orderBy("fechacorte")
    held = F.struct("nombre_entidad", "tipoentidad")
    starts = usual.withColumn("_before", F.lag(held).over(history)).where(~held.eqNullSafe(F.col("_before")))
    return starts.select(
        "codigoentidad", "nombre_entidad", "tipoentidad", F.col("fechacorte").alias("valid_from"),
        F.date_sub(F.lead("fechacorte").over(history), 1).alias("valid_to"),
    )


def deduplicate_report(report: DataFrame, key: Sequence[str] = REPORT_KEY) -> tuple[DataFrame, DataFrame]:
    """The report with one row per reported line, and the rows set aside.

    A line whose rows hold different amounts is contradictory: all its rows are
    set aside unchanged, as are rows without a code.  Names and labels that
    differ between the rows of a line are taken from the first in code-point
    order.
    """
    judged = judged_rows(report, key)
    aside = judged.where("_differs").select(*report.columns).unionByName(report.where(F.col("subcuenta").isNull()))
    return _one_row_per_line(judged, report.columns, key), aside


def judged_rows(report: DataFrame, key: Sequence[str] = REPORT_KEY) -> DataFrame:
    """The rows with a code, each with the values of its line, whether they differ, and its number in the line.

    Rows move once, to the other cut-offs of their series, so that what follows
    over a series needs no further shuffle.  The windows hold one line.
    """
    placed = report.where(F.col("subcuenta").isNotNull()).repartition(*[c for c in key if c != "fechacorte"])
    line = Window.partitionBy(*key).orderBy("fechacorte")
    whole = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = {c: F.col(c) for c in report.columns if c not in key} | {"persona_natural": F.col("_natural")}
    least = {f"_line_{c}": F.min(value).over(whole) for c, value in values.items()}
    differs = F.greatest(*[F.coalesce(F.min(values[c]).over(whole) < F.max(values[c]).over(whole), F.lit(False)) for c in AMOUNTS])
    return placed.withColumn("_natural", colombian_to_decimal(F.col("persona_natural"))).select(
        *report.columns, *[value.alias(c) for c, value in least.items()], differs.alias("_differs"), F.row_number().over(line).alias("_row")
    )


def _one_row_per_line(judged: DataFrame, columns: Sequence[str], key: Sequence[str]) -> DataFrame:
    return judged.where("_row = 1 and not _differs").select(*[F.col(c if c in key else f"_line_{c}").alias(c) for c in columns])


def store_deduplicated(report: DataFrame, lines_path: str, aside_path: str, key: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Write both tables of ``deduplicate_report`` from one pass over the report, and return the first as read back."""
    spark, columns = report.sparkSession, report.columns
    # Lines and contradictory rows share their columns: the latter also keep the individuals' part as it was written.
    values = [F.when(F.col("_differs"), F.col(c)).otherwise(F.col(f"_line_{c}")).alias(c) for c in columns if c not in (*key, "persona_natural")]
    natural = F.when(~F.col("_differs"), F.col("_line_persona_natural")).alias("_natural")
    written = F.when(F.col("_differs"), F.col("persona_natural")).alias("persona_natural")
    judged_rows(report, key).where("_differs or _row = 1").select(*key, *values, natural, written, "_differs").write.mode("overwrite").parquet(lines_path)
    stored = spark.read.parquet(lines_path)
    aside = stored.where("_differs").select(*columns).unionByName(report.where(F.col("subcuenta").isNull()))
    aside.write.mode("overwrite").parquet(aside_path)
    return stored.where("not _differs").withColumn("persona_natural", F.col("_natural")).select(*columns)


def wide_report(lines: DataFrame, codes: Sequence[int] = CONCEPT_CODES) -> DataFrame:
    """One row per institution, franchise and cut-off with one column per report line, from one row per reported line.

    A column is NULL where the line was not reported; every column exists, whether its code occurs or not.
    """
    columns = [F.max(F.when(F.col("subcuenta") == code, F.col("total_tarjetas"))).alias(f"subcuenta_{code}") for code in codes]
    return lines.where(F.col("subcuenta").isin(list(codes))).groupBy("codigoentidad", "cod_uca", "fechacorte").agg(*columns)
