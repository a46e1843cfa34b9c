"""Drill-downs, top-k reports, distinct lists and column profiles.

Filters on cut-off, label or institution are applied to the report before
its rows are keyed into the fact, so they reach the Parquet scan as pushed
filters; the dimension joins are then broadcast.  Top-k reports use
``orderBy().limit()``, which Spark runs as a distributed take-ordered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import key_to_date
from tessera.functions.measures import TOTAL
from tessera.functions.metrics import AMOUNT, COUNT
from tessera.operators.joins import join_small
from tessera.operators.star import FACT_COLUMNS, Star, conform
from tessera.vocabulary import METRICS, STAR_TABLES

DETAIL_COLUMNS: tuple[str, ...] = (
    "nombre_entidad", "nombre_uca", "descripcion", "persona_natural", "persona_juridica", "valor",
)


def lookup_descriptions(star: Star, labels: Sequence[str] = ()) -> DataFrame:
    """Rows of the description dimension whose label equals one of ``labels``; all rows when empty."""
    dim = star.dim_descripcion
    if not labels:
        return dim
    return dim.where(F.col("descripcion").isin(list(labels)))


def with_names(star: Star, rows: DataFrame) -> DataFrame:
    """Report rows in the fact's shape with institution, franchise and line names.

    Names and labels match their keys one to one, so rows that have both keep
    them as they are and no key is built.  The franchise dimension has no key:
    a code with n names gives n rows.
    """
    named = conform(rows, star.count_codes).where("nombreentidad is not null and descripcion is not null")
    return join_small(named.withColumnRenamed("nombreentidad", "nombre_entidad"), star.dim_uca, on="cod_uca")


def description_detail(star: Star, report: DataFrame, label: str) -> DataFrame:
    """Institution, franchise and the three measures of every fact row with exactly this label."""
    return with_names(star, report.where(F.col("descripcion") == label)).select(*DETAIL_COLUMNS)


def snapshot_detail(star: Star, report: DataFrame, pattern: str, date_key: int) -> DataFrame:
    """Fact rows at one cut-off whose label contains ``pattern`` (case-sensitive), largest value first."""
    rows = report.where(
        (F.col("fechacorte") == F.lit(key_to_date(date_key))) & F.col("descripcion").contains(pattern)
    )
    detail = with_names(star, rows).select(*DETAIL_COLUMNS, "id_fecha")
    return detail.orderBy(F.col("valor").desc_nulls_first())


def year_end_detail(tables: Mapping[str, DataFrame], pattern: str, year: int) -> DataFrame:
    """Stored fact rows at the last cut-off of a year whose label contains ``pattern``, with names.

    The date dimension finds the cut-off, and Spark then reads only that
    cut-off's folder of the fact.
    """
    dates = tables["dim_fecha"].where(F.col("final_mes") & (F.col("anio") == year))
    last = dates.orderBy(F.desc("id_fecha")).limit(1).select("id_fecha")
    labels = tables["dim_descripcion"].where(F.col("descripcion").contains(pattern))
    rows = join_small(tables[STAR_TABLES[0]], last, on="id_fecha", rows=1)
    for dim, key in ((labels, "id_descripcion"), (tables["dim_nombre_entidad"], "id_nombre_entidad"), (tables["dim_uca"], "cod_uca")):
        rows = join_small(rows, dim, on=key)
    return rows.select(*DETAIL_COLUMNS, "id_fecha")


def balance_by_description(
    report: DataFrame, pattern: str, date_key: int, entity: str | None = None
) -> DataFrame:
    """Total value per label containing ``pattern`` at one cut-off, optionally for one exact name."""
    condition = (F.col("fechacorte") == F.lit(key_to_date(date_key))) & F.col("descripcion").contains(pattern)
    if entity is not None:
        condition = condition & (F.col("nombreentidad") == entity)
    return report.where(condition).groupBy("descripcion").agg(F.sum("total_tarjetas").cast(TOTAL).alias("total_valor"))


def largest_balance_holder(report: DataFrame, pattern: str, date_key: int) -> str | None:
    """The institution name with the most lines whose label contains ``pattern`` at one cut-off; a tie goes to the first name."""
    lines = report.where(
        (F.col("fechacorte") == F.lit(key_to_date(date_key))) & F.col("descripcion").contains(pattern) & F.col("nombreentidad").isNotNull()
    )
    first = lines.groupBy("nombreentidad").count().orderBy(F.desc("count"), "nombreentidad").first()
    return first["nombreentidad"] if first else None


def split_measures(fact: DataFrame) -> DataFrame:
    """The single value column split into a peso amount and a unit count by metric type."""
    metric = F.col("id_tipo_metrica")
    return fact.select(
        "id_nombre_entidad", "cod_uca", "id_descripcion", "id_fecha", "id_tipo_metrica",
        F.when(metric == AMOUNT, F.col("valor")).alias("monto_total"),
        F.when(metric == COUNT, F.col("valor")).alias("cantidad_tarjetas"),
    )


def top_by(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows by ``column`` descending, NULLs first as a descending SQL sort puts them."""
    return df.orderBy(F.col(column).desc_nulls_first()).limit(n)


def top_individual_values(fact: DataFrame, n: int = 10) -> DataFrame:
    return top_by(fact, "persona_natural", n).select(*FACT_COLUMNS)


def top_values(fact: DataFrame, n: int = 10) -> DataFrame:
    return top_by(fact, "valor", n).select(*FACT_COLUMNS)


def latest_raw_rows(report: DataFrame, n: int = 10) -> DataFrame:
    """``n`` report rows of the latest cut-offs."""
    return top_by(report, "fechacorte", n)


def latest_dates(dim_fecha: DataFrame, n: int = 10) -> DataFrame:
    return dim_fecha.orderBy(F.col("id_fecha").desc()).limit(n)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for a quick look."""
    return df.limit(n)


def sample_by_metric(star: Star, n: int = 10) -> DataFrame:
    """Up to ``n`` joined rows of each metric type, as label, metric name and value.

    One limited query per metric type of the (two-row) metric dimension,
    unioned: each stops reading once it has its rows.
    """
    labelled = conform(star.report, star.count_codes).where(F.col("descripcion").isNotNull())
    joined = join_small(labelled, star.dim_metrica, on="id_tipo_metrica", rows=len(METRICS))
    parts = [
        joined.where(F.col("id_tipo_metrica") == metric_id).select("descripcion", "tipo_metrica", "valor").limit(n)
        for metric_id, *_ in METRICS
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def metric_types_present(fact: DataFrame) -> DataFrame:
    return fact.select("id_tipo_metrica").distinct()


def cutoff_days(dim_fecha: DataFrame) -> DataFrame:
    return dim_fecha.select("dia_num").distinct()


def code_description_pairs(report: DataFrame) -> DataFrame:
    return report.select("subcuenta", "descripcion").distinct()


def cutoff_dates(report: DataFrame) -> DataFrame:
    return report.select("fechacorte").distinct()


def card_counts_by_franchise(report: DataFrame, active_code: int = 5) -> DataFrame:
    """Active cards (code 5 lines) per franchise code and cut-off."""
    rows = report.where(F.col("subcuenta") == active_code)
    return rows.groupBy("cod_uca", "fechacorte").agg(F.sum("total_tarjetas").cast(TOTAL).alias("active_cards"))


def profile_columns_approx(report: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per column: exact non-NULL count and HyperLogLog++ distinct estimate, in one pass."""
    aggregates: list[Column] = []
    for c in report.columns:
        aggregates.append(F.count(c).alias(f"{c}__non_null"))
        aggregates.append(F.approx_count_distinct(c, relative_error).alias(f"{c}__distinct"))
    row = report.agg(*aggregates)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__non_null").cast("long").alias("non_null"),
                F.col(f"{c}__distinct").cast("long").alias("approx_distinct"),
            )
            for c in report.columns
        ]
    )
    return row.select(F.explode(pairs).alias("p")).select("p.*")


def value_quantiles_approx(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per code: row count and approximate median and 90th percentile of the value.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    tasks, so a large code costs no more memory than a small one.  Estimates
    are doubles; a second aggregate replaces each by the nearest value of the
    code, so large amounts keep all their digits.
    """
    rows = report.where(F.col("total_tarjetas").isNotNull())
    quantiles = F.percentile_approx("total_tarjetas", [0.5, 0.9], accuracy)
    grouped = rows.groupBy("subcuenta").agg(F.count("*").alias("rows"), quantiles.alias("_q"))
    value = F.col("total_tarjetas")
    estimated = join_small(rows.select("subcuenta", value), grouped, on="subcuenta", null_safe=True)
    nearest = [
        F.min(F.struct(F.abs(value - F.col("_q")[i]), value))["total_tarjetas"].alias(name) for i, name in enumerate(("p50", "p90"))
    ]
    return estimated.groupBy("subcuenta", "rows").agg(*nearest)
