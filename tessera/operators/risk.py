"""Risk measures over the report: portfolio, impairment, risk index and rankings.

A report line is portfolio or impairment according to its code's role in the
role table.  The role table is a short code list; when its size is within
the bound it becomes literal ``IN`` lists, which reach the Parquet scan as
pushed filters, otherwise it is joined on the code.  Every measure is one grouped
aggregate of conditional sums, so partial aggregation runs before the
shuffle and a hot institution costs one partial row per task, not a hot
partition.  The index is a ratio of sums, recomputed at each grain.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.measures import TOTAL, conditional_sum, ratio
from tessera.operators.joins import join_small, restrict_to
from tessera.operators.merge import merge_report
from tessera.operators.ordering import dense_rank
from tessera.session import checkpointed
from tessera.sources.writing import write_partitioned
from tessera.vocabulary import IMPAIRMENT_ROLE, PORTFOLIO_ROLE

ROLE_LIST_LIMIT = 10_000
PORTFOLIO_FLAG = "_tessera_portfolio"
IMPAIRMENT_FLAG = "_tessera_impairment"
CUTOFF_SUMS_SCHEMA = "nombre_entidad string, cod_uca int, portfolio decimal(38,2), impairment decimal(38,2), fechacorte date"


class Roles(NamedTuple):
    """Report-line codes of each role.

    A role table within the bound is held as code lists; a longer one is
    kept as a table with one row per code and joined instead.
    """

    portfolio: tuple[int, ...]
    impairment: tuple[int, ...]
    table: DataFrame | None = None


def load_roles(roles: DataFrame, limit: int = ROLE_LIST_LIMIT) -> Roles:
    """Read the role table into code lists, or keep it as a per-code table when longer than ``limit``."""
    rows = roles.select("subcuenta", "rol").limit(limit + 1).collect()
    if len(rows) > limit:
        per_code = roles.groupBy("subcuenta").agg(
            F.max(F.col("rol") == PORTFOLIO_ROLE).alias(PORTFOLIO_FLAG),
            F.max(F.col("rol") == IMPAIRMENT_ROLE).alias(IMPAIRMENT_FLAG),
        )
        return Roles((), (), per_code)
    portfolio = tuple(sorted({int(r["subcuenta"]) for r in rows if r["rol"] == PORTFOLIO_ROLE}))
    impairment = tuple(sorted({int(r["subcuenta"]) for r in rows if r["rol"] == IMPAIRMENT_ROLE}))
    return Roles(portfolio, impairment)


def flag_roles(report: DataFrame, roles: Roles) -> DataFrame:
    """The report with boolean portfolio and impairment flags per row.

    Code lists become ``IN`` tests; a role table beyond the bound is left-joined on the code.
    """
    report = report.drop(PORTFOLIO_FLAG, IMPAIRMENT_FLAG)
    if roles.table is None:
        code = F.col("subcuenta")
        return report.withColumns(
            {PORTFOLIO_FLAG: code.isin(list(roles.portfolio)), IMPAIRMENT_FLAG: code.isin(list(roles.impairment))}
        )
    flagged = join_small(report, roles.table, on="subcuenta", how="left")
    return flagged.withColumns(
        {flag: F.coalesce(F.col(flag), F.lit(False)) for flag in (PORTFOLIO_FLAG, IMPAIRMENT_FLAG)}
    )


def rows_with_role(report: DataFrame, roles: Roles, portfolio: bool = True, impairment: bool = True) -> DataFrame:
    """Only the rows of the chosen roles, flagged; with code lists the filter reaches the scan."""
    if roles.table is None:
        codes = (roles.portfolio if portfolio else ()) + (roles.impairment if impairment else ())
        report = report.where(F.col("subcuenta").isin(list(codes)))
    flagged = flag_roles(report, roles)
    keep = (F.col(PORTFOLIO_FLAG) if portfolio else F.lit(False)) | (F.col(IMPAIRMENT_FLAG) if impairment else F.lit(False))
    return flagged.where(keep)


def role_rows(report: DataFrame, roles: Roles) -> DataFrame:
    """Only the rows of portfolio or impairment lines."""
    return rows_with_role(report, roles)


def risk_measures(
    report: DataFrame,
    roles: Roles,
    by: Sequence[str] = (),
    value: str = "total_tarjetas",
) -> DataFrame:
    """``by`` columns, portfolio, impairment and risk index per group of ``report``.

    Each group present in ``report`` gives one row; a sum is NULL when the
    group has no row of its role or all its values are NULL.
    """
    v = F.col(value)
    flagged = flag_roles(report, roles)
    grouped = flagged.groupBy(*by) if by else flagged.groupBy()
    measures = grouped.agg(
        conditional_sum(v, F.col(PORTFOLIO_FLAG)).alias("portfolio"),
        conditional_sum(v, F.col(IMPAIRMENT_FLAG)).alias("impairment"),
    )
    return measures.withColumn("risk_index", ratio(F.col("impairment"), F.col("portfolio")))


def by_institution(report: DataFrame) -> DataFrame:
    """The report with its institution name as ``nombre_entidad``, compared exactly."""
    return report.withColumnRenamed("nombreentidad", "nombre_entidad")


def total_portfolio(report: DataFrame, roles: Roles, by: Sequence[str] = ("nombre_entidad",)) -> DataFrame:
    return risk_measures(by_institution(report), roles, by).select(*by, "portfolio")


def total_impairment(report: DataFrame, roles: Roles, by: Sequence[str] = ("nombre_entidad",)) -> DataFrame:
    return risk_measures(by_institution(report), roles, by).select(*by, "impairment")


def risk_index(report: DataFrame, roles: Roles, by: Sequence[str] = ("nombre_entidad",)) -> DataFrame:
    return risk_measures(by_institution(report), roles, by)


def entity_risk_ranking(
    report: DataFrame,
    roles: Roles,
    by: Sequence[str] = (),
) -> DataFrame:
    """Institutions by risk index with a dense rank, riskiest first, within each ``by`` group."""
    groups = list(by)
    # Ranking reads the measures twice; the report is aggregated once.
    measures = checkpointed(risk_measures(by_institution(report), roles, ["nombre_entidad", *groups]))
    ranked = dense_rank(measures, "risk_index", "rank", partition_by=groups, descending=True)
    return ranked.select("nombre_entidad", *groups, "risk_index", "rank")


def portfolio_health(report: DataFrame, roles: Roles) -> DataFrame:
    """One market-wide row of portfolio, impairment and risk index."""
    return risk_measures(role_rows(report, roles), roles)


def market_concentration(report: DataFrame, roles: Roles, n: int = 5) -> DataFrame:
    """The ``n`` institutions with the largest portfolio and their share of the market's.

    The top-n is a distributed take-ordered; the market total is a scalar
    subquery over the same filtered rows.
    """
    portfolio_rows = rows_with_role(by_institution(report), roles, impairment=False)
    per_entity = portfolio_rows.groupBy("nombre_entidad").agg(
        F.sum("total_tarjetas").cast(TOTAL).alias("portfolio")
    )
    market = portfolio_rows.agg(F.sum("total_tarjetas").cast(TOTAL).alias("market"))
    top = per_entity.where(F.col("portfolio").isNotNull()).orderBy(
        F.col("portfolio").desc(), F.col("nombre_entidad").asc_nulls_last()
    ).limit(n)
    return top.select("nombre_entidad", "portfolio", ratio(F.col("portfolio"), market.scalar()).alias("share"))


def impairment_breakdown(report: DataFrame, roles: Roles) -> DataFrame:
    """Each institution's impairment split by report line, with each line's share.

    The share's denominator is a window over the aggregated rows of one
    institution, which hold at most one row per impairment code.
    """
    rows = rows_with_role(by_institution(report), roles, portfolio=False)
    lines = rows.groupBy("nombre_entidad", "subcuenta").agg(F.sum("total_tarjetas").cast(TOTAL).alias("amount"))
    institution = Window.partitionBy("nombre_entidad")
    total = F.sum("amount").over(institution).cast(TOTAL)
    return lines.select("nombre_entidad", "subcuenta", "amount", ratio(F.col("amount"), total).alias("share"))


def franchise_market_share(report: DataFrame, roles: Roles, cutoff) -> DataFrame:
    """Each franchise code's portfolio at one cut-off and its share of that cut-off's market."""
    rows = rows_with_role(report.where(F.col("fechacorte") == F.lit(cutoff)), roles, impairment=False)
    per_code = rows.groupBy("cod_uca").agg(F.sum("total_tarjetas").cast(TOTAL).alias("portfolio"))
    market = rows.agg(F.sum("total_tarjetas").cast(TOTAL).alias("market"))
    return per_code.select("cod_uca", "portfolio", ratio(F.col("portfolio"), market.scalar()).alias("share"))


def month_end_portfolio(report: DataFrame, dim_fecha: DataFrame, roles: Roles) -> DataFrame:
    """Each institution's portfolio at every month's closing cut-off (``final_mes``).

    The closing dates are at most one per month, so the semi-join broadcasts.
    """
    closing = dim_fecha.where(F.col("final_mes")).select(
        F.col("fecha_corte").alias("fechacorte"), "anio", "mes_num"
    )
    rows = join_small(rows_with_role(by_institution(report), roles, impairment=False), closing, on="fechacorte")
    return rows.groupBy("nombre_entidad", "anio", "mes_num").agg(
        F.sum("total_tarjetas").cast(TOTAL).alias("portfolio")
    )


def materialize_risk_index(report: DataFrame, roles: Roles, path: str) -> DataFrame:
    """Store the risk measures by institution name and franchise code, replacing the stored table.

    The sums of each cut-off are stored beside them, so that
    ``refresh_risk_index`` can replace single cut-offs.
    """
    write_partitioned(cutoff_sums(report, roles), f"{path}_cutoffs", "fechacorte")
    return _store_index(report.sparkSession, path)


def refresh_risk_index(base: DataFrame, extract_rows: DataFrame, roles: Roles, path: str) -> DataFrame:
    """Bring the index stored under ``path`` from ``base`` up to date with a delivery.

    Only the cut-offs that the delivery touches are summed anew.  Repeating a
    delivery changes nothing.
    """
    touched = checkpointed(extract_rows.select("fechacorte").distinct())
    merged = merge_report(restrict_to(base, touched, "fechacorte"), extract_rows)
    write_partitioned(cutoff_sums(merged, roles), f"{path}_cutoffs", "fechacorte", dynamic=True)
    return _store_index(base.sparkSession, path)


def cutoff_sums(report: DataFrame, roles: Roles) -> DataFrame:
    """Portfolio and impairment by institution name, franchise code and cut-off."""
    return risk_measures(by_institution(report), roles, ["nombre_entidad", "cod_uca", "fechacorte"]).drop("risk_index")


def _store_index(spark: SparkSession, path: str) -> DataFrame:
    sums = spark.read.schema(CUTOFF_SUMS_SCHEMA).parquet(f"{path}_cutoffs").groupBy("nombre_entidad", "cod_uca").agg(
        *[F.sum(c).cast(TOTAL).alias(c) for c in ("portfolio", "impairment")]
    )
    sums.withColumn("risk_index", ratio(F.col("impairment"), F.col("portfolio"))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def concentration_index_by_cutoff(report: DataFrame, roles: Roles) -> DataFrame:
    """Herfindahl-Hirschman index of institution portfolio shares at each cut-off.

    The index is the sum of squared shares, computed as the sum of squared
    portfolios over the squared market total, so two aggregates and no join:
    1 when one institution holds the whole market, 1/n for n equal ones.
    """
    rows = rows_with_role(by_institution(report), roles, impairment=False).where(F.col("total_tarjetas").isNotNull())
    per_entity = rows.groupBy("fechacorte", "nombre_entidad").agg(F.sum("total_tarjetas").alias("_p"))
    market = per_entity.groupBy("fechacorte").agg(
        F.count("*").alias("institutions"),
        F.sum("_p").cast(TOTAL).alias("portfolio"),
        F.sum(F.col("_p").cast("double") * F.col("_p").cast("double")).alias("_squares"),
    )
    total = F.col("portfolio").cast("double")
    return market.select(
        "fechacorte", "institutions", "portfolio", ratio(F.col("_squares"), total * total).alias("hhi")
    )


def month_end_portfolio_change(report: DataFrame, dim_fecha: DataFrame, roles: Roles) -> DataFrame:
    """Each institution's month-end portfolio with the change from its previous month-end row.

    The window holds one institution's month-end rows, at most one per
    calendar month, so no group grows with the data.
    """
    month_ends = month_end_portfolio(report, dim_fecha, roles)
    history = Window.partitionBy("nombre_entidad").orderBy("anio", "mes_num")
    previous = F.lag("portfolio").over(history)
    return month_ends.select(
        "nombre_entidad", "anio", "mes_num", "portfolio",
        previous.alias("previous_portfolio"),
        (F.col("portfolio") - previous).cast(TOTAL).alias("change"),
        ratio(F.col("portfolio") - previous, previous).alias("change_ratio"),
    )


def portfolio_by_code(report: DataFrame, roles: Roles, cutoff: datetime.date) -> DataFrame:
    """Total of each portfolio line per institution code at one cut-off, over all names the code reports under."""
    lines = flag_roles(report.where(F.col("fechacorte") == F.lit(cutoff)), roles).where(F.col(PORTFOLIO_FLAG))
    return lines.groupBy("codigoentidad", "subcuenta").agg(F.sum("total_tarjetas").cast(TOTAL).alias("total_valor"))
