"""What a series of reports suggests: implausible values, the drivers of the risk index, and the portfolio to come.

Every window below holds one series of cut-offs, so its rows are bounded by the
calendar, not by the size of the report.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.measures import ratio
from tessera.operators.risk import IMPAIRMENT_FLAG, PORTFOLIO_FLAG, Roles, role_rows, rows_with_role

USUAL_ROWS, LEAST_ROWS, FAR = 12, 6, 10
FORECAST_MONTHS, LEAST_MONTHS = 12, 3
LEVEL_MONTHS, GROWTH_MONTHS = 6, 60
"""The last months whose median is the level to start from, and those whose yearly growth is carried on."""


def implausible_values(lines: DataFrame) -> DataFrame:
    """Values more than ten times above or below the median of the twelve before them in their series.

    ``lines`` has one row per reported line.  A series is one institution,
    franchise and report line; it is judged from its seventh value on, where the
    median is above zero.
    """
    series = Window.partitionBy("codigoentidad", "cod_uca", "subcuenta").orderBy("fechacorte").rowsBetween(-USUAL_ROWS, -1)
    value, earlier = F.col("total_tarjetas"), F.col("_earlier")
    seen = lines.where(value.isNotNull()).withColumn("_earlier", F.array_sort(F.collect_list(value).over(series)))
    middle = F.get(earlier, F.floor((F.size(earlier) - 1) / 2).cast("int")) + F.get(earlier, F.floor(F.size(earlier) / 2).cast("int"))
    judged = seen.where(F.size(earlier) >= LEAST_ROWS).withColumn("usual_value", (middle * F.expr("0.5")).cast("decimal(38,3)"))
    usual = F.col("usual_value")
    far = (value > usual * FAR) | (value * FAR < usual)
    return judged.where((usual > 0) & far).select("codigoentidad", "cod_uca", "subcuenta", "fechacorte", "total_tarjetas", "usual_value")


def risk_index_drivers(report: DataFrame, roles: Roles, start: datetime.date, end: datetime.date) -> DataFrame:
    """What each institution contributed to the change of the market's risk index between two cut-offs.

    ``own_change`` comes from its own index at its average share of the market,
    ``share_change`` from its share.  All three are NULL when the market has no
    portfolio at one of the cut-offs.
    """
    rows = role_rows(report.where(F.col("fechacorte").isin(start, end)), roles)

    def total(flag: str, day: datetime.date):
        return F.coalesce(F.sum(F.when(F.col(flag) & (F.col("fechacorte") == F.lit(day)), F.col("total_tarjetas"))), F.lit(0)).cast("decimal(38,2)")

    sums = rows.groupBy("codigoentidad").agg(
        *[total(flag, day).alias(name) for name, flag, day in (("p0", PORTFOLIO_FLAG, start), ("p1", PORTFOLIO_FLAG, end), ("i0", IMPAIRMENT_FLAG, start), ("i1", IMPAIRMENT_FLAG, end))]
    )
    market = sums.agg(F.sum("p0").alias("p0"), F.sum("p1").alias("p1"))
    placed = sums.withColumns({"m0": market.select("p0").scalar(), "m1": market.select("p1").scalar()})
    p0, p1, i0, i1, m0, m1 = (F.col(c) for c in ("p0", "p1", "i0", "i1", "m0", "m1"))
    own = (ratio(p0, m0) + ratio(p1, m1)) / 2 * (ratio(i1, p1) - ratio(i0, p0))
    found = placed.select(
        "codigoentidad",
        (ratio(i1, m1) - ratio(i0, m0)).alias("contribution"),
        F.when((m0 != 0) & (m1 != 0), F.coalesce(own, F.lit(0.0))).alias("own_change"),
    )
    return found.withColumn("share_change", F.col("contribution") - F.col("own_change"))


def portfolio_forecast(lines: DataFrame, roles: Roles, origin: datetime.date, months: int = FORECAST_MONTHS) -> DataFrame:
    """Each institution's expected portfolio in the months after ``origin``, from one row per reported line.

    A forecast starts from the median of the last six months and goes on at the
    median yearly growth of the last five years, or level where no month can be
    compared with the year before.  Institutions with fewer than three months of
    portfolio have none.
    """
    portfolio = rows_with_role(lines.where(F.col("fechacorte") <= F.lit(origin)), roles, impairment=False)
    cutoffs = portfolio.groupBy("codigoentidad", "fechacorte").agg(F.sum("total_tarjetas").alias("_p"))
    at = F.year("fechacorte") * 12 + F.month("fechacorte")
    monthly = cutoffs.groupBy("codigoentidad", at.alias("at")).agg(F.max_by("_p", "fechacorte").cast("double").alias("p")).where("p > 0")
    history = Window.partitionBy("codigoentidad")
    year_before = F.first("p").over(history.orderBy("at").rangeBetween(-12, -12))
    recent = monthly.withColumns({"back": F.row_number().over(history.orderBy(F.desc("at"))), "year_before": year_before})
    last = F.col("back") <= LEVEL_MONTHS
    fitted = recent.groupBy("codigoentidad").agg(
        F.count("*").alias("n"),
        F.median(F.when(last, F.col("p"))).alias("level"),
        F.avg(F.when(last, F.col("at"))).alias("centre"),
        F.coalesce(F.median(F.when(F.col("back") <= GROWTH_MONTHS, F.log(F.col("p") / F.col("year_before")))), F.lit(0.0)).alias("growth"),
    )
    ahead = fitted.where(F.col("n") >= LEAST_MONTHS).select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead"))
    month = F.add_months(F.lit(origin.replace(day=1)), F.col("ahead"))
    distance = F.lit(origin.year * 12 + origin.month) + F.col("ahead") - F.col("centre")
    return ahead.select("codigoentidad", month.alias("month"), (F.col("level") * F.exp(F.col("growth") * distance / 12)).alias("forecast"))
