"""Earlier states of the report, drivers of the risk index and forecasts, each against plain Python or later reports."""

import datetime
import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from tessera.operators import merge, outlook
from tessera.operators.history import deduplicate_report
from tessera.operators.risk import Roles
from tessera.plans import card_queries
from tessera.sources.exports import valid_export_rows
from tessera.sources.tables import CARD_REPORT_SCHEMA, REPORT_COLUMNS, read_card_report, read_report_exports
from tests.comparison import assert_same_multiset, spark_rows


def test_every_earlier_state_of_the_report_can_be_read(spark, sf0001):
    base, rows = read_card_report(spark, sf0001), valid_export_rows(read_report_exports(spark, sf0001)).cache()
    # A delivery that changes nothing, a day after each real one.
    again = rows.withColumns({"extraido_en": F.col("extraido_en") + F.expr("interval 1 hour"), "archivo": F.lit("again")})
    history = merge.report_history(base, rows.unionByName(again)).cache()
    assert history.where("known_from is not null").count() == merge.report_history(base, rows).where("known_from is not null").count()
    times = sorted(r[0] for r in rows.select("extraido_en").distinct().collect())
    for time in (times[0] - datetime.timedelta(seconds=1), times[0], times[-1]):
        known = history.where((F.col("known_from").isNull() | (F.col("known_from") <= F.lit(time))) & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(time))))
        assert_same_multiset(spark_rows(known.select(*REPORT_COLUMNS)), spark_rows(merge.merge_report(base, rows.where(F.col("extraido_en") <= F.lit(time)))))


START, END = datetime.date(2024, 12, 31), datetime.date(2025, 12, 31)


def lines(spark, rows):
    """Made-up report lines of (institution, cut-off, code, value)."""
    return spark.createDataFrame([(1, bank, "x", day, 1, "Visa", code, "Saldo", "1", None, None if value is None else Decimal(value)) for bank, day, code, value in rows], CARD_REPORT_SCHEMA)


def test_contributions_add_up_to_the_change_of_the_index(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(6), rng.choice([START, END]), rng.choice([85, 65, 5]), rng.choice([None, 0, 5, 70, 900])) for _ in range(80)]
    rows += [(8, START, 85, 50), (9, END, 65, 3), (10, END, 5, 3)]
    sums = defaultdict(int)
    for bank, day, code, value in rows:
        sums[bank, day, code] += value or 0
    banks = {bank for bank, _, code, _ in rows if code != 5}
    market = {day: sum(sums[bank, day, 85] for bank in banks) for day in (START, END)}
    expected = {}
    for bank in banks:
        (p0, i0), (p1, i1) = ((sums[bank, day, 85], sums[bank, day, 65]) for day in (START, END))
        all_of_it = i1 / market[END] - i0 / market[START]
        own = (p0 / market[START] + p1 / market[END]) / 2 * (i1 / p1 - i0 / p0) if p0 and p1 else 0
        expected[bank] = pytest.approx((all_of_it, own, all_of_it - own), abs=1e-12)
    found = outlook.risk_index_drivers(lines(spark, rows), Roles((85,), (65,)), START, END)
    assert {r.codigoentidad: tuple(r[1:]) for r in found.collect()} == expected
    only_start = outlook.risk_index_drivers(lines(spark, [(1, START, 85, 5)]), Roles((85,), (65,)), START, END)
    assert spark_rows(only_start) == [(1, None, None, None)]


def test_forecasts_come_close_to_the_reports_that_followed(spark, sf001):
    forecasts = {(r.codigoentidad, r.month): r.forecast for r in card_queries.portfolio_forecast(spark, sf001).collect()}
    latest = {}
    for r in deduplicate_report(read_card_report(spark, sf001))[0].where("subcuenta = 85").groupBy("codigoentidad", "fechacorte").agg(F.sum("total_tarjetas").alias("p")).orderBy("fechacorte").collect():
        latest[r.codigoentidad, r.fechacorte.replace(day=1)] = r.p
    errors = [abs(value - float(latest[key])) / float(latest[key]) for key, value in forecasts.items() if latest.get(key)]
    assert len(errors) >= 50 and median(errors) <= 0.2 and min(forecasts.values()) >= 0
    assert {month for _, month in forecasts} == {datetime.date(2025, m, 1) for m in range(1, 13)} and len(forecasts) % 12 == 0


def test_forecast_follows_yearly_growth_and_ignores_later_reports(spark):
    days = [datetime.date(year, month, 28) for year in (2022, 2023, 2024) for month in range(1, 13)]
    growing = [(1, day, 85, round(1e6 * 1.2 ** (day.year + day.month / 12 - 2022))) for day in days]
    rows = [*growing, (1, datetime.date(2025, 1, 31), 85, 1), (2, days[0], 85, 5), (2, days[1], 85, 5), (3, days[0], 85, 7), (3, days[1], 85, 7), (3, days[5], 85, 7)]
    found = {(r.codigoentidad, r.month.month): r.forecast for r in outlook.portfolio_forecast(lines(spark, rows), Roles((85,), ()), START).collect()}
    assert {bank for bank, _ in found} == {1, 3} and found[3, 12] == 7
    assert found[1, 12] == pytest.approx(1e6 * 1.2**4, rel=0.02)


def test_a_series_is_judged_where_its_lines_were_counted(spark, sf001):
    judged = outlook.implausible_values(deduplicate_report(read_card_report(spark, sf001))[0])
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "HashAggregate" not in plan
