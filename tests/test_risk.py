"""Risk measures on hand-written institutions, and the market share jobs against brute force."""

import datetime
import os
from decimal import Decimal

import pytest

from tessera.operators import risk
from tessera.operators.merge import merge_report
from tessera.sources.exports import valid_export_rows
from tessera.sources.tables import CARD_REPORT_SCHEMA, read_card_report, read_report_exports, read_risk_roles
from tests.comparison import assert_same_multiset, spark_rows

ROLES = risk.Roles(portfolio=(85,), impairment=(65, 75, 80))
DAY = datetime.date(2025, 12, 31)


def _row(name, code, value, day=DAY, uca=1):
    return (1, 1, name, day, uca, "Visa", code, "x", "0", Decimal("0"), None if value is None else Decimal(value))


@pytest.fixture()
def institutions(spark):
    """Made-up institutions A to G covering ties, zero and missing sums."""
    rows = [
        _row("A", 85, "100"), _row("A", 65, "20"),
        _row("B", 85, "50"), _row("B", 75, "10"),
        _row("C", 85, "100"), _row("C", 80, "5"),
        _row("D", 85, "100"), _row("D", 65, "0"),
        _row("E", 85, "100"), _row("E", 5, "9"),
        _row("F", 85, "0"), _row("F", 65, "7"),
        _row("G", 65, "7"),
    ]
    return spark.createDataFrame(rows, CARD_REPORT_SCHEMA)


def test_ranking_cases(institutions):
    got = {r["nombre_entidad"]: (r["risk_index"], r["rank"]) for r in risk.entity_risk_ranking(institutions, ROLES).collect()}
    assert got == {"A": (0.2, 1), "B": (0.2, 1), "C": (0.05, 2), "D": (0.0, 3), "E": (None, None),
                   "F": (None, None), "G": (None, None)}


def test_index_is_a_ratio_of_sums(spark):
    rows = [_row("A", 85, "100"), _row("A", 85, "300"), _row("A", 65, "40"), _row("A", 65, None)]
    got = risk.risk_index(spark.createDataFrame(rows, CARD_REPORT_SCHEMA), ROLES).first()
    assert (got["portfolio"], got["impairment"], got["risk_index"]) == (Decimal("400.00"), Decimal("40.00"), 0.1)


def test_null_name_is_one_group(spark):
    rows = [_row(None, 85, "10"), _row(None, 85, "5"), _row("A", 85, "1")]
    got = {r["nombre_entidad"]: r["portfolio"] for r in risk.total_portfolio(spark.createDataFrame(rows, CARD_REPORT_SCHEMA), ROLES).collect()}
    assert got == {None: Decimal("15.00"), "A": Decimal("1.00")}


def test_market_concentration_against_brute_force(spark, sf001):
    report = read_card_report(spark, sf001)
    roles = risk.load_roles(read_risk_roles(spark, sf001))
    totals = {}
    market = Decimal(0)
    for r in report.where("subcuenta = 85").collect():
        if r["total_tarjetas"] is not None:
            totals[r["nombreentidad"]] = totals.get(r["nombreentidad"], Decimal(0)) + r["total_tarjetas"]
            market += r["total_tarjetas"]
    top = sorted(totals.items(), key=lambda kv: kv[1], reverse=True)[:5]
    got = risk.market_concentration(report, roles).collect()
    assert [(r["nombre_entidad"], r["portfolio"]) for r in got] == top
    for r in got:
        assert abs(r["share"] - float(r["portfolio"]) / float(market)) < 1e-12


def test_ranking_by_cutoff_restarts_per_cutoff(institutions):
    other = datetime.date(2025, 11, 30)
    spark = institutions.sparkSession
    more = spark.createDataFrame([_row("A", 85, "10", other), _row("A", 65, "1", other)], CARD_REPORT_SCHEMA)
    ranked = risk.entity_risk_ranking(institutions.unionByName(more), ROLES, by=["fechacorte"]).collect()
    assert {(r["nombre_entidad"], r["fechacorte"]): r["rank"] for r in ranked if r["fechacorte"] == other} == {("A", other): 1}


def test_concentration_index_hand_cases(spark):
    other = datetime.date(2025, 11, 30)
    rows = [_row("A", 85, "50"), _row("B", 85, "50"), _row("A", 85, "10", other), _row("A", 65, "99", other)]
    got = {r["fechacorte"]: (r["institutions"], r["hhi"])
           for r in risk.concentration_index_by_cutoff(spark.createDataFrame(rows, CARD_REPORT_SCHEMA), ROLES).collect()}
    assert got == {DAY: (2, 0.5), other: (1, 1.0)}


def test_long_role_table_is_joined_with_the_same_results(spark, sf001):
    report = read_card_report(spark, sf001)
    listed = risk.load_roles(read_risk_roles(spark, sf001))
    joined = risk.load_roles(read_risk_roles(spark, sf001), limit=1)
    assert joined.table is not None
    for job in (risk.risk_index, risk.impairment_breakdown, risk.portfolio_health, risk.market_concentration):
        a = sorted(map(tuple, job(report, listed).collect()), key=repr)
        b = sorted(map(tuple, job(report, joined).collect()), key=repr)
        assert a == b


def test_refresh_sums_only_touched_cutoffs_and_equals_a_rebuild(spark, sf0001, scratch):
    base, roles = read_card_report(spark, sf0001), risk.load_roles(read_risk_roles(spark, sf0001))
    rows = valid_export_rows(read_report_exports(spark, sf0001))
    risk.materialize_risk_index(base, roles, f"{scratch}/kept")
    places = {name: os.listdir(f"{scratch}/kept_cutoffs/{name}") for name in os.listdir(f"{scratch}/kept_cutoffs") if "=" in name}
    for _ in range(2):
        refreshed = spark_rows(risk.refresh_risk_index(base, rows, roles, f"{scratch}/kept"))
        assert_same_multiset(refreshed, spark_rows(risk.materialize_risk_index(merge_report(base, rows), roles, f"{scratch}/rebuilt")))
    touched = {f"fechacorte={r[0]}" for r in rows.select("fechacorte").distinct().collect()}
    same = {name for name, files in places.items() if os.listdir(f"{scratch}/kept_cutoffs/{name}") == files}
    assert same == set(places) - touched and same and touched
