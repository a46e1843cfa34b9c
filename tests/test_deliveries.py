"""Extract lines of any shape are parsed unchanged or set aside, and totals per code span all names."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators.explore import balance_by_description, largest_balance_holder
from tessera.operators.risk import Roles, load_roles, portfolio_by_code
from tessera.sources.exports import parse_export_lines, rejections_by_rule
from tessera.sources.tables import CARD_REPORT_SCHEMA, EXPORT_LINES_SCHEMA, REPORT_COLUMNS

HEADER = ",".join(c.upper() for c in REPORT_COLUMNS)
TIME = datetime.datetime(2026, 2, 1)


def line(name='"Banco"', amount="2.00"):
    return f'1,7,{name},31/12/2025,1,"Visa",85,"Saldo","1.234,50",1.00,{amount}'


def lines(spark, *texts):
    return spark.createDataFrame([("f", TIME, i + 1, t) for i, t in enumerate([HEADER, *texts])], EXPORT_LINES_SCHEMA)


@pytest.mark.parametrize(
    "field, name",
    [
        ('"' + "x" * 1_000_000 + '"', "x" * 1_000_000),
        ('"' + '""' * 100_000 + '"', '"' * 100_000),
        ('"Banco" X', '"Banco" X'),
        ('"a" b"', '"a" b"'),
        ('"Banco ""X"", S.A."', 'Banco "X", S.A.'),
        ("", ""),
    ],
)
def test_fields_keep_their_text(spark, field, name):
    row = parse_export_lines(lines(spark, line(field))).first()
    assert (row.motivo, row.nombreentidad) == (None, name)


def test_trailing_carriage_return_is_no_number(spark):
    assert parse_export_lines(lines(spark, line(amount="2.00\r"), line(amount="2.00\n"))).where("motivo = 'bad_number'").count() == 2


def test_rejections_are_counted_by_rule(spark):
    found = rejections_by_rule(lines(spark, line(), line(amount="n/a"), line(amount=""), "", line()))
    assert sorted(map(tuple, found.collect())) == [("f", "bad_number", 2, 5), ("f", "field_count", 1, 5)]


def report(spark):
    day, other = datetime.date(2025, 12, 31), datetime.date(2025, 11, 30)
    rows = [
        (1, 7, "Banco A", day, 1, "Visa", 85, "Saldo x", "1", Decimal(0), Decimal("10.50")),
        (1, 7, "BANCO A", day, 1, "Visa", 85, None, "1", Decimal(0), Decimal("2.00")),
        (1, 7, None, day, 1, "Visa", 85, "Saldo y", "1", Decimal(0), None),
        (1, 8, "Banco A", day, 1, "Visa", 85, "Saldo x", "1", Decimal(0), None),
        (1, 8, "Banco B", day, 1, "Visa", 65, "Saldo x", "1", Decimal(0), Decimal(9)),
        (1, 8, "Banco B", other, 1, "Visa", 85, "Saldo x", "1", Decimal(0), Decimal(9)),
    ]
    return spark.createDataFrame(rows, CARD_REPORT_SCHEMA)


def test_portfolio_by_code_spans_names(spark):
    want = [(7, 85, Decimal("12.50")), (8, 85, None)]
    roles = spark.createDataFrame([(85, "cartera", ""), (65, "deterioro", ""), (1 << 40, "cartera", "")], "subcuenta bigint, rol string, nota string")
    for chosen in (Roles((85,), (65,)), load_roles(roles), load_roles(roles, limit=1)):
        found = portfolio_by_code(report(spark), chosen, datetime.date(2025, 12, 31))
        assert sorted(map(tuple, found.collect())) == want


def test_balance_of_one_institution(spark):
    found = balance_by_description(report(spark), "Saldo", 20251231, "Banco A")
    assert [tuple(r) for r in found.collect()] == [("Saldo x", Decimal("10.50"))]
    assert found.select(F.col("total_valor")).schema[0].dataType.precision == 38


def test_institution_with_most_balance_lines(spark):
    day = datetime.date(2025, 12, 31)
    names = ["b", "b", "a", "a", None, None, None, "c"]
    rows = [(1, 7, name, day, 1, "Visa", 85, "Saldo x", "1", None, None) for name in names]
    rows += [(1, 7, "c", day, 1, "Visa", 85, "saldo", "1", None, None)] * 5
    table = spark.createDataFrame(rows, CARD_REPORT_SCHEMA)
    assert largest_balance_holder(table, "Saldo", 20251231) == "a"
    assert largest_balance_holder(table, "Saldo", 20241231) is None
