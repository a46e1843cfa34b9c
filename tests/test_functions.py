"""Column functions: Colombian numbers, date keys, Spanish names, metric types."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import date_key, month_name_es, required_date_key, weekday_name_es
from tessera.functions.metrics import metric_type
from tessera.functions.numbers import colombian_to_decimal, is_colombian_number


def test_colombian_numbers_convert_exactly(spark):
    df = spark.createDataFrame([("1.234.567,89",), ("-1.000",), ("1,005",), (None,), ("0",), ("0,00",), ("12345",)], "s string")
    got = [r[0] for r in df.select(colombian_to_decimal(F.col("s"))).collect()]
    assert got == [Decimal("1234567.89"), Decimal("-1000.00"), Decimal("1.01"), None, Decimal("0.00"),
                   Decimal("0.00"), Decimal("12345.00")]


@pytest.mark.parametrize("text", ["n/a", "", "1.23.4", "1,2,3", "12.34,5x"])
def test_bad_colombian_text_fails_strictly_and_is_null_leniently(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(colombian_to_decimal(F.col("s"), strict=False)).first()[0] is None
    with pytest.raises(Exception, match="not a Colombian number"):
        df.select(colombian_to_decimal(F.col("s"))).collect()


def test_large_amount_keeps_every_digit(spark):
    df = spark.createDataFrame([("20.025.089.982.465",)], "s string")
    assert df.select(colombian_to_decimal(F.col("s"))).first()[0] == Decimal("20025089982465.00")


def test_number_pattern(spark):
    cases = {"1.234": True, "1234": True, "-12,5": True, "1.2345": False, ".123": False, "1,": False}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", is_colombian_number(F.col("s"))).collect()}
    assert got == cases


def test_date_key_and_spanish_names(spark):
    df = spark.createDataFrame([(datetime.date(2025, 12, 31),), (datetime.date(2024, 6, 2),)], "d date")
    rows = df.select(date_key(F.col("d")), weekday_name_es(F.col("d")), month_name_es(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [(20251231, "miércoles", "diciembre"), (20240602, "domingo", "junio")]


def test_null_cutoff_fails_the_key(spark):
    df = spark.createDataFrame([(None,)], "d date")
    with pytest.raises(Exception, match="NULL fechacorte"):
        df.select(required_date_key(F.col("d"))).collect()


def test_metric_type_by_code(spark):
    df = spark.createDataFrame([(5,), (115,), (85,), (95,), (None,)], "c int")
    assert [r[0] for r in df.select(metric_type(F.col("c"))).collect()] == [2, 2, 1, 1, 1]
