"""Generic cleaning steps."""

from decimal import Decimal

import pytest

from tessera.operators.clean import conform_columns, evolve_schema, fill_default, normalize_numbers, patch_rows


def test_conform_evolve_patch_fill(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", 5)], "TIPO int, NOMBRE string, extra int")
    out = conform_columns(df, {"TIPO": "id_tipo", "NOMBRE": "nombre"}, drop=["extra"])
    out = evolve_schema(out, add={"medida": "string"}, retype={"id_tipo": "bigint"})
    out = patch_rows(out, "id_tipo", {1: {"medida": "Pesos (COP)"}, 2: {"medida": "Unidades", "nombre": "z"}})
    out = fill_default(out, "medida", "ninguna")
    assert out.columns == ["id_tipo", "nombre", "medida"]
    assert out.schema["id_tipo"].dataType.simpleString() == "bigint"
    assert sorted(map(tuple, out.collect())) == [(1, "a", "Pesos (COP)"), (2, "z", "Unidades")]


def test_normalize_numbers_refuses_numeric_columns(spark):
    df = spark.createDataFrame([("1.234,5", 1.5)], "t string, n double")
    assert normalize_numbers(df, ["t"]).first()["t"] == Decimal("1234.50")
    with pytest.raises(TypeError):
        normalize_numbers(df, ["n"])
