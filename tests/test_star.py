"""The star: row conservation, keys, hazards, publishing and plan shape."""

import datetime
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators.dimensions import dim_date, dim_entity
from tessera.operators.star import FACT_COLUMNS, build_star
from tessera.sources import sinks
from tessera.sources.tables import CARD_REPORT_SCHEMA, read_card_report

D = datetime.date


def report_rows():
    """Small made-up report with odd rows: repeats, NULL names and labels, name variants, unlisted codes."""
    return [
        (1, 10, "Banco A", D(2025, 12, 31), 1, "Visa", 85, "Saldo bruto", "1.234,56", Decimal("10.00"), Decimal("1244.56")),
        (1, 10, "Banco A", D(2025, 12, 31), 1, "Visa", 85, "Saldo bruto", "1.234,56", Decimal("10.00"), Decimal("1244.56")),
        (1, 10, "BANCO A", D(2025, 12, 26), 1, "Visa", 65, "Intereses", "-1.000", Decimal("0.00"), Decimal("-1000.00")),
        (4, 11, None, D(2025, 11, 30), 5, "Propia", 5, "Tarjetas", "12", Decimal("3.00"), Decimal("15.00")),
        (4, 11, "Banco A ", D(2025, 11, 30), 5, "Marca", None, None, None, None, None),
        (22, 12, "Ñandú", D(2026, 1, 15), 2, "Master", 95, "saldo raro", "0", Decimal("0.00"), Decimal("0.00")),
    ]


@pytest.fixture()
def small_report(spark):
    return spark.createDataFrame(report_rows(), CARD_REPORT_SCHEMA)


def test_fact_conserves_rows_and_values(spark, small_report):
    star = build_star(small_report)
    fact = star.fact.collect()
    assert len(fact) == len(report_rows())
    assert sum(r["valor"] for r in fact if r["valor"] is not None) == sum(r[10] for r in report_rows() if r[10] is not None)
    assert star.fact.columns == list(FACT_COLUMNS)


def test_entity_keys_follow_code_point_order_null_last(spark, small_report):
    keys = {r[0]: r[1] for r in dim_entity(small_report).frame.collect()}
    assert keys == {"BANCO A": 1, "Banco A": 2, "Banco A ": 3, "Ñandú": 4, None: 5}


def test_names_b_z_accent(spark):
    df = spark.createDataFrame([("b",), ("Z",), ("Á",)], "nombreentidad string")
    assert {r[0]: r[1] for r in dim_entity(df).frame.collect()} == {"Z": 1, "b": 2, "Á": 3}


def test_null_name_keeps_row_with_null_key(spark, small_report):
    fact = build_star(small_report).fact.where(F.col("cod_uca") == 5).collect()
    assert {r["id_nombre_entidad"] for r in fact if r["id_tipo_entidad"] == 4 and r["persona_natural"] == 12} == {None}


def test_metric_type_by_code(spark, small_report):
    fact = build_star(small_report).fact.collect()
    assert sorted(r["id_tipo_metrica"] for r in fact) == [1, 1, 1, 1, 1, 2]


def test_date_dimension_reproduces_the_model_sample(spark):
    # Ten dates, four months, with their known key, weekday and month-end flag.
    sample = [
        (20280703, "lunes", True), (20280701, "sábado", False), (20280604, "domingo", True),
        (20280402, "domingo", True), (20270712, "lunes", True), (20270710, "sábado", False),
        (20270708, "jueves", False), (20270707, "miércoles", False), (20270705, "lunes", False),
        (20270703, "sábado", False),
    ]
    dates = [(D(k // 10000, k // 100 % 100, k % 100),) for k, _, _ in sample]
    dim = dim_date(spark.createDataFrame(dates, "fechacorte date"))
    got = sorted((r["id_fecha"], r["dia_name"], r["final_mes"]) for r in dim.collect())
    assert got == sorted(sample)


def test_last_weekday_close_is_not_month_end_when_later_date_exists(spark, small_report):
    flags = {r["id_fecha"]: r["final_mes"] for r in dim_date(small_report).collect()}
    assert flags == {20251231: True, 20251226: False, 20251130: True, 20260115: True}


def test_keys_stable_under_repartition(spark, small_report):
    a = sorted(map(tuple, build_star(small_report).fact.collect()), key=repr)
    b = sorted(map(tuple, build_star(small_report.repartition(5).orderBy(F.rand(3))).fact.collect()), key=repr)
    assert a == b


def test_null_cutoff_fails_the_build(spark):
    rows = report_rows()[:1] + [(1, 10, "Banco A", None, 1, "Visa", 85, "Saldo", "1", None, None)]
    star = build_star(spark.createDataFrame(rows, CARD_REPORT_SCHEMA).where(F.col("fechacorte").isNull() | F.lit(True)))
    with pytest.raises(Exception, match="NULL fechacorte"):
        star.fact.collect()


def test_publish_refuses_and_writes_nothing(spark, scratch):
    rows = report_rows() + [(1, 10, "Banco A", D(2025, 12, 31), 1, "Visa", 85, "Saldo", "n/a", None, None)]
    report = spark.createDataFrame(rows, CARD_REPORT_SCHEMA)
    root = os.path.join(scratch, "star")
    with pytest.raises(sinks.PublishRefused, match="persona_natural"):
        sinks.publish_star(build_star(report), report, root)
    assert not os.path.exists(root)


def test_publish_replaces_on_rerun(spark, small_report, scratch):
    root = os.path.join(scratch, "star")
    first = {r[0]: r[1] for r in sinks.publish_star(build_star(small_report), small_report, root).collect()}
    second = {r[0]: r[1] for r in sinks.publish_star(build_star(small_report), small_report, root).collect()}
    assert first == second
    assert first["fact_tarjetas_credito_debito"] == len(report_rows())
    assert first["dim_uca"] == 4 and first["dim_nombre_entidad"] == 5


def test_published_fact_prunes_partitions(spark, small_report, scratch):
    root = os.path.join(scratch, "star")
    sinks.publish_star(build_star(small_report), small_report, root)
    plan = sinks.read_published(spark, root, "fact_tarjetas_credito_debito").where("id_fecha = 20251231")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(id_fecha" in text and "= 20251231" in text


def test_dimension_joins_broadcast_and_no_python(spark, sf0001):
    star = build_star(read_card_report(spark, sf0001))
    text = star.fact._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert marker not in text


def test_point_in_time_filter_reaches_the_scan(spark, sf0001):
    from tessera.operators.explore import balance_by_description

    report = read_card_report(spark, sf0001)
    df = balance_by_description(report, "Saldo", 20251231)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(fechacorte,2025-12-31)" in text
    assert "ReadSchema: struct<fechacorte:date,descripcion:string,total_tarjetas:decimal(24,2)>" in text


def test_stage_raw_round_trip(spark, small_report, scratch):
    back = sinks.stage_raw(small_report, os.path.join(scratch, "raw"))
    assert back.schema == small_report.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, small_report.collect()), key=repr)


def test_one_pass_keys_equal_separate_numbering(spark):
    from tessera.operators.dimensions import dim_description, dim_franchise, report_values

    report = read_card_report(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    values = report_values(report, {"nameless": F.col("nombreentidad").isNull()})
    entities, descriptions = values.entities, values.descriptions
    alone_e, alone_d = dim_entity(report), dim_description(report)
    assert sorted(map(tuple, entities.frame.collect()), key=repr) == sorted(map(tuple, alone_e.frame.collect()), key=repr)
    assert sorted(map(tuple, descriptions.frame.collect()), key=repr) == sorted(map(tuple, alone_d.frame.collect()), key=repr)
    assert (entities.rows, descriptions.rows) == (alone_e.rows, alone_d.rows)
    assert sorted(map(tuple, values.franchises.collect()), key=repr) == sorted(map(tuple, dim_franchise(report).collect()), key=repr)
    assert sorted(map(tuple, values.dates.collect())) == sorted(map(tuple, dim_date(report).collect()))
    assert (values.rows, values.broken) == (report.count(), {"nameless": report.where("nombreentidad is null").count()})


def test_publish_refuses_repeated_dimension_keys(spark, small_report, scratch):
    from tessera.operators.dimensions import Dimension

    star = build_star(small_report)
    repeated = spark.createDataFrame([("Banco A", 1), ("BANCO A", 1)], "nombre_entidad string, id_nombre_entidad int")
    star.__dict__["entities"] = Dimension(repeated, 2)
    root = os.path.join(scratch, "star")
    with pytest.raises(sinks.PublishRefused, match="dim_nombre_entidad: 0 NULL and 1 repeated"):
        sinks.publish_star(star, small_report, root)
    assert not os.path.exists(root)
