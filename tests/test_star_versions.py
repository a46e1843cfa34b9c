"""Readers see one whole version of the stored star, old models are brought up to date, and stored tables are audited as they are."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators import audit, explore
from tessera.operators.star import FACT_COLUMNS, build_star
from tessera.plans.migration import migrate_star
from tessera.sources import sinks
from tessera.sources.tables import CARD_REPORT_SCHEMA
from tests.comparison import assert_same_multiset, spark_rows

DAYS = [datetime.date(2025, 11, 30), datetime.date(2025, 12, 31), datetime.date(2026, 1, 15)]


def report(spark, *names):
    rows = [(1, 7, name, day, 1, "Visa", 85, f"cartera {name}", "1.234,50", Decimal(1), Decimal(i)) for i, name in enumerate(names) for day in DAYS]
    return spark.createDataFrame(rows, CARD_REPORT_SCHEMA)


def test_readers_never_see_a_half_written_star(spark, scratch):
    old, new = report(spark, "a", "b"), report(spark, "c", "d", "e")
    sinks.publish_star(build_star(old), old, scratch)
    held = sinks.StoredStar(spark, scratch)
    stopped = sinks.StarDraft(spark, scratch)
    stopped.write(sinks.FACT, build_star(new).fact)
    assert sinks.StoredStar(spark, scratch).paths == held.paths
    sinks.publish_star(build_star(new), new, scratch)
    now = sinks.StoredStar(spark, scratch)
    assert (now.version, now.row_counts[sinks.FACT], now.row_counts["dim_nombre_entidad"]) == (2, 9, 3)
    # Who has opened the old version goes on reading it.
    assert held.fact.count() == 6 and {r.nombre_entidad for r in held.table("dim_nombre_entidad").collect()} == {"a", "b"}


def test_fact_with_lost_rows_is_not_published(spark, scratch):
    draft = sinks.StarDraft(spark, scratch)
    draft.write(sinks.FACT, build_star(report(spark, "a")).fact)
    with pytest.raises(RuntimeError, match="3 rows but the report has 4"):
        draft.publish(fact_rows=4)
    assert not sinks.path_exists(spark, f"{scratch}/published")


def test_key_deleted_from_a_stored_dimension_is_reported(spark, scratch):
    rows = report(spark, "a", "b", None)
    sinks.publish_star(build_star(rows), rows, scratch)
    tables = sinks.StoredStar(spark, scratch).tables()
    assert spark_rows(audit.stored_orphans(tables)) == [("id_nombre_entidad", None, 3)]
    tables["dim_nombre_entidad"] = tables["dim_nombre_entidad"].where("id_nombre_entidad <> 2")
    assert_same_multiset(spark_rows(audit.stored_orphans(tables)), [("id_nombre_entidad", None, 3), ("id_nombre_entidad", 2, 3)])


def test_year_end_detail_reads_one_cutoff(spark, scratch):
    rows = report(spark, "a", "b")
    sinks.publish_star(build_star(rows), rows, scratch)
    detail = explore.year_end_detail(sinks.StoredStar(spark, scratch).tables(), "cartera", 2025)
    found = detail.collect()
    assert {(r.nombre_entidad, r.id_fecha) for r in found} == {("a", 20251231), ("b", 20251231)} and len(found) == 2
    assert "dynamicpruning" in detail._jdf.queryExecution().executedPlan().toString()


def first_model(spark, root, day=DAYS[0], number="1.234,50", metrics=None):
    """Made-up tables as the first model stored them."""
    draft = sinks.StarDraft(spark, root)
    rows = [(1, 3, day, 5, 1, 9, number, Decimal(2), Decimal(3)), (1, 3, DAYS[1], None, None, None, None, None, None)]
    columns = "id_tipo_entidad int, cod_uca int, fecha_corte date, id_concepto int, id_nombre_entidad int, id_descr_detallada int"
    draft.write(sinks.FACT, spark.createDataFrame(rows, f"{columns}, persona_natural string, persona_juridica decimal(24,2), total_tarjetas decimal(24,2)"))
    draft.write("dim_descr_detallada", spark.createDataFrame([(9, "x"), (4, "y")], "id_descr_detallada int, descripcion string"))
    draft.write("dim_concepto", spark.createDataFrame([(5,)], "id_concepto int"))
    draft.write("dim_tipo_entidad", spark.createDataFrame([(1, "Banco")], "id_tipo_entidad int, nombre_tipo_entidad string"))
    draft.write("dim_nombre_entidad", spark.createDataFrame([("a", 1)], "nombre_entidad string, id_nombre_entidad int"))
    draft.write("dim_uca", spark.createDataFrame([(3, "Visa")], "cod_uca int, nombre_uca string"))
    if metrics:
        draft.write("dim_metrica", spark.createDataFrame(metrics, "id_tipo_metrica int, tipo_metrica string"))
    return draft.publish()


@pytest.mark.parametrize("metrics", [None, [(1, "Monto"), (2, None), (7, "Propia")]])
def test_migration_keeps_published_keys(spark, scratch, metrics):
    first_model(spark, scratch, metrics=metrics)
    star = migrate_star(spark, scratch)
    assert star.fact.select(*FACT_COLUMNS).orderBy("id_fecha").collect() == [
        (1, 3, Decimal("1234.50"), Decimal(2), Decimal(3), 1, 9, 2, 20251130),
        (1, 3, None, None, None, None, None, 1, 20251231),
    ]
    assert {tuple(r) for r in star.table("dim_descripcion").select("id_descripcion", "descripcion").collect()} == {(9, "x"), (4, "y")}
    assert [r.id_fecha for r in star.table("dim_fecha").orderBy("id_fecha").collect()] == [20251130, 20251231]
    units = {r.id_tipo_metrica: r.medida for r in star.table("dim_metrica").collect()}
    assert units == {1: "Pesos (COP)", 2: "Unidades"} | ({7: None} if metrics else {})
    assert not {"dim_concepto", "dim_descr_detallada"} & set(star.paths)
    assert migrate_star(spark, scratch).version == star.version


@pytest.mark.parametrize("fault", [{"day": None}, {"number": "n/a"}])
def test_failed_migration_leaves_the_old_star(spark, scratch, fault):
    old = first_model(spark, scratch, **fault)
    with pytest.raises(Exception):
        migrate_star(spark, scratch)
    assert sinks.StoredStar(spark, scratch).paths == old.paths and old.fact.where(F.col("id_concepto") == 5).count() == 1
