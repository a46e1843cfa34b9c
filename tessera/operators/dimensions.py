"""Dimension builders of the card star schema.

Code lists are literal tables; the other dimensions are distinct projections
of the report.  Surrogate keys number the distinct values in binary
(Unicode code-point) order with ``number_in_order``, so they are reproducible
for a given set of values and never depend on row order.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import date_key, month_name_es, weekday_name_es
from tessera.operators.joins import join_small
from tessera.operators.ordering import Numbered, number_in_order
from tessera.session import checkpointed
from tessera.vocabulary import ENTITY_TYPES, METRICS


class Dimension(NamedTuple):
    """A dimension and its exact row count, known without another job."""

    frame: DataFrame
    rows: int


def dim_entity_type(spark: SparkSession) -> DataFrame:
    """Institution types of the regulator's list."""
    return spark.createDataFrame(list(ENTITY_TYPES), "id_tipo_entidad int, nombre_tipo_entidad string")


def dim_metric(spark: SparkSession) -> DataFrame:
    """The two metric types: pesos and counts."""
    return spark.createDataFrame(
        list(METRICS), "id_tipo_metrica int, tipo_metrica string, medida string, metrica_descripcion string"
    )


def surrogate_dimension(report: DataFrame, source: str, name: str, key: str) -> Dimension:
    """Distinct values of ``source`` as ``name`` with keys 1.. in code-point order.

    The NULL value, when present, is one row whose key follows the last one.
    """
    values = report.select(F.col(source).alias(name))
    numbered = number_in_order(values, [name], key)
    return Dimension(numbered.frame.select(name, key), numbered.rows)


def dim_entity(report: DataFrame) -> Dimension:
    """Each distinct institution name, compared exactly, with its surrogate key."""
    return surrogate_dimension(report, "nombreentidad", "nombre_entidad", "id_nombre_entidad")


def dim_description(report: DataFrame) -> Dimension:
    """Each distinct report-line label, compared exactly, with its surrogate key."""
    return surrogate_dimension(report, "descripcion", "descripcion", "id_descripcion")


def extend_dimension(stored: DataFrame, report: DataFrame, source: str, name: str, key: str) -> Dimension:
    """The ``stored`` dimension with the values of ``source`` that it lacks.

    Keys given out earlier stay; new values are numbered after the highest key,
    in code-point order with NULL last.  The result no longer reads the stored
    table, so it may replace it.
    """
    values = report.select(F.col(source).alias(name)).distinct()
    missing = join_small(values, stored.select(name), on=name, how="left_anti", null_safe=True)
    last = stored.agg(F.max(key)).first()[0] or 0
    added = number_in_order(missing, [name], key).frame.select(name, (F.col(key) + last).cast("int").alias(key))
    extended = checkpointed(stored.select(name, key).unionByName(added))
    return Dimension(extended, extended.count())


def dim_franchise(report: DataFrame) -> DataFrame:
    """Distinct (code, name) pairs; a code with two names gives two rows, as in the model."""
    return report.select("cod_uca", "nombre_uca").distinct()


def flag_last_cutoff(dates: DataFrame) -> DataFrame:
    """``final_mes``: the date is its month's latest observed day (not the calendar month-end).

    The window is partitioned by year and month, so a group holds at most 31 rows.
    """
    month = Window.partitionBy("anio", "mes_num")
    return dates.withColumn("final_mes", F.col("dia_num") == F.max("dia_num").over(month))


def dim_date(report: DataFrame, column: str = "fechacorte") -> DataFrame:
    """One row per observed cut-off with its key, parts and Spanish names."""
    day = F.col("fecha_corte")
    dates = (
        report.select(F.col(column).alias("fecha_corte"))
        .where(F.col("fecha_corte").isNotNull())
        .distinct()
        .select(
            date_key(day).alias("id_fecha"),
            day,
            F.dayofmonth(day).alias("dia_num"),
            F.month(day).alias("mes_num"),
            F.year(day).alias("anio"),
            weekday_name_es(day).alias("dia_name"),
            month_name_es(day).alias("mes_name"),
        )
    )
    return flag_last_cutoff(dates)


class ReportValues(NamedTuple):
    """The dimensions of a report, its row count and how many rows break each rule."""

    entities: Dimension
    descriptions: Dimension
    franchises: DataFrame
    dates: DataFrame
    rows: int
    broken: dict[str, int]


def report_values(
    report: DataFrame, rules: dict[str, Column], number: Callable[[DataFrame, list[str], str], Numbered] = number_in_order
) -> ReportValues:
    """Every dimension's values from one scan and one numbering pass.

    (dimension, value) pairs are numbered together, dimension first, so each
    dimension's positions are contiguous; subtracting its first position
    gives keys equal to numbering it alone.  Rows that meet the conditions of
    ``rules`` are counted on the way.  After the loss of an executor, rows may be
    counted twice, so the counts show whether a rule is broken, not exactly how often.
    """
    seen = Observation()
    report = report.observe(seen, F.count("*").alias("rows"), *[F.count_if(rule).alias(name) for name, rule in rules.items()])
    nothing, no_code = F.lit(None).cast("string"), F.lit(None).cast("int")
    kinds = (("nombreentidad", no_code), ("descripcion", no_code), ("nombre_uca", F.col("cod_uca")), (nothing, F.unix_date("fechacorte")))
    values = [F.struct(F.lit(i).alias("_dim"), (F.col(v) if isinstance(v, str) else v).alias("_value"), code.alias("_code")) for i, (v, code) in enumerate(kinds)]
    pairs = report.select(F.explode(F.array(*values)).alias("_p")).select("_p.*")
    numbered = number(pairs, ["_dim", "_value", "_code"], "_position")
    starts = {r["_dim"]: (r["first"], r["rows"]) for r in numbered.frame.groupBy("_dim").agg(
        F.min("_position").alias("first"), F.count("*").alias("rows")
    ).collect()}  # one row per dimension

    def keyed(dim: int, name: str, key: str) -> Dimension:
        first, rows = starts.get(dim, (1, 0))
        frame = numbered.frame.where(F.col("_dim") == dim).select(
            F.col("_value").alias(name), (F.col("_position") - first + 1).cast("int").alias(key)
        )
        return Dimension(frame, rows)

    franchises = numbered.frame.where("_dim = 2").select(F.col("_code").alias("cod_uca"), F.col("_value").alias("nombre_uca"))
    dates = numbered.frame.where("_dim = 3").select(F.date_from_unix_date("_code").alias("fechacorte"))
    broken = dict(seen.get)
    return ReportValues(
        keyed(0, "nombre_entidad", "id_nombre_entidad"), keyed(1, "descripcion", "id_descripcion"), franchises, dim_date(dates), broken.pop("rows"), broken
    )
