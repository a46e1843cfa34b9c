"""Bringing a stored star of the first model to the present one, without the raw report.

The first model kept the cut-off as a date, the individuals' part as text and
the report-line code in the fact, numbered its labels in ``dim_descr_detallada``
and had no date or metric dimension.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import required_date_key
from tessera.functions.metrics import metric_type
from tessera.functions.numbers import colombian_to_decimal
from tessera.operators.clean import conform_columns, evolve_schema, patch_from
from tessera.operators.dimensions import dim_date, dim_metric
from tessera.operators.star import FACT_COLUMNS
from tessera.sources.sinks import FACT, StarDraft, StoredStar

KEPT = ("dim_tipo_entidad", "dim_nombre_entidad", "dim_uca")
LABELS, CONCEPTS = "dim_descr_detallada", "dim_concepto"


def migrate_star(spark: SparkSession, root: str) -> StoredStar:
    """Publish the star under ``root`` in the present model; keys that are out already stay.

    A star of the present model is left alone.  A fact row without a cut-off, or
    with an individuals' part that is no number, fails the migration, and readers
    keep the old star.
    """
    old = StoredStar(spark, root)
    if LABELS not in old.paths:
        return old
    draft = StarDraft(spark, root)
    fact = conform_columns(old.fact, {"total_tarjetas": "valor", "id_descr_detallada": "id_descripcion"})
    converted = fact.withColumns(
        {
            "persona_natural": colombian_to_decimal(F.col("persona_natural")),
            "id_tipo_metrica": metric_type(F.col("id_concepto")),
            "id_fecha": required_date_key(F.col("fecha_corte")),
        }
    )
    draft.write(FACT, converted.select(*FACT_COLUMNS))
    draft.write("dim_descripcion", conform_columns(old.table(LABELS), {"id_descr_detallada": "id_descripcion"}))
    draft.write("dim_fecha", dim_date(old.fact, "fecha_corte"))
    known = dim_metric(spark)
    metrics = old.table("dim_metrica") if "dim_metrica" in old.paths else known.select("id_tipo_metrica", "tipo_metrica")
    lacking = {f.name: f.dataType.simpleString() for f in known.schema if f.name not in metrics.columns}
    draft.write("dim_metrica", patch_from(evolve_schema(metrics, add=lacking), "id_tipo_metrica", known))
    for name in KEPT:
        draft.keep(name)
    return draft.publish(old.row_counts[FACT])
