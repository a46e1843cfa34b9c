"""The star schema: six dimensions and a nine-column fact built from the flat report.

The fact is one pass over the report: a projection that converts the
individuals' part to an exact decimal, classifies the metric by code and
turns the cut-off into its yyyymmdd key, plus two left joins that swap names
and labels for surrogate keys.  Left joins keep every row, so the fact has
exactly the report's rows; unmatched values (NULL names or labels) keep a
NULL key.  The keyed dimensions are broadcast when their counted size is
within the session bound, otherwise joined by shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import required_date_key
from tessera.functions.metrics import metric_type
from tessera.functions.numbers import colombian_to_decimal, is_colombian_number
from tessera.operators.dimensions import (
    Dimension,
    dim_date,
    dim_description,
    dim_entity,
    dim_entity_type,
    dim_franchise,
    dim_metric,
    report_values,
    ReportValues,
)
from tessera.operators.joins import join_small
from tessera.session import checkpointed
from tessera.vocabulary import COUNT_CODES

FACT_COLUMNS: tuple[str, ...] = (
    "id_tipo_entidad",
    "cod_uca",
    "persona_natural",
    "persona_juridica",
    "valor",
    "id_nombre_entidad",
    "id_descripcion",
    "id_tipo_metrica",
    "id_fecha",
)

FACT_SCHEMA = (
    "id_tipo_entidad int, cod_uca int, persona_natural decimal(24,2), persona_juridica decimal(24,2), "
    "valor decimal(24,2), id_nombre_entidad int, id_descripcion int, id_tipo_metrica int, id_fecha int"
)


def fact_rules() -> dict[str, Column]:
    """Conditions of the rows that the fact's conversions refuse, by the column at fault."""
    number = F.col("persona_natural")
    return {
        "fechacorte": F.col("fechacorte").isNull(),
        "persona_natural": number.isNotNull() & ~F.coalesce(is_colombian_number(number), F.lit(False)),
    }


def resolve_key(rows: DataFrame, dimension: Dimension, source: str, name: str, key: str) -> DataFrame:
    """Replace the text column ``source`` with the dimension's key; unmatched rows stay with NULL."""
    lookup = dimension.frame.where(F.col(name).isNotNull()).select(F.col(name).alias(source), key)
    return join_small(rows, lookup, on=source, how="left", rows=dimension.rows).drop(source)


def conform(report: DataFrame, count_codes: Iterable[int] = COUNT_CODES) -> DataFrame:
    """Rename, convert and classify the report's columns into the fact's shape, text still in place."""
    return report.select(
        F.col("tipoentidad").alias("id_tipo_entidad"),
        F.col("cod_uca"),
        colombian_to_decimal(F.col("persona_natural")).alias("persona_natural"),
        F.col("persona_juridica"),
        F.col("total_tarjetas").alias("valor"),
        F.col("nombreentidad"),
        F.col("descripcion"),
        metric_type(F.col("subcuenta"), count_codes).alias("id_tipo_metrica"),
        required_date_key(F.col("fechacorte")).alias("id_fecha"),
    )


class Star:
    """The seven tables of the model built from one report.

    Dimensions are built when first used, so a job pays only for the
    dimensions it needs, and each is derived from the report only once; the
    keyed ones keep their exact row counts, which decide whether they are
    broadcast.
    """

    def __init__(
        self,
        report: DataFrame,
        count_codes: Iterable[int] = COUNT_CODES,
        entities: Dimension | None = None,
        descriptions: Dimension | None = None,
        values: ReportValues | None = None,
    ):
        """``entities`` and ``descriptions`` are given when their keys are already published, ``values`` when they are known."""
        self.report = report
        self.count_codes = tuple(count_codes)
        given = {"entities": entities, "descriptions": descriptions, "values": values}
        self.__dict__.update({name: value for name, value in given.items() if value})

    @cached_property
    def values(self) -> ReportValues:
        """All distinct values, and how many rows break a rule of the fact, from one pass over the report."""
        return report_values(self.report, fact_rules())

    @cached_property
    def entities(self) -> Dimension:
        return self.values.entities if "values" in self.__dict__ else dim_entity(self.report)

    @cached_property
    def descriptions(self) -> Dimension:
        return self.values.descriptions if "values" in self.__dict__ else dim_description(self.report)

    def _keyed_dimensions(self) -> None:
        """Build both keyed dimensions in one pass unless one of them already exists."""
        if "entities" not in self.__dict__ and "descriptions" not in self.__dict__:
            self.values

    @cached_property
    def fact(self) -> DataFrame:
        self._keyed_dimensions()
        return self.fact_of(self.report)

    @property
    def dim_tipo_entidad(self) -> DataFrame:
        return dim_entity_type(self.report.sparkSession)

    @property
    def dim_nombre_entidad(self) -> DataFrame:
        return self.entities.frame

    @cached_property
    def dim_uca(self) -> DataFrame:
        return self.values.franchises if "values" in self.__dict__ else checkpointed(dim_franchise(self.report))

    @property
    def dim_descripcion(self) -> DataFrame:
        return self.descriptions.frame

    @property
    def dim_metrica(self) -> DataFrame:
        return dim_metric(self.report.sparkSession)

    @cached_property
    def dim_fecha(self) -> DataFrame:
        return self.values.dates if "values" in self.__dict__ else checkpointed(dim_date(self.report))

    def fact_of(self, rows: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
        """Fact ``columns`` for any subset of report rows, keyed with this star's dimensions.

        Filtering the report first lets the filter reach the Parquet scan;
        only the dimensions that ``columns`` need are built and joined.
        """
        keyed = conform(rows, self.count_codes)
        if "id_nombre_entidad" in columns:
            keyed = resolve_key(keyed, self.entities, "nombreentidad", "nombre_entidad", "id_nombre_entidad")
        if "id_descripcion" in columns:
            keyed = resolve_key(keyed, self.descriptions, "descripcion", "descripcion", "id_descripcion")
        return keyed.select(*columns)

    def tables(self) -> dict[str, DataFrame]:
        """The seven tables by their published names, fact first."""
        self._keyed_dimensions()
        return {
            "fact_tarjetas_credito_debito": self.fact,
            "dim_tipo_entidad": self.dim_tipo_entidad,
            "dim_nombre_entidad": self.dim_nombre_entidad,
            "dim_uca": self.dim_uca,
            "dim_descripcion": self.dim_descripcion,
            "dim_metrica": self.dim_metrica,
            "dim_fecha": self.dim_fecha,
        }


def build_star(report: DataFrame, count_codes: Iterable[int] = COUNT_CODES) -> Star:
    """The star of the flat report, gaining and losing no row.

    The fact fails at execution on a NULL cut-off or an individuals' part
    that is not a Colombian number.
    """
    return Star(report, count_codes)
