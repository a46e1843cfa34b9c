"""Audits of the report and of the star built from it.

Each audit is one or two aggregate passes that return a small table of
counts; none drops or changes a row of what it checks.  Several rules are
evaluated in the same pass and unpivoted into one row per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.measures import TOTAL
from tessera.functions.metrics import AMOUNT, COUNT, metric_type
from tessera.functions.numbers import is_colombian_number
from tessera.operators.joins import join_small
from tessera.operators.star import Star
from tessera.vocabulary import CONCEPT_CODES, COUNT_CODES, ENTITY_TYPES, MAX_LENGTHS, REPORT_KEY, STAR_TABLES

# Each fact key column and the dimension holding its keys.
FACT_KEYS: tuple[tuple[str, str, str], ...] = (
    ("id_tipo_entidad", "dim_tipo_entidad", "id_tipo_entidad"),
    ("cod_uca", "dim_uca", "cod_uca"),
    ("id_nombre_entidad", "dim_nombre_entidad", "id_nombre_entidad"),
    ("id_descripcion", "dim_descripcion", "id_descripcion"),
    ("id_tipo_metrica", "dim_metrica", "id_tipo_metrica"),
    ("id_fecha", "dim_fecha", "id_fecha"),
)

# Each dimension and its key column.
DIMENSION_KEYS: tuple[tuple[str, str], ...] = tuple((dim, key) for _, dim, key in FACT_KEYS)


def _unpivot_counts(row: DataFrame, names: Sequence[str], label: str, value: str) -> DataFrame:
    """Turn a one-row table of counts into one row per count."""
    return row.unpivot([], list(names), label, value)


def validate_card_report(report: DataFrame) -> DataFrame:
    """Rows breaking each rule the star build relies on, in one pass; rows are not dropped."""
    code = F.col("subcuenta")
    rules: dict[str, Column] = {
        "null_name": F.col("nombreentidad").isNull(),
        "null_description": F.col("descripcion").isNull(),
        "null_code": code.isNull(),
        "unlisted_code": code.isNotNull() & ~code.isin(list(CONCEPT_CODES)),
        "unknown_entity_type": F.coalesce(~F.col("tipoentidad").isin([c for c, _ in ENTITY_TYPES]), F.lit(True)),
        "null_cutoff": F.col("fechacorte").isNull(),
        "null_value": F.col("total_tarjetas").isNull(),
        "bad_individual_number": F.col("persona_natural").isNotNull()
        & ~F.coalesce(is_colombian_number(F.col("persona_natural")), F.lit(False)),
    }
    counts = report.agg(*[F.count_if(rule).alias(name) for name, rule in rules.items()])
    return _unpivot_counts(counts, list(rules), "rule", "rows").select("rule", F.col("rows").cast("long"))


def classify_metric(report: DataFrame, count_codes: Sequence[int] = COUNT_CODES) -> DataFrame:
    """Each distinct code, NULL included, with its metric type and row count."""
    return report.groupBy("subcuenta").agg(F.count("*").alias("rows")).select(
        "subcuenta", metric_type(F.col("subcuenta"), count_codes).alias("id_tipo_metrica"), "rows"
    )


def unlisted_concept_codes(report: DataFrame) -> DataFrame:
    """Codes that are NULL or outside the concept list, with rows and total value."""
    code = F.col("subcuenta")
    rows = report.where(code.isNull() | ~code.isin(list(CONCEPT_CODES)))
    return rows.groupBy("subcuenta").agg(
        F.count("*").alias("rows"), F.sum("total_tarjetas").cast(TOTAL).alias("total_valor")
    )


def duplicate_report_rows(report: DataFrame, key: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Report keys held by two or more rows, with their copies and distinct versions.

    Whole rows are first counted (identical copies combine before the
    shuffle), then the distinct versions are counted per key, so no key's
    rows are ever gathered in one place.
    """
    versions = report.groupBy(*report.columns).agg(F.count("*").alias("_copies"))
    per_key = versions.groupBy(*key).agg(
        F.sum("_copies").cast("long").alias("copies"), F.count("*").cast("long").alias("versions")
    )
    return per_key.where(F.col("copies") >= 2)


def entity_name_variants(report: DataFrame) -> DataFrame:
    """Institution codes reported under several names, with each name's rows and date range."""
    names = report.where(F.col("nombreentidad").isNotNull()).groupBy("codigoentidad", "nombreentidad").agg(
        F.count("*").alias("rows"),
        F.min("fechacorte").alias("first_cutoff"),
        F.max("fechacorte").alias("last_cutoff"),
    )
    several = names.groupBy("codigoentidad").agg(F.count("*").alias("_names")).where(F.col("_names") >= 2)
    return names.join(several.select("codigoentidad"), "codigoentidad", "left_semi")


def franchise_code_conflicts(report: DataFrame) -> DataFrame:
    """Franchise codes carrying several names (NULL counts as one), with each pair's rows."""
    pairs = report.groupBy("cod_uca", "nombre_uca").agg(F.count("*").alias("rows"))
    several = pairs.groupBy("cod_uca").agg(F.count("*").alias("_names")).where(F.col("_names") >= 2)
    return pairs.join(several.select("cod_uca"), "cod_uca", "left_semi")


def reporters_by_cutoff(report: DataFrame) -> DataFrame:
    """Institutions, names and rows per cut-off, to spot missing or partial deliveries."""
    return report.groupBy("fechacorte").agg(
        F.countDistinct("codigoentidad").alias("institutions"),
        F.countDistinct("nombreentidad").alias("names"),
        F.count("*").alias("rows"),
    )


def check_constraints(star: Star) -> DataFrame:
    """Per dimension: rows, repeated keys, NULL keys and texts over their declared length.

    The dimensions' keys are counted together in one aggregate.
    """
    tables = star.tables()
    rows = None
    for dim, key in DIMENSION_KEYS:
        over = F.lit(False)
        for c in (c for c in tables[dim].columns if c in MAX_LENGTHS):
            over = over | F.coalesce(F.length(c) > MAX_LENGTHS[c], F.lit(False))
        part = tables[dim].select(F.lit(dim).alias("table_name"), F.col(key).cast("long").alias("k"), over.cast("int").alias("over"))
        rows = part if rows is None else rows.unionByName(part)
    per_key = rows.groupBy("table_name", "k").agg(F.count("*").alias("n"), F.sum("over").alias("over"))
    found = per_key.groupBy("table_name").agg(
        F.sum("n").alias("row_count"),
        F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).alias("duplicate_keys"),
        F.sum(F.when(F.col("k").isNull(), F.col("n"))).alias("null_keys"),
        F.sum("over").alias("over_length"),
    )
    named = star.report.sparkSession.createDataFrame(list(DIMENSION_KEYS), "table_name string, key_column string")
    counts = ("row_count", "duplicate_keys", "null_keys", "over_length")
    return join_small(named, found, on="table_name", how="left", rows=len(DIMENSION_KEYS)).select(
        "table_name", "key_column", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]
    )


def orphan_keys(star: Star) -> DataFrame:
    """Distinct fact key values, NULL included, with no equal key in their dimension.

    One pass over the fact explodes each row into (column, value) pairs that
    are made distinct before the shuffle; one anti-join against the union of
    the (small) dimension keys then leaves the orphans.
    """
    fact = star.fact
    tables = star.tables()
    pairs = F.array(
        *[F.struct(F.lit(col).alias("key_column"), F.col(col).cast("long").alias("key_value")) for col, _, _ in FACT_KEYS]
    )
    values = fact.select(F.explode(pairs).alias("p")).select("p.key_column", "p.key_value").distinct()
    keys = None
    for col, dim, key in FACT_KEYS:
        part = tables[dim].select(F.lit(col).alias("key_column"), F.col(key).cast("long").alias("key_value"))
        keys = part if keys is None else keys.unionByName(part)
    keys = keys.where(F.col("key_value").isNotNull()).distinct()
    return values.join(keys, ["key_column", "key_value"], "left_anti")


def stored_orphans(tables: Mapping[str, DataFrame], fact: str = STAR_TABLES[0]) -> DataFrame:
    """Key values of a stored fact that its stored dimensions lack, NULL included, with the rows that hold them.

    The fact's rows are counted per value before anything is shuffled.
    """
    columns = [column for column, _, _ in FACT_KEYS]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("long").alias("key_value")) for c in columns]))
    values = tables[fact].select(pairs.alias("p")).groupBy("p.key_column", "p.key_value").agg(F.count("*").alias("fact_rows"))
    known = [tables[dim].select(F.lit(column).alias("key_column"), F.col(key).cast("long").alias("key_value")) for column, dim, key in FACT_KEYS]
    return values.join(reduce(DataFrame.unionByName, known).distinct(), ["key_column", "key_value"], "left_anti")


def reconcile_counts(fact: DataFrame, report: DataFrame) -> DataFrame:
    """The fact's and the raw report's row counts as two labelled rows."""
    analysed = fact.agg(F.count("*").alias("total_registros")).select(
        "total_registros", F.lit("ANALISIS (Tabla Hechos)").alias("origen_datos")
    )
    original = report.agg(F.count("*").alias("total_registros")).select(
        "total_registros", F.lit("ORIGINAL (Tabla Cruda)").alias("origen_datos")
    )
    return analysed.unionByName(original)


def audit_star(star: Star, report: DataFrame) -> DataFrame:
    """One table of violation counts: lost rows, orphan keys, key constraints, metric domain."""
    spark = report.sparkSession
    outside = F.coalesce(~F.col("id_tipo_metrica").isin([AMOUNT, COUNT]), F.lit(True))
    whole = star.fact.agg(F.count("*").alias("fact_rows"), F.count_if(outside).alias("metric_domain"))
    lost = report.agg(F.count("*")).scalar() - F.col("fact_rows")
    fact = whole.select(F.lit("fact").alias("subject"), lost.alias("rows_lost"), "metric_domain")
    orphans = orphan_keys(star).groupBy("key_column").agg(F.count("*").alias("n"))
    orphan_rows = spark.createDataFrame([(c,) for c, _, _ in FACT_KEYS], "key_column string")
    orphan_rows = join_small(orphan_rows, orphans, on="key_column", how="left", rows=len(FACT_KEYS)).select(
        F.lit("orphan_keys").alias("check_name"),
        F.col("key_column").alias("subject"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("violations"),
    )
    keys = check_constraints(star).withColumnRenamed("table_name", "subject")
    parts = [
        part.unpivot(["subject"], checks, "check_name", "violations").select("check_name", "subject", "violations")
        for part, checks in ((fact, ["rows_lost", "metric_domain"]), (keys, ["duplicate_keys", "null_keys"]))
    ]
    return parts[0].unionByName(orphan_rows).unionByName(parts[1])


def multiset_difference(published: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Row occurrences left over on each side after matching equal whole rows one to one.

    One aggregate over the union counts each distinct row on both sides;
    NULLs compare equal, as whole-row comparison requires.
    """
    columns = published.columns
    tagged = published.select(*columns, F.lit(1).alias("_p"), F.lit(0).alias("_r")).unionByName(
        rebuilt.select(*columns, F.lit(0).alias("_p"), F.lit(1).alias("_r"))
    )
    counted = tagged.groupBy(*columns).agg(F.sum("_p").alias("_p"), F.sum("_r").alias("_r"))
    return counted.agg(
        F.sum(F.greatest(F.col("_p") - F.col("_r"), F.lit(0))).cast("long").alias("only_published"),
        F.sum(F.greatest(F.col("_r") - F.col("_p"), F.lit(0))).cast("long").alias("only_rebuilt"),
    ).select(F.coalesce("only_published", F.lit(0)).alias("only_published"), F.coalesce("only_rebuilt", F.lit(0)).alias("only_rebuilt"))
