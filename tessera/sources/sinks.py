"""Sinks: the raw layer, the stored star and CSV exports.

A rerun replaces earlier contents instead of appending.  The star is stored in
versions: each publication writes seven new tables to a folder of its own and
then adds one small file to the log of versions.  Readers take the tables that
the newest entry names, so they see all seven change at once, and a run that
stops halfway leaves the star as it was.  A query that has begun to read an older
version goes on reading it; old versions stay until the storage's retention
removes them.

Before anything is written the star is checked: a NULL cut-off, an unparsable
individuals' part or a NULL or repeated dimension key refuses the publication.
The fact is partitioned by its date key, so single-cut-off queries on it read
one folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.dimensions import extend_dimension
from tessera.operators.star import Star
from tessera.session import new_name, path_exists
from tessera.sources.writing import write_partitioned
from tessera.vocabulary import STAR_TABLES

FACT = STAR_TABLES[0]
VERSIONS_SCHEMA = "version bigint, table_name string, path string, row_count bigint"
UNKEYED_DIMENSIONS = ("dim_uca",)

DIMENSION_KEY_COLUMNS = {
    "dim_tipo_entidad": "id_tipo_entidad",
    "dim_nombre_entidad": "id_nombre_entidad",
    "dim_uca": "cod_uca",
    "dim_descripcion": "id_descripcion",
    "dim_metrica": "id_tipo_metrica",
    "dim_fecha": "id_fecha",
}


class PublishRefused(RuntimeError):
    """The star breaks a rule that publishing enforces; nothing was written."""


def stage_raw(report: DataFrame, path: str) -> DataFrame:
    """Write an untouched copy of the report and return it as read back."""
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def star_problems(star: Star) -> list[str]:
    """Reasons the star may not be published; empty when it may.

    What is wrong with the report's rows was counted when its dimensions were
    derived; the dimensions' keys take one small aggregate.
    """
    tables = star.tables()
    problems = [f"{rows} rows whose {column} is missing or wrong" for column, rows in star.values.broken.items() if rows]
    keys = None
    for name, key in DIMENSION_KEY_COLUMNS.items():
        if name in UNKEYED_DIMENSIONS:
            continue
        part = tables[name].select(F.lit(name).alias("table_name"), F.col(key).cast("long").alias("k"))
        keys = part if keys is None else keys.unionByName(part)
    counted = keys.groupBy("table_name", "k").count()
    bad = counted.groupBy("table_name").agg(
        F.count_if(F.col("k").isNull()).alias("null_keys"),
        F.count_if(F.col("k").isNotNull() & (F.col("count") > 1)).alias("repeated"),
    ).where((F.col("null_keys") > 0) | (F.col("repeated") > 0))
    for row in bad.collect():  # at most one row per dimension
        problems.append(f"{row['table_name']}: {row['null_keys']} NULL and {row['repeated']} repeated keys")
    return problems


class StoredStar:
    """The tables of one published version, by default the newest; they stay the same while others publish."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        log = spark.read.schema(VERSIONS_SCHEMA).parquet(_log(root))
        entries = log.where(F.col("version") == (log.agg(F.max("version")).first()[0] if version is None else version)).collect()
        self.spark = spark
        self.version = entries[0]["version"] if entries else 0
        self.paths = {row["table_name"]: row["path"] for row in entries}
        self.row_counts = {row["table_name"]: row["row_count"] for row in entries}

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.paths}

    @cached_property
    def fact(self) -> DataFrame:
        return self.table(FACT)

    def counts(self) -> DataFrame:
        """Each table's rows, counted when it was written."""
        return self.spark.createDataFrame(list(self.row_counts.items()), "table_name string, row_count bigint")


class StarDraft:
    """A new version of the star under ``root`` that no reader sees before ``publish``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.place = f"{self.root}/versions/{new_name()}"
        self.paths: dict[str, str] = {}

    def write(self, name: str, frame: DataFrame) -> None:
        self.paths[name] = f"{self.place}/{name}"
        if "id_fecha" in frame.columns and name == FACT:
            write_partitioned(frame, self.paths[name], "id_fecha")
        else:
            frame.write.parquet(self.paths[name])

    def keep(self, name: str) -> None:
        """Take over the table of the version that readers see now."""
        self.paths[name] = StoredStar(self.spark, self.root).paths[name]

    @cached_property
    def row_counts(self) -> dict[str, int]:
        """Rows of each written table, from one job."""
        parts = [self.spark.read.parquet(path).agg(F.count("*").alias("n")).select(F.lit(name).alias("name"), "n") for name, path in self.paths.items()]
        return dict(map(tuple, reduce(DataFrame.unionByName, parts).collect()))

    def publish(self, fact_rows: int | None = None) -> StoredStar:
        """Show readers the new tables, all at once, unless the fact has lost rows."""
        counts = self.row_counts
        if fact_rows is not None and counts[FACT] != fact_rows:
            raise RuntimeError(f"fact has {counts[FACT]} rows but the report has {fact_rows}")
        last = StoredStar(self.spark, self.root).version if path_exists(self.spark, _log(self.root)) else 0
        entries = [(last + 1, name, path, counts[name]) for name, path in self.paths.items()]
        self.spark.createDataFrame(entries, VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(_log(self.root))
        return StoredStar(self.spark, self.root, last + 1)


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/published"


def publish_star(star: Star, report: DataFrame, root: str) -> DataFrame:
    """Check, write and publish the seven star tables under ``root``; return each one's row count as stored.

    Raises ``PublishRefused`` before writing anything when the star breaks a
    rule.  A fact with more or fewer rows than the report is not published.
    """
    problems = star_problems(star)
    if problems:
        raise PublishRefused("; ".join(problems))
    draft = StarDraft(report.sparkSession, root)
    tables = star.tables()
    with ThreadPoolExecutor(len(tables)) as pool:  # the dimensions are small and need not wait for the fact
        list(pool.map(draft.write, tables.keys(), tables.values()))
    counted = draft.row_counts[FACT] == star.values.rows
    return draft.publish(star.values.rows if counted else report.count()).counts()


def update_published_star(report: DataFrame, root: str) -> DataFrame:
    """Publish the star of ``report`` under ``root``, keeping every surrogate key already given out.

    Names and labels that ``report`` no longer has stay in their dimension.
    Updating again with the same report changes no table.  Returns the row
    counts as stored.
    """
    return publish_star(updated_star(report, StoredStar(report.sparkSession, root)), report, root)


def updated_star(report: DataFrame, stored: StoredStar) -> Star:
    """The star of ``report`` with the keys that ``stored`` has given out."""
    values = Star(report).values
    entities, descriptions = (
        extend_dimension(stored.table(table), fresh.frame, name, name, key)
        for table, fresh, name, key in (
            ("dim_nombre_entidad", values.entities, "nombre_entidad", "id_nombre_entidad"),
            ("dim_descripcion", values.descriptions, "descripcion", "id_descripcion"),
        )
    )
    return Star(report, entities=entities, descriptions=descriptions, values=values)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the newest published version."""
    return StoredStar(spark, root).table(name)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header, ISO dates, lower-case booleans, two-decimal amounts and empty NULLs.

    Leading and trailing spaces are kept: names that differ only in spaces
    are different names.  ``single_file`` writes through one task, so it is
    for tables of bounded size such as the date dimension (one row per
    cut-off date).
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("quoteAll", False)
        .option("escapeQuotes", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The written files' lines as a single ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")
