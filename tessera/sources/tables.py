"""Readers of the report tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CARD_REPORT_SCHEMA = (
    "tipoentidad int, codigoentidad bigint, nombreentidad string, fechacorte date, "
    "cod_uca int, nombre_uca string, subcuenta int, descripcion string, "
    "persona_natural string, persona_juridica decimal(24,2), total_tarjetas decimal(24,2)"
)
REPORT_COLUMNS: tuple[str, ...] = (
    "tipoentidad", "codigoentidad", "nombreentidad", "fechacorte", "cod_uca", "nombre_uca",
    "subcuenta", "descripcion", "persona_natural", "persona_juridica", "total_tarjetas",
)

EXPORT_LINES_SCHEMA = "archivo string, extraido_en timestamp, linea int, texto string"
RISK_ROLES_SCHEMA = "subcuenta bigint, rol string, nota string"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_card_report(spark: SparkSession, folder: str) -> DataFrame:
    """The flat report, read with its declared schema."""
    return spark.read.schema(CARD_REPORT_SCHEMA).parquet(table_path(folder, "card_report"))


def read_report_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Extract CSV files stored one text line per row."""
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(table_path(folder, "report_exports"))


def read_risk_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Which report-line codes are portfolio and which are impairment."""
    return spark.read.schema(RISK_ROLES_SCHEMA).parquet(table_path(folder, "risk_roles"))


def table_files(spark: SparkSession, folder: str, tables: Sequence[str]) -> DataFrame:
    """Names, sizes and times of the tables' files; rewriting a file changes its row."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([table_path(folder, name) for name in tables])
    return files.select("path", "length", "modificationTime")


def table_state(spark: SparkSession, folder: str, *tables: str) -> str:
    """A name for the present contents of some tables; it changes with any of their files."""
    return str(table_files(spark, folder, tables).agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0])
