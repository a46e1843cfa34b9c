"""Loading the flat report from downloaded CSV files.

A quoted field may hold line breaks, so a line is not always a record.  Large
files are still read in parallel: a first scan counts the lines with an odd
number of quotes in every byte range, which tells whether a range begins inside
a quoted field.  Files without such lines, as most are, then go from scan to
table without a shuffle; in the others each range is put together by itself, and
only a record that crosses into the next range is joined from both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import MONEY, colombian_to_decimal
from tessera.operators.joins import join_small
from tessera.session import checkpointed
from tessera.sources.exports import split_csv_line, unquote
from tessera.sources.tables import CARD_REPORT_SCHEMA, REPORT_COLUMNS

RANGE = ["file", "block"]


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as ``file`` and ``record``, line breaks in quoted fields included.

    Quotes must stand only around fields and, doubled, inside them.
    """
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value", (quotes % 2).alias("odd")
    )
    ranges = checkpointed(lines.groupBy(*RANGE).agg(F.sum("odd").alias("odd_lines")))
    broken = ranges.groupBy("file").agg(F.sum("odd_lines").alias("n")).where("n > 0").select("file")
    if broken.isEmpty():
        return lines.select("file", F.col("value").alias("record"))
    whole = join_small(lines, broken, on="file", how="left_anti").select("file", F.col("value").alias("record"))

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = ranges.select(*RANGE, F.coalesce(F.sum("odd_lines").over(before), F.lit(0)).alias("earlier"))
    parts = join_small(join_small(lines.withColumn("row", F.monotonically_increasing_id()), broken, on="file", how="left_semi"), opened, on=RANGE)
    inside = Window.partitionBy(*RANGE).orderBy("row")
    starts = (F.col("earlier") + F.sum("odd").over(inside) - F.col("odd")) % 2 == 0
    placed = parts.withColumn("start", F.when(starts, F.col("row"))).withColumn("start", F.last("start", ignorenulls=True).over(inside))
    # Lines before a range's first record belong to the last record of an earlier range.
    lasts = placed.groupBy(*RANGE).agg(F.max(F.struct("start", "block"))["start"].alias("last"))
    carried = lasts.select(*RANGE, F.last(F.when(F.col("last").isNotNull(), F.struct("block", "last")), ignorenulls=True).over(before).alias("from"))
    own = F.when(F.col("start").isNotNull(), F.struct("block", F.col("start").alias("last"))).otherwise(F.col("from"))
    joined = join_small(placed, carried, on=RANGE).groupBy("file", own.alias("begun")).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "row", "value")))["value"], "\n").alias("record")
    )
    return whole.unionByName(joined.select("file", "record"))


def ingest_csv(
    spark: SparkSession,
    path: str,
    date_format: str = "dd/MM/yyyy",
    amounts_in_colombian_notation: bool = False,
) -> DataFrame:
    """Load the raw report from CSV files, each with a header of the eleven column names in its own order.

    A quoted field may hold commas, doubled quotes and line breaks.  An empty
    field is NULL and ``""`` is empty text.  Every field is read as text and then
    typed; with ANSI mode on, a bad integer, amount or date, a line with too few
    or too many fields and a file without a header fail the load instead of
    silently becoming something else.  ``PERSONA_NATURAL`` stays text for the star
    build to convert.  When ``amounts_in_colombian_notation`` is set, the two
    other amounts are converted from '1.234,56' text as well.
    """
    records = csv_records(spark, path).select("file", F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")
    texts = F.transform(split_csv_line(F.col("record")), lambda field: F.when(field.startswith('"'), unquote(field)).when(field != "", field))
    names = F.transform(texts, lambda text: F.upper(F.trim(F.regexp_replace(text, "^\ufeff", ""))))
    # Only a record that mentions a column name is split to see whether it is a header.
    named = F.upper("record").contains(REPORT_COLUMNS[0].upper())
    is_header = F.when(named, F.coalesce(F.array_sort(names) == F.array(*[F.lit(c) for c in sorted(map(str.upper, REPORT_COLUMNS))]), F.lit(False))).otherwise(False)
    headers = checkpointed(records.where(is_header).groupBy("file").agg(F.first(names).alias("names")))
    places = headers.select("file", *[F.array_position("names", c.upper()).cast("int").alias(f"at_{c}") for c in REPORT_COLUMNS])
    data = join_small(records.where(~is_header), places, on="file", how="left").withColumn("texts", texts)

    def text(name: str) -> Column:
        place = (
            F.when(F.col(f"at_{name}").isNull(), F.raise_error(F.concat(F.lit("no header in "), "file")).cast("int"))
            .when(F.size("texts") != len(REPORT_COLUMNS), F.raise_error(F.concat(F.lit("wrong number of fields in "), "file")).cast("int"))
        )
        return F.element_at("texts", place.otherwise(F.col(f"at_{name}")))

    def typed(name: str, kind: str) -> Column:
        if name == "fechacorte":
            return F.to_date(text(name), date_format)
        if kind == MONEY and amounts_in_colombian_notation:
            return colombian_to_decimal(text(name))
        return text(name).cast(kind)

    kinds = (column.split(" ") for column in CARD_REPORT_SCHEMA.split(", "))
    return data.select(*[typed(name, kind).alias(name) for name, kind in kinds])
