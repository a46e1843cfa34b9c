"""Parsing of extract CSV files stored one text line per row.

Line 1 of a file is its header; its names say which field holds which
report column, so files with different column orders parse alike.  Data lines
are split on commas outside double quotes, unquoted, mapped by the header
and validated.  Everything runs as column expressions on the JVM side: a
line's fields are a regular-expression split, the header mapping is an
``array_position`` lookup, and typing is a guarded cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import MONEY, is_colombian_number, is_plain_decimal, is_plain_integer
from tessera.operators.joins import join_small
from tessera.sources.tables import REPORT_COLUMNS

# A double-quoted text with "" for a quote.  Possessive, so that fields of any length need no stack.
QUOTED_TEXT = r'"[^"]*+(?:""[^"]*+)*+"'

# A comma and the CSV field after it: a quoted text up to the next comma or the end, or anything up to
# the next comma.  Lines are matched with a comma in front, so no field match is ever empty.
CSV_FIELD = rf',({QUOTED_TEXT}(?=,|\z)|[^,]*+)'

HEADER_LINE = 1
BYTE_ORDER_MARK = "\ufeff"

# Rules a data line must pass, in the order they are checked.
RULES: tuple[str, ...] = ("field_count", "bad_integer", "bad_date", "bad_number")

INTEGER_FIELDS = ("tipoentidad", "codigoentidad", "cod_uca", "subcuenta")
AMOUNT_FIELDS = ("persona_juridica", "total_tarjetas")
EXPECTED_FIELDS = len(REPORT_COLUMNS)


def split_csv_line(text: Column) -> Column:
    """The line's fields, quotes still on; a blank line is one empty field."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CSV_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and turn "" into "; nothing is trimmed."""
    quoted = field.rlike(rf"\A{QUOTED_TEXT}\z")
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def header_names(text: Column) -> Column:
    """Upper-case column names of a header line, byte-order mark dropped."""
    clean = F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")
    return F.transform(F.split(clean, ","), lambda n: F.upper(n))


def _position(column: str) -> str:
    """Name of the column holding ``column``'s 1-based field position."""
    return f"_pos_{column}"


def header_positions(lines: DataFrame) -> DataFrame:
    """Per file: whether its header names the eleven columns, and each column's field position.

    One row per file, so this side of the join grows with files, not lines.
    """
    names = header_names(F.col("texto"))
    positions = [F.array_position(names, c.upper()).cast("int").alias(_position(c)) for c in REPORT_COLUMNS]
    complete = F.size(names) == EXPECTED_FIELDS
    for c in REPORT_COLUMNS:
        complete = complete & (F.array_position(names, c.upper()) > 0)
    return lines.where(F.col("linea") == HEADER_LINE).select("archivo", complete.alias("_header_ok"), *positions)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its parsed fields, the first rule it breaks and its typed values.

    Columns: archivo, extraido_en, linea, texto, motivo (NULL when valid) and
    the eleven report columns typed as in the flat report.  Header lines are
    not returned.  A data line of a file without a header line breaks
    'field_count', since its fields cannot be named.
    """
    data = lines.where(F.col("linea") != HEADER_LINE)
    joined = join_small(data, header_positions(lines), on="archivo", how="left")
    fields = F.transform(split_csv_line(F.col("texto")), unquote)
    split = joined.select(
        "archivo", "extraido_en", "linea", "texto",
        (F.coalesce(F.col("_header_ok"), F.lit(False)) & (F.size(fields) == EXPECTED_FIELDS)).alias("_count_ok"),
        fields.alias("_fields"),
        *[_position(c) for c in REPORT_COLUMNS],
    )
    texts = split.select(
        "archivo", "extraido_en", "linea", "texto", "_count_ok",
        *[F.when(F.col("_count_ok"), F.element_at("_fields", F.col(_position(c)))).alias(f"_t_{c}") for c in REPORT_COLUMNS],
    )
    text = {c: F.col(f"_t_{c}") for c in REPORT_COLUMNS}

    integer_ok = F.lit(True)
    for c in INTEGER_FIELDS:
        kind = "bigint" if c == "codigoentidad" else "int"
        integer_ok = integer_ok & F.coalesce(is_plain_integer(text[c]) & text[c].try_cast(kind).isNotNull(), F.lit(False))
    fecha_text = text["fechacorte"]
    fecha = F.when(fecha_text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(fecha_text, "dd/MM/yyyy"))
    number_ok = F.coalesce(is_colombian_number(text["persona_natural"]), F.lit(False))
    for c in AMOUNT_FIELDS:
        number_ok = number_ok & F.coalesce(is_plain_decimal(text[c]) & text[c].try_cast(MONEY).isNotNull(), F.lit(False))
    checked = texts.select(
        "*",
        fecha.alias("_fecha"),
        F.when(~F.col("_count_ok"), F.lit("field_count"))
        .when(~integer_ok, F.lit("bad_integer"))
        .when(~fecha.isNotNull(), F.lit("bad_date"))
        .when(~number_ok, F.lit("bad_number"))
        .alias("motivo"),
    )
    valid = F.col("motivo").isNull()

    def typed(c: str) -> Column:
        if c in INTEGER_FIELDS:
            value = text[c].try_cast("bigint" if c == "codigoentidad" else "int")
        elif c == "fechacorte":
            value = F.col("_fecha")
        elif c in AMOUNT_FIELDS:
            value = text[c].try_cast(MONEY)
        else:
            value = text[c]
        return F.when(valid, value).alias(c)

    return checked.select("archivo", "extraido_en", "linea", "texto", "motivo", *[typed(c) for c in REPORT_COLUMNS])


def valid_export_rows(lines: DataFrame) -> DataFrame:
    """Valid data lines as report rows plus archivo, extraido_en and linea."""
    parsed = parse_export_lines(lines)
    return parsed.where(F.col("motivo").isNull()).select(*REPORT_COLUMNS, "archivo", "extraido_en", "linea")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Invalid data lines with the first rule they break."""
    parsed = parse_export_lines(lines)
    return parsed.where(F.col("motivo").isNotNull()).select("archivo", "linea", "texto", "motivo")


def rejections_by_rule(lines: DataFrame) -> DataFrame:
    """Per file and broken rule: how many lines break it first, beside the file's data lines."""
    counts = parse_export_lines(lines).groupBy("archivo", "motivo").agg(F.count("*").alias("rejected"))
    totals = counts.groupBy("archivo").agg(F.sum("rejected").alias("file_lines"))
    broken = counts.where(F.col("motivo").isNotNull()).join(totals, "archivo")
    return broken.select("archivo", "motivo", "rejected", "file_lines")
