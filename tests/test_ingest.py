"""Raw CSV ingest: files in the regulator's CSV layout load without loss, and bad values fail."""

import datetime
import os
from decimal import Decimal

import pytest

from tessera.sources.report_files import csv_records, ingest_csv
from tessera.sources.tables import CARD_REPORT_SCHEMA, REPORT_COLUMNS, read_card_report
from tests.conftest import data_root


def _field(value):
    if value is None:
        return ""
    if isinstance(value, datetime.date):
        return value.strftime("%d/%m/%Y")
    return '"' + value.replace('"', '""') + '"' if isinstance(value, str) else str(value)


def _write_raw_csv(rows, path, orders=(REPORT_COLUMNS,)):
    """Write rows as the open-data export does, as plain text: one file for each column order."""
    os.makedirs(path)
    for i, order in enumerate(orders):
        with open(os.path.join(path, f"{i}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write(("\ufeff" if i else "") + ",".join(c.upper() for c in order) + "\n")
            for row in rows[i :: len(orders)]:
                out.write(",".join(_field(row[REPORT_COLUMNS.index(c)]) for c in order) + "\n")


def test_files_of_any_column_order_load_unchanged(spark, scratch):
    day, value = datetime.date(2025, 12, 31), Decimal("1.20")
    # Names made up to try the quoting rules.
    names = ['Banco "X", S.A.', "a\nb", "a\r\nb", "c:\\dir\\", "", None, " space ", "TIPOENTIDAD", '"', "\\\"", "ni\u006e\u0303o"]
    rows = [(1, 7, name, day, 1, "Visa", 85, name, "1.234,56", value, None if name is None else value * 2) for name in names] * 2
    rows += list(map(tuple, read_card_report(spark, os.path.join(data_root(), "odd")).collect()))
    path = os.path.join(scratch, "raw_csv")
    _write_raw_csv(rows, path, [REPORT_COLUMNS, REPORT_COLUMNS[::-1], REPORT_COLUMNS[5:] + REPORT_COLUMNS[:5]])
    back = ingest_csv(spark, path)
    assert back.schema.simpleString() == spark.createDataFrame([], CARD_REPORT_SCHEMA).schema.simpleString()
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


@pytest.mark.parametrize("text", ["1,7", "1,7,x,31/12/2025,1,Visa,85,Saldo,1,1.00,n/a", "1.5,7,x,31/12/2025,1,Visa,85,Saldo,1,1.00,1.00"])
def test_bad_lines_fail_the_load(spark, scratch, text):
    path = os.path.join(scratch, "raw_csv")
    _write_raw_csv([], path)
    with open(os.path.join(path, "0.csv"), "a", encoding="utf-8") as out:
        out.write(text + "\n")
    with pytest.raises(Exception):
        ingest_csv(spark, path).collect()


def test_file_without_header_fails_the_load(spark, scratch):
    path = os.path.join(scratch, "headless.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("1,7,x,31/12/2025,1,Visa,85,Saldo,1,1.00,1.00\n")
    with pytest.raises(Exception, match="no header"):
        ingest_csv(spark, path).collect()


def test_month_first_reading_is_rejected(spark, scratch):
    rows = [(1, 1, "Banco", datetime.date(2025, 12, 31), 1, "Visa", 85, "Saldo", "1", None, None)]
    path = os.path.join(scratch, "raw_csv")
    _write_raw_csv(rows, path)
    assert ingest_csv(spark, path).first()["fechacorte"] == datetime.date(2025, 12, 31)
    with pytest.raises(Exception):
        ingest_csv(spark, path, date_format="MM/dd/yyyy").collect()


def test_amounts_in_colombian_notation(spark, scratch):
    # Made-up CSV export with every amount written as Colombian text.
    path = os.path.join(scratch, "colombian.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("TIPOENTIDAD,CODIGOENTIDAD,NOMBREENTIDAD,FECHACORTE,COD_UCA,NOMBRE_UCA,SUBCUENTA,DESCRIPCION,"
                  "PERSONA_NATURAL,PERSONA_JURIDICA,TOTAL_TARJETAS\n")
        out.write('1,7,"Banco, S.A.",31/12/2025,1,Visa,85,Saldo,"1.234,56","10,00","1.244,56"\n')
    row = ingest_csv(spark, path, amounts_in_colombian_notation=True).first()
    assert row["nombreentidad"] == "Banco, S.A." and row["persona_natural"] == "1.234,56"
    assert str(row["persona_juridica"]) == "10.00" and str(row["total_tarjetas"]) == "1244.56"


@pytest.mark.parametrize("size", [700, 15_000, 40_000])
def test_one_large_file_is_read_by_several_tasks(spark, scratch, size):
    day = datetime.date(2025, 12, 31)
    # Names made up so that quoted line breaks, some longer than a byte range, fall on range borders.
    names = ["x", "a\nb", '"\n"', "\n\n\n", "a\r\nb", "z" * 300, "\n".join("line" for _ in range(200)), 'q"', None]
    rows = [(1, i, names[i % len(names)], day, 1, "Visa", 85, "Saldo", "1", None, Decimal(i)) for i in range(400)]
    path = os.path.join(scratch, "raw_csv")
    _write_raw_csv(rows, path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", f"{size}")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 1
        assert sorted(map(tuple, ingest_csv(spark, path).collect()), key=repr) == sorted(rows, key=repr)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_files_without_line_breaks_need_no_shuffle(spark, scratch):
    path = os.path.join(scratch, "raw_csv")
    _write_raw_csv([(1, 7, "x", datetime.date(2025, 12, 31), 1, "Visa", 85, "Saldo", "1", None, None)], path)
    records = csv_records(spark, path)
    assert records.count() == 2 and "Exchange" not in records._jdf.queryExecution().executedPlan().toString()


def test_records_are_split_once(spark, scratch):
    path = os.path.join(scratch, "plain_csv")
    _write_raw_csv([(1, 7, "x", datetime.date(2025, 12, 31), 1, "Visa", 85, "Saldo", "1,00", None, None)], path)
    plan = ingest_csv(spark, path)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line and "regexp_extract_all" in line]
    assert all("Contains(" in line for line in filters)  # only records that may be headers are split to find out
