"""Extract parsing, quarantine and merging against the plain-Python statement of the rules."""

import os
from collections import Counter

import pytest

from tessera.operators import merge
from tessera.sources.exports import parse_export_lines, quarantined_lines, valid_export_rows
from tessera.sources.tables import EXPORT_LINES_SCHEMA, REPORT_COLUMNS, read_card_report, read_report_exports
from tests import brute_force
from tests.comparison import normalize
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _lines(spark, folder):
    return read_report_exports(spark, folder)


def _python_lines(df):
    return [(r["archivo"], r["extraido_en"], r["linea"], r["texto"]) for r in df.collect()]


def _norm(rows):
    return Counter(tuple(normalize(v) for v in r) for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_matches_python_rules(spark, folder):
    path = os.path.join(data_root(), folder)
    lines = _lines(spark, path)
    valid, quarantine = brute_force.parse_lines(_python_lines(lines))
    got_valid = valid_export_rows(lines).select(*REPORT_COLUMNS, "archivo", "extraido_en", "linea").collect()
    want_valid = [tuple(r[c] for c in [*REPORT_COLUMNS, "archivo", "extraido_en", "linea"]) for r in valid]
    assert _norm(map(tuple, got_valid)) == _norm(want_valid)
    got_q = quarantined_lines(lines).collect()
    assert _norm(map(tuple, got_q)) == _norm(quarantine)
    assert len(got_valid) + len(got_q) == lines.where("linea <> 1").count()


def test_tricky_lines(spark):
    # Made-up extract lines: quoted commas and quotes, blank and short lines, bad dates and amounts.
    header = "﻿TIPOENTIDAD,CODIGOENTIDAD,NOMBREENTIDAD,FECHACORTE,COD_UCA,NOMBRE_UCA,SUBCUENTA,DESCRIPCION,PERSONA_NATURAL,PERSONA_JURIDICA,TOTAL_TARJETAS"
    texts = [
        header,
        '1,7,"Banco ""X"", S.A.",31/12/2025,1,"Visa",85,"Saldo, bruto","1.234,56",10.00,1244.56',
        "",
        "1,7,Banco,31/12/2025,1,Visa,85",
        "1,7,Banco,31/02/2025,1,Visa,85,Saldo,1,1.00,2.00",
        "1,7,Banco,2025-12-31,1,Visa,85,Saldo,1,1.00,2.00",
        "1,7,Banco,,1,Visa,85,Saldo,1,1.00,2.00",
        "1,7,Banco,31/12/2025,1,Visa,85,Saldo,1,n/a,2.00",
        "1,7,Banco,31/12/2025,1,Visa,85,Saldo,,1.00,2.00",
        "x,7,Banco,31/12/2025,1,Visa,85,Saldo,1,1.00,2.00",
        "1,7, Banco ,31/12/2025,1,Visa,85,Saldo,-12.345,1.005,2",
    ]
    import datetime

    ts = datetime.datetime(2026, 2, 1, 0, 0)
    df = spark.createDataFrame([("f.csv", ts, i + 1, t) for i, t in enumerate(texts)], EXPORT_LINES_SCHEMA)
    got = {r["linea"]: r["motivo"] for r in parse_export_lines(df).collect()}
    assert got == {2: None, 3: "field_count", 4: "field_count", 5: "bad_date", 6: "bad_date", 7: "bad_date",
                   8: "bad_number", 9: "bad_number", 10: "bad_integer", 11: None}
    rows = {r["linea"]: r for r in valid_export_rows(df).collect()}
    assert rows[2]["nombreentidad"] == 'Banco "X", S.A.' and rows[2]["descripcion"] == "Saldo, bruto"
    assert rows[11]["nombreentidad"] == " Banco " and str(rows[11]["persona_juridica"]) == "1.01"


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_matches_python_rules(spark, folder):
    path = os.path.join(data_root(), folder)
    base = read_card_report(spark, path)
    valid, _ = brute_force.parse_lines(_python_lines(_lines(spark, path)))
    want = brute_force.merge([r.asDict() for r in base.collect()], valid)
    merged = merge.merge_report(base, valid_export_rows(_lines(spark, path)))
    assert _norm(map(tuple, merged.collect())) == _norm(want)


def test_merge_is_idempotent(spark, sf001):
    base = read_card_report(spark, sf001)
    extract = valid_export_rows(_lines(spark, sf001))
    once = merge.merge_report(base, extract)
    twice = merge.merge_report(once, extract)
    assert _norm(map(tuple, once.collect())) == _norm(map(tuple, twice.collect()))


def test_restated_values_match_python(spark, sf001):
    base = read_card_report(spark, sf001)
    valid, _ = brute_force.parse_lines(_python_lines(_lines(spark, sf001)))
    latest = {}
    for row in valid:
        k = tuple(row[c] for c in brute_force.KEY)
        order = (row["extraido_en"], row["archivo"], row["linea"])
        if k not in latest or order > latest[k][0]:
            latest[k] = (order, row["total_tarjetas"])
    olds = {}
    for r in base.collect():
        k = tuple(r[c] for c in brute_force.KEY)
        if k in latest:
            olds.setdefault(k, []).append(r["total_tarjetas"])
    want = []
    for k, values in olds.items():
        new = latest[k][1]
        present = [v for v in values if v is not None]
        want.append((*k, len(values), min(present) if present else None, max(present) if present else None, new,
                     any(v != new for v in values)))
    got = merge.restated_values(base, valid_export_rows(_lines(spark, sf001))).collect()
    assert _norm(map(tuple, got)) == _norm(want)


def test_cutoff_summary_match_python(spark, sf001):
    base = read_card_report(spark, sf001)
    valid, _ = brute_force.parse_lines(_python_lines(_lines(spark, sf001)))
    known = {r[0] for r in base.select("fechacorte").distinct().collect()}
    per = {}
    for r in valid:
        p = per.setdefault(r["fechacorte"], [0, set(), set()])
        p[0] += 1
        p[1].add((r["codigoentidad"], r["cod_uca"], r["subcuenta"]))
        p[2].add(r["archivo"])
    want = [(d, n, len(k), len(f), d not in known) for d, (n, k, f) in per.items()]
    got = merge.extract_cutoff_summary(base, valid_export_rows(_lines(spark, sf001))).collect()
    assert _norm(map(tuple, got)) == _norm(want)
    assert any(r["is_new"] for r in got)
