"""Plain-Python statements of the extract rules, used as test oracles."""

from __future__ import annotations

import csv
import datetime
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

COLUMNS = ["tipoentidad", "codigoentidad", "nombreentidad", "fechacorte", "cod_uca", "nombre_uca",
           "subcuenta", "descripcion", "persona_natural", "persona_juridica", "total_tarjetas"]
KEY = ("codigoentidad", "cod_uca", "subcuenta", "fechacorte")
INTS = {"tipoentidad": 2**31, "codigoentidad": 2**63, "cod_uca": 2**31, "subcuenta": 2**31}
COLOMBIAN = re.compile(r"-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?")
PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def fields_of(text: str) -> list[str]:
    if text == "":
        return [""]
    return next(csv.reader([text], delimiter=",", quotechar='"', doublequote=True))


def check_line(names: list[str] | None, text: str):
    """(motivo, typed row dict or None) for one data line."""
    fields = fields_of(text)
    if names is None or len(fields) != 11 or len(names) != 11 or set(names) != {c.upper() for c in COLUMNS}:
        return "field_count", None
    raw = {n.lower(): f for n, f in zip(names, fields)}
    for c, bound in INTS.items():
        if not re.fullmatch(r"-?[0-9]+", raw[c]) or not -bound <= int(raw[c]) < bound:
            return "bad_integer", None
    if not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", raw["fechacorte"]):
        return "bad_date", None
    try:
        day = datetime.datetime.strptime(raw["fechacorte"], "%d/%m/%Y").date()
    except ValueError:
        return "bad_date", None
    if not COLOMBIAN.fullmatch(raw["persona_natural"]):
        return "bad_number", None
    amounts = {}
    for c in ("persona_juridica", "total_tarjetas"):
        if not PLAIN.fullmatch(raw[c]):
            return "bad_number", None
        value = Decimal(raw[c]).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if len(value.as_tuple().digits) > 24:
            return "bad_number", None
        amounts[c] = value
    row = dict(raw)
    for c in INTS:
        row[c] = int(raw[c])
    row["fechacorte"] = day
    row.update(amounts)
    return None, row


def parse_lines(lines):
    """lines: iterable of (archivo, extraido_en, linea, texto). Returns (valid rows, quarantine rows)."""
    by_file = defaultdict(list)
    for archivo, extraido_en, linea, texto in lines:
        by_file[archivo].append((linea, texto, extraido_en))
    valid, quarantine = [], []
    for archivo, items in by_file.items():
        header = [t for linea, t, _ in items if linea == 1]
        names = [n.upper() for n in header[0].lstrip("﻿").split(",")] if header else None
        for linea, texto, extraido_en in items:
            if linea == 1:
                continue
            motivo, row = check_line(names, texto)
            if motivo:
                quarantine.append((archivo, linea, texto, motivo))
            else:
                valid.append({**row, "archivo": archivo, "extraido_en": extraido_en, "linea": linea})
    return valid, quarantine


def merge(base_rows: list[dict], valid: list[dict]) -> list[tuple]:
    latest = {}
    for row in valid:
        k = tuple(row[c] for c in KEY)
        order = (row["extraido_en"], row["archivo"], row["linea"])
        if k not in latest or order > latest[k][0]:
            latest[k] = (order, row)
    out = [tuple(r[c] for c in COLUMNS) for r in base_rows if tuple(r[c] for c in KEY) not in latest]
    out += [tuple(r[c] for c in COLUMNS) for _, r in latest.values()]
    return out
