"""Multiset comparison of Spark results with expected results."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from decimal import Decimal

import duckdb


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return str(value)
        return float(f"{value:.12g}")
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duckdb_rows(sql: str, folder: str, tables=("card_report", "report_exports", "risk_roles")) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = [tuple(normalize(v) for v in row) for row in cur.fetchall()]
    con.close()
    return columns, rows


def assert_same_multiset(actual: list[tuple], expected: list[tuple]):
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"rows {len(actual)} vs {len(expected)}; missing {missing}; extra {extra}"
