"""The preview of a delivery counts changed rows and writes nothing; all rows are made up for the tests."""

import datetime
import os
from decimal import Decimal

from tessera.operators.dry_run import cutoff_digests, differing_cutoffs, dry_run_diff
from tessera.operators.star import FACT_SCHEMA, build_star
from tessera.session import shared_dir
from tessera.sources.tables import CARD_REPORT_SCHEMA

DAYS = [datetime.date(2025, 10, 31), datetime.date(2025, 11, 30), datetime.date(2025, 12, 31)]
EXTRACT_SCHEMA = CARD_REPORT_SCHEMA + ", archivo string, extraido_en timestamp, linea int"


def row(day, name="Banco B", value=5, code=7):
    return (1, code, name, day, 1, "Visa", 85, "Saldo", "1", Decimal(0), Decimal(value))


def changes(spark, *delivered):
    report = spark.createDataFrame([row(day, name, 5, code) for day in DAYS for code, name in ((7, "Banco B"), (8, None))], CARD_REPORT_SCHEMA)
    extracts = spark.createDataFrame([(*r, "f", datetime.datetime(2026, 1, 1), i) for i, r in enumerate(delivered)], EXTRACT_SCHEMA)
    return {r.table_name: (r.only_published, r.only_rebuilt) for r in dry_run_diff(report, extracts).collect() if r.only_published or r.only_rebuilt}


def test_changed_rows_are_counted_per_table(spark):
    fact = "fact_tarjetas_credito_debito"
    assert changes(spark) == {}
    # A later name takes no key from others; an earlier one moves the keys of all that follow.
    assert changes(spark, row(DAYS[0], "Banco C", code=9)) == {fact: (0, 1), "dim_nombre_entidad": (1, 2)}
    assert changes(spark, row(DAYS[0], "Banco A", code=9)) == {fact: (2, 3), "dim_nombre_entidad": (2, 3)}


def test_nothing_is_written(spark):
    count_files = lambda: sum(len(files) for _, _, files in os.walk(shared_dir(spark).removeprefix("file:")))
    before = count_files()
    assert changes(spark, row(DAYS[0]), row(DAYS[1], value=6)) == {"fact_tarjetas_credito_debito": (1, 1)}
    assert count_files() == before


def test_only_cutoffs_with_other_rows_differ(spark):
    number = Decimal("1.50")
    rows = [(1, 1, number, None, number, 1, 1, 1, day) for day in (20251031, 20251130, 20251130, 20251231)]
    moved = [*rows[:3], (1, 1, None, number, number, 1, 1, 1, 20251231)]
    one, again, other = [spark.createDataFrame(x, FACT_SCHEMA) for x in (rows, rows[::-1], moved)]
    assert differing_cutoffs(one, again) == []
    assert differing_cutoffs(one, other) == [DAYS[2]]
    assert differing_cutoffs(one, spark.createDataFrame(rows[:2] + rows[3:], FACT_SCHEMA)) == [DAYS[1]]
    assert cutoff_digests(one).count() == 3


def test_digests_are_compared_for_the_reports_own_star(spark, sf0001):
    fact = build_star(spark.read.schema(CARD_REPORT_SCHEMA).parquet(f"{sf0001}/card_report.parquet")).fact
    assert differing_cutoffs(fact, fact.repartition(3)) == []
