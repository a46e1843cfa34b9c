"""History, missed months and deduplication on small reports with results worked out by hand."""

import datetime
from decimal import Decimal

from tessera.operators import history
from tessera.sources.tables import CARD_REPORT_SCHEMA


def day(text):
    return datetime.date.fromisoformat(text)


def report(spark, *rows):
    """Report rows from (code, name, type, cut-off, report line, value)."""
    whole = [(t, c, name, day(d), 1, "Visa", line, "Saldo", "1,00", None, v) for c, name, t, d, line, v in rows]
    return spark.createDataFrame(whole, CARD_REPORT_SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_gaps_cover_stopped_institutions(spark):
    made = report(
        spark,
        *[(1, "A", 1, d, 85, None) for d in ("2025-01-31", "2025-02-28", "2025-04-30", "2025-06-30")],
        *[(2, "B", 1, d, 85, None) for d in ("2025-01-30", "2025-01-31", "2025-04-30")],
        (3, "C", 1, "2025-06-30", 85, None),
    )
    want = [(2, day("2025-01-31"), day("2025-04-30"), 1), (2, day("2025-04-30"), None, 1)]
    assert rows(history.reporting_gaps(made)) == want
    assert rows(history.reporting_gaps(made.limit(0))) == []


def test_periods_follow_the_usual_name(spark):
    made = report(
        spark,
        (1, "Banco  uno ", 1, "2025-01-31", 85, None),
        (1, "BANCO UNO", 1, "2025-03-31", 85, None),
        (1, "Banco Dos", 4, "2025-04-30", 85, None),
        (1, "Banco Dos", 4, "2025-04-30", 85, None),
        (1, "Banco Uno", 1, "2025-04-30", 85, None),
        (1, None, 1, "2025-05-31", 85, None),
        (1, "Banco Uno", 1, "2025-06-30", 85, None),
    )
    assert rows(history.entity_history(made)) == [
        (1, "BANCO DOS", 4, day("2025-04-30"), day("2025-06-29")),
        (1, "BANCO UNO", 1, day("2025-01-31"), day("2025-04-29")),
        (1, "BANCO UNO", 1, day("2025-06-30"), None),
    ]


def test_year_to_date_needs_no_row_in_the_same_month(spark):
    made = report(
        spark,
        (1, "A", 1, "2024-01-31", 35, Decimal(10)),
        (1, "A", 1, "2024-12-31", 45, Decimal(5)),
        (1, "A", 1, "2025-02-28", 55, Decimal(20)),
        (1, "A", 1, "2025-02-15", 85, Decimal(99)),
    )
    found = {(r.anio, r.mes_num): (r.year_to_date, r.prior_year_to_date, r.ratio) for r in history.year_to_date_purchases(made).collect()}
    assert found == {(2024, 1): (10, None, None), (2024, 12): (15, None, None), (2025, 2): (20, 10, 2.0)}


def test_contradictory_lines_are_set_aside(spark, scratch):
    made = report(
        spark,
        (1, None, 1, "2025-01-31", 85, None),
        (1, "A", 1, "2025-01-31", 85, Decimal(3)),
        (1, "A", 1, "2025-01-31", 85, Decimal(3)),
        (2, "B", 1, "2025-01-31", 85, Decimal(3)),
        (2, "B", 1, "2025-01-31", 85, Decimal(4)),
        (2, "B", 1, "2025-01-31", 85, Decimal(4)),
        (3, "C", 1, "2025-01-31", None, Decimal(4)),
    )
    kept, aside = history.deduplicate_report(made)
    assert [(r.codigoentidad, r.nombreentidad, r.persona_natural, r.total_tarjetas) for r in kept.collect()] == [(1, "A", 1, 3)]
    assert rows(aside) == rows(made.where("codigoentidad > 1"))
    stored = history.store_deduplicated(made, f"{scratch}/lines", f"{scratch}/aside")
    assert rows(stored) == rows(kept) and stored.schema.simpleString() == kept.schema.simpleString()
    assert rows(spark.read.parquet(f"{scratch}/aside")) == rows(aside)
