"""Expected-result SQL of the jobs whose result plain SQL can state exactly.

Each ``sql/<job>.sql`` file is a single DuckDB-dialect statement over the
tables registered as views under their own names (``card_report``,
``report_exports``, ``risk_roles``).  The tests run it beside the Spark job
and compare the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in names()}
