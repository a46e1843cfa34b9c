"""Plan shape of every batch job: no cross joins, no Python evaluation, no single-task global windows."""

import inspect
import re

import pytest

from tessera.plans import card_queries

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(card_queries, inspect.isfunction)
    if fn.__module__ == card_queries.__name__ and not name.startswith("_") and "folder" in inspect.signature(fn).parameters
    and list(inspect.signature(fn).parameters) == ["spark", "folder"]
)
GLOBAL_WINDOW = re.compile(r"windowspecdefinition\([^,()]*(ASC|DESC)")
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cross_join_or_python(spark, sf0001, name):
    df = getattr(card_queries, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for marker in FORBIDDEN:
        assert marker not in plan, f"{name} plan contains {marker}"
    # A window without partition columns starts its specification with a sort order and runs on one task.
    assert not GLOBAL_WINDOW.search(plan), f"{name} plan has a window without partition columns"
