"""Every job with expected-result SQL returns the same rows and columns as that SQL in DuckDB."""

import os

import pytest

from tessera.plans import card_queries, expected_sql
from tessera.streaming import export_streams
from tests.comparison import assert_same_multiset, duckdb_rows, spark_rows
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", expected_sql.names())
def test_matches_expected_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.exists(path):
        pytest.skip(f"no {folder} tables")
    job = getattr(card_queries, name, None) or getattr(export_streams, name)
    df = job(spark, path)
    columns, expected = duckdb_rows(expected_sql.load(name), path)
    assert df.columns == columns
    assert_same_multiset(spark_rows(df), expected)
