"""A rerun of a job replaces its stored tables, and a stream that has ended applies nothing twice."""

import datetime
import os

from tessera.operators.star import build_star
from tessera.plans import card_queries
from tessera.session import stored_path
from tessera.sources import sinks
from tessera.sources.tables import CARD_REPORT_SCHEMA
from tessera.streaming import export_streams
from tests.comparison import assert_same_multiset, spark_rows


def files_below(path):
    return sorted(name for _, _, names in os.walk(path.removeprefix("file:")) for name in names if name.endswith(".parquet"))


def test_rerun_replaces_the_stored_table(spark, sf0001):
    first = spark_rows(card_queries.materialize_risk_index(spark, sf0001))
    path = stored_path(spark, "risk_index", sf0001)
    before = files_below(path)
    assert_same_multiset(spark_rows(card_queries.materialize_risk_index(spark, sf0001)), first)
    after = files_below(path)
    assert before and len(after) == len(before) and not set(after) & set(before)


def test_stream_goes_on_from_its_checkpoint(spark, sf0001):
    first = spark_rows(export_streams.stream_quarantine_counts(spark, sf0001))
    path = stored_path(spark, "stream_quarantine_counts", sf0001)
    before = files_below(path)
    assert first and before
    assert_same_multiset(spark_rows(export_streams.stream_quarantine_counts(spark, sf0001)), first)
    assert files_below(path) == before


def test_counting_lines_keeps_no_report(spark, sf0001):
    export_streams.stream_quarantine_counts(spark, sf0001)
    root = export_streams.stream_place(spark, sf0001, "stream_quarantine_counts").removeprefix("file:")
    assert {"merged", "parsed"}.isdisjoint(os.listdir(root))
    assert not any(entry.is_dir() for entry in os.scandir(os.path.join(root, "landing", "batch_id=0")))


def test_updated_star_keeps_its_keys(spark, scratch):
    day = datetime.date(2025, 12, 31)

    def report(*names):
        return spark.createDataFrame([(1, 7, name, day, 1, "Visa", 85, name, "1", None, None) for name in names], CARD_REPORT_SCHEMA)

    def keys():
        return {row.nombre_entidad: row.id_nombre_entidad for row in sinks.read_published(spark, scratch, "dim_nombre_entidad").collect()}

    first = report("b", "d", None)
    sinks.publish_star(build_star(first), first, scratch)
    assert keys() == {"b": 1, "d": 2, None: 3}
    for _ in range(2):
        sinks.update_published_star(report("d", "a", "c", "a"), scratch)
        assert keys() == {"b": 1, "d": 2, None: 3, "a": 4, "c": 5}
        fact = sinks.read_published(spark, scratch, "fact_tarjetas_credito_debito")
        assert sorted(row.id_nombre_entidad for row in fact.collect()) == [2, 4, 4, 5]
