"""Jobs whose rows are partly open: top-k with ties, previews, samples, approximate profiles, CSV export."""

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from tessera.operators import explore
from tessera.operators.star import FACT_COLUMNS, build_star
from tessera.sources import sinks
from tessera.sources.tables import read_card_report
from tests.conftest import data_root


def _sub_multiset(part, whole):
    return not (Counter(part) - Counter(whole))


def _desc_nulls_first(value):
    return (0, 0) if value is None else (1, -value)


def test_top_values_respect_order_and_boundary(spark):
    report = read_card_report(spark, os.path.join(data_root(), "odd"))
    fact = build_star(report).fact
    everything = [tuple(r) for r in fact.collect()]
    for column, job in (("valor", explore.top_values), ("persona_natural", explore.top_individual_values)):
        top = [tuple(r) for r in job(fact).collect()]
        index = FACT_COLUMNS.index(column)
        assert len(top) == 10 and _sub_multiset(top, everything)
        keys = [_desc_nulls_first(r[index]) for r in top]
        assert keys == sorted(keys)
        assert all(_desc_nulls_first(r[index]) >= keys[-1] for r in Counter(everything) - Counter(top))


def test_latest_raw_rows_are_latest(spark, sf001):
    report = read_card_report(spark, sf001)
    rows = explore.latest_raw_rows(report).collect()
    latest = report.agg(F.max("fechacorte")).first()[0]
    assert len(rows) == 10 and all(r["fechacorte"] == latest for r in rows)


def test_preview_and_samples_are_sub_multisets(spark, sf001):
    star = build_star(read_card_report(spark, sf001))
    whole = [tuple(r) for r in star.fact.collect()]
    preview = [tuple(r) for r in explore.preview(star.fact).collect()]
    assert len(preview) == 10 and _sub_multiset(preview, whole)
    samples = explore.sample_by_metric(star).collect()
    assert Counter(r["tipo_metrica"] for r in samples) == {"Monto financiero": 10, "Cantidad / Conteo": 10}


def test_profile_within_five_percent(spark):
    report = read_card_report(spark, os.path.join(data_root(), "odd"))
    got = {r["column_name"]: r for r in explore.profile_columns_approx(report).collect()}
    assert set(got) == set(report.columns)
    for c in report.columns:
        exact = report.agg(F.count(c), F.countDistinct(c)).first()
        assert got[c]["non_null"] == exact[0]
        assert abs(got[c]["approx_distinct"] - exact[1]) <= 0.05 * exact[1]


def test_quantiles_within_rank_tolerance(spark, sf001):
    report = read_card_report(spark, sf001)
    by_code = {}
    for r in report.where("total_tarjetas is not null").collect():
        by_code.setdefault(r["subcuenta"], []).append(r["total_tarjetas"])
    for r in explore.value_quantiles_approx(report).collect():
        values = sorted(by_code[r["subcuenta"]])
        n = len(values)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def _csv_field(value):
    if value is None:
        return ""
    return str(value)


def test_fact_csv_lines_equal_the_fact(spark, sf001, scratch):
    fact = build_star(read_card_report(spark, sf001)).fact
    path = os.path.join(scratch, "fact_csv")
    sinks.export_csv(fact, path)
    lines = [r["line"] for r in sinks.read_text_lines(spark, path).collect()]
    header = ",".join(FACT_COLUMNS)
    data = [line for line in lines if line != header]
    assert len(lines) - len(data) == len([f for f in os.listdir(path) if f.endswith(".csv")])
    want = Counter(",".join(_csv_field(v) for v in r) for r in fact.collect())
    assert Counter(data) == want
