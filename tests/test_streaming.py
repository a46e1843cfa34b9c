"""The extract stream ends where the batch merge ends, whatever the arrival order, batching or restarts."""

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from tessera.operators import merge, risk
from tessera.sources.exports import parse_export_lines, valid_export_rows
from tessera.sources.tables import read_card_report, read_report_exports, read_risk_roles
from tessera.streaming.export_streams import ExportStreamSink, start_export_stream
from tests.comparison import normalize


def _norm(rows):
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def _split_lines(spark, folder, target, pieces, seed):
    """Write the extract lines as ``pieces`` Parquet files of shuffled lines; return their paths in shuffled order."""
    lines = read_report_exports(spark, folder).withColumn("_piece", (F.rand(seed) * pieces).cast("int"))
    staging = os.path.join(target, "staging")
    lines.repartition("_piece").write.partitionBy("_piece").parquet(staging)
    files = []
    for root, _, names in os.walk(staging):
        files += [os.path.join(root, n) for n in names if n.endswith(".parquet")]
    random.Random(seed).shuffle(files)
    return files


def _run(spark, sink, source, checkpoint):
    query = start_export_stream(spark, source, sink, checkpoint, max_files_per_trigger=1)
    query.awaitTermination()


def test_stream_with_restarts_equals_batch_merge(spark, sf001, scratch):
    base = read_card_report(spark, sf001)
    roles = risk.load_roles(read_risk_roles(spark, sf001))
    files = _split_lines(spark, sf001, scratch, pieces=6, seed=5)
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    root = os.path.join(scratch, "stream")
    checkpoint = os.path.join(root, "_checkpoint")
    sink = ExportStreamSink(base, roles, root)
    # Deliver the files in three deliveries; the stream stops after each and resumes from its checkpoint.
    for round_files in (files[:2], files[2:3], files[3:]):
        for i, path in enumerate(round_files):
            os.link(path, os.path.join(source, f"{len(os.listdir(source)):03d}-{i}.parquet"))
        _run(spark, ExportStreamSink(base, roles, root), source, checkpoint)
    lines = read_report_exports(spark, sf001)
    expected = merge.merge_report(base, valid_export_rows(lines))
    assert _norm(map(tuple, sink.merged_report().collect())) == _norm(map(tuple, expected.collect()))

    parsed = parse_export_lines(lines)
    want_counts = parsed.groupBy("archivo", "extraido_en").agg(
        F.count_if(F.col("motivo").isNull()).cast("long"), F.count_if(F.col("motivo").isNotNull()).cast("long")
    )
    assert _norm(map(tuple, sink.file_counts().collect())) == _norm(map(tuple, want_counts.collect()))

    want_measures = risk.risk_measures(expected, roles, ["fechacorte"]).select(
        "fechacorte", "portfolio", "impairment", "risk_index"
    )
    assert _norm(map(tuple, sink.portfolio_by_cutoff().collect())) == _norm(map(tuple, want_measures.collect()))
    want_quarantine = parsed.where(F.col("motivo").isNotNull()).select("archivo", "linea", "texto", "motivo")
    assert _norm(map(tuple, sink.quarantine().collect())) == _norm(map(tuple, want_quarantine.collect()))


def test_replayed_batch_changes_nothing(spark, sf0001, scratch):
    base = read_card_report(spark, sf0001)
    roles = risk.load_roles(read_risk_roles(spark, sf0001))
    lines = read_report_exports(spark, sf0001)
    first, second = lines.where(F.col("linea") % 2 == 0), lines.where(F.col("linea") % 2 == 1)
    sink = ExportStreamSink(base, roles, os.path.join(scratch, "replay"))
    sink.apply_batch(first, 0)
    sink.apply_batch(second, 1)
    before = _norm(map(tuple, sink.merged_report().collect()))
    sink.apply_batch(second, 1)
    assert _norm(map(tuple, sink.merged_report().collect())) == before
    expected = merge.merge_report(base, valid_export_rows(lines))
    assert before == _norm(map(tuple, expected.collect()))


def test_late_header_clears_the_quarantine(spark, sf0001, scratch):
    base = read_card_report(spark, sf0001)
    roles = risk.load_roles(read_risk_roles(spark, sf0001))
    lines = read_report_exports(spark, sf0001)
    valid = valid_export_rows(lines).select("archivo", "linea").limit(5)
    clean = lines.join(valid, ["archivo", "linea"], "left_semi").unionByName(lines.where(F.col("linea") == 1))
    sink = ExportStreamSink(base, roles, os.path.join(scratch, "cleared"))
    sink.apply_batch(clean.where(F.col("linea") != 1), 0)
    assert sink.quarantine().count() == valid.count()
    sink.apply_batch(clean.where(F.col("linea") == 1), 1)
    assert sink.quarantine().count() == 0


def test_header_after_data_lines(spark, sf0001, scratch):
    base = read_card_report(spark, sf0001)
    roles = risk.load_roles(read_risk_roles(spark, sf0001))
    lines = read_report_exports(spark, sf0001)
    sink = ExportStreamSink(base, roles, os.path.join(scratch, "late-header"))
    sink.apply_batch(lines.where(F.col("linea") != 1), 0)
    sink.apply_batch(lines.where(F.col("linea") == 1), 1)
    expected = merge.merge_report(base, valid_export_rows(lines))
    assert _norm(map(tuple, sink.merged_report().collect())) == _norm(map(tuple, expected.collect()))


def test_only_cutoffs_in_extracts_are_stored(spark, sf0001, scratch):
    base = read_card_report(spark, sf0001)
    sink = ExportStreamSink(base, risk.load_roles(read_risk_roles(spark, sf0001)), scratch)
    sink.ensure_initialized()
    assert spark.read.schema(base.schema).parquet(f"{scratch}/merged").isEmpty()
    assert _norm(map(tuple, sink.merged_report().collect())) == _norm(map(tuple, base.collect()))
