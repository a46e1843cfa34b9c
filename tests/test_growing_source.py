"""Streams read extracts stored as one file or as a folder, go on when files are added, and log what each delivery changed."""

import datetime
import os
import random
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.plans import card_queries
from tessera.sources.tables import CARD_REPORT_SCHEMA, EXPORT_LINES_SCHEMA, REPORT_COLUMNS, read_report_exports
from tessera.streaming import export_streams
from tests.comparison import assert_same_multiset, spark_rows

HEADER = ",".join(c.upper() for c in REPORT_COLUMNS)


def folder_of_files(spark, source, target, pieces):
    """The tables of ``source``, with the extract lines as a folder of files; the last file is returned, not yet delivered."""
    for name in ("card_report", "risk_roles"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), target)
    lines = os.path.join(target, "all")
    read_report_exports(spark, source).repartition(pieces).write.parquet(lines)
    files = sorted(name for name in os.listdir(lines) if name.endswith(".parquet"))
    os.makedirs(os.path.join(target, "report_exports.parquet"))
    for name in files[:-1]:
        shutil.copy(os.path.join(lines, name), os.path.join(target, "report_exports.parquet"))
    return os.path.join(lines, files[-1])


def landed(spark, folder, job):
    """Lines that each batch of ``job`` has read."""
    place = export_streams.stream_place(spark, folder, job, ("card_report", "risk_roles"))
    found = spark.read.schema(f"{EXPORT_LINES_SCHEMA}, batch_id int").parquet(f"{place}/landing").where("batch_id >= 0")
    return dict(map(tuple, found.groupBy("batch_id").count().collect()))


def test_added_file_is_taken_on_without_starting_over(spark, sf0001, scratch):
    late = folder_of_files(spark, sf0001, scratch, 4)
    job = export_streams.stream_report_exports
    assert_same_multiset(spark_rows(job(spark, scratch)), spark_rows(card_queries.merge_report_refresh(spark, scratch)))
    before = landed(spark, scratch, "stream_report_exports")
    shutil.copy(late, os.path.join(scratch, "report_exports.parquet"))
    assert_same_multiset(spark_rows(job(spark, scratch)), spark_rows(card_queries.merge_report_refresh(spark, sf0001)))
    after = landed(spark, scratch, "stream_report_exports")
    assert before.items() < after.items() and len(after) == len(before) + 1
    assert after[max(after)] == spark.read.parquet(late).count()


def test_replaced_source_starts_over(spark, sf0001, scratch):
    late = folder_of_files(spark, sf0001, scratch, 2)
    job, path = export_streams.stream_quarantine_counts, os.path.join(scratch, "report_exports.parquet")
    assert job(spark, scratch).count() > 0
    place = export_streams.stream_place(spark, scratch, "stream_quarantine_counts")
    spark.read.parquet(late).limit(0).write.mode("overwrite").parquet(path)
    assert job(spark, scratch).count() == 0
    assert export_streams.stream_place(spark, scratch, "stream_quarantine_counts") != place


def plain_log(base, files):
    """The log by applying whole files one after another; base is a list of (key, value), a file (time, name, [(line, key, value)])."""
    held, log = {}, set()
    for key, value in base:
        held.setdefault(key, []).append(value)
    for time, name, lines in sorted(files):
        last = {key: value for _, key, value in sorted(lines, key=lambda line: line[0])}
        known = {key for key in last if key in held}
        log.add((name, time, len(last) - len(known), len(known), sum(any(old != last[key] for old in held[key]) for key in known)))
        held.update({key: [value] for key, value in last.items()})
    return log


def test_delivery_log_does_not_depend_on_arrival(spark, scratch):
    rng = random.Random(4)
    day = datetime.date(2026, 1, 31)
    keys = [(unit, day - datetime.timedelta(days=31 * (unit % 3))) for unit in range(12)]
    base = [(rng.choice(keys[:8]), rng.choice([None, Decimal(1), Decimal(2)])) for _ in range(14)]
    files = [
        (datetime.datetime(2026, 2, 1 + rng.randrange(3)), f"made-up-{i}.csv", [(line, rng.choice(keys), Decimal(rng.randrange(1, 4))) for line in range(2, 9)])
        for i in range(6)
    ]
    files.append((datetime.datetime(2026, 2, 9), "empty.csv", []))
    report = [(1, 7, "x", key[1], key[0], "Visa", 85, "Saldo", "1", None, value) for key, value in base]
    lines = [(name, time, 1, HEADER) for time, name, _ in files]
    for time, name, data in files:
        lines += [(name, time, line, f'1,7,"x",{key[1]:%d/%m/%Y},{key[0]},"Visa",85,"Saldo","1",1.00,{value}.00') for line, key, value in data]
    rng.shuffle(lines)
    sink = export_streams.DeliveryLogSink(spark.createDataFrame(report, CARD_REPORT_SCHEMA), os.path.join(scratch, "log"))
    for batch in range(3):
        sink.apply_batch(spark.createDataFrame(lines[batch::3], EXPORT_LINES_SCHEMA), batch)
    found = {(r.archivo, r.extraido_en, *r[2:]) for r in sink.delivery_log().collect()}
    assert found == plain_log(base, files)
    base_keys = {key for key, _ in base}
    assert sink.delivery_log().agg(F.sum("new_keys")).first()[0] == len({key for _, _, data in files for _, key, _ in data} - base_keys)
