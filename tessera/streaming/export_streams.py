"""Applying extract files as a restartable stream.

Lines of extract files arrive in any order, split across micro-batches; a
file's header may arrive after its data lines.  Each micro-batch, in
``foreachBatch``:

1. lands its lines under ``landing/batch_id=<id>``, sorted by file;
2. re-parses every landed line of the files it touched and replaces those
   files' partitions of ``parsed`` and ``quarantine``;
3. for the cut-offs those files hold, rebuilds the merged report's
   partitions (base rows of the cut-off minus the extract keys, plus the
   latest extract row of each key over all parsed files);
4. writes new versions of the two small tables, the per-file line counts
   and the per-cut-off market measures, under ``v=<id>``.

A stream that only counts lines (``ExportLineSink``) leaves out the report.

Every write is a deterministic function of the landed lines and the base:
partitions are replaced with dynamic partition overwrite and versions are
written under the batch id, so a batch replayed after a failure or a
restart rewrites the same contents; no line is lost or applied twice, and
the stream's own checkpoint records which batches are done.  Work per batch
grows with the files and cut-offs it touches: inputs are narrowed with
literal ``IN`` lists that prune partitions and skip row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import merge, risk
from tessera.operators.joins import join_small, restrict_to
from tessera.session import checkpointed, new_name, path_exists, stored_path
from tessera.sources.exports import parse_export_lines
from tessera.sources.tables import (
    CARD_REPORT_SCHEMA,
    EXPORT_LINES_SCHEMA,
    REPORT_COLUMNS,
    read_card_report,
    read_risk_roles,
    table_files,
    table_path,
)
from tessera.sources.writing import write_partitioned

PARSED_SCHEMA = f"{CARD_REPORT_SCHEMA}, extraido_en timestamp, linea int, archivo string"
PARSED_COLUMNS = [*REPORT_COLUMNS, "extraido_en", "linea", "archivo"]
QUARANTINE_SCHEMA = "linea int, texto string, motivo string, archivo string"
FILE_COUNTS_SCHEMA = "archivo string, extraido_en timestamp, accepted bigint, rejected bigint"
PORTFOLIO_SCHEMA = "fechacorte date, portfolio decimal(38,2), impairment decimal(38,2), risk_index double"
MERGED_COLUMNS = [c for c in REPORT_COLUMNS if c != "fechacorte"] + ["fechacorte"]
DELIVERIES_SCHEMA = "archivo string, new_keys bigint, restated_keys bigint, changed_keys bigint, fechacorte date"
INITIAL_VERSION = -1


class ExportLineSink:
    """The line counts and the quarantine that a stream of extract lines keeps current under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.spark = spark

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _version_before(self, name: str, schema: str, batch_id: int) -> DataFrame:
        """The newest version of a small versioned table written before ``batch_id``."""
        versions = self.spark.read.schema(f"{schema}, v long").parquet(self.path(name))
        earlier = versions.where(F.col("v") < batch_id)
        newest = earlier.agg(F.max("v")).scalar()
        return earlier.where(F.col("v") == newest).drop("v")

    def _write_version(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.coalesce(1).write.mode("overwrite").parquet(self.path(f"{name}/v={batch_id}"))

    def _initialize(self) -> None:
        """Write the starting state: empty extract tables."""
        self._write_version(self.spark.createDataFrame([], FILE_COUNTS_SCHEMA), "file_counts", INITIAL_VERSION)
        self.spark.createDataFrame([], QUARANTINE_SCHEMA).write.mode("overwrite").partitionBy("archivo").parquet(
            self.path("quarantine")
        )
        lines = self.spark.createDataFrame([], EXPORT_LINES_SCHEMA)
        lines.write.mode("overwrite").parquet(self.path(f"landing/batch_id={INITIAL_VERSION}"))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of extract lines; safe to repeat with the same id."""
        if batch_id == 0:
            self._initialize()
        batch_path = self.path(f"landing/batch_id={batch_id}")
        lines = batch.select("archivo", "extraido_en", "linea", "texto").sortWithinPartitions("archivo")
        lines.write.mode("overwrite").parquet(batch_path)
        touched_files = checkpointed(
            self.spark.read.schema(EXPORT_LINES_SCHEMA).parquet(batch_path).select("archivo").distinct()
        )
        landed = self.spark.read.schema(f"{EXPORT_LINES_SCHEMA}, batch_id long").parquet(self.path("landing"))
        lines = restrict_to(landed.drop("batch_id"), touched_files, "archivo")
        parsed = parse_export_lines(lines).persist()
        invalid = parsed.where(F.col("motivo").isNotNull()).select("linea", "texto", "motivo", "archivo")
        # One row without a reason per file, so that a file whose lines have all become valid is replaced too.
        marks = touched_files.selectExpr("cast(null as int) linea", "cast(null as string) texto", "cast(null as string) motivo", "archivo")
        invalid = invalid.unionByName(marks)
        write_partitioned(invalid, self.path("quarantine"), "archivo", dynamic=True)
        counts = self._file_counts(lines, parsed)
        previous = self._version_before("file_counts", FILE_COUNTS_SCHEMA, batch_id)
        kept = join_small(previous, touched_files, on="archivo", how="left_anti")
        self._write_version(kept.unionByName(counts), "file_counts", batch_id)
        self._apply_valid(parsed.where(F.col("motivo").isNull()).select(*PARSED_COLUMNS), touched_files, batch_id)
        parsed.unpersist()

    def _apply_valid(self, valid: DataFrame, touched_files: DataFrame, batch_id: int) -> None:
        """Take over the valid rows of the touched files; the counts need none of them."""

    @staticmethod
    def _file_counts(lines: DataFrame, parsed: DataFrame) -> DataFrame:
        """Accepted and rejected data lines per file; the header counts in neither."""
        files = lines.groupBy("archivo").agg(F.max("extraido_en").alias("extraido_en"))
        tallies = parsed.groupBy("archivo").agg(
            F.count_if(F.col("motivo").isNull()).alias("accepted"),
            F.count_if(F.col("motivo").isNotNull()).alias("rejected"),
        )
        return files.join(tallies, "archivo", "left").select(
            "archivo",
            "extraido_en",
            F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
            F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        )

    def ensure_initialized(self) -> None:
        """Write the starting state when no batch has run yet."""
        if not path_exists(self.spark, self.path("landing")):
            self._initialize()

    def file_counts(self) -> DataFrame:
        """Accepted and rejected lines per extract file, newest version."""
        return self._current("file_counts", FILE_COUNTS_SCHEMA)

    def quarantine(self) -> DataFrame:
        held = self._read("quarantine", QUARANTINE_SCHEMA).where(F.col("motivo").isNotNull())
        return held.select("archivo", "linea", "texto", "motivo")

    def _current(self, name: str, schema: str) -> DataFrame:
        versions = self.spark.read.schema(f"{schema}, v long").parquet(self.path(name))
        return versions.where(F.col("v") == versions.agg(F.max("v")).scalar()).drop("v")


class ParsedRowsSink(ExportLineSink):
    """Beside the counts and the quarantine, the valid rows of every file, from which ``refresh_cutoffs`` derives more."""

    def __init__(self, base: DataFrame, root: str):
        super().__init__(base.sparkSession, root)
        self.base = base

    def _initialize(self) -> None:
        empty = self.spark.createDataFrame([], PARSED_SCHEMA).select(*PARSED_COLUMNS)
        empty.write.mode("overwrite").partitionBy("archivo").parquet(self.path("parsed"))
        super()._initialize()

    def _apply_valid(self, valid: DataFrame, touched_files: DataFrame, batch_id: int) -> None:
        # Sorted by cut-off inside each file, so row-group statistics skip untouched cut-offs.
        write_partitioned(valid.sortWithinPartitions("fechacorte"), self.path("parsed"), "archivo", dynamic=True)
        reparsed = restrict_to(self._read("parsed", PARSED_SCHEMA), touched_files, "archivo")
        cutoffs = checkpointed(reparsed.select("fechacorte").distinct())
        extract_rows = restrict_to(self._read("parsed", PARSED_SCHEMA), cutoffs, "fechacorte")
        self.refresh_cutoffs(cutoffs, extract_rows, restrict_to(self.base, cutoffs, "fechacorte"), batch_id)

    def refresh_cutoffs(self, cutoffs: DataFrame, extract_rows: DataFrame, base_rows: DataFrame, batch_id: int) -> None:
        """Replace what is kept for ``cutoffs``, given all their rows of every parsed file and of the base.

        Files applied in any order thus give the same result.
        """


class ExportStreamSink(ParsedRowsSink):
    """The merged report and its measures per cut-off.

    Only cut-offs that extracts touch are stored; the others stay in the base.
    """

    def __init__(self, base: DataFrame, roles: risk.Roles, root: str):
        super().__init__(base, root)
        self.roles = roles

    def _initialize(self) -> None:
        """Write the starting state: the base report's measures per cut-off, no merged cut-off, empty extract tables."""
        self.base.limit(0).select(*MERGED_COLUMNS).write.mode("overwrite").partitionBy("fechacorte").parquet(self.path("merged"))
        measures = risk.risk_measures(self.base, self.roles, ["fechacorte"]).select(*_columns(PORTFOLIO_SCHEMA))
        self._write_version(measures, "portfolio_by_cutoff", INITIAL_VERSION)
        super()._initialize()

    def refresh_cutoffs(self, cutoffs: DataFrame, extract_rows: DataFrame, base_rows: DataFrame, batch_id: int) -> None:
        """Rebuild the merged report's partitions of ``cutoffs`` and a new version of the measures."""
        merged = merge.merge_report(base_rows, extract_rows)
        write_partitioned(merged.select(*MERGED_COLUMNS), self.path("merged"), "fechacorte", dynamic=True)
        current = restrict_to(self._read("merged", CARD_REPORT_SCHEMA), cutoffs, "fechacorte")
        measures = risk.risk_measures(current, self.roles, ["fechacorte"]).select(*_columns(PORTFOLIO_SCHEMA))
        previous = self._version_before("portfolio_by_cutoff", PORTFOLIO_SCHEMA, batch_id)
        kept = restrict_to(previous, cutoffs, "fechacorte", keep=False)
        self._write_version(kept.unionByName(measures), "portfolio_by_cutoff", batch_id)

    def merged_report(self) -> DataFrame:
        """The merged report as it stands: the cut-offs that extracts touch as stored, all others from the base."""
        merged = self._read("merged", CARD_REPORT_SCHEMA).select(*REPORT_COLUMNS)
        return restrict_to(self.base, merged, "fechacorte", keep=False).select(*REPORT_COLUMNS).unionByName(merged)

    def portfolio_by_cutoff(self) -> DataFrame:
        """Market portfolio, impairment and risk index per cut-off, newest version."""
        return self._current("portfolio_by_cutoff", PORTFOLIO_SCHEMA)


class DeliveryLogSink(ParsedRowsSink):
    """What each extract file added to the report and changed in it, kept per file and cut-off."""

    def _initialize(self) -> None:
        empty = self.spark.createDataFrame([], DELIVERIES_SCHEMA)
        empty.write.mode("overwrite").partitionBy("fechacorte").parquet(self.path("deliveries"))
        super()._initialize()

    def refresh_cutoffs(self, cutoffs: DataFrame, extract_rows: DataFrame, base_rows: DataFrame, batch_id: int) -> None:
        """Judge every file's keys of ``cutoffs`` anew: a late file changes what later ones found in the report."""
        times = self.file_counts().select("archivo", F.col("extraido_en").alias("delivered"))
        changes = merge.delivery_changes(base_rows, join_small(extract_rows, times, on="archivo"))
        write_partitioned(changes.select(*_columns(DELIVERIES_SCHEMA)), self.path("deliveries"), "fechacorte", dynamic=True)

    def delivery_log(self) -> DataFrame:
        """One row per extract file, in the order in which the files count."""
        sums = self._read("deliveries", DELIVERIES_SCHEMA).groupBy("archivo").agg(*[F.sum(c).alias(c) for c in merge.CHANGES])
        files = self.file_counts().select("archivo", "extraido_en")
        return files.join(sums, "archivo", "left").select("archivo", "extraido_en", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in merge.CHANGES])


def _columns(schema: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in schema.split(", ")]


def start_export_stream(
    spark: SparkSession,
    source: str,
    sink: ExportLineSink,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream extract lines into ``sink`` with a fixed schema; ``source`` is a folder of Parquet files or a pattern."""
    reader = spark.readStream.schema(EXPORT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(sink.apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_place(spark: SparkSession, folder: str, job: str, base: Sequence[str] = ()) -> str:
    """Where ``job`` keeps its state for the extracts of ``folder``.

    Files that come later are taken on there.  If a file that was read has
    changed or gone, or a table of ``base`` has, the state is no longer that of
    the source, and a new place starts from nothing.
    """
    root = stored_path(spark, job, folder)
    files = table_files(spark, folder, ["report_exports"]).withColumn("is_base", F.lit(False))
    if base:
        files = files.unionByName(table_files(spark, folder, base).withColumn("is_base", F.lit(True)))
    runs = f"{root}/runs"
    if path_exists(spark, runs):
        seen = spark.read.parquet(runs)
        place = seen.agg(F.max_by("place", "run")).first()[0]
        known = seen.where(F.col("place") == place).select(files.columns)
        run = seen.agg(F.max("run")).first()[0] + 1
        added = checkpointed(files.exceptAll(known))
        if known.exceptAll(files).isEmpty() and added.where("is_base").isEmpty():
            if not added.isEmpty():
                added.select("*", F.lit(place).alias("place"), F.lit(run).alias("run")).write.mode("append").parquet(runs)
            return place
    else:
        run = 0
    place = f"{root}/{new_name()}"
    files.select("*", F.lit(place).alias("place"), F.lit(run).alias("run")).write.mode("append").parquet(runs)
    return place


def run_to_end(sink: ExportLineSink, folder: str) -> None:
    """Apply the folder's extract lines to ``sink`` as a stream until all have arrived."""
    # As a pattern the path may name a single file or a folder of files; a plain path must be a folder.
    source = table_path(folder, "report_exports").removesuffix("t") + "[t]"
    start_export_stream(sink.spark, source, sink, f"{sink.root}/_checkpoint").awaitTermination()
    sink.ensure_initialized()


def run_export_stream(spark: SparkSession, folder: str, job: str) -> ExportStreamSink:
    """The report as starting state, with all extract lines applied."""
    root = stream_place(spark, folder, job, ("card_report", "risk_roles"))
    sink = ExportStreamSink(read_card_report(spark, folder), risk.load_roles(read_risk_roles(spark, folder)), root)
    run_to_end(sink, folder)
    return sink


def stream_report_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The merged report kept current by the stream of extract lines."""
    return run_export_stream(spark, folder, "stream_report_exports").merged_report()


def stream_quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected lines per extract file, kept by the stream."""
    sink = ExportLineSink(spark, stream_place(spark, folder, "stream_quarantine_counts"))
    run_to_end(sink, folder)
    return sink.file_counts()


def stream_portfolio_by_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Market portfolio, impairment and risk index per cut-off, kept current by the stream."""
    return run_export_stream(spark, folder, "stream_portfolio_by_cutoff").portfolio_by_cutoff()


def stream_delivery_log(spark: SparkSession, folder: str) -> DataFrame:
    """Report keys that each extract file added, restated and changed, kept by the stream and corrected by late files."""
    sink = DeliveryLogSink(read_card_report(spark, folder), stream_place(spark, folder, "stream_delivery_log", ("card_report",)))
    run_to_end(sink, folder)
    return sink.delivery_log()
