"""Named jobs of the card-market model, each a function of (spark, folder).

``folder`` holds the report tables as ``card_report.parquet``,
``report_exports.parquet`` and ``risk_roles.parquet``.  Jobs that write
(staging, publishing, exports, refreshes) keep their tables in the shared folder
(``spark.checkpoint.dir``), one place for each job and source folder, and return
what they read back.  A rerun replaces the tables of the run before, so read a
result before running the same job again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import colombian_to_decimal
from tessera.operators import audit, dry_run, explore, history, merge, outlook, risk
from tessera.operators.dimensions import dim_date as build_dim_date
from tessera.operators.dimensions import dim_description as build_dim_description
from tessera.operators.dimensions import dim_entity as build_dim_entity
from tessera.operators.dimensions import dim_franchise as build_dim_franchise
from tessera.operators.star import FACT_COLUMNS, Star, build_star, conform
from tessera.session import path_exists, stored_path
from tessera.sources import sinks
from tessera.sources.exports import parse_export_lines, rejections_by_rule, valid_export_rows
from tessera.sources.report_files import ingest_csv
from tessera.sources.tables import REPORT_COLUMNS, read_card_report, read_report_exports, read_risk_roles, table_state

# Parameters of the drill-down jobs.
PORTFOLIO_LABEL = "Saldo bruto de la cartera de tarjetas"
LOOKUP_LABELS = ("Saldo bruto de la cartera de tarjetas", "Intereses moratorios causados", "Cartera castigada: capital")
SNAPSHOT_PATTERN = "cartera"
BALANCE_PATTERN = "Saldo"
SNAPSHOT_KEY = 20251231
SNAPSHOT_DATE = datetime.date(2025, 12, 31)
DETAIL_YEAR = 2025
YEAR_BEFORE = datetime.date(2024, 12, 31)


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return read_card_report(spark, folder)


def _roles(spark: SparkSession, folder: str) -> risk.Roles:
    return risk.load_roles(read_risk_roles(spark, folder))


def _star(spark: SparkSession, folder: str) -> Star:
    return build_star(_report(spark, folder))


def _star_place(spark: SparkSession, folder: str) -> str:
    """Where the one stored star of a source folder is, which all jobs publish to and read."""
    return stored_path(spark, "star", folder)


def _published_fact(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.StoredStar(spark, _star_place(spark, folder)).fact.select(*FACT_COLUMNS)


# Star and dimensions


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star built from the report and return the fact as read back."""
    report = _report(spark, folder)
    sinks.publish_star(build_star(report), report, _star_place(spark, folder))
    return _published_fact(spark, folder)


def dim_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Institution dimension: each distinct name, compared exactly, keyed 1.. in code-point order, NULL last."""
    return build_dim_entity(_report(spark, folder)).frame


def dim_franchise(spark: SparkSession, folder: str) -> DataFrame:
    """Franchise dimension: distinct (code, name) pairs; a code with two names has two rows."""
    return build_dim_franchise(_report(spark, folder))


def dim_description(spark: SparkSession, folder: str) -> DataFrame:
    """Report-line label dimension: each distinct label keyed 1.. in code-point order, NULL last."""
    return build_dim_description(_report(spark, folder)).frame


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension of observed cut-offs with Spanish names and the month's-latest-day flag."""
    return build_dim_date(_report(spark, folder))


def classify_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Metric type each code receives (2 for count codes, else 1, NULL and unlisted codes included), with row counts."""
    return audit.classify_metric(_report(spark, folder))


def split_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The fact's value split into a peso amount column and a unit count column by metric type."""
    return explore.split_measures(_star(spark, folder).fact)


# Drill-downs and lists


def lookup_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of three exact labels: portfolio balance, arrears interest and capital write-offs."""
    return explore.lookup_descriptions(_star(spark, folder), LOOKUP_LABELS)


def description_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Institution, franchise and measures of every fact row of the portfolio-balance label."""
    report = _report(spark, folder)
    return explore.description_detail(build_star(report), report, PORTFOLIO_LABEL)


def snapshot_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of labels containing 'cartera' at 2025-12-31 with names, largest value first."""
    report = _report(spark, folder)
    return explore.snapshot_detail(build_star(report), report, SNAPSHOT_PATTERN, SNAPSHOT_KEY)


def balance_by_description(spark: SparkSession, folder: str) -> DataFrame:
    """Total value per label containing 'Saldo' at 2025-12-31."""
    report = _report(spark, folder)
    return explore.balance_by_description(report, BALANCE_PATTERN, SNAPSHOT_KEY)


def entity_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Total value per label containing 'Saldo' at 2025-12-31 for the institution name with the most such lines."""
    report = _report(spark, folder)
    name = explore.largest_balance_holder(report, BALANCE_PATTERN, SNAPSHOT_KEY)
    lines = report if name is not None else report.limit(0)
    return explore.balance_by_description(lines, BALANCE_PATTERN, SNAPSHOT_KEY, name)


def entity_balance_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio lines per institution code at 2025-12-31, over all names the code reports under."""
    return risk.portfolio_by_code(_report(spark, folder), _roles(spark, folder), SNAPSHOT_DATE)


def top_individual_values(spark: SparkSession, folder: str) -> DataFrame:
    """The ten fact rows with the largest individuals' part, to check the number conversion."""
    report = _report(spark, folder)
    largest = explore.top_by(report.withColumn("_value", colombian_to_decimal(F.col("persona_natural"))), "_value")
    return explore.top_individual_values(build_star(report).fact_of(largest))


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    """The ten fact rows with the largest value."""
    report = _report(spark, folder)
    return explore.top_values(build_star(report).fact_of(explore.top_by(report, "total_tarjetas")))


def latest_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ten report rows of the latest cut-offs."""
    return explore.latest_raw_rows(_report(spark, folder))


def latest_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The ten latest rows of the date dimension."""
    return explore.latest_dates(build_dim_date(_report(spark, folder)))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any ten fact rows, for a quick look."""
    report = _report(spark, folder)
    return build_star(report).fact_of(explore.preview(report))


def sample_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten joined rows of each metric type, as label, metric name and value."""
    return explore.sample_by_metric(_star(spark, folder))


def metric_types_present(spark: SparkSession, folder: str) -> DataFrame:
    """The metric types that occur in the fact."""
    return explore.metric_types_present(conform(_report(spark, folder)))


def cutoff_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days of the month on which cut-offs fall."""
    return explore.cutoff_days(build_dim_date(_report(spark, folder)))


def code_description_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct code and label pairs of the report, showing codes with several labels."""
    return explore.code_description_pairs(_report(spark, folder))


def cutoff_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cut-off dates of the report."""
    return explore.cutoff_dates(_report(spark, folder))


def card_counts_by_franchise(spark: SparkSession, folder: str) -> DataFrame:
    """Active cards (code 5 lines) per franchise code and cut-off."""
    return explore.card_counts_by_franchise(_report(spark, folder))


def profile_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per report column: exact non-NULL count and approximate distinct count."""
    return explore.profile_columns_approx(_report(spark, folder))


def value_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per code: row count and approximate median and 90th percentile of the value."""
    return explore.value_quantiles_approx(_report(spark, folder))


# Audits


def audit_star(spark: SparkSession, folder: str) -> DataFrame:
    """One table of violation counts of the star: lost rows, orphan keys, key constraints, metric domain."""
    report = _report(spark, folder)
    return audit.audit_star(build_star(report), report)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact's and the report's row counts as two labelled rows that must be equal."""
    report = _report(spark, folder)
    return audit.reconcile_counts(build_star(report).fact, report)


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact key values, NULL included, with no equal key in their dimension."""
    return audit.orphan_keys(_star(spark, folder))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension: rows, repeated and NULL keys, and texts over their declared length."""
    return audit.check_constraints(_star(spark, folder))


def validate_card_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows breaking each rule the star build relies on; no row is dropped."""
    return audit.validate_card_report(_report(spark, folder))


def duplicate_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report keys held by several rows, with copies and distinct versions."""
    return audit.duplicate_report_rows(_report(spark, folder))


def entity_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Institution codes reported under several names, with each name's rows and date range."""
    return audit.entity_name_variants(_report(spark, folder))


def franchise_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Franchise codes carrying several names, which multiply rows in joins on the code."""
    return audit.franchise_code_conflicts(_report(spark, folder))


def unlisted_concept_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes missing or outside the code list (silently treated as pesos), with rows and totals."""
    return audit.unlisted_concept_codes(_report(spark, folder))


def reporters_by_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Institutions, names and rows per cut-off, to spot missing or partial deliveries."""
    return audit.reporters_by_cutoff(_report(spark, folder))


# Sinks


def load_report_files(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load downloaded CSV files of the report and store the typed raw table as ``target``, replacing an earlier one."""
    return sinks.stage_raw(ingest_csv(spark, path), target)


def stage_raw_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Write an untouched copy of the report beside the model and return it as read back."""
    return sinks.stage_raw(_report(spark, folder), stored_path(spark, "raw_layer", folder))


def publish_star(spark: SparkSession, folder: str) -> DataFrame:
    """Check, then write the seven star tables; return each one's row count as read back."""
    report = _report(spark, folder)
    return sinks.publish_star(build_star(report), report, _star_place(spark, folder))


def published_year_end_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star, then list its lines of labels containing 'cartera' at the last cut-off of 2025, reading only that cut-off."""
    publish_star(spark, folder)
    return explore.year_end_detail(sinks.StoredStar(spark, _star_place(spark, folder)).tables(), SNAPSHOT_PATTERN, DETAIL_YEAR)


def export_star_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the date dimension as one CSV file and return its lines."""
    path = stored_path(spark, "dim_fecha_csv", folder)
    sinks.export_csv(build_dim_date(_report(spark, folder)), path, single_file=True)
    return sinks.read_text_lines(spark, path)


def export_fact_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact as CSV files with headers and return their lines."""
    path = stored_path(spark, "fact_csv", folder)
    sinks.export_csv(_star(spark, folder).fact, path)
    return sinks.read_text_lines(spark, path)


def materialize_risk_index(spark: SparkSession, folder: str) -> DataFrame:
    """Store portfolio, impairment and risk index by institution name and franchise code, replacing the stored table."""
    return risk.materialize_risk_index(_report(spark, folder), _roles(spark, folder), stored_path(spark, "risk_index", folder))


# Extract deliveries


def apply_delivery(base: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Validate extract lines, write the staged rows and the quarantine, merge, write and read back the merged report."""
    spark = base.sparkSession
    parsed = parse_export_lines(lines).persist()
    staged_path, quarantine_path, merged_path = (f"{root}/staged_rows", f"{root}/quarantine", f"{root}/merged_report")
    parsed.where(F.col("motivo").isNull()).select(*REPORT_COLUMNS, "archivo", "extraido_en", "linea").write.mode(
        "overwrite"
    ).parquet(staged_path)
    parsed.where(F.col("motivo").isNotNull()).select("archivo", "linea", "texto", "motivo").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    parsed.unpersist()
    staged = spark.read.parquet(staged_path)
    # Written as it comes, so rows of untouched cut-offs go from scan to file without a shuffle.
    merge.merge_report(base, staged).write.mode("overwrite").option("compression", "zstd").parquet(merged_path)
    return spark.read.parquet(merged_path).select(*REPORT_COLUMNS)


def _staged_rows(spark: SparkSession, folder: str, job: str) -> DataFrame:
    path = stored_path(spark, job, folder)
    parsed = parse_export_lines(read_report_exports(spark, folder))
    parsed.where(F.col("motivo").isNull()).select(*REPORT_COLUMNS, "archivo", "extraido_en", "linea").write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def ingest_report_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse extract lines into typed report rows, write the valid ones as a staged table and return it."""
    return _staged_rows(spark, folder, "staged_rows")


def quarantine_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write every invalid extract line with the first rule it breaks, and return the quarantine."""
    path = stored_path(spark, "quarantine", folder)
    parsed = parse_export_lines(read_report_exports(spark, folder))
    parsed.where(F.col("motivo").isNotNull()).select("archivo", "linea", "texto", "motivo").write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid extract lines per file and broken rule, beside the file's size."""
    return rejections_by_rule(read_report_exports(spark, folder))


def _merged(spark: SparkSession, folder: str, job: str) -> DataFrame:
    return apply_delivery(_report(spark, folder), read_report_exports(spark, folder), stored_path(spark, job, folder))


def merge_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the valid extract rows into the report, the latest extraction winning per report key."""
    return _merged(spark, folder, "merged_delivery")


def refresh_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and republish the star from the merged report; return the new fact."""
    merged = _merged(spark, folder, "star_delivery")
    sinks.publish_star(build_star(merged), merged, _star_place(spark, folder))
    return _published_fact(spark, folder)


def update_star_in_place(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the published star up to date after a delivery, keeping every surrogate key; return the new fact."""
    report, root = _report(spark, folder), _star_place(spark, folder)
    sinks.publish_star(build_star(report), report, root)
    sinks.update_published_star(_merged(spark, folder, "update_delivery"), root)
    return _published_fact(spark, folder)


def refresh_risk_index(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored risk index up to date after a delivery, summing only the cut-offs that it touches."""
    report, roles = _report(spark, folder), _roles(spark, folder)
    path = f"{stored_path(spark, 'refreshed_risk_index', folder)}/{table_state(spark, folder, 'card_report', 'risk_roles')}"
    if not path_exists(spark, path):
        risk.materialize_risk_index(report, roles, path)
    return risk.refresh_risk_index(report, _staged_rows(spark, folder, "risk_rows"), roles, path)


def dry_run_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the star of the report with the star of the merged report, writing nothing."""
    return dry_run.dry_run_diff(_report(spark, folder), valid_export_rows(read_report_exports(spark, folder)))


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every version of each reported line, with the period in which it was the known one."""
    path = stored_path(spark, "report_history", folder)
    merge.report_history(_report(spark, folder), _staged_rows(spark, folder, "history_rows")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def restated_values(spark: SparkSession, folder: str) -> DataFrame:
    """Report keys that the extracts restate, with old values and the kept new value."""
    return merge.restated_values(_report(spark, folder), _staged_rows(spark, folder, "restated_rows"))


def extract_cutoff_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Valid extract lines, keys and files per cut-off, and whether the cut-off is new."""
    return merge.extract_cutoff_summary(_report(spark, folder), _staged_rows(spark, folder, "summarised_rows"))


# Risk


def total_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio balance per institution, over every cut-off."""
    return risk.total_portfolio(_report(spark, folder), _roles(spark, folder))


def total_impairment(spark: SparkSession, folder: str) -> DataFrame:
    """Impairment (arrears interest plus write-offs) per institution, over every cut-off."""
    return risk.total_impairment(_report(spark, folder), _roles(spark, folder))


def risk_index(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio, impairment and risk index (impairment over portfolio) per institution."""
    return risk.risk_index(_report(spark, folder), _roles(spark, folder))


def entity_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Institutions ranked by risk index, riskiest first, with a dense rank."""
    return risk.entity_risk_ranking(_report(spark, folder), _roles(spark, folder))


def entity_risk_ranking_by_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Institutions ranked by point-in-time risk index within each cut-off."""
    return risk.entity_risk_ranking(_report(spark, folder), _roles(spark, folder), by=["fechacorte"])


def risk_index_by_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio, impairment and risk index per institution and cut-off."""
    return risk.risk_index(_report(spark, folder), _roles(spark, folder), by=["nombre_entidad", "fechacorte"])


def risk_index_by_entity_type(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio, impairment and risk index per institution type code."""
    return risk.risk_measures(_report(spark, folder), _roles(spark, folder), by=["tipoentidad"])


def portfolio_health(spark: SparkSession, folder: str) -> DataFrame:
    """One market-wide row of portfolio, impairment and risk index."""
    return risk.portfolio_health(_report(spark, folder), _roles(spark, folder))


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """The five institutions with the largest portfolio and their market share."""
    return risk.market_concentration(_report(spark, folder), _roles(spark, folder))


def impairment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Each institution's impairment per report line, with each line's share."""
    return risk.impairment_breakdown(_report(spark, folder), _roles(spark, folder))


def franchise_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each franchise code's portfolio at 2025-12-31 and its share of that cut-off's market."""
    return risk.franchise_market_share(_report(spark, folder), _roles(spark, folder), SNAPSHOT_DATE)


def month_end_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Each institution's portfolio at every month's closing cut-off."""
    report = _report(spark, folder)
    return risk.month_end_portfolio(report, build_dim_date(report), _roles(spark, folder))


def concentration_index_by_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Herfindahl-Hirschman index of institution portfolio shares per cut-off."""
    return risk.concentration_index_by_cutoff(_report(spark, folder), _roles(spark, folder))


def month_end_portfolio_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each institution's month-end portfolio and its change from the previous month-end row."""
    report = _report(spark, folder)
    return risk.month_end_portfolio_change(report, build_dim_date(report), _roles(spark, folder))


# History


def entity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which an institution code kept its name and type, so a renamed institution stays one."""
    return history.entity_history(_report(spark, folder))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which an institution failed to report although others did."""
    return history.reporting_gaps(_report(spark, folder))


def year_to_date_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per franchise code, cumulated from January and compared with the year before."""
    return history.year_to_date_purchases(_report(spark, folder))


def deduplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report with every line counted once; contradictory lines and rows without a code go to their own table."""
    return history.store_deduplicated(_report(spark, folder), stored_path(spark, "single_lines", folder), stored_path(spark, "contradictory_lines", folder))


def wide_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per institution, franchise and cut-off, with one column per report line."""
    return history.wide_report(history.deduplicate_report(_report(spark, folder))[0])


# Outlook


def implausible_values(spark: SparkSession, folder: str) -> DataFrame:
    """Reported values far outside what the same institution, franchise and report line showed before."""
    return outlook.implausible_values(history.deduplicate_report(_report(spark, folder))[0])


def risk_index_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What each institution contributed to the change of the market's risk index during 2025."""
    return outlook.risk_index_drivers(_report(spark, folder), _roles(spark, folder), YEAR_BEFORE, SNAPSHOT_DATE)


def portfolio_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each institution's portfolio expected in the twelve months of 2025, from the reports up to the end of 2024."""
    return outlook.portfolio_forecast(history.deduplicate_report(_report(spark, folder))[0], _roles(spark, folder), YEAR_BEFORE)
