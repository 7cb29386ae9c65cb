"""Runnable jobs: each takes a Spark session and the folder holding the sources.

Analysis jobs read the stored star of the folder, which the first of them
loads (``stored_star``); the others run the load stages they depend on.  Jobs
whose result is a written table run the real load into a fresh folder
under the session's checkpoint folder and return the table read back.
"""

from __future__ import annotations

from secrets import token_bytes
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import analyses
from claimlens.operators.dimensions import build_calendar_for
from claimlens.plans.star import Star, prepare_load
from claimlens.plans.stored import stored_star
from claimlens.schemas import FACT_COLUMNS
from claimlens.sources.files import read_sources


def source_star(spark: SparkSession, source_dir: str) -> Star:
    """The star a load of ``source_dir`` produces, loaded by the first job that needs it."""
    return stored_star(spark, source_dir)


def denial_rate_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.denial_rate_by_payer(source_star(spark, source_dir))


def denial_reasons_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.denial_reasons_by_payer(source_star(spark, source_dir))


def denied_dollars_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.denied_dollars_by_category(source_star(spark, source_dir))


def monthly_denial_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.monthly_denial_trend(source_star(spark, source_dir))


def denial_rate_by_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.denial_rate_by_provider(source_star(spark, source_dir))


def denial_rate_by_procedure(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.denial_rate_by_procedure(source_star(spark, source_dir))


def payment_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.payment_aging(source_star(spark, source_dir))


def top_denial_category_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.top_denial_category_by_payer(source_star(spark, source_dir))


def claim_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.claim_status_mix(source_star(spark, source_dir))


def days_to_payment_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.days_to_payment_by_payer(source_star(spark, source_dir))


def denial_rate_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.denial_rate_rollup(source_star(spark, source_dir))


def denial_rate_by_payer_procedure(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.denial_rate_by_payer_procedure(source_star(spark, source_dir))


def monthly_denied_dollars_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.monthly_denied_dollars_by_payer(source_star(spark, source_dir))


def provider_denial_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.provider_denial_outliers(source_star(spark, source_dir))


def patient_claim_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.patient_claim_summary(source_star(spark, source_dir))


def collection_rate_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.collection_rate_by_payer(source_star(spark, source_dir))


def weekend_service_denial_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.weekend_service_denial_rate(source_star(spark, source_dir))


def timely_filing_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.timely_filing_exposure(source_star(spark, source_dir))


def payer_mix_by_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.payer_mix_by_provider(source_star(spark, source_dir))


def payer_denial_case_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.payer_denial_case_mix(source_star(spark, source_dir))


def denial_rate_change_drivers(spark: SparkSession, source_dir: str, before: int = 2024, after: int = 2025) -> DataFrame:
    return analyses.denial_rate_change_drivers(source_star(spark, source_dir), before, after)


def patient_care_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.patient_care_episodes(source_star(spark, source_dir))


# --- load stages and warehouse loads -------------------------------------------------

from claimlens.operators import cleaning  # noqa: E402
from claimlens.plans import history, incremental, pipeline, publish, refresh  # noqa: E402
from claimlens.plans.warehouse import Warehouse  # noqa: E402
from claimlens.session import work_dir  # noqa: E402


def fresh_warehouse(spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
    """An empty warehouse in a new folder under the session's checkpoint folder."""
    return Warehouse(spark, work_dir(spark, purpose))


def dedupe_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.dedupe_claims(read_sources(spark, source_dir).raw_claims)


def standardize_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.standardize_claims(cleaning.dedupe_claims(read_sources(spark, source_dir).raw_claims))


def quarantine_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    prepared = prepare_load(read_sources(spark, source_dir))
    return pipeline.write_reject_log(prepared.tagged, fresh_warehouse(spark), pipeline.load_time())


def load_claims_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    report = pipeline.load_claims_warehouse(read_sources(spark, source_dir), fresh_warehouse(spark))
    return report.fact


def reconcile_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.load_claims_warehouse(read_sources(spark, source_dir), fresh_warehouse(spark)).audit


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.load_claims_warehouse(read_sources(spark, source_dir), fresh_warehouse(spark)).stage_counts


def refresh_claims_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.refresh_claims_reports(read_sources(spark, source_dir), fresh_warehouse(spark))


def load_claim_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.load_claim_history(read_sources(spark, source_dir), fresh_warehouse(spark))


def recoverable_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.recoverable_rejects(prepare_load(read_sources(spark, source_dir)))


def denial_rate_as_reported(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = read_sources(spark, source_dir)
    return history.denial_rate_as_reported(history.load_claim_history(sources, fresh_warehouse(spark)), sources.raw_claims)


def publish_deidentified_claims(spark: SparkSession, source_dir: str, secret: bytes | None = None) -> DataFrame:
    """Without a secret, one is drawn and forgotten: patients' keys then match no other publication."""
    return publish.publish_deidentified_claims(source_star(spark, source_dir).fact, fresh_warehouse(spark), secret or token_bytes(32))


def build_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day of the years in which loaded claims were served, submitted or paid."""
    return build_calendar_for(source_star(spark, source_dir).fact, ("service_date", "submitted_date", "paid_date"))


def staging_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.staging_row_counts(read_sources(spark, source_dir))


def _load_dimension(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return pipeline.load_one_dimension(read_sources(spark, source_dir), fresh_warehouse(spark), table)


def load_payer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_dimension(spark, source_dir, "dim_payer").orderBy("payer_id")


def load_provider_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_dimension(spark, source_dir, "dim_provider").orderBy("provider_id")


def load_cpt_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_dimension(spark, source_dir, "dim_cpt").orderBy("cpt_code")


def load_denial_reason_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_dimension(spark, source_dir, "dim_denial_reason").orderBy("denial_code")


def load_calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_dimension(spark, source_dir, "dim_date").orderBy("date_key")


def _incremental(spark: SparkSession, source_dir: str) -> incremental.IncrementalState:
    return incremental.load_all_batches(read_sources(spark, source_dir), fresh_warehouse(spark, "incremental"))


def incremental_claims_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return _incremental(spark, source_dir).fact()


def withdraw_export_files(spark: SparkSession, source_dir: str, prefix: str = "claims_export_202503") -> DataFrame:
    """The fact after all files whose names begin with ``prefix`` were loaded and taken back out."""
    state = _incremental(spark, source_dir)
    return incremental.withdraw_files(read_sources(spark, source_dir), state.warehouse, F.col("source_file").startswith(prefix)).fact()


def assign_claim_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return _incremental(spark, source_dir).fact().select("claim_id", "source_file", "claim_key")


def reconcile_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return _incremental(spark, source_dir).reconciliation().orderBy("source_file")


# --- data quality ----------------------------------------------------------------------

from claimlens.operators import quality  # noqa: E402


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique(read_sources(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    prepared = prepare_load(read_sources(spark, source_dir), validate=False)
    return quality.check_not_null(prepared.sources, prepared.typed)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    prepared = prepare_load(read_sources(spark, source_dir), validate=False)
    return quality.check_foreign_keys(prepared.typed, prepared.refs)


def check_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    prepared = prepare_load(read_sources(spark, source_dir), validate=False)
    return quality.check_lengths(prepared.sources, prepared.typed)


def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.data_quality_profile(read_sources(spark, source_dir).raw_claims)


def duplicate_claim_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_claim_report(read_sources(spark, source_dir).raw_claims)


def resubmitted_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.resubmitted_claims(read_sources(spark, source_dir).raw_claims)


def row_rejections_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    prepared = prepare_load(read_sources(spark, source_dir), validate=False)
    return quality.row_rejections_by_file(prepared.sources.raw_claims, prepared.refs)


# --- measures and report datasets -------------------------------------------------------

from claimlens.operators import measures, reports  # noqa: E402

# Default report slicers of the slicing job: service year 2025, two government payer types.
DEFAULT_SLICERS = {"year": [2025], "payer_type": ["Medicaid", "Medicare Advantage"]}


def measures_by_payer_month(spark: SparkSession, source_dir: str) -> DataFrame:
    names = [
        "total_claims", "denied_claims", "denial_rate", "paid_claims", "pending_claims", "total_billed",
        "total_denied_billed", "total_paid", "avg_days_to_payment", "provider_denial_rate_min_volume",
    ]
    star = source_star(spark, source_dir)
    return measures.evaluate_measures(star, names, ["payer_name", "year", "month"]).orderBy(
        "payer_name", "year", "month"
    )


def measures_under_status_filter(spark: SparkSession, source_dir: str, statuses=("Denied",)) -> DataFrame:
    names = ["total_claims", "denied_claims", "paid_claims", "pending_claims", "avg_days_to_payment"]
    star = source_star(spark, source_dir)
    return measures.evaluate_measures(star, names, ["payer_name"], {"claim_status": list(statuses)}).orderBy(
        "payer_name"
    )


def denial_rate_prior_period(spark: SparkSession, source_dir: str, years=None) -> DataFrame:
    star = source_star(spark, source_dir)
    filters = {"year": list(years)} if years is not None else None
    out = measures.evaluate_measures(
        star, ["denial_rate", "denial_rate_prior_period", "denial_rate_mom_change"], ["payer_name", "year", "month"],
        filters,
    )
    return out.select(
        "payer_name", "year", "month", "denial_rate", "prior_denial_rate", "has_prior", "mom_change"
    ).orderBy("payer_name", "year", "month")


def share_of_denied_dollars(spark: SparkSession, source_dir: str, categories=None) -> DataFrame:
    star = source_star(spark, source_dir)
    filters = {"denial_category": list(categories)} if categories is not None else None
    return measures.evaluate_measures(
        star, ["total_denied_billed", "share_of_denied_dollars"], ["payer_name", "denial_category"], filters
    ).orderBy("payer_name", "denial_category")


def total_ignoring_dimension(
    spark: SparkSession, source_dir: str, dimension: str = "dim_provider", by=("payer_type", "department"),
    filters=MappingProxyType({"year": [2025], "department": ["Surgery", "Imaging"]}), measure: str = "total_denied_billed"
) -> DataFrame:
    return measures.total_ignoring_dimension(source_star(spark, source_dir), measure, dimension, by, filters)


def shift_period(spark: SparkSession, source_dir: str, by=("year", "month", "weekday_name"), filters=None) -> DataFrame:
    return measures.shift_period(source_star(spark, source_dir), by, filters)


def provider_min_volume_rate(spark: SparkSession, source_dir: str, min_claims: int = 50) -> DataFrame:
    star = source_star(spark, source_dir)
    return measures.evaluate_measures(
        star, ["total_claims", "denial_rate", "provider_denial_rate_min_volume"], ["provider_name"],
        min_volume=min_claims,
    ).orderBy("provider_name")


def slice_claims(spark: SparkSession, source_dir: str, filters=None) -> DataFrame:
    """Fact rows (with their keys, so a load runs first) restricted by the report slicers."""
    report = pipeline.load_claims_warehouse(read_sources(spark, source_dir), fresh_warehouse(spark))
    star = report.star()
    return star.sliced(DEFAULT_SLICERS if filters is None else filters).fact.select(*FACT_COLUMNS)


def evaluate_measures_any_slice(
    spark: SparkSession, source_dir: str, by=("payer_type", "year", "month"), filters=None, names=None
) -> DataFrame:
    """All thirteen measures at the given grain and slicers (default: payer type by month)."""
    star = source_star(spark, source_dir)
    out = measures.evaluate_measures(star, names or list(measures.MEASURES), list(by), filters)
    return out.orderBy(*by) if by else out


def reconcile_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.reconcile_measures(source_star(spark, source_dir))


def executive_summary(spark: SparkSession, source_dir: str, filters=None) -> DataFrame:
    return reports.executive_summary(source_star(spark, source_dir), filters)


def denial_root_cause(spark: SparkSession, source_dir: str, filters=None) -> DataFrame:
    return reports.denial_root_cause(source_star(spark, source_dir), filters)


def provider_procedure_detail(spark: SparkSession, source_dir: str, filters=None) -> DataFrame:
    return reports.provider_procedure_detail(source_star(spark, source_dir), filters)


# --- streaming -------------------------------------------------------------------------

import os  # noqa: E402

from claimlens.streaming import feed as stream  # noqa: E402

FEED_PATTERN = "raw_claims.parquet"


def _stream_setup(spark: SparkSession, source_dir: str):
    prepared = prepare_load(read_sources(spark, source_dir))
    work = work_dir(spark, "stream")
    return stream.read_feed(spark, source_dir, FEED_PATTERN), prepared.refs, work


def stream_claims_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    feed, refs, work = _stream_setup(spark, source_dir)
    out = os.path.join(work, "fact_claims")
    stream.fact_ingest_stream(feed, refs, out, os.path.join(work, "checkpoint"), os.path.join(work, "_staging"))
    return spark.read.parquet(out).drop("batch")


def stream_reject_log(spark: SparkSession, source_dir: str) -> DataFrame:
    feed, refs, work = _stream_setup(spark, source_dir)
    out = os.path.join(work, "reject_log")
    stream.reject_log_stream(feed, refs, out, os.path.join(work, "checkpoint"))
    return spark.read.parquet(out)


def stream_daily_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    feed, refs, work = _stream_setup(spark, source_dir)
    out = os.path.join(work, "daily_intake")
    stream.daily_intake_stream(feed, refs, out, os.path.join(work, "checkpoint"))
    return spark.read.parquet(out).orderBy("received_day", "payer")


def stream_status_change_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    work = work_dir(spark, "stream")
    out = os.path.join(work, "status_alerts")
    stream.status_change_stream(stream.read_feed(spark, source_dir, FEED_PATTERN), out, os.path.join(work, "checkpoint"))
    return spark.read.parquet(out).drop("batch")


def stream_hourly_arrivals_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    work = work_dir(spark, "stream")
    out = os.path.join(work, "hourly_arrivals")
    stream.hourly_arrivals_stream(stream.read_feed(spark, source_dir, FEED_PATTERN), out, os.path.join(work, "checkpoint"))
    return stream.hourly_arrivals(spark, out).orderBy("window_start", "payer")


# --- statistics and models -------------------------------------------------------------

from claimlens.operators import models, statistics  # noqa: E402


def approx_distinct_patients_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    return statistics.approx_distinct_patients_by_payer(source_star(spark, source_dir))


def approx_billed_percentiles_by_procedure(spark: SparkSession, source_dir: str) -> DataFrame:
    return statistics.approx_billed_percentiles_by_procedure(source_star(spark, source_dir))


def approx_top_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return statistics.approx_top_patients(source_star(spark, source_dir))


def billed_amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return statistics.billed_amount_outliers(source_star(spark, source_dir))


def provider_denial_rate_shrinkage(spark: SparkSession, source_dir: str) -> DataFrame:
    return statistics.provider_denial_rate_shrinkage(source_star(spark, source_dir))


def shared_patient_provider_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return statistics.shared_patient_provider_groups(source_star(spark, source_dir))


def denial_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.denial_risk_model(source_star(spark, source_dir))


def denial_category_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.denial_category_classifier(source_star(spark, source_dir))


def payment_delay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.payment_delay_model(source_star(spark, source_dir))


def claim_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.claim_volume_forecast(source_star(spark, source_dir))


# --- recovery ----------------------------------------------------------------------------

from claimlens.operators import recovery  # noqa: E402
from claimlens.sources.files import read_source  # noqa: E402


def denial_appeal_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return recovery.denial_appeal_candidates(read_source(spark, source_dir, "raw_claims"))


def payer_contract_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    return recovery.payer_contract_variance(source_star(spark, source_dir))


def open_receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return recovery.open_receivables_aging(source_star(spark, source_dir))


def double_billed_services(spark: SparkSession, source_dir: str) -> DataFrame:
    return recovery.double_billed_services(source_star(spark, source_dir))


def expected_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    return recovery.expected_collections(source_star(spark, source_dir))


# --- denial patterns -----------------------------------------------------------------------

from claimlens.operators import denial_patterns  # noqa: E402


def denial_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    return denial_patterns.denial_hotspots(source_star(spark, source_dir))


def payer_policy_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return denial_patterns.payer_policy_changes(source_star(spark, source_dir))
