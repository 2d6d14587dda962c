"""Every report as a callable of ``(spark, root, **parameters)``.

``root`` is the folder holding the operational tables (``<root>/<table>.parquet``).
Parameters default to the standard reporting window: the week across the
2024/25 year end for range reports and 2025-01-01 for one-day reports.

Jobs that write (loaders, extracts, kept-current tables, streams) put their
tables below ``spark.sql.warehouse.dir`` and their checkpoints below
``spark.checkpoint.dir``, in folders named after the source they read, so
rerunning a job against the same source is idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark import schemas
from gridspark.plans import (
    billing, events, feeders, handover, ingestion, jobs, loading, presence, readings, registry, reliability, restatements, service,
    storage, timeline)
from gridspark.session import checkpoint_root, warehouse_path
from gridspark.sources.kept import replace_table
from gridspark.sources.tables import Lake, table_path

WEEK_START = dt.date(2024, 12, 29)
WEEK_END = dt.date(2025, 1, 4)
REPORT_DAY = dt.date(2025, 1, 1)
PERIOD_START = dt.date(2024, 12, 22)
PERIOD_END = dt.date(2025, 1, 11)
MONTH_END_START = dt.date(2025, 1, 1)
MONTH_END_END = dt.date(2025, 1, 2)
BACKLOG_AS_OF = dt.datetime(2025, 1, 12, 0, 0, 0)

# Bump when a stream's query changes shape, so old checkpoints are not reused.
STREAM_VERSION = "v2"


def _lake(spark: SparkSession, root: str | Lake) -> Lake:
    return root if isinstance(root, Lake) else Lake(spark, root)


def _out(spark: SparkSession, job: str, root: str, table: str) -> str:
    return warehouse_path(spark, f"{job}/{loading.batch_id(table_path(root, table))}")


def _ckpt(spark: SparkSession, job: str, root: str, target: str) -> str:
    # One checkpoint per (source, result table): a new table starts a new stream.
    return f"{checkpoint_root(spark)}/streams/{job}-{STREAM_VERSION}/{loading.batch_id(root + '|' + target)}"


# -- staging and head-end ----------------------------------------------------------------

def staged_meter_counts(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    return ingestion.staged_meter_counts(_lake(spark, root).between("ingest_log", start, end), start, end)


def staged_file_counts(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    return ingestion.staged_file_counts(_lake(spark, root).between("ingest_log", start, end), start, end)


def headend_profile_counts(spark, root, day=REPORT_DAY) -> DataFrame:
    return ingestion.headend_profile_counts(_lake(spark, root).between("ingest_log", day, day), day)


def headend_profile_counts_range(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    return ingestion.headend_profile_counts_range(_lake(spark, root).between("ingest_log", start, end), start, end)


def ingestion_stage_funnel(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return ingestion.ingestion_stage_funnel(*(lake.between(t, start, end) for t in ("ingest_log", "lp_reads", "ed_reads")), start, end)


def hes_to_mdms_missing_meters(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    return ingestion.hes_to_mdms_missing_meters(_lake(spark, root).between("ingest_log", start, end), start, end)


def stage_failure_reasons(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    return ingestion.stage_failure_reasons(_lake(spark, root).between("ingest_log", start, end), start, end)


def headend_failure_breakdown(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    return ingestion.headend_failure_breakdown(_lake(spark, root).between("ingest_log", start, end), start, end)


def billing_month_end_capture(spark, root, start=MONTH_END_START, end=MONTH_END_END) -> DataFrame:
    lake = _lake(spark, root)
    return ingestion.billing_month_end_capture(lake.between("ingest_log", start, end), lake.meter_master, lake.hes_vendor, start, end)


def ingest_latency_by_vendor(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return ingestion.ingest_latency_by_vendor(lake.between("ingest_log", start, end), lake.meter_master, lake.hes_vendor, start, end)


def headend_latency_trend(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return ingestion.headend_latency_trend(lake.between("ingest_log", start, end), lake.meter_master, lake.hes_vendor, start, end)


def staging_vendor_mismatch(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return ingestion.staging_vendor_mismatch(lake.between("ingest_log", start, end), lake.meter_master, lake.hes_vendor, start, end)


def file_handover_differences(spark, root) -> DataFrame:
    return handover.file_handover_differences(_lake(spark, root).ingest_log)


def block_handover_differences(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Refreshes the digests of both sides, then compares them."""
    lake = _lake(spark, root)
    sent = handover.source_blocks(lake.between("lp_reads", start, end), lake.network_hierarchy, start, end)
    received = handover.delivered_blocks(lake.between("nfms_feed", start, end), start, end)
    digests = [_out(spark, "block_digests", root, table) for table in ("lp_reads", "nfms_feed")]
    for side, path in zip((sent, received), digests):
        handover.keep_digests(side, path, start, end)
    return handover.block_handover_differences(spark, sent, received, *digests, start, end)


def malformed_meter_ids(spark, root) -> DataFrame:
    return ingestion.malformed_meter_ids(_lake(spark, root).ingest_log)


# -- readings ---------------------------------------------------------------------------

def best_block_reads(spark, root) -> DataFrame:
    """The deduplicated block table, merged into its kept table and read back."""
    lake = _lake(spark, root)
    target = _out(spark, "best_block_reads", root, "lp_reads")
    from gridspark.streaming.jobs import BEST_BLOCKS

    return replace_table(readings.best_block_reads(lake.lp_reads).select(*BEST_BLOCKS.fieldNames()), target, ["day_key"])


def best_daily_reads(spark, root) -> DataFrame:
    """The deduplicated daily table, merged into its kept table and read back."""
    from pyspark.sql import types as T

    lake = _lake(spark, root)
    target = _out(spark, "best_daily_reads", root, "ed_reads")
    schema = T.StructType([
        T.StructField("meter_id", T.StringType()), T.StructField("bill_date", T.IntegerType()),
        T.StructField("vee_flag", T.StringType()), T.StructField("received_ts", T.TimestampNTZType()),
        T.StructField("d_type", T.IntegerType()), T.StructField("kwh_cum", T.DoubleType()),
    ])
    return replace_table(readings.best_daily_reads(lake.ed_reads).select(*schema.fieldNames()), target, ["bill_date"])


def block_validity_by_vendor(spark, root, day=REPORT_DAY) -> DataFrame:
    lake = _lake(spark, root)
    return readings.block_validity_by_vendor(lake.between("lp_reads", day, day), lake.meter_master, lake.hes_vendor, day)


def block_validity_by_vendor_range(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return readings.block_validity_by_vendor_range(lake.between("lp_reads", start, end), lake.meter_master, lake.hes_vendor, start, end)


def daily_validity_by_vendor(spark, root, day=REPORT_DAY) -> DataFrame:
    lake = _lake(spark, root)
    return readings.daily_validity_by_vendor(lake.between("ed_reads", day, day), lake.meter_master, lake.hes_vendor, day)


def daily_validity_by_vendor_range(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return readings.daily_validity_by_vendor_range(lake.between("ed_reads", start, end), lake.meter_master, lake.hes_vendor, start, end)


def block_completeness_by_vendor(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return readings.block_completeness_by_vendor(lake.lp_reads, lake.meter_master, lake.hes_vendor, start, end)


def meter_missing_blocks(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    return readings.meter_missing_blocks(_lake(spark, root).lp_reads, start, end)


def vendor_daily_scorecard(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return readings.vendor_daily_scorecard(lake.meter_master, lake.hes_vendor, lake.lp_reads, lake.ed_reads, start, end)


def late_block_reads_by_vendor(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return readings.late_block_reads_by_vendor(lake.lp_reads, lake.meter_master, lake.hes_vendor, start, end)


def duplicate_block_reads(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    return readings.duplicate_block_reads(_lake(spark, root).lp_reads, start, end)


def top_resending_meters(spark, root, start=WEEK_START, end=WEEK_END, k=10) -> DataFrame:
    return readings.top_resending_meters(_lake(spark, root).lp_reads, start, end, k)


def implausible_block_energy(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    return readings.implausible_block_energy(_lake(spark, root).lp_reads, start, end)


def meter_activity_summary(spark, root) -> DataFrame:
    return readings.meter_activity_summary(_lake(spark, root).lp_reads)


def silent_registered_meters(spark, root, day=REPORT_DAY) -> DataFrame:
    lake = _lake(spark, root)
    return readings.silent_registered_meters(lake.meter_master, lake.lp_reads, day)


def unregistered_meter_reads(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return readings.unregistered_meter_reads(lake.lp_reads, lake.meter_master, start, end)


def approx_daily_reporting_meters(spark, root, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    lake = _lake(spark, root)
    return readings.approx_daily_reporting_meters(lake.lp_reads, lake.meter_master, lake.hes_vendor, start, end)


def rolling_reporting_meters(spark, root, start=WEEK_START, end=PERIOD_END) -> DataFrame:
    """Keep which meters reported on each day, then count distinct ones over days, weeks and months."""
    lake = _lake(spark, root)
    folder = _out(spark, "reporting_meters", root, "lp_reads")
    presence.keep_reporting_days(spark, lake.lp_reads, folder)
    return presence.rolling_reporting_meters(spark, lake.meter_master, lake.hes_vendor, folder, start, end)


def vendor_service_level(spark, root, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    lake = _lake(spark, root)
    return service.vendor_service_level(lake.meter_master, lake.hes_vendor, lake.lp_reads, start, end)


def approx_arrival_latency_quantiles(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return readings.approx_arrival_latency_quantiles(lake.lp_reads, lake.meter_master, lake.hes_vendor, start, end)


def meter_silence_runs(spark, root, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    lake = _lake(spark, root)
    return readings.meter_silence_runs(lake.meter_master, lake.ed_reads, start, end)


# -- feeders and downstream --------------------------------------------------------------

def feeder_block_reconciliation(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return feeders.feeder_block_reconciliation(
        lake.between("lp_reads", start, end), lake.network_hierarchy, lake.between("nfms_feed", start, end), lake.nfms_audit_log, start, end)


def feeder_daily_reconciliation(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return feeders.feeder_daily_reconciliation(
        lake.between("ed_reads", start, end), lake.network_hierarchy, lake.between("nfms_feed", start, end), lake.nfms_audit_log, start, end)


def feeder_event_reconciliation(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return feeders.feeder_event_reconciliation(
        lake.between("meter_event_log", start, end), lake.network_hierarchy, lake.between("nfms_feed", start, end), lake.nfms_audit_log, start, end)


def nfms_missing_block_meters(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return feeders.nfms_missing_block_meters(lake.lp_reads, lake.network_hierarchy, lake.between("nfms_feed", start, end), start, end)


def nfms_missing_daily_meters(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return feeders.nfms_missing_daily_meters(lake.ed_reads, lake.network_hierarchy, lake.between("nfms_feed", start, end), start, end)


def nfms_missing_event_meters(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return feeders.nfms_missing_event_meters(lake.meter_event_log, lake.network_hierarchy, lake.between("nfms_feed", start, end), start, end)


def nfms_unexpected_meters(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return feeders.nfms_unexpected_meters(lake.between("nfms_feed", start, end), lake.network_hierarchy, start, end)


def feeder_audit_gaps(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return feeders.feeder_audit_gaps(lake.network_hierarchy, lake.nfms_audit_log, start, end)


def nfms_block_backfill(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Send the feeder blocks that the downstream feed lacks, each once; returns those sent."""
    lake = _lake(spark, root)
    sent = feeders.send_block_backfill(
        spark, lake.lp_reads, lake.network_hierarchy, lake.nfms_feed, start, end, _out(spark, "nfms_outbox", root, "nfms_feed"))
    return sent.select("meter_id", F.col("lp_date").alias("day_key"), "block_no")


def nfms_block_coverage(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return feeders.nfms_block_coverage(lake.lp_reads, lake.network_hierarchy, lake.nfms_feed, start, end)


def feeder_report_restatements(
    spark, root, previous_run=dt.datetime(2025, 1, 5, 6), this_run=dt.datetime(2025, 1, 6, 6),
) -> DataFrame:
    """Refresh the kept feeder reconciliations and list the days that late data has changed."""
    lake = _lake(spark, root)
    return restatements.feeder_report_restatements(
        spark, {name: lake.table(name) for name in restatements.ARRIVAL}, lake.network_hierarchy,
        _out(spark, "feeder_reports", root, "lp_reads"), previous_run, this_run)


def nfms_delivery_delay(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    return feeders.nfms_delivery_delay(_lake(spark, root).nfms_feed, start, end)


def active_feeder_meters(spark, root) -> DataFrame:
    return feeders.active_feeder_meters(_lake(spark, root).network_hierarchy)


def hierarchy_duplicate_listings(spark, root) -> DataFrame:
    return feeders.hierarchy_duplicate_listings(_lake(spark, root).network_hierarchy)


def hierarchy_feeder_of_meter(spark, root) -> DataFrame:
    return feeders.hierarchy_feeder_of_meter(_lake(spark, root).network_hierarchy)


# -- prepaid billing -----------------------------------------------------------------------

def prepaid_billing_reconciliation(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return billing.prepaid_billing_reconciliation(lake.prepaid_accounts, lake.between("ed_reads", start, end), lake.prepaid_bills, start, end)


def prepaid_unbilled_meters(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return billing.prepaid_unbilled_meters(lake.prepaid_accounts, lake.ed_reads, lake.prepaid_bills, start, end)


def prepaid_billed_vs_metered(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return billing.prepaid_billed_vs_metered(lake.prepaid_accounts, lake.prepaid_bills, lake.ed_reads, start, end)


def prepaid_unbilled_causes(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return billing.prepaid_unbilled_causes(
        lake.prepaid_accounts, lake.prepaid_bills, lake.ed_reads, lake.ingest_log, start, end)


def prepaid_accounts_by_creation_day(spark, root) -> DataFrame:
    return billing.prepaid_accounts_by_creation_day(_lake(spark, root).prepaid_accounts)


def prepaid_installed_base_by_day(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    return billing.prepaid_installed_base_by_day(_lake(spark, root).prepaid_accounts, start, end)


def billing_stopped_meters_with_reads(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    lake = _lake(spark, root)
    return billing.billing_stopped_meters_with_reads(lake.prepaid_accounts, lake.ed_reads, start, end)


def prepaid_duplicate_bills(spark, root) -> DataFrame:
    return billing.prepaid_duplicate_bills(_lake(spark, root).prepaid_bills)


def incremental_bill_extract(spark, root, ids_per_batch=1_000_000) -> DataFrame:
    """Append new bills to the extract table in id batches, resuming after its mark."""
    target = _out(spark, "prepaid_bills_extract", root, "prepaid_bills")
    return loading.incremental_bill_extract(spark, _lake(spark, root).prepaid_bills, target, ids_per_batch)


# -- energy accounting -------------------------------------------------------------------

def feeder_energy_balance(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    from gridspark.plans import energy

    lake = _lake(spark, root)
    return energy.feeder_energy_balance(lake.lp_reads, lake.network_hierarchy, start, end)


def feeder_loss_outliers(spark, root, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    from gridspark.plans import energy

    lake = _lake(spark, root)
    return energy.feeder_loss_outliers(lake.lp_reads, lake.network_hierarchy, start, end)


def register_vs_block_energy(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    from gridspark.plans import energy

    lake = _lake(spark, root)
    return energy.register_vs_block_energy(lake.lp_reads, lake.ed_reads, start, end)


def meter_kind_coverage(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    from gridspark.plans import energy

    lake = _lake(spark, root)
    return energy.meter_kind_coverage(lake.meter_master, lake.lp_reads, start, end)


# -- jobs, registry, events, storage ------------------------------------------------------

def pending_block_jobs(spark, root) -> DataFrame:
    return jobs.pending_block_jobs(_lake(spark, root).vee_job_queue)


def pending_daily_jobs(spark, root) -> DataFrame:
    return jobs.pending_daily_jobs(_lake(spark, root).vee_job_queue)


def pending_billing_jobs(spark, root) -> DataFrame:
    return jobs.pending_billing_jobs(_lake(spark, root).vee_job_queue)


def pending_job_backlog(spark, root, as_of=BACKLOG_AS_OF) -> DataFrame:
    return jobs.pending_job_backlog(_lake(spark, root).vee_job_queue, as_of)


def failed_jobs_by_error(spark, root) -> DataFrame:
    return jobs.failed_jobs_by_error(_lake(spark, root).vee_job_queue)


def resume_pending_vee_jobs(spark, root) -> DataFrame:
    """Claim every pending job that no earlier run has claimed, oldest first."""
    return jobs.claim_pending_jobs(spark, _lake(spark, root).vee_job_queue, _out(spark, "vee_claims", root, "vee_job_queue"))


def meter_registry_current(spark, root) -> DataFrame:
    """Upsert the registry extract into the current-registry table and read it back."""
    target = _out(spark, "meter_registry_current", root, "meter_master")
    return loading.upsert_latest(
        spark, _lake(spark, root).meter_master, target, registry.meter_registry_current, schemas.METER_MASTER)


def meter_registry_history(spark, root) -> DataFrame:
    """Add the registry extract to the registrations seen so far and write the periods that they make.

    All registrations are kept, so one that arrives late splits the period it falls into.
    """
    target = _out(spark, "meter_registry_history", root, "meter_master")
    seen = loading.upsert_latest(
        spark, _lake(spark, root).meter_master, f"{target}/registrations", registry.registrations, schemas.METER_MASTER)
    return replace_table(registry.meter_registry_history(seen), f"{target}/periods")


def meters_with_multiple_vendors(spark, root) -> DataFrame:
    return registry.meters_with_multiple_vendors(_lake(spark, root).meter_master)


def event_meters_by_day_and_code(spark, root, start=WEEK_START, end=WEEK_END) -> DataFrame:
    return events.event_meters_by_day_and_code(_lake(spark, root).meter_event_log, start, end)


def power_outage_periods(spark, root) -> DataFrame:
    return events.power_outage_periods(_lake(spark, root).meter_event_log)


def feeder_reliability_indices(spark, root, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    lake = _lake(spark, root)
    return reliability.feeder_reliability_indices(lake.meter_event_log, lake.network_hierarchy, start, end)


def tamper_consumption_change(spark, root) -> DataFrame:
    lake = _lake(spark, root)
    return reliability.tamper_consumption_change(lake.meter_event_log, lake.lp_reads)


def meter_timeline(spark, root, meter="QN99000001", start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Refreshes the kept records of all meters, then looks one up; ``timeline.meter_timeline`` only looks up."""
    lake = _lake(spark, root)
    target = _out(spark, "meter_records", root, "lp_reads")
    timeline.keep_records(spark, {name: lake.table(name) for name in timeline.SOURCES}, target)
    return timeline.meter_timeline(spark, target, meter, start, end)


def event_date_mismatches(spark, root) -> DataFrame:
    return events.event_date_mismatches(_lake(spark, root).meter_event_log)


def storage_footprint(spark, root) -> DataFrame:
    return storage.storage_footprint(spark, _lake(spark, root).stored_in)


def table_storage_breakdown(spark, root) -> DataFrame:
    return storage.table_storage_breakdown(spark, root)


def vee_validate_reads(spark, root) -> DataFrame:
    """Validate, estimate and edit readings into accepted and rejected ones; return both."""
    from gridspark.plans import vee

    lake = _lake(spark, root)
    return vee.write_validated(vee.vee_validate_reads(lake.lp_reads, lake.ed_reads), _out(spark, "vee", root, "lp_reads"))


# -- loaders ---------------------------------------------------------------------------------

def _load(spark, root, table, fn) -> DataFrame:
    return fn(spark, table_path(root, table), warehouse_path(spark, table),
              warehouse_path(spark, f"{table}_quarantine"))


def load_ingest_log(spark, root) -> DataFrame:
    return _load(spark, root, "ingest_log", loading.load_ingest_log)


def load_block_reads(spark, root) -> DataFrame:
    return _load(spark, root, "lp_reads", loading.load_block_reads)


def load_daily_reads(spark, root) -> DataFrame:
    return _load(spark, root, "ed_reads", loading.load_daily_reads)


def load_nfms_feed(spark, root) -> DataFrame:
    return _load(spark, root, "nfms_feed", loading.load_nfms_feed)


def load_meter_events(spark, root) -> DataFrame:
    return _load(spark, root, "meter_event_log", loading.load_meter_events)


# -- streams -----------------------------------------------------------------------------

def stream_headend_meter_counts(spark, root) -> DataFrame:
    from gridspark.streaming import jobs as streams

    job = "stream_headend_meter_counts"
    target = _out(spark, job, root, "ingest_log")
    return streams.headend_meter_counts(spark, root, target, _ckpt(spark, job, root, target))


def stream_best_block_reads(spark, root) -> DataFrame:
    from gridspark.streaming import jobs as streams

    job = "stream_best_block_reads"
    target = _out(spark, job, root, "lp_reads")
    return streams.best_block_reads_table(spark, root, target, _ckpt(spark, job, root, target))


def stream_feeder_block_reconciliation(spark, root) -> DataFrame:
    from gridspark.streaming import jobs as streams

    job = "stream_feeder_block_reconciliation"
    target = _out(spark, job, root, "lp_reads")
    return streams.feeder_block_reconciliation_table(
        spark, root, target, _ckpt(spark, job, root, target), _lake(spark, root).network_hierarchy)


# -- the report menu ---------------------------------------------------------------------

RANGE_REPORTS = {
    "staged_meter_counts": staged_meter_counts,
    "prepaid_billing_reconciliation": prepaid_billing_reconciliation,
    "feeder_block_reconciliation": feeder_block_reconciliation,
    "feeder_daily_reconciliation": feeder_daily_reconciliation,
    "feeder_event_reconciliation": feeder_event_reconciliation,
    "block_validity_by_vendor_range": block_validity_by_vendor_range,
    "daily_validity_by_vendor_range": daily_validity_by_vendor_range,
    "headend_profile_counts_range": headend_profile_counts_range,
    "ingestion_stage_funnel": ingestion_stage_funnel,
    "vendor_daily_scorecard": vendor_daily_scorecard,
}
DAY_REPORTS = {
    "block_validity_by_vendor": block_validity_by_vendor,
    "daily_validity_by_vendor": daily_validity_by_vendor,
    "headend_profile_counts": headend_profile_counts,
}
PLAIN_REPORTS = {"storage_footprint": storage_footprint}


def run_report(spark: SparkSession, root: str, name: str, start, end) -> DataFrame:
    """Run a menu report by name with bound dates; one-day reports use ``start``."""
    if name in RANGE_REPORTS:
        return RANGE_REPORTS[name](spark, root, start, end)
    if name in DAY_REPORTS:
        return DAY_REPORTS[name](spark, root, start)
    if name in PLAIN_REPORTS:
        return PLAIN_REPORTS[name](spark, root)
    raise KeyError(f"unknown report {name!r}; choose one of {sorted(menu())}")


def menu() -> list[str]:
    return [*RANGE_REPORTS, *DAY_REPORTS, *PLAIN_REPORTS]


def report_dispatch(spark, root, name="staged_meter_counts", start=WEEK_START, end=WEEK_END) -> DataFrame:
    return run_report(spark, root, name, start, end)
