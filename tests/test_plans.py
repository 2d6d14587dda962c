"""What the physical plans must and must not contain."""

import inspect

import pytest

from gridspark import reports
from tests.conftest import data_dir

# Reports that write tables or run jobs while their plan is built.
WRITERS = {
    "load_ingest_log", "load_block_reads", "load_daily_reads", "load_nfms_feed", "load_meter_events",
    "incremental_bill_extract", "meter_registry_current", "best_block_reads", "best_daily_reads",
    "stream_headend_meter_counts", "stream_best_block_reads", "stream_feeder_block_reconciliation",
    "hierarchy_feeder_of_meter", "resume_pending_vee_jobs", "ingest_latency_by_vendor", "nfms_delivery_delay",
    "vee_validate_reads", "headend_latency_trend", "feeder_energy_balance",
}
READERS = sorted(
    name for name, fn in vars(reports).items()
    if inspect.isfunction(fn) and fn.__module__ == reports.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"] and name not in WRITERS
    and name not in {"run_report"}
)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READERS)
def test_no_python_and_no_cartesian_product(spark, name):
    text = plan(getattr(reports, name)(spark, data_dir("sf0.001")))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in text, bad


def test_day_filters_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    root = data_dir("sf0.001")
    text = plan(reports.feeder_block_reconciliation(spark, root))
    assert "PushedFilters: [" in text and "GreaterThanOrEqual(day_key,20241229)" in text
    text = plan(reports.staged_meter_counts(spark, root))
    assert "GreaterThanOrEqual(meter_time,2024-12-29T00:00)" in text
    text = plan(reports.block_validity_by_vendor(spark, root))
    assert "EqualTo(day_key,20250101)" in text


def test_scans_read_only_the_columns_they_need(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    text = plan(reports.duplicate_block_reads(spark, data_dir("sf0.001")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "kwh_import" not in scan and "received_ts" not in scan
