"""The nightly run: its log, its loaded tables and the figures that it keeps."""

import pytest
from pyspark.sql import functions as F

from gridspark import reports, schemas
from gridspark.nightly import NIGHTLY_LOAD_AND_REPORT_SQL, kept_figures, nightly_load_and_report
from gridspark.plans import loading
from gridspark.plans.ingestion import staged_meter_counts
from gridspark.plans.loading import batch_id
from gridspark.session import warehouse_path
from gridspark.sources.kept import read_kept
from gridspark.sources.tables import read_table, table_path
from tests.conftest import data_dir, fresh_tables
from tests.helpers import assert_same_as_sql, duck_views, rows


@pytest.mark.parametrize("scale", ["odd"])
def test_nightly_run_loads_each_row_once_and_refreshes_every_report(spark, scale):
    root = data_dir(scale)
    for _ in range(2):  # the second run replaces the first
        log = nightly_load_and_report(spark, root)
    assert_same_as_sql(log, duck_views(root), NIGHTLY_LOAD_AND_REPORT_SQL)
    folder = warehouse_path(spark, f"nightly/{batch_id(root)}")
    stored = read_kept(spark, f"{folder}/lp_reads", schemas.LP_READS).count()
    assert stored == log.where("table_name = 'lp_reads'").agg(F.sum("loaded_rows")).first()[0]
    kept = kept_figures(spark, root)
    found = {r.report: r["count"] for r in kept.groupBy("report").count().collect()}
    assert set(found) == set(reports.menu())
    accepted = read_table(spark, root, "ingest_log").where("meter_id is not null and meter_time is not null")
    assert found["staged_meter_counts"] == staged_meter_counts(accepted, reports.WEEK_START, reports.WEEK_END).count()


def test_figures_of_earlier_nights_stay(spark):
    root = fresh_tables("sf0.001")
    nightly_load_and_report(spark, root, "2024-12-29", "2024-12-30")
    before = rows(kept_figures(spark, root).where("day is not null").collect())
    nightly_load_and_report(spark, root, "2024-12-31", "2024-12-31")
    after = rows(kept_figures(spark, root).where("day is not null").collect())
    assert before and set(before) < set(after)


def test_reports_read_only_their_days_of_loaded_tables(spark, scratch_dir):
    tables, plain, loaded = data_dir("sf0.001"), f"{scratch_dir}/plain", f"{scratch_dir}/loaded"
    for table, load in (("ingest_log", loading.load_ingest_log), ("nfms_feed", loading.load_nfms_feed)):
        load(spark, table_path(tables, table), f"{loaded}/{table}", f"{loaded}/{table}_rejected")
        read_table(spark, tables, table).write.parquet(table_path(plain, table))
    for root in (plain, loaded):  # without feeders every meter is unexpected
        read_table(spark, tables, "network_hierarchy").limit(0).write.parquet(table_path(root, "network_hierarchy"))
    for report, column in ((reports.staged_meter_counts, "day"), (reports.nfms_unexpected_meters, "day_key")):
        got = report(spark, loaded, "2024-12-30", "2024-12-31")
        plan = got._jdf.queryExecution().executedPlan().toString().splitlines()
        scan = next(line for line in plan if "PartitionFilters" in line and "meter_time" in line)
        assert f"({column}#" in scan.split("PartitionFilters")[1].split("PushedFilters")[0]
        assert rows(got.collect()) == rows(report(spark, plain, "2024-12-30", "2024-12-31").collect()) != []
