"""Laws the reports obey on the sample tables."""

import os

import pytest

from gridspark import reports, schemas
from gridspark.sources.tables import read_table
from tests.conftest import data_dir, fresh_tables
from tests.helpers import rows


@pytest.fixture(scope="module")
def doubled(spark, tmp_path_factory):
    """The sf0.001 tables with every row stored twice."""
    root = str(tmp_path_factory.mktemp("doubled"))
    for name in schemas.TABLES:
        df = read_table(spark, data_dir("sf0.001"), name)
        df.unionAll(df).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


REPEAT_SAFE = [
    "staged_meter_counts", "block_validity_by_vendor", "daily_validity_by_vendor", "headend_profile_counts",
    "prepaid_billing_reconciliation", "feeder_block_reconciliation", "feeder_daily_reconciliation",
    "feeder_event_reconciliation", "best_block_reads", "best_daily_reads", "block_validity_by_vendor_range",
    "daily_validity_by_vendor_range", "meter_registry_current",
    "nfms_block_backfill", "ingest_latency_by_vendor",
]


@pytest.mark.parametrize("name", REPEAT_SAFE)
def test_repeating_every_row_changes_nothing(spark, doubled, name):
    fn = getattr(reports, name)
    base = rows(fn(spark, fresh_tables("sf0.001")).collect())
    if name == "ingest_latency_by_vendor":  # counts double, quantiles stay
        base = [(r[0], r[1], r[2] * 2, *r[3:]) for r in base]
    assert rows(fn(spark, doubled).collect()) == base


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validity_laws(spark, scale):
    root = data_dir(scale)
    for r in reports.block_validity_by_vendor_range(spark, root).collect():
        assert r.meters <= r.valid + r.invalid
    for r in reports.daily_validity_by_vendor_range(spark, root).collect():
        assert r.meters == r.valid + r.invalid
    for r in reports.prepaid_billing_reconciliation(spark, root).collect():
        assert r.live >= 0 and r.unbilled >= 0


def test_unbilled_rows_add_up_to_the_reconciliation(spark):
    root = data_dir("sf0.01")
    recon = {r.day: r.unbilled for r in reports.prepaid_billing_reconciliation(spark, root).collect()}
    per_day = {}
    for r in reports.prepaid_unbilled_meters(spark, root).collect():
        per_day[r.day] = per_day.get(r.day, 0) + 1
    for day, unbilled in recon.items():
        assert per_day.get(day, 0) == unbilled


def test_approximate_counts_stay_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact = {(r.day_key, r.vendor_name): r.n for r in spark.sql(
        """SELECT r.day_key, v.vendor_name, count(DISTINCT r.meter_id) AS n
           FROM {lp} r JOIN (SELECT DISTINCT m.meter_id, h.vendor_name FROM {mm} m JOIN {hv} h
                             ON h.vendor_id = m.vendor_id) v ON v.meter_id = r.meter_id
           WHERE r.vee_flag = 'V' AND r.record_status = 1 AND r.day_key BETWEEN 20241222 AND 20250111
           GROUP BY 1, 2""",
        lp=read_table(spark, root, "lp_reads"), mm=read_table(spark, root, "meter_master"),
        hv=read_table(spark, root, "hes_vendor")).collect()}
    got = {(r.day_key, r.vendor_name): r.meters_estimate for r in reports.approx_daily_reporting_meters(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approximate_latency_ranks_within_one_percent(spark):
    root = data_dir("sf0.01")
    exact = reports.approx_arrival_latency_quantiles(spark, root).collect()
    lp = read_table(spark, root, "lp_reads")
    mm, hv = read_table(spark, root, "meter_master"), read_table(spark, root, "hes_vendor")
    delays = spark.sql(
        """SELECT v.vendor_name, timestampdiff(MICROSECOND,
                  timestampadd(MINUTE, (r.block_no + 1) * 30, CAST(to_date(CAST(r.day_key AS STRING), 'yyyyMMdd') AS TIMESTAMP_NTZ)),
                  r.received_ts) / 60000000.0 AS d
           FROM {lp} r JOIN (SELECT DISTINCT m.meter_id, h.vendor_name FROM {mm} m JOIN {hv} h
                             ON h.vendor_id = m.vendor_id) v ON v.meter_id = r.meter_id
           WHERE r.vee_flag = 'V' AND r.record_status = 1 AND r.day_key BETWEEN 20241229 AND 20250104
             AND r.block_no BETWEEN 0 AND 47 AND r.received_ts IS NOT NULL""", lp=lp, mm=mm, hv=hv).collect()
    by_vendor = {}
    for r in delays:
        by_vendor.setdefault(r.vendor_name, []).append(r.d)
    for r in exact:
        xs = sorted(by_vendor[r.vendor_name])
        assert r.reads == len(xs)
        for p, q in [(0.5, r.p50_minutes), (0.9, r.p90_minutes), (0.99, r.p99_minutes)]:
            lo = sum(1 for x in xs if x < q)
            hi = sum(1 for x in xs if x <= q)
            target = p * len(xs)
            assert lo - 0.01 * len(xs) <= target <= hi + 0.01 * len(xs)


def test_day_sketches_answer_a_range_within_two_percent(spark):
    from gridspark.plans import readings

    root = data_dir("sf0.1")
    lp, mm, hv = (read_table(spark, root, n) for n in ["lp_reads", "meter_master", "hes_vendor"])
    sketches = readings.reporting_meter_sketches(lp, mm, hv, "2024-12-22", "2025-01-11")
    got = {r.vendor_name: r.meters_estimate for r in readings.meters_over_range(sketches, "2024-12-29", "2025-01-04").collect()}
    exact = {r.vendor_name: r.n for r in spark.sql(
        """SELECT v.vendor_name, count(DISTINCT r.meter_id) AS n
           FROM {lp} r JOIN (SELECT DISTINCT m.meter_id, h.vendor_name FROM {mm} m JOIN {hv} h
                             ON h.vendor_id = m.vendor_id) v ON v.meter_id = r.meter_id
           WHERE r.vee_flag = 'V' AND r.record_status = 1 AND r.day_key BETWEEN 20241229 AND 20250104
           GROUP BY 1""", lp=lp, mm=mm, hv=hv).collect()}
    assert set(got) == set(exact)
    for vendor, n in exact.items():
        assert abs(got[vendor] - n) <= 0.02 * n + 1
