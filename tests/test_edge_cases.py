"""Hand-worked cases on tiny lakes, covering what the sample tables lack.

All meters, readings, bills and hierarchies here are made up for the tests.
"""

import datetime as dt

import pytest

from gridspark import reports
from tests.helpers import empty_lake, write_table

D = dt.date(2025, 1, 10)
t = dt.datetime


def ts(day: dt.date, h=0, m=0, s=0, us=0):
    return t(day.year, day.month, day.day, h, m, s, us)


def key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


@pytest.fixture()
def lake(spark, scratch_dir):
    empty_lake(spark, scratch_dir)
    return scratch_dir


def staged(meter, when, vendor="V1", status="Success", message="Successfully Completed", profile="LP"):
    return ("MDMS", profile, meter, when, vendor, status, message, f"f-{meter}-{when}", when)


def headend(meter, when, status="Success", profile="LP"):
    return ("HES", profile, meter, when, None, status, None, f"h-{meter}-{when}", when)


def test_day_bounds_and_success_rules(spark, lake):
    write_table(spark, lake, "ingest_log", [
        staged("A", ts(D)), staged("B", ts(D, 23, 59, 59)), staged("C", ts(D, 23, 59, 59, 500000)),
        staged("P", ts(D, 12), message="Partial"),
        headend("A", ts(D)), headend("B", ts(D, 23, 59, 59)), headend("C", ts(D, 23, 59, 59, 500000)),
    ])
    one_day = reports.staged_meter_counts(spark, lake, D, D).collect()
    assert [(r.day, r.vendor_name, r.profile, r.meters) for r in one_day] == [(D, "V1", "LP", 2)]
    two_days = reports.staged_meter_counts(spark, lake, D, D + dt.timedelta(days=1)).collect()
    assert [r.meters for r in two_days] == [3]
    he = reports.headend_profile_counts(spark, lake, D).first()
    assert he.block_meters == 2


def test_headend_counts_ignore_the_message_and_want_exact_success(spark, lake):
    write_table(spark, lake, "ingest_log", [
        headend("A", ts(D, 1)), headend("B", ts(D, 1), status="SUCCESS"), headend("C", ts(D, 1), status=None)])
    assert reports.headend_profile_counts(spark, lake, D).first().block_meters == 1


def test_null_meter_and_vendor_form_a_group_with_zero_meters(spark, lake):
    write_table(spark, lake, "ingest_log", [staged(None, ts(D, 5), vendor=None)])
    got = reports.staged_meter_counts(spark, lake, D, D).collect()
    assert [(r.vendor_name, r.meters) for r in got] == [(None, 0)]


def registry(spark, lake, meters):
    write_table(spark, lake, "hes_vendor", [(1, "V1", "H1", None), (2, "V2", "H2", None)])
    write_table(spark, lake, "meter_master", [(m, v, "FEEDER", ts(D - dt.timedelta(days=30)), None) for m, v in meters])


def lp(meter, day, block, flag, received, status=1, kwh=1.0):
    return (meter, key(day) if day else None, block, kwh, flag, status, received)


def test_an_accepted_reading_wins_its_block(spark, lake):
    registry(spark, lake, [("A", 1)])
    write_table(spark, lake, "lp_reads", [
        lp("A", D, 0, "I", ts(D, 1)), lp("A", D, 0, "V", ts(D, 2)),
        lp("A", D, 1, "I", ts(D, 1)), lp("A", D, 1, "I", ts(D, 3)),
    ])
    r = reports.block_validity_by_vendor(spark, lake, D).first()
    assert (r.vendor_name, r.meters, r.valid, r.invalid) == ("V1", 1, 1, 1)


def test_null_blocks_are_one_block_but_not_a_feeder_reading(spark, lake):
    registry(spark, lake, [("A", 1)])
    write_table(spark, lake, "network_hierarchy", [(1, "F", "FD1", "S1", "A", 1, None)])
    write_table(spark, lake, "lp_reads", [lp("A", D, None, "V", ts(D, 1)), lp("A", D, None, "V", ts(D, 2))])
    r = reports.block_validity_by_vendor(spark, lake, D).first()
    assert (r.valid, r.invalid) == (1, 0)
    assert reports.feeder_block_reconciliation(spark, lake, D, D).count() == 0


def test_one_daily_reading_per_meter(spark, lake):
    registry(spark, lake, [("A", 1), ("B", 1)])
    write_table(spark, lake, "ed_reads", [
        ("A", key(D), 1, 5.0, "V", 1, ts(D, 1)), ("A", key(D), 1, 5.0, "V", 1, ts(D, 2)),
        ("A", key(D), 1, 5.0, "I", 1, ts(D, 0)), ("B", key(D), 1, 5.0, "I", 1, ts(D, 0)),
    ])
    r = reports.daily_validity_by_vendor(spark, lake, D).first()
    assert (r.meters, r.valid, r.invalid) == (2, 1, 1)


def test_unregistered_meters_and_unknown_vendors_drop_out(spark, lake):
    registry(spark, lake, [("B", 5)])
    write_table(spark, lake, "ed_reads", [("A", key(D), 1, 5.0, "V", 1, ts(D, 1)), ("B", key(D), 1, 5.0, "V", 1, ts(D, 1))])
    assert reports.daily_validity_by_vendor(spark, lake, D).count() == 0


def test_a_meter_under_two_vendors_counts_under_the_first_name(spark, lake):
    registry(spark, lake, [("A", 2), ("A", 1), ("A", 1)])
    write_table(spark, lake, "lp_reads", [lp("A", D, 0, "V", ts(D, 1)), lp("A", D, 0, "V", ts(D, 1))])
    got = [(r.vendor_name, r.meters, r.valid) for r in reports.block_validity_by_vendor(spark, lake, D).collect()]
    assert got == [("V1", 1, 1)]


def test_empty_inputs_still_give_one_headend_row(spark, lake):
    got = reports.headend_profile_counts(spark, lake, D).collect()
    assert [tuple(r) for r in got] == [(D, 0, 0, 0, 0)]


def _billing_lake(spark, lake, created_a_b):
    day_before = D - dt.timedelta(days=5)
    write_table(spark, lake, "prepaid_accounts", [
        (1, "A", "c1", ts(created_a_b), "A", "T"), (2, "B", "c2", ts(created_a_b), "BS", "T"),
        (3, "C", "c3", ts(day_before), "A", "T")])
    nxt = D + dt.timedelta(days=1)
    write_table(spark, lake, "ed_reads", [(m, key(nxt), 1, 1.0, "V", 1, ts(nxt, 1)) for m in "ABC"])
    write_table(spark, lake, "prepaid_bills", [
        (1, "A", ts(D), 1.0, 10.0), (2, "A", ts(D), 1.0, 10.0), (3, "C", ts(D, 8), 1.0, 10.0)])
    return nxt


def test_billing_reconciliation_worked_example(spark, lake):
    nxt = _billing_lake(spark, lake, D)
    got = [tuple(r) for r in reports.prepaid_billing_reconciliation(spark, lake, nxt, nxt).collect()]
    assert got == [(D, 2, 1, 1, 3, 1, 2)]
    unbilled = sorted(r.meter_id for r in reports.prepaid_unbilled_meters(spark, lake, nxt, nxt).collect())
    assert unbilled == ["B", "C"]


def test_billing_days_without_new_accounts_vanish(spark, lake):
    nxt = _billing_lake(spark, lake, D - dt.timedelta(days=5))
    assert reports.prepaid_billing_reconciliation(spark, lake, nxt, nxt).count() == 0


def feeders(spark, lake, rows):
    write_table(spark, lake, "network_hierarchy", rows)


def test_missing_downstream_days_are_null_not_zero(spark, lake):
    feeders(spark, lake, [(1, "F", "FD1", "S1", "A", 1, None)])
    write_table(spark, lake, "lp_reads", [lp("A", D, 3, "V", ts(D, 4))])
    nxt = D + dt.timedelta(days=1)
    write_table(spark, lake, "nfms_feed", [("A", "BLOCK", key(nxt), 3, ts(nxt), ts(nxt, 1))])
    got = [tuple(r) for r in reports.feeder_block_reconciliation(spark, lake, D, nxt).collect()]
    assert got == [(key(D), 1, None, None)]


def test_feeder_scope_counts_source_feeders_only(spark, lake):
    feeders(spark, lake, [(1, "F", "FD1", "S1", "A", 1, None), (2, "F", "FD1", "S1", "A", 1, None),
                          (3, "C", "C1", "T1", "B", 1, None)])
    write_table(spark, lake, "lp_reads", [lp("A", D, 3, "V", ts(D, 4), status=0)])
    write_table(spark, lake, "nfms_feed", [("A", "BLOCK", key(D), 3, ts(D), ts(D, 1)),
                                           ("B", "BLOCK", key(D), 3, ts(D), ts(D, 1))])
    got = [tuple(r) for r in reports.feeder_block_reconciliation(spark, lake, D, D).collect()]
    assert got == [(key(D), 1, 2, None)]
    unexpected = [(r.meter_id, r.delivered_rows) for r in reports.nfms_unexpected_meters(spark, lake, D, D).collect()]
    assert unexpected == [("B", 1)]


def test_year_boundary_sorts_newest_first(spark, lake):
    feeders(spark, lake, [(1, "F", "FD1", "S1", "A", 1, None)])
    a, b = dt.date(2023, 12, 31), dt.date(2024, 1, 1)
    write_table(spark, lake, "lp_reads", [lp("A", a, 1, "V", ts(a, 2)), lp("A", b, 1, "V", ts(b, 2))])
    got = [r.day_key for r in reports.feeder_block_reconciliation(spark, lake, a, b).collect()]
    assert got == [20240101, 20231231]


def test_reversed_ranges_give_no_rows(spark, lake):
    write_table(spark, lake, "ingest_log", [staged("A", ts(D, 1))])
    feeders(spark, lake, [(1, "F", "FD1", "S1", "A", 1, None)])
    write_table(spark, lake, "lp_reads", [lp("A", D, 3, "V", ts(D, 4))])
    later, earlier = D + dt.timedelta(days=2), D - dt.timedelta(days=2)
    for fn in [reports.staged_meter_counts, reports.prepaid_billing_reconciliation, reports.feeder_block_reconciliation,
               reports.feeder_daily_reconciliation, reports.feeder_event_reconciliation,
               reports.headend_profile_counts_range, reports.ingestion_stage_funnel, reports.feeder_audit_gaps,
               reports.prepaid_installed_base_by_day, reports.vendor_daily_scorecard]:
        assert fn(spark, lake, later, earlier).count() == 0, fn.__name__


def test_pending_jobs_keep_status_one_only(spark, lake):
    write_table(spark, lake, "vee_job_queue", [
        (1, "LP", "a", 1, ts(D), None, 0, None), (2, "LP", "b", 0, ts(D), None, 1, None),
        (3, "LP", "c", None, ts(D), None, 1, None), (1, "LP", "a", 1, ts(D), None, 0, None)])
    got = reports.pending_block_jobs(spark, lake).collect()
    assert [r.job_id for r in got] == [1, 1]
    resumed = reports.resume_pending_vee_jobs(spark, lake).collect()
    assert [(r.job_id, r.queue_position) for r in resumed] == [(1, 1)]


def test_silence_runs_with_no_readings_cover_the_whole_range(spark, lake):
    registry(spark, lake, [("A", 1), ("B", 1)])
    write_table(spark, lake, "ed_reads", [("B", key(D + dt.timedelta(days=d)), 1, 1.0, "V", 1, None) for d in range(3)])
    got = {r.meter_id: (r.longest_silence_days, r.silence_start)
           for r in reports.meter_silence_runs(spark, lake, D, D + dt.timedelta(days=2)).collect()}
    assert got == {"A": (3, D), "B": (0, None)}


def test_feeder_energy_balance_walks_to_the_feeder(spark, lake):
    feeders(spark, lake, [
        (1, "S", "S1", None, None, 1, None), (2, "F", "F1", "S1", "FM", 1, None),
        (3, "T", "T1", "F1", "TM", 1, None), (4, "C", "C1", "T1", "CM", 1, None),
        (5, "C", "C2", "T1", "CX", 0, None),   # retired: not placed
    ])
    write_table(spark, lake, "lp_reads", [
        lp("FM", D, 0, "V", ts(D, 1), kwh=10.0), lp("FM", D, 1, "V", ts(D, 1), kwh=12.0),
        lp("TM", D, 0, "V", ts(D, 1), kwh=9.0), lp("TM", D, 0, "V", ts(D, 2), kwh=99.0),
        lp("CM", D, 0, "V", ts(D, 1), kwh=2.0), lp("CM", D, 1, "V", ts(D, 1), kwh=-1.0),
        lp("CX", D, 0, "V", ts(D, 1), kwh=5.0),
    ])
    from gridspark import reports as r

    got = [tuple(x) for x in r.feeder_energy_balance(spark, lake, D, D).collect()]
    assert got == [("F1", key(D), 22.0, 9.0, 2.0, 1, 1, 13.0, 59.091)]
