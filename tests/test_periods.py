"""Hand-worked cases of outages, registry periods, prepaid gaps and feeder losses."""

import datetime as dt

from gridspark import reports, schemas
from gridspark.plans import billing, energy, events, registry
from tests.helpers import write_table


def at(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


def frame(spark, name, data):
    return spark.createDataFrame(data, schemas.TABLES[name])


def test_outages_run_from_first_failure_to_next_restoration(spark):
    # Made-up events: repeated failures, a restoration with nothing open, one over midnight, one still open.
    log = [("M", 0, ts, code, None, None) for ts, code in [
        (at(1, 1), 102), (at(1, 2), 101), (at(1, 3), 101), (at(1, 4), 102), (at(1, 4), 101),
        (at(3, 1), 101), (at(3, 2), 102), (at(3, 2), 102), (at(5), 101), (at(5), 102), (at(6), 101)]]
    got = events.power_outage_periods(frame(spark, "meter_event_log", log)).orderBy("outage_start").collect()
    assert [tuple(r)[1:] for r in got] == [
        (at(1, 2), at(1, 4), 120.0), (at(1, 4), at(3, 2), 2760.0), (at(5), None, None)]


def test_late_registration_splits_its_period(spark, scratch_dir):
    # Made-up registrations; the second extract brings one from between the first two.
    first = [("M", 1, "A", None, None), ("M", 1, "A", None, at(1)), ("M", 1, "A", None, at(5)), ("M", 2, "A", None, at(1))]
    write_table(spark, scratch_dir, "meter_master", first)
    got = reports.meter_registry_history(spark, scratch_dir).collect()
    assert [tuple(r) for r in got] == [("M", 1, "A", None, None, True)]
    write_table(spark, scratch_dir, "meter_master", [("M", 2, "A", None, at(3))])
    for _ in range(2):
        got = reports.meter_registry_history(spark, scratch_dir).orderBy("valid_from").collect()
        assert [tuple(r) for r in got] == [
            ("M", 1, "A", None, at(3), False), ("M", 2, "A", at(3), at(5), False), ("M", 1, "A", at(5), None, True)]


def test_registration_without_vendor_is_a_period(spark):
    rows = frame(spark, "meter_master", [("M", None, None, None, at(1)), ("M", None, None, None, at(2)), ("M", 1, None, None, at(3))])
    got = registry.meter_registry_history(registry.registrations(rows)).orderBy("valid_from").collect()
    assert [(r.vendor_id, r.valid_from, r.is_current) for r in got] == [(None, at(1), False), (1, at(3), True)]


def test_billed_energy_against_register(spark):
    accounts = frame(spark, "prepaid_accounts", [(i, m, None, at(1), None, None) for i, m in enumerate("AAB")])
    bills = frame(spark, "prepaid_bills", [(1, "A", at(1), 5.0, 1.0), (2, "A", at(2, 9), None, 1.0), (3, "A", at(3), 9.0, 1.0)])
    reads = frame(spark, "ed_reads", [
        ("A", 20250101, 1, 10.0, "V", 1, at(1)), ("A", 20250101, 1, 8.0, "V", 1, None), ("A", 20250103, 1, 17.0, "V", 1, at(3)),
        ("B", 20250101, 1, 1.0, "V", 1, at(1)), ("B", 20250103, 2, 2.0, "V", 1, at(3))])
    got = billing.prepaid_billed_vs_metered(accounts, bills, reads, at(1), at(2)).orderBy("meter_id").collect()
    assert [tuple(r) for r in got] == [("A", 2, 5.0, 7.0, -2.0), ("B", 0, 0.0, None, None)]


def test_unbilled_days_name_the_furthest_stage(spark):
    accounts = frame(spark, "prepaid_accounts", [
        (1, "A", None, at(1, 5), None, None), (2, "S", None, at(1), "BS", None), (3, "N", None, at(3), "bs", None)])
    bills = frame(spark, "prepaid_bills", [(1, "A", at(2), 1.0, 1.0), (2, "A", at(3, 1), 1.0, 1.0)])
    reads = frame(spark, "ed_reads", [("A", 20250102, 1, 1.0, "V", 0, None)])
    log = frame(spark, "ingest_log", [
        ("MDMS", "ED", "A", at(4, 1), None, "Success", "Successfully Completed", None, None),
        ("HES", "ED", "A", at(4, 1), None, "Success", None, None, None)])
    got = billing.prepaid_unbilled_causes(accounts, bills, reads, log, at(1), at(3)).collect()
    assert sorted(tuple(r) for r in got) == [
        (dt.date(2025, 1, 1), "A", "BILLING"), (dt.date(2025, 1, 3), "A", "VALIDATION"), (dt.date(2025, 1, 3), "N", "HEADEND")]


def test_feeder_loss_stands_out_against_the_week_before(spark):
    hierarchy = frame(spark, "network_hierarchy", [
        (1, "F", "F1", None, "MF", 1, None), (2, "T", "T1", "F1", "MT", 1, None), (3, "T", "T2", "F9", "MX", 1, None)])
    # Made-up readings: 5 % are lost each day, then 20 %.
    reads = [(m, 20250100 + day, 0, kwh, "V", 1, None)
             for day in range(1, 6) for m, kwh in (("MF", 100.0), ("MT", 80.0 if day == 5 else 95.0))]
    got = energy.feeder_loss_outliers(frame(spark, "lp_reads", reads), hierarchy, at(5), at(6)).collect()
    assert [tuple(r) for r in got] == [("F1", 20250105, 100.0, 80.0, 20.0, 5.0)]
