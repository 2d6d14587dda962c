"""Figures kept from load to load: restated feeder reports, exact meter bitmaps, vendors as registered on the day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridspark import schemas
from gridspark.operators.asof import attach_in_force
from gridspark.operators.feeders import feeder_meters
from gridspark.plans import presence, restatements, service
from gridspark.sources.kept import read_kept
from gridspark.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import rows


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def block(meter: str, day: int, received: str | None, number: int = 0, flag: str = "V"):
    return (meter, day, number, 1.0, flag, 1, received and at(received))


@pytest.fixture()
def feeder_tables(spark):
    blocks = [block("A", 20250101, "2025-01-01 10:00"), block("B", 20250101, "2025-01-04 10:00"),
              block("A", 20250102, "2025-01-02 10:00"), block("X", 20250102, "2025-01-04 10:00"), block("A", 20250103, None)]
    made = {name: spark.createDataFrame([], schemas.TABLES[name]) for name in restatements.ARRIVAL}
    return made | {"lp_reads": spark.createDataFrame(blocks, schemas.LP_READS)}


def test_only_changed_days_are_counted_again(spark, feeder_tables, scratch_dir):
    feeders = spark.createDataFrame([("A",), ("B",)], "meter_id string")
    first, second = "2025-01-03 00:00:00.000000", "2025-01-05 00:00:00.000000"
    assert restatements.refresh(spark, feeder_tables, feeders, scratch_dir + "/t", first) is None
    days = restatements.refresh(spark, feeder_tables, feeders, scratch_dir + "/t", second)
    assert days == {"BLOCK": [20250101, 20250102], "DAILY": [], "EVENT": []}
    kept = read_kept(spark, scratch_dir + "/t", restatements.FIGURES)
    assert rows(restatements.figures_at(kept, first).select("day_key", "source_meters").collect()) == [(20250101, 1), (20250102, 1), (20250103, 1)]
    assert rows(restatements.figures_at(kept, second).select("day_key", "source_meters").collect()) == [(20250101, 2), (20250102, 1), (20250103, 1)]
    assert restatements.refresh(spark, feeder_tables, feeders, scratch_dir + "/t", second) == {"BLOCK": [], "DAILY": [], "EVENT": []}
    assert read_kept(spark, scratch_dir + "/t", restatements.FIGURES).count() == kept.count()


def test_refreshes_in_steps_equal_one_full_count(spark, scratch_dir):
    root = data_dir("sf0.01")
    tables = {name: read_table(spark, root, name) for name in restatements.ARRIVAL}
    feeders = feeder_meters(read_table(spark, root, "network_hierarchy"))
    times = [f"2025-01-0{day} 06:00:00.000000" for day in (3, 4, 8)]
    for time in times:
        restatements.refresh(spark, tables, feeders, scratch_dir + "/steps", time)
    stepwise = restatements.figures_at(read_kept(spark, scratch_dir + "/steps", restatements.FIGURES), times[-1])
    whole = restatements.day_figures(tables, feeders, times[-1], None).drop("known_until")
    assert rows(stepwise.collect()) == rows(whole.collect()) != []


def test_a_changed_day_is_all_that_a_refresh_reads(spark, feeder_tables, scratch_dir):
    path = scratch_dir + "/lp_reads"
    feeder_tables["lp_reads"].write.partitionBy("day_key").parquet(path)
    tables = feeder_tables | {"lp_reads": spark.read.schema(schemas.LP_READS).parquet(path)}
    feeders = spark.createDataFrame([("A",)], "meter_id string")
    days = {"BLOCK": [20250102], "DAILY": [], "EVENT": []}
    plan = restatements.day_figures(tables, feeders, "2025-01-05 00:00:00", days)._jdf.queryExecution().executedPlan().toString()
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line and "day_key" in line)
    assert "= 20250102" in filters.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_meters_of_any_span_from_day_bitmaps(spark, scratch_dir):
    root = data_dir("sf0.01")
    lp, masters, vendors = (read_table(spark, root, n) for n in ("lp_reads", "meter_master", "hes_vendor"))
    # Two loads: the second has meters that need new numbers, and replaces a day of the first.
    presence.keep_reporting_days(spark, lp.where("day_key <= 20250101 and meter_id < 'QN5'"), scratch_dir)
    before = rows(read_kept(spark, f"{scratch_dir}/meter_numbers", presence.NUMBERS).collect())
    presence.keep_reporting_days(spark, lp, scratch_dir)
    after = rows(read_kept(spark, f"{scratch_dir}/meter_numbers", presence.NUMBERS).collect())
    assert set(before) <= set(after) and len({n for _, n in after}) == len(after) > len(before)
    kept = presence.reporting_days(spark, scratch_dir, "2024-12-25", "2025-01-08").withColumn("span", F.lit("all"))
    got = presence.count_spans(kept, presence.vendor_bitmaps(spark, masters, vendors, scratch_dir), ["span"])
    named = masters.join(vendors, "vendor_id").select("meter_id", "vendor_name").distinct()
    want = lp.where("vee_flag = 'V' and record_status = 1 and day_key between 20241225 and 20250108").join(
        named, "meter_id").groupBy("vendor_name").agg(F.count_distinct("meter_id"))
    assert rows(got.select("vendor_name", "meters").collect()) == rows(want.collect()) != []


def test_value_in_force(spark):
    periods = spark.createDataFrame([("A", None, 1), ("A", 5, 2), ("A", 9, None), ("B", 4, 3)], "k string, begins int, v int")
    dated = spark.createDataFrame([("A", 4), ("A", 5), ("A", 5), ("A", 9), ("B", 3), ("B", 4), ("C", 1)], "k string, t int")
    assert rows(attach_in_force(dated, "t", periods, "begins", "k", ["v"]).collect()) == rows(
        [("A", 4, 1), ("A", 5, 2), ("A", 5, 2), ("A", 9, None), ("B", 4, 3)])


def test_meter_that_changes_vendor_counts_under_each(spark):
    """Vendor 1 until the morning of 2 January, vendor 2 from 3 January 00:00 on; installed on 31 December."""
    master = spark.createDataFrame(
        [("A", 1, "DT", at("2024-12-31 08:00"), at("2024-12-31 08:00")), ("A", 2, "DT", None, at("2025-01-02 09:00"))], schemas.METER_MASTER)
    vendors = spark.createDataFrame([(1, "Old", "O", None), (2, "New", "N", None)], schemas.HES_VENDOR)
    reads = spark.createDataFrame([
        block("A", 20241231, "2024-12-31 01:00"),  # before the meter is due
        block("A", 20250102, "2025-01-03 00:30"), block("A", 20250102, "2025-01-03 02:00", 1),  # in time to the minute; too late
        block("A", 20250103, None), block("A", 20250103, "2025-01-03 01:00", 1, "I"),
    ], schemas.LP_READS)
    got = service.vendor_service_level(master, vendors, reads, "2024-12-30", "2025-01-04").drop("delivered_pct", "on_time_pct")
    january = dt.date(2025, 1, 1)
    assert rows(got.collect()) == rows([(january, "Old", 96, 2, 1), (january, "New", 96, 1, 0)])
