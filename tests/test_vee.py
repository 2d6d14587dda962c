"""Validation, estimation and editing on hand-made readings and on the sample tables.

The hand-made readings (including the absurd values) are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from gridspark import schemas
from gridspark.plans.vee import validate_block_reads, validate_daily_reads
from gridspark.sources.tables import read_table
from tests.conftest import data_dir

T0 = dt.datetime(2025, 1, 1, 1)


def test_block_estimates_interpolate_and_fill_edges(spark):
    rows = [("M", 20250101, b, float(b), "V", 1, T0) for b in [2, 6]]
    rows += [("M", 20250101, 4, -1.0, "V", 1, T0), ("M", 20250101, 5, None, "V", 1, T0),
             ("M", 20250101, 60, 1.0, "V", 1, T0), ("N", 20250101, 0, 99999.0, "V", 1, T0)]
    got = {(r.meter_id, r.block_no): (r.value, r.vee_flag, r.reason)
           for r in validate_block_reads(spark.createDataFrame(rows, schemas.LP_READS)).collect()}
    assert got[("M", 2)] == (2.0, "V", None)
    assert got[("M", 4)] == (4.0, "E", "negative energy")
    assert got[("M", 5)] == (5.0, "E", "missing energy")
    assert got[("M", 3)] == (3.0, "E", "block not received")
    assert got[("M", 0)] == (2.0, "E", "block not received")
    assert got[("M", 47)] == (6.0, "E", "block not received")
    assert got[("M", 60)][1:] == ("I", "block outside 0-47")
    assert got[("N", 0)] == (None, "I", "implausible energy")
    assert sum(1 for k in got if k[0] == "M") == 49


def test_register_never_runs_backwards(spark):
    rows = [("M", 20250101, 1, 10.0, "V", 1, T0), ("M", 20250102, 1, 8.0, "V", 1, T0),
            ("M", 20250103, 1, 12.0, "V", 1, T0), ("M", 20250104, 1, None, "V", 1, T0)]
    got = {r.day_key: (r.vee_flag, r.reason) for r in validate_daily_reads(spark.createDataFrame(rows, schemas.ED_READS)).collect()}
    assert got == {20250101: ("V", None), 20250102: ("I", "register went backwards"),
                   20250103: ("V", None), 20250104: ("I", "missing register")}


def test_every_reported_meter_day_gets_all_48_blocks(spark):
    lp = read_table(spark, data_dir("sf0.001"), "lp_reads")
    out = validate_block_reads(lp).where(F.col("block_no").between(0, 47) & ~F.col("reason").eqNullSafe("no calendar day"))
    per_day = out.groupBy("meter_id", "day_key").count()
    assert per_day.where(F.col("count") != 48).count() == 0
    assert out.where((F.col("vee_flag") == "V") & F.col("reason").isNotNull()).count() == 0


def test_upstream_rejections_and_undated_readings_are_not_accepted(spark):
    rows = [("M", 20250101, 1, 1.0, "V", 1, T0), ("M", 20250101, 2, 7.0, "I", 1, T0), ("M", None, 3, 1.0, "V", 1, T0)]
    got = {(r.day_key, r.block_no): (r.value, r.vee_flag, r.reason)
           for r in validate_block_reads(spark.createDataFrame(rows, schemas.LP_READS)).collect()}
    assert got[(20250101, 2)] == (1.0, "E", "rejected upstream") and got[(None, 3)] == (1.0, "I", "no calendar day")


def test_one_high_register_does_not_reject_the_later_ones(spark):
    rows = [("M", 20250101 + i, 1, value, "V", 1, T0) for i, value in enumerate([10.0, 9999.0, 11.0, 12.0])]
    got = [r.reason for r in validate_daily_reads(spark.createDataFrame(rows, schemas.ED_READS)).orderBy("day_key").collect()]
    assert got == [None, "register above the next one", None, None]
