"""One meter owning a third of all readings: answers stay right and the hot key shrinks map-side.

The readings are made up for the test.
"""

import datetime as dt
import random

import pytest

from gridspark import reports
from gridspark.plans import readings
from tests.helpers import assert_same_as_sql, duck_views, empty_lake, write_table


@pytest.fixture(scope="module")
def skewed_lake(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("skewed"))
    empty_lake(spark, root)
    rng = random.Random(11)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(200):
        meter = f"MT{i:08d}"
        for _ in range(20):
            d = dt.date(2024, 12, 29) + dt.timedelta(days=rng.randint(0, 7))
            day = d.year * 10000 + d.month * 100 + d.day
            rows.append((meter, day, rng.randint(0, 47), rng.random(), rng.choice("VVVI"), 1,
                         base + dt.timedelta(minutes=rng.randint(0, 5000))))
    # The replaying head-end: a third of all rows on one meter, a few blocks sent over and over.
    for _ in range(len(rows) // 2):
        rows.append(("QN99000001", 20250101, rng.randint(0, 5), rng.random(), rng.choice("VI"), 1,
                     base + dt.timedelta(seconds=rng.randint(0, 100000))))
    write_table(spark, root, "lp_reads", rows)
    write_table(spark, root, "hes_vendor", [(1, "V1", "H1", None), (2, "V2", "H2", None)])
    write_table(spark, root, "meter_master",
                [(f"MT{i:08d}", 1 + i % 2, "PREPAID", base, None) for i in range(200)]
                + [("QN99000001", 1, "DT", base, None), ("QN99000001", 2, "DT", base, None)])
    return root


@pytest.mark.parametrize("name", [
    "block_validity_by_vendor", "block_validity_by_vendor_range", "best_block_reads",
    "duplicate_block_reads", "top_resending_meters", "block_completeness_by_vendor",
    "late_block_reads_by_vendor", "meter_missing_blocks",
])
def test_skewed_results_match_sql(spark, skewed_lake, name):
    sql = getattr(readings, f"{name.upper()}_SQL")
    assert_same_as_sql(getattr(reports, name)(spark, skewed_lake), duck_views(skewed_lake), sql)


def test_dedup_combines_before_the_shuffle(spark, skewed_lake):
    plan = readings.best_block_reads(reports._lake(spark, skewed_lake).lp_reads)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in text


def test_adaptive_skew_handling_is_on(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
