"""One meter's records, outages per feeder, tamper events and file handover, on hand-worked rows."""

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridspark import schemas
from gridspark.operators.differences import bucket_digests, differing_buckets, one_sided_rows
from gridspark.plans import handover, reliability, timeline
from gridspark.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import rows


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_a_lookup_reads_one_bucket_of_the_months_asked_for(spark, scratch_dir):
    tables = {name: read_table(spark, data_dir("sf0.01"), name) for name in timeline.SOURCES}
    timeline.keep_records(spark, tables, scratch_dir + "/records")
    found = timeline.meter_timeline(spark, scratch_dir + "/records", " qn99000001", "2025-01-02", "2025-01-03")
    assert found.count() > 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line and "bucket" in line)
    assert "202501" in filters and "(bucket#" in filters and "PushedFilters" in filters
    files = glob.glob(scratch_dir + "/records/month=202501/*/*/*.parquet")
    bucket = spark.range(1).select(timeline.bucket_of(F.lit("QN99000001"))).first()[0]
    assert 0 < len([f for f in files if f"/bucket={bucket}/" in f]) <= len(files) / 16
    for file in files:
        stored = pq.ParquetFile(file).read(["meter", "happened_at"]).to_pylist()
        assert stored == sorted(stored, key=lambda r: (r["meter"], r["happened_at"]))


def test_timeline_before_the_first_load_is_empty(spark, scratch_dir):
    assert timeline.meter_timeline(spark, scratch_dir + "/none", "A", "2025-01-01", "2025-01-02").count() == 0


def test_files_that_differ_between_sender_and_receiver(spark):
    day, other = at("2025-01-01 00:00"), at("2025-01-02 00:00")

    def receipt(stage, file, meter, time=day, status="Success", profile="LP"):
        return (stage, profile, meter, time, None, status, None, file, None)

    log = spark.createDataFrame([
        receipt("HES", "same", None), receipt("HES", "same", None), receipt("MDMS", "same", None, status="Failed"),
        receipt("HES", "lost", "A"), receipt("HES", "lost", "B"), receipt("HES", "failed", "A", status="Failed"),
        receipt("MDMS", "extra", "A"), receipt("HES", "moved", "A"), receipt("MDMS", "moved", "A", other),
        receipt("HES", "other", "A", profile="EOB"), receipt("HES", None, "A"),
    ], schemas.INGEST_LOG)
    assert rows(handover.file_handover_differences(log).collect()) == rows([
        ("LP", "lost", "NOT_STAGED", 2, 0), ("LP", "extra", "NOT_SENT", 0, 1), ("LP", "moved", "CHANGED", 1, 1)])


def event(meter, time, code):
    return (meter, None, at(time), code, None, None)


def test_reliability_counts_only_what_lies_in_the_period(spark):
    network = spark.createDataFrame([
        (1, "F", "F1", None, None, 1, None), (2, "C", "c1", "F1", "A", 1, None), (3, "C", "c2", "F1", "B", 1, None),
        (4, "F", "F2", None, None, 1, None), (5, "C", "c3", "F2", "C", 1, None)], schemas.NETWORK_HIERARCHY)
    log = spark.createDataFrame([
        event("A", "2024-12-31 23:00", 101), event("A", "2025-01-01 01:00", 102),  # begins before: an hour, no interruption
        event("A", "2025-01-02 23:30", 101),  # still open: half an hour
        event("B", "2025-01-03 00:00", 101),  # after the period
    ], schemas.METER_EVENT_LOG)
    got = reliability.feeder_reliability_indices(log, network, "2025-01-01", "2025-01-02")
    assert rows(got.collect()) == rows([("F1", 2, 1, 90.0, 0.5, 45.0, 90.0), ("F2", 1, 0, 0.0, 0.0, 0.0, None)])


def test_tamper_day_is_in_neither_week(spark):
    log = spark.createDataFrame([event("A", "2025-01-08 09:00", 201), event("A", "2025-01-08 09:00", 201), event("B", "2025-01-08 09:00", 305)], schemas.METER_EVENT_LOG)
    reads = spark.createDataFrame([
        ("A", day, 0, kwh, "V", 1, at(f"2025-01-{day % 100:02} 12:00"))
        for day, kwh in ((20250101, 2.0), (20250107, 4.0), (20250108, 50.0), (20250109, 1.5), (20250115, 1.5), (20250116, 50.0))], schemas.LP_READS)
    got = reliability.tamper_consumption_change(log, reads)
    day = dt.date(2025, 1, 8)
    assert rows(got.collect()) == rows([("A", day, 1, 144.0, 72.0, -50.0), ("B", day, 1, None, None, None)])


def test_one_missing_row_is_found_in_one_bucket(spark):
    sent = spark.range(20_000).selectExpr("concat('M', id % 500) as meter_id", "cast(20250101 + id % 4 as int) as day_key", "cast(id % 48 as int) as block_no")
    gone = sent.first()
    lacks = (F.col("meter_id") == gone.meter_id) & (F.col("day_key") == gone.day_key) & (F.col("block_no") == gone.block_no)
    received = sent.where(~lacks).unionAll(sent.where(~lacks).limit(50))  # repeats do not count
    buckets = differing_buckets(*(bucket_digests(side, "day_key", "meter_id") for side in (sent, received)), "day_key")
    assert buckets.count() == 1
    assert rows(one_sided_rows(sent, received, buckets, "day_key", "meter_id").collect()) == [(*gone, True)]


def test_kept_digests_follow_a_day_that_lost_its_blocks(spark, scratch_dir):
    day, paths = "2025-01-01", [scratch_dir + "/sent", scratch_dir + "/received"]
    blocks = spark.createDataFrame([("A", 20250101, 0), ("A", 20250101, 1)], "meter_id string, day_key int, block_no int")
    for path in paths:
        handover.keep_digests(blocks, path, day, day)
    assert handover.block_handover_differences(spark, blocks, blocks, *paths, day, day).count() == 0
    handover.keep_digests(blocks.limit(0), paths[1], day, day)
    found = handover.block_handover_differences(spark, blocks, blocks.limit(0), *paths, day, day)
    assert rows(found.collect()) == [(20250101, "A", 0, "NOT_DELIVERED"), (20250101, "A", 1, "NOT_DELIVERED")]
