"""Loaders, extracts and kept-current tables: completeness and safe reruns."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridspark import reports, schemas
from gridspark.plans import feeders, jobs, loading, readings, registry
from gridspark.sources.kept import log_run, read_days, read_kept, replace_days, write_run
from gridspark.sources.tables import SchemaMismatch, read_table
from tests.conftest import data_dir
from tests.helpers import rows, write_table


def test_block_loader_splits_every_row_and_reruns_cleanly(spark, scratch_dir):
    source = os.path.join(data_dir("odd"), "lp_reads.parquet")
    target, quarantine = os.path.join(scratch_dir, "lp"), os.path.join(scratch_dir, "lp_q")
    total = spark.read.parquet(source).count()
    first = loading.load_block_reads(spark, source, target, quarantine)
    accepted = first.count()
    rejected = loading.read_quarantine(spark, quarantine, schemas.LP_READS, source)
    assert accepted + rejected.count() == total
    assert rejected.where(F.col("reason") == "").count() == 0
    assert rejected.where(F.col("day_key").isNull()).count() == rejected.count()
    again = loading.load_block_reads(spark, source, target, quarantine)
    assert again.count() == accepted
    assert read_kept(spark, target, first.schema).count() == accepted
    assert os.path.isdir(os.path.join(target, "day_key=20000101"))


def test_two_batches_share_day_partitions_without_clobbering(spark, scratch_dir):
    t = dt.datetime(2025, 1, 1, 1)
    # Made-up readings; 20250230 is an impossible date on purpose.
    a, b = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    write_table(spark, a, "ed_reads", [("M1", 20250101, 1, 1.0, "V", 1, t)])
    write_table(spark, b, "ed_reads", [("M2", 20250101, 1, 1.0, "V", 1, t), ("M3", 20250230, 1, 1.0, "V", 1, t)])
    target, quarantine = os.path.join(scratch_dir, "ed"), os.path.join(scratch_dir, "ed_q")
    for root in [a, b, a]:
        loading.load_daily_reads(spark, os.path.join(root, "ed_reads.parquet"), target, quarantine)
    stored = sorted(r.meter_id for r in read_kept(spark, target, schemas.ED_READS).collect())
    assert stored == ["M1", "M2"]
    reasons = [r.reason for r in loading.read_quarantine(spark, quarantine, schemas.ED_READS).collect()]
    assert reasons == ["bill_date is not a calendar date"]


def test_loader_refuses_a_file_with_other_types(spark, scratch_dir):
    path = os.path.join(scratch_dir, "events.parquet")
    # A deliberately mistyped file, made up for the test: event_date stored as text.
    spark.createDataFrame([("M1", "20250101")], "meter_id string, event_date string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        loading.load_meter_events(spark, path, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q"))


def test_ingest_loader_keeps_repeats_and_adds_the_day(spark, scratch_dir):
    source = os.path.join(data_dir("sf0.001"), "ingest_log.parquet")
    out = loading.load_ingest_log(spark, source, os.path.join(scratch_dir, "il"), os.path.join(scratch_dir, "q"))
    raw = spark.read.parquet(source)
    assert out.count() == raw.where(F.col("meter_id").isNotNull() & F.col("meter_time").isNotNull()).count()
    assert out.where(F.col("day") != F.to_date("meter_time")).count() == 0


def test_incremental_extract_resumes_after_a_stop(spark, scratch_dir):
    bills = read_table(spark, data_dir("sf0.01"), "prepaid_bills")
    target = os.path.join(scratch_dir, "bills")
    # A first run that stopped after the early batches: only low ids were loaded.
    loading.incremental_bill_extract(spark, bills.where(F.col("bill_id") <= 137), target, ids_per_batch=50)
    done = loading.incremental_bill_extract(spark, bills, target, ids_per_batch=50)
    assert rows(done.collect()) == rows(bills.collect())
    again = loading.incremental_bill_extract(spark, bills, target, ids_per_batch=50)
    assert again.count() == bills.count()


def test_claims_hand_out_each_pending_job_once(spark, scratch_dir):
    queue = read_table(spark, data_dir("sf0.01"), "vee_job_queue")
    claims = os.path.join(scratch_dir, "claims")
    first = jobs.claim_pending_jobs(spark, queue, claims)
    pending = queue.where(F.col("record_status") == 1).select("job_id").distinct().count()
    assert first.count() == pending
    assert sorted(r.queue_position for r in first.collect()) == list(range(1, pending + 1))
    assert jobs.claim_pending_jobs(spark, queue, claims).count() == 0
    assert spark.read.parquet(claims).count() == pending


def test_claims_of_an_unfinished_run_do_not_count(spark, scratch_dir):
    queue = read_table(spark, data_dir("sf0.01"), "vee_job_queue")
    claims = os.path.join(scratch_dir, "claims")
    # A run that stopped while writing its claims: rows on disk, run never logged.
    spark.createDataFrame([(1, "LP", "f", None, "stopped-run")],
                          "job_id long, profile string, file_name string, claimed_at timestamp, claim_run string"
                          ).write.partitionBy("claim_run").parquet(claims)
    pending = queue.where(F.col("record_status") == 1).select("job_id").distinct().count()
    assert jobs.claim_pending_jobs(spark, queue, claims).count() == pending


def test_backfill_rerun_sends_nothing(spark, scratch_dir):
    root = data_dir("sf0.01")
    lp, nh, feed = (read_table(spark, root, n) for n in ["lp_reads", "network_hierarchy", "nfms_feed"])
    start, end = dt.date(2024, 12, 29), dt.date(2025, 1, 4)
    outbox = os.path.join(scratch_dir, "outbox")
    expected = feeders.nfms_block_backfill(lp, nh, feed, start, end).count()
    assert feeders.send_block_backfill(spark, lp, nh, feed, start, end, outbox).count() == expected
    assert feeders.send_block_backfill(spark, lp, nh, feed, start, end, outbox).count() == 0
    sent = spark.read.schema(schemas.NFMS_FEED).parquet(outbox)
    assert feeders.nfms_block_backfill(lp, nh, feed.unionByName(sent), start, end).count() == 0


def test_merging_late_readings_equals_a_full_recompute(spark, scratch_dir):
    lp = read_table(spark, data_dir("odd"), "lp_reads")
    from gridspark.streaming.jobs import BEST_BLOCKS

    target = os.path.join(scratch_dir, "best")
    late = lp.where(F.col("received_ts").isNull() | (F.col("received_ts") > F.lit("2025-01-03").cast("timestamp_ntz")))
    early = lp.subtract(late)
    for batch in [late, early, late]:
        out = loading.merge_best_reads(spark, batch, target, readings.best_block_reads, "day_key", BEST_BLOCKS)
    assert rows(out.collect()) == rows(readings.best_block_reads(lp).collect())


def test_registry_upsert_is_idempotent(spark, scratch_dir):
    mm = read_table(spark, data_dir("odd"), "meter_master")
    target = os.path.join(scratch_dir, "registry")
    first = rows(loading.upsert_latest(spark, mm, target, registry.meter_registry_current, schemas.METER_MASTER).collect())
    second = rows(loading.upsert_latest(spark, mm.unionAll(mm), target, registry.meter_registry_current,
                                        schemas.METER_MASTER).collect())
    assert first == second == rows(registry.meter_registry_current(mm).collect())


def test_daily_merge_keeps_the_null_day_group(spark, scratch_dir):
    t = dt.datetime(2025, 1, 1, 1)
    first = spark.createDataFrame([("A", None, 1, 1.0, "I", 1, t), ("B", 20250101, 1, 1.0, "V", 1, t)], schemas.ED_READS)
    second = spark.createDataFrame([("A", None, 1, 2.0, "V", 1, t), ("C", None, 1, 3.0, "I", 1, t)], schemas.ED_READS)
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("meter_id", T.StringType()), T.StructField("bill_date", T.IntegerType()),
        T.StructField("vee_flag", T.StringType()), T.StructField("received_ts", T.TimestampNTZType()),
        T.StructField("d_type", T.IntegerType()), T.StructField("kwh_cum", T.DoubleType()),
    ])
    target = os.path.join(scratch_dir, "daily")
    loading.merge_best_reads(spark, first, target, readings.best_daily_reads, "bill_date", schema)
    out = loading.merge_best_reads(spark, second, target, readings.best_daily_reads, "bill_date", schema)
    assert rows(out.collect()) == rows(readings.best_daily_reads(first.unionByName(second)).collect())


def test_extract_rewrites_a_batch_whose_write_was_cut_short(spark, scratch_dir):
    bills = read_table(spark, data_dir("sf0.01"), "prepaid_bills")
    target = os.path.join(scratch_dir, "bills")
    loading.incremental_bill_extract(spark, bills.where(F.col("bill_id") < 101), target, ids_per_batch=50)
    # A stop in the middle of committing the next batch: some of its rows are on
    # disk (not a prefix of the range) but the batch was never logged.
    from gridspark.plans.loading import _write

    partial = bills.where(F.col("bill_id").isin(101, 105, 140)).withColumn("key_batch", F.lit(101).cast("long"))
    _write(partial, target, ["key_batch"])
    assert loading.read_extract(spark, target, partial.schema).count() == 100
    done = loading.incremental_bill_extract(spark, bills, target, ids_per_batch=50)
    assert rows(done.collect()) == rows(bills.collect())


def test_a_corrected_file_replaces_all_that_it_loaded_before(spark, scratch_dir):
    # Made-up readings: the first file has a bad day and one more day than its correction.
    t = dt.datetime(2025, 1, 1, 1)
    source, target, quarantine = (os.path.join(scratch_dir, n) for n in ["lp_reads.parquet", "lp", "lp_q"])
    for loaded in [[("M", 20250101, 1, 1.0, "V", 1, t), ("M", 20250102, 1, 1.0, "V", 1, t), ("M", None, 1, 1.0, "V", 1, t)],
                   [("M", 20250101, 1, 2.0, "V", 1, t)]]:
        write_table(spark, scratch_dir, "lp_reads", loaded)
        loading.load_block_reads(spark, source, target, quarantine)
    assert [r.kwh_import for r in read_kept(spark, target, schemas.LP_READS).collect()] == [2.0]
    assert loading.read_quarantine(spark, quarantine, schemas.LP_READS).count() == 0


def test_a_run_that_stopped_before_its_log_entry_changes_nothing(spark, scratch_dir):
    target = os.path.join(scratch_dir, "kept")
    old, new = spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([(2,)], "a int")
    log_run(spark, target, write_run(old, target))
    run = write_run(new, target)
    assert [r.a for r in read_kept(spark, target, old.schema).collect()] == [1]
    log_run(spark, target, run)
    assert [r.a for r in read_kept(spark, target, old.schema).collect()] == [2]


def test_reports_write_what_they_report_once(spark, scratch_dir):
    from gridspark import reports

    t = dt.datetime(2025, 1, 1)
    write_table(spark, scratch_dir, "vee_job_queue", [(1, "LP", "f", 1, t, None, 0, None), (2, "ED", "g", 0, t, None, 0, None)])
    write_table(spark, scratch_dir, "lp_reads", [("F1", 20250101, 3, 1.0, "V", 1, t)])
    write_table(spark, scratch_dir, "network_hierarchy", [(1, "F", "F-1", None, "F1", 1, t)])
    write_table(spark, scratch_dir, "nfms_feed", [])
    assert [tuple(r)[:2] for r in reports.resume_pending_vee_jobs(spark, scratch_dir).collect()] == [(1, "LP")]
    assert reports.resume_pending_vee_jobs(spark, scratch_dir).count() == 0
    assert [tuple(r) for r in reports.nfms_block_backfill(spark, scratch_dir).collect()] == [("F1", 20250101, 3)]
    assert reports.nfms_block_backfill(spark, scratch_dir).count() == 0


def test_a_reading_set_to_inactive_leaves_the_kept_table(spark, scratch_dir):
    from gridspark import reports

    t = dt.datetime(2025, 1, 1)
    for status in [1, 0]:
        write_table(spark, scratch_dir, "lp_reads", [("M", 20250101, 1, 1.0, "V", 1, t), ("M", 20250101, 2, 1.0, "V", status, t)])
        found = reports.best_block_reads(spark, scratch_dir).count()
    assert found == 1


def test_extract_skips_ranges_without_ids(spark, scratch_dir):
    # Two made-up rows, twenty million ids apart.
    source = spark.createDataFrame([(1, "a"), (20_000_000, "b")], "id long, name string")
    target = os.path.join(scratch_dir, "extract")
    assert rows(loading.incremental_extract(spark, source, "id", target).collect()) == rows(source.collect())
    assert spark.read.parquet(target + "_batches").count() == 2


def test_a_merge_that_stops_before_its_log_entry_changes_nothing(spark, scratch_dir):
    # Made-up readings on two days; only the second day is touched again.
    t = dt.datetime(2025, 1, 1, 1)
    columns = "meter_id string, day_key int, block_no int, vee_flag string, received_ts timestamp_ntz, kwh_import double"
    target = os.path.join(scratch_dir, "best")
    old = spark.createDataFrame([("M", 20250101, 1, "V", t, 1.0), ("M", 20250102, 1, "V", t, 2.0)], columns)
    new = spark.createDataFrame([("M", 20250102, 1, "V", t, 3.0)], columns)
    replace_days(old, target, "day_key")
    write_run(new, target, ["day_key"])
    assert rows(read_days(spark, target, old.schema, "day_key").collect()) == rows(old.collect())
    replace_days(new, target, "day_key")
    assert sorted(r.kwh_import for r in read_days(spark, target, old.schema, "day_key").collect()) == [1.0, 3.0]


def test_reports_read_only_the_days_they_need_from_loaded_tables(spark, scratch_dir):
    source = data_dir("sf0.01")
    lake = os.path.join(scratch_dir, "lake")
    loading.load_block_reads(spark, os.path.join(source, "lp_reads.parquet"), f"{lake}/lp_reads", f"{lake}/lp_rejected")
    for name in ("meter_master", "hes_vendor"):
        read_table(spark, source, name).write.parquet(f"{lake}/{name}.parquet")
    loaded = reports.block_validity_by_vendor(spark, lake)
    assert rows(loaded.collect()) == rows(reports.block_validity_by_vendor(spark, source).collect())
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    assert any("PartitionFilters" in line and "day_key" in line.split("PartitionFilters")[1].split("]")[0] for line in plan.splitlines())
