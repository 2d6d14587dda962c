"""Streams fed in two arrivals, with a restart between them, end equal to the batch reports."""

import os

from pyspark.sql import functions as F

from gridspark.plans import feeders, readings
from gridspark.sources.tables import read_table
from gridspark.streaming import jobs as streams
from tests.conftest import data_dir
from tests.helpers import rows


def _arrive(df, root: str, name: str, part: int) -> None:
    """Drop one more file into a table folder, as an upstream writer would."""
    df.coalesce(1).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))


def _halves(df, column):
    late = df.where(F.col(column).isNull() | (F.hash(*df.columns) % 2 == 0))
    return df.subtract(late), late


def test_headend_counts_after_two_arrivals_and_a_restart(spark, scratch_dir):
    src = read_table(spark, data_dir("odd"), "ingest_log")
    root, target, ckpt = (os.path.join(scratch_dir, p) for p in ["lake", "counts", "ckpt"])
    first, second = _halves(src, "meter_time")
    _arrive(second, root, "ingest_log", 0)
    streams.headend_meter_counts(spark, root, target, ckpt)
    _arrive(first, root, "ingest_log", 1)
    out = streams.headend_meter_counts(spark, root, target, ckpt)
    again = streams.headend_meter_counts(spark, root, target, ckpt)
    batch = src.where((F.col("stage") == "HES") & (F.col("status") == "Success") & F.col("meter_time").isNotNull()) \
        .groupBy(F.to_date("meter_time").alias("day"), "profile").agg(F.count_distinct("meter_id").alias("meters"))
    assert rows(out.collect()) == rows(batch.collect()) == rows(again.collect())


def test_best_block_reads_stream_equals_the_full_recompute(spark, scratch_dir):
    src = read_table(spark, data_dir("odd"), "lp_reads")
    root, target, ckpt = (os.path.join(scratch_dir, p) for p in ["lake", "best", "ckpt"])
    first, second = _halves(src, "received_ts")
    _arrive(second, root, "lp_reads", 0)
    streams.best_block_reads_table(spark, root, target, ckpt)
    _arrive(first, root, "lp_reads", 1)
    out = streams.best_block_reads_table(spark, root, target, ckpt)
    assert rows(out.collect()) == rows(readings.best_block_reads(src).collect())


def test_feeder_reconciliation_stream_over_three_inputs(spark, scratch_dir):
    base = data_dir("sf0.01")
    lp, feed, audit, nh = (read_table(spark, base, n) for n in
                           ["lp_reads", "nfms_feed", "nfms_audit_log", "network_hierarchy"])
    root, target, ckpt = (os.path.join(scratch_dir, p) for p in ["lake", "recon", "ckpt"])
    for df, name in [(lp, "lp_reads"), (feed, "nfms_feed"), (audit, "nfms_audit_log")]:
        a, b = _halves(df, df.columns[0])
        _arrive(a, root, name, 0)
    streams.feeder_block_reconciliation_table(spark, root, target, ckpt, nh)
    for df, name in [(lp, "lp_reads"), (feed, "nfms_feed"), (audit, "nfms_audit_log")]:
        a, b = _halves(df, df.columns[0])
        _arrive(b, root, name, 1)
    out = streams.feeder_block_reconciliation_table(spark, root, target, ckpt, nh)
    batch = feeders.feeder_block_reconciliation(lp, nh, feed, audit, "2000-01-01", "2099-12-31")
    assert rows(out.collect()) == rows(batch.collect())
