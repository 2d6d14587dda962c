"""Loading raw extracts into the lake.

Every loader

* reads its source with the declared schema and fails on a file whose stored
  types differ (``read_table_strict``);
* splits the rows into accepted ones and a quarantine, each quarantined row
  carrying its reason, so that accepted plus quarantined equals the input;
* writes both as a new run that counts once it is logged
  (``gridspark.sources.kept``).  A rerun of the same source replaces all that
  it wrote before, while rows from other sources stay untouched.

The loaders return the accepted rows as stored, read back from the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark import schemas
from gridspark.functions.dates import key_to_date
from gridspark.sources.kept import log_run, read_days, read_kept, read_run, replace_days, replace_table, write_run
from gridspark.sources.tables import read_table_strict


def batch_id(source: str) -> str:
    """A stable batch name for a source path: the same source always maps to it."""
    return hashlib.sha1(source.encode()).hexdigest()[:16]


def quarantine_reason(rules: Sequence[tuple[Column, str]]) -> Column:
    """``'; '``-joined reasons whose condition holds; empty when the row is fine."""
    return F.concat_ws("; ", *[F.when(F.coalesce(bad, F.lit(True)), F.lit(msg)) for bad, msg in rules])


def _write(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the written partitions of ``path`` with ``df``.

    The rebalance hint gathers each partition's rows before the write (AQE
    splits a large partition and merges small ones to the advisory size), so
    the table gets a few files per partition instead of one per task and
    partition.
    """
    (
        df.hint("rebalance", *partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def load_with_quarantine(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    rules: Sequence[tuple[Column, str]],
    derived: Sequence[Column],
    partition_by: Sequence[str],
    target: str,
    quarantine: str,
    batch: str | None = None,
) -> DataFrame:
    """Load ``source`` into ``target``; rows failing a rule go to ``quarantine``."""
    raw = read_table_strict(spark, source, schema).select("*", quarantine_reason(rules).alias("reason"))
    accepted = raw.where(F.col("reason") == "").drop("reason").select("*", *derived)
    name = batch or batch_id(source)
    # Both runs are written before either counts.
    rejected_run = write_run(raw.where(F.col("reason") != ""), quarantine)
    run = write_run(accepted, target, partition_by)
    log_run(spark, quarantine, rejected_run, name)
    log_run(spark, target, run, name)
    return read_run(spark, target, accepted.schema, run)


def read_quarantine(spark: SparkSession, quarantine: str, schema: T.StructType, source: str | None = None) -> DataFrame:
    """The quarantined rows (optionally of one source) with their reasons."""
    stored = T.StructType(list(schema.fields) + [T.StructField("reason", T.StringType())])
    found = read_kept(spark, quarantine, stored, batch_id(source) if source else None)
    return spark.createDataFrame([], stored) if found is None else found


def load_ingest_log(spark, source: str, target: str, quarantine: str) -> DataFrame:
    """File receipts, partitioned by stage, profile and day; rows lacking a meter or time set aside."""
    return load_with_quarantine(
        spark, source, schemas.INGEST_LOG,
        [(F.col("meter_id").isNull(), "missing meter_id"), (F.col("meter_time").isNull(), "missing meter_time")],
        [F.to_date("meter_time").alias("day")],
        ["stage", "profile", "day"], target, quarantine,
    )


def load_block_reads(spark, source: str, target: str, quarantine: str) -> DataFrame:
    """Block readings partitioned by day_key; rows with no real day or an impossible block set aside."""
    return load_with_quarantine(
        spark, source, schemas.LP_READS,
        [(F.col("day_key").isNull(), "missing day_key"),
         (F.col("day_key").isNotNull() & key_to_date("day_key").isNull(), "day_key is not a calendar date"),
         (F.col("block_no").isNotNull() & ~F.col("block_no").between(0, 47), "block_no outside 0-47")],
        [], ["day_key"], target, quarantine,
    )


def load_daily_reads(spark, source: str, target: str, quarantine: str) -> DataFrame:
    """Daily register readings partitioned by bill_date; rows with no real date set aside."""
    return load_with_quarantine(
        spark, source, schemas.ED_READS,
        [(F.col("bill_date").isNull(), "missing bill_date"),
         (F.col("bill_date").isNotNull() & key_to_date("bill_date").isNull(), "bill_date is not a calendar date")],
        [], ["bill_date"], target, quarantine,
    )


def load_nfms_feed(spark, source: str, target: str, quarantine: str) -> DataFrame:
    """Downstream rows partitioned by profile and day key; rows without a meter or real day set aside."""
    from gridspark.plans.feeders import nfms_day_key

    day = nfms_day_key()
    return load_with_quarantine(
        spark, source, schemas.NFMS_FEED,
        [(F.col("meter_id").isNull(), "missing meter_id"),
         (day.isNull(), "no day for the row's profile"),
         (day.isNotNull() & key_to_date(day).isNull(), "day is not a calendar date")],
        [day.alias("day_key")], ["profile", "day_key"], target, quarantine,
    )


def load_meter_events(spark, source: str, target: str, quarantine: str) -> DataFrame:
    """Meter events partitioned by event_date (as stored); rows without a meter or real date set aside."""
    return load_with_quarantine(
        spark, source, schemas.METER_EVENT_LOG,
        [(F.col("meter_id").isNull(), "missing meter_id"),
         (F.col("event_date").isNull(), "missing event_date"),
         (F.col("event_date").isNotNull() & key_to_date("event_date").isNull(), "event_date is not a calendar date")],
        [], ["event_date"], target, quarantine,
    )


# -- incremental extraction -------------------------------------------------------------

def _existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(1).count()
        return df
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


BATCH_LOG = T.StructType([
    T.StructField("key_batch", T.LongType()), T.StructField("key_end", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def incremental_extract(
    spark: SparkSession,
    source: DataFrame,
    key: str,
    target: str,
    ids_per_batch: int = 1_000_000,
) -> DataFrame:
    """Append ``source`` rows to ``target`` in batches of increasing ``key``, resuming after a stop.

    Each batch begins at the next key there is, covers a range of keys and is written as its own partition
    (``key_batch``, the range start) with dynamic overwrite.  Only after the
    write commits is the batch appended to a small log beside the table
    (``<target>_batches``); that log is the durable mark.  A restart resumes
    after the last logged batch and rewrites, in place, a batch whose write
    was cut short.  Readers see only logged batches, so a half-written batch
    is never read and no row is lost or read twice.
    """
    stored = T.StructType(list(source.schema.fields) + [T.StructField("key_batch", T.LongType())])
    log_path = target.rstrip("/") + "_batches"
    log = _existing(spark, log_path, BATCH_LOG)
    mark = log.agg(F.max("key_end")).first()[0] if log is not None else None
    pending = source if mark is None else source.where(F.col(key) >= F.lit(mark))
    lo, hi = pending.agg(F.min(key), F.max(key)).first()
    if lo is not None:
        start = lo
        while start is not None:
            # Keys only grow, so the last batch ends just past the highest key
            # seen: later rows start a new batch instead of being skipped.
            stop = min(start + ids_per_batch, hi + 1)
            batch = pending.where((F.col(key) >= start) & (F.col(key) < stop)).withColumn(
                "key_batch", F.lit(start).cast("long"))
            _write(batch, target, ["key_batch"])
            written = spark.read.schema(stored).parquet(target).where(F.col("key_batch") == start).count()
            spark.createDataFrame([(start, stop, written)], BATCH_LOG).write.mode("append").parquet(log_path)
            start = pending.where(F.col(key) >= stop).agg(F.min(key)).first()[0]
    return read_extract(spark, target, stored).select(*source.columns)


def read_extract(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The rows of an incremental extract that belong to logged (completed) batches."""
    log = _existing(spark, target.rstrip("/") + "_batches", BATCH_LOG)
    if log is None:
        return spark.createDataFrame([], schema)
    done = F.broadcast(log.select("key_batch").distinct())
    return spark.read.schema(schema).parquet(target).join(done, "key_batch", "left_semi")


def incremental_bill_extract(spark, prepaid_bills: DataFrame, target: str, ids_per_batch: int = 1_000_000) -> DataFrame:
    """New prepaid bills appended by increasing bill id; every bill once after any restart."""
    return incremental_extract(spark, prepaid_bills.where(F.col("bill_id").isNotNull()), "bill_id", target, ids_per_batch)


# -- keyed tables kept current -------------------------------------------------------------

def merge_best_reads(
    spark: SparkSession,
    new_rows: DataFrame,
    target: str,
    best_fn,
    day_col: str,
    schema: T.StructType,
) -> DataFrame:
    """Merge readings into a deduplicated table partitioned by ``day_col``.

    Only the days present in ``new_rows`` are touched: their stored winners
    and the new rows are ranked together and written as a new run, which
    counts for these days once it is logged.  A stop before that loses nothing.
    Keeping the best of winners equals ranking everything at once, so the
    table always equals a full recompute, whatever order rows arrive in and
    however often a batch is applied.
    """
    from gridspark.session import cut_lineage

    current = read_days(spark, target, schema, day_col)
    candidates = cut_lineage(best_fn(new_rows).select(*schema.fieldNames()))
    if current is not None:
        # The touched days are few (bounded by the calendar, not by the rows), so
        # they go into a literal filter that prunes the stored partitions.
        days = [r[0] for r in candidates.select(day_col).distinct().collect()]
        keep = F.col(day_col).isin([d for d in days if d is not None])
        if None in days:
            keep = keep | F.col(day_col).isNull()
        touched = current.where(keep)
        candidates = cut_lineage(_rank_again(candidates.unionByName(touched), best_fn, day_col))
    replace_days(candidates.select(*schema.fieldNames()), target, day_col)
    return read_days(spark, target, schema, day_col)


def _rank_again(rows: DataFrame, best_fn, day_col: str) -> DataFrame:
    # Winners are valid inputs to the same ranking: add the columns it filters on.
    extra = {"record_status": F.lit(1).cast("int")}
    for name, value in extra.items():
        if name not in rows.columns:
            rows = rows.withColumn(name, value)
    return best_fn(rows)


def upsert_latest(
    spark: SparkSession,
    updates: DataFrame,
    target: str,
    latest_fn,
    schema: T.StructType,
) -> DataFrame:
    """Upsert rows into a table keeping one current row per key (``latest_fn`` decides which)."""
    current = read_kept(spark, target, schema)
    rows = updates.select(*schema.fieldNames())
    return replace_table(latest_fn(rows if current is None else rows.unionByName(current)), target)


def append_missing(
    spark: SparkSession, rows: DataFrame, target: str, keys: Sequence[str], schema: T.StructType
) -> DataFrame:
    """Append to ``target`` the rows whose ``keys`` it does not hold yet; returns what was appended."""
    from gridspark.session import cut_lineage

    current = _existing(spark, target, schema)
    fresh = rows.select(*schema.fieldNames())
    if current is not None:
        fresh = fresh.join(current.select(*keys), list(keys), "left_anti")
    fresh = cut_lineage(fresh)
    fresh.write.mode("append").parquet(target)
    return fresh


# -- reference SQL (DuckDB): the accepted rows of each loader -------------------------------

def _real_key(col: str) -> str:
    return f"strftime(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST({col} AS VARCHAR)"


LOAD_INGEST_LOG_SQL = """
SELECT *, CAST(meter_time AS DATE) AS day FROM ingest_log
WHERE meter_id IS NOT NULL AND meter_time IS NOT NULL
"""

LOAD_BLOCK_READS_SQL = f"""
SELECT * FROM lp_reads
WHERE day_key IS NOT NULL AND {_real_key('day_key')} AND (block_no IS NULL OR block_no BETWEEN 0 AND 47)
"""

LOAD_DAILY_READS_SQL = f"""
SELECT * FROM ed_reads WHERE bill_date IS NOT NULL AND {_real_key('bill_date')}
"""

LOAD_NFMS_FEED_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN profile IN ('BLOCK', 'DAILY') THEN lp_date
                 WHEN profile = 'EVENT' THEN CAST(strftime(meter_time, '%Y%m%d') AS INTEGER) END AS day_key
  FROM nfms_feed)
WHERE meter_id IS NOT NULL AND day_key IS NOT NULL AND {_real_key('day_key')}
"""

LOAD_METER_EVENTS_SQL = f"""
SELECT * FROM meter_event_log WHERE meter_id IS NOT NULL AND event_date IS NOT NULL AND {_real_key('event_date')}
"""

INCREMENTAL_BILL_EXTRACT_SQL = "SELECT * FROM prepaid_bills WHERE bill_id IS NOT NULL"
