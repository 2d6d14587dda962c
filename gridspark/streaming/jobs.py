"""Continuously maintained reports.

Each job reads its inputs as streams and keeps a result table current:

* ``headend_meter_counts`` -- distinct meters with a successful head-end file
  per day and profile.  Distinct keys live in the state store (no watermark:
  late receipts must still count), and the small per-day counts are rewritten
  each micro-batch.
* ``best_block_reads`` -- the deduplicated block-reading table, upserted per
  micro-batch by merging the batch into the day partitions it touches.  The
  merge keeps the best of winners, so replays and arrival order change nothing.
* ``feeder_block_reconciliation`` -- three streams (readings, downstream feed,
  audit log) unioned into ``(day, kind, id)`` keys, deduplicated in state and
  counted per day; the hierarchy is a static table joined to the readings.

All checkpoints live under ``spark.checkpoint.dir``.  A restart resumes from
the last committed batch; every sink write is idempotent for a replayed batch.
For fleet-scale state, run with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridspark.functions.dates import day_key
from gridspark.operators.feeders import feeder_meters
from gridspark.plans.loading import merge_best_reads
from gridspark.plans.readings import best_block_reads
from gridspark.sources.kept import read_days
from gridspark.streaming.sources import stream_table

# Files taken per micro-batch: a backlog is worked off in bounded batches.
FILES_PER_TRIGGER = 1000

HEADEND_COUNTS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("profile", T.StringType()),
    T.StructField("meters", T.LongType()),
])
RECONCILIATION = T.StructType([
    T.StructField("day_key", T.IntegerType()), T.StructField("source_meters", T.LongType()),
    T.StructField("delivered_meters", T.LongType()), T.StructField("audited_feeders", T.LongType()),
])
BEST_BLOCKS = T.StructType([
    T.StructField("meter_id", T.StringType()), T.StructField("day_key", T.IntegerType()),
    T.StructField("block_no", T.IntegerType()), T.StructField("vee_flag", T.StringType()),
    T.StructField("received_ts", T.TimestampNTZType()), T.StructField("kwh_import", T.DoubleType()),
])


def _overwrite(target: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)
    return write


def _read_result(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    from gridspark.plans.loading import _existing

    df = _existing(spark, target, schema)
    return df.select(*schema.fieldNames()) if df is not None else spark.createDataFrame([], schema)


def start_headend_meter_counts(spark: SparkSession, root: str, target: str, checkpoint: str,
                               once: bool = True) -> StreamingQuery:
    """Start the stream; ``once`` processes what has arrived and stops."""
    receipts = stream_table(spark, root, "ingest_log", files_per_trigger=FILES_PER_TRIGGER)
    keys = receipts.where(
        (F.col("stage") == "HES") & (F.col("status") == "Success") & F.col("meter_time").isNotNull()
    ).select(F.to_date("meter_time").alias("day"), "profile", "meter_id").dropDuplicates(["day", "profile", "meter_id"])
    counts = keys.groupBy("day", "profile").agg(F.count("meter_id").alias("meters"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite(target)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def headend_meter_counts(spark: SparkSession, root: str, target: str, checkpoint: str) -> DataFrame:
    """Bring the counts table up to date with everything arrived, then return it."""
    start_headend_meter_counts(spark, root, target, checkpoint).awaitTermination()
    return _read_result(spark, target, HEADEND_COUNTS)


def start_best_block_reads(spark: SparkSession, root: str, target: str, checkpoint: str,
                           once: bool = True) -> StreamingQuery:
    readings = stream_table(spark, root, "lp_reads", files_per_trigger=FILES_PER_TRIGGER)

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        merge_best_reads(batch.sparkSession, batch, target, best_block_reads, "day_key", BEST_BLOCKS)

    writer = readings.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def best_block_reads_table(spark: SparkSession, root: str, target: str, checkpoint: str) -> DataFrame:
    start_best_block_reads(spark, root, target, checkpoint).awaitTermination()
    kept = read_days(spark, target, BEST_BLOCKS, "day_key")
    return kept if kept is not None else spark.createDataFrame([], BEST_BLOCKS)


def start_feeder_block_reconciliation(spark: SparkSession, root: str, target: str, checkpoint: str,
                                      hierarchy: DataFrame, once: bool = True) -> StreamingQuery:
    lp = stream_table(spark, root, "lp_reads", files_per_trigger=FILES_PER_TRIGGER)
    feed = stream_table(spark, root, "nfms_feed", files_per_trigger=FILES_PER_TRIGGER)
    audit = stream_table(spark, root, "nfms_audit_log", files_per_trigger=FILES_PER_TRIGGER)
    source = (
        lp.where((F.col("vee_flag") == "V") & F.col("block_no").isNotNull() & F.col("day_key").isNotNull())
        .join(feeder_meters(hierarchy), "meter_id", "left_semi")
        .select("day_key", F.lit("source").alias("kind"), F.col("meter_id").alias("id"))
    )
    delivered = feed.where((F.col("profile") == "BLOCK") & F.col("lp_date").isNotNull()).select(
        F.col("lp_date").alias("day_key"), F.lit("delivered").alias("kind"), F.col("meter_id").alias("id"))
    audited = audit.where((F.col("profile_name") == "BlockLoad") & F.col("meter_time").isNotNull()).select(
        day_key("meter_time").alias("day_key"), F.lit("audited").alias("kind"), F.col("feeder_code").alias("id"))
    keys = source.unionByName(delivered).unionByName(audited).where(F.col("id").isNotNull()).dropDuplicates(
        ["day_key", "kind", "id"])
    counts = keys.groupBy("day_key").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ["source", "delivered", "audited"]])

    def write(batch: DataFrame, _batch_id: int) -> None:
        out = batch.where(F.col("source") > 0).select(
            "day_key",
            F.col("source").alias("source_meters"),
            F.when(F.col("delivered") > 0, F.col("delivered")).alias("delivered_meters"),
            F.when(F.col("audited") > 0, F.col("audited")).alias("audited_feeders"),
        )
        out.write.mode("overwrite").parquet(target)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def feeder_block_reconciliation_table(spark: SparkSession, root: str, target: str, checkpoint: str,
                                      hierarchy: DataFrame) -> DataFrame:
    start_feeder_block_reconciliation(spark, root, target, checkpoint, hierarchy).awaitTermination()
    return _read_result(spark, target, RECONCILIATION).orderBy(F.desc("day_key"))




# -- reference SQL (DuckDB): what each kept table holds once everything has arrived ----------

STREAM_HEADEND_METER_COUNTS_SQL = """
SELECT CAST(meter_time AS DATE) AS day, profile, count(DISTINCT meter_id) AS meters
FROM ingest_log
WHERE stage = 'HES' AND status = 'Success' AND meter_time IS NOT NULL
GROUP BY ALL
"""

STREAM_FEEDER_BLOCK_RECONCILIATION_SQL = """
WITH fm AS (
  SELECT DISTINCT meter_id FROM network_hierarchy
  WHERE element_type = 'F' AND record_status = 1 AND meter_id IS NOT NULL
), src AS (
  SELECT day_key, count(DISTINCT meter_id) AS source_meters FROM lp_reads
  WHERE vee_flag = 'V' AND block_no IS NOT NULL AND day_key IS NOT NULL
    AND meter_id IN (SELECT meter_id FROM fm)
  GROUP BY day_key
), dlv AS (
  SELECT lp_date AS day_key, count(DISTINCT meter_id) AS delivered_meters
  FROM nfms_feed WHERE profile = 'BLOCK' GROUP BY lp_date
), aud AS (
  SELECT CAST(strftime(meter_time, '%Y%m%d') AS INTEGER) AS day_key, count(DISTINCT feeder_code) AS audited_feeders
  FROM nfms_audit_log WHERE profile_name = 'BlockLoad' GROUP BY 1
)
SELECT src.day_key, src.source_meters, dlv.delivered_meters, aud.audited_feeders
FROM src LEFT JOIN dlv ON dlv.day_key = src.day_key LEFT JOIN aud ON aud.day_key = src.day_key
ORDER BY src.day_key DESC
"""
