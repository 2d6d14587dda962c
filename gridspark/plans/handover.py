"""What one system handed over against what the next received: files to staging, feeder blocks downstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.dates import calendar, day_key, day_keys_between
from gridspark.operators.differences import bucket_digests, differing_buckets, one_sided_rows
from gridspark.operators.feeders import feeder_meters
from gridspark.session import cut_lineage
from gridspark.sources.kept import read_days, replace_days

DIGESTS = T.StructType([
    T.StructField("day_key", T.IntegerType()), T.StructField("bucket", T.IntegerType()), T.StructField("n", T.LongType()),
    T.StructField("first", T.LongType()), T.StructField("second", T.LongType())])
RECORD = ["profile", "file_name", "meter_id", "meter_time"]


def file_handover_differences(ingest_log: DataFrame) -> DataFrame:
    """Files of load profiles and daily energy that one side lacks, or of which the sides hold other records.

    Both sides are read in one pass: a record is reduced to whether each side has it, and a
    file to counts of those, so no side is joined and no file is gathered in one task.
    """
    sent = F.col("stage").eqNullSafe("HES") & F.col("status").eqNullSafe("Success")
    staged = F.col("stage").eqNullSafe("MDMS")
    records = ingest_log.where(F.col("profile").isin("LP", "ED") & F.col("file_name").isNotNull() & (sent | staged)).groupBy(
        *RECORD).agg(F.max(sent).alias("sent"), F.max(staged).alias("staged"))
    files = records.groupBy("profile", "file_name").agg(
        F.count_if("sent").alias("sent_records"), F.count_if("staged").alias("staged_records"),
        F.count_if(F.col("sent") != F.col("staged")).alias("one_sided"))
    difference = F.when(F.col("staged_records") == 0, "NOT_STAGED").when(F.col("sent_records") == 0, "NOT_SENT").otherwise("CHANGED")
    return files.where("one_sided > 0").select(
        "profile", "file_name", difference.alias("difference"), "sent_records", "staged_records")


def source_blocks(lp_reads: DataFrame, network_hierarchy: DataFrame, start, end) -> DataFrame:
    """Accepted blocks of feeder meters as ``meter_id``, ``day_key`` and ``block_no``."""
    good = lp_reads.where(day_keys_between("day_key", start, end) & (F.col("vee_flag") == "V") & F.col("block_no").between(0, 47))
    return good.join(feeder_meters(network_hierarchy).select("meter_id"), "meter_id", "left_semi").select("meter_id", "day_key", "block_no")


def delivered_blocks(nfms_feed: DataFrame, start, end) -> DataFrame:
    """Blocks delivered downstream, in the columns of ``source_blocks``."""
    rows = nfms_feed.where((F.col("profile") == "BLOCK") & day_keys_between("lp_date", start, end))
    return rows.select("meter_id", F.col("lp_date").alias("day_key"), "block_no")


def keep_digests(blocks: DataFrame, path: str, start, end) -> None:
    """Replace the kept digests of the days from ``start`` to ``end``, also of those without blocks; run it on what a load touched."""
    days = calendar(blocks.sparkSession, start, end).select(day_key("day").alias("day_key"))
    digests = bucket_digests(blocks.where(day_keys_between("day_key", start, end)), "day_key", "meter_id")
    replace_days(cut_lineage(digests), path, "day_key", days)


def block_handover_differences(spark: SparkSession, sent: DataFrame, received: DataFrame, sent_digests: str, received_digests: str, start, end) -> DataFrame:
    """Blocks that only one side has, read only in days and meter buckets whose kept digests differ."""
    kept = [read_days(spark, path, DIGESTS, "day_key") for path in (sent_digests, received_digests)]
    kept = [(spark.createDataFrame([], DIGESTS) if side is None else side).where(day_keys_between("day_key", start, end)) for side in kept]
    apart = one_sided_rows(sent, received, cut_lineage(differing_buckets(*kept, "day_key")), "day_key", "meter_id")
    return apart.select("day_key", "meter_id", "block_no", F.when(F.col("in_left"), "NOT_DELIVERED").otherwise("NOT_AT_SOURCE").alias("difference"))


# -- reference SQL (DuckDB): one set for each side, compared by set difference ------------------

FILE_HANDOVER_DIFFERENCES_SQL = """
WITH s AS (
  SELECT DISTINCT profile, file_name, meter_id, meter_time FROM ingest_log
  WHERE stage = 'HES' AND status = 'Success' AND profile IN ('LP', 'ED') AND file_name IS NOT NULL
), r AS (
  SELECT DISTINCT profile, file_name, meter_id, meter_time FROM ingest_log
  WHERE stage = 'MDMS' AND profile IN ('LP', 'ED') AND file_name IS NOT NULL
), d AS (
  SELECT DISTINCT profile, file_name FROM (
    (SELECT * FROM s EXCEPT SELECT * FROM r) UNION ALL (SELECT * FROM r EXCEPT SELECT * FROM s))
), ns AS (SELECT profile, file_name, count(*) AS n FROM s GROUP BY ALL),
nr AS (SELECT profile, file_name, count(*) AS n FROM r GROUP BY ALL)
SELECT profile, file_name,
       CASE WHEN nr.n IS NULL THEN 'NOT_STAGED' WHEN ns.n IS NULL THEN 'NOT_SENT' ELSE 'CHANGED' END AS difference,
       coalesce(ns.n, 0) AS sent_records, coalesce(nr.n, 0) AS staged_records
FROM d LEFT JOIN ns USING (profile, file_name) LEFT JOIN nr USING (profile, file_name)
"""

BLOCK_HANDOVER_DIFFERENCES_SQL = """
WITH s AS (
  SELECT DISTINCT day_key, meter_id, block_no FROM lp_reads
  WHERE vee_flag = 'V' AND block_no BETWEEN 0 AND 47 AND day_key BETWEEN 20241229 AND 20250104
    AND meter_id IN (SELECT meter_id FROM network_hierarchy WHERE element_type = 'F' AND record_status = 1)
), r AS (
  SELECT DISTINCT lp_date AS day_key, meter_id, block_no FROM nfms_feed
  WHERE profile = 'BLOCK' AND lp_date BETWEEN 20241229 AND 20250104
)
SELECT *, 'NOT_DELIVERED' AS difference FROM (SELECT * FROM s EXCEPT SELECT * FROM r)
UNION ALL SELECT *, 'NOT_AT_SOURCE' FROM (SELECT * FROM r EXCEPT SELECT * FROM s)
"""
