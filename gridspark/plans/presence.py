"""Which meters reported on a day, kept as bitmaps, so that any span of days is counted exactly.

Distinct meters of several days cannot be added up from daily counts.  Here every meter has
a number, given once and kept, and each day has a bitmap of the numbers that reported: some
200 KB for 1.6 million meters.  ORing the bitmaps of a span and counting their bits gives the
distinct meters without reading the readings again.  The bitmaps know nothing of vendors;
those of a vendor's registered meters are made when asked for and ANDed with them.

The numbers are given out by one job at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.dates import as_date, calendar, day_keys_between, key_to_date
from gridspark.operators.joins import broadcast_if_small
from gridspark.operators.positions import sequential_positions
from gridspark.operators.vendors import registry_vendor_pairs
from gridspark.session import cut_lineage
from gridspark.sources.kept import log_run, read_days, read_kept, replace_days, write_run

NUMBERS = T.StructType([T.StructField("meter_id", T.StringType()), T.StructField("number", T.LongType())])
DAYS = T.StructType([
    T.StructField("day_key", T.IntegerType()), T.StructField("bucket", T.LongType()), T.StructField("meters", T.BinaryType())])


def number_meters(spark: SparkSession, meters: DataFrame, folder: str) -> DataFrame:
    """The kept numbers of all meters seen so far, after giving the next ones to meters without any."""
    path = f"{folder}/meter_numbers"
    known = read_kept(spark, path, NUMBERS)
    new = meters.where(F.col("meter_id").isNotNull()).select("meter_id").distinct()
    last = 0
    if known is not None:
        new = new.join(known, "meter_id", "left_anti")
        last = known.agg(F.max("number")).first()[0] or 0
    numbered = sequential_positions(new, [F.col("meter_id")], "place").select("meter_id", (F.col("place") + last).alias("number"))
    log_run(spark, path, write_run(numbered, path), uuid.uuid4().hex)  # each run adds to those before
    return read_kept(spark, path, NUMBERS)


def bitmaps(numbered: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``bucket`` and ``meters``: a bitmap of the numbers in each bucket of 32,768."""
    return numbered.groupBy(*keys, F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("meters"))


def keep_reporting_days(spark: SparkSession, lp_reads: DataFrame, folder: str) -> None:
    """Keep the meters with accepted blocks for every day of ``lp_reads``, in place of what these days had."""
    reported = cut_lineage(
        lp_reads.where((F.col("vee_flag") == "V") & (F.col("record_status") == 1) & F.col("day_key").isNotNull()).select("day_key", "meter_id").distinct())
    numbers = broadcast_if_small(number_meters(spark, reported, folder))
    replace_days(cut_lineage(bitmaps(reported.join(numbers, "meter_id"), ["day_key"])), f"{folder}/reporting_days", "day_key")


def reporting_days(spark: SparkSession, folder: str, start, end) -> DataFrame:
    """The kept bitmaps of a range of days."""
    return read_days(spark, f"{folder}/reporting_days", DAYS, "day_key").where(day_keys_between("day_key", start, end))


def vendor_bitmaps(spark: SparkSession, meter_master: DataFrame, hes_vendor: DataFrame, folder: str) -> DataFrame:
    """The registered meters of each vendor name; meters that never reported have no number and are not needed."""
    numbers = read_kept(spark, f"{folder}/meter_numbers", NUMBERS)
    return bitmaps(numbers.join(registry_vendor_pairs(meter_master, hes_vendor), "meter_id"), ["vendor_name"])


def count_spans(spans: DataFrame, vendors: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct meters per ``keys`` and vendor name, from rows of ``keys`` with the bitmaps of their days."""
    merged = spans.groupBy(*keys, "bucket").agg(F.bitmap_or_agg("meters").alias("meters"))
    both = merged.join(vendors.withColumnRenamed("meters", "registered"), "bucket")
    shared = both.withColumn("meters", F.explode(F.array("meters", "registered"))).groupBy(*keys, "vendor_name", "bucket").agg(
        F.bitmap_count(F.bitmap_and_agg("meters")).alias("n"))
    return shared.groupBy(*keys, "vendor_name").agg(F.sum("n").alias("meters"))


def rolling_reporting_meters(spark: SparkSession, meter_master: DataFrame, hes_vendor: DataFrame, folder: str, start, end) -> DataFrame:
    """Distinct reporting meters per vendor on each day, in the seven days up to it and since its month began."""
    start, end = as_date(start), as_date(end)
    first = min(start.replace(day=1), start - dt.timedelta(days=6))
    kept = reporting_days(spark, folder, first, end).withColumn("reported", key_to_date("day_key"))
    begins = {"meters_day": F.col("day"), "meters_7_days": F.date_sub("day", 6), "meters_month": F.trunc("day", "month").cast("date")}
    # The calendar has one row for each day asked for, and each kept day belongs to at most 31 + 7 + 1 spans.
    spans = reduce(DataFrame.unionByName, [
        calendar(spark, start, end).select("day", F.lit(name).alias("span"), F.explode(F.sequence(begin, F.col("day"))).alias("reported"))
        for name, begin in begins.items()])
    counts = count_spans(kept.join(F.broadcast(spans), "reported"), vendor_bitmaps(spark, meter_master, hes_vendor, folder), ["day", "span"])
    wide = counts.groupBy("day", "vendor_name").agg(*(
        F.coalesce(F.max(F.when(F.col("span") == name, F.col("meters"))), F.lit(0)).alias(name) for name in begins))
    return wide.where(F.greatest(*begins) > 0)


# -- reference SQL (DuckDB) ------------------------------------------------------------------

ROLLING_REPORTING_METERS_SQL = """
WITH r AS (
  SELECT DISTINCT CAST(strptime(CAST(day_key AS VARCHAR), '%Y%m%d') AS DATE) AS reported, meter_id, vendor_name
  FROM lp_reads JOIN meter_master USING (meter_id) JOIN hes_vendor USING (vendor_id)
  WHERE vee_flag = 'V' AND record_status = 1 AND day_key BETWEEN 20241201 AND 20250111
)
SELECT CAST(d.day AS DATE) AS day, vendor_name,
       count(DISTINCT meter_id) FILTER (reported = d.day) AS meters_day,
       count(DISTINCT meter_id) FILTER (reported > d.day - INTERVAL 7 DAY) AS meters_7_days,
       count(DISTINCT meter_id) FILTER (reported >= date_trunc('month', d.day)) AS meters_month
FROM generate_series(DATE '2024-12-29', DATE '2025-01-11', INTERVAL 1 DAY) d(day)
JOIN r ON reported <= d.day AND (reported > d.day - INTERVAL 7 DAY OR reported >= date_trunc('month', d.day))
GROUP BY 1, 2
"""
