"""Everything recorded about a meter, kept so that one meter is looked up without reading the rest.

``keep_records`` writes the records of all meters by month and meter bucket, in order of meter
within each file.  A lookup then reads the files of one bucket in the months asked for, and of
these only the row groups that may hold the meter.  Run it after each load; lookups need only
``meter_timeline``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.dates import as_date, key_to_date, on_days
from gridspark.plans.readings import BLOCKS_PER_DAY
from gridspark.sources.kept import log_run, read_kept, write_run

#: Buckets of meters in each month; a lookup reads one of them.
BUCKETS = 64
RECORDS = T.StructType([
    T.StructField("meter", T.StringType()), T.StructField("happened_at", T.TimestampNTZType()),
    T.StructField("source_table", T.StringType()), T.StructField("detail", T.StringType()),
    T.StructField("amount", T.DoubleType()), T.StructField("copies", T.LongType()),
    T.StructField("month", T.IntegerType()), T.StructField("bucket", T.IntegerType()),
])
SOURCES = ("ingest_log", "lp_reads", "ed_reads", "meter_event_log", "nfms_feed", "prepaid_bills")


def meter_name(meter: Column) -> Column:
    """Identifiers as people type them: case and surrounding blanks aside."""
    return F.upper(F.trim(meter))


def bucket_of(name: Column) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(BUCKETS)).cast("int")


def month_of(day: Column) -> Column:
    return (F.year(day) * 100 + F.month(day)).cast("int")


def meter_records(tables: dict[str, DataFrame]) -> DataFrame:
    """The records of all meters in ``SOURCES``; equal ones are one row with their number of ``copies``."""
    block_start = F.when(F.col("block_no").between(0, BLOCKS_PER_DAY - 1), F.timestamp_add(
        "MINUTE", F.col("block_no") * 30, key_to_date("day_key").cast("timestamp_ntz")))
    said = {
        "ingest_log": (F.col("meter_time"), F.concat_ws(" ", "stage", "profile"), F.lit(None)),
        "lp_reads": (block_start, F.col("vee_flag"), F.col("kwh_import")),
        "ed_reads": (key_to_date("bill_date").cast("timestamp_ntz"), F.col("vee_flag"), F.col("kwh_cum")),
        "meter_event_log": (F.col("event_ts"), F.col("event_code").cast("string"), F.lit(None)),
        "nfms_feed": (F.col("meter_time"), F.col("profile"), F.lit(None)),
        "prepaid_bills": (F.col("blissue_dt"), F.lit("BILL"), F.col("units_kwh")),
    }
    parts = [tables[name].select(
        meter_name(F.col("meter_id")).alias("meter"), time.alias("happened_at"), F.lit(name).alias("source_table"),
        detail.alias("detail"), amount.cast("double").alias("amount")) for name, (time, detail, amount) in said.items()]
    # Each table is counted by itself, so that replayed rows are merged before they are moved.
    counted = [part.where("meter is not null and happened_at is not null").groupBy(*part.columns).agg(F.count("*").alias("copies")) for part in parts]
    return reduce(DataFrame.unionByName, counted).withColumns({"month": month_of(F.col("happened_at")), "bucket": bucket_of(F.col("meter"))})


def keep_records(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> None:
    """Replace the kept records at ``path`` by those of ``tables``; lookups see the old ones until all are written."""
    log_run(spark, path, write_run(meter_records(tables), path, ["month", "bucket"], ["meter", "happened_at"]))


def meter_timeline(spark: SparkSession, path: str, meter: str, start, end) -> DataFrame:
    """The kept records of one meter on the days from ``start`` to ``end``, oldest first."""
    name = meter_name(F.lit(meter))
    months = [as_date(d).year * 100 + as_date(d).month for d in (start, end)]
    kept = read_kept(spark, path, RECORDS)
    if kept is None:
        kept = spark.createDataFrame([], RECORDS)
    found = kept.where(F.col("month").between(*months) & (F.col("bucket") == bucket_of(name)) & (F.col("meter") == name))
    return found.where(on_days("happened_at", start, end)).select(
        "happened_at", "source_table", "detail", "amount", "copies").orderBy("happened_at", "source_table", "detail", "amount")


# -- reference SQL (DuckDB), for the report's default parameters --------------------------------

_DAY = "CASE WHEN strftime(try_strptime(CAST({0} AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST({0} AS VARCHAR) THEN try_strptime(CAST({0} AS VARCHAR), '%Y%m%d') END"

METER_TIMELINE_SQL = f"""
WITH r AS (
  SELECT meter_id, meter_time AS happened_at, 'ingest_log' AS source_table, stage || ' ' || profile AS detail, NULL::DOUBLE AS amount FROM ingest_log
  UNION ALL SELECT meter_id, {_DAY.format('day_key')} + block_no * INTERVAL 30 MINUTE, 'lp_reads', vee_flag, kwh_import
    FROM lp_reads WHERE block_no BETWEEN 0 AND 47
  UNION ALL SELECT meter_id, {_DAY.format('bill_date')}, 'ed_reads', vee_flag, kwh_cum FROM ed_reads
  UNION ALL SELECT meter_id, event_ts, 'meter_event_log', CAST(event_code AS VARCHAR), NULL FROM meter_event_log
  UNION ALL SELECT meter_id, meter_time, 'nfms_feed', profile, NULL FROM nfms_feed
  UNION ALL SELECT meter_id, blissue_dt, 'prepaid_bills', 'BILL', units_kwh FROM prepaid_bills
)
SELECT happened_at, source_table, detail, amount, count(*) AS copies FROM r
WHERE upper(trim(meter_id)) = 'QN99000001' AND happened_at >= TIMESTAMP '2024-12-29' AND happened_at < TIMESTAMP '2025-01-05'
GROUP BY ALL
"""
