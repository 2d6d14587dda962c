"""Meter event reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.dates import day_key, day_keys_between


def event_meters_by_day_and_code(meter_event_log: DataFrame, start, end) -> DataFrame:
    """Per event date and code: events logged and distinct meters."""
    rows = meter_event_log.where(day_keys_between("event_date", start, end))
    return rows.groupBy("event_date", "event_code").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("meter_id").alias("meters"))


def event_date_mismatches(meter_event_log: DataFrame) -> DataFrame:
    """Events whose stored date differs from the calendar date of their time."""
    rows = meter_event_log.where(F.col("event_date").isNotNull() & F.col("event_ts").isNotNull()).select(
        "event_date", day_key("event_ts").alias("event_ts_day_key"), "meter_id")
    return (
        rows.where(F.col("event_date") != F.col("event_ts_day_key"))
        .groupBy("event_date", "event_ts_day_key")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("meter_id").alias("meters"))
    )


POWER_FAILURE, POWER_RESTORED = 101, 102


def power_outage_periods(meter_event_log: DataFrame) -> DataFrame:
    """One row per meter and outage: from the failure that begins it to the next restoration.

    A failure begins an outage unless the meter's event before it is a failure too.
    What lies before and after is looked up within the day, and between days in one row
    for each, so a meter that logs without end is not ordered in a single task.
    """
    events = (
        meter_event_log.where(
            F.col("meter_id").isNotNull() & F.col("event_ts").isNotNull()
            & F.col("event_code").isin(POWER_FAILURE, POWER_RESTORED))
        .select("meter_id", F.to_date("event_ts").alias("day"), "event_ts", "event_code").distinct()
    )
    restored = F.when(F.col("event_code") == POWER_RESTORED, F.col("event_ts"))
    # At equal times the restoration comes first.
    in_day = Window.partitionBy("meter_id", "day").orderBy("event_ts", F.desc("event_code"))
    events_in_day = events.select(
        "meter_id", "day", "event_ts", "event_code",
        F.lag("event_code").over(in_day).alias("before"),
        F.min(restored).over(in_day.rowsBetween(1, Window.unboundedFollowing)).alias("end_in_day"))
    days = events.groupBy("meter_id", "day").agg(
        F.max_by("event_code", F.struct("event_ts", -F.col("event_code"))).alias("last_code"),
        F.min(restored).alias("first_restored"))
    by_day = Window.partitionBy("meter_id").orderBy("day")
    days = days.select(
        "meter_id", "day", F.lag("last_code").over(by_day).alias("day_before"),
        F.min("first_restored").over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("end_later"))
    before = F.coalesce("before", "day_before", F.lit(POWER_RESTORED))
    end = F.coalesce("end_in_day", "end_later")
    return (
        events_in_day.where(F.col("event_code") == POWER_FAILURE).join(days, ["meter_id", "day"])
        .where(before == POWER_RESTORED)
        .select("meter_id", F.col("event_ts").alias("outage_start"), end.alias("outage_end"))
        .withColumn("minutes", F.timestamp_diff("MICROSECOND", F.col("outage_start"), F.col("outage_end")) / F.lit(60e6))
    )


# -- reference SQL (DuckDB), each for the report's default parameters --------------------

POWER_OUTAGE_PERIODS_SQL = """
WITH e AS (
  SELECT DISTINCT meter_id, event_ts, event_code FROM meter_event_log
  WHERE meter_id IS NOT NULL AND event_ts IS NOT NULL AND event_code IN (101, 102)
), o AS (
  SELECT *, lag(event_code) OVER w AS before,
         min(CASE WHEN event_code = 102 THEN event_ts END) OVER (
           PARTITION BY meter_id ORDER BY event_ts, event_code DESC
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS outage_end
  FROM e WINDOW w AS (PARTITION BY meter_id ORDER BY event_ts, event_code DESC)
)
SELECT meter_id, event_ts AS outage_start, outage_end,
       date_diff('microsecond', event_ts, outage_end) / 60000000.0 AS minutes
FROM o WHERE event_code = 101 AND before IS DISTINCT FROM 101
"""

EVENT_METERS_BY_DAY_AND_CODE_SQL = """
SELECT event_date, event_code, count(*) AS events, count(DISTINCT meter_id) AS meters
FROM meter_event_log WHERE event_date BETWEEN 20241229 AND 20250104
GROUP BY ALL
"""

EVENT_DATE_MISMATCHES_SQL = """
SELECT event_date, CAST(strftime(event_ts, '%Y%m%d') AS INTEGER) AS event_ts_day_key,
       count(*) AS events, count(DISTINCT meter_id) AS meters
FROM meter_event_log
WHERE event_date IS NOT NULL AND event_ts IS NOT NULL
  AND event_date <> CAST(strftime(event_ts, '%Y%m%d') AS INTEGER)
GROUP BY ALL
"""
