"""How well head-end vendors deliver, with each meter counted under the vendor registered on the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.dates import as_date, day_keys_between, key_to_date
from gridspark.operators.asof import attach_in_force
from gridspark.plans.readings import BLOCKS_PER_DAY
from gridspark.plans.registry import meter_registry_history, registrations


def vendor_periods(meter_master: DataFrame) -> DataFrame:
    """Periods of each meter's vendor as ``meter_id``, ``vendor_id``, ``begins`` and ``ends``; the first one reaches back without limit."""
    periods = meter_registry_history(registrations(meter_master))
    first = F.row_number().over(Window.partitionBy("meter_id").orderBy(F.asc_nulls_first("valid_from"))) == 1
    return periods.select("meter_id", "vendor_id", F.when(~first, F.col("valid_from")).alias("begins"), F.col("valid_to").alias("ends"))


def _first_day_after(ts: str) -> Column:
    """The first date whose midnight is not before a time."""
    return F.when(F.col(ts) == F.to_date(ts).cast("timestamp_ntz"), F.to_date(ts)).otherwise(F.date_add(F.to_date(ts), 1))


def due_blocks(periods: DataFrame, installed: DataFrame, start, end) -> DataFrame:
    """``month``, ``vendor_id`` and ``expected_blocks``: counted from whole periods, not day by day."""
    months = F.explode(F.sequence(F.trunc(F.lit(as_date(start)), "month"), F.trunc(F.lit(as_date(end)), "month"), F.expr("interval 1 month")))
    spans = periods.join(installed, "meter_id").withColumn("month", months)
    low = F.greatest(F.lit(as_date(start)), "month", F.date_add(F.to_date("installed"), 1), _first_day_after("begins"))
    high = F.least(F.date_add(F.lit(as_date(end)), 1), F.add_months("month", 1), _first_day_after("ends"))
    days = spans.select("month", "vendor_id", F.date_diff(high, low).alias("days")).where("days > 0")
    return days.groupBy("month", "vendor_id").agg((F.sum("days") * BLOCKS_PER_DAY).alias("expected_blocks"))


def delivered_blocks(lp_reads: DataFrame, periods: DataFrame, installed: DataFrame, start, end) -> DataFrame:
    """``month``, ``vendor_id``, ``delivered_blocks`` and ``on_time_blocks`` of due meters."""
    good = lp_reads.where(
        day_keys_between("day_key", start, end) & (F.col("vee_flag") == "V") & (F.col("record_status") == 1)
        & F.col("block_no").between(0, BLOCKS_PER_DAY - 1))
    block_end = F.timestamp_add("MINUTE", (F.col("block_no") + 1) * 30, key_to_date("day_key").cast("timestamp_ntz"))
    on_time = F.coalesce(F.col("received_ts") <= F.timestamp_add("HOUR", F.lit(24), block_end), F.lit(False))
    blocks = good.groupBy("meter_id", "day_key", "block_no").agg(F.max(on_time).alias("on_time"))
    days = blocks.groupBy("meter_id", "day_key").agg(
        F.count("*").alias("delivered"), F.count_if("on_time").alias("on_time")).withColumn("day", key_to_date("day_key"))
    due = days.join(installed, "meter_id").where("day is not null and (installed is null or day > to_date(installed))")
    dated = attach_in_force(
        due.withColumn("midnight", F.col("day").cast("timestamp_ntz")), "midnight", periods, "begins", "meter_id", ["vendor_id"])
    return dated.groupBy(F.trunc("day", "month").alias("month"), "vendor_id").agg(
        F.sum("delivered").alias("delivered_blocks"), F.sum("on_time").alias("on_time_blocks"))


def vendor_service_level(meter_master: DataFrame, hes_vendor: DataFrame, lp_reads: DataFrame, start, end) -> DataFrame:
    """Per month and vendor: due half-hour blocks, those delivered, and those delivered within a day."""
    periods = vendor_periods(meter_master)
    installed = meter_master.groupBy("meter_id").agg(F.min("installed_ts").alias("installed"))
    both = due_blocks(periods, installed, start, end).join(
        delivered_blocks(lp_reads, periods, installed, start, end), ["month", "vendor_id"], "left")
    names = F.broadcast(hes_vendor.select("vendor_id", "vendor_name"))  # one row for each head-end supplier
    counts = ["expected_blocks", "delivered_blocks", "on_time_blocks"]
    totals = both.join(names, "vendor_id").groupBy("month", "vendor_name").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))
    share = {name: 100 * F.col(c) / F.col("expected_blocks") for name, c in (("delivered_pct", counts[1]), ("on_time_pct", counts[2]))}
    return totals.withColumns(share)


# -- reference SQL (DuckDB): day by day ---------------------------------------------------------

VENDOR_SERVICE_LEVEL_SQL = """
WITH r AS (
  SELECT meter_id, updated_ts, vendor_id FROM meter_master
  QUALIFY row_number() OVER (PARTITION BY meter_id, updated_ts ORDER BY vendor_id NULLS LAST, meter_kind NULLS LAST) = 1
), m AS (SELECT meter_id, min(installed_ts) AS installed FROM meter_master GROUP BY 1),
due AS (
  SELECT m.meter_id, CAST(d.day AS DATE) AS day FROM m, generate_series(DATE '2024-12-22', DATE '2025-01-11', INTERVAL 1 DAY) d(day)
  WHERE installed IS NULL OR CAST(d.day AS DATE) > CAST(installed AS DATE)
), dated AS (
  SELECT due.meter_id, due.day, r.vendor_id FROM due JOIN r USING (meter_id)
  QUALIFY row_number() OVER (PARTITION BY due.meter_id, due.day
    ORDER BY coalesce(r.updated_ts <= due.day, true) DESC,
             CASE WHEN coalesce(r.updated_ts <= due.day, true) THEN r.updated_ts END DESC NULLS LAST, r.updated_ts) = 1
), b AS (
  SELECT meter_id, day_key, block_no, max(coalesce(
    received_ts <= strptime(CAST(day_key AS VARCHAR), '%Y%m%d') + (block_no + 1) * INTERVAL 30 MINUTE + INTERVAL 24 HOUR, false)) AS on_time
  FROM lp_reads WHERE vee_flag = 'V' AND record_status = 1 AND block_no BETWEEN 0 AND 47 AND day_key BETWEEN 20241222 AND 20250111
  GROUP BY ALL
), d AS (
  SELECT meter_id, CAST(strptime(CAST(day_key AS VARCHAR), '%Y%m%d') AS DATE) AS day, count(*) AS n, count(*) FILTER (on_time) AS t
  FROM b GROUP BY ALL
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, vendor_name, 48 * count(*) AS expected_blocks,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS delivered_blocks, CAST(coalesce(sum(t), 0) AS BIGINT) AS on_time_blocks,
       100.0 * coalesce(sum(n), 0) / (48 * count(*)) AS delivered_pct, 100.0 * coalesce(sum(t), 0) / (48 * count(*)) AS on_time_pct
FROM dated JOIN hes_vendor USING (vendor_id) LEFT JOIN d USING (meter_id, day) GROUP BY 1, 2
"""
