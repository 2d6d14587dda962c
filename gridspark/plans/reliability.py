"""Supply reliability per feeder, and consumption around tamper events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.dates import as_date, day_start, key_to_date, on_days
from gridspark.operators.best import asc_nulls_last, best_per_key
from gridspark.operators.hierarchy import feeder_above
from gridspark.operators.joins import broadcast_if_small
from gridspark.plans.events import POWER_OUTAGE_PERIODS_SQL, power_outage_periods
from gridspark.plans.feeders import HIERARCHY_FEEDER_OF_METER_SQL
from gridspark.plans.readings import BLOCKS_PER_DAY

COVER_OPENED, MAGNETIC_INFLUENCE = 201, 305
#: Half-hour energy from here on is a fault of the meter, not consumption.
IMPLAUSIBLE_KWH = 10000
#: Days compared on either side of a tamper event.
WEEK = 7


def feeder_consumers(network_hierarchy: DataFrame) -> DataFrame:
    """``feeder_code`` and ``meter_id`` of the consumers below each feeder, once each."""
    placed = feeder_above(network_hierarchy.where(F.col("record_status") == 1))
    return placed.where((F.col("element_type") == "C") & F.col("feeder_code").isNotNull()).select("feeder_code", "meter_id").distinct()


def feeder_reliability_indices(meter_event_log: DataFrame, network_hierarchy: DataFrame, start, end) -> DataFrame:
    """How often (SAIFI) and how long (SAIDI, CAIDI) each feeder's consumers were without power from ``start`` to ``end``.

    An outage counts as an interruption in the period in which it begins, and with the minutes
    that lie within the period; one that has not ended lasts to the period's end.
    """
    low, high = day_start(start), day_start(as_date(end) + dt.timedelta(days=1))
    begins, ends = F.greatest("outage_start", low), F.least(F.coalesce("outage_end", high), high)
    outages = power_outage_periods(meter_event_log).where((F.col("outage_start") < high) & (ends >= low))
    # Reduced to a row for each meter before the join, so a meter that fails without end weighs no more than others.
    meters = outages.groupBy("meter_id").agg(
        F.count_if(on_days("outage_start", start, end)).alias("interruptions"),
        F.sum(F.timestamp_diff("MICROSECOND", begins, ends)).alias("microseconds"))
    return feeder_consumers(network_hierarchy).join(meters, "meter_id", "left").groupBy("feeder_code").agg(
        F.count("*").alias("consumers"),
        F.coalesce(F.sum("interruptions"), F.lit(0)).alias("interruptions"),
        (F.coalesce(F.sum("microseconds"), F.lit(0)) / F.lit(60e6)).alias("outage_minutes"),
    ).withColumns({
        "saifi": F.col("interruptions") / F.col("consumers"),
        "saidi_minutes": F.col("outage_minutes") / F.col("consumers"),
        "caidi_minutes": F.try_divide("outage_minutes", "interruptions"),
    })


def tamper_consumption_change(meter_event_log: DataFrame, lp_reads: DataFrame) -> DataFrame:
    """Daily energy in the week before each day with tamper events against the week after, per meter."""
    tampers = meter_event_log.where(
        F.col("event_code").isin(COVER_OPENED, MAGNETIC_INFLUENCE) & F.col("meter_id").isNotNull() & F.col("event_ts").isNotNull()
    ).groupBy("meter_id", F.to_date("event_ts").alias("tamper_day")).agg(F.count_distinct("event_ts", "event_code").alias("events"))
    usable = lp_reads.where(
        (F.col("vee_flag") == "V") & (F.col("record_status") == 1) & F.col("block_no").between(0, BLOCKS_PER_DAY - 1)
        & (F.col("kwh_import") >= 0) & (F.col("kwh_import") < IMPLAUSIBLE_KWH))
    suspects = broadcast_if_small(tampers.select("meter_id").distinct())
    blocks = best_per_key(
        usable.join(suspects, "meter_id", "left_semi"), ["meter_id", "day_key", "block_no"],
        asc_nulls_last("received_ts"), ["kwh_import"])
    days = blocks.groupBy("meter_id", key_to_date("day_key").alias("day")).agg(F.sum("kwh_import").alias("kwh"), F.count("*").alias("blocks"))
    offsets = F.array(*(F.lit(n) for n in range(-WEEK, WEEK + 1) if n))
    around = tampers.withColumn("offset", F.explode(offsets)).withColumn("day", F.date_add("tamper_day", F.col("offset")))

    def daily(side):
        return BLOCKS_PER_DAY * F.sum(F.when(side, F.col("kwh"))) / F.sum(F.when(side, F.col("blocks")))

    change = 100 * (F.col("kwh_after") - F.col("kwh_before"))
    return around.join(days, ["meter_id", "day"], "left").groupBy("meter_id", "tamper_day").agg(
        F.first("events").alias("events"), daily(F.col("offset") < 0).alias("kwh_before"), daily(F.col("offset") > 0).alias("kwh_after"),
    ).withColumn("change_pct", F.try_divide(change, F.col("kwh_before")))


# -- reference SQL (DuckDB), each for the report's default parameters ---------------------------

FEEDER_RELIABILITY_INDICES_SQL = f"""
WITH h AS ({HIERARCHY_FEEDER_OF_METER_SQL}), o AS ({POWER_OUTAGE_PERIODS_SQL}), c AS (
  SELECT DISTINCT feeder_code, meter_id FROM h
  WHERE feeder_code IS NOT NULL AND element_id IN (SELECT element_id FROM network_hierarchy WHERE element_type = 'C')
), p AS (
  SELECT c.feeder_code, c.meter_id, o.outage_start AS s, coalesce(o.outage_end, TIMESTAMP '2025-01-12') AS e
  FROM c LEFT JOIN o USING (meter_id)
), f AS (
  SELECT feeder_code, count(DISTINCT meter_id) AS consumers,
         count(*) FILTER (s >= TIMESTAMP '2024-12-22' AND s < TIMESTAMP '2025-01-12') AS interruptions,
         coalesce(sum(date_diff('microsecond', greatest(s, TIMESTAMP '2024-12-22'), least(e, TIMESTAMP '2025-01-12')))
           FILTER (s < TIMESTAMP '2025-01-12' AND e > TIMESTAMP '2024-12-22'), 0) / 60000000.0 AS outage_minutes
  FROM p GROUP BY ALL
)
SELECT *, interruptions / consumers AS saifi, outage_minutes / consumers AS saidi_minutes,
       outage_minutes / nullif(interruptions, 0) AS caidi_minutes FROM f
"""

TAMPER_CONSUMPTION_CHANGE_SQL = """
WITH t AS (
  SELECT meter_id, CAST(event_ts AS DATE) AS tamper_day, count(DISTINCT (event_ts, event_code)) AS events
  FROM meter_event_log WHERE event_code IN (201, 305) AND meter_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
), b AS (
  SELECT meter_id, CAST(try_strptime(CAST(day_key AS VARCHAR), '%Y%m%d') AS DATE) AS day, kwh_import FROM lp_reads
  WHERE vee_flag = 'V' AND record_status = 1 AND block_no BETWEEN 0 AND 47 AND kwh_import >= 0 AND kwh_import < 10000
  QUALIFY row_number() OVER (PARTITION BY meter_id, day_key, block_no ORDER BY received_ts NULLS LAST, kwh_import) = 1
), w AS (
  SELECT t.*, 48 * (SELECT avg(kwh_import) FROM b WHERE b.meter_id = t.meter_id AND b.day >= tamper_day - 7 AND b.day < tamper_day) AS kwh_before,
         48 * (SELECT avg(kwh_import) FROM b WHERE b.meter_id = t.meter_id AND b.day > tamper_day AND b.day <= tamper_day + 7) AS kwh_after
  FROM t
)
SELECT *, 100 * (kwh_after - kwh_before) / nullif(kwh_before, 0) AS change_pct FROM w
"""
