"""Reports on validated meter readings.

``lp_reads`` holds half-hourly block readings and ``ed_reads`` daily register
readings.  ``vee_flag`` says which side of validation a row came from: ``V``
accepted, ``I`` rejected.  Both tables hold re-sent and repeated readings; a
reading is *active* when ``record_status`` is 1.

Deduplication keeps, per key, the accepted reading before a rejected one and
then the earliest arrival.  It is an aggregation, not a ranking of each key's rows
(``gridspark.operators.best``), so a meter that replays its data is reduced on
the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.dates import as_date, day_key, day_keys_between, key_of, key_to_date
from gridspark.operators.best import asc_nulls_last, best_per_key
from gridspark.operators.vendors import first_vendor_name, registry_vendor_pairs

BLOCKS_PER_DAY = 48
ACCEPTED, REJECTED = "V", "I"


def _flag_rank() -> Column:
    return F.when(F.col("vee_flag") == ACCEPTED, 0).when(F.col("vee_flag") == REJECTED, 1).otherwise(2)


def _accepted_active() -> Column:
    return (F.col("vee_flag") == ACCEPTED) & (F.col("record_status") == 1)


def _valid_block() -> Column:
    return F.col("block_no").between(0, BLOCKS_PER_DAY - 1)


def best_block_reads(lp_reads: DataFrame) -> DataFrame:
    """One reading per meter, day and block (NULL blocks one group): accepted first, earliest arrival."""
    active = lp_reads.where((F.col("record_status") == 1) & F.col("day_key").isNotNull())
    return best_per_key(
        active,
        ["meter_id", "day_key", "block_no"],
        [_flag_rank(), *asc_nulls_last("received_ts")],
        ["vee_flag", "received_ts", "kwh_import"],
    ).select("meter_id", "day_key", "block_no", "vee_flag", "received_ts", "kwh_import")


def best_daily_reads(ed_reads: DataFrame) -> DataFrame:
    """One register reading per meter and bill date: accepted first, earliest arrival."""
    active = ed_reads.where(F.col("record_status") == 1)
    return best_per_key(
        active,
        ["meter_id", "bill_date"],
        [_flag_rank(), *asc_nulls_last("received_ts")],
        ["vee_flag", "received_ts", "d_type", "kwh_cum"],
    ).select("meter_id", "bill_date", "vee_flag", "received_ts", "d_type", "kwh_cum")


def _validity_by_vendor(
    per_key: DataFrame, day_col: str, meter_master: DataFrame, hes_vendor: DataFrame
) -> DataFrame:
    """Count kept readings per day and vendor.

    ``per_key`` has one row per reading key with ``rank`` 0 (accepted) or 1
    (rejected).  Ranking the readings with the vendor name as the last tie
    breaker always pairs the winner with the meter's least vendor name, so the
    vendor is attached after deduplication, to one row per meter.
    """
    per_meter = per_key.groupBy(day_col, "meter_id").agg(
        F.count_if(F.col("rank") == 0).alias("v"),
        F.count_if(F.col("rank") == 1).alias("i"),
    )
    vendor = first_vendor_name(meter_master, hes_vendor)
    return (
        per_meter.join(vendor, "meter_id")
        .groupBy(F.col(day_col).alias("day_key"), "vendor_name")
        .agg(
            F.count(F.lit(1)).alias("meters"),
            F.sum("v").cast("long").alias("valid"),
            F.sum("i").cast("long").alias("invalid"),
        )
    )


def _block_ranks(lp_reads: DataFrame, key_filter: Column) -> DataFrame:
    rows = lp_reads.where(key_filter & (F.col("record_status") == 1))
    return rows.groupBy("day_key", "meter_id", "block_no").agg(F.min(_flag_rank()).alias("rank"))


def _daily_ranks(ed_reads: DataFrame, key_filter: Column) -> DataFrame:
    rows = ed_reads.where(key_filter & (F.col("record_status") == 1))
    return rows.groupBy("bill_date", "meter_id").agg(F.min(_flag_rank()).alias("rank"))


def block_validity_by_vendor(lp_reads: DataFrame, meter_master: DataFrame, hes_vendor: DataFrame, day) -> DataFrame:
    """For one day: meters, accepted and rejected blocks per vendor, one reading per block."""
    ranks = _block_ranks(lp_reads, F.col("day_key") == key_of(day))
    return _validity_by_vendor(ranks, "day_key", meter_master, hes_vendor).orderBy(F.asc_nulls_last("vendor_name"))


def block_validity_by_vendor_range(
    lp_reads: DataFrame, meter_master: DataFrame, hes_vendor: DataFrame, start, end
) -> DataFrame:
    """Block validity per vendor for every day of a range."""
    ranks = _block_ranks(lp_reads, day_keys_between("day_key", start, end))
    return _validity_by_vendor(ranks, "day_key", meter_master, hes_vendor)


def daily_validity_by_vendor(ed_reads: DataFrame, meter_master: DataFrame, hes_vendor: DataFrame, day) -> DataFrame:
    """For one day: meters with an accepted, or only a rejected, daily reading per vendor."""
    ranks = _daily_ranks(ed_reads, F.col("bill_date") == key_of(day))
    return _validity_by_vendor(ranks, "bill_date", meter_master, hes_vendor).orderBy(F.asc_nulls_last("vendor_name"))


def daily_validity_by_vendor_range(
    ed_reads: DataFrame, meter_master: DataFrame, hes_vendor: DataFrame, start, end
) -> DataFrame:
    """Daily-reading validity per vendor for every bill date of a range."""
    ranks = _daily_ranks(ed_reads, day_keys_between("bill_date", start, end))
    return _validity_by_vendor(ranks, "bill_date", meter_master, hes_vendor)


def _blocks_present(lp_reads: DataFrame, start, end) -> DataFrame:
    """Per accepted meter-day in range: distinct blocks 0-47 present (0 if only NULL or odd blocks)."""
    rows = lp_reads.where(_accepted_active() & day_keys_between("day_key", start, end))
    return rows.groupBy("day_key", "meter_id").agg(
        F.count_distinct(F.when(_valid_block(), F.col("block_no"))).cast("int").alias("blocks_present"))


def block_completeness_by_vendor(
    lp_reads: DataFrame, meter_master: DataFrame, hes_vendor: DataFrame, start, end
) -> DataFrame:
    """Per day and vendor: reporting meters and how many sent all 48 accepted blocks."""
    present = _blocks_present(lp_reads, start, end)
    return (
        present.join(registry_vendor_pairs(meter_master, hes_vendor), "meter_id")
        .groupBy("day_key", "vendor_name")
        .agg(
            F.count(F.lit(1)).alias("meters"),
            F.count_if(F.col("blocks_present") == BLOCKS_PER_DAY).alias("complete_meters"),
        )
        .withColumn("incomplete_meters", F.col("meters") - F.col("complete_meters"))
    )


def meter_missing_blocks(lp_reads: DataFrame, start, end) -> DataFrame:
    """Meter-days with some but not all 48 accepted blocks, and how many are missing."""
    present = _blocks_present(lp_reads, start, end)
    return present.where(F.col("blocks_present") < BLOCKS_PER_DAY).select(
        "meter_id", "day_key", "blocks_present",
        (F.lit(BLOCKS_PER_DAY) - F.col("blocks_present")).cast("int").alias("blocks_missing"),
    )


def vendor_daily_scorecard(
    meter_master: DataFrame, hes_vendor: DataFrame, lp_reads: DataFrame, ed_reads: DataFrame, start, end
) -> DataFrame:
    """Per day and vendor: registered meters, reporting meters, complete meters, daily readers.

    Registered counts are running totals of first installation days, so no
    calendar-by-meter product is ever built.
    """
    s, e = as_date(start), as_date(end)
    vendors = F.broadcast(hes_vendor.select("vendor_id", "vendor_name"))
    pairs = (
        meter_master.where(F.col("meter_id").isNotNull())
        .join(vendors, "vendor_id")
        .groupBy("meter_id", "vendor_name")
        .agg(F.min("installed_ts").alias("installed_ts"))
    )
    vendor_names = pairs.select("vendor_name").distinct()
    # A pair counts from the day its earliest installation falls on (or the range start).
    first_day = F.greatest(F.to_date("installed_ts"), F.lit(s))
    new_per_day = (
        pairs.where(F.col("installed_ts").isNotNull() & (F.to_date("installed_ts") <= F.lit(e)))
        .groupBy(first_day.alias("day"), "vendor_name")
        .agg(F.count(F.lit(1)).alias("new"))
    )
    # Every vendor on every day of the range, generated per vendor (no join).
    grid = vendor_names.select(
        "vendor_name", F.explode(F.sequence(F.lit(s), F.lit(e))).alias("day")
    ).where(F.lit(s <= e))
    running = Window.partitionBy("vendor_name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    registered = (
        grid.join(new_per_day, ["day", "vendor_name"], "left")
        .withColumn("registered_meters", F.sum(F.coalesce(F.col("new"), F.lit(0))).over(running))
        .select(day_key("day").alias("day_key"), "vendor_name", "registered_meters")
    )

    names = registry_vendor_pairs(meter_master, hes_vendor)
    lp = _blocks_present(lp_reads, s, e)
    by_meter_lp = lp.select("day_key", "meter_id", (F.col("blocks_present") == BLOCKS_PER_DAY).alias("complete"))
    lp_counts = (
        by_meter_lp.join(names, "meter_id")
        .groupBy("day_key", "vendor_name")
        .agg(F.count(F.lit(1)).alias("reporting_meters"), F.count_if("complete").alias("complete_meters"))
    )
    ed = (
        ed_reads.where(_accepted_active() & day_keys_between("bill_date", s, e))
        .select(F.col("bill_date").alias("day_key"), "meter_id").distinct()
    )
    ed_counts = (
        ed.join(names, "meter_id")
        .groupBy("day_key", "vendor_name").agg(F.count(F.lit(1)).alias("daily_read_meters"))
    )
    out = registered.join(lp_counts, ["day_key", "vendor_name"], "left").join(ed_counts, ["day_key", "vendor_name"], "left")
    return out.select(
        "day_key", "vendor_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["registered_meters", "reporting_meters", "complete_meters", "daily_read_meters"]],
    )


def _block_end() -> Column:
    midnight = key_to_date("day_key").cast("timestamp_ntz")
    return F.timestamp_add("MINUTE", (F.col("block_no") + 1) * 30, midnight)


def late_block_reads_by_vendor(
    lp_reads: DataFrame, meter_master: DataFrame, hes_vendor: DataFrame, start, end
) -> DataFrame:
    """Per day and vendor: block readings, and those arriving over 24 hours after the block ended.

    Rows are counted per meter and day before the vendor join.
    """
    rows = lp_reads.where(
        day_keys_between("day_key", start, end) & _valid_block() & F.col("received_ts").isNotNull()
    )
    late = F.col("received_ts") > F.timestamp_add("HOUR", F.lit(24), _block_end())
    per_meter = rows.groupBy("day_key", "meter_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"))
    return (
        per_meter.join(registry_vendor_pairs(meter_master, hes_vendor), "meter_id")
        .groupBy("day_key", "vendor_name")
        .agg(F.sum("n").cast("long").alias("read_rows"), F.sum("late").cast("long").alias("late_rows"))
    )


def duplicate_block_reads(lp_reads: DataFrame, start, end) -> DataFrame:
    """Per day: block readings, distinct meter-block keys, and the surplus beyond one per key."""
    per_key = (
        lp_reads.where(day_keys_between("day_key", start, end))
        .groupBy("day_key", "meter_id", "block_no").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_key.groupBy("day_key")
        .agg(F.sum("n").cast("long").alias("read_rows"), F.count(F.lit(1)).alias("block_keys"))
        .withColumn("extra_rows", F.col("read_rows") - F.col("block_keys"))
    )


def top_resending_meters(lp_reads: DataFrame, start, end, k: int = 10) -> DataFrame:
    """The ``k`` meters with the most surplus block readings (ties by meter id)."""
    per_key = (
        lp_reads.where(day_keys_between("day_key", start, end))
        .groupBy("meter_id", "day_key", "block_no").agg(F.count(F.lit(1)).alias("n"))
    )
    per_meter = per_key.groupBy("meter_id").agg(
        F.sum("n").cast("long").alias("read_rows"), F.count(F.lit(1)).alias("keys"))
    ranked = per_meter.select(
        "meter_id", "read_rows", (F.col("read_rows") - F.col("keys")).alias("extra_rows"))
    # A top-k: each partition keeps its best k before the final merge.
    top = ranked.orderBy(F.desc("extra_rows"), F.asc_nulls_last("meter_id")).limit(k)
    w = Window.orderBy(F.desc("extra_rows"), F.asc_nulls_last("meter_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "meter_id", "read_rows", "extra_rows")


def implausible_block_energy(lp_reads: DataFrame, start, end) -> DataFrame:
    """Per day and flag: readings with missing, negative or extreme (>= 10000 kWh) energy."""
    rows = lp_reads.where(day_keys_between("day_key", start, end))
    kwh = F.col("kwh_import")
    return rows.groupBy("day_key", "vee_flag").agg(
        F.count(F.lit(1)).alias("read_rows"),
        F.count_if(kwh.isNull()).alias("null_energy"),
        F.count_if(kwh < 0).alias("negative_energy"),
        F.count_if(kwh >= 10000).alias("extreme_energy"),
    )


def meter_activity_summary(lp_reads: DataFrame) -> DataFrame:
    """Per meter: first and last day seen, days with accepted data, and rows sent."""
    rows = lp_reads.where(F.col("day_key").isNotNull())
    return rows.groupBy("meter_id").agg(
        F.min("day_key").alias("first_day_key"),
        F.max("day_key").alias("last_day_key"),
        F.count_distinct(F.when(_accepted_active(), F.col("day_key"))).alias("accepted_days"),
        F.count(F.lit(1)).alias("read_rows"),
    )


def silent_registered_meters(meter_master: DataFrame, lp_reads: DataFrame, day) -> DataFrame:
    """Meters installed by the end of ``day`` that sent no block reading of any kind that day."""
    d = as_date(day)
    installed = F.col("installed_ts") < F.lit(d + dt.timedelta(days=1)).cast("timestamp_ntz")
    candidates = meter_master.where(F.col("meter_id").isNotNull() & installed).select("meter_id").distinct()
    sent = lp_reads.where(F.col("day_key") == key_of(d)).select("meter_id").distinct()
    return candidates.join(sent, "meter_id", "left_anti")


def unregistered_meter_reads(lp_reads: DataFrame, meter_master: DataFrame, start, end) -> DataFrame:
    """Meters sending block readings in range that the registry does not list."""
    per_meter = (
        lp_reads.where(day_keys_between("day_key", start, end))
        .groupBy("meter_id")
        .agg(F.count(F.lit(1)).alias("read_rows"), F.min("day_key").alias("first_day_key"),
             F.max("day_key").alias("last_day_key"))
    )
    registered = meter_master.select("meter_id").where(F.col("meter_id").isNotNull()).distinct()
    return per_meter.join(registered, "meter_id", "left_anti")


def approx_daily_reporting_meters(
    lp_reads: DataFrame, meter_master: DataFrame, hes_vendor: DataFrame, start, end, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct meters with accepted blocks per day and vendor (HyperLogLog++).

    Readings go straight into a mergeable sketch for each day and vendor, so only
    fixed-size sketches cross the shuffle, however often a meter repeats.  With a 1% relative standard deviation, a 5% error is five
    standard deviations away.
    """
    rows = lp_reads.where(_accepted_active() & day_keys_between("day_key", start, end)).select(
        "day_key", "meter_id")
    return (
        rows.join(registry_vendor_pairs(meter_master, hes_vendor), "meter_id")
        .groupBy("day_key", "vendor_name")
        .agg(F.approx_count_distinct("meter_id", rsd).cast("double").alias("meters_estimate"))
    )


def reporting_meter_sketches(
    lp_reads: DataFrame, meter_master: DataFrame, hes_vendor: DataFrame, start, end, lg_k: int = 14
) -> DataFrame:
    """Per day and vendor: a mergeable HyperLogLog sketch of the meters with accepted blocks.

    Stored once per day, the sketches answer distinct-meter questions over any
    longer range (a week, a quarter) by union, without reading the readings
    again: see ``meters_over_range``.  ``lg_k`` 14 gives about 0.8% error.
    """
    rows = lp_reads.where(_accepted_active() & day_keys_between("day_key", start, end)).select(
        "day_key", "meter_id")
    return (
        rows.join(registry_vendor_pairs(meter_master, hes_vendor), "meter_id")
        .groupBy("day_key", "vendor_name")
        .agg(F.hll_sketch_agg("meter_id", lg_k).alias("sketch"))
    )


def meters_over_range(sketches: DataFrame, start, end) -> DataFrame:
    """Estimated distinct meters per vendor over the days of ``[start, end]``, from day sketches."""
    return (
        sketches.where(day_keys_between("day_key", start, end))
        .groupBy("vendor_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("meters_estimate"))
    )


def approx_arrival_latency_quantiles(
    lp_reads: DataFrame, meter_master: DataFrame, hes_vendor: DataFrame, start, end, accuracy: int = 10_000
) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile minutes from block end to arrival, per vendor.

    ``percentile_approx`` keeps a mergeable sketch per vendor; with the default
    accuracy the rank error is at most 0.01% of the group.
    """
    rows = lp_reads.where(
        _accepted_active() & day_keys_between("day_key", start, end) & _valid_block()
        & F.col("received_ts").isNotNull()
    ).select(
        "meter_id",
        (F.timestamp_diff("MICROSECOND", _block_end(), F.col("received_ts")) / F.lit(60_000_000.0)).alias("delay"),
    )
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.join(registry_vendor_pairs(meter_master, hes_vendor), "meter_id")
        .groupBy("vendor_name")
        .agg(F.count(F.lit(1)).alias("reads"), q.alias("q"))
        .select("vendor_name", "reads", F.col("q")[0].alias("p50_minutes"),
                F.col("q")[1].alias("p90_minutes"), F.col("q")[2].alias("p99_minutes"))
    )


def meter_silence_runs(meter_master: DataFrame, ed_reads: DataFrame, start, end) -> DataFrame:
    """Per registered meter: the longest run of days in range without an accepted daily reading."""
    from gridspark.operators.runs import longest_absence

    meters = meter_master.where(F.col("meter_id").isNotNull()).select("meter_id")
    present = ed_reads.where(_accepted_active() & day_keys_between("bill_date", start, end)).select(
        "meter_id", key_to_date("bill_date").alias("day"))
    return longest_absence(meters, present, "meter_id", start, end, "longest_silence_days", "silence_start")



# -- reference SQL (DuckDB), each for the report's default parameters --------------------
# Plain restatements of the rules: pair every reading with every registry row,
# rank, then count.  The plans above reach the same answer with less data moved.

_FLAG_RANK = "CASE vee_flag WHEN 'V' THEN 0 WHEN 'I' THEN 1 ELSE 2 END"

BEST_BLOCK_READS_SQL = f"""
SELECT meter_id, day_key, block_no, vee_flag, received_ts, kwh_import
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY meter_id, day_key, block_no
    ORDER BY {_FLAG_RANK}, received_ts NULLS LAST, kwh_import NULLS FIRST) AS rn
  FROM lp_reads WHERE record_status = 1 AND day_key IS NOT NULL)
WHERE rn = 1
"""

BEST_DAILY_READS_SQL = f"""
SELECT meter_id, bill_date, vee_flag, received_ts, d_type, kwh_cum
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY meter_id, bill_date
    ORDER BY {_FLAG_RANK}, received_ts NULLS LAST, d_type NULLS FIRST, kwh_cum NULLS FIRST) AS rn
  FROM ed_reads WHERE record_status = 1)
WHERE rn = 1
"""


def _validity_sql(table: str, key: str, where: str, partition: str, order: bool) -> str:
    block = ", r.block_no" if table == "lp_reads" else ""
    return f"""
WITH paired AS (
  SELECT r.{key} AS day_key, r.meter_id{block}, r.vee_flag, r.received_ts, v.vendor_name
  FROM {table} r
  JOIN meter_master m ON m.meter_id = r.meter_id
  JOIN hes_vendor v ON v.vendor_id = m.vendor_id
  WHERE r.record_status = 1 AND {where}
), kept AS (
  SELECT *, row_number() OVER (
    PARTITION BY {partition}
    ORDER BY {_FLAG_RANK}, received_ts NULLS LAST, vendor_name NULLS LAST) AS rn
  FROM paired
)
SELECT CAST(day_key AS INTEGER) AS day_key, vendor_name, count(DISTINCT meter_id) AS meters,
       count(*) FILTER (WHERE vee_flag = 'V') AS valid, count(*) FILTER (WHERE vee_flag = 'I') AS invalid
FROM kept WHERE rn = 1
GROUP BY day_key, vendor_name
{"ORDER BY vendor_name NULLS LAST" if order else ""}
"""


BLOCK_VALIDITY_BY_VENDOR_SQL = _validity_sql(
    "lp_reads", "day_key", "r.day_key = 20250101", "meter_id, block_no", True)
BLOCK_VALIDITY_BY_VENDOR_RANGE_SQL = _validity_sql(
    "lp_reads", "day_key", "r.day_key BETWEEN 20241229 AND 20250104", "day_key, meter_id, block_no", False)
DAILY_VALIDITY_BY_VENDOR_SQL = _validity_sql(
    "ed_reads", "bill_date", "r.bill_date = 20250101", "meter_id", True)
DAILY_VALIDITY_BY_VENDOR_RANGE_SQL = _validity_sql(
    "ed_reads", "bill_date", "r.bill_date BETWEEN 20241229 AND 20250104", "day_key, meter_id", False)

_NAMES = """names AS (
  SELECT DISTINCT m.meter_id, v.vendor_name
  FROM meter_master m JOIN hes_vendor v ON v.vendor_id = m.vendor_id)"""

BLOCK_COMPLETENESS_BY_VENDOR_SQL = f"""
WITH {_NAMES}, present AS (
  SELECT day_key, meter_id, count(DISTINCT block_no) FILTER (WHERE block_no BETWEEN 0 AND 47) AS blocks
  FROM lp_reads
  WHERE vee_flag = 'V' AND record_status = 1 AND day_key BETWEEN 20241229 AND 20250104
  GROUP BY day_key, meter_id)
SELECT p.day_key, n.vendor_name, count(*) AS meters,
       count(*) FILTER (WHERE p.blocks = 48) AS complete_meters,
       count(*) FILTER (WHERE p.blocks < 48) AS incomplete_meters
FROM present p JOIN names n ON n.meter_id = p.meter_id
GROUP BY ALL
"""

METER_MISSING_BLOCKS_SQL = """
SELECT meter_id, day_key, CAST(blocks AS INTEGER) AS blocks_present, CAST(48 - blocks AS INTEGER) AS blocks_missing
FROM (
  SELECT meter_id, day_key, count(DISTINCT block_no) FILTER (WHERE block_no BETWEEN 0 AND 47) AS blocks
  FROM lp_reads
  WHERE vee_flag = 'V' AND record_status = 1 AND day_key BETWEEN 20241229 AND 20250104
  GROUP BY meter_id, day_key)
WHERE blocks < 48
"""

VENDOR_DAILY_SCORECARD_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT m.meter_id, v.vendor_name, m.installed_ts
  FROM meter_master m JOIN hes_vendor v ON v.vendor_id = m.vendor_id
  WHERE m.meter_id IS NOT NULL
), {_NAMES}, days AS (
  SELECT CAST(d AS DATE) AS day
  FROM unnest(generate_series(TIMESTAMP '2024-12-29', TIMESTAMP '2025-01-04', INTERVAL 1 DAY)) t(d)
), grid AS (
  SELECT days.day, CAST(strftime(days.day, '%Y%m%d') AS INTEGER) AS day_key, v.vendor_name
  FROM days, (SELECT DISTINCT vendor_name FROM pairs) v
), lp AS (
  SELECT day_key, meter_id, count(DISTINCT block_no) FILTER (WHERE block_no BETWEEN 0 AND 47) AS blocks
  FROM lp_reads WHERE vee_flag = 'V' AND record_status = 1 GROUP BY day_key, meter_id
), ed AS (
  SELECT DISTINCT bill_date AS day_key, meter_id FROM ed_reads WHERE vee_flag = 'V' AND record_status = 1
)
SELECT g.day_key, g.vendor_name,
  (SELECT count(DISTINCT p.meter_id) FROM pairs p
    WHERE p.vendor_name = g.vendor_name AND p.installed_ts < CAST(g.day + 1 AS TIMESTAMP)) AS registered_meters,
  (SELECT count(*) FROM lp JOIN names n USING (meter_id)
    WHERE lp.day_key = g.day_key AND n.vendor_name = g.vendor_name) AS reporting_meters,
  (SELECT count(*) FROM lp JOIN names n USING (meter_id)
    WHERE lp.day_key = g.day_key AND n.vendor_name = g.vendor_name AND lp.blocks = 48) AS complete_meters,
  (SELECT count(*) FROM ed JOIN names n USING (meter_id)
    WHERE ed.day_key = g.day_key AND n.vendor_name = g.vendor_name) AS daily_read_meters
FROM grid g
"""

LATE_BLOCK_READS_BY_VENDOR_SQL = f"""
WITH {_NAMES}, rows AS (
  SELECT meter_id, day_key,
         received_ts > CAST(strptime(CAST(day_key AS VARCHAR), '%Y%m%d') AS TIMESTAMP)
                       + to_minutes(CAST((block_no + 1) * 30 AS BIGINT)) + INTERVAL 24 HOUR AS late
  FROM lp_reads
  WHERE day_key BETWEEN 20241229 AND 20250104 AND block_no BETWEEN 0 AND 47 AND received_ts IS NOT NULL
)
SELECT r.day_key, n.vendor_name, count(*) AS read_rows, count(*) FILTER (WHERE r.late) AS late_rows
FROM rows r JOIN names n ON n.meter_id = r.meter_id
GROUP BY ALL
"""

DUPLICATE_BLOCK_READS_SQL = """
SELECT day_key, count(*) AS read_rows, count(DISTINCT (meter_id, block_no)) AS block_keys,
       count(*) - count(DISTINCT (meter_id, block_no)) AS extra_rows
FROM lp_reads
WHERE day_key BETWEEN 20241229 AND 20250104
GROUP BY day_key
"""

TOP_RESENDING_METERS_SQL = """
WITH per_meter AS (
  SELECT meter_id, count(*) AS read_rows, count(*) - count(DISTINCT (day_key, block_no)) AS extra_rows
  FROM lp_reads WHERE day_key BETWEEN 20241229 AND 20250104
  GROUP BY meter_id
)
SELECT CAST(row_number() OVER (ORDER BY extra_rows DESC, meter_id) AS INTEGER) AS rank,
       meter_id, read_rows, extra_rows
FROM per_meter
ORDER BY extra_rows DESC, meter_id
LIMIT 10
"""

IMPLAUSIBLE_BLOCK_ENERGY_SQL = """
SELECT day_key, vee_flag, count(*) AS read_rows,
       count(*) FILTER (WHERE kwh_import IS NULL) AS null_energy,
       count(*) FILTER (WHERE kwh_import < 0) AS negative_energy,
       count(*) FILTER (WHERE kwh_import >= 10000) AS extreme_energy
FROM lp_reads WHERE day_key BETWEEN 20241229 AND 20250104
GROUP BY ALL
"""

METER_ACTIVITY_SUMMARY_SQL = """
SELECT meter_id, min(day_key) AS first_day_key, max(day_key) AS last_day_key,
       count(DISTINCT day_key) FILTER (WHERE vee_flag = 'V' AND record_status = 1) AS accepted_days,
       count(*) AS read_rows
FROM lp_reads WHERE day_key IS NOT NULL
GROUP BY meter_id
"""

SILENT_REGISTERED_METERS_SQL = """
SELECT DISTINCT meter_id FROM meter_master m
WHERE meter_id IS NOT NULL AND installed_ts < TIMESTAMP '2025-01-02 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM lp_reads r WHERE r.meter_id = m.meter_id AND r.day_key = 20250101)
"""

UNREGISTERED_METER_READS_SQL = """
SELECT meter_id, count(*) AS read_rows, min(day_key) AS first_day_key, max(day_key) AS last_day_key
FROM lp_reads r
WHERE day_key BETWEEN 20241229 AND 20250104
  AND NOT EXISTS (SELECT 1 FROM meter_master m WHERE m.meter_id = r.meter_id)
GROUP BY meter_id
"""

METER_SILENCE_RUNS_SQL = """
WITH meters AS (SELECT DISTINCT meter_id FROM meter_master WHERE meter_id IS NOT NULL),
days AS (
  SELECT CAST(d AS DATE) AS day
  FROM unnest(generate_series(TIMESTAMP '2024-12-22', TIMESTAMP '2025-01-11', INTERVAL 1 DAY)) t(d)
), silent AS (
  SELECT m.meter_id, d.day
  FROM meters m, days d
  WHERE NOT EXISTS (
    SELECT 1 FROM ed_reads e
    WHERE e.meter_id = m.meter_id AND e.vee_flag = 'V' AND e.record_status = 1
      AND e.bill_date = CAST(strftime(d.day, '%Y%m%d') AS INTEGER))
), islands AS (
  SELECT meter_id, day,
         day - CAST(row_number() OVER (PARTITION BY meter_id ORDER BY day) AS INTEGER) AS grp
  FROM silent
), runs AS (
  SELECT meter_id, min(day) AS run_start, count(*) AS len FROM islands GROUP BY meter_id, grp
), best AS (
  SELECT meter_id, run_start, len,
         row_number() OVER (PARTITION BY meter_id ORDER BY len DESC, run_start) AS rn
  FROM runs
)
SELECT m.meter_id, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_silence_days, b.run_start AS silence_start
FROM meters m LEFT JOIN best b ON b.meter_id = m.meter_id AND b.rn = 1
"""
