"""Energy accounting over validated readings.

* ``feeder_energy_balance`` -- per feeder and day, the energy the feeder meter
  recorded against the energy of the transformer and consumer meters below it
  (found by walking the hierarchy upward).  The gap is technical and
  commercial loss, or missing data.
* ``register_vs_block_energy`` -- per meter and day, the advance of the daily
  register against the sum of that day's half-hour blocks.
* ``feeder_loss_outliers`` -- feeders and days whose loss between the feeder and its
  own transformers stands far above the week before.
* ``meter_kind_coverage`` -- per day and meter kind, registered meters against
  those that reported accepted blocks.

Readings are deduplicated first (``best_block_reads``), only accepted values
between 0 and 10000 kWh are summed, and everything is reduced to one row per
meter and day before any join.  Energy sums are rounded to six decimals, so
results do not depend on the order in which partial sums are combined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.dates import as_date, day_key, day_keys_between, key_to_date
from gridspark.operators.best import asc_nulls_last, best_per_key
from gridspark.operators.hierarchy import feeder_above
from gridspark.operators.joins import broadcast_if_small
from gridspark.plans.readings import best_block_reads, best_daily_reads
from gridspark.plans.registry import meter_registry_current

IMPLAUSIBLE_KWH = 10000.0
DIGITS = 6


def _kwh(col: Column) -> Column:
    return F.round(col, DIGITS)


def _accepted_block_energy(lp_reads: DataFrame, start, end) -> DataFrame:
    """Per meter and day: accepted block energy and the number of blocks it covers."""
    best = best_block_reads(lp_reads.where(day_keys_between("day_key", start, end)))
    ok = best.where(
        (F.col("vee_flag") == "V") & F.col("block_no").between(0, 47)
        & (F.col("kwh_import") >= 0) & (F.col("kwh_import") < IMPLAUSIBLE_KWH)
    )
    return ok.groupBy("day_key", "meter_id").agg(
        F.sum("kwh_import").alias("kwh"), F.count(F.lit(1)).alias("blocks"))


def metered_elements_by_feeder(network_hierarchy: DataFrame) -> DataFrame:
    """Distinct ``(meter_id, element_type, feeder_code)`` of active metered elements under a feeder."""
    placed = feeder_above(network_hierarchy.where(F.col("record_status") == 1))
    return placed.where(F.col("feeder_code").isNotNull()).select("meter_id", "element_type", "feeder_code").distinct()


def feeder_energy_balance(lp_reads: DataFrame, network_hierarchy: DataFrame, start, end) -> DataFrame:
    """Per feeder and day: feeder, transformer and consumer energy, and the feeder-to-transformer loss."""
    energy = _accepted_block_energy(lp_reads, start, end)
    placed = broadcast_if_small(metered_elements_by_feeder(network_hierarchy))
    joined = energy.join(placed, "meter_id")

    def total(kind: str) -> Column:
        return _kwh(F.sum(F.when(F.col("element_type") == kind, F.col("kwh")))).alias(f"{_NAMES[kind]}_kwh")

    out = joined.groupBy("feeder_code", "day_key").agg(
        total("F"), total("T"), total("C"),
        F.count_distinct(F.when(F.col("element_type") == "T", F.col("meter_id"))).alias("transformer_meters"),
        F.count_distinct(F.when(F.col("element_type") == "C", F.col("meter_id"))).alias("consumer_meters"),
    )
    loss = _kwh(F.col("feeder_kwh") - F.col("transformer_kwh"))
    return out.select(
        "feeder_code", "day_key", "feeder_kwh", "transformer_kwh", "consumer_kwh",
        "transformer_meters", "consumer_meters", loss.alias("loss_kwh"),
        F.when(F.col("feeder_kwh") > 0, F.round(loss / F.col("feeder_kwh") * 100, 3)).alias("loss_pct"),
    )


_NAMES = {"F": "feeder", "T": "transformer", "C": "consumer"}

#: Days before that make a feeder's usual loss, how many of them are needed, and percentage points above it that stand out.
USUAL_DAYS, LEAST_DAYS, FAR_ABOVE = 7, 3, 10


def feeder_loss_outliers(lp_reads: DataFrame, network_hierarchy: DataFrame, start, end) -> DataFrame:
    """Feeders and days whose feeder-to-transformer loss is at least ten points above its median of the week before.

    Transformers are those placed directly under the feeder.  Days before ``start``
    count for the usual loss.
    """
    s, e = as_date(start), as_date(end)
    readings = lp_reads.where(
        (F.col("vee_flag") == "V") & (F.col("record_status") == 1) & F.col("block_no").between(0, 47)
        & (F.col("kwh_import") >= 0) & (F.col("kwh_import") < IMPLAUSIBLE_KWH)
        & day_keys_between("day_key", s - dt.timedelta(days=USUAL_DAYS), e))
    listed = network_hierarchy.where((F.col("record_status") == 1) & F.col("meter_id").isNotNull())
    feeders = listed.where(F.col("element_type") == "F").select(F.col("element_code").alias("feeder_code"), "meter_id")
    transformers = (
        listed.where(F.col("element_type") == "T").select(F.col("parent_code").alias("feeder_code"), "meter_id")
        .join(feeders.select("feeder_code").distinct(), "feeder_code", "left_semi"))
    sides = broadcast_if_small(
        feeders.withColumn("side", F.lit("F")).unionByName(transformers.withColumn("side", F.lit("T"))).distinct())
    best = best_per_key(readings, ["meter_id", "day_key", "block_no"], asc_nulls_last("received_ts"), ["kwh_import"])
    energy = best.groupBy("meter_id", "day_key").agg(F.sum("kwh_import").alias("kwh"))

    def total(side: str) -> Column:
        return _kwh(F.sum(F.when(F.col("side") == side, F.col("kwh"))))

    losses = (
        energy.join(sides, "meter_id").groupBy("feeder_code", "day_key")
        .agg(total("F").alias("feeder_kwh"), total("T").alias("transformer_kwh"))
        .withColumn("day", key_to_date("day_key"))
        .where((F.col("feeder_kwh") > 0) & F.col("transformer_kwh").isNotNull() & F.col("day").isNotNull())
        .withColumn("loss_pct", 100 * (F.col("feeder_kwh") - F.col("transformer_kwh")) / F.col("feeder_kwh"))
    )
    week_before = Window.partitionBy("feeder_code").orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, -1)
    before, n = F.col("before"), F.size("before")  # at most one value for each day of the week
    middle = (F.get(before, F.floor((n - 1) / 2).cast("int")) + F.get(before, F.floor(n / 2).cast("int"))) / 2
    return (
        losses.withColumn("before", F.sort_array(F.collect_list("loss_pct").over(week_before)))
        .withColumn("usual_loss_pct", F.when(n >= LEAST_DAYS, middle))
        .where((F.col("day") >= F.lit(s)) & (F.col("loss_pct") - F.col("usual_loss_pct") >= FAR_ABOVE))
        .select("feeder_code", "day_key", "feeder_kwh", "transformer_kwh", "loss_pct", "usual_loss_pct")
    )


def register_vs_block_energy(lp_reads: DataFrame, ed_reads: DataFrame, start, end) -> DataFrame:
    """Per meter and day: register advance over the day against the sum of its accepted blocks.

    The register read at midnight starting day D+1 minus the one starting D is
    the energy of day D; both readings must be accepted.  Meter-days lacking
    either side are left out.
    """
    s, e = as_date(start), as_date(end)
    registers = best_daily_reads(
        ed_reads.where(day_keys_between("bill_date", s, e + dt.timedelta(days=1)))
    ).where((F.col("vee_flag") == "V") & F.col("kwh_cum").isNotNull()).select(
        "meter_id", key_to_date("bill_date").alias("day"), "kwh_cum")
    opening = registers.where(F.col("day") <= F.lit(e))
    closing = registers.select("meter_id", F.date_sub("day", 1).alias("day"), F.col("kwh_cum").alias("closing"))
    advance = opening.join(closing, ["meter_id", "day"]).select(
        "meter_id", day_key("day").alias("day_key"), (F.col("closing") - F.col("kwh_cum")).alias("register_kwh"))
    blocks = _accepted_block_energy(lp_reads, s, e)
    return advance.join(blocks, ["meter_id", "day_key"]).select(
        "meter_id", "day_key",
        _kwh(F.col("register_kwh")).alias("register_kwh"),
        _kwh(F.col("kwh")).alias("block_kwh"),
        F.col("blocks").cast("int").alias("blocks"),
        _kwh(F.col("register_kwh") - F.col("kwh")).alias("difference_kwh"),
    )


def meter_kind_coverage(meter_master: DataFrame, lp_reads: DataFrame, start, end) -> DataFrame:
    """Per day and meter kind (current registration): registered and reporting meters."""
    s, e = as_date(start), as_date(end)
    current = meter_registry_current(meter_master).where(F.col("meter_id").isNotNull())
    kinds = current.select("meter_kind").distinct()
    first_day = F.greatest(F.to_date("installed_ts"), F.lit(s))
    arrivals = (
        current.where(F.col("installed_ts").isNotNull() & (F.to_date("installed_ts") <= F.lit(e)))
        .groupBy(first_day.alias("day"), "meter_kind").agg(F.count(F.lit(1)).alias("new"))
    )
    grid = kinds.select("meter_kind", F.explode(F.sequence(F.lit(s), F.lit(e))).alias("day")).where(F.lit(s <= e))
    running = Window.partitionBy("meter_kind").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Kinds compare NULL-safe: a meter registered without a kind is its own group.
    a = arrivals.select(F.col("day").alias("a_day"), F.col("meter_kind").alias("a_kind"), "new")
    registered = grid.join(
        a, (grid["day"] == a["a_day"]) & grid["meter_kind"].eqNullSafe(a["a_kind"]), "left"
    ).select(
        day_key("day").alias("day_key"), "meter_kind",
        F.sum(F.coalesce("new", F.lit(0))).over(running).cast("long").alias("registered_meters"))
    reporting = (
        lp_reads.where((F.col("vee_flag") == "V") & (F.col("record_status") == 1) & day_keys_between("day_key", s, e))
        .select("day_key", "meter_id").distinct()
        .join(broadcast_if_small(current.select("meter_id", "meter_kind")), "meter_id")
        .groupBy("day_key", "meter_kind").agg(F.count(F.lit(1)).alias("reporting_meters"))
    )
    r = reporting.select(F.col("day_key").alias("r_day"), F.col("meter_kind").alias("r_kind"), "reporting_meters")
    return registered.join(
        r, (registered["day_key"] == r["r_day"]) & registered["meter_kind"].eqNullSafe(r["r_kind"]), "left"
    ).select(
        "day_key", "meter_kind", "registered_meters",
        F.coalesce("reporting_meters", F.lit(0)).cast("long").alias("reporting_meters"))


# -- reference SQL (DuckDB), each for the report's default parameters --------------------

_BEST_ENERGY = """best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY meter_id, day_key, block_no
      ORDER BY CASE vee_flag WHEN 'V' THEN 0 WHEN 'I' THEN 1 ELSE 2 END, received_ts NULLS LAST,
               kwh_import NULLS FIRST) AS rn
    FROM lp_reads
    WHERE record_status = 1 AND day_key BETWEEN 20241229 AND 20250104)
  WHERE rn = 1
), energy AS (
  SELECT day_key, meter_id, sum(kwh_import) AS kwh, count(*) AS blocks
  FROM best
  WHERE vee_flag = 'V' AND block_no BETWEEN 0 AND 47 AND kwh_import >= 0 AND kwh_import < 10000
  GROUP BY day_key, meter_id
)"""

FEEDER_ENERGY_BALANCE_SQL = f"""
WITH RECURSIVE nodes AS (
  SELECT element_code AS code, min(element_type) AS node_type, min(parent_code) AS parent
  FROM network_hierarchy WHERE record_status = 1 GROUP BY element_code
), walk AS (
  SELECT code AS start, code AS cur, node_type AS t, parent, [code] AS seen FROM nodes
  UNION ALL
  SELECT w.start, n.code, n.node_type, n.parent, list_append(w.seen, n.code)
  FROM walk w JOIN nodes n ON n.code = w.parent
  WHERE w.t NOT IN ('F', 'S') AND NOT list_contains(w.seen, n.code)
), found AS (SELECT start, min(cur) AS feeder_code FROM walk WHERE t = 'F' GROUP BY start),
placed AS (
  SELECT DISTINCT h.meter_id, h.element_type, f.feeder_code
  FROM network_hierarchy h JOIN found f ON f.start = h.element_code
  WHERE h.record_status = 1 AND h.meter_id IS NOT NULL
), {_BEST_ENERGY}, sums AS (
  SELECT p.feeder_code, e.day_key,
         round(sum(e.kwh) FILTER (WHERE p.element_type = 'F'), 6) AS feeder_kwh,
         round(sum(e.kwh) FILTER (WHERE p.element_type = 'T'), 6) AS transformer_kwh,
         round(sum(e.kwh) FILTER (WHERE p.element_type = 'C'), 6) AS consumer_kwh,
         count(DISTINCT e.meter_id) FILTER (WHERE p.element_type = 'T') AS transformer_meters,
         count(DISTINCT e.meter_id) FILTER (WHERE p.element_type = 'C') AS consumer_meters
  FROM energy e JOIN placed p ON p.meter_id = e.meter_id
  GROUP BY p.feeder_code, e.day_key
)
SELECT *, round(feeder_kwh - transformer_kwh, 6) AS loss_kwh,
       CASE WHEN feeder_kwh > 0 THEN round(round(feeder_kwh - transformer_kwh, 6) / feeder_kwh * 100, 3) END AS loss_pct
FROM sums
"""

REGISTER_VS_BLOCK_ENERGY_SQL = f"""
WITH {_BEST_ENERGY}, reg AS (
  SELECT meter_id, CAST(strptime(CAST(bill_date AS VARCHAR), '%Y%m%d') AS DATE) AS day, kwh_cum FROM (
    SELECT *, row_number() OVER (
      PARTITION BY meter_id, bill_date
      ORDER BY CASE vee_flag WHEN 'V' THEN 0 WHEN 'I' THEN 1 ELSE 2 END, received_ts NULLS LAST,
               d_type NULLS FIRST, kwh_cum NULLS FIRST) AS rn
    FROM ed_reads WHERE record_status = 1 AND bill_date BETWEEN 20241229 AND 20250105)
  WHERE rn = 1 AND vee_flag = 'V' AND kwh_cum IS NOT NULL
), adv AS (
  SELECT a.meter_id, CAST(strftime(a.day, '%Y%m%d') AS INTEGER) AS day_key, b.kwh_cum - a.kwh_cum AS register_kwh
  FROM reg a JOIN reg b ON b.meter_id = a.meter_id AND b.day = a.day + 1
  WHERE a.day <= DATE '2025-01-04'
)
SELECT adv.meter_id, adv.day_key, round(adv.register_kwh, 6) AS register_kwh, round(e.kwh, 6) AS block_kwh,
       CAST(e.blocks AS INTEGER) AS blocks, round(adv.register_kwh - e.kwh, 6) AS difference_kwh
FROM adv JOIN energy e ON e.meter_id = adv.meter_id AND e.day_key = adv.day_key
"""

FEEDER_LOSS_OUTLIERS_SQL = """
WITH best AS (
  SELECT meter_id, day_key, kwh_import FROM lp_reads
  WHERE vee_flag = 'V' AND record_status = 1 AND block_no BETWEEN 0 AND 47 AND kwh_import >= 0 AND kwh_import < 10000
    AND day_key BETWEEN 20241215 AND 20250111
  QUALIFY row_number() OVER (PARTITION BY meter_id, day_key, block_no ORDER BY received_ts NULLS LAST, kwh_import) = 1
), energy AS (SELECT meter_id, day_key, sum(kwh_import) AS kwh FROM best GROUP BY ALL),
h AS (SELECT * FROM network_hierarchy WHERE record_status = 1 AND meter_id IS NOT NULL),
f AS (
  SELECT element_code AS feeder_code, day_key, round(sum(kwh), 6) AS feeder_kwh
  FROM (SELECT DISTINCT element_code, meter_id FROM h WHERE element_type = 'F') JOIN energy USING (meter_id) GROUP BY ALL
), t AS (
  SELECT parent_code AS feeder_code, day_key, round(sum(kwh), 6) AS transformer_kwh
  FROM (SELECT DISTINCT parent_code, meter_id FROM h WHERE element_type = 'T') JOIN energy USING (meter_id) GROUP BY ALL
), loss AS (
  SELECT *, 100 * (feeder_kwh - transformer_kwh) / feeder_kwh AS loss_pct,
         CAST(strptime(CAST(day_key AS VARCHAR), '%Y%m%d') AS DATE) AS day
  FROM f JOIN t USING (feeder_code, day_key) WHERE feeder_kwh > 0
), usual AS (
  SELECT a.feeder_code, a.day_key, median(b.loss_pct) AS usual_loss_pct
  FROM loss a JOIN loss b ON b.feeder_code = a.feeder_code AND b.day BETWEEN a.day - 7 AND a.day - 1
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT feeder_code, day_key, feeder_kwh, transformer_kwh, loss_pct, usual_loss_pct
FROM loss JOIN usual USING (feeder_code, day_key)
WHERE day_key >= 20241222 AND loss_pct - usual_loss_pct >= 10
"""

METER_KIND_COVERAGE_SQL = """
WITH cur AS (
  SELECT meter_id, meter_kind, installed_ts FROM (
    SELECT *, row_number() OVER (
      PARTITION BY meter_id
      ORDER BY updated_ts DESC NULLS LAST, vendor_id NULLS LAST, meter_kind NULLS FIRST, installed_ts NULLS FIRST) AS rn
    FROM meter_master WHERE meter_id IS NOT NULL)
  WHERE rn = 1
), days AS (
  SELECT CAST(d AS DATE) AS day
  FROM unnest(generate_series(TIMESTAMP '2024-12-29', TIMESTAMP '2025-01-04', INTERVAL 1 DAY)) t(d)
), grid AS (
  SELECT days.day, CAST(strftime(days.day, '%Y%m%d') AS INTEGER) AS day_key, k.meter_kind
  FROM days, (SELECT DISTINCT meter_kind FROM cur) k
)
SELECT g.day_key, g.meter_kind,
  (SELECT count(*) FROM cur WHERE cur.meter_kind IS NOT DISTINCT FROM g.meter_kind
     AND cur.installed_ts < CAST(g.day + 1 AS TIMESTAMP)) AS registered_meters,
  (SELECT count(DISTINCT r.meter_id) FROM lp_reads r JOIN cur ON cur.meter_id = r.meter_id
    WHERE r.vee_flag = 'V' AND r.record_status = 1 AND r.day_key = g.day_key
      AND cur.meter_kind IS NOT DISTINCT FROM g.meter_kind) AS reporting_meters
FROM grid g
"""
