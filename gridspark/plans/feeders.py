"""Feeder reconciliation between the meter data system and downstream monitoring.

Feeder meters are those the network hierarchy lists on active feeder
elements.  Their readings and events at the source are compared, day by
day, with what the downstream feeder-monitoring system received (``nfms_feed``)
and with its audit runs (``nfms_audit_log``).

Source rows are reduced to distinct ``(day, meter)`` pairs by the same
aggregation that counts them, so replayed readings never cross a shuffle
more than once per map task.  The feeder list is the small side of a semi
join; Spark broadcasts it when its estimate is under the session threshold
and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.dates import as_date, day_key, day_keys_between, on_days
from gridspark.operators.feeders import active_feeder_codes, feeder_meters
from gridspark.operators.hierarchy import feeder_above
from gridspark.operators.quantiles import exact_lower_quantiles

AUDIT_PROFILES = ["BlockLoad", "DailyProfile", "DeviceEvent"]


# -- source sides: distinct (day_key, meter_id) of feeder meters ------------------

def _feeder_block_days(lp_reads: DataFrame, network_hierarchy: DataFrame, window: Column) -> DataFrame:
    rows = lp_reads.where((F.col("vee_flag") == "V") & F.col("block_no").isNotNull() & window)
    return rows.select("day_key", "meter_id").join(feeder_meters(network_hierarchy), "meter_id", "left_semi")


def _feeder_daily_days(ed_reads: DataFrame, network_hierarchy: DataFrame, window: Column) -> DataFrame:
    rows = ed_reads.where((F.col("vee_flag") == "V") & (F.col("d_type") == 1) & window)
    return rows.select(F.col("bill_date").alias("day_key"), "meter_id").join(
        feeder_meters(network_hierarchy), "meter_id", "left_semi")


def _feeder_event_days(meter_event_log: DataFrame, network_hierarchy: DataFrame, window: Column) -> DataFrame:
    return meter_event_log.where(window).select(F.col("event_date").alias("day_key"), "meter_id").join(
        feeder_meters(network_hierarchy), "meter_id", "left_semi")


# -- downstream sides ---------------------------------------------------------------

def _delivered_by_lp_date(nfms_feed: DataFrame, profile: str, start, end) -> DataFrame:
    return nfms_feed.where((F.col("profile") == profile) & day_keys_between("lp_date", start, end)).select(
        F.col("lp_date").alias("day_key"), "meter_id")


def _delivered_events(nfms_feed: DataFrame, start, end) -> DataFrame:
    return nfms_feed.where((F.col("profile") == "EVENT") & on_days("meter_time", start, end)).select(
        day_key("meter_time").alias("day_key"), "meter_id")


def _audited(nfms_audit_log: DataFrame, profile_name: str, start, end) -> DataFrame:
    return nfms_audit_log.where(
        (F.col("profile_name") == profile_name) & on_days("meter_time", start, end)
    ).select(day_key("meter_time").alias("day_key"), "feeder_code")


def reconcile(source: DataFrame, delivered: DataFrame, audited: DataFrame) -> DataFrame:
    """Per source day: the three distinct counts; downstream NULL where a day has none."""
    src = source.groupBy("day_key").agg(F.count_distinct("meter_id").alias("source_meters"))
    dlv = delivered.groupBy("day_key").agg(F.count_distinct("meter_id").alias("delivered_meters"))
    aud = audited.groupBy("day_key").agg(F.count_distinct("feeder_code").alias("audited_feeders"))
    return (
        src.join(dlv, "day_key", "left").join(aud, "day_key", "left")
        .select("day_key", "source_meters", "delivered_meters", "audited_feeders")
        .orderBy(F.desc_nulls_first("day_key"))
    )


def feeder_block_reconciliation(lp_reads, network_hierarchy, nfms_feed, nfms_audit_log, start, end) -> DataFrame:
    """Per day: feeder meters with accepted blocks, meters delivered, feeders audited for block load."""
    source = _feeder_block_days(lp_reads, network_hierarchy, day_keys_between("day_key", start, end))
    return reconcile(source, _delivered_by_lp_date(nfms_feed, "BLOCK", start, end),
                      _audited(nfms_audit_log, "BlockLoad", start, end))


def feeder_daily_reconciliation(ed_reads, network_hierarchy, nfms_feed, nfms_audit_log, start, end) -> DataFrame:
    """Per day: feeder meters with a regular accepted daily reading, delivered, audited."""
    source = _feeder_daily_days(ed_reads, network_hierarchy, day_keys_between("bill_date", start, end))
    return reconcile(source, _delivered_by_lp_date(nfms_feed, "DAILY", start, end),
                      _audited(nfms_audit_log, "DailyProfile", start, end))


def feeder_event_reconciliation(meter_event_log, network_hierarchy, nfms_feed, nfms_audit_log, start, end) -> DataFrame:
    """Per day: feeder meters with events, meters whose events arrived downstream, feeders audited."""
    source = _feeder_event_days(meter_event_log, network_hierarchy, day_keys_between("event_date", start, end))
    return reconcile(source, _delivered_events(nfms_feed, start, end),
                      _audited(nfms_audit_log, "DeviceEvent", start, end))


def nfms_missing_block_meters(lp_reads, network_hierarchy, nfms_feed, start, end) -> DataFrame:
    """Feeder meters with accepted blocks on a day that delivered nothing downstream that day."""
    source = _feeder_block_days(lp_reads, network_hierarchy, day_keys_between("day_key", start, end)).distinct()
    return source.join(_delivered_by_lp_date(nfms_feed, "BLOCK", start, end), ["day_key", "meter_id"], "left_anti")


def nfms_missing_daily_meters(ed_reads, network_hierarchy, nfms_feed, start, end) -> DataFrame:
    """Feeder meters with a regular accepted daily reading but no daily row downstream."""
    source = _feeder_daily_days(ed_reads, network_hierarchy, day_keys_between("bill_date", start, end)).distinct()
    return source.join(_delivered_by_lp_date(nfms_feed, "DAILY", start, end), ["day_key", "meter_id"], "left_anti")


def nfms_missing_event_meters(meter_event_log, network_hierarchy, nfms_feed, start, end) -> DataFrame:
    """Feeder meters with events on a day whose events never reached downstream that day."""
    source = _feeder_event_days(meter_event_log, network_hierarchy, day_keys_between("event_date", start, end)).distinct()
    return source.join(_delivered_events(nfms_feed, start, end), ["day_key", "meter_id"], "left_anti")


def nfms_day_key() -> Column:
    """A downstream row's day: ``lp_date`` for block and daily rows, the event time's day for events."""
    return (
        F.when(F.col("profile").isin("BLOCK", "DAILY"), F.col("lp_date"))
        .when(F.col("profile") == "EVENT", day_key("meter_time"))
    )


def nfms_unexpected_meters(nfms_feed: DataFrame, network_hierarchy: DataFrame, start, end) -> DataFrame:
    """Delivered meters that are not active feeder meters, with their row counts per day and profile."""
    # The same test as "day key in range", written per profile so that the
    # Parquet reader can skip on lp_date and meter_time.
    in_range = (
        (F.col("profile").isin("BLOCK", "DAILY") & day_keys_between("lp_date", start, end))
        | ((F.col("profile") == "EVENT") & on_days("meter_time", start, end))
    )
    rows = nfms_feed.where(in_range).select(nfms_day_key().alias("day_key"), "profile", "meter_id")
    counted = rows.groupBy("day_key", "profile", "meter_id").agg(F.count(F.lit(1)).alias("delivered_rows"))
    return counted.join(feeder_meters(network_hierarchy), "meter_id", "left_anti").select(
        "day_key", "profile", "meter_id", "delivered_rows")


def feeder_audit_gaps(network_hierarchy: DataFrame, nfms_audit_log: DataFrame, start, end) -> DataFrame:
    """Active feeders with no audit run of a profile on a day of the range.

    The expected rows are generated per feeder (every day times the three
    profiles), which is the size of the answer's upper bound; no join of
    feeders with a calendar is built.
    """
    s, e = as_date(start), as_date(end)
    feeders = active_feeder_codes(network_hierarchy).where(F.lit(s <= e))
    expected = feeders.select(
        "feeder_code", F.explode(F.sequence(F.lit(s), F.lit(e))).alias("day")
    ).select("day", F.explode(F.array(*[F.lit(p) for p in AUDIT_PROFILES])).alias("profile_name"), "feeder_code")
    audited = nfms_audit_log.where(
        F.col("profile_name").isin(AUDIT_PROFILES) & on_days("meter_time", s, e)
    ).select(F.to_date("meter_time").alias("day"), "profile_name", "feeder_code").distinct()
    return expected.join(audited, ["day", "profile_name", "feeder_code"], "left_anti")


def nfms_block_backfill(lp_reads, network_hierarchy, nfms_feed, start, end) -> DataFrame:
    """Accepted feeder-meter blocks in range that never reached downstream, to send again."""
    candidates = (
        lp_reads.where((F.col("vee_flag") == "V") & F.col("block_no").isNotNull()
                       & day_keys_between("day_key", start, end))
        .select("meter_id", "day_key", "block_no")
        .join(feeder_meters(network_hierarchy), "meter_id", "left_semi")
        .distinct()
    )
    # Only downstream rows of the range's days can match a candidate.
    delivered = nfms_feed.where((F.col("profile") == "BLOCK") & day_keys_between("lp_date", start, end)).select(
        "meter_id", F.col("lp_date").alias("day_key"), "block_no")
    return candidates.join(delivered, ["meter_id", "day_key", "block_no"], "left_anti")


def nfms_block_coverage(lp_reads, network_hierarchy, nfms_feed, start, end) -> DataFrame:
    """Per feeder meter and day: accepted blocks at the source and how many of them arrived downstream.

    Both sides are cut to distinct ``(day, meter, block)`` keys (blocks 0-47)
    before they meet, so repeats on either side change nothing.
    """
    block = F.col("block_no").between(0, 47)
    source = (
        lp_reads.where((F.col("vee_flag") == "V") & block & day_keys_between("day_key", start, end))
        .select("day_key", "meter_id", "block_no")
        .join(feeder_meters(network_hierarchy), "meter_id", "left_semi")
        .distinct()
    )
    delivered = (
        nfms_feed.where((F.col("profile") == "BLOCK") & block & day_keys_between("lp_date", start, end))
        .select(F.col("lp_date").alias("day_key"), "meter_id", "block_no", F.lit(True).alias("arrived"))
        .distinct()
    )
    per_meter = (
        source.join(delivered, ["day_key", "meter_id", "block_no"], "left")
        .groupBy("day_key", "meter_id")
        .agg(F.count(F.lit(1)).alias("source_blocks"), F.count("arrived").alias("delivered_blocks"))
    )
    return per_meter.select(
        "day_key", "meter_id", "source_blocks", "delivered_blocks",
        (F.col("source_blocks") - F.col("delivered_blocks")).alias("missing_blocks"),
        F.round(F.col("delivered_blocks") * 100.0 / F.col("source_blocks"), 2).alias("coverage_pct"),
    )


def send_block_backfill(spark, lp_reads, network_hierarchy, nfms_feed, start, end, outbox: str) -> DataFrame:
    """Append the missing feeder blocks to the downstream ``outbox`` table, once.

    Blocks already delivered, or already sent by an earlier run, are left
    out, so a rerun after success sends nothing.  The rows are shaped like
    downstream block rows: ``meter_time`` is the block start and
    ``loaded_ts`` the time of sending.  Returns the rows sent by this run.
    """
    from gridspark import schemas
    from gridspark.functions.dates import key_to_date
    from gridspark.plans.loading import append_missing

    missing = nfms_block_backfill(lp_reads, network_hierarchy, nfms_feed, start, end)
    start_of_block = F.timestamp_add("MINUTE", F.col("block_no") * 30, key_to_date("day_key").cast("timestamp_ntz"))
    rows = missing.select(
        "meter_id", F.lit("BLOCK").alias("profile"), F.col("day_key").alias("lp_date"), "block_no",
        start_of_block.alias("meter_time"), F.localtimestamp().alias("loaded_ts"),
    )
    return append_missing(spark, rows, outbox, ["meter_id", "lp_date", "block_no"], schemas.NFMS_FEED)


def nfms_delivery_delay(nfms_feed: DataFrame, start, end) -> DataFrame:
    """Per day of meter time and profile: rows delivered, exact median and maximum hours to load."""
    rows = nfms_feed.where(F.col("loaded_ts").isNotNull() & on_days("meter_time", start, end)).select(
        F.to_date("meter_time").alias("day"), "profile",
        (F.timestamp_diff("MICROSECOND", "meter_time", "loaded_ts") / F.lit(3_600_000_000.0)).alias("hours"),
    )
    med = exact_lower_quantiles(rows, ["day", "profile"], "hours", {"p50_hours": (1, 2)}, count_name="delivered_rows")
    mx = rows.groupBy("day", "profile").agg(F.max("hours").alias("max_hours"))
    return med.join(mx, ["day", "profile"]).select("day", "profile", "delivered_rows", "p50_hours", "max_hours")


# -- the hierarchy itself -------------------------------------------------------------

def active_feeder_meters(network_hierarchy: DataFrame) -> DataFrame:
    """Active feeder meters once each, with their feeder codes and number of listings."""
    rows = network_hierarchy.where(
        (F.col("element_type") == "F") & (F.col("record_status") == 1) & F.col("meter_id").isNotNull())
    return rows.groupBy("meter_id").agg(
        F.sort_array(F.collect_set("element_code")).alias("feeder_codes"),
        F.count(F.lit(1)).alias("listings"),
    )


def hierarchy_duplicate_listings(network_hierarchy: DataFrame) -> DataFrame:
    """Meters listed on two or more hierarchy rows, with active listings and element types."""
    rows = network_hierarchy.where(F.col("meter_id").isNotNull())
    return (
        rows.groupBy("meter_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_if(F.col("record_status") == 1).alias("active_listings"),
            F.sort_array(F.collect_set("element_type")).alias("element_types"),
        )
        .where(F.col("listings") >= 2)
    )


def hierarchy_feeder_of_meter(network_hierarchy: DataFrame) -> DataFrame:
    """Each active metered element with the feeder above it and the links walked to reach it."""
    return feeder_above(network_hierarchy.where(F.col("record_status") == 1)).drop("element_type")


# -- reference SQL (DuckDB), each for the report's default parameters --------------------

_FEEDERS = """fm AS (
  SELECT DISTINCT meter_id FROM network_hierarchy
  WHERE element_type = 'F' AND record_status = 1 AND meter_id IS NOT NULL)"""


def _reconciliation_sql(source: str, delivered: str, audit_profile: str) -> str:
    return f"""
WITH {_FEEDERS},
src AS ({source}),
dlv AS ({delivered}),
aud AS (
  SELECT CAST(strftime(meter_time, '%Y%m%d') AS INTEGER) AS day_key, count(DISTINCT feeder_code) AS audited_feeders
  FROM nfms_audit_log WHERE profile_name = '{audit_profile}' GROUP BY 1)
SELECT src.day_key, src.source_meters, dlv.delivered_meters, aud.audited_feeders
FROM src LEFT JOIN dlv ON dlv.day_key = src.day_key LEFT JOIN aud ON aud.day_key = src.day_key
ORDER BY src.day_key DESC
"""


FEEDER_BLOCK_RECONCILIATION_SQL = _reconciliation_sql(
    """SELECT day_key, count(DISTINCT meter_id) AS source_meters FROM lp_reads
  WHERE vee_flag = 'V' AND block_no IS NOT NULL AND day_key BETWEEN 20241229 AND 20250104
    AND meter_id IN (SELECT meter_id FROM fm) GROUP BY day_key""",
    """SELECT lp_date AS day_key, count(DISTINCT meter_id) AS delivered_meters
  FROM nfms_feed WHERE profile = 'BLOCK' GROUP BY lp_date""",
    "BlockLoad",
)

FEEDER_DAILY_RECONCILIATION_SQL = _reconciliation_sql(
    """SELECT bill_date AS day_key, count(DISTINCT meter_id) AS source_meters FROM ed_reads
  WHERE vee_flag = 'V' AND d_type = 1 AND bill_date BETWEEN 20241229 AND 20250104
    AND meter_id IN (SELECT meter_id FROM fm) GROUP BY bill_date""",
    """SELECT lp_date AS day_key, count(DISTINCT meter_id) AS delivered_meters
  FROM nfms_feed WHERE profile = 'DAILY' GROUP BY lp_date""",
    "DailyProfile",
)

FEEDER_EVENT_RECONCILIATION_SQL = _reconciliation_sql(
    """SELECT event_date AS day_key, count(DISTINCT meter_id) AS source_meters FROM meter_event_log
  WHERE event_date BETWEEN 20241229 AND 20250104 AND meter_id IN (SELECT meter_id FROM fm) GROUP BY event_date""",
    """SELECT CAST(strftime(meter_time, '%Y%m%d') AS INTEGER) AS day_key, count(DISTINCT meter_id) AS delivered_meters
  FROM nfms_feed WHERE profile = 'EVENT' GROUP BY 1""",
    "DeviceEvent",
)

NFMS_MISSING_BLOCK_METERS_SQL = f"""
WITH {_FEEDERS}
SELECT DISTINCT r.day_key, r.meter_id FROM lp_reads r
WHERE r.vee_flag = 'V' AND r.block_no IS NOT NULL AND r.day_key BETWEEN 20241229 AND 20250104
  AND r.meter_id IN (SELECT meter_id FROM fm)
  AND NOT EXISTS (SELECT 1 FROM nfms_feed n
                  WHERE n.profile = 'BLOCK' AND n.meter_id = r.meter_id AND n.lp_date = r.day_key)
"""

NFMS_MISSING_DAILY_METERS_SQL = f"""
WITH {_FEEDERS}
SELECT DISTINCT r.bill_date AS day_key, r.meter_id FROM ed_reads r
WHERE r.vee_flag = 'V' AND r.d_type = 1 AND r.bill_date BETWEEN 20241229 AND 20250104
  AND r.meter_id IN (SELECT meter_id FROM fm)
  AND NOT EXISTS (SELECT 1 FROM nfms_feed n
                  WHERE n.profile = 'DAILY' AND n.meter_id = r.meter_id AND n.lp_date = r.bill_date)
"""

NFMS_MISSING_EVENT_METERS_SQL = f"""
WITH {_FEEDERS}
SELECT DISTINCT e.event_date AS day_key, e.meter_id FROM meter_event_log e
WHERE e.event_date BETWEEN 20241229 AND 20250104 AND e.meter_id IN (SELECT meter_id FROM fm)
  AND NOT EXISTS (SELECT 1 FROM nfms_feed n
                  WHERE n.profile = 'EVENT' AND n.meter_id = e.meter_id
                    AND CAST(strftime(n.meter_time, '%Y%m%d') AS INTEGER) = e.event_date)
"""

NFMS_UNEXPECTED_METERS_SQL = f"""
WITH {_FEEDERS}, keyed AS (
  SELECT CASE WHEN profile IN ('BLOCK', 'DAILY') THEN lp_date
              WHEN profile = 'EVENT' THEN CAST(strftime(meter_time, '%Y%m%d') AS INTEGER) END AS day_key,
         profile, meter_id
  FROM nfms_feed)
SELECT day_key, profile, meter_id, count(*) AS delivered_rows
FROM keyed
WHERE day_key BETWEEN 20241229 AND 20250104 AND meter_id NOT IN (SELECT meter_id FROM fm)
GROUP BY ALL
"""

FEEDER_AUDIT_GAPS_SQL = """
WITH f AS (
  SELECT DISTINCT element_code AS feeder_code FROM network_hierarchy
  WHERE element_type = 'F' AND record_status = 1
), days AS (
  SELECT CAST(d AS DATE) AS day
  FROM unnest(generate_series(TIMESTAMP '2024-12-29', TIMESTAMP '2025-01-04', INTERVAL 1 DAY)) t(d)
), p AS (SELECT unnest(['BlockLoad', 'DailyProfile', 'DeviceEvent']) AS profile_name)
SELECT days.day, p.profile_name, f.feeder_code
FROM days, p, f
WHERE NOT EXISTS (
  SELECT 1 FROM nfms_audit_log a
  WHERE a.feeder_code = f.feeder_code AND a.profile_name = p.profile_name AND CAST(a.meter_time AS DATE) = days.day)
"""

NFMS_BLOCK_BACKFILL_SQL = f"""
WITH {_FEEDERS}
SELECT DISTINCT r.meter_id, r.day_key, r.block_no FROM lp_reads r
WHERE r.vee_flag = 'V' AND r.block_no IS NOT NULL AND r.day_key BETWEEN 20241229 AND 20250104
  AND r.meter_id IN (SELECT meter_id FROM fm)
  AND NOT EXISTS (SELECT 1 FROM nfms_feed n
                  WHERE n.profile = 'BLOCK' AND n.meter_id = r.meter_id
                    AND n.lp_date = r.day_key AND n.block_no = r.block_no)
"""

NFMS_DELIVERY_DELAY_SQL = """
WITH delays AS (
  SELECT CAST(meter_time AS DATE) AS day, profile,
         date_diff('microsecond', meter_time, loaded_ts) / 3600000000.0 AS hours
  FROM nfms_feed
  WHERE loaded_ts IS NOT NULL AND CAST(meter_time AS DATE) BETWEEN DATE '2024-12-29' AND DATE '2025-01-04'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day, profile ORDER BY hours) AS rn,
         count(*) OVER (PARTITION BY day, profile) AS n
  FROM delays
)
SELECT day, profile, any_value(n) AS delivered_rows,
       min(hours) FILTER (WHERE rn = (n + 1) // 2) AS p50_hours, max(hours) AS max_hours
FROM ranked GROUP BY day, profile
"""

ACTIVE_FEEDER_METERS_SQL = """
SELECT meter_id, list_sort(list(DISTINCT element_code)) AS feeder_codes, count(*) AS listings
FROM network_hierarchy
WHERE element_type = 'F' AND record_status = 1 AND meter_id IS NOT NULL
GROUP BY meter_id
"""

HIERARCHY_DUPLICATE_LISTINGS_SQL = """
SELECT meter_id, count(*) AS listings, count(*) FILTER (WHERE record_status = 1) AS active_listings,
       list_sort(list(DISTINCT element_type)) AS element_types
FROM network_hierarchy WHERE meter_id IS NOT NULL
GROUP BY meter_id HAVING count(*) >= 2
"""

HIERARCHY_FEEDER_OF_METER_SQL = """
WITH RECURSIVE nodes AS (
  SELECT element_code AS code, min(element_type) AS node_type, min(parent_code) AS parent
  FROM network_hierarchy WHERE record_status = 1 GROUP BY element_code
), walk AS (
  SELECT code AS start, code AS cur, node_type AS t, parent, 0 AS hops, [code] AS seen FROM nodes
  UNION ALL
  SELECT w.start, n.code, n.node_type, n.parent, w.hops + 1, list_append(w.seen, n.code)
  FROM walk w JOIN nodes n ON n.code = w.parent
  WHERE w.t NOT IN ('F', 'S') AND NOT list_contains(w.seen, n.code)
), found AS (
  SELECT start, min(cur) AS feeder_code, min(hops) AS hops FROM walk WHERE t = 'F' GROUP BY start
)
SELECT h.element_id, h.meter_id, f.feeder_code, CAST(f.hops AS INTEGER) AS hops
FROM network_hierarchy h LEFT JOIN found f ON f.start = h.element_code
WHERE h.record_status = 1 AND h.meter_id IS NOT NULL
"""

NFMS_BLOCK_COVERAGE_SQL = f"""
WITH {_FEEDERS}, src AS (
  SELECT DISTINCT day_key, meter_id, block_no FROM lp_reads
  WHERE vee_flag = 'V' AND block_no BETWEEN 0 AND 47 AND day_key BETWEEN 20241229 AND 20250104
    AND meter_id IN (SELECT meter_id FROM fm)
), dlv AS (
  SELECT DISTINCT lp_date AS day_key, meter_id, block_no FROM nfms_feed
  WHERE profile = 'BLOCK' AND block_no BETWEEN 0 AND 47
)
SELECT s.day_key, s.meter_id, count(*) AS source_blocks, count(d.block_no) AS delivered_blocks,
       count(*) - count(d.block_no) AS missing_blocks,
       round(count(d.block_no) * 100.0 / count(*), 2) AS coverage_pct
FROM src s LEFT JOIN dlv d ON d.day_key = s.day_key AND d.meter_id = s.meter_id AND d.block_no = s.block_no
GROUP BY s.day_key, s.meter_id
"""
