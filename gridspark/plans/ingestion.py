"""Reports on file receipts at the head-end (HES) and in staging (MDMS).

``ingest_log`` holds one row per file receipt.  A head-end receipt succeeded
when its status is exactly ``Success``; a staged file is fully staged only
when its message is also exactly ``Successfully Completed``.  Text is
compared as stored: variants in case or trailing blanks are not successes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.dates import (
    as_date,
    calendar,
    day_keys_between,
    key_to_date,
    on_days,
    within_report_window,
)
from gridspark.operators.quantiles import exact_lower_quantiles
from gridspark.operators.vendors import registry_vendor_pairs, registry_vendor_sets

SUCCESS = "Success"
FULLY_STAGED = "Successfully Completed"
HEADEND_PROFILES = {"ED": "daily_meters", "LP": "block_meters", "INSTANT": "instant_meters", "EOB": "billing_meters"}
STAGED_PROFILES = ["LP", "ED"]


def _headend_ok() -> F.Column:
    return (F.col("stage") == "HES") & (F.col("status") == SUCCESS)


def _fully_staged() -> F.Column:
    return (
        (F.col("stage") == "MDMS")
        & (F.col("status") == SUCCESS)
        & (F.col("status_message") == FULLY_STAGED)
    )


def staged_meter_counts(ingest_log: DataFrame, start, end) -> DataFrame:
    """Distinct meters fully staged per day, vendor name and profile (LP, ED).

    The window runs from ``start`` 00:00:00 to ``end`` 23:59:59.000.  Vendor
    names are grouped as stored, NULL included.
    """
    rows = ingest_log.where(
        _fully_staged()
        & F.col("profile").isin(STAGED_PROFILES)
        & within_report_window("meter_time", start, end)
    )
    return (
        rows.groupBy(
            F.to_date("meter_time").alias("day"),
            F.col("hes_vendor_name").alias("vendor_name"),
            "profile",
        )
        .agg(F.count_distinct("meter_id").alias("meters"))
        .orderBy("day", F.asc_nulls_last("vendor_name"), "profile")
    )


def staged_file_counts(ingest_log: DataFrame, start, end) -> DataFrame:
    """Distinct fully staged files per day, vendor name and profile, whole days."""
    rows = ingest_log.where(_fully_staged() & on_days("meter_time", start, end))
    return rows.groupBy(
        F.to_date("meter_time").alias("day"),
        F.col("hes_vendor_name").alias("vendor_name"),
        "profile",
    ).agg(F.count_distinct("file_name").alias("files"))


def _headend_profile_counts_by_day(ingest_log: DataFrame, window: F.Column) -> DataFrame:
    rows = ingest_log.where(_headend_ok() & F.col("profile").isin(list(HEADEND_PROFILES)) & window)
    per_profile = rows.groupBy(F.to_date("meter_time").alias("day"), "profile").agg(
        F.count_distinct("meter_id").alias("n"))
    return per_profile.groupBy("day").agg(
        *[F.max(F.when(F.col("profile") == p, F.col("n"))).alias(name) for p, name in HEADEND_PROFILES.items()]
    )


def headend_profile_counts(ingest_log: DataFrame, day) -> DataFrame:
    """One row: distinct meters with a successful head-end file that day, per profile.

    The day runs to 23:59:59.000.  Zeros, not an empty result, when nothing matched.
    """
    d = as_date(day)
    counts = _headend_profile_counts_by_day(ingest_log, within_report_window("meter_time", d, d))
    one = counts.agg(*[F.max(name).alias(name) for name in HEADEND_PROFILES.values()])
    return one.select(
        F.lit(d).alias("day"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in HEADEND_PROFILES.values()],
    )


def headend_profile_counts_range(ingest_log: DataFrame, start, end) -> DataFrame:
    """Per calendar day of the range (every day, whole days): meters per head-end profile."""
    counts = _headend_profile_counts_by_day(ingest_log, on_days("meter_time", start, end))
    days = calendar(ingest_log.sparkSession, start, end)
    return F.broadcast(days).join(counts, "day", "left").select(
        "day", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in HEADEND_PROFILES.values()]
    )


def ingestion_stage_funnel(
    ingest_log: DataFrame, lp_reads: DataFrame, ed_reads: DataFrame, start, end
) -> DataFrame:
    """Per day and profile (LP, ED): meters at the head-end, fully staged, and accepted."""
    spark = ingest_log.sparkSession
    logged = ingest_log.where(
        F.col("profile").isin(STAGED_PROFILES)
        & on_days("meter_time", start, end)
        & (_headend_ok() | _fully_staged())
    )
    by_stage = logged.groupBy(F.to_date("meter_time").alias("day"), "profile", "stage").agg(
        F.count_distinct("meter_id").alias("n"))
    stages = by_stage.groupBy("day", "profile").agg(
        F.max(F.when(F.col("stage") == "HES", F.col("n"))).alias("hes_meters"),
        F.max(F.when(F.col("stage") == "MDMS", F.col("n"))).alias("staged_meters"),
    )

    def accepted(df: DataFrame, key: str, profile: str) -> DataFrame:
        return (
            df.where((F.col("vee_flag") == "V") & (F.col("record_status") == 1) & day_keys_between(key, start, end))
            .groupBy(F.col(key).alias("k"))
            .agg(F.count_distinct("meter_id").alias("accepted_meters"))
            .select(key_to_date("k").alias("day"),
                    F.lit(profile).alias("profile"), "accepted_meters")
        )

    accepted_all = accepted(lp_reads, "day_key", "LP").unionByName(accepted(ed_reads, "bill_date", "ED"))
    grid = F.broadcast(
        calendar(spark, start, end).select("day", F.explode(F.array(*[F.lit(p) for p in STAGED_PROFILES])).alias("profile"))
    )
    out = grid.join(stages, ["day", "profile"], "left").join(accepted_all, ["day", "profile"], "left")
    return out.select(
        "day", "profile",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["hes_meters", "staged_meters", "accepted_meters"]],
    )


def hes_to_mdms_missing_meters(ingest_log: DataFrame, start, end) -> DataFrame:
    """Meters whose LP or ED file succeeded at the head-end but never fully staged that day."""
    rows = ingest_log.where(
        F.col("profile").isin(STAGED_PROFILES)
        & F.col("meter_id").isNotNull()
        & on_days("meter_time", start, end)
    ).select(F.to_date("meter_time").alias("day"), "profile", "meter_id", "stage", "status", "status_message")
    headend = rows.where(_headend_ok()).select("day", "profile", "meter_id").distinct()
    staged = rows.where(_fully_staged()).select("day", "profile", "meter_id").distinct()
    return headend.join(staged, ["day", "profile", "meter_id"], "left_anti")


def stage_failure_reasons(ingest_log: DataFrame, start, end) -> DataFrame:
    """Staging outcomes other than full success, by stored status and message."""
    ok = F.coalesce(F.col("status") == SUCCESS, F.lit(False)) & F.coalesce(
        F.col("status_message") == FULLY_STAGED, F.lit(False))
    rows = ingest_log.where((F.col("stage") == "MDMS") & on_days("meter_time", start, end) & ~ok)
    return rows.groupBy(
        F.to_date("meter_time").alias("day"), "profile", "status", "status_message"
    ).agg(F.count(F.lit(1)).alias("log_rows"), F.count_distinct("meter_id").alias("meters"))


def headend_failure_breakdown(ingest_log: DataFrame, start, end) -> DataFrame:
    """Head-end receipts whose status is not exactly ``Success`` (NULL included)."""
    ok = F.coalesce(F.col("status") == SUCCESS, F.lit(False))
    rows = ingest_log.where((F.col("stage") == "HES") & on_days("meter_time", start, end) & ~ok)
    return rows.groupBy(F.to_date("meter_time").alias("day"), "profile", "status").agg(
        F.count(F.lit(1)).alias("log_rows"), F.count_distinct("meter_id").alias("meters"))


def billing_month_end_capture(
    ingest_log: DataFrame, meter_master: DataFrame, hes_vendor: DataFrame, start, end
) -> DataFrame:
    """Per vendor: registered meters, and those with a successful end-of-billing file."""
    registered = registry_vendor_pairs(meter_master, hes_vendor)
    captured = (
        ingest_log.where(_headend_ok() & (F.col("profile") == "EOB") & on_days("meter_time", start, end))
        .select("meter_id").where(F.col("meter_id").isNotNull()).distinct()
        .withColumn("captured", F.lit(True))
    )
    return (
        registered.join(captured, "meter_id", "left")
        .groupBy("vendor_name")
        .agg(
            F.count_distinct("meter_id").alias("registered_meters"),
            F.count_distinct(F.when(F.col("captured"), F.col("meter_id"))).alias("captured_meters"),
        )
    )


def ingest_latency_by_vendor(
    ingest_log: DataFrame, meter_master: DataFrame, hes_vendor: DataFrame, start, end
) -> DataFrame:
    """Exact median and 90th percentile minutes from a file's time to its head-end receipt.

    Each receipt counts once under every vendor name its meter reaches.  The
    quantiles are exact without gathering a vendor's receipts in one task
    (see ``gridspark.operators.quantiles``).
    """
    rows = ingest_log.where(
        _headend_ok() & F.col("logged_ts").isNotNull() & on_days("meter_time", start, end)
    ).select(
        "meter_id", "profile",
        (F.timestamp_diff("MICROSECOND", "meter_time", "logged_ts") / F.lit(60_000_000.0)).alias("minutes"),
    )
    with_vendor = rows.join(registry_vendor_pairs(meter_master, hes_vendor), "meter_id")
    return exact_lower_quantiles(
        with_vendor, ["vendor_name", "profile"], "minutes",
        {"p50_minutes": (50, 100), "p90_minutes": (90, 100)}, count_name="files",
    )


def headend_latency_trend(
    ingest_log: DataFrame, meter_master: DataFrame, hes_vendor: DataFrame, start, end
) -> DataFrame:
    """Per vendor, profile and day: receipts and the exact median minutes to head-end receipt.

    The daily series of ``ingest_latency_by_vendor``: a vendor whose delivery
    slows down shows as a rising median.
    """
    rows = ingest_log.where(
        _headend_ok() & F.col("logged_ts").isNotNull() & on_days("meter_time", start, end)
    ).select(
        "meter_id", "profile", F.to_date("meter_time").alias("day"),
        (F.timestamp_diff("MICROSECOND", "meter_time", "logged_ts") / F.lit(60_000_000.0)).alias("minutes"),
    )
    with_vendor = rows.join(registry_vendor_pairs(meter_master, hes_vendor), "meter_id")
    return exact_lower_quantiles(
        with_vendor, ["vendor_name", "profile", "day"], "minutes", {"p50_minutes": (50, 100)}, count_name="files",
    )


def staging_vendor_mismatch(
    ingest_log: DataFrame, meter_master: DataFrame, hes_vendor: DataFrame, start, end
) -> DataFrame:
    """Staged rows whose vendor name is none of the registry's names for the meter.

    Rows are first counted per meter and staged name, so the registry join
    sees one row per pair however often a meter re-sends its files.
    """
    staged = (
        ingest_log.where((F.col("stage") == "MDMS") & on_days("meter_time", start, end))
        .groupBy("meter_id", "hes_vendor_name").agg(F.count(F.lit(1)).alias("n"))
    )
    names = registry_vendor_sets(meter_master, hes_vendor)
    joined = staged.join(names, "meter_id")
    mismatched = joined.where(
        F.col("hes_vendor_name").isNull() | ~F.array_contains("vendor_names", F.col("hes_vendor_name"))
    )
    return (
        mismatched.select(F.explode("vendor_names").alias("registry_vendor"),
                          F.col("hes_vendor_name").alias("staged_vendor"), "n")
        .groupBy("registry_vendor", "staged_vendor")
        .agg(F.sum("n").cast("long").alias("mismatched_rows"))
    )


def malformed_meter_ids(ingest_log: DataFrame) -> DataFrame:
    """Meter ids with surrounding blanks or lower-case letters, with their receipt counts."""
    counts = ingest_log.where(F.col("meter_id").isNotNull()).groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("receipts"))
    bad = (F.col("meter_id") != F.trim("meter_id")) | (F.col("meter_id") != F.upper("meter_id"))
    return counts.where(bad).select(
        "meter_id", F.upper(F.trim("meter_id")).alias("canonical_id"), "receipts")


# -- reference SQL (DuckDB), each for the report's default parameters --------------------
# They restate the rules plainly (filter, pair, rank, count) so that the plans
# above, which reduce and reorder work for scale, can be checked against them.

STAGED_METER_COUNTS_SQL = """
SELECT CAST(meter_time AS DATE) AS day, hes_vendor_name AS vendor_name, profile,
       count(DISTINCT meter_id) AS meters
FROM ingest_log
WHERE stage = 'MDMS' AND status = 'Success' AND status_message = 'Successfully Completed'
  AND profile IN ('LP', 'ED')
  AND meter_time BETWEEN TIMESTAMP '2024-12-29 00:00:00' AND TIMESTAMP '2025-01-04 23:59:59'
GROUP BY ALL
ORDER BY day, vendor_name NULLS LAST, profile
"""

STAGED_FILE_COUNTS_SQL = """
SELECT CAST(meter_time AS DATE) AS day, hes_vendor_name AS vendor_name, profile,
       count(DISTINCT file_name) AS files
FROM ingest_log
WHERE stage = 'MDMS' AND status = 'Success' AND status_message = 'Successfully Completed'
  AND CAST(meter_time AS DATE) BETWEEN DATE '2024-12-29' AND DATE '2025-01-04'
GROUP BY ALL
"""

HEADEND_PROFILE_COUNTS_SQL = """
SELECT DATE '2025-01-01' AS day,
       count(DISTINCT meter_id) FILTER (WHERE profile = 'ED') AS daily_meters,
       count(DISTINCT meter_id) FILTER (WHERE profile = 'LP') AS block_meters,
       count(DISTINCT meter_id) FILTER (WHERE profile = 'INSTANT') AS instant_meters,
       count(DISTINCT meter_id) FILTER (WHERE profile = 'EOB') AS billing_meters
FROM ingest_log
WHERE stage = 'HES' AND status = 'Success'
  AND meter_time BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-01-01 23:59:59'
"""

HEADEND_PROFILE_COUNTS_RANGE_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM unnest(generate_series(TIMESTAMP '2024-12-29', TIMESTAMP '2025-01-04', INTERVAL 1 DAY)) t(d)
), ok AS (
  SELECT CAST(meter_time AS DATE) AS day, profile, meter_id
  FROM ingest_log WHERE stage = 'HES' AND status = 'Success'
)
SELECT days.day,
       count(DISTINCT ok.meter_id) FILTER (WHERE ok.profile = 'ED') AS daily_meters,
       count(DISTINCT ok.meter_id) FILTER (WHERE ok.profile = 'LP') AS block_meters,
       count(DISTINCT ok.meter_id) FILTER (WHERE ok.profile = 'INSTANT') AS instant_meters,
       count(DISTINCT ok.meter_id) FILTER (WHERE ok.profile = 'EOB') AS billing_meters
FROM days LEFT JOIN ok ON ok.day = days.day
GROUP BY days.day
"""

INGESTION_STAGE_FUNNEL_SQL = """
WITH grid AS (
  SELECT CAST(d AS DATE) AS day, p AS profile
  FROM unnest(generate_series(TIMESTAMP '2024-12-29', TIMESTAMP '2025-01-04', INTERVAL 1 DAY)) t(d),
       unnest(['LP', 'ED']) s(p)
), logged AS (
  SELECT CAST(meter_time AS DATE) AS day, profile, meter_id,
         (stage = 'HES' AND status = 'Success') AS at_headend,
         (stage = 'MDMS' AND status = 'Success' AND status_message = 'Successfully Completed') AS staged
  FROM ingest_log
), accepted AS (
  SELECT day_key AS k, 'LP' AS profile, meter_id FROM lp_reads WHERE vee_flag = 'V' AND record_status = 1
  UNION ALL
  SELECT bill_date, 'ED', meter_id FROM ed_reads WHERE vee_flag = 'V' AND record_status = 1
)
SELECT g.day, g.profile,
  (SELECT count(DISTINCT meter_id) FROM logged l WHERE l.day = g.day AND l.profile = g.profile AND l.at_headend) AS hes_meters,
  (SELECT count(DISTINCT meter_id) FROM logged l WHERE l.day = g.day AND l.profile = g.profile AND l.staged) AS staged_meters,
  (SELECT count(DISTINCT meter_id) FROM accepted a
    WHERE a.k = CAST(strftime(g.day, '%Y%m%d') AS INTEGER) AND a.profile = g.profile) AS accepted_meters
FROM grid g
"""

HES_TO_MDMS_MISSING_METERS_SQL = """
SELECT DISTINCT CAST(h.meter_time AS DATE) AS day, h.profile, h.meter_id
FROM ingest_log h
WHERE h.stage = 'HES' AND h.status = 'Success' AND h.profile IN ('LP', 'ED') AND h.meter_id IS NOT NULL
  AND CAST(h.meter_time AS DATE) BETWEEN DATE '2024-12-29' AND DATE '2025-01-04'
  AND NOT EXISTS (
    SELECT 1 FROM ingest_log m
    WHERE m.stage = 'MDMS' AND m.status = 'Success' AND m.status_message = 'Successfully Completed'
      AND m.meter_id = h.meter_id AND m.profile = h.profile
      AND CAST(m.meter_time AS DATE) = CAST(h.meter_time AS DATE))
"""

STAGE_FAILURE_REASONS_SQL = """
SELECT CAST(meter_time AS DATE) AS day, profile, status, status_message,
       count(*) AS log_rows, count(DISTINCT meter_id) AS meters
FROM ingest_log
WHERE stage = 'MDMS' AND CAST(meter_time AS DATE) BETWEEN DATE '2024-12-29' AND DATE '2025-01-04'
  AND NOT (coalesce(status = 'Success', false) AND coalesce(status_message = 'Successfully Completed', false))
GROUP BY ALL
"""

HEADEND_FAILURE_BREAKDOWN_SQL = """
SELECT CAST(meter_time AS DATE) AS day, profile, status,
       count(*) AS log_rows, count(DISTINCT meter_id) AS meters
FROM ingest_log
WHERE stage = 'HES' AND CAST(meter_time AS DATE) BETWEEN DATE '2024-12-29' AND DATE '2025-01-04'
  AND status IS DISTINCT FROM 'Success'
GROUP BY ALL
"""

BILLING_MONTH_END_CAPTURE_SQL = """
WITH registered AS (
  SELECT DISTINCT v.vendor_name, m.meter_id
  FROM meter_master m JOIN hes_vendor v ON v.vendor_id = m.vendor_id
  WHERE m.meter_id IS NOT NULL
)
SELECT vendor_name, count(DISTINCT meter_id) AS registered_meters,
       count(DISTINCT meter_id) FILTER (WHERE EXISTS (
         SELECT 1 FROM ingest_log i
         WHERE i.meter_id = r.meter_id AND i.stage = 'HES' AND i.profile = 'EOB' AND i.status = 'Success'
           AND CAST(i.meter_time AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-02')) AS captured_meters
FROM registered r
GROUP BY vendor_name
"""

INGEST_LATENCY_BY_VENDOR_SQL = """
WITH names AS (
  SELECT DISTINCT m.meter_id, v.vendor_name
  FROM meter_master m JOIN hes_vendor v ON v.vendor_id = m.vendor_id
), delays AS (
  SELECT n.vendor_name, i.profile,
         date_diff('microsecond', i.meter_time, i.logged_ts) / 60000000.0 AS minutes
  FROM ingest_log i JOIN names n ON n.meter_id = i.meter_id
  WHERE i.stage = 'HES' AND i.status = 'Success' AND i.logged_ts IS NOT NULL
    AND CAST(i.meter_time AS DATE) BETWEEN DATE '2024-12-29' AND DATE '2025-01-04'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_name, profile ORDER BY minutes) AS rn,
         count(*) OVER (PARTITION BY vendor_name, profile) AS n
  FROM delays
)
SELECT vendor_name, profile, any_value(n) AS files,
       min(minutes) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50_minutes,
       min(minutes) FILTER (WHERE rn = (n * 90 + 99) // 100) AS p90_minutes
FROM ranked
GROUP BY vendor_name, profile
"""

STAGING_VENDOR_MISMATCH_SQL = """
WITH names AS (
  SELECT DISTINCT m.meter_id, v.vendor_name
  FROM meter_master m JOIN hes_vendor v ON v.vendor_id = m.vendor_id
), staged AS (
  SELECT meter_id, hes_vendor_name
  FROM ingest_log
  WHERE stage = 'MDMS' AND CAST(meter_time AS DATE) BETWEEN DATE '2024-12-29' AND DATE '2025-01-04'
    AND meter_id IN (SELECT meter_id FROM names)
)
SELECT n.vendor_name AS registry_vendor, s.hes_vendor_name AS staged_vendor, count(*) AS mismatched_rows
FROM staged s JOIN names n ON n.meter_id = s.meter_id
WHERE s.hes_vendor_name IS NULL
   OR NOT EXISTS (SELECT 1 FROM names x WHERE x.meter_id = s.meter_id AND x.vendor_name = s.hes_vendor_name)
GROUP BY ALL
"""

MALFORMED_METER_IDS_SQL = """
SELECT meter_id, upper(trim(meter_id)) AS canonical_id, count(*) AS receipts
FROM ingest_log
WHERE meter_id IS NOT NULL AND (meter_id <> trim(meter_id) OR meter_id <> upper(meter_id))
GROUP BY meter_id
"""

HEADEND_LATENCY_TREND_SQL = """
WITH names AS (
  SELECT DISTINCT m.meter_id, v.vendor_name
  FROM meter_master m JOIN hes_vendor v ON v.vendor_id = m.vendor_id
), delays AS (
  SELECT n.vendor_name, i.profile, CAST(i.meter_time AS DATE) AS day,
         date_diff('microsecond', i.meter_time, i.logged_ts) / 60000000.0 AS minutes
  FROM ingest_log i JOIN names n ON n.meter_id = i.meter_id
  WHERE i.stage = 'HES' AND i.status = 'Success' AND i.logged_ts IS NOT NULL
    AND CAST(i.meter_time AS DATE) BETWEEN DATE '2024-12-29' AND DATE '2025-01-04'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_name, profile, day ORDER BY minutes) AS rn,
         count(*) OVER (PARTITION BY vendor_name, profile, day) AS n
  FROM delays
)
SELECT vendor_name, profile, day, any_value(n) AS files,
       min(minutes) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50_minutes
FROM ranked
GROUP BY vendor_name, profile, day
"""
