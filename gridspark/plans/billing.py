"""Prepaid billing reconciliation.

A prepaid meter's accepted daily reading at midnight starting ``bill_date``
should have been billed the day before: a bill matches when its issue time
plus one day equals the reading time exactly.  Readings are reported under
the day *before* ``bill_date``, the day being billed.
"""

from __future__ import annotations


import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.dates import as_date, calendar, day_keys_between, key_of, key_to_date, on_days
from gridspark.operators.best import asc_nulls_last, best_per_key

STOPPED = "BS"


def _prepaid_readings(prepaid_accounts: DataFrame, ed_reads: DataFrame, start, end) -> DataFrame:
    """Distinct ``(meter_id, bill_date)`` accepted readings of meters with an account, with flags."""
    s, e = as_date(start), as_date(end)
    reads = (
        ed_reads.where((F.col("vee_flag") == "V") & day_keys_between("bill_date", s, e))
        .select("meter_id", key_to_date("bill_date").alias("read_day"))
        .where(F.col("read_day").between(F.lit(s), F.lit(e)))
        .distinct()
    )
    accounts = prepaid_accounts.select("meter_id").where(F.col("meter_id").isNotNull()).distinct()
    return reads.join(accounts, "meter_id", "left_semi")


def _bill_keys(prepaid_bills: DataFrame, start, end) -> DataFrame:
    """Distinct ``(meter_id, read_day)`` a bill covers: issue time plus one day, at midnight.

    Only bills issued the day before a reading day in range can match, so the
    scan is limited to those issue days (a range the Parquet reader can use).
    """
    s, e = as_date(start), as_date(end)
    covered = F.timestamp_add("DAY", F.lit(1), F.col("blissue_dt"))
    issued = on_days("blissue_dt", s - dt.timedelta(days=1), e - dt.timedelta(days=1))
    return (
        prepaid_bills.where(F.col("blissue_dt").isNotNull() & issued)
        .select("meter_id", covered.alias("covers"))
        .where(F.col("covers") == F.to_date("covers").cast("timestamp_ntz"))
        .select("meter_id", F.to_date("covers").alias("read_day"))
        .distinct()
    )


def _billed_readings(prepaid_accounts, ed_reads, prepaid_bills, start, end) -> DataFrame:
    reads = _prepaid_readings(prepaid_accounts, ed_reads, start, end)
    bills = _bill_keys(prepaid_bills, start, end).withColumn("billed", F.lit(True))
    return reads.join(bills, ["meter_id", "read_day"], "left").select(
        "meter_id", F.date_sub("read_day", 1).alias("day"), F.coalesce("billed", F.lit(False)).alias("billed"))


def prepaid_accounts_by_creation_day(prepaid_accounts: DataFrame) -> DataFrame:
    """Accounts created per day: distinct meters, those billing-stopped, and the live rest."""
    rows = prepaid_accounts.where(F.col("create_date").isNotNull())
    return (
        rows.groupBy(F.to_date("create_date").alias("day"))
        .agg(
            F.count_distinct("meter_id").alias("accounts"),
            F.count_distinct(F.when(F.col("billing_status") == STOPPED, F.col("meter_id"))).alias("stopped"),
        )
        .withColumn("live", F.col("accounts") - F.col("stopped"))
    )


def prepaid_billing_reconciliation(prepaid_accounts, ed_reads, prepaid_bills, start, end) -> DataFrame:
    """Per day: meters read and billed, beside accounts created that day, stopped and live.

    The account side counts the accounts *created* on the day, not the
    installed base, and days on which no account was created drop out;
    ``prepaid_installed_base_by_day`` reports the base.
    """
    billed = _billed_readings(prepaid_accounts, ed_reads, prepaid_bills, start, end)
    reads = billed.groupBy("day").agg(
        F.count_distinct("meter_id").alias("read_meters"),
        F.count_distinct(F.when(F.col("billed"), F.col("meter_id"))).alias("billed"),
    )
    created = prepaid_accounts_by_creation_day(prepaid_accounts)
    return (
        created.join(reads, "day")
        .select("day", "accounts", "stopped", "live", "read_meters", "billed",
                (F.col("read_meters") - F.col("billed")).alias("unbilled"))
        .orderBy("day")
    )


def prepaid_unbilled_meters(prepaid_accounts, ed_reads, prepaid_bills, start, end) -> DataFrame:
    """Per reporting day: prepaid meters with an accepted reading and no matching bill."""
    billed = _billed_readings(prepaid_accounts, ed_reads, prepaid_bills, start, end)
    return billed.where(~F.col("billed")).select("day", "meter_id")


def prepaid_installed_base_by_day(prepaid_accounts: DataFrame, start, end) -> DataFrame:
    """For each day of the range: meters with an account created by then, stopped and live.

    Each meter contributes from the day of its first account (and of its
    first stopped account); the per-day totals are running sums over the
    range, so no calendar-by-meter product is built.
    """
    s, e = as_date(start), as_date(end)
    per_meter = (
        prepaid_accounts.where(F.col("meter_id").isNotNull() & F.col("create_date").isNotNull())
        .groupBy("meter_id")
        .agg(
            F.min("create_date").alias("first_any"),
            F.min(F.when(F.col("billing_status") == STOPPED, F.col("create_date"))).alias("first_stopped"),
        )
    )

    def arrivals(col: str, name: str) -> DataFrame:
        first = F.greatest(F.to_date(col), F.lit(s))
        return (
            per_meter.where(F.col(col).isNotNull() & (F.to_date(col) <= F.lit(e)))
            .groupBy(first.alias("day")).agg(F.count(F.lit(1)).alias(name))
        )

    days = calendar(prepaid_accounts.sparkSession, s, e)
    # The calendar has one row per day of the range: a single window over it is small.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = days.join(arrivals("first_any", "new_base"), "day", "left").join(arrivals("first_stopped", "new_stopped"), "day", "left")
    return out.select(
        "day",
        F.sum(F.coalesce("new_base", F.lit(0))).over(running).cast("long").alias("base_meters"),
        F.sum(F.coalesce("new_stopped", F.lit(0))).over(running).cast("long").alias("stopped"),
    ).withColumn("live", F.col("base_meters") - F.col("stopped"))


def billing_stopped_meters_with_reads(prepaid_accounts: DataFrame, ed_reads: DataFrame, start, end) -> DataFrame:
    """Billing-stopped meters that still send accepted daily readings, with their read days."""
    stopped = prepaid_accounts.where(F.col("billing_status") == STOPPED).select("meter_id").distinct()
    reads = ed_reads.where(
        (F.col("vee_flag") == "V") & (F.col("record_status") == 1) & day_keys_between("bill_date", start, end))
    return (
        reads.select("meter_id", "bill_date").join(stopped, "meter_id", "left_semi")
        .groupBy("meter_id").agg(F.count_distinct("bill_date").alias("read_days"))
    )


def prepaid_duplicate_bills(prepaid_bills: DataFrame) -> DataFrame:
    """Bills issued more than once for the same meter and issue time."""
    return (
        prepaid_bills.groupBy("meter_id", "blissue_dt")
        .agg(
            F.count(F.lit(1)).alias("bills"),
            F.sort_array(F.collect_list("bill_id")).alias("bill_ids"),
            F.sum("bill_amount").alias("total_amount"),
        )
        .where(F.col("bills") >= 2)
    )




def prepaid_billed_vs_metered(prepaid_accounts, prepaid_bills, ed_reads, start, end) -> DataFrame:
    """Per prepaid meter: bills and energy billed in the period against the advance of its register.

    The register is read at the midnights that start and end the period; without both
    readings there is no advance.  A bill issued twice counts twice.
    """
    s, e = as_date(start), as_date(end)
    closing = e + dt.timedelta(days=1)
    billed = prepaid_bills.where(on_days("blissue_dt", s, e)).groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("bills"), F.sum("units_kwh").alias("billed_kwh"))
    readings = ed_reads.where(
        F.col("bill_date").isin(key_of(s), key_of(closing)) & (F.col("vee_flag") == "V")
        & (F.col("record_status") == 1) & (F.col("d_type") == 1) & F.col("kwh_cum").isNotNull())
    best = best_per_key(readings, ["meter_id", "bill_date"], asc_nulls_last("received_ts"), ["kwh_cum"])

    def register(day: dt.date):
        return F.max(F.when(F.col("bill_date") == key_of(day), F.col("kwh_cum")))

    advance = best.groupBy("meter_id").agg((register(closing) - register(s)).alias("metered_kwh"))
    return (
        prepaid_accounts.select("meter_id").distinct()
        .join(billed, "meter_id", "left").join(advance, "meter_id", "left")
        .select(
            "meter_id", F.coalesce("bills", F.lit(0)).cast("long").alias("bills"),
            F.coalesce("billed_kwh", F.lit(0.0)).alias("billed_kwh"), "metered_kwh")
        .withColumn("gap_kwh", F.round(F.col("billed_kwh") - F.col("metered_kwh"), 2))
    )


def prepaid_unbilled_causes(prepaid_accounts, prepaid_bills, ed_reads, ingest_log, start, end) -> DataFrame:
    """For each live prepaid meter and day without a bill: where its daily reading got stuck.

    The reading of a day is taken at the midnight that ends it.  How far it came is the
    furthest stage with a trace of it: accepted readings, full staging, the head-end.
    """
    s, e = as_date(start), as_date(end)
    meters = prepaid_accounts.groupBy("meter_id").agg(
        F.to_date(F.min("create_date")).alias("since"),
        F.max(F.coalesce(F.col("billing_status") == STOPPED, F.lit(False))).alias("stopped"))
    live = meters.where(~F.col("stopped") & (F.col("since") <= F.lit(e)) & F.lit(s <= e)).select(
        "meter_id", F.explode(F.sequence(F.greatest("since", F.lit(s)), F.lit(e))).alias("day"))
    bills = prepaid_bills.where(
        on_days("blissue_dt", s, e) & (F.col("blissue_dt") == F.to_date("blissue_dt").cast("timestamp_ntz"))
    ).select("meter_id", F.to_date("blissue_dt").alias("day"))

    first, last = s + dt.timedelta(days=1), e + dt.timedelta(days=1)
    accepted = ed_reads.where((F.col("vee_flag") == "V") & day_keys_between("bill_date", first, last)).select(
        "meter_id", key_to_date("bill_date").alias("taken"), F.lit(3).alias("stage"))
    success = F.col("status") == "Success"
    stage = F.when((F.col("stage") == "MDMS") & success & (F.col("status_message") == "Successfully Completed"), 2).when(
        (F.col("stage") == "HES") & success, 1)
    received = ingest_log.where((F.col("profile") == "ED") & on_days("meter_time", first, last)).select(
        "meter_id", F.to_date("meter_time").alias("taken"), stage.alias("stage")).where(F.col("stage").isNotNull())
    reached = accepted.unionByName(received).groupBy("meter_id", F.date_sub("taken", 1).alias("day")).agg(
        F.max("stage").alias("stage"))
    stuck = F.when(F.col("stage") == 3, "BILLING").when(F.col("stage") == 2, "VALIDATION").when(
        F.col("stage") == 1, "STAGING").otherwise("HEADEND")
    return live.join(bills, ["meter_id", "day"], "left_anti").join(reached, ["meter_id", "day"], "left").select(
        "day", "meter_id", stuck.alias("stuck_at"))


# -- reference SQL (DuckDB), each for the report's default parameters --------------------

PREPAID_BILLED_VS_METERED_SQL = """
WITH reg AS (
  SELECT meter_id, bill_date, kwh_cum FROM ed_reads
  WHERE vee_flag = 'V' AND record_status = 1 AND d_type = 1 AND kwh_cum IS NOT NULL AND bill_date IN (20241229, 20250105)
  QUALIFY row_number() OVER (PARTITION BY meter_id, bill_date ORDER BY received_ts NULLS LAST, kwh_cum) = 1
), b AS (
  SELECT meter_id, count(*) AS bills, sum(units_kwh) AS kwh FROM prepaid_bills
  WHERE CAST(blissue_dt AS DATE) BETWEEN DATE '2024-12-29' AND DATE '2025-01-04' GROUP BY meter_id
)
SELECT a.meter_id, coalesce(b.bills, 0) AS bills, coalesce(b.kwh, 0) AS billed_kwh, c.kwh_cum - o.kwh_cum AS metered_kwh,
       round(coalesce(b.kwh, 0) - (c.kwh_cum - o.kwh_cum), 2) AS gap_kwh
FROM (SELECT DISTINCT meter_id FROM prepaid_accounts) a
LEFT JOIN b USING (meter_id)
LEFT JOIN reg o ON o.meter_id = a.meter_id AND o.bill_date = 20241229
LEFT JOIN reg c ON c.meter_id = a.meter_id AND c.bill_date = 20250105
"""

PREPAID_UNBILLED_CAUSES_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM unnest(generate_series(TIMESTAMP '2024-12-29', TIMESTAMP '2025-01-04', INTERVAL 1 DAY)) t(d)
), live AS (
  SELECT DISTINCT d.day, a.meter_id FROM days d JOIN prepaid_accounts a ON a.create_date < CAST(d.day + 1 AS TIMESTAMP)
  WHERE a.meter_id NOT IN (SELECT meter_id FROM prepaid_accounts WHERE billing_status = 'BS')
)
SELECT day, meter_id, CASE
  WHEN EXISTS (SELECT 1 FROM ed_reads r WHERE r.meter_id = live.meter_id AND r.vee_flag = 'V'
    AND r.bill_date = CAST(strftime(live.day + 1, '%Y%m%d') AS INTEGER)) THEN 'BILLING'
  WHEN EXISTS (SELECT 1 FROM ingest_log i WHERE i.meter_id = live.meter_id AND i.profile = 'ED' AND i.stage = 'MDMS'
    AND i.status = 'Success' AND i.status_message = 'Successfully Completed'
    AND CAST(i.meter_time AS DATE) = live.day + 1) THEN 'VALIDATION'
  WHEN EXISTS (SELECT 1 FROM ingest_log i WHERE i.meter_id = live.meter_id AND i.profile = 'ED' AND i.stage = 'HES'
    AND i.status = 'Success' AND CAST(i.meter_time AS DATE) = live.day + 1) THEN 'STAGING'
  ELSE 'HEADEND' END AS stuck_at
FROM live
WHERE NOT EXISTS (SELECT 1 FROM prepaid_bills b WHERE b.meter_id = live.meter_id AND b.blissue_dt = CAST(live.day AS TIMESTAMP))
"""

_READINGS = """reads AS (
  SELECT DISTINCT meter_id,
         CAST(try_strptime(CAST(bill_date AS VARCHAR), '%Y%m%d') AS TIMESTAMP) AS read_ts
  FROM ed_reads
  WHERE vee_flag = 'V' AND bill_date BETWEEN 20241229 AND 20250104
    AND meter_id IN (SELECT meter_id FROM prepaid_accounts)
), marked AS (
  SELECT meter_id, CAST(read_ts AS DATE) - 1 AS day,
         EXISTS (SELECT 1 FROM prepaid_bills b
                 WHERE b.meter_id = reads.meter_id AND b.blissue_dt + INTERVAL 1 DAY = reads.read_ts) AS billed
  FROM reads WHERE read_ts IS NOT NULL
)"""

PREPAID_BILLING_RECONCILIATION_SQL = f"""
WITH {_READINGS}, r AS (
  SELECT day, count(DISTINCT meter_id) AS read_meters, count(DISTINCT meter_id) FILTER (WHERE billed) AS billed
  FROM marked GROUP BY day
), a AS (
  SELECT CAST(create_date AS DATE) AS day, count(DISTINCT meter_id) AS accounts,
         count(DISTINCT meter_id) FILTER (WHERE billing_status = 'BS') AS stopped
  FROM prepaid_accounts GROUP BY 1
)
SELECT a.day, a.accounts, a.stopped, a.accounts - a.stopped AS live, r.read_meters, r.billed,
       r.read_meters - r.billed AS unbilled
FROM a JOIN r ON r.day = a.day
ORDER BY a.day
"""

PREPAID_UNBILLED_METERS_SQL = f"""
WITH {_READINGS}
SELECT DISTINCT day, meter_id FROM marked WHERE NOT billed
"""

PREPAID_ACCOUNTS_BY_CREATION_DAY_SQL = """
SELECT CAST(create_date AS DATE) AS day, count(DISTINCT meter_id) AS accounts,
       count(DISTINCT meter_id) FILTER (WHERE billing_status = 'BS') AS stopped,
       count(DISTINCT meter_id) - count(DISTINCT meter_id) FILTER (WHERE billing_status = 'BS') AS live
FROM prepaid_accounts WHERE create_date IS NOT NULL
GROUP BY 1
"""

PREPAID_INSTALLED_BASE_BY_DAY_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM unnest(generate_series(TIMESTAMP '2024-12-29', TIMESTAMP '2025-01-04', INTERVAL 1 DAY)) t(d)
)
SELECT days.day,
       count(DISTINCT a.meter_id) AS base_meters,
       count(DISTINCT a.meter_id) FILTER (WHERE a.billing_status = 'BS') AS stopped,
       count(DISTINCT a.meter_id) - count(DISTINCT a.meter_id) FILTER (WHERE a.billing_status = 'BS') AS live
FROM days LEFT JOIN prepaid_accounts a ON a.create_date < CAST(days.day + 1 AS TIMESTAMP)
GROUP BY days.day
"""

BILLING_STOPPED_METERS_WITH_READS_SQL = """
SELECT meter_id, count(DISTINCT bill_date) AS read_days
FROM ed_reads
WHERE vee_flag = 'V' AND record_status = 1 AND bill_date BETWEEN 20241229 AND 20250104
  AND meter_id IN (SELECT meter_id FROM prepaid_accounts WHERE billing_status = 'BS')
GROUP BY meter_id
"""

PREPAID_DUPLICATE_BILLS_SQL = """
SELECT meter_id, blissue_dt, count(*) AS bills, list_sort(list(bill_id)) AS bill_ids, sum(bill_amount) AS total_amount
FROM prepaid_bills
GROUP BY meter_id, blissue_dt HAVING count(*) >= 2
"""
