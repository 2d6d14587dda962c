"""Feeder reconciliations kept from load to load.

Late readings, downstream rows and audits change the figures of days long reported.  Each
refresh knows the rows that had arrived by its time.  It finds the days on which rows have
arrived since the refresh before it, counts these days again and keeps the new figures
beside the old ones; all other days keep what they had.  So every day's figures can be read
as they stood at any refresh, and two refreshes compared.

A row without an arrival time is known to every refresh, but does not by itself cause a
day to be counted again.  The figures belong to one list of feeder meters: when the
network hierarchy gets another list, the next refresh counts all days.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.dates import day_key, ts_literal
from gridspark.operators.feeders import feeder_meters
from gridspark.plans.feeders import reconcile
from gridspark.sources.kept import BATCH, current_runs, log_run, read_kept, write_run

ARRIVAL = {"lp_reads": "received_ts", "ed_reads": "received_ts", "meter_event_log": "logged_ts",
           "nfms_feed": "loaded_ts", "nfms_audit_log": "audit_ts"}
#: With more changed days than this, a refresh counts all days.
MOST_DAYS = 1000
COUNTS = ["source_meters", "delivered_meters", "audited_feeders"]
FIGURES = T.StructType([
    T.StructField("known_until", T.TimestampNTZType()), T.StructField("profile", T.StringType()),
    T.StructField("day_key", T.IntegerType()), *(T.StructField(c, T.LongType()) for c in COUNTS)])
PROFILES = ("BLOCK", "DAILY", "EVENT")


def _sides(profile: str, tables: dict[str, DataFrame]) -> list[DataFrame]:
    """What counts for a profile at the source, downstream and in the audits, each with its ``day_key``."""
    table, day, counts, audit = {
        "BLOCK": ("lp_reads", "day_key", (F.col("vee_flag") == "V") & F.col("block_no").isNotNull(), "BlockLoad"),
        "DAILY": ("ed_reads", "bill_date", (F.col("vee_flag") == "V") & (F.col("d_type") == 1), "DailyProfile"),
        "EVENT": ("meter_event_log", "event_date", F.lit(True), "DeviceEvent"),
    }[profile]
    delivered_on = day_key("meter_time") if profile == "EVENT" else F.col("lp_date")
    return [
        tables[table].where(counts).withColumn("day_key", F.col(day)),
        tables["nfms_feed"].where(F.col("profile") == profile).withColumn("day_key", delivered_on),
        tables["nfms_audit_log"].where(F.col("profile_name") == audit).withColumn("day_key", day_key("meter_time")),
    ]


def _arrived(tables: dict[str, DataFrame], until: str, after: str | None = None) -> dict[str, DataFrame]:
    def when(column: str) -> Column:
        known = F.col(column) <= ts_literal(until)
        return known | F.col(column).isNull() if after is None else known & (F.col(column) > ts_literal(after))

    return {name: df.where(when(ARRIVAL[name])) for name, df in tables.items()}


def changed_days(tables: dict[str, DataFrame], after: str, until: str) -> dict[str, list[int]] | None:
    """Days of each profile for which rows arrived after one time and by another; None for more than MOST_DAYS."""
    new = _arrived(tables, until, after)
    days = [side.select(F.lit(profile).alias("profile"), "day_key") for profile in PROFILES for side in _sides(profile, new)]
    found = reduce(DataFrame.unionByName, days).where(F.col("day_key").isNotNull()).distinct().limit(MOST_DAYS + 1).collect()
    if len(found) > MOST_DAYS:
        return None
    return {profile: sorted(r.day_key for r in found if r.profile == profile) for profile in PROFILES}


def day_figures(tables: dict[str, DataFrame], feeders: DataFrame, until: str, days: dict[str, list[int]] | None) -> DataFrame:
    """The three counts for each profile and day, from the rows known at a time; of all days or of those given."""
    known, results = _arrived(tables, until), []
    for profile in PROFILES:
        wanted = F.col("day_key").isNotNull() if days is None else F.col("day_key").isin(days[profile])
        source, delivered, audited = (side.where(wanted) for side in _sides(profile, known))
        counts = reconcile(source.join(feeders, "meter_id", "left_semi"), delivered, audited)
        results.append(counts.select(ts_literal(until).alias("known_until"), F.lit(profile).alias("profile"), "day_key", *COUNTS))
    return reduce(DataFrame.unionByName, results)


def refresh(spark: SparkSession, tables: dict[str, DataFrame], feeders: DataFrame, target: str, until: str) -> dict[str, list[int]] | None:
    """Keep the figures known at ``until``; returns the days counted (None for all).  A repeated refresh does nothing."""
    runs = current_runs(spark, target)
    done = [] if runs is None else [r[BATCH] for r in runs.select(BATCH).collect()]
    if until in done:
        return {profile: [] for profile in PROFILES}
    before = max((time for time in done if time < until), default=None)
    days = None if before is None else changed_days(tables, before, until)
    log_run(spark, target, write_run(day_figures(tables, feeders, until, days), target), until)
    return days


def figures_at(kept: DataFrame, until: str) -> DataFrame:
    """The figures of every day as the refresh at ``until`` left them."""
    latest = F.max_by(F.struct(*COUNTS), "known_until").alias("latest")
    return kept.where(F.col("known_until") <= ts_literal(until)).groupBy("profile", "day_key").agg(latest).select("profile", "day_key", "latest.*")


def feeder_report_restatements(
    spark: SparkSession, tables: dict[str, DataFrame], network_hierarchy: DataFrame, folder: str, previous_run, this_run,
) -> DataFrame:
    """Refresh the kept figures for both times and list the days whose counts differ between them."""
    feeders = feeder_meters(network_hierarchy)
    size, digest = feeders.agg(F.count("*"), F.sum(F.xxhash64("meter_id").cast("decimal(38,0)"))).first()
    target = f"{folder}/feeders-{size}-{digest or 0}"
    times = [dt.datetime.fromisoformat(str(t)).strftime("%Y-%m-%d %H:%M:%S.%f") for t in (previous_run, this_run)]
    for time in times:
        refresh(spark, tables, feeders, target, time)
    kept = read_kept(spark, target, FIGURES)
    before = figures_at(kept, times[0]).withColumnsRenamed({c: f"{c}_before" for c in COUNTS})
    both = figures_at(kept, times[1]).join(before, ["profile", "day_key"], "left")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"{c}_before")) for c in COUNTS])
    return both.where(~same).select("profile", "day_key", *(name for c in COUNTS for name in (f"{c}_before", c)))


# -- reference SQL (DuckDB): every day counted anew for both times -----------------------------

def _figures_sql(until: str) -> str:
    def side(profile: str, table: str, day: str, counted: str, arrival: str, where: str) -> str:
        return f"""SELECT '{profile}' AS profile, {day} AS day_key, count(DISTINCT {counted}) AS n FROM {table}
        WHERE ({arrival} IS NULL OR {arrival} <= TIMESTAMP '{until}') AND {where} GROUP BY ALL"""

    fed = "meter_id IN (SELECT meter_id FROM network_hierarchy WHERE element_type = 'F' AND record_status = 1)"
    time_key = "CAST(strftime(meter_time, '%Y%m%d') AS INTEGER)"
    source = " UNION ALL ".join([
        side("BLOCK", "lp_reads", "day_key", "meter_id", "received_ts", f"vee_flag = 'V' AND block_no IS NOT NULL AND {fed}"),
        side("DAILY", "ed_reads", "bill_date", "meter_id", "received_ts", f"vee_flag = 'V' AND d_type = 1 AND {fed}"),
        side("EVENT", "meter_event_log", "event_date", "meter_id", "logged_ts", fed)])
    delivered = " UNION ALL ".join(
        side(p, "nfms_feed", time_key if p == "EVENT" else "lp_date", "meter_id", "loaded_ts", f"profile = '{p}'") for p in PROFILES)
    audited = " UNION ALL ".join(
        side(p, "nfms_audit_log", time_key, "feeder_code", "audit_ts", f"profile_name = '{name}'")
        for p, name in (("BLOCK", "BlockLoad"), ("DAILY", "DailyProfile"), ("EVENT", "DeviceEvent")))
    return f"""SELECT s.profile, s.day_key, s.n AS source_meters, d.n AS delivered_meters, a.n AS audited_feeders
    FROM ({source}) s LEFT JOIN ({delivered}) d USING (profile, day_key) LEFT JOIN ({audited}) a USING (profile, day_key)
    WHERE s.day_key IS NOT NULL"""


FEEDER_REPORT_RESTATEMENTS_SQL = f"""
SELECT n.profile, n.day_key, p.source_meters AS source_meters_before, n.source_meters,
       p.delivered_meters AS delivered_meters_before, n.delivered_meters,
       p.audited_feeders AS audited_feeders_before, n.audited_feeders
FROM ({_figures_sql('2025-01-06 06:00')}) n LEFT JOIN ({_figures_sql('2025-01-05 06:00')}) p USING (profile, day_key)
WHERE (n.source_meters, n.delivered_meters, n.audited_feeders) IS DISTINCT FROM (p.source_meters, p.delivered_meters, p.audited_feeders)
"""
