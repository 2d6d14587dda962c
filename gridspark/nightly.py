"""The nightly run: load the day's tables, then refresh every dashboard report from them.

Receipts, readings, events and downstream rows go to tables partitioned by day; rows
without a meter or a real day are set aside with the reason.  The reports of the menu
read the loaded tables, and their figures are kept as one row per report, day and
figure row.  The load log tells what was loaded and rejected per table and day.

Every table is written as a run that counts once it is logged, so running again on the
same input replaces what the run before wrote and loads no row twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark import reports, schemas
from gridspark.functions.dates import as_date, key_to_date
from gridspark.plans import loading
from gridspark.session import warehouse_path
from gridspark.sources.kept import read_days, replace_days, replace_table
from gridspark.sources.tables import Lake, table_path

LOAD_DAY = "load_day"
#: Figures are replaced by report and day.
REPORT_DAY = "report_day"
FIGURES = T.StructType([
    T.StructField("report", T.StringType()), T.StructField("day", T.DateType()), T.StructField("figures", T.StringType()),
    T.StructField(REPORT_DAY, T.StringType())])


def day_of(table: str) -> Column:
    """The calendar day that a row of a loaded table belongs to; null without a real one."""
    return {
        "ingest_log": F.to_date("meter_time"),
        "lp_reads": key_to_date("day_key"),
        "ed_reads": key_to_date("bill_date"),
        "meter_event_log": key_to_date("event_date"),
        "nfms_feed": F.when(F.col("profile") == "EVENT", F.to_date("meter_time")).otherwise(key_to_date("lp_date")),
    }[table]


LOADED = ("ingest_log", "lp_reads", "ed_reads", "meter_event_log", "nfms_feed")


class LoadedLake(Lake):
    """A lake in which some tables, partitioned by LOAD_DAY, come from the nightly run."""

    def __init__(self, spark: SparkSession, root: str, loaded: dict[str, DataFrame], folder: str):
        super().__init__(spark, root)
        self.loaded, self.stored_in = loaded, folder

    def table(self, name: str) -> DataFrame:
        return self.loaded[name].drop(LOAD_DAY) if name in self.loaded else super().table(name)

    def between(self, name: str, start, end) -> DataFrame:
        if name not in self.loaded:
            return super().between(name, start, end)
        return self.loaded[name].where(F.col(LOAD_DAY).between(as_date(start), as_date(end))).drop(LOAD_DAY)


def load_table(spark: SparkSession, root: str, table: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Accepted rows with their LOAD_DAY, and rejected ones with their reason, both as stored."""
    source, quarantine = table_path(root, table), f"{folder}/{table}_rejected"
    rules = [(F.col("meter_id").isNull(), "missing meter_id"), (day_of(table).isNull(), "no real day")]
    if table == "lp_reads":
        rules.append((F.col("block_no").isNotNull() & ~F.col("block_no").between(0, 47), "block_no outside 0-47"))
    accepted = loading.load_with_quarantine(
        spark, source, schemas.TABLES[table], rules, [day_of(table).alias(LOAD_DAY)], [LOAD_DAY], f"{folder}/{table}", quarantine)
    return accepted, loading.read_quarantine(spark, quarantine, schemas.TABLES[table], source)


def figures(report: DataFrame, name: str) -> DataFrame:
    """Rows of a report as ``report``, ``day`` (null for figures of no single day) and ``figures`` (JSON)."""
    day = next((F.col(c) if t == "date" else key_to_date(c) for c, t in report.dtypes if c in ("day", "day_key")), F.lit(None))
    day = day.cast("date")
    return report.select(
        F.lit(name).alias("report"), day.alias("day"), F.to_json(F.struct("*")).alias("figures"),
        F.concat_ws(" ", F.lit(name), day).alias(REPORT_DAY))


def refreshed_days(spark: SparkSession, start, end) -> DataFrame:
    """Each report with the days whose figures a run replaces: those asked for, or that of no single day."""
    days = [as_date(start) + dt.timedelta(days=n) for n in range((as_date(end) - as_date(start)).days + 1)]
    names = [f"{name} {day}" for name in reports.menu() for day in (days[:1] if name in reports.DAY_REPORTS else days)]
    return spark.createDataFrame([(name,) for name in [*names, *reports.menu()]], f"{REPORT_DAY} string")


def kept_figures(spark: SparkSession, root: str) -> DataFrame | None:
    """``report``, ``day`` and ``figures`` of all nightly runs on ``root``, the latest run for each report and day."""
    found = read_days(spark, f"{nightly_folder(spark, root)}/report_figures", FIGURES, REPORT_DAY)
    return None if found is None else found.drop(REPORT_DAY)


def nightly_folder(spark: SparkSession, root: str) -> str:
    return warehouse_path(spark, f"nightly/{loading.batch_id(root)}")


def nightly_load_and_report(
    spark: SparkSession, root: str, start: dt.date = reports.WEEK_START, end: dt.date = reports.WEEK_END,
) -> DataFrame:
    """Load, report and return the load log: loaded and rejected rows per table and day."""
    folder = nightly_folder(spark, root)
    loaded, counts = {}, []
    for table in LOADED:
        accepted, rejected = load_table(spark, root, table, folder)
        loaded[table] = accepted
        for rows, day, good in ((accepted, F.col(LOAD_DAY), 1), (rejected, day_of(table), 0)):
            counts.append(rows.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(table).alias("table_name"), "day", (F.col("n") * good).alias("loaded"), (F.col("n") * (1 - good)).alias("rejected")))
    lake = LoadedLake(spark, root, loaded, folder)
    refreshed = [figures(reports.run_report(spark, lake, name, start, end), name) for name in reports.menu()]
    replace_days(reduce(DataFrame.unionByName, refreshed), f"{folder}/report_figures", REPORT_DAY, refreshed_days(spark, start, end))
    log = reduce(DataFrame.unionByName, counts).groupBy("table_name", "day").agg(
        F.sum("loaded").alias("loaded_rows"), F.sum("rejected").alias("rejected_rows"))
    return replace_table(log, f"{folder}/load_log")


# -- reference SQL (DuckDB) ------------------------------------------------------------------

def _day_sql(column: str) -> str:
    day = f"try_strptime(CAST({column} AS VARCHAR), '%Y%m%d')"
    return f"CASE WHEN strftime({day}, '%Y%m%d') = CAST({column} AS VARCHAR) THEN CAST({day} AS DATE) END"


NIGHTLY_LOAD_AND_REPORT_SQL = f"""
WITH r AS (
  SELECT 'ingest_log' AS table_name, meter_id, CAST(meter_time AS DATE) AS day, NULL AS block_no FROM ingest_log
  UNION ALL SELECT 'lp_reads', meter_id, {_day_sql('day_key')}, block_no FROM lp_reads
  UNION ALL SELECT 'ed_reads', meter_id, {_day_sql('bill_date')}, NULL FROM ed_reads
  UNION ALL SELECT 'meter_event_log', meter_id, {_day_sql('event_date')}, NULL FROM meter_event_log
  UNION ALL SELECT 'nfms_feed', meter_id,
    CASE WHEN profile = 'EVENT' THEN CAST(meter_time AS DATE) ELSE {_day_sql('lp_date')} END, NULL FROM nfms_feed
), j AS (
  SELECT table_name, day, meter_id IS NULL OR day IS NULL OR coalesce(block_no NOT BETWEEN 0 AND 47, false) AS bad FROM r
)
SELECT table_name, day, count(*) FILTER (NOT bad) AS loaded_rows, count(*) FILTER (bad) AS rejected_rows FROM j GROUP BY ALL
"""
