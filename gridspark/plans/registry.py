"""The meter registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.operators.best import asc_nulls_last, best_per_key, desc_time_nulls_last

REGISTRY_COLUMNS = ["meter_id", "vendor_id", "meter_kind", "installed_ts", "updated_ts"]


def meter_registry_current(meter_master: DataFrame) -> DataFrame:
    """One row per meter: the latest registration (NULL times oldest), smallest vendor id on ties."""
    return best_per_key(
        meter_master,
        ["meter_id"],
        [*desc_time_nulls_last("updated_ts"), *asc_nulls_last("vendor_id")],
        REGISTRY_COLUMNS,
    ).select(*REGISTRY_COLUMNS)


def meters_with_multiple_vendors(meter_master: DataFrame) -> DataFrame:
    """Meters registered under two or more distinct vendor ids."""
    return (
        meter_master.groupBy("meter_id")
        .agg(F.sort_array(F.collect_set("vendor_id")).alias("vendor_ids"),
             F.count(F.lit(1)).alias("registrations"))
        .where(F.size("vendor_ids") >= 2)
    )


def registrations(meter_master: DataFrame) -> DataFrame:
    """The registration that counts for each meter and time: smallest vendor id, then smallest kind."""
    return best_per_key(
        meter_master, ["meter_id", "updated_ts"], [*asc_nulls_last("vendor_id"), *asc_nulls_last("meter_kind")],
        REGISTRY_COLUMNS).select(*REGISTRY_COLUMNS)


def meter_registry_history(registered: DataFrame) -> DataFrame:
    """Periods with one vendor and kind per meter, from rows of ``registrations``.

    A registration that changes neither joins the period before it.  The last period is
    the current one; a first period of unknown start has none.
    """
    in_order = Window.partitionBy("meter_id").orderBy(F.asc_nulls_first("updated_ts"))
    same = F.lag(F.struct("vendor_id", "meter_kind")).over(in_order).eqNullSafe(F.struct("vendor_id", "meter_kind"))
    changes = registered.withColumn("same", same).where(~F.col("same"))
    return changes.select(
        "meter_id", "vendor_id", "meter_kind", F.col("updated_ts").alias("valid_from"),
        F.lead("updated_ts").over(in_order).alias("valid_to"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"))


# -- reference SQL (DuckDB) ------------------------------------------------------------------

METER_REGISTRY_HISTORY_SQL = """
WITH r AS (
  SELECT meter_id, updated_ts, vendor_id, meter_kind FROM meter_master
  QUALIFY row_number() OVER (PARTITION BY meter_id, updated_ts ORDER BY vendor_id NULLS LAST, meter_kind NULLS LAST) = 1
), c AS (
  SELECT * FROM r
  WINDOW w AS (PARTITION BY meter_id ORDER BY updated_ts NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR vendor_id IS DISTINCT FROM lag(vendor_id) OVER w
    OR meter_kind IS DISTINCT FROM lag(meter_kind) OVER w
)
SELECT meter_id, vendor_id, meter_kind, updated_ts AS valid_from, lead(updated_ts) OVER w AS valid_to,
       row_number() OVER w = count(*) OVER (PARTITION BY meter_id) AS is_current
FROM c WINDOW w AS (PARTITION BY meter_id ORDER BY updated_ts NULLS FIRST)
"""

METER_REGISTRY_CURRENT_SQL = """
SELECT meter_id, vendor_id, meter_kind, installed_ts, updated_ts
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY meter_id
    ORDER BY updated_ts DESC NULLS LAST, vendor_id NULLS LAST, meter_kind NULLS FIRST, installed_ts NULLS FIRST) AS rn
  FROM meter_master)
WHERE rn = 1
"""

METERS_WITH_MULTIPLE_VENDORS_SQL = """
SELECT meter_id, list_sort(list(DISTINCT vendor_id) FILTER (WHERE vendor_id IS NOT NULL)) AS vendor_ids,
       count(*) AS registrations
FROM meter_master
GROUP BY meter_id HAVING count(DISTINCT vendor_id) >= 2
"""
