"""Validation, estimation and editing (VEE) of raw meter readings.

Block readings (``lp_reads``):

1. One reading per meter, day and block: active rows only, the accepted copy
   before a rejected one, then the earliest arrival (as ``best_block_reads``).
2. Validation: a reading is rejected when its block is outside 0-47, or its
   energy is missing, negative or implausible (10000 kWh or more in half an
   hour), or when its best copy was already rejected upstream.
3. Estimation: every block 0-47 of a meter-day that reported anything is
   expected.  A rejected or absent block is estimated from the nearest
   accepted blocks of the same meter-day: linear interpolation between the
   two sides, or the one side's value at an edge of the day.  A meter-day
   with no accepted block gets no estimates.
4. Editing: estimated values are flagged ``E``; readings that could be
   neither accepted nor estimated keep flag ``I`` with their reason.

Daily register readings (``ed_reads``): one reading per meter and day as in
``best_daily_reads``; rejected when the register is missing, negative, rejected
upstream, higher than the next reading though that one is not lower than the one
before, or lower than an accepted earlier reading (a register never runs backwards).

Readings without a calendar day are rejected as they come.

All steps are aggregations and windows over one meter-day (48 rows) or one
meter's days, so no task ever holds more than one meter's readings.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.dates import key_to_date
from gridspark.plans.readings import best_block_reads, best_daily_reads
from gridspark.sources.kept import replace_table

IMPLAUSIBLE_KWH = 10000.0
BLOCKS = 48

OUTPUT = ["profile", "meter_id", "day_key", "block_no", "value", "vee_flag", "reason"]


def _block_reason() -> Column:
    kwh = F.col("kwh_import")
    return (
        F.when(~F.col("block_no").between(0, BLOCKS - 1) | F.col("block_no").isNull(), "block outside 0-47")
        .when(F.col("vee_flag") == "I", "rejected upstream")
        .when(kwh.isNull(), "missing energy")
        .when(kwh < 0, "negative energy")
        .when(kwh >= IMPLAUSIBLE_KWH, "implausible energy")
    )


def validate_block_reads(lp_reads: DataFrame) -> DataFrame:
    """Per meter-day: every block 0-47 accepted, estimated or rejected (plus odd blocks, rejected)."""
    dated = key_to_date("day_key").isNotNull()
    best = best_block_reads(lp_reads.where(dated))
    checked = best.select("meter_id", "day_key", "block_no", "kwh_import", _block_reason().alias("reason"))

    # Every block of each meter-day that reported anything, generated per meter-day.
    # A full outer join keeps the odd blocks too, so the readings are ranked once.
    days = checked.select("meter_id", "day_key").distinct()
    grid = days.select("meter_id", "day_key", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block_no"))
    full = grid.join(checked, ["meter_id", "day_key", "block_no"], "full_outer")
    in_day = F.col("block_no").between(0, BLOCKS - 1)
    full = full.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & F.col("kwh_import").isNull(), F.lit("block not received"))
        .otherwise(F.col("reason")),
    )
    good = F.col("reason").isNull()
    ok_value = F.when(good, F.col("kwh_import"))
    ok_block = F.when(good, F.col("block_no"))
    day = Window.partitionBy("meter_id", "day_key").orderBy("block_no")
    before = day.rowsBetween(Window.unboundedPreceding, -1)
    after = day.rowsBetween(1, Window.unboundedFollowing)
    sides = full.select(
        "*",
        F.last(ok_value, ignorenulls=True).over(before).alias("v0"),
        F.last(ok_block, ignorenulls=True).over(before).alias("b0"),
        F.first(ok_value, ignorenulls=True).over(after).alias("v1"),
        F.first(ok_block, ignorenulls=True).over(after).alias("b1"),
    )
    interpolated = F.col("v0") + (F.col("v1") - F.col("v0")) * (F.col("block_no") - F.col("b0")) / (F.col("b1") - F.col("b0"))
    estimate = F.when(in_day, F.when(F.col("v0").isNotNull() & F.col("v1").isNotNull(), interpolated).otherwise(
        F.coalesce(F.col("v0"), F.col("v1"))))
    undated = lp_reads.where(~dated & (F.col("record_status") == 1)).select(
        F.lit("LP").alias("profile"), "meter_id", "day_key", "block_no", F.col("kwh_import").alias("value"),
        F.lit("I").alias("vee_flag"), F.lit("no calendar day").alias("reason"))
    return undated.unionByName(sides.select(
        F.lit("LP").alias("profile"), "meter_id", "day_key", "block_no",
        F.when(good, F.col("kwh_import")).when(in_day, estimate).otherwise(F.col("kwh_import")).alias("value"),
        F.when(good, "V").when(estimate.isNotNull(), "E").otherwise("I").alias("vee_flag"),
        "reason",
    ))


def validate_daily_reads(ed_reads: DataFrame) -> DataFrame:
    """Per meter and day: the register reading accepted or rejected with its reason."""
    dated = key_to_date("bill_date").isNotNull()
    best = best_daily_reads(ed_reads.where(dated))
    kwh = F.col("kwh_cum")
    basic = (
        F.when(kwh.isNull(), "missing register").when(kwh < 0, "negative register")
        .when(F.col("vee_flag") == "I", "rejected upstream"))
    by_day = Window.partitionBy("meter_id").orderBy("bill_date")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    later = by_day.rowsBetween(1, Window.unboundedFollowing)
    checked = best.select("*", basic.alias("basic"))
    usable = F.when(F.col("basic").isNull(), kwh)
    before, after = F.last(usable, ignorenulls=True).over(earlier), F.first(usable, ignorenulls=True).over(later)
    # Above both neighbours, which agree with each other, a reading is itself the odd one.
    checked = checked.withColumn("basic", F.coalesce("basic", F.when((kwh > after) & (after >= before), "register above the next one")))
    prior = F.max(F.when(F.col("basic").isNull(), kwh)).over(earlier)
    reason = F.coalesce(F.col("basic"), F.when(kwh < prior, F.lit("register went backwards")))
    undated = ed_reads.where(~dated & (F.col("record_status") == 1)).select(
        F.lit("ED").alias("profile"), "meter_id", F.col("bill_date").alias("day_key"), F.lit(None).cast("int").alias("block_no"),
        F.col("kwh_cum").alias("value"), F.lit("I").alias("vee_flag"), F.lit("no calendar day").alias("reason"))
    return undated.unionByName(checked.select(
        F.lit("ED").alias("profile"), "meter_id", F.col("bill_date").alias("day_key"),
        F.lit(None).cast("int").alias("block_no"), kwh.alias("value"),
        F.when(reason.isNull(), "V").otherwise("I").alias("vee_flag"), reason.alias("reason"),
    ))


def vee_validate_reads(lp_reads: DataFrame, ed_reads: DataFrame) -> DataFrame:
    """Validated block and daily readings in one table, told apart by ``profile``."""
    return validate_block_reads(lp_reads).unionByName(validate_daily_reads(ed_reads)).select(*OUTPUT)


def write_validated(validated: DataFrame, path: str) -> DataFrame:
    """Replace the validated readings at ``path``, accepted (V, E) and rejected (I) ones in partitions of their own."""
    split = validated.withColumn("accepted", F.col("vee_flag") != "I")
    return replace_table(split, path, ["accepted", "profile", "day_key"]).select(*OUTPUT)
