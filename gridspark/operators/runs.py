"""Longest run of consecutive days on which something did not happen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.dates import as_date
from gridspark.operators.best import best_per_key


def longest_absence(
    keys: DataFrame,
    present: DataFrame,
    key: str,
    start,
    end,
    length_name: str = "longest_days",
    start_name: str = "run_start",
) -> DataFrame:
    """Per key of ``keys``: the longest run of days in ``[start, end]`` absent from ``present``.

    ``present`` holds ``(key, day DATE)`` rows.  The earliest run wins ties; a
    key with no absent day gets length 0 and a NULL start.  Only the present
    days and two sentinel days per key are sorted, per key, so the work is
    bounded by the range length and not by a calendar cross product.
    """
    s, e = as_date(start), as_date(end)
    k = keys.select(key).distinct()
    if s > e:
        return k.select(key, F.lit(0).alias(length_name), F.lit(None).cast("date").alias(start_name))
    days = (
        present.where(F.col("day").between(F.lit(s), F.lit(e)))
        .join(k, key, "left_semi")
        .select(key, "day")
        .distinct()
    )
    edges = k.select(key, F.explode(F.array(F.lit(s - dt.timedelta(days=1)), F.lit(e + dt.timedelta(days=1)))).alias("day"))
    marks = days.unionByName(edges)
    w = Window.partitionBy(key).orderBy("day")
    gaps = (
        marks.withColumn("_next", F.lead("day").over(w))
        .where(F.col("_next").isNotNull())
        .select(key,
                (F.datediff("_next", "day") - 1).alias("_len"),
                F.date_add("day", 1).alias("_from"))
        .where(F.col("_len") > 0)
    )
    longest = best_per_key(gaps, [key], [-F.col("_len"), F.col("_from")], ["_len", "_from"])
    return k.join(longest, key, "left").select(
        key,
        F.coalesce(F.col("_len"), F.lit(0)).cast("int").alias(length_name),
        F.col("_from").alias(start_name),
    )
