"""Joining rows with the value in force at their time.

A range condition on validity periods would pair every row of a key with all its periods.
Here rows and periods of a key stand in one column of time, and each row takes the values of
the last period before it: one shuffle by key, whatever the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach_in_force(rows: DataFrame, time: str, periods: DataFrame, begins: str, key: str, values: Sequence[str]) -> DataFrame:
    """``rows`` with the ``values`` of the period of their ``key`` that began last by their ``time``.

    A period that begins exactly at a row's time counts.  A null ``begins`` comes before every
    time, so a key's first period can cover all that came before.  Rows whose key has no period
    by then are left out.  All rows of a key meet in one task: reduce them first where a key may
    have very many.
    """
    value = F.struct(*values)
    both = rows.select(F.struct("*").alias("_row"), F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(None).alias("_value")).unionByName(
        periods.select(F.lit(None).alias("_row"), F.col(key).alias("_key"), F.col(begins).alias("_time"), value.alias("_value")))
    # Periods before rows of the same time.
    in_order = Window.partitionBy("_key").orderBy(F.asc_nulls_first("_time"), F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        both.withColumn("_value", F.last("_value", ignorenulls=True).over(in_order))
        .where(F.col("_row").isNotNull() & F.col("_value").isNotNull()).select("_row.*", "_value.*"))
