"""Telling two large stores apart without comparing all their rows.

Each store keeps a digest for every day and bucket of meters.  Stores are compared by digests
first; rows are read only where these differ.  Sets of distinct rows are compared: repeats and
order change nothing, and NULL equals NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.operators.joins import broadcast_if_small

BUCKETS = 256


def with_bucket(rows: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


def _hash(columns: Sequence[str], seed: int) -> Column:
    # Hashing passes over NULLs, so each value is preceded by whether there is one.
    return F.xxhash64(F.lit(seed), *(term for c in columns for term in (F.col(c).isNull(), F.col(c))))


def bucket_digests(rows: DataFrame, day: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """``day``, ``bucket``, ``n`` and two 64-bit hashes of the distinct ``rows`` in each bucket of ``key``."""
    return with_bucket(rows.distinct(), key, buckets).groupBy(day, "bucket").agg(
        F.count("*").alias("n"), F.bit_xor(_hash(rows.columns, 1)).alias("first"), F.bit_xor(_hash(rows.columns, 2)).alias("second"))


def differing_buckets(left: DataFrame, right: DataFrame, day: str) -> DataFrame:
    """``day`` and ``bucket`` of the digests that only one side has or that are not equal."""
    digest = F.struct("n", "first", "second")
    return left.unionByName(right).groupBy(day, "bucket").agg(
        F.count("*").alias("sides"), F.min(digest).alias("low"), F.max(digest).alias("high")
    ).where("sides = 1 or low <> high").select(day, "bucket")


def one_sided_rows(left: DataFrame, right: DataFrame, where: DataFrame, day: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Distinct rows of the buckets in ``where`` that one side lacks; ``in_left`` tells which side has them."""
    columns, where = left.columns, broadcast_if_small(where.withColumnsRenamed({day: "w_day", "bucket": "w_bucket"}))

    def part(rows: DataFrame, in_left: bool) -> DataFrame:
        here = with_bucket(rows, key, buckets)
        same = F.col("w_day").eqNullSafe(F.col(day)) & (F.col("w_bucket") == F.col("bucket"))
        return here.join(where, same, "left_semi").select(*columns, F.lit(in_left).alias("in_left"))

    return part(left, True).unionByName(part(right, False)).groupBy(*columns).agg(
        F.min("in_left").alias("low"), F.max("in_left").alias("in_left")).where("low = in_left").drop("low")
