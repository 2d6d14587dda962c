"""Parallel extraction from an operational database over JDBC.

The read is split into ``partitions`` ranges of a numeric, date or timestamp
column; each range is one task with its own connection.  Rows whose split
column is NULL are read by the first range (Spark adds ``OR col IS NULL`` to
it), so the extract is complete.  The bounds only decide the split points;
they never filter rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def split_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict):
    """Least and greatest value of ``column``, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=properties).first()
    # Databases differ in the case of unquoted aliases; read by position.
    return row[0], row[1]


def read_jdbc_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    partitions: int,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``split_column``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = split_bounds(spark, url, table, split_column, props)
    if lo is None:  # empty table or all NULL: one range reads everything
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=str(lo),
        upperBound=str(hi),
        numPartitions=partitions,
        properties=props,
    )


def extract_to_lake(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    partitions: int,
    target: str,
    properties: dict | None = None,
) -> DataFrame:
    """Copy ``table`` into Parquet at ``target`` (replacing it) and return the copy.

    Every stored row arrives once per copy: the ranges are disjoint and
    together cover the column, NULLs included.
    """
    df = read_jdbc_parallel(spark, url, table, split_column, partitions, properties)
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target).select(*[F.col(c) for c in df.columns])
