"""Helpers shared by the tests: DuckDB views over a table folder and row comparison."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

SPARK_TO_DUCK = {
    "int": "INTEGER", "bigint": "BIGINT", "string": "VARCHAR", "date": "DATE",
    "timestamp_ntz": "TIMESTAMP", "double": "DOUBLE", "boolean": "BOOLEAN",
    "array<string>": "VARCHAR[]", "array<bigint>": "BIGINT[]", "array<int>": "INTEGER[]",
}


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _order(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows(values) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in values), key=_order)


def assert_same_as_sql(df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert df.columns == rel.columns
    spark_types = [SPARK_TO_DUCK.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in df.schema.fields]
    assert spark_types == [str(t) for t in rel.types]
    got, want = rows(df.collect()), rows(rel.fetchall())
    assert len(got) == len(want)
    assert got == want


def write_table(spark, root: str, name: str, data, schema=None) -> None:
    """Write a small table in the lake layout, with its declared schema."""
    from gridspark import schemas

    df = spark.createDataFrame(data, schema or schemas.TABLES[name])
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def empty_lake(spark, root: str) -> None:
    """Every operational table, empty."""
    from gridspark import schemas

    for name in schemas.TABLES:
        write_table(spark, root, name, [])
