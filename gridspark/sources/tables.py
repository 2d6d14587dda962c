"""Reading the operational tables.

A table named ``t`` lives at ``<root>/t.parquet``, either a single Parquet
file or a folder of them, or at ``<root>/t`` as the loaders write it: by day, so
that reports on a few days read only these.  Tables are read with their declared schema
(``gridspark.schemas``), so no schema inference runs and every report sees
the same column types whatever the files were written with.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark import schemas
from gridspark.functions.dates import as_date, day_keys_between
from gridspark.sources.kept import read_kept

#: Day columns that the loaders add and partition by; the other loaded tables are partitioned by a column of their own.
DAY_PARTITIONS = {"ingest_log": T.StructField("day", T.DateType()), "nfms_feed": T.StructField("day_key", T.IntegerType())}


class SchemaMismatch(ValueError):
    """A stored file does not have the declared column types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, days: tuple | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema; without its files, the loaded table.

    ``days``, a first and a last date, tells that rows of other days are not needed.  They are
    left out only where that spares reading their files: where a loaded table is partitioned by day.
    """
    schema = schemas.TABLES[name]
    try:
        return spark.read.schema(schema).parquet(table_path(root, name))
    except AnalysisException:
        day = DAY_PARTITIONS.get(name) if days else None
        loaded = read_kept(spark, f"{root.rstrip('/')}/{name}", T.StructType([*schema.fields, day]) if day else schema)
        if loaded is None:
            raise
        if day is None:
            return loaded
        wanted = F.col(day.name).between(*map(as_date, days)) if day.dataType == T.DateType() else day_keys_between(day.name, *days)
        return loaded.where(wanted).drop(day.name)


def _plain(t: T.DataType) -> str:
    return t.simpleString()


def check_schema(stored: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored with its type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"{f.name}: missing")
        elif _plain(have[f.name]) != _plain(f.dataType):
            problems.append(f"{f.name}: stored {_plain(have[f.name])}, declared {_plain(f.dataType)}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_table_strict(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` only if its stored types equal ``schema``.

    The check reads the footers of every file (schema merging fails on files
    that disagree).  A file written with other types fails the job instead of
    being silently widened or coerced.
    """
    check_schema(spark.read.option("mergeSchema", "true").parquet(path).schema, schema)
    return spark.read.schema(schema).parquet(path)


class Lake:
    """The operational tables under one root folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        #: The folder whose size is what the tables take.
        self.stored_in = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def between(self, name: str, start, end) -> DataFrame:
        """The table for a report on the days from ``start`` to ``end``: files of other days are not read where they lie apart."""
        return read_table(self.spark, self.root, name, (start, end))

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)
