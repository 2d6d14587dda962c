"""Tables that jobs write again: every run goes to new files, and a log says which runs count.

A run first writes all its rows under its own name (partition ``load_run``) and is then
added to the log beside the table (``<path>_runs``) with the batch that it loads.  Readers
take the last logged run of each batch.  So a repeated run replaces everything that
earlier runs of its batch wrote, also on days for which it has no rows, and a run that
stops before its entry changes nothing.  Files of replaced runs are left to the
housekeeping of the storage.

A table that is kept current day by day has a batch for each day: a run then holds all
rows of the days that it touches, and counts for those days until a later run does.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN, BATCH = "load_run", "load_batch"
WHOLE_TABLE = "all"
LOG = T.StructType([
    T.StructField(BATCH, T.StringType()), T.StructField(RUN, T.StringType()), T.StructField("logged_at", T.TimestampType())])


def _log_path(path: str) -> str:
    return path.rstrip("/") + "_runs"


def write_run(df: DataFrame, path: str, partition_by: Sequence[str] = (), order: Sequence[str] = ()) -> str:
    """Write ``df`` as a new run that does not count yet, each file in ``order``; returns its name."""
    run = uuid.uuid4().hex
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows = rows.sortWithinPartitions(*partition_by, *order) if order else rows
    rows.withColumn(RUN, F.lit(run)).write.mode("append").partitionBy(*partition_by, RUN).parquet(path)
    return run


def log_run(spark: SparkSession, path: str, run: str, batch: str = WHOLE_TABLE) -> None:
    """Make ``run`` the one that counts for ``batch``."""
    entry = spark.range(1).select(F.lit(batch).alias(BATCH), F.lit(run).alias(RUN), F.current_timestamp().alias("logged_at"))
    entry.write.mode("append").parquet(_log_path(path))


def _day_batch(day_col: str) -> Column:
    return F.coalesce(F.col(day_col).cast("string"), F.lit("none"))


def replace_days(df: DataFrame, path: str, day_col: str, days: DataFrame | None = None) -> None:
    """Replace the days of ``df`` (a table already written or checkpointed) in the table at ``path``.

    ``days`` names the days to replace where there are others than those of ``df``: a day
    without rows is then emptied.
    """
    run = write_run(df, path, [day_col])
    days = (df if days is None else days).select(_day_batch(day_col).alias(BATCH)).distinct()
    # A single file, so that all days of the run count from the same moment.
    days.select(BATCH, F.lit(run).alias(RUN), F.current_timestamp().alias("logged_at")).coalesce(1).write.mode(
        "append").parquet(_log_path(path))


def read_days(spark: SparkSession, path: str, schema: T.StructType, day_col: str) -> DataFrame | None:
    """Rows of the run that counts for their day; None before the first run."""
    runs = current_runs(spark, path)
    if runs is None:
        return None
    stored = T.StructType([*schema.fields, T.StructField(RUN, T.StringType())])
    rows = spark.read.schema(stored).parquet(path).withColumn(BATCH, _day_batch(day_col))
    return rows.join(runs, [BATCH, RUN], "left_semi").select(*schema.fieldNames())


def current_runs(spark: SparkSession, path: str) -> DataFrame | None:
    """The run that counts for each batch; None before the first run."""
    try:
        log = spark.read.schema(LOG).parquet(_log_path(path))
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise
    return log.groupBy(BATCH).agg(F.max_by(RUN, F.struct("logged_at", RUN)).alias(RUN))


def read_run(spark: SparkSession, path: str, schema: T.StructType, run: str) -> DataFrame:
    stored = T.StructType([*schema.fields, T.StructField(RUN, T.StringType())])
    return spark.read.schema(stored).parquet(path).where(F.col(RUN) == run).select(*schema.fieldNames())


def read_kept(spark: SparkSession, path: str, schema: T.StructType, batch: str | None = None) -> DataFrame | None:
    """Rows of the runs that count, of all batches or of one; None before the first run."""
    runs = current_runs(spark, path)
    if runs is None:
        return None
    stored = T.StructType([*schema.fields, T.StructField(RUN, T.StringType())])
    runs = runs if batch is None else runs.where(F.col(BATCH) == batch)
    return spark.read.schema(stored).parquet(path).join(runs.select(RUN), RUN, "left_semi").select(*schema.fieldNames())


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace all rows of the table at ``path`` and read them back."""
    spark = df.sparkSession
    run = write_run(df, path, partition_by)
    log_run(spark, path, run)
    return read_run(spark, path, df.schema, run)
