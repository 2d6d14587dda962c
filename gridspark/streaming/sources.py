"""Streaming reads of the operational tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridspark import schemas


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(local)


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of newly arriving Parquet files.

    A table stored as a folder is watched as that folder.  A table stored as a
    single file is watched through its parent folder, restricted to its name.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if _is_local_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
