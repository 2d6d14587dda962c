"""Sizes of what lies in a storage folder.

Spark's own file sources pass over empty files and names that begin with ``_`` or ``.``.
The file system's content summary counts every file, and a distributed one adds it up
by itself, so a call for each table is all the session's driver does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def folder_sizes(spark: SparkSession, root: str) -> DataFrame:
    """``name``, ``files`` and ``bytes`` of every file and folder directly below ``root``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    rows = []
    for entry in store.listStatus(path):
        size = store.getContentSummary(entry.getPath())
        rows.append((entry.getPath().getName(), size.getFileCount(), size.getLength()))
    return spark.createDataFrame(rows, "name string, files long, bytes long")
