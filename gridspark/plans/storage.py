"""Storage use of the lake, from the file system's own sums (no file is opened)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.sizes import format_bytes
from gridspark.sources.files import folder_sizes


def storage_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Total bytes of every file below ``root`` as one readable label."""
    total = folder_sizes(spark, root).agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
    return total.select(format_bytes("bytes").alias("size_label"))


def table_storage_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and a size label per table (a top-level file or folder) below ``root``."""
    name = F.lower(F.regexp_replace("name", r"(?<=.)\.[^.]*$", ""))
    return (
        folder_sizes(spark, root).where("files > 0").groupBy(name.alias("table_name"))
        .agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
        .withColumn("size_label", format_bytes("bytes"))
    )
