"""Number rows 1..n in a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned by Spark's sort; each row's id encodes its
partition and its place inside it, the partition sizes (one row per
partition) are turned into offsets, and the position is offset plus place.
The sorted, numbered rows are pinned by a reliable checkpoint first, so both
uses of them see the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.session import cut_lineage

_PLACE_BITS = 33  # monotonically_increasing_id keeps the row's place in its low 33 bits


def sequential_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` plus ``name INT``: 1 for the first row in ``order``, counting up."""
    pinned = cut_lineage(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_id"), _PLACE_BITS)
    sizes = pinned.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small by construction, so broadcasting it is safe.
    offsets = sizes.select("_p", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    place = F.col("_id").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    out = pinned.join(F.broadcast(offsets), part == F.col("_p"))
    return out.select(
        *[F.col(c) for c in df.columns],
        (F.col("_off") + place + 1).cast("int").alias(name),
    )
