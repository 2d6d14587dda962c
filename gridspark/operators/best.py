"""Keep one row per key: the first by a given order.

This is a top-1-per-group, written as an aggregation of ``min(struct)``
rather than ``row_number()`` over a window.  Spark runs it as a sort-based
aggregate with a partial aggregation before the shuffle, so a key that holds
a large share of all rows (a head-end that replays its data) is reduced to
one row per map task instead of arriving whole at a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_nulls_last(col: Column | str) -> list[Column]:
    """Order terms sorting ``col`` ascending with NULLs after every value."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), c]


def desc_time_nulls_last(col: Column | str) -> list[Column]:
    """Order terms sorting a timestamp ``col`` latest first, NULLs last."""
    c = F.col(col) if isinstance(col, str) else col
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return [c.isNull(), -F.timestamp_diff("MICROSECOND", epoch, c.cast("timestamp_ntz"))]


def best_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    keep: Sequence[str],
) -> DataFrame:
    """One row per distinct ``keys``: the row smallest by ``order``.

    ``order`` is a list of ascending terms; build NULL-aware terms with
    ``asc_nulls_last``.  Columns in ``keep`` are taken from the winning row;
    where rows tie on every term, the smallest kept values win.  NULL keys
    form their own group, as in ``GROUP BY``.
    """
    terms = [t.alias(f"_o{i}") for i, t in enumerate(order)]
    payload = [F.col(c).alias(c) for c in keep if c not in keys]
    best = F.min(F.struct(*terms, *payload)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep if c not in keys])
