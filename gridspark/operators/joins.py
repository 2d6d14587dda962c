"""Broadcasting a join side only when its size is known to be small.

Dimension-like inputs (the meter-to-vendor map, the feeder list) grow with
the fleet.  A few million narrow rows broadcast comfortably and spare the
shuffle of every reading by meter; beyond that they must be joined by
shuffle.  Spark's static estimate comes from file sizes and is often far off
for derived frames, so the side is counted first: one small job over a
dimension table, cheap next to scanning the readings.

The bound is the session setting ``gridspark.broadcast.maxRows`` (default
2,000,000 rows).  Above it the join is left to the planner, which shuffles
both sides; AQE's skew-join handling then splits any hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROWS_KEY = "gridspark.broadcast.maxRows"
DEFAULT_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get(MAX_ROWS_KEY, str(DEFAULT_MAX_ROWS)))
    return F.broadcast(df) if df.count() <= max_rows else df
