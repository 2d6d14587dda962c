"""Readable byte sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units above bytes, each 1024 times the one before.
UNITS = ["kB", "MB", "GB", "TB", "PB"]
LIMIT = 10240


def format_bytes(n: Column | str) -> Column:
    """Label a byte count: ``'10239 bytes'``, ``'10 kB'``, ``'3794 kB'``, ``'10 MB'``.

    Below 10240 the count is shown in bytes.  Otherwise the first unit of kB,
    MB, GB, TB and PB (base 1024) whose half-up rounded value is below 10240
    is used; the last unit takes whatever remains.
    """
    c = (F.col(n) if isinstance(n, str) else n).cast("decimal(20,0)")
    label = None
    for power in range(len(UNITS), 0, -1):
        divisor = 1024 ** power
        # Whole-number division: a decimal quotient is itself rounded and can reach the next unit.
        value = F.call_function("div", c * 2 + F.lit(divisor), F.lit(2 * divisor).cast("decimal(20,0)"))
        text = F.concat(value.cast("string"), F.lit(" " + UNITS[power - 1]))
        label = text if label is None else F.when(value < LIMIT, text).otherwise(label)
    return F.when(c < LIMIT, F.concat(c.cast("long").cast("string"), F.lit(" bytes"))).otherwise(label)
