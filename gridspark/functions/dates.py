"""Day keys and day bounds.

A *day key* is a calendar date written as the integer ``yyyyMMdd``.  Keys sort
like dates but arithmetic on them is wrong across months, so every shift is
done on real dates and converted back.

Range filters are written so that Catalyst can push them to the Parquet scan:
a timestamp column is compared with two ``TIMESTAMP_NTZ`` literals, and a key
column with two integer literals.  Literals are built by casting strings, never
from Python ``datetime`` objects, so the session time zone plays no part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def as_date(value) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def key_of(value) -> int:
    """The integer day key of a date."""
    d = as_date(value)
    return d.year * 10000 + d.month * 100 + d.day


def ts_literal(text: str) -> Column:
    """A zone-less timestamp literal, e.g. ``ts_literal('2025-01-01 00:00:00')``."""
    return F.lit(text).cast("timestamp_ntz")


def day_start(value) -> Column:
    """Midnight starting a date (a Python date or a DATE column) as TIMESTAMP_NTZ."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return ts_literal(f"{as_date(value).isoformat()} 00:00:00")


def day_key(col: Column | str) -> Column:
    """The ``yyyyMMdd`` key of a timestamp or date column."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def key_to_date(col: Column | str) -> Column:
    """The date a key names, or NULL when it names no real calendar date.

    ``20250230`` and ``2025011`` are rejected; ``20000101`` (a reset clock) is a
    real date and is kept.  The round trip makes lenient parses impossible.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_date(c.cast("string"), "yyyyMMdd")
    return F.when(c.between(10000101, 99991231) & (day_key(parsed) == c), parsed)


def on_days(ts: Column | str, start, end) -> Column:
    """Whole calendar days ``start`` .. ``end`` of a timestamp, as a half-open range."""
    c = F.col(ts) if isinstance(ts, str) else ts
    after = as_date(end) + dt.timedelta(days=1)
    return (c >= day_start(start)) & (c < day_start(after))


def within_report_window(ts: Column | str, start, end) -> Column:
    """``start`` 00:00:00 through ``end`` 23:59:59.000, both inclusive.

    This is the window the staging and head-end count reports have always
    used: a time later inside the last second of ``end`` falls outside it.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    lo = ts_literal(f"{as_date(start).isoformat()} 00:00:00")
    hi = ts_literal(f"{as_date(end).isoformat()} 23:59:59")
    return (c >= lo) & (c <= hi)


def day_keys_between(col: Column | str, start, end) -> Column:
    """An integer key column between the keys of ``start`` and ``end``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(key_of(start), key_of(end))


def calendar(spark, start, end, name: str = "day"):
    """One row per date from ``start`` to ``end`` inclusive (none when reversed).

    Its size is fixed by the parameters, not by the data, so joining it by
    broadcast is always safe.
    """
    s, e = as_date(start), as_date(end)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e))).alias(name)
    ).where(F.lit(s <= e))
