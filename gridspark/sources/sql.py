"""Named SQL with bound parameters.

New reports can be written as SQL text over the lake's tables.  Values are
bound with ``:name`` markers, never pasted into the text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def parameterized_query(
    spark: SparkSession,
    text: str,
    params: Mapping[str, object] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run ``text`` with ``params`` bound; ``tables`` are visible by name.

    Tables are passed as DataFrame arguments (``{name}`` in the text), so no
    session-wide temporary view is created or overwritten.
    """
    kwargs = dict(tables or {})
    if kwargs:
        return spark.sql(text, args=dict(params or {}), **kwargs)
    return spark.sql(text, args=dict(params or {}))
