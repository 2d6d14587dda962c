"""Feeder lists from the network hierarchy.

A feeder meter is the meter of an active (``record_status`` 1) element of
type ``F``.  A meter listed twice counts once.  Reports use the list as the
right side of a semi or anti join; it is a distinct list of ids, small next
to any reading table, and is broadcast when a row count shows it fits the
session bound (``gridspark.operators.joins``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.operators.joins import broadcast_if_small


def _active_feeder_rows(network_hierarchy: DataFrame) -> DataFrame:
    return network_hierarchy.where(
        (F.col("element_type") == "F") & (F.col("record_status") == 1)
    )


def feeder_meters(network_hierarchy: DataFrame) -> DataFrame:
    """Distinct ``meter_id`` of active feeder elements, size-checked for broadcast."""
    return broadcast_if_small(
        _active_feeder_rows(network_hierarchy)
        .where(F.col("meter_id").isNotNull())
        .select("meter_id")
        .distinct()
    )


def active_feeder_codes(network_hierarchy: DataFrame) -> DataFrame:
    """Distinct ``element_code`` of active feeders, metered or not, as ``feeder_code``."""
    return (
        _active_feeder_rows(network_hierarchy)
        .select(F.col("element_code").alias("feeder_code"))
        .distinct()
    )
