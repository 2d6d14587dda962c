"""Attaching head-end vendors to meters.

The registry may list a meter under several vendors, repeat rows, or point
to a vendor that does not exist.  A meter reaches every vendor *name* of its
registry rows that match a vendor; ids sharing a name merge.

The vendor list is small and of fixed size (one row per head-end supplier),
so it is broadcast by plain hint.  The per-meter results grow with the fleet;
they are broadcast only after a row count shows they fit the session bound
(``gridspark.operators.joins``), and shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.operators.joins import broadcast_if_small


def registry_vendor_pairs(meter_master: DataFrame, hes_vendor: DataFrame) -> DataFrame:
    """Distinct ``(meter_id, vendor_name)`` a meter reaches through the registry.

    Size-checked for broadcast: a join of readings with it then needs no
    shuffle of the readings while the fleet fits the bound.
    """
    return broadcast_if_small(_pairs(meter_master, hes_vendor))


def _pairs(meter_master: DataFrame, hes_vendor: DataFrame) -> DataFrame:
    vendors = F.broadcast(hes_vendor.select("vendor_id", "vendor_name"))
    return (
        meter_master.select("meter_id", "vendor_id")
        .where(F.col("meter_id").isNotNull() & F.col("vendor_id").isNotNull())
        .join(vendors, "vendor_id")
        .select("meter_id", "vendor_name")
        .distinct()
    )


def first_vendor_name(meter_master: DataFrame, hes_vendor: DataFrame) -> DataFrame:
    """One row per registered meter: the least vendor name it reaches (NULLs last).

    Where a meter's readings are ranked with the vendor name as the last tie
    breaker, every reading pairs with the same set of names, so the winner's
    name is always this one.
    """
    pairs = _pairs(meter_master, hes_vendor)
    # min() skips NULLs, which is exactly "NULLs last".
    return broadcast_if_small(pairs.groupBy("meter_id").agg(F.min("vendor_name").alias("vendor_name")))


def registry_vendor_sets(meter_master: DataFrame, hes_vendor: DataFrame) -> DataFrame:
    """``(meter_id, vendor_names ARRAY<STRING>)`` for each registered meter."""
    pairs = _pairs(meter_master, hes_vendor)
    return broadcast_if_small(pairs.groupBy("meter_id").agg(F.collect_set("vendor_name").alias("vendor_names")))
