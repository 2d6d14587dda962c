"""Walking the network hierarchy upward by pointer jumping.

Each element points to its parent.  Instead of following links one level per
round, every unresolved node replaces its pointer with its pointer's pointer
(doubling the distance covered), so a chain of length ``L`` resolves in about
``log2 L`` rounds of one join each.  Each round's state is checkpointed to
shared storage, which keeps the lineage short and survives lost executors.

A round in which no node resolves proves that every node still unresolved
lies on, or leads into, a cycle; those nodes resolve to nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.session import cut_lineage

PENDING, FOUND, DEAD = 0, 1, 2


def feeder_above(active: DataFrame) -> DataFrame:
    """Each active row with a meter, its ``feeder_code`` and the ``hops`` to it.

    Every row starts from its own parent, since rows may share a code; codes on the
    way that have several rows follow the least parent.
    """
    nodes = active.groupBy(F.col("element_code").alias("code")).agg(
        F.min("element_type").alias("node_type"), F.min("parent_code").alias("parent"))
    above = resolve_upward(nodes).select(F.col("code").alias("parent_code"), "found_code", F.col("hops").alias("above"))
    own, top = F.col("element_type") == "F", F.col("element_type") == "S"
    return active.where(F.col("meter_id").isNotNull()).join(above, "parent_code", "left").select(
        "element_id", "meter_id", "element_type",
        F.when(own, F.col("element_code")).when(~top, F.col("found_code")).alias("feeder_code"),
        F.when(own, F.lit(0)).when(~top, F.col("above") + 1).cast("int").alias("hops"))


def resolve_upward(
    nodes: DataFrame,
    target_type: str = "F",
    stop_type: str = "S",
) -> DataFrame:
    """For each node ``(code, node_type, parent)``: the first ``target_type`` node at or above it.

    Returns ``code, found_code, hops``; both are NULL when the walk ends,
    reaches a missing code, meets a ``stop_type`` node first, or loops.
    """
    state = nodes.select(
        "code",
        F.when(F.col("node_type") == target_type, F.lit(FOUND))
        .when((F.col("node_type") == stop_type) | F.col("parent").isNull(), F.lit(DEAD))
        .otherwise(F.lit(PENDING)).alias("status"),
        F.when(F.col("node_type") == target_type, F.col("code")).alias("found_code"),
        F.when(F.col("node_type") == target_type, F.lit(0)).otherwise(F.lit(1)).alias("hops"),
        F.col("parent").alias("ptr"),
    )
    state = cut_lineage(state)
    pending = state.where(F.col("status") == PENDING).count()
    while pending > 0:
        t = state.select(
            F.col("code").alias("t_code"), F.col("status").alias("t_status"),
            F.col("found_code").alias("t_found"), F.col("hops").alias("t_hops"),
            F.col("ptr").alias("t_ptr"),
        )
        moved = state.join(t, (F.col("status") == PENDING) & (F.col("ptr") == F.col("t_code")), "left")
        is_pending = F.col("status") == PENDING
        state = moved.select(
            "code",
            F.when(~is_pending, F.col("status"))
            .when(F.col("t_code").isNull(), F.lit(DEAD))
            .otherwise(F.col("t_status")).alias("status"),
            F.when(~is_pending, F.col("found_code"))
            .when(F.col("t_status") == FOUND, F.col("t_found")).alias("found_code"),
            F.when(~is_pending, F.col("hops"))
            .otherwise(F.col("hops") + F.col("t_hops")).alias("hops"),
            F.when(is_pending, F.col("t_ptr")).otherwise(F.col("ptr")).alias("ptr"),
        )
        state = cut_lineage(state)
        still = state.where(F.col("status") == PENDING).count()
        if still >= pending:
            # No node resolved: every pending node is caught in a loop.
            state = state.withColumn(
                "status", F.when(F.col("status") == PENDING, F.lit(DEAD)).otherwise(F.col("status")))
            break
        pending = still
    found = F.col("status") == FOUND
    return state.select(
        "code",
        F.when(found, F.col("found_code")).alias("found_code"),
        F.when(found, F.col("hops")).cast("int").alias("hops"),
    )
