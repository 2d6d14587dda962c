"""Exact quantiles per group without gathering a group in one task.

``percentile_disc`` and friends buffer every distinct value of a group in a
single aggregation buffer, which fails when one group (a vendor, a profile)
holds a large share of the data.  This operator stays exact with bounded
per-task memory:

1. One hash aggregation gives each group's count ``n`` and, from Spark's
   mergeable quantile sketch (``percentile_approx``), a narrow value band
   around each requested rank.  The sketch's rank error is at most
   ``n / accuracy``; the band is twice as wide.
2. A second pass counts, per group and fraction, the values below the band
   and the multiplicity of each value inside it.  Only the band's distinct
   values (about ``4 n / accuracy``) are ever sorted together.
3. The ``k``-th smallest value, ``k = ceil(p * n)``, is read off the running
   count.  Should a band ever miss its rank, that group and fraction are
   recomputed from all of its values, so the answer is exact either way.

The quantile returned is the smallest value ``d`` such that at least a
fraction ``p`` of the group's values are at most ``d``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.operators.joins import broadcast_if_small
from gridspark.session import cut_lineage


def _join_groups(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating NULL group keys as equal; keep ``left``'s key columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    conds = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols]
    on = reduce(lambda a, b: a & b, conds, F.lit(True))
    joined = left.join(r, on, how)
    return joined.drop(*[f"_r_{c}" for c in cols])


def exact_lower_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, tuple[int, int]],
    accuracy: int = 10_000,
    count_name: str | None = None,
) -> DataFrame:
    """Per group: one column per named fraction ``num/den`` holding its quantile.

    NULL values are ignored; groups with no values are absent.  NULL group
    keys form their own group.  With ``count_name`` the number of values per
    group is returned too.
    """
    g = list(group_cols)
    names = list(fractions)
    base = df.select(*g, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())

    width = 2.0 / accuracy
    probs: list[float] = []
    for name in names:
        num, den = fractions[name]
        p = num / den
        probs += [max(0.0, p - width), min(1.0, p + width)]

    stats = base.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", probs, accuracy).alias("_b"),
    )
    per_fraction = []
    for i, name in enumerate(names):
        num, den = fractions[name]
        per_fraction.append(F.struct(
            F.lit(i).alias("i"),
            F.expr(f"(_n * {num} + {den - 1}) div {den}").alias("k"),
            F.col("_b")[2 * i].alias("lo"),
            F.col("_b")[2 * i + 1].alias("hi"),
        ))
    # One row per group, pinned so the sketch pass runs once; broadcasting it
    # keeps every value where it is instead of shuffling each group to one task.
    stats = broadcast_if_small(cut_lineage(stats.select(*g, "_n", F.array(*per_fraction).alias("_f"))))

    # One entry per (row, fraction) for rows below or inside that fraction's band;
    # rows below carry a NULL value so that they collapse into a single count.
    tagged = _join_groups(base, stats, g)
    entries = F.filter(
        F.transform(
            F.col("_f"),
            lambda f: F.when(
                F.col("_v") < f["lo"], F.struct(f["i"].alias("i"), f["k"].alias("k"), F.lit(None).cast("double").alias("v"))
            ).when(
                F.col("_v") <= f["hi"], F.struct(f["i"].alias("i"), f["k"].alias("k"), F.col("_v").alias("v"))
            ),
        ),
        lambda e: e.isNotNull(),
    )
    counted = (
        tagged.select(*g, "_n", F.explode(entries).alias("_e"))
        .groupBy(*g, "_n", F.col("_e.i").alias("i"), F.col("_e.k").alias("k"), F.col("_e.v").alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    # Every group and fraction keeps a zero-count marker, so none goes missing.
    markers = stats.select(*g, "_n", F.explode("_f").alias("_e")).select(
        *g, "_n", F.col("_e.i").alias("i"), F.col("_e.k").alias("k"),
        F.lit(None).cast("double").alias("v"), F.lit(0).cast("long").alias("c"))
    pinned = cut_lineage(counted.unionByName(markers))

    keys = [*g, "i"]
    below = pinned.where(F.col("v").isNull()).groupBy(*g, "_n", "i", "k").agg(F.sum("c").alias("below"))
    band = pinned.where(F.col("v").isNotNull()).select(*keys, "v", "c")
    w = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = _join_groups(band.withColumn("cum", F.sum("c").over(w)), below, keys)
    found = (
        running.where((F.col("below") < F.col("k")) & (F.col("below") + F.col("cum") >= F.col("k")))
        .groupBy(*keys).agg(F.min("v").alias("q"))
    )

    missing = _join_groups(below, found, keys, "left_anti")
    if missing.limit(1).count() > 0:
        found = found.unionByName(_full_selection(base, missing.select(*keys, "k"), g))

    answers = _join_groups(below.select(*g, "_n", "i"), found, keys, "left")
    out = answers.groupBy(*g, "_n").agg(
        *[F.max(F.when(F.col("i") == i, F.col("q"))).alias(name) for i, name in enumerate(names)]
    )
    cols = [*g] + ([F.col("_n").alias(count_name)] if count_name else []) + names
    return out.select(*cols)


def _full_selection(base: DataFrame, targets: DataFrame, g: Sequence[str]) -> DataFrame:
    """Exact k-th smallest over all values of the given groups (the rare fallback)."""
    keys = [*g, "i"]
    rows = _join_groups(base, targets, g)
    values = rows.groupBy(*keys, "k", "_v").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        values.withColumn("cum", F.sum("c").over(w))
        .where(F.col("cum") >= F.col("k"))
        .groupBy(*keys).agg(F.min("_v").alias("q"))
    )
