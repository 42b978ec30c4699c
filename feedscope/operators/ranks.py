"""Global order statistics without a single-task window.

A window ordered over a whole group runs in one task, however large the
group.  ``with_counts_below`` computes, for every distinct value of a group,
the total weight of the group's smaller values, in three distributed steps:

1. cut each group's values into ranges at approximate quantiles, so ranges
   hold about the same number of distinct values;
2. total each range and turn the totals into running offsets (one row per
   range, a small table);
3. run the ordered window inside each range only, and add the range offset.

Ties never straddle ranges, because a value's range depends on the value
alone.  Rank-based statistics (Mann-Whitney), Q-Q plot positions and dense
row numbers for resampling are all built on it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.sources.sinks import materialized

DEFAULT_RANGES = 128


def attach(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``right``'s columns to ``left``, matching on ``keys`` with NULL equal to NULL.

    ``right`` is a small per-group table (one row per key), so it is
    broadcast.  Without keys it must be a single row, and its columns become
    scalar subqueries.
    """
    if not keys:
        return left.withColumns({c: right.select(c).scalar() for c in right.columns})
    renamed = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys])
    return left.join(F.broadcast(renamed), cond).drop(*[f"_k_{k}" for k in keys])


def with_range(df: DataFrame, v: Column, cuts: str, levels: int, out: str = "_range") -> DataFrame:
    """Add ``out``: how many of the ``2**levels - 1`` sorted cut points lie below ``v``.

    A binary search of ``levels`` steps, one projection per step: each step
    compares one array element, inside generated code, and the optimizer
    keeps the steps apart because each reads the previous one several times.
    """
    df = df.withColumn(out, F.lit(0))
    for step in (2 ** k for k in range(levels - 1, -1, -1)):
        probe = F.col(out) + step
        df = df.withColumn(out, F.when(F.element_at(cuts, probe) < v, probe).otherwise(F.col(out)))
    return df


def with_counts_below(
    df: DataFrame,
    by: list[str],
    value: str,
    weights: list[str],
    num_ranges: int = DEFAULT_RANGES,
    accuracy: int = 10000,
    materialize: bool = True,
) -> DataFrame:
    """Add ``<w>_below`` for each weight column: the sum of ``w`` over the group's smaller values.

    ``df`` must hold one row per (``by``, ``value``).  It is read three times
    (cut points, range totals, the ranked rows), so it is materialized once
    unless the caller already did.
    """
    if materialize:
        df = materialized(df)
    levels = max(1, math.ceil(math.log2(max(2, num_ranges))))
    num_ranges = 2 ** levels
    fractions = [i / num_ranges for i in range(1, num_ranges)]
    cuts = df.groupBy(*by).agg(
        F.percentile_approx(F.col(value).cast("double"), fractions, accuracy).alias("_cuts")
    )
    # One row per group holding num_ranges - 1 sorted cut points.
    with_cuts = attach(df, cuts, by)
    ranged = with_range(with_cuts, F.col(value).cast("double"), "_cuts", levels).drop("_cuts")
    totals = ranged.groupBy(*by, "_range").agg(*[F.sum(w).alias(w) for w in weights])
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_range", *[F.coalesce(F.sum(w).over(before), F.lit(0)).alias(f"_{w}_off") for w in weights]
    )
    inside = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    # One row per (group, range).
    out = attach(ranged, offsets, [*by, "_range"]).select(
        *[c for c in df.columns],
        *[
            (F.col(f"_{w}_off") + F.coalesce(F.sum(w).over(inside), F.lit(0))).alias(f"{w}_below")
            for w in weights
        ],
    )
    return out


def dense_positions(
    df: DataFrame, by: list[str], order_col: str, num_ranges: int = DEFAULT_RANGES, materialize: bool = True
) -> DataFrame:
    """Add ``position``: 0-based row number by ``order_col`` within ``by`` (values unique per group)."""
    one = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = with_counts_below(one, by, order_col, ["_one"], num_ranges, materialize=materialize)
    return ranked.withColumnRenamed("_one_below", "position").drop("_one")
