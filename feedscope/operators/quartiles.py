"""Interquartile-range scoring of metric series.

A series is the values of one metric in one slice at the same time of day on
consecutive days.  Its newest point is anomalous when it lies strictly
outside ``[q25 - a*IQR, q75 + a*IQR]``; quartiles interpolate linearly between
sorted values, as ``percentile`` does.  A series holds one point per day of
its history, so the exact percentile's per-group buffer stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _quartiles() -> Column:
    return F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))


def _flags(value: Column, q25: Column, q75: Column, a: float) -> Column:
    iqr = q75 - q25
    return (value < q25 - a * iqr) | (value > q75 + a * iqr)


def score_latest(
    points: DataFrame,
    keys: list[str],
    a: float = 1.5,
    include_current: bool = True,
    slot: str = "slot",
    value: str = "value",
    min_points: int = 1,
) -> DataFrame:
    """Score each series' newest point against the series' quartiles.

    ``points`` holds one row per (keys, slot) with a non-NULL value.  With
    ``include_current=False`` the quartiles come from the earlier points only,
    and are NULL (not anomalous) when there are none.  Returns keys, slot,
    value, q25, q50, q75, is_anomaly, deviation (value / q50 - 1, NULL when
    q50 is 0) and n_points (all points, or earlier points only).  A series
    with fewer than ``min_points`` points is never anomalous.
    """
    pts = points.where(F.col(value).isNotNull())
    if include_current:
        agg = pts.groupBy(*keys).agg(
            F.max(slot).alias("slot"),
            F.max_by(F.col(value).cast("double"), F.col(slot)).alias("value"),
            F.percentile(F.col(value).cast("double"), _quartiles()).alias("_q"),
            F.count(F.lit(1)).cast("int").alias("n_points"),
        )
    else:
        # The newest slot of each series is found with a window over that
        # series only: its length is the history length.
        newest = F.max(slot).over(Window.partitionBy(*keys))
        tagged = pts.withColumn("_newest", newest)
        earlier = F.col(slot) < F.col("_newest")
        agg = tagged.groupBy(*keys).agg(
            F.max(slot).alias("slot"),
            F.max_by(F.col(value).cast("double"), F.col(slot)).alias("value"),
            F.percentile(F.when(earlier, F.col(value).cast("double")), _quartiles()).alias("_q"),
            F.count_if(earlier).cast("int").alias("n_points"),
        )
    q25, q50, q75 = (F.col("_q")[i] for i in range(3))
    return agg.select(
        *keys,
        "slot",
        "value",
        q25.alias("q25"),
        q50.alias("q50"),
        q75.alias("q75"),
        (F.coalesce(_flags(F.col("value"), q25, q75, a), F.lit(False)) & (F.col("n_points") >= min_points)).alias(
            "is_anomaly"
        ),
        (F.try_divide(F.col("value"), q50) - 1).alias("deviation"),
        "n_points",
    )


def score_rolling(
    points: DataFrame,
    keys: list[str],
    day: str,
    history_days: int,
    a: float = 1.5,
    value: str = "value",
) -> DataFrame:
    """Score every point against the points of its series from ``history_days`` before through its own day.

    ``keys`` identify a series (slice, metric and time of day) and ``day`` is
    an integer day number.  The window is partitioned by series, each holding
    one point per day of the span.
    """
    w = Window.partitionBy(*keys).orderBy(day).rangeBetween(-history_days, 0)
    v = F.col(value).cast("double")
    scored = points.where(F.col(value).isNotNull()).select(
        "*", F.percentile(v, _quartiles()).over(w).alias("_q"), F.count(F.lit(1)).over(w).cast("int").alias("n_points")
    )
    q25, q50, q75 = (F.col("_q")[i] for i in range(3))
    return scored.select(
        *[c for c in points.columns],
        q25.alias("q25"),
        q50.alias("q50"),
        q75.alias("q75"),
        F.coalesce(_flags(v, q25, q75, a), F.lit(False)).alias("is_anomaly"),
        (F.try_divide(v, q50) - 1).alias("deviation"),
        "n_points",
    )
