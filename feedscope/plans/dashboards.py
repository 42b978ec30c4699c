"""Data behind the feed dashboards: daily, intraday and sliced KPIs.

Distinct users are counted exactly by first collapsing rows to one per
(group, user) with partial aggregation; ``approx_dashboard_dau`` trades
exactness for a HyperLogLog++ sketch that merges map-side and never shuffles
user ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.columns import (
    count_likes,
    count_views,
    ctr,
    dimension_text,
    event_date,
    on_dates,
    slot_start,
)
from feedscope.sources.readers import feed_at

SPAN = (dt.date(2025, 3, 1), dt.date(2025, 4, 30))


def kpis_by(rows: DataFrame, keys: list[str], user_col: str = "user_id") -> DataFrame:
    """active users, views, likes and CTR per key.

    Rows collapse to (keys, user) first, so the distinct count needs no second
    pass over raw rows and a hot key arrives pre-aggregated.
    """
    per_user = rows.groupBy(*keys, user_col).agg(count_views().alias("views"), count_likes().alias("likes"))
    return (
        per_user.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.sum("views").cast("long").alias("views"),
            F.sum("likes").cast("long").alias("likes"),
        )
        .withColumn("ctr", ctr())
    )


GRAINS = {"day": 0, "hour": 60, "15 minutes": 15}


def feed_dashboard(feed: DataFrame, grain: str = "day", first=SPAN[0], last=SPAN[1]) -> DataFrame:
    """Active users, views, likes and CTR per period of ``grain`` over dates first..last.

    ``grain`` is ``day`` (column ``dt``), ``hour`` or ``15 minutes`` (column
    ``slot``, the period's start).
    """
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {sorted(GRAINS)}")
    rows = feed.where(on_dates("ts", first, last))
    key = "dt" if grain == "day" else "slot"
    period = event_date("ts") if grain == "day" else slot_start("ts", GRAINS[grain])
    return kpis_by(rows.withColumn(key, period), [key]).select(key, "active_users", "views", "likes", "ctr")


def dashboard_kpis(feed: DataFrame, first=SPAN[0], last=SPAN[1]) -> DataFrame:
    """The daily dashboard over the span."""
    return feed_dashboard(feed, "day", first, last)


def dashboard_today(feed: DataFrame, day: dt.date | str = dt.date(2025, 4, 30)) -> DataFrame:
    """The intraday dashboard of one day, per 15-minute slot."""
    return feed_dashboard(feed, "15 minutes", day, day)


DASHBOARD_DIMENSIONS = ["os", "source", "gender"]


def dashboard_slices(
    feed: DataFrame, first=SPAN[0], last=SPAN[1], dimensions: list[str] = DASHBOARD_DIMENSIONS
) -> DataFrame:
    """Daily KPIs per value of each dimension, in long format.

    Each row is unpivoted into one row per dimension before the first
    aggregation, whose map-side combine folds the copies back down.
    """
    rows = feed.where(on_dates("ts", first, last)).select(
        event_date("ts").alias("dt"), "user_id", "action", *[dimension_text(d).alias(d) for d in dimensions]
    )
    long = rows.unpivot(["dt", "user_id", "action"], dimensions, "dimension", "dimension_value")
    return kpis_by(long, ["dt", "dimension", "dimension_value"]).select(
        "dt", "dimension", "dimension_value", F.col("active_users").alias("dau"), "views", "likes", "ctr"
    )


def dashboard_slices_today(
    feed: DataFrame, day: dt.date | str = dt.date(2025, 4, 30), dimensions: list[str] = DASHBOARD_DIMENSIONS
) -> DataFrame:
    """Intraday KPIs per 15-minute slot and value of each dimension, for the live dashboard."""
    rows = feed.where(on_dates("ts", day, day)).select(
        slot_start().alias("slot"), "user_id", "action", *[dimension_text(d).alias(d) for d in dimensions]
    )
    long = rows.unpivot(["slot", "user_id", "action"], dimensions, "dimension", "dimension_value")
    return kpis_by(long, ["slot", "dimension", "dimension_value"]).select(
        "slot", "dimension", "dimension_value", "active_users", "views", "likes", "ctr"
    )


def approx_dashboard_dau(feed: DataFrame, first=SPAN[0], last=SPAN[1], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct feed users per date and os (HyperLogLog++, relative error ``rsd``)."""
    return (
        feed.where(on_dates("ts", first, last))
        .groupBy(event_date("ts").alias("dt"), "os")
        .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_dau"))
    )


def run_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_kpis(feed_at(spark, data_dir))


def run_dashboard_today(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_today(feed_at(spark, data_dir))


def run_dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_slices(feed_at(spark, data_dir))


def run_dashboard_slices_today(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_slices_today(feed_at(spark, data_dir))


def run_approx_dashboard_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_dashboard_dau(feed_at(spark, data_dir))


DASHBOARD_KPIS_SQL = """
SELECT CAST(ts AS DATE) AS dt,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       count_if(action = 'like') / nullif(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(ts AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'
GROUP BY 1
"""

DASHBOARD_TODAY_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS slot,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       count_if(action = 'like') / nullif(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(ts AS DATE) = DATE '2025-04-30'
GROUP BY 1
"""

DASHBOARD_SLICES_SQL = """
WITH r AS (SELECT CAST(ts AS DATE) AS dt, user_id, action, os, source, CAST(gender AS VARCHAR) AS gender
           FROM feed_actions WHERE CAST(ts AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'),
     l AS (SELECT dt, user_id, action, 'os' AS dimension, os AS dimension_value FROM r
           UNION ALL SELECT dt, user_id, action, 'source', source FROM r
           UNION ALL SELECT dt, user_id, action, 'gender', gender FROM r)
SELECT dt, dimension, dimension_value,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       count_if(action = 'like') / nullif(count_if(action = 'view'), 0) AS ctr
FROM l GROUP BY dt, dimension, dimension_value
"""

DASHBOARD_SLICES_TODAY_SQL = """
WITH r AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS slot, user_id, action, os, source, CAST(gender AS VARCHAR) AS gender
           FROM feed_actions WHERE CAST(ts AS DATE) = DATE '2025-04-30'),
     l AS (SELECT slot, user_id, action, 'os' AS dimension, os AS dimension_value FROM r
           UNION ALL SELECT slot, user_id, action, 'source', source FROM r
           UNION ALL SELECT slot, user_id, action, 'gender', gender FROM r)
SELECT slot, dimension, dimension_value,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       count_if(action = 'like') / nullif(count_if(action = 'view'), 0) AS ctr
FROM l GROUP BY slot, dimension, dimension_value
"""
