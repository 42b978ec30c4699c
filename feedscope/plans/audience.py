"""Audience analyses of the feed: retention, new users, drops and audience flow.

Every analysis starts from distinct (user, date) activity.  Per-user facts --
the first active date and its traffic source, the previous and next active
period -- come from windows partitioned by user, whose size is bounded by the
number of dates in the span, never by the number of users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions.columns import as_date, dimension_text, event_date, on_dates, ratio
from feedscope.operators.ranks import with_counts_below
from feedscope.sources.readers import feed_at
from feedscope.sources.sinks import materialized

SPAN = (dt.date(2025, 3, 1), dt.date(2025, 4, 30))


def user_days(feed: DataFrame, first=SPAN[0], last=SPAN[1]) -> DataFrame:
    """One row per (user_id, dt) with the day's first row as (ts, source), and the user's first such row.

    ``first_row`` is the user's earliest row over the span; if several rows
    share the earliest time, the smallest source wins.
    """
    days = (
        feed.where(on_dates("ts", first, last))
        .groupBy("user_id", event_date("ts").alias("dt"))
        .agg(F.min(F.struct("ts", "source")).alias("day_first"))
    )
    return days.withColumn("first_row", F.min("day_first").over(Window.partitionBy("user_id"))).select(
        "user_id", "dt", F.to_date("first_row.ts").alias("cohort_date"), F.col("first_row.source").alias("source")
    )


def retention_by_source(
    feed: DataFrame, first=SPAN[0], last=SPAN[1], max_day: int = 14, period: str = "day"
) -> DataFrame:
    """Share of each (source, first-seen period) cohort active in each of the next ``max_day`` periods.

    ``period`` is ``day`` (columns cohort_date, day_number) or ``week``
    (Monday-based; columns cohort_week, week_number).  Only periods that lie
    whole inside the span are reported.
    """
    first, last = as_date(first), as_date(last)
    step = 7 if period == "week" else 1
    ud = user_days(feed, first, last)
    if period == "week":
        ud = ud.select(
            "user_id", "source",
            F.to_date(F.date_trunc("week", "dt")).alias("dt"),
            F.to_date(F.date_trunc("week", "cohort_date")).alias("cohort_date"),
        ).distinct()
        first_start = first + dt.timedelta(days=-first.weekday() % 7)
        last_start = last - dt.timedelta(days=(last.weekday() + 1) % 7 + 6)
    else:
        first_start, last_start = first, last
    ud = ud.withColumn("n", (F.datediff("dt", "cohort_date") / step).cast("int"))
    retained = ud.where(F.col("n").between(0, max_day)).groupBy("source", "cohort_date", "n").agg(
        F.count(F.lit(1)).alias("retained")
    )
    whole = F.col("cohort_date").between(F.lit(first_start), F.lit(last_start))
    cohorts = ud.where((F.col("n") == 0) & whole).groupBy("source", "cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = cohorts.select(
        "source", "cohort_date", "cohort_size",
        F.explode(
            F.sequence(F.lit(0), F.least(F.lit(max_day), (F.datediff(F.lit(last_start), "cohort_date") / step).cast("int")))
        ).alias("n"),
    )
    names = ("cohort_week", "week_number") if period == "week" else ("cohort_date", "day_number")
    return grid.join(retained, ["source", "cohort_date", "n"], "left").select(
        "source", F.col("cohort_date").alias(names[0]), F.col("n").cast("int").alias(names[1]),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
        ratio(F.coalesce("retained", F.lit(0)), "cohort_size").alias("retention"),
    )


def campaign_new_users(
    feed: DataFrame,
    campaign_date: dt.date | str = dt.date(2025, 3, 20),
    before_days: int = 7,
    after_days: int = 7,
    sources: tuple[str, ...] = ("ads", "organic"),
    first=SPAN[0],
    last=SPAN[1],
) -> DataFrame:
    """New users per day and source around a campaign, and lift over the mean of the week before."""
    c = as_date(campaign_date)
    lo, hi = c - dt.timedelta(days=before_days), c + dt.timedelta(days=after_days)
    firsts = (
        feed.where(on_dates("ts", first, last))
        .groupBy("user_id")
        .agg(F.min(F.struct("ts", "source")).alias("f"))
        .select(F.to_date("f.ts").alias("dt"), F.col("f.source").alias("source"))
    )
    new = firsts.where(F.col("dt").between(F.lit(lo), F.lit(hi))).groupBy("source", "dt").agg(
        F.count(F.lit(1)).alias("new_users")
    )
    spark = feed.sparkSession
    grid = spark.createDataFrame(
        [(s, lo + dt.timedelta(days=i)) for s in sources for i in range((hi - lo).days + 1)], "source string, dt date"
    )
    daily = grid.join(new, ["source", "dt"], "left").select(
        "source", "dt", F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users")
    )
    # The grid has one row per source and day: a small, parameter-sized table.
    base = daily.where(F.col("dt") < F.lit(c)).groupBy("source").agg(F.avg("new_users").alias("baseline"))
    return daily.join(F.broadcast(base), "source").select(
        "source", "dt", "new_users", "baseline", (ratio("new_users", "baseline") - 1).alias("lift")
    )


DROP_DIMENSIONS = ["os", "source", "country", "city", "gender"]


def audience_drop_segments(
    feed: DataFrame, day: dt.date | str = dt.date(2025, 4, 5), baseline_days: int = 7,
    dimensions: list[str] = DROP_DIMENSIONS,
) -> DataFrame:
    """Segments ranked by daily users lost on ``day`` against their mean of the days before.

    Ranks compare whole user-days, so segments with equal losses share a rank.
    """
    d = as_date(day)
    lo = d - dt.timedelta(days=baseline_days)
    rows = feed.where(on_dates("ts", lo, d)).select(
        event_date("ts").alias("dt"), "user_id", *[dimension_text(x).alias(x) for x in dimensions]
    )
    long = rows.unpivot(["dt", "user_id"], dimensions, "dimension", "dimension_value")
    present = long.groupBy("dimension", "dimension_value", "dt", "user_id").agg(F.lit(1).alias("one"))
    seg = present.groupBy("dimension", "dimension_value").agg(
        F.count_if(F.col("dt") == F.lit(d)).cast("long").alias("dau"),
        F.count_if(F.col("dt") < F.lit(d)).alias("before"),
    )
    # The larger the loss, the smaller the gain.
    seg = materialized(seg.withColumn("gain", F.col("dau") * baseline_days - F.col("before")))
    gains = with_counts_below(seg.groupBy("gain").agg(F.count(F.lit(1)).alias("n")), [], "gain", ["n"])
    baseline = F.col("before") / float(baseline_days)
    return seg.join(gains, "gain").select(
        "dimension", "dimension_value", "dau", baseline.alias("baseline"), (baseline - F.col("dau")).alias("lost"),
        (F.col("n_below") + 1).cast("int").alias("drop_rank"),
    )


def audience_flow(feed: DataFrame, period: str = "week", first=SPAN[0], last=SPAN[1]) -> DataFrame:
    """Active users per period split into new, retained and returned, plus users gone since the last period.

    ``period`` is ``week`` (Monday-based) or ``day``.
    """
    step = 7 if period == "week" else 1
    d = event_date("ts")
    p = F.to_date(F.date_trunc("week", d)) if period == "week" else d
    active = feed.where(on_dates("ts", first, last)).select("user_id", p.alias("period_start")).distinct()
    w = Window.partitionBy("user_id").orderBy("period_start")
    flagged = active.select(
        "period_start",
        F.lag("period_start").over(w).alias("prev"),
        F.lead("period_start").over(w).alias("nxt"),
    )
    gap_before = F.datediff("period_start", "prev")
    gap_after = F.datediff("nxt", "period_start")
    marks = flagged.select(
        "period_start",
        F.col("prev").isNull().cast("long").alias("new_users"),
        (gap_before == step).cast("long").alias("retained_users"),
        (gap_before > step).cast("long").alias("returned_users"),
        F.lit(0).cast("long").alias("gone_users"),
    ).unionByName(
        flagged.where(F.col("nxt").isNull() | (gap_after > step)).select(
            F.date_add("period_start", step).alias("period_start"),
            F.lit(0).cast("long").alias("new_users"),
            F.lit(0).cast("long").alias("retained_users"),
            F.lit(0).cast("long").alias("returned_users"),
            F.lit(1).cast("long").alias("gone_users"),
        )
    )
    counts = marks.groupBy("period_start").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["new_users", "retained_users", "returned_users", "gone_users"]]
    )
    bounds = active.agg(F.min("period_start").alias("lo"), F.max("period_start").alias("hi"))
    grid = bounds.select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {step} DAYS"))).alias("period_start"))
    return grid.join(counts, "period_start", "left").select(
        "period_start",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["new_users", "retained_users", "returned_users", "gone_users"]],
    )


def run_retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_by_source(feed_at(spark, data_dir))


def run_retention_by_source_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_by_source(feed_at(spark, data_dir), max_day=8, period="week")


def run_campaign_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_new_users(feed_at(spark, data_dir))


def run_audience_drop_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience_drop_segments(feed_at(spark, data_dir))


def run_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience_flow(feed_at(spark, data_dir), "week")


def run_audience_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience_flow(feed_at(spark, data_dir), "day")


# ------------------------------------------------- reference SQL (DuckDB)

RETENTION_BY_SOURCE_SQL = """
WITH r AS (SELECT user_id, ts, source, CAST(ts AS DATE) AS dt FROM feed_actions
           WHERE CAST(ts AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'),
     f AS (SELECT user_id, CAST(min(ts) AS DATE) AS cohort_date, arg_min(source, (ts, source)) AS source FROM r GROUP BY user_id),
     c AS (SELECT source, cohort_date, count(*) AS cohort_size FROM f GROUP BY ALL),
     g AS (SELECT c.*, CAST(n AS INTEGER) AS day_number FROM c, range(15) t(n)
           WHERE cohort_date + CAST(n AS INTEGER) <= DATE '2025-04-30'),
     a AS (SELECT DISTINCT user_id, dt FROM r)
SELECT g.source, g.cohort_date, g.day_number, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(count(a.user_id) AS BIGINT) AS retained, count(a.user_id) / g.cohort_size AS retention
FROM g LEFT JOIN f ON f.source = g.source AND f.cohort_date = g.cohort_date
       LEFT JOIN a ON a.user_id = f.user_id AND a.dt = g.cohort_date + g.day_number
GROUP BY g.source, g.cohort_date, g.day_number, g.cohort_size
"""

CAMPAIGN_NEW_USERS_SQL = """
WITH f AS (SELECT user_id, CAST(min(ts) AS DATE) AS dt, arg_min(source, (ts, source)) AS source FROM feed_actions
           WHERE CAST(ts AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30' GROUP BY user_id),
     g AS (SELECT s.source, CAST(DATE '2025-03-13' + CAST(n AS INTEGER) AS DATE) AS dt
           FROM (VALUES ('ads'), ('organic')) s(source), range(15) t(n)),
     d AS (SELECT g.source, g.dt, CAST(count(f.user_id) AS BIGINT) AS new_users
           FROM g LEFT JOIN f ON f.source = g.source AND f.dt = g.dt GROUP BY ALL),
     b AS (SELECT source, avg(new_users) AS baseline FROM d WHERE dt < DATE '2025-03-20' GROUP BY source)
SELECT d.source, d.dt, d.new_users, b.baseline, d.new_users / nullif(b.baseline, 0) - 1 AS lift
FROM d JOIN b USING (source)
"""

AUDIENCE_DROP_SEGMENTS_SQL = """
WITH r AS (SELECT CAST(ts AS DATE) AS dt, user_id, os, source, country, city, CAST(gender AS VARCHAR) AS gender
           FROM feed_actions WHERE CAST(ts AS DATE) BETWEEN DATE '2025-03-29' AND DATE '2025-04-05'),
     l AS (SELECT DISTINCT * FROM (
             SELECT dt, user_id, 'os' AS dimension, os AS dimension_value FROM r
             UNION ALL SELECT dt, user_id, 'source', source FROM r
             UNION ALL SELECT dt, user_id, 'country', country FROM r
             UNION ALL SELECT dt, user_id, 'city', city FROM r
             UNION ALL SELECT dt, user_id, 'gender', gender FROM r)),
     s AS (SELECT dimension, dimension_value, CAST(count_if(dt = DATE '2025-04-05') AS BIGINT) AS dau,
                  count_if(dt < DATE '2025-04-05') AS user_days, user_days / 7.0 AS baseline
           FROM l GROUP BY ALL)
SELECT dimension, dimension_value, dau, baseline, baseline - dau AS lost,
       CAST(rank() OVER (ORDER BY user_days - 7 * dau DESC) AS INTEGER) AS drop_rank
FROM s
"""

_FLOW_SQL = """
WITH a AS (SELECT DISTINCT user_id, {period} AS p FROM feed_actions
           WHERE CAST(ts AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'),
     b AS (SELECT min(p) AS lo, max(p) AS hi FROM a),
     g AS (SELECT CAST(x AS DATE) AS period_start FROM b, generate_series(lo, hi, INTERVAL {step} DAY) t(x)),
     f AS (SELECT user_id, min(p) AS first_p FROM a GROUP BY user_id)
SELECT g.period_start,
  CAST((SELECT count(*) FROM f WHERE f.first_p = g.period_start) AS BIGINT) AS new_users,
  CAST((SELECT count(*) FROM a cur JOIN a prv ON cur.user_id = prv.user_id AND prv.p = g.period_start - {step}
        WHERE cur.p = g.period_start) AS BIGINT) AS retained_users,
  CAST((SELECT count(*) FROM a cur JOIN f ON f.user_id = cur.user_id
        WHERE cur.p = g.period_start AND f.first_p < g.period_start
          AND NOT EXISTS (SELECT 1 FROM a prv WHERE prv.user_id = cur.user_id AND prv.p = g.period_start - {step})) AS BIGINT) AS returned_users,
  CAST((SELECT count(*) FROM a prv WHERE prv.p = g.period_start - {step}
          AND NOT EXISTS (SELECT 1 FROM a cur WHERE cur.user_id = prv.user_id AND cur.p = g.period_start)) AS BIGINT) AS gone_users
FROM g
"""

AUDIENCE_FLOW_SQL = _FLOW_SQL.format(period="CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE)", step=7)
AUDIENCE_FLOW_DAILY_SQL = _FLOW_SQL.format(period="CAST(ts AS DATE)", step=1)

RETENTION_BY_SOURCE_WEEKLY_SQL = """
WITH r AS (SELECT user_id, ts, source, CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS wk FROM feed_actions
           WHERE CAST(ts AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'),
     f AS (SELECT user_id, CAST(date_trunc('week', min(ts)) AS DATE) AS cohort_week,
                  arg_min(source, (ts, source)) AS source FROM r GROUP BY user_id),
     c AS (SELECT source, cohort_week, count(*) AS cohort_size FROM f GROUP BY ALL),
     g AS (SELECT c.*, CAST(n AS INTEGER) AS week_number FROM c, range(9) t(n)
           WHERE cohort_week >= DATE '2025-03-03' AND cohort_week + 7 * CAST(n AS INTEGER) <= DATE '2025-04-21'),
     a AS (SELECT DISTINCT user_id, wk FROM r)
SELECT g.source, g.cohort_week, g.week_number, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(count(a.user_id) AS BIGINT) AS retained, count(a.user_id) / g.cohort_size AS retention
FROM g LEFT JOIN f ON f.source = g.source AND f.cohort_week = g.cohort_week
       LEFT JOIN a ON a.user_id = f.user_id AND a.wk = g.cohort_week + 7 * g.week_number
GROUP BY g.source, g.cohort_week, g.week_number, g.cohort_size
"""
