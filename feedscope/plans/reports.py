"""Daily KPI reports of the feed and the messenger.

Every series is built from user-day tables: the feed log collapses to one row
per (date, user) with views, likes and row counts, and the messenger log to
one row per (date, sender).  Those collapse most of the data with map-side
partial aggregation before the first shuffle, and every series of a report is
derived from the same two tables, so a report scans each log once.

Report dates follow the morning-report convention: ``as_of`` is the day the
report runs, and the series cover the days before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions.columns import (
    as_date,
    as_datetime,
    count_likes,
    count_views,
    ctr,
    event_date,
    in_time_range,
    on_dates,
    ratio,
)
from feedscope.sources.readers import feed_at, messages_at

AS_OF = dt.date(2025, 5, 1)


def _days_before(as_of: dt.date | str, n: int) -> tuple[dt.date, dt.date]:
    d = as_date(as_of)
    return d - dt.timedelta(days=n), d - dt.timedelta(days=1)


def feed_user_days(feed: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per (dt, user_id) of feed rows dated first..last.

    Columns: dt, user_id, views, likes, actions (all rows, any action).
    """
    return (
        feed.where(on_dates("ts", first, last))
        .groupBy(event_date("ts").alias("dt"), "user_id")
        .agg(
            count_views().alias("views"),
            count_likes().alias("likes"),
            F.count(F.lit(1)).alias("actions"),
        )
    )


def sender_days(messages: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per (dt, sender) with messages sent (receiver known) and all rows."""
    return (
        messages.where(on_dates("ts", first, last))
        .groupBy(event_date("ts").alias("dt"), "user_id")
        .agg(
            F.count("receiver_id").alias("messages"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def daily_feed_kpis(user_days: DataFrame) -> DataFrame:
    """dt, dau, likes, views, ctr from a feed user-day table."""
    return (
        user_days.groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("dau"),
            F.sum("likes").cast("long").alias("likes"),
            F.sum("views").cast("long").alias("views"),
        )
        .withColumn("ctr", ctr())
    )


def feed_daily_kpis(feed: DataFrame, as_of: dt.date | str = AS_OF, days: int = 7) -> DataFrame:
    """Daily active users, likes, views and CTR of the ``days`` dates before ``as_of``."""
    first, last = _days_before(as_of, days)
    return daily_feed_kpis(feed_user_days(feed, first, last)).select("dt", "dau", "likes", "views", "ctr")


def service_presence(user_days: DataFrame, senders: DataFrame) -> DataFrame:
    """(dt, user_id, in_feed, sent) for anyone active in either service.

    A union and one aggregation replace a full outer join, so no side needs a
    default value for an unmatched key and user 0 is an ordinary user.
    """
    feed_side = user_days.select(
        "dt", "user_id", F.lit(True).alias("in_feed"), F.lit(False).alias("sent"),
        "views", "likes",
    )
    msg_side = senders.select(
        "dt", "user_id", F.lit(False).alias("in_feed"), F.lit(True).alias("sent"),
        F.lit(0).cast("long").alias("views"), F.lit(0).cast("long").alias("likes"),
    )
    return feed_side.unionByName(msg_side).groupBy("dt", "user_id").agg(
        F.bool_or("in_feed").alias("in_feed"),
        F.bool_or("sent").alias("sent"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
    )


def dau_by_service_from(presence: DataFrame) -> DataFrame:
    return presence.groupBy("dt").agg(
        F.count_if(F.col("in_feed") & ~F.col("sent")).cast("long").alias("only_feed"),
        F.count_if(~F.col("in_feed") & F.col("sent")).cast("long").alias("only_message"),
        F.count_if(F.col("in_feed") & F.col("sent")).cast("long").alias("feed_message"),
    )


def ctr_by_service_from(presence: DataFrame) -> DataFrame:
    feed = presence.where("in_feed")
    return feed.groupBy("dt").agg(
        ratio(F.sum(F.when(~F.col("sent"), F.col("likes"))), F.sum(F.when(~F.col("sent"), F.col("views")))).alias("only_feed"),
        ratio(F.sum(F.when(F.col("sent"), F.col("likes"))), F.sum(F.when(F.col("sent"), F.col("views")))).alias("feed_message"),
    )


def dau_by_service(feed: DataFrame, messages: DataFrame, as_of: dt.date | str = AS_OF, days: int = 10) -> DataFrame:
    """Users of the feed only, the messenger only (senders), and both, per date."""
    first, last = _days_before(as_of, days)
    presence = service_presence(feed_user_days(feed, first, last), sender_days(messages, first, last))
    return dau_by_service_from(presence)


def ctr_by_service(feed: DataFrame, messages: DataFrame, as_of: dt.date | str = AS_OF, days: int = 10) -> DataFrame:
    """Pooled feed CTR of users who did not / did send a message that day."""
    first, last = _days_before(as_of, days)
    presence = service_presence(feed_user_days(feed, first, last), sender_days(messages, first, last))
    return ctr_by_service_from(presence)


def actions_per_user_from(user_days: DataFrame) -> DataFrame:
    return user_days.groupBy("dt").agg(
        ratio(F.sum("actions"), F.count(F.lit(1))).alias("num_actions_per_user")
    )


def messages_per_user_from(senders: DataFrame) -> DataFrame:
    return senders.groupBy("dt").agg(
        ratio(F.sum("messages"), F.count(F.lit(1))).alias("num_messages_per_user")
    )


def actions_per_user(feed: DataFrame, as_of: dt.date | str = AS_OF, days: int = 10) -> DataFrame:
    """Feed rows per distinct feed user, per date."""
    first, last = _days_before(as_of, days)
    return actions_per_user_from(feed_user_days(feed, first, last))


def messages_per_user(messages: DataFrame, as_of: dt.date | str = AS_OF, days: int = 10) -> DataFrame:
    """Messages with a known receiver per distinct sender, per date."""
    first, last = _days_before(as_of, days)
    return messages_per_user_from(sender_days(messages, first, last))


def post_counts(feed_rows: DataFrame) -> DataFrame:
    """post_id, views, likes, ctr.  Partial aggregation keeps a hot post cheap."""
    return (
        feed_rows.groupBy("post_id")
        .agg(count_views().alias("views"), count_likes().alias("likes"))
        .withColumn("ctr", ctr())
    )


def top_posts(
    feed: DataFrame,
    as_of: dt.date | str = AS_OF,
    days: int = 10,
    k: int = 15,
    whole_days: bool = False,
) -> DataFrame:
    """The ``k`` most viewed posts, ties broken by the smaller post_id.

    By default the range runs from ``as_of - days`` 00:00:00 through
    ``as_of - 1`` 00:00:00 inclusive, the way the morning report compares a
    timestamp with two dates; ``whole_days=True`` takes whole dates instead.
    The sort and limit plan as a per-partition top-k (TakeOrderedAndProject).
    """
    first, last = _days_before(as_of, days)
    if whole_days:
        rows = feed.where(on_dates("ts", first, last))
    else:
        rows = feed.where(in_time_range("ts", as_datetime(first), as_datetime(last) + dt.timedelta(microseconds=1)))
    return (
        post_counts(rows)
        .orderBy(F.col("views").desc(), F.col("post_id").asc())
        .limit(k)
        .select("post_id", "views", "likes", "ctr")
    )


def stickiness(
    feed: DataFrame, as_of: dt.date | str = AS_OF, days: int = 10, month_days: int = 31
) -> DataFrame:
    """DAU over one monthly audience: distinct users after ``as_of - 31`` up to ``as_of``."""
    d = as_date(as_of)
    first, last = _days_before(d, days)
    month_first = d - dt.timedelta(days=month_days - 1)
    lo = min(first, month_first)
    user_days = feed.where(on_dates("ts", lo, d)).select(event_date("ts").alias("dt"), "user_id").distinct()
    return stickiness_from(user_days, first, last, month_first, d)


def stickiness_from(user_days: DataFrame, first, last, month_first, month_last) -> DataFrame:
    # The monthly audience is one number: a scalar subquery.
    mau = user_days.where(F.col("dt").between(F.lit(month_first), F.lit(month_last))).agg(
        F.count_distinct("user_id").alias("mau")
    )
    dau = user_days.where(F.col("dt").between(F.lit(first), F.lit(last))).groupBy("dt").agg(
        F.count(F.lit(1)).alias("dau")
    )
    return dau.select("dt", ratio("dau", mau.scalar()).alias("dau_mau"))


def stickiness_rolling(
    feed: DataFrame,
    first: dt.date | str = dt.date(2025, 3, 31),
    last: dt.date | str = dt.date(2025, 4, 30),
    window_days: int = 31,
) -> DataFrame:
    """DAU over the distinct users of the trailing ``window_days`` dates, per date.

    Distinct counts do not add across days, so each user-day is turned into
    the run of report dates it keeps the user in the audience: from its date
    up to the day before the user's next active date, at most ``window_days``
    dates.  The runs of one user never overlap, so the audience of a date is a
    running sum of +1/-1 marks over dates.  The only per-user work is a window
    over that user's active dates.
    """
    first, last = as_date(first), as_date(last)
    lo = first - dt.timedelta(days=window_days - 1)
    user_days = feed.where(on_dates("ts", lo, last)).select(event_date("ts").alias("dt"), "user_id").distinct()
    nxt = F.lead("dt").over(Window.partitionBy("user_id").orderBy("dt"))
    runs = user_days.select(
        "dt",
        F.least(F.coalesce(nxt, F.date_add("dt", window_days)), F.date_add("dt", window_days)).alias("end"),
    )
    marks = runs.select(F.col("dt").alias("d"), F.lit(1).alias("delta")).unionByName(
        runs.select(F.col("end").alias("d"), F.lit(-1).alias("delta"))
    )
    per_date = marks.groupBy("d").agg(F.sum("delta").alias("delta"))
    # One row per date of the span: a bounded table, so an ordered window over it is cheap.
    mau = per_date.select(
        F.col("d").alias("dt"),
        F.sum("delta").over(Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("mau"),
    )
    dau = user_days.groupBy("dt").agg(F.count(F.lit(1)).alias("dau"))
    return (
        dau.where(F.col("dt").between(F.lit(first), F.lit(last)))
        .join(mau, "dt")
        .select("dt", "dau", "mau", ratio("dau", "mau").alias("dau_mau"))
    )


# ---------------------------------------------------------------- runners


def run_feed_daily_kpis(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    return feed_daily_kpis(feed_at(spark, data_dir), as_of)


def run_dau_by_service(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    return dau_by_service(feed_at(spark, data_dir), messages_at(spark, data_dir), as_of)


def run_ctr_by_service(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    return ctr_by_service(feed_at(spark, data_dir), messages_at(spark, data_dir), as_of)


def run_actions_per_user(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    return actions_per_user(feed_at(spark, data_dir), as_of)


def run_messages_per_user(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    return messages_per_user(messages_at(spark, data_dir), as_of)


def run_top_posts(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    return top_posts(feed_at(spark, data_dir), as_of)


def run_top_posts_whole_days(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    return top_posts(feed_at(spark, data_dir), as_of, whole_days=True)


def run_stickiness(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    return stickiness(feed_at(spark, data_dir), as_of)


def run_stickiness_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return stickiness_rolling(feed_at(spark, data_dir))


# ------------------------------------------------- reference SQL (DuckDB)

FEED_DAILY_KPIS_SQL = """
SELECT CAST(ts AS DATE) AS dt,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       count_if(action = 'like') / nullif(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(ts AS DATE) BETWEEN DATE '2025-04-24' AND DATE '2025-04-30'
GROUP BY 1
"""

DAU_BY_SERVICE_SQL = """
WITH f AS (SELECT DISTINCT CAST(ts AS DATE) AS dt, user_id FROM feed_actions
           WHERE CAST(ts AS DATE) BETWEEN DATE '2025-04-21' AND DATE '2025-04-30'),
     m AS (SELECT DISTINCT CAST(ts AS DATE) AS dt, user_id FROM message_actions
           WHERE CAST(ts AS DATE) BETWEEN DATE '2025-04-21' AND DATE '2025-04-30'),
     j AS (SELECT coalesce(f.dt, m.dt) AS dt, f.user_id IS NOT NULL AS in_feed, m.user_id IS NOT NULL AS sent
           FROM f FULL OUTER JOIN m ON f.dt = m.dt AND f.user_id = m.user_id)
SELECT dt,
       CAST(count_if(in_feed AND NOT sent) AS BIGINT) AS only_feed,
       CAST(count_if(sent AND NOT in_feed) AS BIGINT) AS only_message,
       CAST(count_if(in_feed AND sent) AS BIGINT) AS feed_message
FROM j GROUP BY dt
"""

CTR_BY_SERVICE_SQL = """
WITH f AS (SELECT CAST(ts AS DATE) AS dt, user_id, action FROM feed_actions
           WHERE CAST(ts AS DATE) BETWEEN DATE '2025-04-21' AND DATE '2025-04-30'),
     s AS (SELECT DISTINCT CAST(ts AS DATE) AS dt, user_id FROM message_actions
           WHERE CAST(ts AS DATE) BETWEEN DATE '2025-04-21' AND DATE '2025-04-30'),
     j AS (SELECT f.dt, f.action, s.user_id IS NOT NULL AS sent
           FROM f LEFT JOIN s ON f.dt = s.dt AND f.user_id = s.user_id)
SELECT dt,
       count_if(action = 'like' AND NOT sent) / nullif(count_if(action = 'view' AND NOT sent), 0) AS only_feed,
       count_if(action = 'like' AND sent) / nullif(count_if(action = 'view' AND sent), 0) AS feed_message
FROM j GROUP BY dt
"""

ACTIONS_PER_USER_SQL = """
SELECT CAST(ts AS DATE) AS dt, count(*) / count(DISTINCT user_id) AS num_actions_per_user
FROM feed_actions
WHERE CAST(ts AS DATE) BETWEEN DATE '2025-04-21' AND DATE '2025-04-30'
GROUP BY 1
"""

MESSAGES_PER_USER_SQL = """
SELECT CAST(ts AS DATE) AS dt, count(receiver_id) / count(DISTINCT user_id) AS num_messages_per_user
FROM message_actions
WHERE CAST(ts AS DATE) BETWEEN DATE '2025-04-21' AND DATE '2025-04-30'
GROUP BY 1
"""

TOP_POSTS_SQL = """
SELECT post_id,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       count_if(action = 'like') / nullif(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE ts BETWEEN TIMESTAMP '2025-04-21 00:00:00' AND TIMESTAMP '2025-04-30 00:00:00'
GROUP BY post_id
ORDER BY views DESC, post_id
LIMIT 15
"""

TOP_POSTS_WHOLE_DAYS_SQL = """
SELECT post_id,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       count_if(action = 'like') / nullif(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(ts AS DATE) BETWEEN DATE '2025-04-21' AND DATE '2025-04-30'
GROUP BY post_id
ORDER BY views DESC, post_id
LIMIT 15
"""

STICKINESS_SQL = """
WITH mau AS (SELECT count(DISTINCT user_id) AS mau FROM feed_actions
             WHERE CAST(ts AS DATE) BETWEEN DATE '2025-04-01' AND DATE '2025-05-01')
SELECT CAST(ts AS DATE) AS dt, count(DISTINCT user_id) / any_value(mau.mau) AS dau_mau
FROM feed_actions, mau
WHERE CAST(ts AS DATE) BETWEEN DATE '2025-04-21' AND DATE '2025-04-30'
GROUP BY 1
"""

STICKINESS_ROLLING_SQL = """
WITH ud AS (SELECT DISTINCT CAST(ts AS DATE) AS dt, user_id FROM feed_actions
            WHERE CAST(ts AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'),
     days AS (SELECT DISTINCT dt FROM ud WHERE dt BETWEEN DATE '2025-03-31' AND DATE '2025-04-30')
SELECT d.dt,
       CAST((SELECT count(*) FROM ud WHERE ud.dt = d.dt) AS BIGINT) AS dau,
       CAST((SELECT count(DISTINCT user_id) FROM ud WHERE ud.dt BETWEEN d.dt - 30 AND d.dt) AS BIGINT) AS mau,
       (SELECT count(*) FROM ud WHERE ud.dt = d.dt)
         / (SELECT count(DISTINCT user_id) FROM ud WHERE ud.dt BETWEEN d.dt - 30 AND d.dt) AS dau_mau
FROM days d
"""
