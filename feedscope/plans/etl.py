"""Daily ETL: feed and messenger counters per user key, sliced by gender, age and os.

A user key is ``(user_id, gender, age, os)`` as carried on the event row; a
NULL attribute is a value of its own (grouping treats NULLs as equal, which is
what a null-safe join would do).  The six counters are views, likes,
messages_received, messages_sent, users_received and users_sent.

Instead of aggregating each side and full-joining them, every message row is
exploded into a sender-side and a receiver-side row and all sides are
combined with one union and aggregation.  That plans as shuffles on
pre-aggregated data only, and a user who receives a large share of all
messages (a support account) is folded map-side instead of being a hot join
key.

The slice table is Parquet partitioned by ``event_date``.  A load replaces
exactly the partitions of its dates, so reruns converge to the same table.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.columns import (
    as_date,
    as_datetime,
    count_likes,
    count_views,
    date_list,
    dimension_text,
    event_date,
    in_time_range,
    ntz,
    on_any_range,
)
from feedscope.plans.user_history import attributes_on, run_user_attribute_history
from feedscope.sources.readers import feed_at, messages_at, new_output_dir
from feedscope.sources.schemas import COUNTERS, SLICE_SCHEMA
from feedscope.sources.sinks import materialized, read_table, replace_partition, replace_partitions, table_exists

KEY = ["user_id", "gender", "age", "os"]
SLICE_DIMENSIONS = ["gender", "age", "os"]
RUN_DATE = dt.date(2025, 4, 30)
SPAN = (dt.date(2025, 3, 1), dt.date(2025, 4, 30))


def _dates_filter(dates: Iterable[dt.date]) -> Column:
    """Rows whose ts falls on one of ``dates``; consecutive dates merge into one range."""
    ds = sorted(set(as_date(d) for d in dates))
    ranges: list[tuple[dt.datetime, dt.datetime]] = []
    for d in ds:
        start, end = as_datetime(d), as_datetime(d + dt.timedelta(days=1))
        if ranges and ranges[-1][1] == start:
            ranges[-1] = (ranges[-1][0], end)
        else:
            ranges.append((start, end))
    return on_any_range("ts", ranges)


def feed_keys(feed_rows: DataFrame) -> DataFrame:
    """event_date, user key, likes, views of feed rows."""
    return feed_rows.groupBy(event_date("ts").alias("event_date"), *KEY).agg(
        count_likes().alias("likes"), count_views().alias("views")
    )


def message_keys(message_rows: DataFrame) -> DataFrame:
    """event_date, user key, messages and distinct peers sent and received.

    Rows without a receiver are ignored.  The receiver side carries the
    sender's attributes, as the row does.
    """
    sides = message_rows.where(F.col("receiver_id").isNotNull()).select(
        event_date("ts").alias("event_date"),
        "gender",
        "age",
        "os",
        F.inline(
            F.array(
                F.struct(F.col("user_id").alias("uid"), F.lit(True).alias("sent"), F.col("receiver_id").alias("peer")),
                F.struct(F.col("receiver_id").alias("uid"), F.lit(False).alias("sent"), F.col("user_id").alias("peer")),
            )
        ),
    )
    per_peer = sides.groupBy("event_date", "uid", "gender", "age", "os", "sent", "peer").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_peer.groupBy("event_date", F.col("uid").alias("user_id"), "gender", "age", "os").agg(
        F.coalesce(F.sum(F.when(F.col("sent"), F.col("n"))), F.lit(0)).cast("long").alias("messages_sent"),
        F.count_if(F.col("sent")).cast("long").alias("users_sent"),
        F.coalesce(F.sum(F.when(~F.col("sent"), F.col("n"))), F.lit(0)).cast("long").alias("messages_received"),
        F.count_if(~F.col("sent")).cast("long").alias("users_received"),
    )


def user_activity(feed_rows: DataFrame, message_rows: DataFrame) -> DataFrame:
    """All six counters per (event_date, user key) for anyone in either input; absent sides are 0."""
    f = feed_keys(feed_rows)
    m = message_keys(message_rows)
    both = f.unionByName(m, allowMissingColumns=True)
    return both.groupBy("event_date", *KEY).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTERS]
    )


def slices(activity: DataFrame, dimensions: list[str] = SLICE_DIMENSIONS) -> DataFrame:
    """Long format: per (event_date, dimension, value as text) the summed counters.

    users_sent and users_received add up per-key distinct counts, so they
    count user-peer pairs, not people.
    """
    wide = activity.select("event_date", *[dimension_text(d).alias(d) for d in dimensions], *COUNTERS)
    long = wide.unpivot(["event_date", *COUNTERS], dimensions, "dimension", "dimension_value")
    return long.groupBy("event_date", "dimension", "dimension_value").agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNTERS]
    ).select(*SLICE_SCHEMA.fieldNames())


def daily_slices(feed: DataFrame, messages: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """Slice rows of every date in ``dates``, from rows whose ts falls on those dates."""
    dates = list(dates)
    cond = _dates_filter(dates)
    return slices(user_activity(feed.where(cond), messages.where(cond)))


# --------------------------------------------------------- one-date tables


def _on(df: DataFrame, day) -> DataFrame:
    return df.where(_dates_filter([as_date(day)]))


def feed_user_daily(feed: DataFrame, day=RUN_DATE) -> DataFrame:
    return feed_keys(_on(feed, day)).select(*KEY, "likes", "views")


def message_user_daily(messages: DataFrame, day=RUN_DATE) -> DataFrame:
    return message_keys(_on(messages, day)).select(
        *KEY, "messages_sent", "users_sent", "messages_received", "users_received"
    )


def user_activity_daily(feed: DataFrame, messages: DataFrame, day=RUN_DATE) -> DataFrame:
    return user_activity(_on(feed, day), _on(messages, day)).select(*KEY, *COUNTERS)


def dimension_slices(feed: DataFrame, messages: DataFrame, day=RUN_DATE) -> DataFrame:
    return daily_slices(feed, messages, [as_date(day)]).drop("event_date")


def message_user_daily_by_receiver(messages: DataFrame, history: DataFrame, day=RUN_DATE) -> DataFrame:
    """Messenger counters per user key, received messages keyed by the receiver's own attributes.

    ``history`` is the dated table of user attributes; a receiver has what it
    says for ``day``, and NULL where it says nothing.  The received side is
    aggregated to one row per receiver before it meets the attributes, so a
    receiver with a large share of all messages is not a hot join key.
    """
    rows = _on(messages, day).where(F.col("receiver_id").isNotNull())
    sent = rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("messages_sent"), F.count_distinct("receiver_id").alias("users_sent")
    )
    received = rows.groupBy(F.col("receiver_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("messages_received"), F.count_distinct("user_id").alias("users_received")
    )
    attrs = attributes_on(history, day, KEY[1:]).select(
        "user_id", F.col("gender").cast("int").alias("gender"), F.col("age").cast("int").alias("age"), "os"
    )
    received_keyed = received.join(attrs, "user_id", "left")
    both = sent.unionByName(received_keyed, allowMissingColumns=True)
    return both.groupBy(*KEY).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ["messages_sent", "users_sent", "messages_received", "users_received"]]
    )


# ---------------------------------------------------------------- loads


def load_daily_slices(spark: SparkSession, feed: DataFrame, messages: DataFrame, table: str, day=RUN_DATE) -> DataFrame:
    """Replace the slice-table partition of ``day``; other dates stay as they are.

    A day without events leaves its partition empty.  Returns the table's rows
    for ``day`` after the load.
    """
    d = as_date(day)
    rows = daily_slices(feed, messages, [d]).drop("event_date")
    replace_partition(rows, table, "event_date", d.isoformat())
    return read_table(spark, table, SLICE_SCHEMA).where(F.col("event_date") == F.lit(d))


def finished_dates(spark: SparkSession, table: str) -> set[dt.date]:
    """Dates a backfill has recorded as loaded (a list bounded by the span)."""
    progress = f"{table.rstrip('/')}/_progress"
    if not table_exists(spark, progress):
        return set()
    return {r.event_date for r in spark.read.parquet(progress).select("event_date").distinct().collect()}


def backfill_daily_slices(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    table: str,
    first=SPAN[0],
    last=SPAN[1],
    chunk_days: int = 31,
    max_chunks: int | None = None,
) -> DataFrame:
    """Load every date of ``first..last``, resuming after a stop.

    Dates are loaded ``chunk_days`` at a time (about a month by default: one
    scan of that month's row groups per job, so the fixed cost of a job is
    paid a few times rather than once per date), one Spark job per chunk with
    a dynamic partition overwrite, and each finished chunk is recorded in the
    table's ``_progress`` folder.  A later run skips recorded dates.
    ``max_chunks`` stops after that many chunks, as an interrupted run would.
    Returns the whole table.
    """
    done = finished_dates(spark, table)
    todo = [d for d in date_list(first, last) if d not in done]
    for i in range(0, len(todo), chunk_days):
        if max_chunks is not None and i // chunk_days >= max_chunks:
            break
        chunk = todo[i : i + chunk_days]
        replace_partitions(daily_slices(feed, messages, chunk), table, ["event_date"], covered=chunk)
        spark.createDataFrame([(d,) for d in chunk], "event_date date").write.mode("append").parquet(
            f"{table.rstrip('/')}/_progress"
        )
    return read_table(spark, table, SLICE_SCHEMA)


def _late_rows(log: DataFrame, first: dt.date, last: dt.date, refresh_time: dt.datetime, load_hour: int) -> DataFrame:
    d = event_date("ts")
    due = F.timestamp_add("HOUR", F.lit(24 + load_hour), F.col("ts_day"))
    return (
        log.where(in_time_range("ts", as_datetime(first), as_datetime(last + dt.timedelta(days=1))))
        .where(in_time_range("loaded_at", as_datetime(first) + dt.timedelta(days=1, hours=load_hour), refresh_time))
        .select(d.alias("event_date"), F.col("loaded_at"), d.cast("timestamp_ntz").alias("ts_day"))
        .where(F.col("loaded_at") >= due)
        .select("event_date")
    )


def refresh_late_slices(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    table: str,
    refresh_time: dt.datetime | str = dt.datetime(2025, 5, 3, 3, 0),
    first=SPAN[0],
    last=SPAN[1],
    load_hour: int = 3,
) -> DataFrame:
    """Reload the dates whose rows arrived after their daily load ran.

    The load of date D runs at D+1 ``load_hour``:00 and sees rows loaded
    before then.  Every date with a later-loaded row (before
    ``refresh_time``) in either log is rebuilt from all its rows loaded
    before ``refresh_time``.  Returns (event_date, late_rows).
    """
    r = as_datetime(refresh_time)
    first, last = as_date(first), as_date(last)
    # One row per date: computed once, then used for the dates to reload and as the result.
    late = materialized(
        _late_rows(feed, first, last, r, load_hour)
        .unionByName(_late_rows(messages, first, last, r, load_hour))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    dates = sorted(x.event_date for x in late.select("event_date").collect())
    if dates:
        seen = F.col("loaded_at") < ntz(r)
        rebuilt = daily_slices(feed.where(seen), messages.where(seen), dates)
        replace_partitions(rebuilt, table, ["event_date"], covered=dates)
    return late


# ---------------------------------------------------------------- runners


def run_feed_user_daily(spark: SparkSession, data_dir: str, day=RUN_DATE) -> DataFrame:
    return feed_user_daily(feed_at(spark, data_dir), day)


def run_message_user_daily(spark: SparkSession, data_dir: str, day=RUN_DATE) -> DataFrame:
    return message_user_daily(messages_at(spark, data_dir), day)


def run_user_activity_daily(spark: SparkSession, data_dir: str, day=RUN_DATE) -> DataFrame:
    return user_activity_daily(feed_at(spark, data_dir), messages_at(spark, data_dir), day)


def run_dimension_slices(spark: SparkSession, data_dir: str, day=RUN_DATE) -> DataFrame:
    return dimension_slices(feed_at(spark, data_dir), messages_at(spark, data_dir), day)


def run_message_user_daily_by_receiver(
    spark: SparkSession, data_dir: str, day=RUN_DATE, history: str | None = None
) -> DataFrame:
    """``history`` names a stored attribute history; without it, one is built from the logs first."""
    if history is None:
        history = new_output_dir(spark, "user_history")
        run_user_attribute_history(spark, data_dir).write.parquet(history)
    return message_user_daily_by_receiver(messages_at(spark, data_dir), spark.read.parquet(history), day)


def run_daily_slices_etl(spark: SparkSession, data_dir: str, day=RUN_DATE, table: str | None = None) -> DataFrame:
    table = table or new_output_dir(spark, "daily_slices")
    return load_daily_slices(spark, feed_at(spark, data_dir), messages_at(spark, data_dir), table, day)


def run_daily_slices_backfill(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    table = table or new_output_dir(spark, "daily_slices")
    return backfill_daily_slices(spark, feed_at(spark, data_dir), messages_at(spark, data_dir), table)


def run_daily_slices_late_refresh(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    table = table or new_output_dir(spark, "daily_slices")
    return refresh_late_slices(spark, feed_at(spark, data_dir), messages_at(spark, data_dir), table)


# ------------------------------------------------- reference SQL (DuckDB)

_KEYS_SQL = """
WITH f AS (SELECT user_id, gender, age, os,
                  CAST(count_if(action = 'like') AS BIGINT) AS likes,
                  CAST(count_if(action = 'view') AS BIGINT) AS views
           FROM feed_actions WHERE CAST(ts AS DATE) = DATE '{d}'
           GROUP BY ALL),
     m AS (SELECT * FROM message_actions WHERE CAST(ts AS DATE) = DATE '{d}' AND receiver_id IS NOT NULL),
     s AS (SELECT user_id, gender, age, os, CAST(count(*) AS BIGINT) AS messages_sent,
                  CAST(count(DISTINCT receiver_id) AS BIGINT) AS users_sent FROM m GROUP BY ALL),
     r AS (SELECT receiver_id AS user_id, gender, age, os, CAST(count(*) AS BIGINT) AS messages_received,
                  CAST(count(DISTINCT user_id) AS BIGINT) AS users_received FROM m GROUP BY ALL),
     msg AS (SELECT coalesce(s.user_id, r.user_id) AS user_id,
                    CASE WHEN s.user_id IS NOT NULL THEN s.gender ELSE r.gender END AS gender,
                    CASE WHEN s.user_id IS NOT NULL THEN s.age ELSE r.age END AS age,
                    CASE WHEN s.user_id IS NOT NULL THEN s.os ELSE r.os END AS os,
                    coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
                    coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
             FROM s FULL OUTER JOIN r ON s.user_id = r.user_id AND s.gender IS NOT DISTINCT FROM r.gender
                  AND s.age IS NOT DISTINCT FROM r.age AND s.os IS NOT DISTINCT FROM r.os),
     act AS (SELECT coalesce(f.user_id, msg.user_id) AS user_id,
                    CASE WHEN f.user_id IS NOT NULL THEN f.gender ELSE msg.gender END AS gender,
                    CASE WHEN f.user_id IS NOT NULL THEN f.age ELSE msg.age END AS age,
                    CASE WHEN f.user_id IS NOT NULL THEN f.os ELSE msg.os END AS os,
                    coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
                    coalesce(messages_received, 0) AS messages_received, coalesce(messages_sent, 0) AS messages_sent,
                    coalesce(users_received, 0) AS users_received, coalesce(users_sent, 0) AS users_sent
             FROM f FULL OUTER JOIN msg ON f.user_id = msg.user_id AND f.gender IS NOT DISTINCT FROM msg.gender
                  AND f.age IS NOT DISTINCT FROM msg.age AND f.os IS NOT DISTINCT FROM msg.os)
"""

FEED_USER_DAILY_SQL = _KEYS_SQL.format(d="2025-04-30") + "SELECT user_id, gender, age, os, likes, views FROM f"

MESSAGE_USER_DAILY_SQL = _KEYS_SQL.format(d="2025-04-30") + (
    "SELECT user_id, gender, age, os, messages_sent, users_sent, messages_received, users_received FROM msg"
)

USER_ACTIVITY_DAILY_SQL = _KEYS_SQL.format(d="2025-04-30") + (
    "SELECT user_id, gender, age, os, views, likes, messages_received, messages_sent, users_received, users_sent FROM act"
)

_SLICES_TAIL = """
, long AS (SELECT 'gender' AS dimension, CAST(gender AS VARCHAR) AS dimension_value, * EXCLUDE (gender, age, os, user_id) FROM act
           UNION ALL SELECT 'age', CAST(age AS VARCHAR), * EXCLUDE (gender, age, os, user_id) FROM act
           UNION ALL SELECT 'os', os, * EXCLUDE (gender, age, os, user_id) FROM act)
SELECT {date_col} dimension, dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM long GROUP BY dimension, dimension_value
"""

DIMENSION_SLICES_SQL = _KEYS_SQL.format(d="2025-04-30") + _SLICES_TAIL.format(date_col="")

DAILY_SLICES_ETL_SQL = _KEYS_SQL.format(d="2025-04-30") + _SLICES_TAIL.format(
    date_col="DATE '2025-04-30' AS event_date,"
)

DAILY_SLICES_LATE_REFRESH_SQL = """
WITH l AS (SELECT ts, loaded_at FROM feed_actions UNION ALL SELECT ts, loaded_at FROM message_actions)
SELECT CAST(ts AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS late_rows
FROM l
WHERE CAST(ts AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'
  AND loaded_at >= CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL 27 HOUR
  AND loaded_at < TIMESTAMP '2025-05-03 03:00:00'
GROUP BY 1
"""

DAILY_SLICES_BACKFILL_SQL = """
WITH f AS (SELECT CAST(ts AS DATE) AS event_date, user_id, gender, age, os,
                  count_if(action = 'view') AS views, count_if(action = 'like') AS likes
           FROM feed_actions WHERE CAST(ts AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30' GROUP BY ALL),
     m AS (SELECT *, CAST(ts AS DATE) AS event_date FROM message_actions
           WHERE CAST(ts AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30' AND receiver_id IS NOT NULL),
     s AS (SELECT event_date, user_id, gender, age, os, count(*) AS messages_sent,
                  count(DISTINCT receiver_id) AS users_sent FROM m GROUP BY ALL),
     r AS (SELECT event_date, receiver_id AS user_id, gender, age, os, count(*) AS messages_received,
                  count(DISTINCT user_id) AS users_received FROM m GROUP BY ALL),
     u AS (SELECT * FROM f UNION ALL BY NAME SELECT * FROM s UNION ALL BY NAME SELECT * FROM r),
     act AS (SELECT event_date, user_id, gender, age, os,
                    coalesce(sum(views), 0) AS views, coalesce(sum(likes), 0) AS likes,
                    coalesce(sum(messages_received), 0) AS messages_received, coalesce(sum(messages_sent), 0) AS messages_sent,
                    coalesce(sum(users_received), 0) AS users_received, coalesce(sum(users_sent), 0) AS users_sent
             FROM u GROUP BY event_date, user_id, gender, age, os),
     long AS (SELECT event_date, 'gender' AS dimension, CAST(gender AS VARCHAR) AS dimension_value, * EXCLUDE (event_date, gender, age, os, user_id) FROM act
              UNION ALL SELECT event_date, 'age', CAST(age AS VARCHAR), * EXCLUDE (event_date, gender, age, os, user_id) FROM act
              UNION ALL SELECT event_date, 'os', os, * EXCLUDE (event_date, gender, age, os, user_id) FROM act)
SELECT event_date, dimension, dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM long GROUP BY event_date, dimension, dimension_value
"""
