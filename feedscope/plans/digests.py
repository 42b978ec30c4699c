"""Morning report digests: the latest values of the KPI series, as data.

A digest is what the report sends: the newest row of each series, rounded for
display, with a line of text.  The series themselves are returned as side
outputs, and the full report also writes the top-posts CSV file.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions.columns import as_date
from feedscope.plans import reports as R
from feedscope.sources.readers import feed_at, messages_at, new_output_dir
from feedscope.sources.schemas import TOP_POSTS_CSV_SCHEMA
from feedscope.sources.sinks import materialized, read_csv, write_single_csv


@dataclass
class Report:
    digest: DataFrame
    series: dict[str, DataFrame] = field(default_factory=dict)


def feed_report(feed: DataFrame, as_of: dt.date | str = R.AS_OF, days: int = 7, decimal_sep: str = ".") -> Report:
    """The latest day of the 7-day feed series, with CTR to 2 places (half to even)."""
    series = R.feed_daily_kpis(feed, as_of, days)
    latest = series.agg(F.max_by(F.struct("dt", "dau", "views", "likes", "ctr"), F.col("dt")).alias("r")).where(
        F.col("r").isNotNull()
    )
    digest = latest.select(
        "r.dt", "r.dau", "r.views", "r.likes", F.bround("r.ctr", 2).alias("ctr")
    ).withColumn(
        "text",
        F.format_string(
            "Feed on %s: %d active users, %d views, %d likes, CTR %s",
            F.date_format("dt", "yyyy-MM-dd"), "dau", "views", "likes", display_number("ctr", decimal_sep),
        ),
    )
    return Report(digest=digest, series={"feed_daily_kpis": series})


SECTION_METRICS = {
    "DAU": ["only_feed", "only_message", "feed_message"],
    "CTR": ["only_feed", "feed_message"],
    "Feed actions/AU": ["num_actions_per_user"],
    "Messages/AU": ["num_messages_per_user"],
    "Stickiness": ["dau_mau"],
}


def display_number(col, decimal_sep: str = ".") -> Column:
    """A rounded value as text, with ``decimal_sep`` as the decimal separator; ``n/a`` for NULL."""
    text = F.col(col).cast("string") if isinstance(col, str) else col.cast("string")
    if decimal_sep != ".":
        text = F.translate(text, ".", decimal_sep)
    return F.coalesce(text, F.lit("n/a"))


def latest_values(section: str, series: DataFrame, metrics: list[str]) -> DataFrame:
    """Turn any daily series (dt plus metric columns) into (section, metric, dt, value) of its newest date."""
    long = series.select("dt", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        "dt", metrics, "metric", "value"
    )
    return long.groupBy("metric").agg(
        F.max("dt").alias("dt"), F.max_by("value", "dt").alias("value")
    ).select(F.lit(section).alias("section"), "metric", "dt", "value")


def full_report(
    feed: DataFrame,
    messages: DataFrame,
    as_of: dt.date | str = R.AS_OF,
    days: int = 10,
    month_days: int = 31,
    top_k: int = 15,
    decimal_sep: str = ".",
) -> Report:
    """Latest values of the five full-report series, plus the top-posts table.

    The feed log is read once into a user-day table covering the report dates
    and the monthly audience; every series derives from it or from the sender
    user-day table.
    """
    d = as_date(as_of)
    first, last = d - dt.timedelta(days=days), d - dt.timedelta(days=1)
    month_first = d - dt.timedelta(days=month_days - 1)
    lo = min(first, month_first)
    # The two user-day tables feed all five series; each is computed once.
    feed_days_all = materialized(R.feed_user_days(feed, lo, d))
    feed_days = feed_days_all.where(F.col("dt").between(F.lit(first), F.lit(last)))
    senders = materialized(R.sender_days(messages, first, last))
    presence = R.service_presence(feed_days, senders)
    series = {
        "DAU": R.dau_by_service_from(presence),
        "CTR": R.ctr_by_service_from(presence),
        "Feed actions/AU": R.actions_per_user_from(feed_days),
        "Messages/AU": R.messages_per_user_from(senders),
        "Stickiness": R.stickiness_from(feed_days_all.select("dt", "user_id"), first, last, month_first, d),
    }
    parts = [latest_values(name, series[name], SECTION_METRICS[name]) for name in SECTION_METRICS]
    latest = parts[0]
    for p in parts[1:]:
        latest = latest.unionByName(p)
    digest = latest.select(
        "section", "metric", "dt", F.bround("value", 3).alias("value")
    ).withColumn(
        "text",
        F.format_string(
            "%s, %s on %s: %s",
            "section", F.translate("metric", "_", " "), F.date_format("dt", "yyyy-MM-dd"),
            display_number("value", decimal_sep),
        ),
    )
    top = R.top_posts(feed, as_of, days, top_k)
    return Report(digest=digest, series={**series, "top_posts": top})


def with_position(top: DataFrame) -> DataFrame:
    """Zero-based position by views (desc) then post_id; ``top`` is a bounded top-k."""
    w = Window.orderBy(F.col("views").desc(), F.col("post_id").asc())
    return top.select(
        (F.row_number().over(w) - 1).cast("int").alias("position"), "post_id", "views", "likes", "ctr"
    )


def write_top_posts_csv(spark: SparkSession, top: DataFrame, folder: str) -> DataFrame:
    """Write the top posts as one CSV file with a position column; return it read back typed."""
    write_single_csv(with_position(top), folder)
    return read_csv(spark, folder, TOP_POSTS_CSV_SCHEMA)


# ---------------------------------------------------------------- runners


def run_feed_report(spark: SparkSession, data_dir: str, as_of: dt.date | str = R.AS_OF) -> DataFrame:
    return feed_report(feed_at(spark, data_dir), as_of).digest


def run_full_report(
    spark: SparkSession, data_dir: str, as_of: dt.date | str = R.AS_OF, report_dir: str | None = None
) -> DataFrame:
    report_dir = report_dir or new_output_dir(spark, "full_report")
    rep = full_report(feed_at(spark, data_dir), messages_at(spark, data_dir), as_of)
    write_top_posts_csv(spark, rep.series["top_posts"], os.path.join(report_dir, "top_posts_csv"))
    return rep.digest


def run_top_posts_csv(
    spark: SparkSession, data_dir: str, as_of: dt.date | str = R.AS_OF, report_dir: str | None = None
) -> DataFrame:
    report_dir = report_dir or new_output_dir(spark, "top_posts_csv")
    top = R.top_posts(feed_at(spark, data_dir), as_of)
    return write_top_posts_csv(spark, top, os.path.join(report_dir, "top_posts_csv"))


TOP_POSTS_CSV_SQL = """
SELECT CAST(row_number() OVER (ORDER BY views DESC, post_id) - 1 AS INTEGER) AS position, *
FROM (
  SELECT post_id,
         CAST(count_if(action = 'view') AS BIGINT) AS views,
         CAST(count_if(action = 'like') AS BIGINT) AS likes,
         count_if(action = 'like') / nullif(count_if(action = 'view'), 0) AS ctr
  FROM feed_actions
  WHERE ts BETWEEN TIMESTAMP '2025-04-21 00:00:00' AND TIMESTAMP '2025-04-30 00:00:00'
  GROUP BY post_id ORDER BY views DESC, post_id LIMIT 15)
"""


def _bround_sql(expr: str, places: int) -> str:
    """DuckDB rounding half to even on the value's decimal text, as Spark's bround does."""
    return f"CAST(round_even(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), {places}) AS DOUBLE)"


FEED_REPORT_SQL = (
    "WITH s AS (" + R.FEED_DAILY_KPIS_SQL + "), l AS (SELECT * FROM s ORDER BY dt DESC LIMIT 1), "
    "r AS (SELECT dt, dau, views, likes, " + _bround_sql("ctr", 2) + " AS ctr FROM l) "
    "SELECT dt, dau, views, likes, ctr, "
    "format('Feed on {}: {} active users, {} views, {} likes, CTR {}', strftime(dt, '%Y-%m-%d'), dau, views, likes, "
    "coalesce(CAST(ctr AS VARCHAR), 'n/a')) AS text FROM r"
)

FULL_REPORT_SQL = f"""
WITH dau AS ({R.DAU_BY_SERVICE_SQL}), ctr AS ({R.CTR_BY_SERVICE_SQL}),
     act AS ({R.ACTIONS_PER_USER_SQL}), msg AS ({R.MESSAGES_PER_USER_SQL}), st AS ({R.STICKINESS_SQL}),
     long AS (
       SELECT 'DAU' AS section, 'only_feed' AS metric, dt, CAST(only_feed AS DOUBLE) AS value FROM dau
       UNION ALL SELECT 'DAU', 'only_message', dt, CAST(only_message AS DOUBLE) FROM dau
       UNION ALL SELECT 'DAU', 'feed_message', dt, CAST(feed_message AS DOUBLE) FROM dau
       UNION ALL SELECT 'CTR', 'only_feed', dt, only_feed FROM ctr
       UNION ALL SELECT 'CTR', 'feed_message', dt, feed_message FROM ctr
       UNION ALL SELECT 'Feed actions/AU', 'num_actions_per_user', dt, num_actions_per_user FROM act
       UNION ALL SELECT 'Messages/AU', 'num_messages_per_user', dt, num_messages_per_user FROM msg
       UNION ALL SELECT 'Stickiness', 'dau_mau', dt, dau_mau FROM st),
     latest AS (SELECT section, metric, max(dt) AS dt, {_bround_sql("arg_max_null(value, dt)", 3)} AS value
                FROM long GROUP BY section, metric)
SELECT section, metric, dt, value,
       format('{{}}, {{}} on {{}}: {{}}', section, replace(metric, '_', ' '), strftime(dt, '%Y-%m-%d'),
              coalesce(CAST(value AS VARCHAR), 'n/a')) AS text
FROM latest
"""
