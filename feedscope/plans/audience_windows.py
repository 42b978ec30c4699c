"""Audience of any window of days from stored daily summaries.

A summary is a distinct-count sketch of one date, service and slice.  Sketches
have a bounded size and combine into that of several dates, so weekly and
monthly audiences need no second look at the logs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.functions.columns import as_date, date_list, dimension_text, event_date, on_dates
from feedscope.sources.readers import feed_at, messages_at, new_output_dir
from feedscope.sources.sinks import read_table, replace_partitions

SPAN = (dt.date(2025, 3, 1), dt.date(2025, 4, 30))
DIMENSIONS = ["os", "source", "country"]
WINDOWS = [1, 7, 31]
#: A sketch has 2 ** SKETCH_BITS registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14
SLICE = ["service", "dimension", "dimension_value"]
SUMMARY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SLICE] + [T.StructField("sketch", T.BinaryType()), T.StructField("dt", T.DateType())]
)


def daily_summaries(feed: DataFrame, messages: DataFrame, first, last, dimensions: list[str] = DIMENSIONS) -> DataFrame:
    """One sketch for each date, service and slice: the whole audience, and each value of each dimension."""
    rows = [
        df.where(on_dates("ts", first, last)).select(F.lit(name).alias("service"), event_date().alias("dt"), "user_id", *[dimension_text(d).alias(d) for d in dimensions])
        for name, df in (("feed", feed), ("message", messages))
    ]
    # Users who appear in both services or repeatedly are folded before rows are copied for each slice.
    users = rows[0].unionByName(rows[1]).distinct().withColumn("all", F.lit("all"))
    long = users.unpivot(["service", "dt", "user_id"], ["all", *dimensions], "dimension", "dimension_value")
    own = long.groupBy("dt", *SLICE).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    both = own.groupBy("dt", *SLICE[1:]).agg(F.hll_union_agg("sketch").alias("sketch")).withColumn("service", F.lit("any"))
    return own.unionByName(both).select(SUMMARY_SCHEMA.fieldNames())


def load_summaries(feed: DataFrame, messages: DataFrame, table: str, first, last) -> None:
    """Replace the summaries of the dates first..last in ``table``; other dates stay as they are."""
    replace_partitions(daily_summaries(feed, messages, first, last), table, ["dt"], covered=date_list(first, last))


def audience_windows(summaries: DataFrame, first=SPAN[0], last=SPAN[1], windows: list[int] = WINDOWS) -> DataFrame:
    """Estimated users of each slice in every window of ``windows`` days that lies in first..last and has some."""
    found = []
    for days in windows:
        # A date counts for the windows that end on it and on the days after.
        ends = summaries.select("*", F.explode(F.sequence("dt", F.date_add("dt", days - 1))).alias("end"))
        whole = ends.where(F.col("end").between(F.lit(as_date(first) + dt.timedelta(days=days - 1)), F.lit(as_date(last))))
        users = whole.groupBy(*SLICE, "end").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"))
        found.append(users.select(*SLICE, F.lit(days).alias("window_days"), F.col("end").alias("dt"), "approx_users"))
    result = found[0]
    for other in found[1:]:
        result = result.unionByName(other)
    return result


def run_audience_windows(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    table = table or new_output_dir(spark, "audience")
    load_summaries(feed_at(spark, data_dir), messages_at(spark, data_dir), table, *SPAN)
    return audience_windows(read_table(spark, table, SUMMARY_SCHEMA))


#: The exact counts that the estimates stand for.
AUDIENCE_WINDOWS_SQL = """
WITH e AS (SELECT unnest(['feed', 'any']) AS service, CAST(ts AS DATE) AS d, user_id, os, source, country FROM feed_actions
           UNION ALL SELECT unnest(['message', 'any']), CAST(ts AS DATE), user_id, os, source, country FROM message_actions),
     u AS (SELECT DISTINCT service, d, user_id, unnest(['all', 'os', 'source', 'country']) AS dimension, unnest(['all', os, source, country]) AS dimension_value
           FROM e WHERE d BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'),
     w AS (SELECT CAST(unnest([1, 7, 31]) AS INTEGER) AS window_days)
SELECT service, dimension, dimension_value, window_days, CAST(x.dt AS DATE) AS dt, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM u, w, generate_series(DATE '2025-03-01', DATE '2025-04-30', INTERVAL 1 DAY) x(dt)
WHERE d BETWEEN x.dt - to_days(window_days - 1) AND x.dt AND x.dt >= DATE '2025-03-01' + to_days(window_days - 1)
GROUP BY ALL
"""
