"""Dated history of users' attributes, for looking up what held on a given date.

Events carry the user's attributes of their moment.  They are reduced to one
value per user, attribute and date, and successive dates with the same value
to one run with its first and last date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions.columns import as_date, as_datetime, dimension_text, event_date, ntz, on_dates
from feedscope.sources.readers import feed_at, messages_at

ATTRIBUTES = ["gender", "age", "country", "city", "os", "source", "exp_group"]
SPAN = (dt.date(2025, 3, 1), dt.date(2025, 4, 30))


def user_attribute_history(
    feed: DataFrame, messages: DataFrame, first=SPAN[0], last=SPAN[1], attributes: list[str] = ATTRIBUTES
) -> DataFrame:
    """One row for each unbroken run of a value: user_id, attribute, value, valid_from, valid_to.

    A date's value is that of its latest row with one; of rows at the same
    time the smallest text counts.  NULLs say nothing.  The last run has no end.
    """
    sides = [df.where(on_dates("ts", first, last)).select("user_id", "ts", *[dimension_text(a).alias(a) for a in attributes]) for df in (feed, messages)]
    # The smaller the time left until the end of the span, the later the row.
    left = ntz(as_datetime(as_date(last) + dt.timedelta(days=1))) - F.col("ts")
    latest = [F.min(F.when(F.col(a).isNotNull(), F.struct(left.alias("left"), F.col(a).alias("value"))))["value"].alias(a) for a in attributes]
    daily = sides[0].unionByName(sides[1]).groupBy("user_id", event_date().alias("dt")).agg(*latest)

    # Each user has one row per date, so these windows are as long as the span at most.
    before = Window.partitionBy("user_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    changed = [F.when(~F.col(a).eqNullSafe(F.last(a, ignorenulls=True).over(before)), F.col(a)).alias(a) for a in attributes]
    runs = daily.select("user_id", "dt", *changed).unpivot(["user_id", "dt"], attributes, "attribute", "value").where("value is not null")
    following = Window.partitionBy("user_id", "attribute").orderBy("dt")
    return runs.select(
        "user_id", "attribute", "value", F.col("dt").alias("valid_from"), F.date_sub(F.lead("dt").over(following), 1).alias("valid_to")
    )


def attributes_on(history: DataFrame, day: dt.date | str, attributes: list[str]) -> DataFrame:
    """What held on ``day``: one row per user with a column for each attribute, as text."""
    d = F.lit(as_date(day))
    valid = history.where((F.col("valid_from") <= d) & (F.coalesce("valid_to", d) >= d) & F.col("attribute").isin(attributes))
    return valid.groupBy("user_id").agg(*[F.max(F.when(F.col("attribute") == a, F.col("value"))).alias(a) for a in attributes])


def run_user_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_attribute_history(feed_at(spark, data_dir), messages_at(spark, data_dir))


USER_ATTRIBUTE_HISTORY_SQL = """
WITH e AS (SELECT user_id, ts, gender, age, country, city, os, source, exp_group FROM feed_actions
           UNION ALL SELECT user_id, ts, gender, age, country, city, os, source, exp_group FROM message_actions),
     l AS (SELECT user_id, CAST(ts AS DATE) AS dt, ts, unnest(['gender', 'age', 'country', 'city', 'os', 'source', 'exp_group']) AS attribute,
                  unnest([CAST(gender AS VARCHAR), CAST(age AS VARCHAR), country, city, os, source, CAST(exp_group AS VARCHAR)]) AS value
           FROM e WHERE CAST(ts AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'),
     d AS (SELECT user_id, attribute, dt, value FROM l WHERE value IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id, attribute, dt ORDER BY ts DESC, value) = 1),
     c AS (SELECT * FROM d QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY user_id, attribute ORDER BY dt))
SELECT user_id, attribute, value, dt AS valid_from,
       CAST(lead(dt) OVER (PARTITION BY user_id, attribute ORDER BY dt) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM c
"""
