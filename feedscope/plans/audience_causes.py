"""Which combination of user attributes explains a sudden loss of feed audience.

A group can have lost no more users than it had.  So values whose own audience
was too small to explain the wanted share of the loss are set aside first, and
only combinations of the others are counted.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.columns import as_date, dimension_text, event_date, on_dates
from feedscope.sources.readers import feed_at
from feedscope.sources.sinks import materialized

ATTRIBUTES = ["os", "source", "country", "city", "gender", "age"]
NUMBERS = ["gender", "age"]
TOLERANCE = 1e-9


def audience_drop_causes(
    feed: DataFrame, day: dt.date | str = dt.date(2025, 4, 5), baseline_days: int = 7, least_share: float = 0.1,
    attributes: list[str] = ATTRIBUTES,
) -> DataFrame:
    """Combinations of attribute values that lost at least ``least_share`` of all users lost on ``day``.

    The loss is the mean audience of the days before less that of ``day``.  It
    is compared with the square root of the group's size, so the narrowest
    group that holds the loss comes first.  NULL is a value; attributes that a
    combination leaves open are NULL and missing from ``dimensions``.
    """
    d = as_date(day)
    rows = feed.where(on_dates("ts", d - dt.timedelta(days=baseline_days), d))
    users = materialized(rows.select((event_date() == F.lit(d)).alias("now"), event_date().alias("dt"), "user_id", *[dimension_text(a).alias(a) for a in attributes]).distinct())

    counts = [F.count_if("now").alias("dau"), (F.count_if(~F.col("now")) / float(baseline_days)).alias("baseline")]

    def sizes(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.select(*keys, "dt", "now", "user_id").distinct().groupBy(*keys).agg(*counts)

    total = sizes(users.withColumn("all", F.lit(1)), ["all"]).select(F.col("baseline") - F.col("dau")).first()
    wanted = least_share * total[0] - TOLERANCE if total and total[0] > 0 else float("inf")

    long = users.unpivot(["dt", "now", "user_id"], attributes, "attribute", "value")
    large = materialized(sizes(long, ["attribute", "value"]).where(F.col("baseline") >= wanted).select("attribute", "value"))
    for a in attributes:
        own = large.where(F.col("attribute") == a).select(F.col("value").alias("_value"), F.lit(True).alias(f"large_{a}"))
        users = users.join(own, users[a].eqNullSafe(own["_value"]), "left").drop("_value")

    # A user whose attributes changed within a day counts once in each combination of that day.  So all
    # that is known of a user and day comes together, and combinations are only counted, not kept by user.
    people = users.groupBy("dt", "now", "user_id").agg(F.collect_list(F.struct(*attributes, *[f"large_{a}" for a in attributes])).alias("seen"))

    text = F.lit(None).cast("string")

    def groups(fixed: tuple[str, ...]) -> Column:
        large_ones = F.filter("seen", lambda x: reduce(Column.__and__, [x[f"large_{a}"].isNotNull() for a in fixed]))
        return F.array_distinct(F.transform(large_ones, lambda x: F.struct(F.lit(",".join(fixed)).alias("dimensions"), *[(x[a] if a in fixed else text).alias(a) for a in attributes])))

    fixed = [c for n in range(1, len(attributes) + 1) for c in combinations(attributes, n)]
    combined = people.select("now", F.explode(F.flatten(F.array(*[groups(c) for c in fixed]))).alias("group")).select("now", "group.*")
    found = combined.groupBy("dimensions", *attributes).agg(*counts)
    lost = F.col("baseline") - F.col("dau")
    found = found.where(lost >= wanted).select("*", lost.alias("lost"), (lost / F.sqrt("baseline")).alias("score"))
    # The report is short: each row holds at least ``least_share`` of the loss.
    rank = F.expr(f"1 + count(*) OVER (ORDER BY score DESC RANGE BETWEEN UNBOUNDED PRECEDING AND {TOLERANCE}D PRECEDING)")
    typed = [F.col(a).cast("int").alias(a) if a in NUMBERS else F.col(a) for a in attributes]
    return found.select("dimensions", *typed, "dau", "baseline", "lost", "score", rank.cast("int").alias("drop_rank"))


def run_audience_drop_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience_drop_causes(feed_at(spark, data_dir))


AUDIENCE_DROP_CAUSES_SQL = """
WITH r AS (SELECT CAST(ts AS DATE) AS dt, * FROM feed_actions WHERE CAST(ts AS DATE) BETWEEN DATE '2025-03-29' AND DATE '2025-04-05'),
     c AS (SELECT dt, os, source, country, city, gender, age, grouping_id(os, source, country, city, gender, age) AS g, count(DISTINCT user_id) AS n
           FROM r GROUP BY dt, CUBE (os, source, country, city, gender, age)),
     s AS (SELECT g, os, source, country, city, gender, age, CAST(coalesce(sum(n) FILTER (dt = DATE '2025-04-05'), 0) AS BIGINT) AS dau,
                  coalesce(sum(n) FILTER (dt < DATE '2025-04-05'), 0) / 7.0 AS baseline FROM c GROUP BY ALL),
     l AS (SELECT *, baseline - dau AS lost FROM s),
     f AS (SELECT *, lost / sqrt(baseline) AS score FROM l
           WHERE g < 63 AND lost >= 0.1 * (SELECT lost FROM l WHERE g = 63) - 1e-9 AND (SELECT lost FROM l WHERE g = 63) > 0)
SELECT array_to_string(list_filter([CASE WHEN g & 32 = 0 THEN 'os' END, CASE WHEN g & 16 = 0 THEN 'source' END, CASE WHEN g & 8 = 0 THEN 'country' END,
                                    CASE WHEN g & 4 = 0 THEN 'city' END, CASE WHEN g & 2 = 0 THEN 'gender' END, CASE WHEN g & 1 = 0 THEN 'age' END],
                                   lambda x: x IS NOT NULL), ',') AS dimensions,
       os, source, country, city, gender, age, dau, baseline, lost, score,
       CAST(1 + (SELECT count(*) FROM f AS o WHERE o.score > f.score + 1e-9) AS INTEGER) AS drop_rank
FROM f
"""
