"""Whom a treatment helped and whom it hurt: each user's CTR against their own of the week before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.columns import as_datetime, count_likes, count_views, dimension_text, ntz, on_dates, ratio
from feedscope.plans.experiments import one_plan
from feedscope.sources.readers import feed_at, plan_at

DIMENSIONS = ["gender", "age", "os", "source", "country"]


def treatment_response_profile(
    feed: DataFrame, plan: DataFrame, experiment_id: int | None = None, shift_days: int = 7, dimensions: list[str] = DIMENSIONS
) -> DataFrame:
    """Users who gained and lost CTR by attribute value, for both groups of an A/B test.

    Only users with a CTR in both weeks count.  Each has one value per
    dimension, that of their latest row of the experiment week; of rows at the
    same time the smallest text counts, NULL last.
    """
    p, shift = one_plan(plan, "ab", experiment_id), dt.timedelta(days=shift_days)
    rows = feed.where(
        on_dates("ts", p.date_from - shift, p.date_to) & F.col("exp_group").isin(p.control_group, p.treatment_group)
    )
    during = on_dates("ts", p.date_from, p.date_to)
    before = on_dates("ts", p.date_from - shift, p.date_to - shift)
    # The smaller the time left until the end of the period, the later the row.
    left = ntz(as_datetime(p.date_to + dt.timedelta(days=1))) - F.col("ts")
    values = {d: F.struct(left.alias("left"), F.col(d).isNull().alias("missing"), dimension_text(d).alias("value")) for d in dimensions}
    action = {name: F.when(when, F.col("action")) for name, when in (("before", before), ("during", during))}
    rows = rows.select("*", *[a.alias(f"action_{name}") for name, a in action.items()])
    users = rows.groupBy("exp_group", "user_id").agg(
        *[ratio(count_likes(f"action_{name}"), count_views(f"action_{name}")).alias(f"ctr_{name}") for name in action],
        *[F.min(F.when(during, v))["value"].alias(d) for d, v in values.items()],
    )
    paired = users.where("ctr_before IS NOT NULL AND ctr_during IS NOT NULL")
    long = paired.unpivot(["exp_group", "ctr_before", "ctr_during"], dimensions, "dimension", "dimension_value")
    return long.groupBy("dimension", "dimension_value", "exp_group").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("ctr_during") > F.col("ctr_before")).alias("gained"),
        F.count_if(F.col("ctr_during") < F.col("ctr_before")).alias("lost"),
        F.avg("ctr_before").alias("ctr_before"),
        F.avg("ctr_during").alias("ctr_during"),
    )


def run_treatment_response_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return treatment_response_profile(feed_at(spark, data_dir), plan_at(spark, data_dir))


TREATMENT_RESPONSE_PROFILE_SQL = """
WITH r AS (SELECT f.*, CAST(ts AS DATE) >= p.date_from AS during FROM feed_actions f, experiment_plan p
           WHERE p.kind = 'ab' AND exp_group IN (control_group, treatment_group) AND CAST(ts AS DATE) BETWEEN date_from - 7 AND date_to),
     c AS (SELECT exp_group, user_id,
                  count_if(action = 'like' AND NOT during) / nullif(count_if(action = 'view' AND NOT during), 0) AS ctr_before,
                  count_if(action = 'like' AND during) / nullif(count_if(action = 'view' AND during), 0) AS ctr_during
           FROM r GROUP BY ALL HAVING ctr_before IS NOT NULL AND ctr_during IS NOT NULL),
     l AS (SELECT exp_group, user_id, ts, unnest(['gender', 'age', 'os', 'source', 'country']) AS dimension,
                  unnest([CAST(gender AS VARCHAR), CAST(age AS VARCHAR), os, source, country]) AS dimension_value FROM r WHERE during),
     v AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY exp_group, user_id, dimension ORDER BY ts DESC, dimension_value NULLS LAST) = 1)
SELECT dimension, dimension_value, exp_group, CAST(count(*) AS BIGINT) AS users, CAST(count_if(ctr_during > ctr_before) AS BIGINT) AS gained,
       CAST(count_if(ctr_during < ctr_before) AS BIGINT) AS lost, avg(ctr_before) AS ctr_before, avg(ctr_during) AS ctr_during
FROM c JOIN v USING (exp_group, user_id) GROUP BY ALL
"""
