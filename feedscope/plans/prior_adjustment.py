"""Experiment tests on linearized likes with each user's behaviour of the week before taken out.

Much of the spread between users is habit: who liked a lot before the
experiment goes on doing so.  Subtracting what the week before predicts leaves
the effect as it is and makes it stand out from a smaller spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.columns import ratio
from feedscope.operators.twosample import moments, welch_from_moments
from feedscope.plans.experiments import linearization_days, plan_rows, welch_sql
from feedscope.sources.readers import feed_at, plan_at
from feedscope.sources.sinks import materialized


def prior_adjusted_test(feed: DataFrame, plan: DataFrame, experiment_id: int | None = None, days_before: int = 7) -> DataFrame:
    """Welch's test of adjusted linearized likes for each linearization plan, or only ``experiment_id``.

    ``variance_left`` is the share of the variance that the adjustment leaves.
    Users new in the experiment have no earlier behaviour and count as 0 there.
    An experiment without users has a row with counts of 0.
    """
    days = linearization_days(feed, plan, experiment_id, days_before)
    during = F.col("d") >= F.col("date_from")
    sums = [
        F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).alias(f"{c}{suffix}")
        for c in ("likes", "views") for when, suffix in ((during, ""), (~during, "_before"))
    ]
    users = days.groupBy("experiment_id", "is_control", "exp_group", "user_id").agg(F.bool_or(during).alias("took_part"), *sums)
    users = materialized(users.where("took_part"))

    # From here on, tables by experiment have one row for each plan.
    control = users.where("is_control").groupBy("experiment_id").agg(ratio(F.sum("likes"), F.sum("views")).alias("c"))
    values = users.join(F.broadcast(control), "experiment_id", "left").select(
        "experiment_id", "is_control",
        (F.col("likes") - F.col("c") * F.col("views")).alias("y"),
        (F.col("likes_before") - F.col("c") * F.col("views_before")).alias("x"),
    )
    slopes = values.groupBy("experiment_id").agg(
        F.when(F.min("x") == F.max("x"), 0.0).otherwise(ratio(F.covar_pop("x", "y"), F.var_pop("x"))).alias("theta")
    )
    adjusted = values.join(F.broadcast(slopes), "experiment_id").withColumn("adjusted", F.col("y") - F.col("theta") * F.col("x"))
    totals = adjusted.groupBy("experiment_id").agg(
        F.count_if("is_control").alias("n_control"), F.count_if(~F.col("is_control")).alias("n_treat"), F.first("theta").alias("theta"),
        ratio(F.var_samp("adjusted"), F.var_samp("y")).alias("variance_left"),
    )
    sides = moments(adjusted, ["experiment_id"], "adjusted").withColumn("effect", F.col("m2") - F.col("m1"))
    tests = welch_from_moments(sides, ["experiment_id", "effect"]).drop("n_control", "n_treat")
    wanted = plan.where(F.col("experiment_id").isin([p.experiment_id for p in plan_rows(plan, "linearization", experiment_id)]))
    return wanted.select("experiment_id").join(totals, "experiment_id", "left").join(tests, "experiment_id", "left").select(
        "experiment_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_control", "n_treat")],
        "theta", "variance_left", "effect", "statistic", "df", "p_value",
    )


def run_prior_adjusted_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return prior_adjusted_test(feed_at(spark, data_dir), plan_at(spark, data_dir))


PRIOR_ADJUSTED_TEST_SQL = """
WITH u AS (SELECT experiment_id, exp_group = control_group AS is_control, user_id,
                  count_if(action = 'like' AND CAST(ts AS DATE) >= date_from) AS likes,
                  count_if(action = 'view' AND CAST(ts AS DATE) >= date_from) AS views,
                  count_if(action = 'like' AND CAST(ts AS DATE) < date_from) AS likes_before,
                  count_if(action = 'view' AND CAST(ts AS DATE) < date_from) AS views_before
           FROM experiment_plan p JOIN feed_actions f
             ON exp_group IN (control_group, treatment_group) AND CAST(ts AS DATE) BETWEEN date_from - 7 AND date_to
           WHERE kind = 'linearization' GROUP BY ALL HAVING bool_or(CAST(ts AS DATE) >= date_from)),
     c AS (SELECT experiment_id, sum(likes) / nullif(sum(views), 0) AS c FROM u WHERE is_control GROUP BY 1),
     xy AS (SELECT experiment_id, is_control, likes - c * views AS y, likes_before - c * views_before AS x FROM u JOIN c USING (experiment_id)),
     s AS (SELECT experiment_id, CASE WHEN min(x) = max(x) THEN 0 ELSE covar_samp(x, y) / var_samp(x) END AS theta FROM xy GROUP BY 1),
     units AS (SELECT experiment_id, is_control, y, theta, y - theta * x AS v FROM xy JOIN s USING (experiment_id)),
     e AS (SELECT experiment_id, any_value(theta) AS theta, var_samp(v) / nullif(var_samp(y), 0) AS variance_left,
                  avg(v) FILTER (WHERE NOT is_control) - avg(v) FILTER (WHERE is_control) AS effect FROM units GROUP BY 1)
SELECT experiment_id, n_control, n_treat, theta, variance_left, effect, statistic, df, p_value
FROM e JOIN (""" + welch_sql("units", ["experiment_id"]) + ") USING (experiment_id)"
