"""The distributions behind every experiment, as histograms that groups share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.columns import count_likes, count_views, ctr, event_date, on_dates, ratio
from feedscope.plans.experiments import bucket_medians, plan_rows, with_buckets
from feedscope.sources.readers import feed_at, plan_at
from feedscope.sources.sinks import materialized

SERIES = ["experiment_id", "period", "metric"]
#: Values closer together than this count as equal.
LEAST_SPREAD = 1e-9


def experiment_users(feed: DataFrame, plan: DataFrame, days_before: int = 7) -> DataFrame:
    """Likes, views and CTR of every experiment's users: ``period`` 'experiment', for A/B tests also 'pre'.

    One scan serves all experiments: rows are summed up by user and day and
    then matched to the periods, which are as few as the register's rows.
    """
    plans = plan_rows(plan)
    periods = [(p, "experiment", 0) for p in plans] + [(p, "pre", days_before) for p in plans if p.kind == "ab"]
    rows = [
        (p.experiment_id, p.kind, name, g, g == p.control_group, p.date_from - dt.timedelta(days=back), p.date_to - dt.timedelta(days=back))
        for p, name, back in periods for g in sorted({p.control_group, p.treatment_group})
    ]
    members = feed.sparkSession.createDataFrame(
        rows, "experiment_id bigint, kind string, period string, exp_group int, is_control boolean, first date, last date"
    )
    span = on_dates("ts", min(r[5] for r in rows), max(r[6] for r in rows)) & F.col("exp_group").isin(sorted({r[3] for r in rows}))
    days = feed.where(span).groupBy("exp_group", "user_id", event_date("ts").alias("d")).agg(count_likes().alias("likes"), count_views().alias("views"))
    users = days.join(F.broadcast(members), "exp_group").where("d BETWEEN first AND last")
    return users.groupBy("experiment_id", "kind", "period", "exp_group", "is_control", "user_id").agg(
        F.sum("likes").alias("likes"), F.sum("views").alias("views")
    ).withColumn("ctr", ctr())


def experiment_values(users: DataFrame, plan: DataFrame) -> DataFrame:
    """Non-NULL values of each metric: user CTR, for A/B tests bucket CTR, for linearization linearized likes."""
    series = ["experiment_id", "period", "exp_group"]
    values = users.select(*series, F.lit("ctr").alias("metric"), F.col("ctr").alias("value"))
    for p in plan.where("kind = 'ab'").orderBy("experiment_id").collect():
        buckets = bucket_medians(with_buckets(users.where(F.col("experiment_id") == p.experiment_id), p.num_buckets), series[:2])
        values = values.union(buckets.select(*series, F.lit("bucket_ctr"), "ctr"))
    linear = users.where("kind = 'linearization'")
    control = linear.where("is_control").groupBy("experiment_id").agg(ratio(F.sum("likes"), F.sum("views")).alias("c"))
    likes = F.col("likes") - F.col("c") * F.col("views")
    values = values.union(linear.join(F.broadcast(control), "experiment_id").select(*series, F.lit("linearized_likes"), likes))
    return values.where("value IS NOT NULL")


def experiment_histograms(feed: DataFrame, plan: DataFrame, bins: int = 30) -> DataFrame:
    """Units by group on ``bins`` equal bins between the smallest and largest value of both groups.

    Empty bins are kept.  Where all values are equal there is only bin 0, and
    a metric without values has no rows.
    """
    values = materialized(experiment_values(materialized(experiment_users(feed, plan)), plan))
    # One row for each metric of an experiment.
    ranges = values.groupBy(*SERIES).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    ranges = ranges.withColumn("width", F.when(F.col("hi") - F.col("lo") < LEAST_SPREAD, 0.0).otherwise((F.col("hi") - F.col("lo")) / bins))
    place = F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width") + 1e-9), F.lit(bins - 1))
    counts = values.join(F.broadcast(ranges), SERIES).groupBy(
        *SERIES, "exp_group", F.when(F.col("width") > 0, place).otherwise(0).cast("int").alias("bin")
    ).agg(F.count("*").alias("units"))
    groups = plan.select("experiment_id", F.explode(F.array("control_group", "treatment_group")).alias("exp_group")).distinct()
    grid = ranges.join(groups, "experiment_id").withColumn("bin", F.explode(F.sequence(F.lit(0), F.when(F.col("width") > 0, bins - 1).otherwise(0))))
    lower = F.col("lo") + F.col("bin") * F.col("width")
    return grid.join(counts, [*SERIES, "exp_group", "bin"], "left").select(
        *SERIES, "exp_group", "bin", lower.alias("lower"), (lower + F.col("width")).alias("upper"), F.coalesce("units", F.lit(0)).alias("units")
    )


def run_experiment_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_histograms(feed_at(spark, data_dir), plan_at(spark, data_dir))
