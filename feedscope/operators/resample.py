"""Resampled two-sample tests (A/A checks) as one Spark job.

Each trial draws ``sample_size`` values with replacement from each group and
runs a t-test.  Instead of a loop of trials, every draw is a row: a range of
draw numbers is turned into (trial, side, position) with a hash of the seed,
joined to the densely numbered group members, and aggregated per trial.  The
draws are reproducible for a fixed seed and do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.operators.ranks import dense_positions
from feedscope.operators.twosample import mann_whitney_from_counts, student_from_moments
from feedscope.sources.sinks import materialized


def resampled_draws(
    spark: SparkSession,
    values: DataFrame,
    value: str,
    sample_size: int,
    trials: int,
    seed: int = 20250409,
    flag: str = "is_control",
    unit: str = "user_id",
) -> DataFrame:
    """Each trial's draws: (trial, side, v), side 0 being the control.

    ``values`` holds one row per unit with ``flag`` (control or not) and
    ``value``; NULL values are not drawn.
    """
    members = values.where(F.col(value).isNotNull()).select(
        F.when(F.col(flag), F.lit(0)).otherwise(F.lit(1)).alias("side"), unit, F.col(value).cast("double").alias("v")
    )
    members = materialized(members)
    indexed = dense_positions(members, ["side"], unit, materialize=False)
    sizes = members.groupBy("side").agg(F.count(F.lit(1)).alias("n"))
    per_trial = 2 * sample_size
    draws = spark.range(0, trials * per_trial).select(
        (F.col("id") / per_trial).cast("long").alias("trial"),
        ((F.col("id") / sample_size).cast("long") % 2).cast("int").alias("side"),
        (F.col("id") % sample_size).alias("k"),
    )
    # sizes has one row per side
    placed = draws.join(F.broadcast(sizes), "side").select(
        "trial", "side",
        F.pmod(F.xxhash64(F.lit(seed), "trial", "side", "k"), F.col("n")).alias("position"),
    )
    return placed.join(indexed, ["side", "position"]).select("trial", "side", "v")


def trial_moments(drawn: DataFrame) -> DataFrame:
    """Size, mean and variance of both samples of each trial."""
    return drawn.groupBy("trial").agg(
        F.count(F.when(F.col("side") == 0, F.col("v"))).alias("n1"),
        F.avg(F.when(F.col("side") == 0, F.col("v"))).alias("m1"),
        F.var_samp(F.when(F.col("side") == 0, F.col("v"))).alias("v1"),
        F.count(F.when(F.col("side") == 1, F.col("v"))).alias("n2"),
        F.avg(F.when(F.col("side") == 1, F.col("v"))).alias("m2"),
        F.var_samp(F.when(F.col("side") == 1, F.col("v"))).alias("v2"),
    )


def resampled_t_tests(
    spark: SparkSession, values: DataFrame, value: str, sample_size: int, trials: int, seed: int = 20250409
) -> DataFrame:
    """One Student t-test per trial on ``sample_size`` draws per group.

    Returns (trial, method, n_control, n_treat, statistic, df, p_value).
    """
    return student_from_moments(trial_moments(resampled_draws(spark, values, value, sample_size, trials, seed)), ["trial"])


def resampled_rank_tests(drawn: DataFrame) -> DataFrame:
    """One Mann-Whitney test per trial, from how often each value was drawn.

    A trial holds at most as many different values as draws, so each is
    ordered on its own.
    """
    counts = drawn.groupBy("trial", "v").agg(
        F.count_if(F.col("side") == 0).alias("c1"), F.count_if(F.col("side") == 1).alias("c2")
    )
    smaller = Window.partitionBy("trial").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    return mann_whitney_from_counts(counts.withColumn("c2_below", F.coalesce(F.sum("c2").over(smaller), F.lit(0))), ["trial"])
