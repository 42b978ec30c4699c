"""How often a test would detect an experiment's effect, by resampling its users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators.resample import resampled_draws, resampled_rank_tests, trial_moments
from feedscope.operators.twosample import welch_from_moments
from feedscope.plans.experiments import linearization_users, one_plan, plan_rows
from feedscope.sources.readers import feed_at, plan_at
from feedscope.sources.sinks import materialized

POWER_SEED = 20250416


def share_significant(tests: DataFrame, alpha: float) -> DataFrame:
    """Tests by method and the percentage significant at ``alpha``; undefined p-values are not."""
    return tests.groupBy("method").agg(
        F.count("*").alias("trials"), (F.count_if(F.col("p_value") <= alpha) * 100.0 / F.count("*")).alias("power_pct")
    )


def experiment_power(
    spark: SparkSession, feed: DataFrame, plan: DataFrame, experiment_id: int | None = None,
    sample_size: int | None = None, trials: int | None = None, seed: int = POWER_SEED,
) -> DataFrame:
    """Power of Welch and rank tests on user CTR, and of Welch tests on linearized likes.

    One row for each linearization plan (or only ``experiment_id``), metric and
    method.  Each trial draws ``sample_size`` users per group with replacement;
    sizes that are not given are those of the register's A/A check.
    """
    if sample_size is None or trials is None:
        check = one_plan(plan, "aa")
        sample_size, trials = sample_size or check.sample_size, trials or check.num_trials
    users, found = materialized(linearization_users(feed, plan, experiment_id)), []
    for p in plan_rows(plan, "linearization", experiment_id):
        own = users.where(F.col("experiment_id") == p.experiment_id)
        for metric in ("ctr", "linearized_likes"):
            drawn = resampled_draws(spark, own, metric, sample_size, trials, seed)
            tests = welch_from_moments(trial_moments(drawn), ["trial"])
            if metric == "ctr":
                tests = tests.unionByName(resampled_rank_tests(drawn))
            shares = share_significant(tests, p.alpha)
            found.append(shares.select(F.lit(p.experiment_id).alias("experiment_id"), F.lit(metric).alias("metric"), "method", "trials", "power_pct"))
    result = found[0]
    for other in found[1:]:
        result = result.unionByName(other)
    return result


def run_experiment_power(spark: SparkSession, data_dir: str, experiment_id: int | None = None) -> DataFrame:
    return experiment_power(spark, feed_at(spark, data_dir), plan_at(spark, data_dir), experiment_id)
