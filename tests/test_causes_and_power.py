"""Drop causes, treatment response and resampled power; small rows are made up for the tests."""

import datetime as dt
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from feedscope.operators.distributions import qq_points
from feedscope.operators.resample import resampled_rank_tests
from feedscope.operators.twosample import mann_whitney_u
from feedscope.plans import audience_causes, experiment_power, experiments, treatment_response
from feedscope.sources.readers import feed_at, plan_at
from feedscope.sources.schemas import FEED_SCHEMA
from tests.oracle import assert_same


@pytest.mark.parametrize("run, sql", [
    (audience_causes.run_audience_drop_causes, audience_causes.AUDIENCE_DROP_CAUSES_SQL),
    (treatment_response.run_treatment_response_profile, treatment_response.TREATMENT_RESPONSE_PROFILE_SQL),
])
def test_matches_sql(spark, sf001, run, sql):
    assert_same(run(spark, sf001), sf001, sql)


def test_planted_drop_of_one_os_in_one_country_leads(spark):
    rows = []
    for day, (user, (os, country)) in product(range(8), enumerate(list(product(["iOS", "Android", None], ["DE", "FR", None])) * 12)):
        if day == 7 and (os, country) == ("iOS", None) and user > 20:
            continue
        ts = dt.datetime(2025, 3, 29) + dt.timedelta(days=day)
        rows += [(user, 1, "view", ts, user % 2, 20 + user, country, None, os, "ads", 1, ts)] * 2
    found = audience_causes.audience_drop_causes(spark.createDataFrame(rows, FEED_SCHEMA)).where("drop_rank = 1").collect()
    # Everybody shares the source and has no city, so adding these names the same group.
    assert {(r.os, r.country) for r in found} == {("iOS", None)}
    assert min((r.dimensions for r in found), key=len) == "os,country" and found[0].dau == 3


def test_user_with_changed_attributes_counts_once_a_day(spark):
    rows = []
    for day, user, city in product(range(7), range(4), ["Moskva", "Moscow"]):
        ts = dt.datetime(2025, 3, 29) + dt.timedelta(days=day)
        rows.append((user, 1, "view", ts, 0, 30, None, city, "iOS", "ads", 1, ts))
    causes = audience_causes.audience_drop_causes(spark.createDataFrame(rows, FEED_SCHEMA))
    found = {(r.dimensions, r.city): (r.dau, r.baseline) for r in causes.collect()}
    assert found[("os", None)] == found[("city", "Moskva")] == found[("os,city", "Moscow")] == (0, 4.0)
    # Combinations are counted as they are made, not first kept for each user.
    plan = causes._jdf.queryExecution().optimizedPlan().toString()
    assert "user_id" not in plan[: plan.index("Generate explode")]


def test_no_loss_gives_no_causes(spark):
    assert audience_causes.audience_drop_causes(spark.createDataFrame([], FEED_SCHEMA)).count() == 0


def test_rank_test_of_trials_equals_test_of_samples(spark):
    rng = random.Random(1)
    rows = [(t, s, float(rng.randrange(6 if t else 1))) for t in range(4) for s in (0, 1) for _ in range(30)]
    drawn = spark.createDataFrame(rows, "trial bigint, side int, v double")
    result = ["trial", "statistic", "p_value", "n_control", "n_treat"]
    expected = mann_whitney_u(drawn.withColumn("is_control", F.col("side") == 0), ["trial"], "v")
    assert sorted(resampled_rank_tests(drawn).select(result).collect()) == sorted(expected.select(result).collect())


def test_power_is_reproducible_and_finds_the_planted_effect(spark, sf001):
    feed, plan = feed_at(spark, sf001), plan_at(spark, sf001)
    power = lambda: sorted(map(tuple, experiment_power.experiment_power(spark, feed, plan, 3, sample_size=100, trials=300).collect()))
    found = power()
    assert [r[:4] for r in found] == [(3, "ctr", "mann_whitney", 300), (3, "ctr", "welch", 300), (3, "linearized_likes", "welch", 300)]
    assert all(0 <= r[4] <= 100 for r in found) and found == power()


def test_report_writes_plots_of_one_experiment(spark, sf001, scratch_dir):
    tests = experiments.linearization_report(spark, feed_at(spark, sf001), plan_at(spark, sf001), scratch_dir, experiment_id=4)
    assert {r.experiment_id for r in tests.collect()} == {4}
    fits = spark.read.parquet(f"{scratch_dir}/qq_fits").collect()
    assert len(fits) == 4 and sum(r.n for r in fits) == spark.read.parquet(f"{scratch_dir}/qq_points").count()


def test_a_value_shared_by_most_rows_has_every_position_once(spark):
    rows = spark.range(25_000).select(F.lit(1).alias("g"), F.when(F.col("id") < 24_000, 0.5).otherwise(F.col("id")).cast("double").alias("v"))
    found = qq_points(rows, ["g"], "v")
    assert found.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first()[:] == (25_000, 25_000, 1, 25_000)
