"""Tests adjusted for the week before; small rows are made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from feedscope.plans import prior_adjustment
from feedscope.sources.schemas import FEED_SCHEMA
from tests.oracle import assert_same


def test_matches_sql(spark, sf001):
    assert_same(prior_adjustment.run_prior_adjusted_test(spark, sf001), sf001, prior_adjustment.PRIOR_ADJUSTED_TEST_SQL)


@pytest.fixture()
def plan(spark):
    day = "date'2025-04-16', date'2025-04-22'"
    return spark.sql(f"SELECT * FROM VALUES (7L, 'linearization', 0, 3, {day}) t(experiment_id, kind, control_group, treatment_group, date_from, date_to)")


def actions(user: int, group: int, day: int, likes: int, views: int) -> list[tuple]:
    ts = dt.datetime(2025, 4, day, 12)
    return [(user, 1, action, ts, 0, 20, None, None, None, "ads", group, ts) for action in ["like"] * likes + ["view"] * views]


def test_habits_are_taken_out(spark, plan):
    # Each user likes as much as the week before; those treated like one post more.
    habits, rows = [1, 4, 2, 7, 5, 3], []
    for user, (habit, group) in enumerate([(h, g) for g in (0, 3) for h in habits]):
        extra = (group == 3) + (user % 3 == 0)
        rows += actions(user, group, 10, habit, 10) + actions(user, group, 16, habit + extra, 10)
    rows += actions(99, 0, 12, 5, 5)  # not there during the experiment
    found = prior_adjustment.prior_adjusted_test(spark.createDataFrame(rows, FEED_SCHEMA), plan).first()
    x = np.array(habits * 2, float)
    y = x + np.array([(u >= 6) + (u % 3 == 0) for u in range(12)])
    theta = np.cov(x, y)[0, 1] / x.var(ddof=1)
    left = y - theta * x
    assert (found.n_control, found.n_treat) == (6, 6)
    assert (found.theta, found.effect) == pytest.approx((theta, left[6:].mean() - left[:6].mean()))
    assert found.variance_left == pytest.approx(left.var(ddof=1) / y.var(ddof=1)) and found.variance_left < 0.2
    assert found.p_value < 0.01


def test_users_without_earlier_rows_views_or_any_rows(spark, plan):
    new = [r for u in range(4) for r in actions(u, 3 * (u % 2), 17, u, 4)]
    found = prior_adjustment.prior_adjusted_test(spark.createDataFrame(new, FEED_SCHEMA), plan).first()
    assert (found.theta, found.variance_left) == (0, 1) and found.effect == pytest.approx(1)
    unseen = spark.createDataFrame(actions(1, 0, 17, 2, 0) + actions(2, 3, 17, 1, 1), FEED_SCHEMA)
    assert prior_adjustment.prior_adjusted_test(unseen, plan).first()[:] == (7, 1, 1, *[None] * 6)
    empty = spark.createDataFrame([], FEED_SCHEMA)
    assert prior_adjustment.prior_adjusted_test(empty, plan).first()[:] == (7, 0, 0, *[None] * 6)
