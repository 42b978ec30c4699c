"""Histograms of every experiment against a plain count of the values that other jobs give."""

import datetime as dt

import numpy as np

from feedscope.plans import experiment_histograms, experiments
from feedscope.sources.readers import feed_at, plan_at
from feedscope.sources.schemas import FEED_SCHEMA


def test_bins_equal_a_plain_count(spark, sf001):
    feed, plan = feed_at(spark, sf001), plan_at(spark, sf001)
    found = experiment_histograms.experiment_histograms(feed, plan).toPandas()
    expected = {}
    for p in experiments.plan_rows(plan):
        for period, back in (("experiment", 0), ("pre", 7))[: 1 + (p.kind == "ab")]:
            shift = dt.timedelta(days=back)
            users = experiments.user_ctr(feed, [p.control_group, p.treatment_group], p.date_from - shift, p.date_to - shift)
            expected[p.experiment_id, period, "ctr"] = users.toPandas()[["exp_group", "ctr"]]
            if p.kind == "ab":
                buckets = experiments.bucket_medians(experiments.with_buckets(users, p.num_buckets))
                expected[p.experiment_id, period, "bucket_ctr"] = buckets.toPandas()[["exp_group", "ctr"]]
    for i, rows in experiments.linearized_likes(feed, plan).toPandas().groupby("experiment_id"):
        expected[i, "experiment", "linearized_likes"] = rows[["exp_group", "linearized_likes"]]
    series = dict(list(found.groupby(["experiment_id", "period", "metric"])))
    assert set(series) == set(expected)
    for key, rows in expected.items():
        rows = rows.dropna().to_numpy(float)
        lo, hi = rows[:, 1].min(), rows[:, 1].max()
        at = np.minimum(np.floor((rows[:, 1] - lo) / ((hi - lo) / 30) + 1e-9), 29).astype(int)
        for group, bins in series[key].sort_values("bin").groupby("exp_group"):
            assert bins.units.tolist() == np.bincount(at[rows[:, 0] == group], minlength=30).tolist()
            assert np.allclose(bins.lower, np.linspace(lo, hi, 31)[:-1]) and np.allclose(bins.upper, np.linspace(lo, hi, 31)[1:])


def test_equal_values_share_one_bin_and_missing_ones_have_none(spark, sf001):
    plan, at = plan_at(spark, sf001).where("experiment_id = 3"), dt.datetime(2025, 4, 17)
    rows = [(u, 1, "view", at, 0, 20, None, None, None, "ads", 0, at) for u in (1, 2)]
    found = experiment_histograms.experiment_histograms(spark.createDataFrame(rows, FEED_SCHEMA), plan).collect()
    assert sorted(r[2:] for r in found) == [(m, g, 0, 0.0, 0.0, n) for m in ("ctr", "linearized_likes") for g, n in ((0, 2), (3, 0))]
    assert experiment_histograms.experiment_histograms(spark.createDataFrame([], FEED_SCHEMA), plan).count() == 0
