import datetime as dt

import pandas as pd
import pytest

from feedscope.functions.columns import last_complete_slot
from feedscope.operators.quartiles import score_latest
from feedscope.sources.readers import feed_at


SERIES = [
    ([10, 11, 12, 13, 40], True, 2.333333),
    ([40, 41, 42, 43, 10], True, -0.756098),
    ([10, 11, 12, 13, 16], False, 1 / 3),
    ([0, 0, 0, 0, 5], True, None),
    ([0, 0, 0, 0, 0], False, None),
]


def test_score_latest_hand_cases(spark):
    base = dt.datetime(2025, 1, 1, 19, 45)
    rows = [(k, base + dt.timedelta(days=i), float(v)) for k, (vals, _, _) in enumerate(SERIES) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "k int, slot timestamp_ntz, value double")
    got = {r.k: r for r in score_latest(df, ["k"]).collect()}
    for k, (vals, anomalous, dev) in enumerate(SERIES):
        assert got[k].is_anomaly is anomalous
        assert got[k].n_points == 5
        if dev is None:
            assert got[k].deviation is None
        else:
            assert got[k].deviation == pytest.approx(dev, abs=1e-6)


def test_last_complete_slot():
    assert last_complete_slot(dt.datetime(2025, 4, 5, 20, 7)) == dt.datetime(2025, 4, 5, 19, 45)
    assert last_complete_slot(dt.datetime(2025, 4, 6, 0, 5)) == dt.datetime(2025, 4, 5, 23, 45)


def test_min_points(spark):
    base = dt.datetime(2025, 1, 1, 19, 45)
    df = spark.createDataFrame([(0, base, 1.0), (0, base + dt.timedelta(days=1), 100.0)], "k int, slot timestamp_ntz, value double")
    assert score_latest(df, ["k"], min_points=3).first().is_anomaly is False
