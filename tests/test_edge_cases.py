"""Hand-built logs with the awkward cases: user 0, likes without views, boundary
timestamps, a sender in two groups, NULL attributes and repeated rows.

All users, posts and events here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedscope.operators.twosample import two_sample_test
from feedscope.plans import etl as E
from feedscope.plans import experiments as X
from feedscope.plans import reports as R
from feedscope.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA


def ts(s):
    return dt.datetime.fromisoformat(s)


def feed_rows(spark, rows):
    full = []
    for r in rows:
        user, post, action, t = r[:4]
        exp_group = r[4] if len(r) > 4 else 1
        os_ = r[5] if len(r) > 5 else "iOS"
        full.append((user, post, action, ts(t), 1, 30, "RU", "Moscow", os_, "organic", exp_group, ts(t)))
    return spark.createDataFrame(full, FEED_SCHEMA)


def message_rows(spark, rows):
    full = []
    for sender, receiver, t in rows:
        full.append((sender, receiver, ts(t), 1, 30, "RU", "Moscow", "iOS", "organic", 1, ts(t)))
    return spark.createDataFrame(full, MESSAGE_SCHEMA)


def test_user_zero_counts_in_both_services(spark):
    feed = feed_rows(spark, [(0, 1, "view", "2025-04-30 10:00:00"), (5, 1, "view", "2025-04-30 11:00:00")])
    msgs = message_rows(spark, [(0, 7, "2025-04-30 12:00:00"), (9, 0, "2025-04-30 12:00:00")])
    r = R.dau_by_service(feed, msgs).where("dt = '2025-04-30'").first()
    # user 0 is in both; user 5 only in the feed; user 9 only sends
    assert (r.only_feed, r.only_message, r.feed_message) == (1, 1, 1)


def test_receiver_only_user_is_in_etl_not_in_dau(spark):
    feed = feed_rows(spark, [(5, 1, "view", "2025-04-30 10:00:00")])
    msgs = message_rows(spark, [(5, 42, "2025-04-30 12:00:00")])
    keys = {r.user_id: r for r in E.message_user_daily(msgs).collect()}
    assert keys[42].messages_sent == 0 and keys[42].messages_received == 1
    r = R.dau_by_service(feed, msgs).first()
    assert r.only_feed + r.only_message + r.feed_message == 1


def test_likes_without_views(spark):
    feed = feed_rows(spark, [
        (1, 1, "like", "2025-04-17 10:00:00", 1),
        (2, 1, "view", "2025-04-17 10:00:00", 1), (2, 1, "like", "2025-04-17 10:01:00", 1),
        (3, 1, "view", "2025-04-17 10:00:00", 2), (4, 1, "view", "2025-04-17 10:00:00", 2),
        (4, 1, "like", "2025-04-17 10:00:00", 2),
    ])
    users = {r.user_id: r for r in X.user_ctr(feed, [1, 2], dt.date(2025, 4, 16), dt.date(2025, 4, 22)).collect()}
    assert users[1].ctr is None and users[1].likes == 1
    lin = X.user_ctr(feed, [1, 2], dt.date(2025, 4, 16), dt.date(2025, 4, 22)).withColumn(
        "is_control", F.col("exp_group") == 1)
    res = two_sample_test(lin, "ctr", method="welch").first()
    assert res.n_control == 1  # the user without views is left out of the CTR sample


def test_top_posts_boundary_second(spark):
    feed = feed_rows(spark, [
        (1, 10, "view", "2025-04-30 00:00:00"), (1, 11, "view", "2025-04-30 00:00:01"),
        (1, 12, "view", "2025-04-21 00:00:00"), (1, 13, "view", "2025-04-20 23:59:59"),
    ])
    got = {r.post_id for r in R.top_posts(feed).collect()}
    assert got == {10, 12}
    whole = {r.post_id for r in R.top_posts(feed, whole_days=True).collect()}
    assert whole == {10, 11, 12}


def test_top_posts_tie_break(spark):
    rows = [(1, p, "view", "2025-04-25 10:00:00") for p in range(30, 0, -1)]
    got = [r.post_id for r in R.top_posts(feed_rows(spark, rows)).collect()]
    assert sorted(got) == list(range(1, 16))


def test_sender_in_two_groups_counts_once(spark):
    feed = feed_rows(spark, [(7, 1, "view", "2025-04-25 10:00:00"), (7, 1, "like", "2025-04-25 10:00:05")])
    m = message_rows(spark, [(7, 8, "2025-04-25 11:00:00")])
    m2 = m.withColumn("exp_group", F.lit(3)).unionByName(m)
    r = R.ctr_by_service(feed, m2).first()
    assert r.feed_message == 1.0 and r.only_feed is None


def test_null_attributes_and_repeats_in_slices(spark):
    rows = [(1, 1, "view", "2025-04-30 10:00:00", 1, None)] * 3 + [(1, 1, "view", "2025-04-30 10:00:00", 1, "iOS")]
    feed = feed_rows(spark, rows)
    msgs = message_rows(spark, [(1, 2, "2025-04-30 10:00:00")]).limit(0)
    keys = sorted((r.os or "", r.views) for r in E.feed_user_daily(feed).collect())
    assert keys == [("", 3), ("iOS", 1)]
    sl = {(r.dimension, r.dimension_value): r.views for r in E.dimension_slices(feed, msgs).collect()}
    assert sl[("os", None)] == 3 and sl[("os", "iOS")] == 1 and sl[("gender", "1")] == 4


def test_unknown_method_rejected(spark):
    df = spark.createDataFrame([(True, 1.0)], "is_control boolean, v double")
    with pytest.raises(ValueError):
        two_sample_test(df, "v", method="bogus")


@pytest.mark.parametrize("n", [1, 13])
def test_results_do_not_depend_on_partitioning(spark, sf001, n):
    from feedscope.sources.readers import feed_at, plan_at
    from tests.oracle import canon
    feed, plan = feed_at(spark, sf001), plan_at(spark, sf001)
    base = [X.mann_whitney_u(feed, plan), X.qq_fit_of(feed, plan)]
    parted = feed.repartition(n)
    other = [X.mann_whitney_u(parted, plan), X.qq_fit_of(parted, plan)]
    for a, b in zip(base, other):
        ra = [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in a.collect()]
        rb = [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in b.collect()]
        assert canon(ra) == canon(rb)
