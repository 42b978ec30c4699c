import pytest
from pyspark.sql import functions as F

from feedscope.plans import audience as U
from tests.oracle import assert_same


@pytest.mark.parametrize("run,sql", [
    (U.run_retention_by_source, U.RETENTION_BY_SOURCE_SQL),
    (U.run_campaign_new_users, U.CAMPAIGN_NEW_USERS_SQL),
    (U.run_audience_drop_segments, U.AUDIENCE_DROP_SEGMENTS_SQL),
    (U.run_audience_flow, U.AUDIENCE_FLOW_SQL),
    (U.run_audience_flow_daily, U.AUDIENCE_FLOW_DAILY_SQL),
], ids=["retention", "campaign", "drop", "flow_week", "flow_day"])
def test_audience_matches_sql(spark, sf001, run, sql):
    assert_same(run(spark, sf001), sf001, sql)


def test_flow_law_and_day0(spark, sf001):
    from feedscope.sources.readers import feed_at
    from feedscope.functions.columns import on_dates, event_date
    feed = feed_at(spark, sf001)
    flow = {r.period_start: r for r in U.audience_flow(feed, "day").collect()}
    active = {r.d: r.n for r in feed.where(on_dates("ts", "2025-03-01", "2025-04-30"))
              .groupBy(event_date().alias("d")).agg(F.count_distinct("user_id").alias("n")).collect()}
    for d, n in active.items():
        r = flow[d]
        assert r.new_users + r.retained_users + r.returned_users == n
    ret = U.retention_by_source(feed)
    assert ret.where("day_number = 0 AND retention != 1.0").count() == 0


def test_weekly_retention_matches_sql(spark, sf001):
    assert_same(U.run_retention_by_source_weekly(spark, sf001), sf001, U.RETENTION_BY_SOURCE_WEEKLY_SQL)
