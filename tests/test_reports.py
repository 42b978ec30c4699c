import pytest

from feedscope.plans import reports as r
from tests.oracle import assert_same

CASES = [
    (r.run_feed_daily_kpis, r.FEED_DAILY_KPIS_SQL),
    (r.run_dau_by_service, r.DAU_BY_SERVICE_SQL),
    (r.run_ctr_by_service, r.CTR_BY_SERVICE_SQL),
    (r.run_actions_per_user, r.ACTIONS_PER_USER_SQL),
    (r.run_messages_per_user, r.MESSAGES_PER_USER_SQL),
    (r.run_top_posts, r.TOP_POSTS_SQL),
    (r.run_top_posts_whole_days, r.TOP_POSTS_WHOLE_DAYS_SQL),
    (r.run_stickiness, r.STICKINESS_SQL),
    (r.run_stickiness_rolling, r.STICKINESS_ROLLING_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, run, sql):
    assert_same(run(spark, sf001), sf001, sql)


def test_dau_segments_add_up(spark, sf001):
    from pyspark.sql import functions as F
    from feedscope.sources.readers import feed_at, messages_at
    from feedscope.functions.columns import on_dates, event_date
    feed, msgs = feed_at(spark, sf001), messages_at(spark, sf001)
    got = {r_.dt: r_.only_feed + r_.only_message + r_.feed_message for r_ in r.dau_by_service(feed, msgs).collect()}
    both = (feed.select("ts", "user_id").unionByName(msgs.select("ts", "user_id"))
            .where(on_dates("ts", "2025-04-21", "2025-04-30"))
            .groupBy(event_date().alias("dt")).agg(F.count_distinct("user_id").alias("n")))
    assert got == {x.dt: x.n for x in both.collect()}
