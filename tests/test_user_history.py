import datetime as dt

from feedscope.plans.user_history import USER_ATTRIBUTE_HISTORY_SQL, attributes_on, run_user_attribute_history, user_attribute_history
from feedscope.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from tests.oracle import assert_same


def row(ts, os, age=30, country=None):
    return (1, 5, "view", dt.datetime.fromisoformat(ts), 0, age, country, None, os, "ads", 1, dt.datetime(2025, 5, 1))


def test_matches_sql(spark, sf001):
    assert_same(run_user_attribute_history(spark, sf001), sf001, USER_ATTRIBUTE_HISTORY_SQL)


def test_a_value_that_returns_opens_a_new_run(spark):
    feed = spark.createDataFrame(
        [row("2025-03-02 09:00", "iOS"), row("2025-03-02 09:00", "Android"), row("2025-03-02 08:00", "zOS"), row("2025-03-04 01:00", "iOS"),
         row("2025-03-05 01:00", None), row("2025-03-09 01:00", "Android"), row("2025-03-09 01:00", "Android")], FEED_SCHEMA)
    messages = spark.createDataFrame([(1, None, dt.datetime(2025, 3, 4, 2), 0, 31, None, None, None, "ads", 1, dt.datetime(2025, 5, 1))], MESSAGE_SCHEMA)
    history = user_attribute_history(feed, messages)
    day = lambda d: dt.date(2025, 3, d)
    found = sorted((r.attribute, r.valid_from, r.valid_to, r.value) for r in history.collect() if r.attribute in ("os", "age", "country"))
    assert found == [
        ("age", day(2), day(3), "30"), ("age", day(4), day(4), "31"), ("age", day(5), None, "30"),
        ("os", day(2), day(3), "Android"), ("os", day(4), day(8), "iOS"), ("os", day(9), None, "Android"),
    ]
    on = lambda d: attributes_on(history, day(d), ["os", "country"]).collect()
    assert on(1) == [] and tuple(on(6)[0]) == (1, "iOS", None) and tuple(on(30)[0]) == (1, "Android", None)
