import os

from pyspark.sql import functions as F

from feedscope.functions.columns import event_date, ntz
from feedscope.sources.event_store import EVENT_STORE_LOAD_SQL, EventStore, first_arrivals, load_events, run_event_store_load
from feedscope.sources.readers import feed_at, messages_at
from feedscope.sources.schemas import FEED_SCHEMA
from tests.oracle import assert_same, canon


def files_by_date(folder: str) -> dict[str, set[str]]:
    return {d: {f for _, _, names in os.walk(f"{folder}/{d}") for f in names if f.endswith(".parquet")} for d in os.listdir(folder) if "=" in d}


def test_one_load_matches_sql(spark, sf001, scratch_dir):
    assert_same(run_event_store_load(spark, sf001, f"{scratch_dir}/store"), sf001, EVENT_STORE_LOAD_SQL)


def test_several_loads_equal_one(spark, sf001, scratch_dir):
    feed, messages = feed_at(spark, sf001), messages_at(spark, sf001)
    root, counts = f"{scratch_dir}/store", None
    for until in ("2025-03-01 00:00:01", "2025-03-20 10:07:00", "2025-04-18 00:00:00", "2025-04-18 12:00:00"):
        arrived = F.col("loaded_at") < ntz(until)
        load_events(spark, feed.where(arrived), messages.where(arrived), root)
    before = files_by_date(f"{root}/feed_actions")
    load_events(spark, feed, messages, root)
    after = files_by_date(f"{root}/feed_actions")
    # Rows are at most 7 days late, so older dates get none.
    assert all(after[d] == before[d] for d in before if d < "event_date=2025-04-11")
    counts = load_events(spark, feed, messages, root)
    assert files_by_date(f"{root}/feed_actions") == after
    assert_same(counts, sf001, EVENT_STORE_LOAD_SQL)

    once = f"{scratch_dir}/once"
    load_events(spark, feed, messages, once)
    whole, parts = [EventStore(spark, r, "feed_actions").read(FEED_SCHEMA) for r in (once, root)]
    assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_load_that_stopped_is_done_again(spark, sf0001, scratch_dir):
    feed = feed_at(spark, sf0001)
    store = EventStore(spark, scratch_dir, "feed_actions")
    store.load(feed.where("loaded_at < '2025-03-20'"))
    expected = canon(store.contents().collect())
    # As if the second load had written its rows, but not its summary.
    store.load(feed)
    os.rename(f"{scratch_dir}/_loads/feed_actions/load=1", f"{scratch_dir}/unfinished")
    assert canon(store.contents().collect()) == expected
    store.load(feed)
    whole = EventStore(spark, f"{scratch_dir}/once", "feed_actions")
    whole.load(feed)
    assert canon(store.contents().collect()) == canon(whole.contents().collect())
    assert store.read(FEED_SCHEMA).count() == whole.read(FEED_SCHEMA).count()


def test_rows_are_shuffled_once(spark, sf0001):
    rows = feed_at(spark, sf0001).withColumn("event_date", event_date())
    plan = first_arrivals(rows, rows.limit(0))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
