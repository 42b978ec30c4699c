import os

from feedscope.plans.audience_windows import AUDIENCE_WINDOWS_SQL, SUMMARY_SCHEMA, audience_windows, load_summaries, run_audience_windows
from feedscope.sources.readers import feed_at, messages_at
from feedscope.sources.sinks import read_table
from tests.oracle import canon, duckdb_result


def test_estimates_are_close_to_exact_counts(spark, sf001):
    key = ["service", "dimension", "dimension_value", "window_days", "dt"]
    found = {tuple(r)[:5]: r.approx_users for r in run_audience_windows(spark, sf001).collect()}
    exact = {(*[None if v != v else v for v in r[:4]], r[4].date()): r[5] for r in duckdb_result(sf001, AUDIENCE_WINDOWS_SQL)[[*key, "users"]].itertuples(index=False, name=None)}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_order_of_loads_and_reloads_do_not_matter(spark, sf0001, scratch_dir):
    feed, messages = feed_at(spark, sf0001), messages_at(spark, sf0001)
    once, parts = f"{scratch_dir}/once", f"{scratch_dir}/parts"
    load_summaries(feed, messages, once, "2025-04-01", "2025-04-08")
    for first, last in (("2025-04-05", "2025-04-08"), ("2025-04-01", "2025-04-04")):
        load_summaries(feed, messages, parts, first, last)
    before = os.listdir(f"{parts}/dt=2025-04-06")
    load_summaries(feed.union(feed), messages, parts, "2025-04-02", "2025-04-02")
    assert os.listdir(f"{parts}/dt=2025-04-06") == before
    windows = [canon(audience_windows(read_table(spark, t, SUMMARY_SCHEMA), "2025-04-01", "2025-04-08", [3]).collect()) for t in (once, parts)]
    assert windows[0] == windows[1] and windows[0]
