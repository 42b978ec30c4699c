import datetime as dt

from pyspark.sql import functions as F

from feedscope.plans import dashboards as D
from feedscope.plans import digests as G
from feedscope.plans import reports as R
from feedscope.sources.readers import feed_at
from tests.oracle import assert_same, duckdb_result


def test_dashboard_kpis(spark, sf001):
    assert_same(D.run_dashboard_kpis(spark, sf001), sf001, D.DASHBOARD_KPIS_SQL)


def test_dashboard_today(spark, sf001):
    assert_same(D.run_dashboard_today(spark, sf001), sf001, D.DASHBOARD_TODAY_SQL)


def test_dashboard_slices(spark, sf001):
    assert_same(D.run_dashboard_slices(spark, sf001), sf001, D.DASHBOARD_SLICES_SQL)


def test_approx_dau_within_tolerance(spark, sf001):
    got = {(r.dt, r.os): r.approx_dau for r in D.run_approx_dashboard_dau(spark, sf001).collect()}
    exact = duckdb_result(sf001, """
        SELECT CAST(ts AS DATE) AS dt, os, count(DISTINCT user_id) AS n FROM feed_actions
        WHERE CAST(ts AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30' GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        key = (rec.dt.date() if hasattr(rec.dt, "date") else rec.dt, rec.os if isinstance(rec.os, str) else None)
        assert abs(got[key] - rec.n) <= max(2, 0.05 * rec.n)


def test_top_posts_csv_roundtrip(spark, sf001, scratch_dir):
    out = G.run_top_posts_csv(spark, sf001, report_dir=scratch_dir)
    assert_same(out, sf001, G.TOP_POSTS_CSV_SQL)
    # a rerun replaces the file rather than adding one
    again = G.run_top_posts_csv(spark, sf001, report_dir=scratch_dir)
    assert again.count() == 15


def test_feed_report_latest_row(spark, sf001):
    rep = G.feed_report(feed_at(spark, sf001))
    rows = rep.digest.collect()
    assert len(rows) == 1
    series = {r.dt: r for r in rep.series["feed_daily_kpis"].collect()}
    latest = max(series)
    assert rows[0].dt == latest
    assert rows[0].dau == series[latest].dau
    assert rows[0].ctr == round(series[latest].ctr, 2) or abs(rows[0].ctr - series[latest].ctr) <= 0.005
    assert rows[0].text


def test_feed_report_empty_series(spark, sf001):
    rep = G.feed_report(feed_at(spark, sf001), as_of=dt.date(2030, 1, 1))
    assert rep.digest.count() == 0


def test_full_report_latest_values(spark, sf001, scratch_dir):
    digest = G.run_full_report(spark, sf001, report_dir=scratch_dir)
    got = {(r.section, r.metric): r for r in digest.collect()}
    assert len(got) == 8
    dau = {r.dt: r for r in R.run_dau_by_service(spark, sf001).collect()}
    last = max(dau)
    assert got[("DAU", "feed_message")].dt == last
    assert got[("DAU", "feed_message")].value == dau[last].feed_message
    stick = {r.dt: r.dau_mau for r in R.run_stickiness(spark, sf001).collect()}
    assert abs(got[("Stickiness", "dau_mau")].value - stick[max(stick)]) <= 0.0005
    csv = spark.read.option("header", True).csv(f"{scratch_dir}/top_posts_csv")
    assert csv.count() == 15 and csv.columns[0] == "position"


def test_bround_half_even_on_decimal_form(spark):
    row = spark.range(1).select(F.bround(F.lit(2.675), 2).alias("a"), F.bround(F.lit(0.125), 2).alias("b")).first()
    assert row.a == 2.68 and row.b == 0.12


def test_dashboard_slices_today(spark, sf001):
    assert_same(D.run_dashboard_slices_today(spark, sf001), sf001, D.DASHBOARD_SLICES_TODAY_SQL)


def test_register_slice_table(spark, sf001, scratch_dir):
    from feedscope.plans import etl as E
    from feedscope.sources.schemas import SLICE_SCHEMA
    from feedscope.sources.sinks import register_table
    table = f"{scratch_dir}/slices"
    E.run_daily_slices_etl(spark, sf001, table=table).count()
    register_table(spark, "slices_test", table, SLICE_SCHEMA, ["event_date"])
    n = spark.sql("SELECT count(*) FROM slices_test WHERE event_date = DATE'2025-04-30'").first()[0]
    assert n == spark.read.parquet(table).count() > 0
    spark.sql("DROP TABLE slices_test")


def test_feed_report_sql(spark, sf001):
    assert_same(G.run_feed_report(spark, sf001), sf001, G.FEED_REPORT_SQL)


def test_full_report_sql(spark, sf001, scratch_dir):
    assert_same(G.run_full_report(spark, sf001, report_dir=scratch_dir), sf001, G.FULL_REPORT_SQL)


def test_hourly_grain_adds_up_to_daily(spark, sf001):
    from feedscope.sources.readers import feed_at
    feed = feed_at(spark, sf001)
    hourly = D.feed_dashboard(feed, "hour", "2025-04-30", "2025-04-30").collect()
    daily = D.feed_dashboard(feed, "day", "2025-04-30", "2025-04-30").first()
    assert len(hourly) <= 24
    assert sum(r.views for r in hourly) == daily.views and sum(r.likes for r in hourly) == daily.likes
    assert max(r.active_users for r in hourly) <= daily.active_users


def test_unknown_grain_rejected(spark, sf001):
    import pytest
    from feedscope.sources.readers import feed_at
    with pytest.raises(ValueError):
        D.feed_dashboard(feed_at(spark, sf001), "week")
