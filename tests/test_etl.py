import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedscope.plans import etl as E
from feedscope.sources import quarantine as Q
from feedscope.sources.readers import SchemaMismatch, feed_at, messages_at, read_feed
from feedscope.sources.schemas import COUNTERS
from tests.oracle import assert_same, canon

CASES = [
    (E.run_feed_user_daily, E.FEED_USER_DAILY_SQL),
    (E.run_message_user_daily, E.MESSAGE_USER_DAILY_SQL),
    (E.run_user_activity_daily, E.USER_ACTIVITY_DAILY_SQL),
    (E.run_dimension_slices, E.DIMENSION_SLICES_SQL),
    (Q.run_event_quarantine, Q.EVENT_QUARANTINE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_etl_matches_sql(spark, sf001, run, sql):
    assert_same(run(spark, sf001), sf001, sql)


def test_daily_load_rerun_and_empty_day(spark, sf001, scratch_dir):
    feed, msgs = feed_at(spark, sf001), messages_at(spark, sf001)
    table = f"{scratch_dir}/slices"
    first = E.load_daily_slices(spark, feed, msgs, table, "2025-04-30")
    assert_same(first, sf001, E.DAILY_SLICES_ETL_SQL)
    n_first = first.count()
    E.load_daily_slices(spark, feed, msgs, table, "2025-04-29")
    before = canon(spark.read.parquet(table).collect())
    E.load_daily_slices(spark, feed, msgs, table, "2025-04-30")
    assert canon(spark.read.parquet(table).collect()) == before
    # a date without events is emptied; other dates stay
    empty = E.load_daily_slices(spark, feed.limit(0), msgs.limit(0), table, "2025-04-29")
    assert empty.count() == 0
    assert spark.read.parquet(table).where("event_date = '2025-04-30'").count() == n_first


def test_slice_laws(spark, sf001):
    rows = E.run_dimension_slices(spark, sf001)
    totals = rows.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in COUNTERS]).collect()
    assert len({tuple(r[c] for c in COUNTERS) for r in totals}) == 1
    assert rows.where("messages_received != messages_sent OR users_received != users_sent").count() == 0


def test_backfill_resumes(spark, sf001, scratch_dir):
    feed, msgs = feed_at(spark, sf001), messages_at(spark, sf001)
    whole = E.backfill_daily_slices(spark, feed, msgs, f"{scratch_dir}/a", "2025-04-01", "2025-04-20")
    t = f"{scratch_dir}/b"
    E.backfill_daily_slices(spark, feed, msgs, t, "2025-04-01", "2025-04-20", chunk_days=7, max_chunks=1)
    assert len(E.finished_dates(spark, t)) == 7
    resumed = E.backfill_daily_slices(spark, feed, msgs, t, "2025-04-01", "2025-04-20", chunk_days=7)
    assert canon(resumed.collect()) == canon(whole.collect())
    one = E.daily_slices(feed, msgs, [dt.date(2025, 4, 9)]).collect()
    assert canon(one) == canon(resumed.where("event_date = '2025-04-09'").collect())


def test_late_refresh(spark, sf001, scratch_dir):
    feed, msgs = feed_at(spark, sf001), messages_at(spark, sf001)
    table = f"{scratch_dir}/slices"
    late = E.refresh_late_slices(spark, feed, msgs, table)
    assert_same(late, sf001, E.DAILY_SLICES_LATE_REFRESH_SQL)
    snapshot = canon(spark.read.parquet(table).collect())
    E.refresh_late_slices(spark, feed, msgs, table)
    assert canon(spark.read.parquet(table).collect()) == snapshot


def test_missing_column_fails(spark, scratch_dir, sf001):
    spark.read.parquet(f"{sf001}/feed_actions.parquet").drop("action").write.parquet(f"{scratch_dir}/f")
    with pytest.raises(SchemaMismatch):
        read_feed(spark, f"{scratch_dir}/f")


def test_by_receiver_counts(spark, sf001):
    rows = E.run_message_user_daily_by_receiver(spark, sf001)
    tot = rows.agg(F.sum("messages_sent"), F.sum("messages_received")).first()
    assert tot[0] == tot[1] > 0


def test_backfill_matches_sql(spark, sf001, scratch_dir):
    assert_same(E.run_daily_slices_backfill(spark, sf001, table=f"{scratch_dir}/bf"), sf001, E.DAILY_SLICES_BACKFILL_SQL)


def test_by_receiver_brute_force(spark, sf001):
    import pandas as pd
    m = spark.read.parquet(f"{sf001}/message_actions.parquet").toPandas()
    day = m[(m.ts >= "2025-04-30") & (m.ts < "2025-05-01") & m.receiver_id.notna()]
    f = spark.read.parquet(f"{sf001}/feed_actions.parquet").toPandas()
    hist = pd.concat([m, f])
    hist = hist[(hist.ts >= "2025-03-01") & (hist.ts < "2025-05-01")]
    attrs = pd.DataFrame({
        c: hist[hist[c].notna()].assign(text=lambda x: x[c].astype(str)).sort_values(["ts", "text"], ascending=[True, False]).groupby("user_id")[c].last()
        for c in ("gender", "age", "os")
    })
    rec = day.groupby("receiver_id").agg(messages_received=("user_id", "size"), users_received=("user_id", "nunique"))
    got = E.run_message_user_daily_by_receiver(spark, sf001).toPandas()
    for rid, r in rec.iterrows():
        a = attrs.loc[rid] if rid in attrs.index else pd.Series({"gender": None, "age": None, "os": None})
        rows = got[(got.user_id == rid) & (got.messages_received > 0)]
        assert len(rows) == 1
        row = rows.iloc[0]
        assert row.messages_received == r.messages_received and row.users_received == r.users_received
        for c in ("gender", "age", "os"):
            assert (pd.isna(row[c]) and pd.isna(a[c])) or row[c] == a[c]
