import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedscope.functions.columns import ntz
from feedscope.streaming.live_alerts import LIVE_ALERT_SERVICE_SQL, run_live_alert_service, run_stream_anomaly_alerts
from tests.oracle import assert_same, canon

CUTS = ["2025-03-20 07:11:00", "2025-04-10 12:30:00", "2025-04-25 18:00:07"]


@pytest.fixture(scope="module")
def whole(spark, sf001, tmp_path_factory):
    return run_live_alert_service(spark, sf001, str(tmp_path_factory.mktemp("whole")))


def deliver(spark, feed, folder, edges):
    """Write the rows that arrived between two edges as one more file of the log."""
    low, high = [ntz(e) if e else None for e in edges]
    rows = feed.where((F.lit(True) if low is None else F.col("loaded_at") >= low) & (F.lit(True) if high is None else F.col("loaded_at") < high))
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_matches_sql(whole, sf001):
    assert whole.count() > 100
    assert_same(whole, sf001, LIVE_ALERT_SERVICE_SQL)


def test_feed_alone_by_os(spark, sf001, scratch_dir, whole):
    found = run_stream_anomaly_alerts(spark, sf001, f"{scratch_dir}/feed")
    own = whole.where("source = 'feed' AND dimension = 'os'").withColumnRenamed("dimension_value", "os")
    assert canon(found.collect()) == canon(own.select(found.columns).collect())
