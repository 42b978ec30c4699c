"""Validation of the event logs: failing rows are counted and set aside with a reason.

Rules, the first failing one wins:

* ``bad_clock``: ``ts`` after ``loaded_at``, or more than 7 days before it;
* ``bad_action``: a feed row whose action is not exactly ``view`` or ``like``
  (case, spaces and invisible characters count);
* ``no_receiver``: a message row without a receiver.

Repeated and late rows are valid.  The logs are read with their declared
schemas, so a missing column or a wrong type stops the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.sources.readers import feed_at, messages_at, new_output_dir

MAX_DELAY_DAYS = 7


def clock_ok(max_delay_days: int = MAX_DELAY_DAYS) -> Column:
    return (F.col("ts") <= F.col("loaded_at")) & (
        F.col("ts") >= F.timestamp_add("DAY", F.lit(-max_delay_days), F.col("loaded_at"))
    )


def feed_reason(max_delay_days: int = MAX_DELAY_DAYS) -> Column:
    return (
        F.when(~clock_ok(max_delay_days), F.lit("bad_clock"))
        .when(~F.col("action").isin("view", "like"), F.lit("bad_action"))
    )


def message_reason(max_delay_days: int = MAX_DELAY_DAYS) -> Column:
    return (
        F.when(~clock_ok(max_delay_days), F.lit("bad_clock"))
        .when(F.col("receiver_id").isNull(), F.lit("no_receiver"))
    )


@dataclass
class Checked:
    counts: DataFrame
    valid_feed: DataFrame
    valid_messages: DataFrame
    quarantine_dir: str


def quarantine(spark: SparkSession, feed: DataFrame, messages: DataFrame, out_dir: str) -> Checked:
    """Write failing rows of both logs with their reason under ``out_dir``.

    The quarantine folders are replaced on a rerun.  Counts are read back from
    what was written, so each log is scanned once for the check.
    """
    tagged_feed = feed.withColumn("reason", feed_reason())
    tagged_msgs = messages.withColumn("reason", message_reason())
    feed_dir, msg_dir = f"{out_dir}/feed_actions", f"{out_dir}/message_actions"
    tagged_feed.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(feed_dir)
    tagged_msgs.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(msg_dir)
    counts = (
        spark.read.parquet(feed_dir).select(F.lit("feed_actions").alias("log"), "reason")
        .unionByName(spark.read.parquet(msg_dir).select(F.lit("message_actions").alias("log"), "reason"))
        .groupBy("log", "reason")
        .agg(F.count(F.lit(1)).alias("bad_rows"))
    )
    return Checked(
        counts=counts,
        valid_feed=tagged_feed.where(F.col("reason").isNull()).drop("reason"),
        valid_messages=tagged_msgs.where(F.col("reason").isNull()).drop("reason"),
        quarantine_dir=out_dir,
    )


def run_event_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_output_dir(spark, "quarantine")
    return quarantine(spark, feed_at(spark, data_dir), messages_at(spark, data_dir), out_dir).counts


EVENT_QUARANTINE_SQL = """
WITH f AS (SELECT CASE WHEN ts > loaded_at OR ts < loaded_at - INTERVAL 7 DAY THEN 'bad_clock'
                       WHEN action NOT IN ('view', 'like') THEN 'bad_action' END AS reason FROM feed_actions),
     m AS (SELECT CASE WHEN ts > loaded_at OR ts < loaded_at - INTERVAL 7 DAY THEN 'bad_clock'
                       WHEN receiver_id IS NULL THEN 'no_receiver' END AS reason FROM message_actions)
SELECT 'feed_actions' AS log, reason, CAST(count(*) AS BIGINT) AS bad_rows FROM f WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'message_actions', reason, CAST(count(*) AS BIGINT) FROM m WHERE reason IS NOT NULL GROUP BY reason
"""
