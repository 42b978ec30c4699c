"""A clean store of the event logs, loaded as rows arrive.

Each log has a table partitioned by ``event_date``, so jobs read only the dates
they need.  A load takes the rows that arrived since the last one, leaves out
those with an impossible clock, and keeps one of several equal rows, the first
to arrive.  It adds files to the dates of its new rows and touches no others.

A load's files carry its number.  It counts as done once its summary is
written; if it stops before, the next load has the same number and replaces
its files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.functions.columns import event_date, ntz
from feedscope.sources.quarantine import clock_ok
from feedscope.sources.readers import feed_at, messages_at, new_output_dir
from feedscope.sources.sinks import table_exists

SUMMARY = "event_date date, arrived bigint, stored_rows bigint, last_loaded_at timestamp_ntz, until timestamp_ntz, load int"

#: A load writes a date to at most this many files.
DATE_PIECES = 16


def first_arrivals(new: DataFrame, stored: DataFrame) -> DataFrame:
    """The first to arrive of equal rows in ``new``, without those that ``stored`` holds.

    Equal rows share a date and a piece of it, so one shuffle serves both the
    grouping and the files: large dates are split into several files, small
    ones come together in one.
    """
    both = new.withColumn("known", F.lit(False)).unionByName(stored.withColumn("known", F.lit(True)))
    both = both.withColumn("piece", F.pmod(F.xxhash64("ts", "user_id"), F.lit(DATE_PIECES))).repartition("event_date", "piece")
    # Grouping treats NULLs as equal, which a join on all columns would not.
    equal = [c for c in new.columns if c != "loaded_at"]
    first = both.groupBy(*equal, "piece").agg(F.min("loaded_at").alias("loaded_at"), F.bool_or("known").alias("known"))
    return first.where(~F.col("known")).select(*new.columns)


class EventStore:
    """The stored rows of one log and the summaries of its loads, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, log: str) -> None:
        self.spark, self.rows, self.loads = spark, f"{root}/{log}", f"{root}/_loads/{log}"

    def summaries(self) -> DataFrame:
        """One row for each finished load and date that it brought rows for."""
        if not table_exists(self.spark, self.loads):
            return self.spark.createDataFrame([], SUMMARY)
        return self.spark.read.schema(SUMMARY).parquet(self.loads)

    def read(self, columns: T.StructType, dates: list[dt.date] | None = None) -> DataFrame:
        """Rows of finished loads with their ``event_date``, of the given dates or all."""
        finished = self.summaries().agg(F.max("load")).first()[0]
        schema = T.StructType([*columns.fields, T.StructField("event_date", T.DateType()), T.StructField("load", T.IntegerType())])
        if finished is None or not table_exists(self.spark, self.rows):
            return self.spark.createDataFrame([], schema).drop("load")
        found = self.spark.read.schema(schema).parquet(self.rows).where(F.col("load") <= finished)
        return (found if dates is None else found.where(F.col("event_date").isin(dates))).drop("load")

    def load(self, log: DataFrame) -> None:
        """Store the rows of ``log`` that arrived since the last load.

        Rows with the same ``loaded_at`` must arrive together.
        """
        last = self.summaries().agg(F.max("load"), F.max("until")).first()
        number = 0 if last[0] is None else last[0] + 1
        new = log if last[1] is None else log.where(F.col("loaded_at") > ntz(last[1]))
        until = new.agg(F.max("loaded_at")).first()[0]
        if until is None:
            return
        new = new.where((F.col("loaded_at") <= ntz(until)) & clock_ok()).withColumn("event_date", event_date())
        arrived = new.groupBy("event_date").agg(F.count("*").alias("arrived"))
        # A load brings rows for a few dates, or for those of the whole span.
        dates = [r[0] for r in arrived.select("event_date").collect()]

        kept = first_arrivals(new, self.read(log.schema, dates)).withColumn("load", F.lit(number))
        kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "load").parquet(self.rows)

        stored = self.spark.createDataFrame([], "event_date date, stored_rows bigint, last_loaded_at timestamp_ntz")
        if dates:
            schema = T.StructType([T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("event_date", T.DateType()), T.StructField("load", T.IntegerType())])
            written = self.spark.read.schema(schema).parquet(self.rows).where(F.col("load") == number)
            stored = written.groupBy("event_date").agg(F.count("*").alias("stored_rows"), F.max("loaded_at").alias("last_loaded_at"))
        # The row without a date keeps ``until`` where a load brought nothing to store.
        empty = self.spark.createDataFrame([(None, 0)], "event_date date, arrived bigint")
        summary = arrived.unionByName(empty).join(stored, "event_date", "left").select(
            "event_date", "arrived", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), "last_loaded_at",
            ntz(until).alias("until"),
        )
        summary.coalesce(1).write.mode("overwrite").parquet(f"{self.loads}/load={number}")

    def contents(self) -> DataFrame:
        """Rows stored and repeats left out by date, over all loads."""
        sums = self.summaries().where("event_date is not null").groupBy("event_date").agg(
            F.sum("arrived").alias("arrived"), F.sum("stored_rows").alias("stored_rows"), F.max("last_loaded_at").alias("last_loaded_at")
        )
        return sums.select("event_date", "stored_rows", (F.col("arrived") - F.col("stored_rows")).alias("repeats"), "last_loaded_at")


def load_events(spark: SparkSession, feed: DataFrame, messages: DataFrame, root: str) -> DataFrame:
    """Load both logs into the store under ``root``; returns what it holds by log and date."""
    found = []
    for log, rows in (("feed_actions", feed), ("message_actions", messages)):
        store = EventStore(spark, root, log)
        store.load(rows)
        found.append(store.contents().select(F.lit(log).alias("log"), "*"))
    return found[0].unionByName(found[1])


def run_event_store_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return load_events(spark, feed_at(spark, data_dir), messages_at(spark, data_dir), root or new_output_dir(spark, "event_store"))


EVENT_STORE_LOAD_SQL = """
WITH f AS (SELECT * EXCLUDE loaded_at, min(loaded_at) AS loaded_at, count(*) AS n FROM feed_actions
           WHERE ts <= loaded_at AND ts >= loaded_at - INTERVAL 7 DAY GROUP BY ALL),
     m AS (SELECT * EXCLUDE loaded_at, min(loaded_at) AS loaded_at, count(*) AS n FROM message_actions
           WHERE ts <= loaded_at AND ts >= loaded_at - INTERVAL 7 DAY GROUP BY ALL),
     both_logs AS (SELECT 'feed_actions' AS log, ts, loaded_at, n FROM f UNION ALL SELECT 'message_actions', ts, loaded_at, n FROM m)
SELECT log, CAST(ts AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS stored_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeats, max(loaded_at) AS last_loaded_at
FROM both_logs GROUP BY 1, 2
"""
