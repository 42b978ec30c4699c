"""Live alerts: each 15-minute slot is scored once, when it closes, while the logs stream in.

Slots close by arrival time: the slot that starts at s closes at s + 30
minutes, and counts the rows that reached the store before.  Rows come in that
order, so a row that arrived at or after a slot's close shows that the slot is
complete.  A late row still joins the history of later slots.

Every batch leaves what it changes under its own number, so that a batch that
runs again after a stop replaces its own files:

* ``history``: new users, views, likes and rows of a slot and slice, with the
  first close that counts them.  A slot as it was known at some close is the
  sum of the parts known by then.
* ``users``: who has been counted in which slot and slice, by date.
* ``alerts``: the anomalous points of the slots that the batch closed.
* ``closed``: the close up to which slots have been scored, written last.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.columns import (
    SLOT_MINUTES, count_likes, count_views, ctr, dimension_text, ntz, on_dates, slot_start,
)
from feedscope.plans.anomaly import ALERT_DIMENSIONS, FEED_METRICS, MESSAGE_METRICS, SPAN, metric_points
from feedscope.sources.readers import new_output_dir, table_path
from feedscope.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from feedscope.sources.sinks import table_exists
from feedscope.streaming.slots import read_log_stream

SLICE = ["dimension", "dimension_value"]
COUNTS = ["new_users", "views", "likes", "rows"]
HISTORY = "dimension string, dimension_value string, slot timestamp_ntz, known_at timestamp_ntz, new_users bigint, views bigint, likes bigint, rows bigint, dt date, batch int"
USERS = "dimension string, dimension_value string, slot timestamp_ntz, user_id bigint, dt date, batch int"
ALERTS = "dimension string, dimension_value string, metric string, slot timestamp_ntz, value double, deviation double, n_points int, batch int"
CLOSED = "until timestamp_ntz, batch int"
#: A slot closes this long after its start.
CLOSE_AFTER = dt.timedelta(minutes=2 * SLOT_MINUTES)
#: Values this close to a fence lie on it.
TOLERANCE = 1e-9


def next_close(loaded_at: str = "loaded_at") -> Column:
    """The first close that counts a row: the next quarter of an hour after its arrival."""
    return slot_start(loaded_at) + F.lit(dt.timedelta(minutes=SLOT_MINUTES))


@dataclass
class LiveAlerts:
    """Alerting on one log, ``feed`` or ``message``; all state is under ``root``."""

    spark: SparkSession
    root: str
    source: str
    dims: list[str] = field(default_factory=lambda: list(ALERT_DIMENSIONS))
    first: dt.date = SPAN[0]
    last: dt.date = SPAN[1]
    history_days: int = 30
    a: float = 1.5

    def _read(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        path = f"{self.root}/{name}"
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).parquet(path)
        return found if before is None else found.where(F.col("batch") < before)

    def _write(self, df: DataFrame, name: str, batch: int, by: list[str] = []) -> None:
        df.write.mode("overwrite").partitionBy(*by).parquet(f"{self.root}/{name}/batch={batch}")

    def start_from(self, slots: DataFrame) -> None:
        """Take over a stored slot history, before the first batch: (dimension, dimension_value, slot, metric, value).

        Its slots count as scored.  It does not say who was active, so users
        whose rows for these slots come later are counted again.
        """
        names = {"feed_au": "new_users", "message_au": "new_users", "num_messages": "rows", "views": "views", "likes": "likes"}
        metrics = FEED_METRICS if self.source == "feed" else MESSAGE_METRICS
        own = slots.where(F.col("metric").isin(metrics)).groupBy(*SLICE, "slot")
        sums = {c: F.coalesce(F.sum(F.when(F.col("metric").isin([m for m, n in names.items() if n == c]), F.col("value"))), F.lit(0)) for c in COUNTS}
        rows = own.agg(*[v.cast("long").alias(c) for c, v in sums.items()])
        self._write(rows.select(*SLICE, "slot", (F.col("slot") + F.lit(CLOSE_AFTER)).alias("known_at"), *COUNTS, F.to_date("slot").alias("dt")), "history", -1, ["dt"])
        self._write(slots.agg((F.max("slot") + F.lit(CLOSE_AFTER)).alias("until")), "closed", -1)

    def add(self, batch: DataFrame, number: int) -> None:
        """Add a batch of the log to the history, then score the slots that its last arrival closes."""
        in_span = on_dates("ts", self.first, self.last)
        arrived, dates = batch.agg(F.max("loaded_at"), F.collect_set(F.when(in_span, F.to_date("ts")))).first()
        if arrived is None:
            return
        rows = batch.where(in_span).withColumn("known_at", next_close())
        action = F.col("action") if self.source == "feed" else F.lit(None).cast("string")
        rows = rows.select("user_id", action.alias("action"), slot_start().alias("slot"), "known_at", *[dimension_text(d).alias(d) for d in self.dims])
        rows = rows.unpivot(["user_id", "action", "slot", "known_at"], self.dims, "dimension", "dimension_value")
        at = [*SLICE, "slot"]

        counted = self._read("users", USERS, number).where(F.col("dt").isin(dates)).select(*at, "user_id", F.lit(None).cast("timestamp_ntz").alias("known_at"))
        # Grouping treats NULL slices as equal, which a join would not.
        seen = rows.select(*at, "user_id", "known_at").unionByName(counted).groupBy(*at, "user_id")
        new = seen.agg(F.min("known_at").alias("known_at"), F.count_if(F.col("known_at").isNull()).alias("n")).where("n = 0").drop("n")
        # Large dates are split into several files, small ones come together in one.
        self._write(new.withColumn("dt", F.to_date("slot")).hint("rebalance", "dt"), "users", number, ["dt"])
        new = self.spark.read.schema(USERS.replace("user_id bigint", "user_id bigint, known_at timestamp_ntz")).parquet(f"{self.root}/users/batch={number}")

        counts = rows.groupBy(*at, "known_at").agg(count_views().alias("views"), count_likes().alias("likes"), F.count("*").alias("rows"))
        new = new.groupBy(*at, "known_at").agg(F.count("*").alias("new_users"))
        parts = counts.unionByName(new, allowMissingColumns=True).groupBy(*at, "known_at").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
        self._write(parts.withColumn("dt", F.to_date("slot")).hint("rebalance", "dt"), "history", number, ["dt"])
        self.close(arrived.replace(minute=arrived.minute // SLOT_MINUTES * SLOT_MINUTES, second=0, microsecond=0), number)

    def close(self, until: dt.datetime, number: int) -> None:
        """Score the slots that close after the last scored one and by ``until``."""
        since = self._read("closed", CLOSED, number).agg(F.max("until")).first()[0]
        since = since or dt.datetime.combine(self.first, dt.time())
        if until > since:
            self._write(self.scored(since, until), "alerts", number)
            self._write(self.spark.range(1).select(ntz(until).alias("until")), "closed", number)

    def scored(self, since: dt.datetime, until: dt.datetime) -> DataFrame:
        """Anomalous points of the slots that close after ``since`` and by ``until``."""
        low, high = since - CLOSE_AFTER, until - CLOSE_AFTER
        parts = self._read("history", HISTORY).where(F.col("dt").between(F.lit((low - dt.timedelta(days=self.history_days)).date()), F.lit(high.date())))
        # Each part counts for its own slot and for the same time on the days after, from the first day whose close knows it.
        late = F.timestamp_diff("MICROSECOND", F.col("slot") + F.lit(CLOSE_AFTER), F.col("known_at")) / F.lit(86_400_000_000)
        parts = parts.groupBy(*SLICE, "slot", F.greatest(F.lit(0), F.ceil(late)).alias("from_day")).agg(*[F.sum(c).alias(c) for c in COUNTS])
        parts = parts.where(F.col("from_day") <= self.history_days)
        days = parts.select("*", F.explode(F.sequence(F.col("from_day").cast("int"), F.lit(self.history_days))).alias("days"))
        target = F.col("slot") + F.col("days") * F.lit(dt.timedelta(days=1))
        known = days.withColumn("target", target).where((F.col("target") > ntz(low)) & (F.col("target") <= ntz(high)))
        slots = known.groupBy(*SLICE, "target", "slot").agg(*[F.sum(c).alias(c) for c in COUNTS])
        if self.source == "feed":
            metrics, slots = FEED_METRICS, slots.withColumnRenamed("new_users", "feed_au").withColumn("ctr", ctr())
        else:
            metrics, slots = MESSAGE_METRICS, slots.withColumnsRenamed({"new_users": "message_au", "rows": "num_messages"})
        points = metric_points(slots, [*SLICE, "target"], metrics)
        series = points.groupBy(*SLICE, "metric", "target").agg(
            F.max(F.when(F.col("slot") == F.col("target"), F.col("value"))).alias("value"),
            F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
            F.count("*").cast("int").alias("n_points"),
        )
        q25, q50, q75 = (F.col("q")[i] for i in range(3))
        reach = self.a * (q75 - q25) + TOLERANCE
        outside = (F.col("value") < q25 - reach) | (F.col("value") > q75 + reach)
        deviation = F.try_divide("value", q50) - 1
        return series.where(outside).select(*SLICE, "metric", F.col("target").alias("slot"), "value", deviation.alias("deviation"), "n_points")

    def run(self, log: DataFrame) -> None:
        """Process what the stream ``log`` has to offer; a later run goes on from there."""
        used = ["user_id", "ts", "loaded_at", *self.dims, *(["action"] if self.source == "feed" else [])]
        query = log.select(*used).writeStream.option("checkpointLocation", f"{self.root}/_checkpoint").foreachBatch(self.add)
        query.trigger(availableNow=True).start().awaitTermination()

    def finish(self) -> None:
        """Score the slots that are still open, once the log has ended."""
        last = self._read("history", HISTORY).agg(F.max("slot"), F.max("batch")).first()
        if last[0] is not None:
            self.close(last[0] + CLOSE_AFTER, last[1] + 1)

    def alerts(self) -> DataFrame:
        return self._read("alerts", ALERTS).select(F.lit(self.source).alias("source"), *SLICE, "metric", "slot", "value", "deviation", "n_points")


def live_alert_service(spark: SparkSession, feed: DataFrame, messages: DataFrame, root: str) -> DataFrame:
    """Alerts on both logs, read as streams to their end, by os and by gender."""
    found = []
    for source, log in (("feed", feed), ("message", messages)):
        service = LiveAlerts(spark, f"{root}/{source}", source)
        service.run(log)
        service.finish()
        found.append(service.alerts())
    return found[0].unionByName(found[1])


def run_live_alert_service(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    feed = read_log_stream(spark, table_path(data_dir, "feed_actions"), FEED_SCHEMA)
    messages = read_log_stream(spark, table_path(data_dir, "message_actions"), MESSAGE_SCHEMA)
    return live_alert_service(spark, feed, messages, root or new_output_dir(spark, "live_alerts"))


def run_stream_anomaly_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Alerts on the feed log alone, by os."""
    service = LiveAlerts(spark, root or new_output_dir(spark, "stream_alerts"), "feed", dims=["os"])
    service.run(read_log_stream(spark, table_path(data_dir, "feed_actions"), FEED_SCHEMA))
    service.finish()
    return service.alerts().select("slot", F.col("dimension_value").alias("os"), "metric", "value", "deviation", "n_points")


LIVE_ALERT_SERVICE_SQL = """
WITH e AS (SELECT 'feed' AS source, ts, user_id, action, os, gender, loaded_at FROM feed_actions
           UNION ALL SELECT 'message', ts, user_id, NULL, os, gender, loaded_at FROM message_actions),
     r AS (SELECT source, user_id, action, loaded_at, time_bucket(INTERVAL 15 MINUTE, ts) AS slot, unnest(['os', 'gender']) AS dimension,
                  unnest([os, CAST(gender AS VARCHAR)]) AS dimension_value
           FROM e WHERE CAST(ts AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'),
     d AS (SELECT *, slot + to_days(CAST(k AS INTEGER)) AS target FROM r, range(31) t(k)),
     s AS (SELECT source, dimension, dimension_value, target, slot, CAST(count(DISTINCT user_id) AS DOUBLE) AS au, CAST(count(*) AS DOUBLE) AS n,
                  CAST(count_if(action = 'view') AS DOUBLE) AS views, CAST(count_if(action = 'like') AS DOUBLE) AS likes
           FROM d WHERE loaded_at < target + INTERVAL 30 MINUTE GROUP BY ALL),
     p AS (SELECT source, dimension, dimension_value, target, slot,
                  unnest(CASE WHEN source = 'feed' THEN ['feed_au', 'views', 'likes', 'ctr'] ELSE ['message_au', 'num_messages'] END) AS metric,
                  unnest(CASE WHEN source = 'feed' THEN [au, views, likes, likes / nullif(views, 0)] ELSE [au, n] END) AS value FROM s),
     q AS (SELECT source, dimension, dimension_value, metric, target, max(value) FILTER (slot = target) AS value,
                  quantile_cont(value, [0.25, 0.5, 0.75]) AS q, CAST(count(*) AS INTEGER) AS n_points
           FROM p WHERE value IS NOT NULL GROUP BY ALL)
SELECT source, dimension, dimension_value, metric, target AS slot, value, value / nullif(q[2], 0) - 1 AS deviation, n_points
FROM q WHERE value < q[1] - 1.5 * (q[3] - q[1]) - 1e-9 OR value > q[3] + 1.5 * (q[3] - q[1]) + 1e-9
"""
