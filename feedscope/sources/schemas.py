"""Declared schemas of the input logs and of the tables the jobs write.

Times are local wall-clock ``timestamp_ntz`` values; no job depends on the
session time zone for batch work.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PLAN_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("control_group", T.IntegerType()),
        T.StructField("treatment_group", T.IntegerType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("num_buckets", T.IntegerType()),
        T.StructField("sample_size", T.IntegerType()),
        T.StructField("num_trials", T.IntegerType()),
        T.StructField("alpha", T.DoubleType()),
    ]
)

# The six daily counters of the slice table, in table order.
COUNTERS = [
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
]

SLICE_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
    ]
    + [T.StructField(c, T.LongType()) for c in COUNTERS]
)

FEED_SLOT_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.TimestampNTZType()),
        T.StructField("os", T.StringType()),
        T.StructField("feed_au", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
    ]
)

TOP_POSTS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
    ]
)
