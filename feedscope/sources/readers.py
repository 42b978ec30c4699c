"""Validated readers for the event logs and the experiment register.

Each reader checks the stored Parquet schema against the declared one (a
missing column or a wrong type is an error, not a silent NULL) and then reads
with the declared schema, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedscope.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA, PLAN_SCHEMA


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch when a declared column is absent or typed differently."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_validated(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet at ``path`` as ``schema`` after checking the stored schema.

    One relation serves both: its files are listed once, the check uses the
    schema Spark read from the Parquet footer, and the declared columns are
    selected from it, so pruning and filter pushdown work as usual.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, what)
    return df.select(*schema.fieldNames())


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed log: one row per view or like of a post."""
    return read_validated(spark, path, FEED_SCHEMA, "feed_actions")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The messenger log: one row per message, sender to receiver."""
    return read_validated(spark, path, MESSAGE_SCHEMA, "message_actions")


def read_plan(spark: SparkSession, path: str) -> DataFrame:
    """The experiment register: one row per experiment."""
    return read_validated(spark, path, PLAN_SCHEMA, "experiment_plan")


def feed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "feed_actions"))


def messages_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "message_actions"))


def plan_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_plan(spark, table_path(data_dir, "experiment_plan"))


def shared_root(spark: SparkSession) -> str:
    """A folder every executor can reach, for tables the jobs write.

    It is the session's ``spark.checkpoint.dir`` when set, else the SQL
    warehouse folder; both name shared storage on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return os.path.join(shared_root(spark), "feedscope", f"{job}-{uuid.uuid4().hex[:12]}")
