"""Writers for report files and partitioned tables.

Tables are Parquet folders partitioned Hive-style (``col=value``).  Writers
replace whole partitions, so rerunning a load for the same key leaves the same
table, and a run never touches partitions outside its own keys.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_single_csv(df: DataFrame, folder: str) -> None:
    """Write a small result as one CSV file with a header, replacing the last one.

    Only for bounded results (a top-k report): the rows are gathered into one
    task so the folder holds a single part file.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a CSV report back with a declared schema."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(folder)


def replace_partition(df: DataFrame, table: str, column: str, value: str) -> None:
    """Replace partition ``column=value`` of ``table`` with ``df`` (without that column).

    An empty ``df`` leaves the partition empty, unlike a dynamic overwrite,
    which would keep the old rows when there is nothing to write.
    """
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{column}={value}")


def replace_partitions(
    df: DataFrame, table: str, columns: list[str], one_file_per_partition: bool = True,
    covered: list[dt.date] | None = None,
) -> None:
    """Write ``df`` partitioned by ``columns``, replacing only the partitions it holds.

    ``covered`` lists the dates a load answers for, where the table has one
    date column as its partition: those without rows in ``df`` are emptied.

    The tables written this way are aggregates (slices, slot metrics, alerts)
    whose partitions are small, so by default each partition's rows are
    brought to one task and written as one file instead of one file per input
    task.  Pass ``one_file_per_partition=False`` for large partitions.
    """
    if covered is not None:
        df = materialized(df)
        (column,) = columns
        held = {r[0] for r in df.select(column).distinct().collect()}
        for day in covered:
            if day not in held and table_exists(df.sparkSession, f"{table.rstrip('/')}/{column}={day.isoformat()}"):
                replace_partition(df.limit(0).drop(column), table, column, day.isoformat())
    if one_file_per_partition:
        df = df.repartition(*columns)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(table)
    )


def read_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table with its declared schema (partition columns included)."""
    df = spark.read.schema(schema).option("basePath", table).parquet(table)
    return df.select(*schema.fieldNames())


def table_exists(spark: SparkSession, table: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back, with its lineage cut.

    Used for intermediate tables that several branches of a plan read (a
    user-level table feeding several tests, say), so the raw logs are scanned
    once.  The data goes to the session's reliable checkpoint folder
    (``spark.checkpoint.dir``), which survives the loss of executors; when no
    such folder is configured it is written as a table under the shared
    warehouse folder instead.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    from feedscope.sources.readers import shared_root

    path = os.path.join(shared_root(spark), "feedscope", "staging", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def register_table(spark: SparkSession, name: str, table: str, schema: T.StructType, partition_by: list[str]) -> None:
    """Make a partitioned Parquet folder queryable by name in the session catalog.

    Creates the catalog entry if absent (the data stays where it is) and picks
    up partitions written by the path-based loads.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet PARTITIONED BY ({parts}) LOCATION '{table}'"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
