"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.sources.readers import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()


def documents_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels table: doc_id, quality, toxic."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's reliable checkpoint folder.

    ``spark.checkpoint.dir`` must name storage that all executors share.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_of(df: DataFrame) -> Column:
    """The text column, NULL read as empty."""
    return F.coalesce(df["text"], F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, UPPER, LOWER)


def numbered(df: DataFrame, key: str, part: str, out: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in no fixed order.

    ``part`` is a stored column saying which input partition made the row.
    Rows are numbered inside each (key, part), and the parts' totals give the
    offsets, so a key that holds most rows is still numbered by many tasks.
    """
    totals = df.groupBy(key, part).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(key, part).orderBy(part)
    return (
        df.withColumn("_at", F.row_number().over(inside) - 1)
        .join(offsets, [key, part])
        .withColumn(out, F.col("_before") + F.col("_at"))
        .drop("_before", "_at", part)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int | None = None) -> DataFrame:
    """Texts with a 0/1 label for training: (doc_id, text, label), at most ``rows`` labelled ids if given.

    Ids are taken in hash order from those outside the held-out fold.  An id
    with several labels counts with the largest.
    """
    ids = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .where(fold(F.col("doc_id"), folds) != held_out)
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("label"))
    )
    if rows is not None:
        ids = F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", text_of(docs).alias("text")).join(ids, "doc_id")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from its id alone; a NULL id hashes as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
