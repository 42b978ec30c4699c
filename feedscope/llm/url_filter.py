"""URL filtering against dated lists.

Each list entry puts a host (with its subdomains) on a list or takes it off
from a moment on.  Entries become validity intervals, and every capture is
judged by the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port and trailing dot; NULL when there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(F.regexp_replace(host, r"\.$", "")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn (host, listed, since) entries into intervals [since, until) in which the host is listed.

    ``listed`` is true where the entry adds the host and false where it
    removes it.  Of entries for one host and moment, a listing wins.  Entries
    with a NULL host, moment or flag say nothing and are left out.
    """
    moments = (
        entries.where("host IS NOT NULL AND since IS NOT NULL AND listed IS NOT NULL")
        .groupBy(F.lower("host").alias("host"), "since")
        .agg(F.max("listed").alias("listed"))
    )
    after = Window.partitionBy("host").orderBy("since")
    return moments.withColumn("until", F.lead("since").over(after)).where("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add to each capture its host, whether it was blocked when fetched, and by which entry.

    ``captures`` has url and fetched_at.  A host is blocked when it or a parent
    domain is listed; the longest such entry is named.  Captures without a host
    or time are not blocked.  Every row is returned, repeated ones too, with
    the columns it came with.

    A column of ``captures`` that is named like an added one is replaced.

    Only hosts with a listed domain go on to the intervals, each with its
    distinct times, and intervals are found by equal months instead of a range
    scan.  An empty table of captures or entries is fine.
    """
    rows = captures.select(F.struct("*").alias("capture"), host_of(captures["url"]).alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    intervals = validity_intervals(entries).withColumnRenamed("host", "entry")
    hosts = rows.select("host").where("host IS NOT NULL").distinct().select("host", F.explode(parents).alias("entry"))
    listed = hosts.join(intervals.select("entry").distinct(), "entry")
    moments = rows.select("host", "fetched_at").where("fetched_at IS NOT NULL").distinct()
    asked = moments.join(listed, "host").withColumn("month", F.trunc("fetched_at", "month"))
    last = captures.select(F.max("fetched_at")).scalar()
    months = F.sequence(
        F.trunc("since", "month"), F.trunc(F.least(F.coalesce("until", last), last), "month"), F.expr("INTERVAL 1 MONTH")
    )
    spans = intervals.where(F.col("since") <= last).select("entry", "since", "until", F.explode(months).alias("month"))
    active = (F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = (
        asked.join(spans, ["entry", "month"])
        .where(active)
        .groupBy("host", "fetched_at")
        .agg(F.max(F.struct(F.length("entry").alias("n"), "entry", "since")).alias("hit"))
    )
    added = {
        "host": F.col("host"),
        "blocked": F.col("hit").isNotNull(),
        "blocked_by": F.col("hit.entry"),
        "blocked_since": F.col("hit.since"),
    }
    kept = [F.col("capture")[c].alias(c) for c in captures.columns if c.lower() not in added]
    return rows.join(found, ["host", "fetched_at"], "left").select(*kept, *[c.alias(name) for name, c in added.items()])
