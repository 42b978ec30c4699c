"""Distribution summaries: equal-width histograms and normal Q-Q plots, as data.

Only bounded tables are gathered: the histogram range is one row, and the bin
grid has groups x bins rows.  Q-Q positions come from the distributed
range-offset ranking, so a large group is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.stats import normal_quantile
from feedscope.operators.ranks import attach, with_counts_below
from feedscope.sources.sinks import materialized


#: Positions of one value are made in runs of at most this many.
TIES_AT_ONCE = 10_000


def shared_histogram(df: DataFrame, group: str, value: str, bins: int, count_name: str = "count") -> DataFrame:
    """Counts per group on ``bins`` equal-width bins shared by all groups.

    The range is the min and max over all groups; the maximum falls in the
    last bin.  If every value is equal, each group has the single bin 0 with
    lower = upper = that value.  Empty bins are kept with count 0.
    """
    vals = materialized(df.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("_v")))
    # The range is two numbers over all groups: scalar subqueries.
    lo, hi = vals.agg(F.min("_v")).scalar(), vals.agg(F.max("_v")).scalar()
    spread = hi > lo
    width = (hi - lo) / bins
    binned = vals.select(
        group,
        F.when(spread, F.least(F.floor((F.col("_v") - lo) / width), F.lit(bins - 1))).otherwise(F.lit(0)).cast("int").alias("bin"),
    )
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias(count_name))
    grid = vals.select(group).distinct().select(
        group, F.explode(F.sequence(F.lit(0), F.when(spread, F.lit(bins - 1)).otherwise(F.lit(0)))).alias("bin")
    )
    lower = lo + F.col("bin") * width
    upper = F.when(spread, lower + width).otherwise(lo)
    return grid.join(counts, [group, "bin"], "left").select(
        group, "bin", lower.alias("lower"), upper.alias("upper"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
    )


def fixed_histogram(df: DataFrame, value: str, lo: float, hi: float, bins: int, count_name: str) -> DataFrame:
    """Counts of non-NULL values on ``bins`` equal bins of [lo, hi]; hi falls in the last bin.

    Every bin appears, even when empty, and ``df`` is read once.
    """
    v = F.col(value).cast("double")
    binned = df.where(F.col(value).isNotNull()).select(
        F.least(F.greatest(F.floor((v - lo) * bins / (hi - lo)), F.lit(0)), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("_n"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * (hi - lo) / bins).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * (hi - lo) / bins).alias("upper"),
        F.coalesce("_n", F.lit(0)).cast("long").alias(count_name),
    )


def qq_points(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Normal Q-Q points: the i-th smallest value against the normal quantile of m_i.

    Positions follow Filliben: m_n = 0.5^(1/n), m_1 = 1 - m_n, otherwise
    m_i = (i - 0.3175) / (n + 0.365).  Returns (*by, position, theoretical, value).
    """
    counts = materialized(
        df.where(F.col(value).isNotNull())
        .groupBy(*by, F.col(value).cast("double").alias("value"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    ranked = with_counts_below(counts, by, "value", ["c"], materialize=False)
    sizes = counts.groupBy(*by).agg(F.sum("c").alias("n"))
    # one row per group: a small table
    runs = attach(ranked, sizes, by).select(
        "*", F.explode(F.sequence(F.col("c_below") + 1, F.col("c_below") + F.col("c"), F.lit(TIES_AT_ONCE).cast("long"))).alias("start")
    )
    # A value that most rows share is spread over several tasks.
    end = F.least(F.col("start") + TIES_AT_ONCE - 1, F.col("c_below") + F.col("c"))
    pos = runs.repartition(*by, "start").select(*by, "value", "n", F.explode(F.sequence("start", end)).alias("position"))
    n, i = F.col("n").cast("double"), F.col("position").cast("double")
    mn = F.pow(F.lit(0.5), 1.0 / n)
    m = (
        F.when(F.col("position") == F.col("n"), mn)
        .when(F.col("position") == 1, 1.0 - mn)
        .otherwise((i - 0.3175) / (n + 0.365))
    )
    return pos.select(
        *by, F.col("position").cast("int").alias("position"), normal_quantile(m).alias("theoretical"), "value"
    )


def qq_fit(points: DataFrame, by: list[str]) -> DataFrame:
    """Least-squares line of value on quantile and their Pearson r, per group."""
    ok = (F.count(F.lit(1)) >= 2) & (F.stddev_pop("value") > 0)
    return points.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(ok, F.regr_slope("value", "theoretical")).alias("slope"),
        F.when(ok, F.regr_intercept("value", "theoretical")).alias("intercept"),
        F.when(ok, F.corr("value", "theoretical")).alias("r"),
    )
