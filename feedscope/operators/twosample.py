"""Two-sample tests as distributed reductions.

Each test reduces user- or bucket-level rows to one row per comparison and
computes the statistic and p-value on that row; the samples never leave the
executors.  Sample 1 is the control, so a better treatment gives a negative t.

All tests return ``(*by, method, n_control, n_treat, statistic, df, p_value)``;
undefined results (an empty group, zero variance) are NULL.

Input rows carry a boolean ``is_control`` column and a numeric value column;
NULL values are left out of the samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.stats import normal_two_sided_p, student_t_two_sided_p
from feedscope.operators.ranks import with_counts_below

RESULT = ["method", "n_control", "n_treat", "statistic", "df", "p_value"]


def moments(df: DataFrame, by: list[str], value: str, flag: str = "is_control") -> DataFrame:
    """Per comparison: n, mean and sample variance of each sample, in one aggregation."""
    v = F.col(value).cast("double")
    c, t = F.col(flag), ~F.col(flag)
    return df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.when(c, v)).alias("n1"),
        F.avg(F.when(c, v)).alias("m1"),
        F.var_samp(F.when(c, v)).alias("v1"),
        F.count(F.when(t, v)).alias("n2"),
        F.avg(F.when(t, v)).alias("m2"),
        F.var_samp(F.when(t, v)).alias("v2"),
    )


def _finish(df: DataFrame, by: list[str], method: str, stat: Column, dof: Column, ok: Column) -> DataFrame:
    stat = F.when(ok, stat)
    dof = F.when(ok, dof)
    return df.select(
        *by,
        F.lit(method).alias("method"),
        F.col("n1").cast("long").alias("n_control"),
        F.col("n2").cast("long").alias("n_treat"),
        stat.alias("statistic"),
        dof.alias("df"),
    ).withColumn("p_value", student_t_two_sided_p(F.col("statistic"), F.col("df")))


def student_from_moments(m: DataFrame, by: list[str]) -> DataFrame:
    n1, n2, v1, v2 = (F.col(x).cast("double") for x in ("n1", "n2", "v1", "v2"))
    dof = n1 + n2 - 2
    s2 = ((n1 - 1) * v1 + (n2 - 1) * v2) / dof
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2) & (s2 > 0)
    stat = (F.col("m1") - F.col("m2")) / F.sqrt(s2 * (1 / n1 + 1 / n2))
    return _finish(m, by, "student", stat, dof, ok)


def welch_from_moments(m: DataFrame, by: list[str]) -> DataFrame:
    n1, n2, v1, v2 = (F.col(x).cast("double") for x in ("n1", "n2", "v1", "v2"))
    a, b = v1 / n1, v2 / n2
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ((a + b) > 0)
    stat = (F.col("m1") - F.col("m2")) / F.sqrt(a + b)
    dof = (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n2 - 1))
    return _finish(m, by, "welch", stat, dof, ok)


def student_t_test(df: DataFrame, by: list[str], value: str, flag: str = "is_control") -> DataFrame:
    """Pooled-variance two-sample t-test, two-sided."""
    return student_from_moments(moments(df, by, value, flag), by)


def welch_t_test(df: DataFrame, by: list[str], value: str, flag: str = "is_control") -> DataFrame:
    """Unequal-variance (Welch) two-sample t-test, two-sided."""
    return welch_from_moments(moments(df, by, value, flag), by)


def mann_whitney_u(df: DataFrame, by: list[str], value: str, flag: str = "is_control") -> DataFrame:
    """Two-sided Mann-Whitney U test with tie and continuity corrections.

    U counts (control, treatment) pairs with the control value greater, plus
    half the tied pairs.  Rows collapse to counts per distinct value first,
    and the count of smaller treatment values comes from the distributed
    range-offset ranking, so no group is sorted in a single task.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, F.col(value).cast("double").alias("_v"))
        .agg(
            F.count_if(F.col(flag)).cast("long").alias("c1"),
            F.count_if(~F.col(flag)).cast("long").alias("c2"),
        )
    )
    return mann_whitney_from_counts(with_counts_below(counts, by, "_v", ["c2"]), by)


def mann_whitney_from_counts(ranked: DataFrame, by: list[str]) -> DataFrame:
    """The test from one row per distinct value: its counts c1 and c2, and c2_below of the smaller values."""
    c1, c2, below = (F.col(x).cast("double") for x in ("c1", "c2", "c2_below"))
    tie = c1 + c2
    agg = ranked.groupBy(*by).agg(
        F.sum(c1 * (below + c2 / 2.0)).alias("u"),
        F.sum(tie * tie * tie - tie).alias("ties"),
        F.sum("c1").alias("n1"),
        F.sum("c2").alias("n2"),
    )
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    sigma = F.sqrt(n1 * n2 / 12.0 * (n + 1 - F.col("ties") / (n * (n - 1))))
    ok = (F.col("n1") > 0) & (F.col("n2") > 0) & (sigma > 0)
    z = (F.abs(F.col("u") - n1 * n2 / 2.0) - 0.5) / sigma
    return agg.select(
        *by,
        F.lit("mann_whitney").alias("method"),
        F.col("n1").cast("long").alias("n_control"),
        F.col("n2").cast("long").alias("n_treat"),
        F.when(F.col("n1") + F.col("n2") > 0, F.col("u")).alias("statistic"),
        F.lit(None).cast("double").alias("df"),
        F.when(ok, normal_two_sided_p(z)).alias("p_value"),
    )


METHODS = {
    "student": student_t_test,
    "welch": welch_t_test,
    "mann_whitney": mann_whitney_u,
}


def two_sample_test(
    df: DataFrame, value: str, by: list[str] | None = None, method: str = "mann_whitney", flag: str = "is_control"
) -> DataFrame:
    """Run the two-sample test named ``method`` on ``value``, control (``flag`` true) first.

    Every method returns the same columns, so callers can switch tests
    without changing what they do with the result.
    """
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; expected one of {sorted(METHODS)}")
    return METHODS[method](df, by or [], value, flag)
