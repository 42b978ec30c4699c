"""Experiment analysis of feed CTR: A/A checks, A/B tests and linearization.

Experiments are read from the register (``experiment_plan``): groups, period,
bucket count, resampling size and significance level.  A plan row is a
configuration record, so it is read on the driver and its dates become
literals that prune the feed scan.

Units are users: per (exp_group, user_id) the likes, views and CTR over the
period.  A user whose rows carry two groups counts once in each.  A user
without views has a NULL CTR and is left out of CTR samples, but is kept in
linearized likes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.columns import count_likes, count_views, ctr, event_date, on_dates, ratio
from feedscope.functions.hashing import hash_bucket
from feedscope.operators import twosample as TS
from feedscope.operators.distributions import fixed_histogram, qq_fit, qq_points, shared_histogram
from feedscope.operators.resample import resampled_t_tests
from feedscope.sources.readers import feed_at, new_output_dir, plan_at
from feedscope.sources.sinks import materialized

# Seed of the A/A resampling draws: the same seed gives the same trials.
AA_SEED = 20250409


def plan_rows(plan: DataFrame, kind: str | None = None, experiment_id: int | None = None) -> list[Row]:
    """Plan records of a kind or id, in experiment_id order (one row per experiment)."""
    q = plan
    if kind is not None:
        q = q.where(F.col("kind") == kind)
    if experiment_id is not None:
        q = q.where(F.col("experiment_id") == experiment_id)
    rows = q.orderBy("experiment_id").collect()
    if not rows:
        raise ValueError(f"no experiment of kind={kind!r} id={experiment_id!r}")
    return rows


def one_plan(plan: DataFrame, kind: str, experiment_id: int | None = None) -> Row:
    """The experiment of a kind; where the register holds several, its id must be given."""
    rows = plan_rows(plan, kind, experiment_id)
    if len(rows) > 1:
        raise ValueError(f"{len(rows)} experiments of kind={kind!r}: give an experiment_id")
    return rows[0]


def user_ctr(feed: DataFrame, groups: list[int], first: dt.date, last: dt.date) -> DataFrame:
    """exp_group, user_id, likes, views, ctr for feed rows of ``groups`` dated first..last."""
    return (
        feed.where(on_dates("ts", first, last) & F.col("exp_group").isin(*groups))
        .groupBy("exp_group", "user_id")
        .agg(count_likes().alias("likes"), count_views().alias("views"))
        .withColumn("ctr", ctr())
    )


def plan_user_ctr(feed: DataFrame, p: Row) -> DataFrame:
    return user_ctr(feed, [p.control_group, p.treatment_group], p.date_from, p.date_to).select(
        "exp_group", "user_id", "likes", "views", "ctr"
    )


def flagged(df: DataFrame, control: int) -> DataFrame:
    return df.withColumn("is_control", F.col("exp_group") == F.lit(control))


def with_buckets(users: DataFrame, num_buckets: int) -> DataFrame:
    return users.withColumn("bucket_id", hash_bucket("user_id", num_buckets))


def bucket_medians(users_with_buckets: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Median of non-NULL user CTR per (exp_group, bucket); not a pooled ratio."""
    by = by or []
    return users_with_buckets.groupBy(*by, "exp_group", "bucket_id").agg(F.median("ctr").alias("ctr"))


# ------------------------------------------------------------ A/B test


def hash_buckets(feed: DataFrame, plan: DataFrame, experiment_id: int | None = None) -> DataFrame:
    p = one_plan(plan, "ab", experiment_id)
    return with_buckets(plan_user_ctr(feed, p), p.num_buckets).select(
        "exp_group", "user_id", "bucket_id", "likes", "views", "ctr"
    )


def bucket_median_ctr(feed: DataFrame, plan: DataFrame, experiment_id: int | None = None) -> DataFrame:
    return bucket_medians(hash_buckets(feed, plan, experiment_id))


def welch_t_test(feed: DataFrame, plan: DataFrame, experiment_id: int | None = None) -> DataFrame:
    p = one_plan(plan, "ab", experiment_id)
    return TS.welch_t_test(flagged(plan_user_ctr(feed, p), p.control_group), [], "ctr").select(*TS.RESULT)


def mann_whitney_u(feed: DataFrame, plan: DataFrame, experiment_id: int | None = None) -> DataFrame:
    p = one_plan(plan, "ab", experiment_id)
    return TS.mann_whitney_u(flagged(plan_user_ctr(feed, p), p.control_group), [], "ctr").select(*TS.RESULT)


def ab_test_report(feed: DataFrame, plan: DataFrame, experiment_id: int | None = None) -> DataFrame:
    """Mann-Whitney and Welch on user CTR and on bucket median CTR: four rows."""
    p = one_plan(plan, "ab", experiment_id)
    users = materialized(with_buckets(plan_user_ctr(feed, p), p.num_buckets))
    buckets = bucket_medians(users)
    levels = users.select(F.lit("user").alias("level"), "exp_group", "ctr").unionByName(
        buckets.select(F.lit("bucket").alias("level"), "exp_group", "ctr")
    )
    levels = flagged(levels, p.control_group)
    return TS.welch_t_test(levels, ["level"], "ctr").unionByName(TS.mann_whitney_u(levels, ["level"], "ctr")).select(
        "level", *TS.RESULT
    )


SLICE_DIMENSIONS = ["os", "source"]


def ab_test_by_slice(
    feed: DataFrame, plan: DataFrame, experiment_id: int | None = None, dimensions: list[str] = SLICE_DIMENSIONS
) -> DataFrame:
    """Welch and Mann-Whitney on user CTR within each value of each dimension.

    A user is placed in the slice of the attribute on their latest row of the
    period, so each user counts once per dimension.  Shows whether an effect
    is carried by one platform or traffic source.
    """
    p = one_plan(plan, "ab", experiment_id)
    rows = feed.where(
        on_dates("ts", p.date_from, p.date_to) & F.col("exp_group").isin(p.control_group, p.treatment_group)
    )
    users = (
        rows.groupBy("exp_group", "user_id")
        .agg(
            count_likes().alias("likes"),
            count_views().alias("views"),
            F.max(F.struct("ts", *[F.col(d).cast("string").alias(d) for d in dimensions])).alias("a"),
        )
        .withColumn("ctr", ctr())
        .select("exp_group", "user_id", "ctr", *[F.col(f"a.{d}").alias(d) for d in dimensions])
    )
    long = flagged(
        materialized(users.unpivot(["exp_group", "user_id", "ctr"], dimensions, "dimension", "dimension_value")),
        p.control_group,
    )
    keys = ["dimension", "dimension_value"]
    return TS.welch_t_test(long, keys, "ctr").unionByName(TS.mann_whitney_u(long, keys, "ctr")).select(
        *keys, *TS.RESULT
    )


def pre_period_comparison(
    feed: DataFrame, plan: DataFrame, experiment_id: int | None = None, shift_days: int = 7
) -> DataFrame:
    """User and bucket CTR summaries per group in the experiment period and the week before.

    One scan covers both periods; each row is labelled with its period.
    """
    p = one_plan(plan, "ab", experiment_id)
    shift = dt.timedelta(days=shift_days)
    pre_first, pre_last = p.date_from - shift, p.date_to - shift
    d = event_date("ts")
    period = (
        F.when(d.between(F.lit(p.date_from), F.lit(p.date_to)), F.lit("experiment"))
        .when(d.between(F.lit(pre_first), F.lit(pre_last)), F.lit("pre"))
    )
    rows = feed.where(
        (on_dates("ts", p.date_from, p.date_to) | on_dates("ts", pre_first, pre_last))
        & F.col("exp_group").isin(p.control_group, p.treatment_group)
    ).withColumn("period", period)
    users = (
        rows.groupBy("period", "exp_group", "user_id")
        .agg(count_likes().alias("likes"), count_views().alias("views"))
        .withColumn("ctr", ctr())
    )
    users = materialized(with_buckets(users, p.num_buckets))
    buckets = bucket_medians(users, ["period"])
    units = users.select("period", "exp_group", F.lit("user").alias("level"), "ctr").unionByName(
        buckets.select("period", "exp_group", F.lit("bucket").alias("level"), "ctr")
    )
    return units.where(F.col("ctr").isNotNull()).groupBy("period", "exp_group", "level").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.avg("ctr").alias("mean_ctr"),
        F.median("ctr").alias("median_ctr"),
    )


def metric_histogram(feed: DataFrame, plan: DataFrame, experiment_id: int | None = None, bins: int = 30) -> DataFrame:
    p = one_plan(plan, "ab", experiment_id)
    return shared_histogram(plan_user_ctr(feed, p), "exp_group", "ctr", bins, "users")


# ------------------------------------------------------------ A/A test


def student_t_test(feed: DataFrame, plan: DataFrame, experiment_id: int | None = None) -> DataFrame:
    p = one_plan(plan, "aa", experiment_id)
    return TS.student_t_test(flagged(plan_user_ctr(feed, p), p.control_group), [], "ctr").select(*TS.RESULT)


@dataclass
class AAResult:
    pvalues: DataFrame
    fpr: DataFrame
    histogram: DataFrame


def aa_resample(
    spark: SparkSession, feed: DataFrame, plan: DataFrame, experiment_id: int | None = None, seed: int = AA_SEED
) -> AAResult:
    """Resampled A/A t-tests, the share significant at alpha, and the p-value histogram."""
    p = one_plan(plan, "aa", experiment_id)
    users = flagged(plan_user_ctr(feed, p), p.control_group)
    tests = resampled_t_tests(spark, users, "ctr", p.sample_size, p.num_trials, seed=seed)
    pvalues = tests.select(F.lit(p.experiment_id).cast("long").alias("experiment_id"), "trial", *TS.RESULT)
    fpr = pvalues.agg(F.count(F.lit(1)).alias("trials"), F.count_if(F.col("p_value") <= p.alpha).alias("hits")).select(
        F.lit(p.experiment_id).cast("long").alias("experiment_id"),
        F.col("trials").cast("long").alias("trials"),
        (ratio("hits", "trials") * 100.0).alias("fpr_pct"),
    )
    hist = fixed_histogram(pvalues, "p_value", 0.0, 1.0, 10, "trials").select(
        F.col("bin").cast("int").alias("bin"), "lower", "upper", "trials"
    )
    return AAResult(pvalues=pvalues, fpr=fpr, histogram=hist)


# ------------------------------------------------------- linearization


def linearization_days(feed: DataFrame, plan: DataFrame, experiment_id: int | None = None, days_before: int = 0) -> DataFrame:
    """Likes and views by user and day ``d`` of each linearization plan, from ``days_before`` its first date on.

    All plans, or only ``experiment_id``, are served by one scan.  Rows are
    summed up by user and day first, so that plans which share a group do not
    copy its events; the user-days are then matched to plans through a
    broadcast of the (bounded) plan register's group memberships.
    """
    plans = plan_rows(plan, "linearization", experiment_id)
    members = plan.where((F.col("kind") == "linearization") & F.col("experiment_id").isin([p.experiment_id for p in plans])).select(
        "experiment_id", "date_from", "date_to",
        F.inline(F.array(
            F.struct(F.col("control_group").alias("exp_group"), F.lit(True).alias("is_control")),
            F.struct(F.col("treatment_group").alias("exp_group"), F.lit(False).alias("is_control")),
        )),
    )
    groups = sorted({g for p in plans for g in (p.control_group, p.treatment_group)})
    span = on_dates("ts", min(p.date_from for p in plans) - dt.timedelta(days=days_before), max(p.date_to for p in plans))
    days = feed.where(span & F.col("exp_group").isin(*groups)).groupBy("exp_group", "user_id", event_date("ts").alias("d")).agg(
        count_likes().alias("likes"), count_views().alias("views")
    )
    return days.join(F.broadcast(members), "exp_group").where(F.col("d").between(F.date_sub("date_from", days_before), F.col("date_to")))


def linearization_users(feed: DataFrame, plan: DataFrame, experiment_id: int | None = None) -> DataFrame:
    """Per linearization plan: its users with likes, views, ctr, role and linearized likes."""
    matched = linearization_days(feed, plan, experiment_id)
    users = materialized(
        matched.groupBy("experiment_id", "exp_group", "is_control", "user_id")
        .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
        .withColumn("ctr", ctr())
    )
    control = users.where("is_control").groupBy("experiment_id").agg(
        F.sum("likes").alias("c_likes"), F.sum("views").alias("c_views")
    ).withColumn("control_ctr", ratio("c_likes", "c_views"))
    # one row per experiment
    return users.join(F.broadcast(control.select("experiment_id", "control_ctr")), "experiment_id").withColumn(
        "linearized_likes", F.col("likes") - F.col("control_ctr") * F.col("views")
    )


def pooled_ctr(feed: DataFrame, plan: DataFrame) -> DataFrame:
    users = linearization_users(feed, plan)
    return users.where("is_control").groupBy("experiment_id", F.col("exp_group").alias("control_group")).agg(
        F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views")
    ).withColumn("control_ctr", ratio("likes", "views"))


def linearized_likes(feed: DataFrame, plan: DataFrame) -> DataFrame:
    return linearization_users(feed, plan).select(
        "experiment_id", "exp_group", "user_id", "likes", "views", "linearized_likes"
    )


def _metric_long(users: DataFrame) -> DataFrame:
    return users.select(
        "experiment_id", "exp_group", "is_control", "user_id", F.col("ctr").cast("double"),
        F.col("linearized_likes").cast("double"),
    ).unpivot(["experiment_id", "exp_group", "is_control", "user_id"], ["ctr", "linearized_likes"], "metric", "value")


def linearization_report(
    spark: SparkSession, feed: DataFrame, plan: DataFrame, folder: str, experiment_id: int | None = None
) -> DataFrame:
    """Welch tests on user CTR and on linearized likes, per linearization plan or only ``experiment_id``.

    The normal Q-Q points of both metrics and their fits are written to
    ``qq_points`` and ``qq_fits`` under ``folder``.
    """
    long = _metric_long(linearization_users(feed, plan, experiment_id))
    series = ["experiment_id", "exp_group", "metric"]
    qq_points(long, series, "value").write.mode("overwrite").parquet(f"{folder}/qq_points")
    qq_fit(spark.read.parquet(f"{folder}/qq_points"), series).write.mode("overwrite").parquet(f"{folder}/qq_fits")
    return TS.welch_t_test(long, ["experiment_id", "metric"], "value").select(
        "experiment_id", "metric", "n_control", "n_treat", "statistic", "df", "p_value"
    )


def qq_points_of(feed: DataFrame, plan: DataFrame, experiment_id: int = 3) -> DataFrame:
    long = _metric_long(linearization_users(feed, plan, experiment_id))
    return qq_points(long, ["exp_group", "metric"], "value")


def qq_fit_of(feed: DataFrame, plan: DataFrame, experiment_id: int = 3) -> DataFrame:
    return qq_fit(qq_points_of(feed, plan, experiment_id), ["exp_group", "metric"])


# ---------------------------------------------------------------- runners


def run_user_ctr(spark: SparkSession, data_dir: str, experiment_id: int | None = None) -> DataFrame:
    return plan_user_ctr(feed_at(spark, data_dir), one_plan(plan_at(spark, data_dir), "ab", experiment_id))


def run_hash_buckets(spark: SparkSession, data_dir: str, experiment_id: int | None = None) -> DataFrame:
    return hash_buckets(feed_at(spark, data_dir), plan_at(spark, data_dir), experiment_id)


def run_bucket_median_ctr(spark: SparkSession, data_dir: str, experiment_id: int | None = None) -> DataFrame:
    return bucket_median_ctr(feed_at(spark, data_dir), plan_at(spark, data_dir), experiment_id)


def run_pre_period_comparison(spark: SparkSession, data_dir: str, experiment_id: int | None = None) -> DataFrame:
    return pre_period_comparison(feed_at(spark, data_dir), plan_at(spark, data_dir), experiment_id)


def run_student_t_test(spark: SparkSession, data_dir: str, experiment_id: int | None = None) -> DataFrame:
    return student_t_test(feed_at(spark, data_dir), plan_at(spark, data_dir), experiment_id)


def run_welch_t_test(spark: SparkSession, data_dir: str, experiment_id: int | None = None) -> DataFrame:
    return welch_t_test(feed_at(spark, data_dir), plan_at(spark, data_dir), experiment_id)


def run_mann_whitney_u(spark: SparkSession, data_dir: str, experiment_id: int | None = None) -> DataFrame:
    return mann_whitney_u(feed_at(spark, data_dir), plan_at(spark, data_dir), experiment_id)


def run_ab_test_report(spark: SparkSession, data_dir: str, experiment_id: int | None = None) -> DataFrame:
    return ab_test_report(feed_at(spark, data_dir), plan_at(spark, data_dir), experiment_id)


def run_ab_test_by_slice(spark: SparkSession, data_dir: str, experiment_id: int | None = None) -> DataFrame:
    return ab_test_by_slice(feed_at(spark, data_dir), plan_at(spark, data_dir), experiment_id)


def run_metric_histogram(spark: SparkSession, data_dir: str, experiment_id: int | None = None) -> DataFrame:
    return metric_histogram(feed_at(spark, data_dir), plan_at(spark, data_dir), experiment_id)


def run_aa_resample_pvalues(spark: SparkSession, data_dir: str, experiment_id: int | None = None) -> DataFrame:
    return aa_resample(spark, feed_at(spark, data_dir), plan_at(spark, data_dir), experiment_id).pvalues


def run_aa_false_positive_rate(spark: SparkSession, data_dir: str, experiment_id: int | None = None) -> DataFrame:
    return aa_resample(spark, feed_at(spark, data_dir), plan_at(spark, data_dir), experiment_id).fpr


def run_pvalue_histogram(spark: SparkSession, data_dir: str, experiment_id: int | None = None) -> DataFrame:
    return aa_resample(spark, feed_at(spark, data_dir), plan_at(spark, data_dir), experiment_id).histogram


def run_aa_test_report(spark: SparkSession, data_dir: str, experiment_id: int | None = None) -> DataFrame:
    return aa_resample(spark, feed_at(spark, data_dir), plan_at(spark, data_dir), experiment_id).fpr


def run_pooled_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled_ctr(feed_at(spark, data_dir), plan_at(spark, data_dir))


def run_linearized_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return linearized_likes(feed_at(spark, data_dir), plan_at(spark, data_dir))


def run_linearization_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_output_dir(spark, "linearization")
    return linearization_report(spark, feed_at(spark, data_dir), plan_at(spark, data_dir), folder)


def run_qq_points(spark: SparkSession, data_dir: str, experiment_id: int = 3) -> DataFrame:
    return qq_points_of(feed_at(spark, data_dir), plan_at(spark, data_dir), experiment_id)


def run_qq_fit(spark: SparkSession, data_dir: str, experiment_id: int = 3) -> DataFrame:
    return qq_fit_of(feed_at(spark, data_dir), plan_at(spark, data_dir), experiment_id)


# ------------------------------------------------- reference SQL (DuckDB)

_USERS_SQL = """
WITH p AS (SELECT * FROM experiment_plan WHERE kind = '{kind}'),
     u AS (SELECT f.exp_group, f.user_id,
                  CAST(count_if(f.action = 'like') AS BIGINT) AS likes,
                  CAST(count_if(f.action = 'view') AS BIGINT) AS views,
                  count_if(f.action = 'like') / nullif(count_if(f.action = 'view'), 0) AS ctr,
                  any_value(f.exp_group = p.control_group) AS is_control
           FROM feed_actions f, p
           WHERE CAST(f.ts AS DATE) BETWEEN p.date_from AND p.date_to
             AND f.exp_group IN (p.control_group, p.treatment_group)
           GROUP BY f.exp_group, f.user_id)
"""

USER_CTR_SQL = _USERS_SQL.format(kind="ab") + "SELECT exp_group, user_id, likes, views, ctr FROM u"

_MOMENTS = """
, m AS (SELECT count(ctr) FILTER (WHERE is_control) AS n1, avg(ctr) FILTER (WHERE is_control) AS m1,
               var_samp(ctr) FILTER (WHERE is_control) AS v1,
               count(ctr) FILTER (WHERE NOT is_control) AS n2, avg(ctr) FILTER (WHERE NOT is_control) AS m2,
               var_samp(ctr) FILTER (WHERE NOT is_control) AS v2 FROM u)
"""

STUDENT_T_STATISTIC_SQL = _USERS_SQL.format(kind="aa") + _MOMENTS + """
SELECT 'student' AS method, CAST(n1 AS BIGINT) AS n_control, CAST(n2 AS BIGINT) AS n_treat,
       (m1 - m2) / sqrt(((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2) * (1.0 / n1 + 1.0 / n2)) AS statistic,
       CAST(n1 + n2 - 2 AS DOUBLE) AS df
FROM m
"""

WELCH_T_STATISTIC_SQL = _USERS_SQL.format(kind="ab") + _MOMENTS + """
SELECT 'welch' AS method, CAST(n1 AS BIGINT) AS n_control, CAST(n2 AS BIGINT) AS n_treat,
       (m1 - m2) / sqrt(v1 / n1 + v2 / n2) AS statistic,
       power(v1 / n1 + v2 / n2, 2) / (power(v1 / n1, 2) / (n1 - 1) + power(v2 / n2, 2) / (n2 - 1)) AS df
FROM m
"""

MANN_WHITNEY_STATISTIC_SQL = _USERS_SQL.format(kind="ab") + """
, c AS (SELECT a.ctr AS x, b.ctr AS y FROM u a JOIN u b ON a.is_control AND NOT b.is_control
        WHERE a.ctr IS NOT NULL AND b.ctr IS NOT NULL)
SELECT 'mann_whitney' AS method,
       (SELECT CAST(count(ctr) AS BIGINT) FROM u WHERE is_control) AS n_control,
       (SELECT CAST(count(ctr) AS BIGINT) FROM u WHERE NOT is_control) AS n_treat,
       sum(CASE WHEN x > y THEN 1.0 WHEN x = y THEN 0.5 ELSE 0 END) AS statistic
FROM c
"""

POOLED_CTR_SQL = """
SELECT p.experiment_id, p.control_group,
       CAST(count_if(f.action = 'like') AS BIGINT) AS likes,
       CAST(count_if(f.action = 'view') AS BIGINT) AS views,
       count_if(f.action = 'like') / nullif(count_if(f.action = 'view'), 0) AS control_ctr
FROM experiment_plan p JOIN feed_actions f
  ON f.exp_group = p.control_group AND CAST(f.ts AS DATE) BETWEEN p.date_from AND p.date_to
WHERE p.kind = 'linearization'
GROUP BY p.experiment_id, p.control_group
"""

LINEARIZED_LIKES_SQL = """
WITH p AS (SELECT * FROM experiment_plan WHERE kind = 'linearization'),
     u AS (SELECT p.experiment_id, f.exp_group, f.user_id, f.exp_group = p.control_group AS is_control,
                  CAST(count_if(f.action = 'like') AS BIGINT) AS likes,
                  CAST(count_if(f.action = 'view') AS BIGINT) AS views
           FROM p JOIN feed_actions f
             ON f.exp_group IN (p.control_group, p.treatment_group)
            AND CAST(f.ts AS DATE) BETWEEN p.date_from AND p.date_to
           GROUP BY ALL),
     c AS (SELECT experiment_id, sum(likes) / nullif(sum(views), 0) AS control_ctr FROM u WHERE is_control GROUP BY 1)
SELECT u.experiment_id, exp_group, user_id, likes, views, likes - control_ctr * views AS linearized_likes
FROM u JOIN c USING (experiment_id)
"""

METRIC_HISTOGRAM_SQL = _USERS_SQL.format(kind="ab") + """
, r AS (SELECT min(ctr) AS lo, max(ctr) AS hi FROM u),
  g AS (SELECT DISTINCT exp_group FROM u WHERE ctr IS NOT NULL),
  b AS (SELECT exp_group, CAST(least(floor((ctr - lo) / ((hi - lo) / 30)), 29) AS INTEGER) AS bin
        FROM u, r WHERE ctr IS NOT NULL),
  grid AS (SELECT exp_group, CAST(range AS INTEGER) AS bin FROM g, range(30))
SELECT grid.exp_group, grid.bin, lo + grid.bin * (hi - lo) / 30 AS lower, lo + grid.bin * (hi - lo) / 30 + (hi - lo) / 30 AS upper,
       CAST(count(b.bin) AS BIGINT) AS users
FROM grid CROSS JOIN r LEFT JOIN b ON grid.exp_group = b.exp_group AND grid.bin = b.bin
GROUP BY grid.exp_group, grid.bin, lo, hi
"""


# XXH64 (seed 0) of an id's 8 little-endian bytes, in DuckDB SQL, for the
# bucket queries' reference SQL.  DuckDB has no XXH64, so the hash is spelled
# out in 128-bit integer arithmetic modulo 2^64.
# The five XXH64 primes, PRIME64_1 to PRIME64_5, as published with the algorithm:
XXH64_PRIMES = [11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261]

_M = "CAST('18446744073709551616' AS HUGEINT)"
_W = "CAST(4294967296 AS HUGEINT)"


def _mul(a: str, b: int) -> str:
    lo, hi = b % 4294967296, b // 4294967296
    return f"(((({a}) % {_W}) * {lo} + (((({a}) // {_W}) * {lo} + (({a}) % {_W}) * {hi}) % {_W}) * {_W}) % {_M})"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) * CAST({2 ** r} AS HUGEINT)) % {_M}) + (({x}) // CAST({2 ** (64 - r)} AS HUGEINT)))"


def _xxh64_ctes(source: str, id_col: str) -> tuple[str, str]:
    """CTEs adding column ``x`` = XXH64(seed 0) of ``id_col`` to ``source``; returns (ctes, last cte)."""
    p1, p2, p3, p4, p5 = XXH64_PRIMES
    steps = [
        _mul(f"((CAST({id_col} AS HUGEINT) + {_M}) % {_M})", p2),
        _rotl("x", 31),
        _mul("x", p1),
        f"xor(x, CAST({(p5 + 8) % 2 ** 64} AS HUGEINT))",
        _rotl("x", 27),
        f"({_mul('x', p1)} + {p4}) % {_M}",
        f"xor(x, x // CAST({2 ** 33} AS HUGEINT))",
        _mul("x", p2),
        f"xor(x, x // CAST({2 ** 29} AS HUGEINT))",
        _mul("x", p3),
        f"xor(x, x // CAST({2 ** 32} AS HUGEINT))",
    ]
    ctes = [f"h0 AS (SELECT *, {steps[0]} AS x FROM {source})"]
    for i, e in enumerate(steps[1:], start=1):
        ctes.append(f"h{i} AS (SELECT * REPLACE ({e} AS x) FROM h{i - 1})")
    return ",\n".join(ctes), f"h{len(steps) - 1}"


_HASH_CTES, _HASH_LAST = _xxh64_ctes("u", "user_id")

HASH_BUCKETS_SQL = _USERS_SQL.format(kind="ab") + ", " + _HASH_CTES + f"""
SELECT exp_group, user_id,
       CAST(x % (SELECT num_buckets FROM experiment_plan WHERE kind = 'ab') AS INTEGER) AS bucket_id,
       likes, views, ctr
FROM {_HASH_LAST}
"""

BUCKET_MEDIAN_CTR_SQL = _USERS_SQL.format(kind="ab") + ", " + _HASH_CTES + f"""
SELECT exp_group, CAST(x % (SELECT num_buckets FROM experiment_plan WHERE kind = 'ab') AS INTEGER) AS bucket_id,
       median(ctr) AS ctr
FROM {_HASH_LAST} GROUP BY 1, 2
"""

_PRE_CTES, _PRE_LAST = _xxh64_ctes("pu", "user_id")

PRE_PERIOD_COMPARISON_SQL = """
WITH p AS (SELECT * FROM experiment_plan WHERE kind = 'ab'),
     r AS (SELECT f.*, CASE WHEN CAST(f.ts AS DATE) BETWEEN p.date_from AND p.date_to THEN 'experiment'
                            ELSE 'pre' END AS period
           FROM feed_actions f, p
           WHERE f.exp_group IN (p.control_group, p.treatment_group)
             AND (CAST(f.ts AS DATE) BETWEEN p.date_from AND p.date_to
                  OR CAST(f.ts AS DATE) BETWEEN p.date_from - 7 AND p.date_to - 7)),
     pu AS (SELECT period, exp_group, user_id,
                   count_if(action = 'like') / nullif(count_if(action = 'view'), 0) AS ctr
            FROM r GROUP BY ALL), """ + _PRE_CTES + f""",
     b AS (SELECT period, exp_group, x % (SELECT num_buckets FROM p) AS bucket_id, median(ctr) AS ctr
           FROM {_PRE_LAST} GROUP BY ALL),
     units AS (SELECT period, exp_group, 'user' AS level, ctr FROM pu
               UNION ALL SELECT period, exp_group, 'bucket', ctr FROM b)
SELECT period, exp_group, level, CAST(count(*) AS BIGINT) AS n_units, avg(ctr) AS mean_ctr, median(ctr) AS median_ctr
FROM units WHERE ctr IS NOT NULL GROUP BY ALL
"""


# Two-sample tests in DuckDB SQL.  DuckDB has lgamma but no incomplete beta
# or erf, so p-values integrate the t or normal density with Simpson's rule.
_SIMPSON_N = 20000


def _simpson(limit: str, density: str, grid: int = _SIMPSON_N) -> str:
    """SQL for the integral of ``density`` (in x) from 0 to ``limit``, over a grid g(i) of ``grid`` steps."""
    x = f"({limit}) * i / {grid}"
    w = f"CASE WHEN i = 0 OR i = {grid} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    return f"(({limit}) / {grid} / 3) * sum({w} * {density.replace('{x}', x)})"


def _with_p(src: str, keys: list[str], normal: bool, grid: int = _SIMPSON_N) -> str:
    cols = ", ".join([*keys, "method", "n_control", "n_treat", "statistic", "df"])
    if normal:
        dens = "exp(-0.5 * power({x}, 2)) / sqrt(2 * pi())"
        p = f"CASE WHEN z IS NULL THEN NULL WHEN z <= 0 THEN 1.0 ELSE least(1.0, 1 - 2 * {_simpson('z', dens, grid)}) END"
        group = cols + ", z"
    else:
        dens = ("exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi())"
                " * power(1 + power({x}, 2) / df, -(df + 1) / 2)")
        p = (f"CASE WHEN statistic IS NULL OR df IS NULL THEN NULL "
             f"ELSE least(1.0, greatest(0.0, 1 - 2 * {_simpson('abs(statistic)', dens, grid)})) END")
        group = cols
    return f"SELECT {cols}, {p} AS p_value FROM ({src}) s, range(0, {grid} + 1) g(i) GROUP BY {group}"


def _moments_sql(units: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return f"""SELECT {k + ',' if keys else ''}
        count(v) FILTER (WHERE is_control) AS n1, avg(v) FILTER (WHERE is_control) AS m1,
        var_samp(v) FILTER (WHERE is_control) AS v1,
        count(v) FILTER (WHERE NOT is_control) AS n2, avg(v) FILTER (WHERE NOT is_control) AS m2,
        var_samp(v) FILTER (WHERE NOT is_control) AS v2
      FROM {units} WHERE v IS NOT NULL {'GROUP BY ' + k if keys else ''}"""


def student_sql(units: str, keys: list[str], grid: int = _SIMPSON_N) -> str:
    """Pooled-variance t-test per ``keys`` over ``units`` (columns is_control, v)."""
    kk = "".join(f"{c}, " for c in keys)
    src = f"""SELECT {kk}'student' AS method, CAST(n1 AS BIGINT) AS n_control, CAST(n2 AS BIGINT) AS n_treat,
        CASE WHEN n1 >= 2 AND n2 >= 2 AND s2 > 0 THEN (m1 - m2) / sqrt(s2 * (1.0 / n1 + 1.0 / n2)) END AS statistic,
        CASE WHEN n1 >= 2 AND n2 >= 2 AND s2 > 0 THEN CAST(n1 + n2 - 2 AS DOUBLE) END AS df
      FROM (SELECT *, ((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2) AS s2 FROM ({_moments_sql(units, keys)}))"""
    return _with_p(src, keys, normal=False, grid=grid)


def welch_sql(units: str, keys: list[str]) -> str:
    """Welch t-test per ``keys`` over ``units`` (columns is_control, v)."""
    kk = "".join(f"{c}, " for c in keys)
    src = f"""SELECT {kk}'welch' AS method, CAST(n1 AS BIGINT) AS n_control, CAST(n2 AS BIGINT) AS n_treat,
        CASE WHEN n1 >= 2 AND n2 >= 2 AND a + b > 0 THEN (m1 - m2) / sqrt(a + b) END AS statistic,
        CASE WHEN n1 >= 2 AND n2 >= 2 AND a + b > 0
             THEN power(a + b, 2) / (power(a, 2) / (n1 - 1) + power(b, 2) / (n2 - 1)) END AS df
      FROM (SELECT *, v1 / n1 AS a, v2 / n2 AS b FROM ({_moments_sql(units, keys)}))"""
    return _with_p(src, keys, normal=False)


def mann_whitney_sql(units: str, keys: list[str]) -> str:
    """Mann-Whitney U per ``keys`` over ``units`` (columns is_control, v)."""
    k = ", ".join(keys)
    kk = "".join(f"{c}, " for c in keys)
    part = f"PARTITION BY {k}" if keys else ""
    src = f"""SELECT {kk}'mann_whitney' AS method, CAST(n1 AS BIGINT) AS n_control, CAST(n2 AS BIGINT) AS n_treat,
        u AS statistic, CAST(NULL AS DOUBLE) AS df,
        CASE WHEN n1 > 0 AND n2 > 0 AND sigma > 0 THEN (abs(u - n1 * n2 / 2.0) - 0.5) / sigma END AS z
      FROM (SELECT *, sqrt(n1 * n2 / 12.0 * (n1 + n2 + 1 - ties / ((n1 + n2) * (n1 + n2 - 1.0)))) AS sigma
            FROM (SELECT {kk}sum(c1 * (below + c2 / 2.0)) AS u, sum(power(c1 + c2, 3) - (c1 + c2)) AS ties,
                         sum(c1) AS n1, sum(c2) AS n2
                  FROM (SELECT *, coalesce(sum(c2) OVER ({part} ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING
                                                          AND 1 PRECEDING), 0) AS below
                        FROM (SELECT {kk}v, count_if(is_control) AS c1, count_if(NOT is_control) AS c2
                              FROM {units} WHERE v IS NOT NULL GROUP BY {kk}v))
                  {'GROUP BY ' + k if keys else ''}))"""
    return _with_p(src, keys, normal=True)


_UNITS = ", units AS (SELECT is_control, ctr AS v FROM u)\n"

STUDENT_T_TEST_SQL = _USERS_SQL.format(kind="aa") + _UNITS + student_sql("units", [])
WELCH_T_TEST_SQL = _USERS_SQL.format(kind="ab") + _UNITS + welch_sql("units", [])
MANN_WHITNEY_U_SQL = _USERS_SQL.format(kind="ab") + _UNITS + mann_whitney_sql("units", [])

AB_TEST_REPORT_SQL = _USERS_SQL.format(kind="ab") + ", " + _HASH_CTES + f"""
, hb AS (SELECT is_control, exp_group, ctr,
                x % (SELECT num_buckets FROM experiment_plan WHERE kind = 'ab') AS bucket_id FROM {_HASH_LAST}),
  units AS (SELECT 'user' AS level, is_control, ctr AS v FROM hb
            UNION ALL
            SELECT 'bucket', any_value(is_control), median(ctr) FROM hb GROUP BY exp_group, bucket_id)
{welch_sql("units", ["level"])}
UNION ALL
{mann_whitney_sql("units", ["level"])}
"""

LINEARIZATION_REPORT_SQL = """
WITH p AS (SELECT * FROM experiment_plan WHERE kind = 'linearization'),
     u AS (SELECT p.experiment_id, f.exp_group = p.control_group AS is_control, f.user_id, f.exp_group,
                  count_if(f.action = 'like') AS likes, count_if(f.action = 'view') AS views
           FROM p JOIN feed_actions f
             ON f.exp_group IN (p.control_group, p.treatment_group)
            AND CAST(f.ts AS DATE) BETWEEN p.date_from AND p.date_to
           GROUP BY ALL),
     c AS (SELECT experiment_id, sum(likes) / nullif(sum(views), 0) AS control_ctr FROM u WHERE is_control GROUP BY 1),
     units AS (SELECT experiment_id, 'ctr' AS metric, is_control, likes / nullif(views, 0) AS v FROM u
               UNION ALL
               SELECT u.experiment_id, 'linearized_likes', is_control, likes - control_ctr * views
               FROM u JOIN c USING (experiment_id))
SELECT experiment_id, metric, n_control, n_treat, statistic, df, p_value
FROM (""" + welch_sql("units", ["experiment_id", "metric"]) + ")"

AB_TEST_BY_SLICE_SQL = """
WITH p AS (SELECT * FROM experiment_plan WHERE kind = 'ab'),
     u AS (SELECT f.exp_group, f.user_id, f.exp_group = any_value(p.control_group) AS is_control,
                  count_if(f.action = 'like') / nullif(count_if(f.action = 'view'), 0) AS ctr,
                  max({'ts': f.ts, 'os': f.os, 'source': f.source}) AS a
           FROM feed_actions f, p
           WHERE CAST(f.ts AS DATE) BETWEEN p.date_from AND p.date_to
             AND f.exp_group IN (p.control_group, p.treatment_group)
           GROUP BY f.exp_group, f.user_id),
     units AS (SELECT 'os' AS dimension, a.os AS dimension_value, is_control, ctr AS v FROM u
               UNION ALL SELECT 'source', a.source, is_control, ctr FROM u)
""" + welch_sql("units", ["dimension", "dimension_value"]) + "\nUNION ALL\n" + mann_whitney_sql(
    "units", ["dimension", "dimension_value"]
)


def _spark_xxhash64_ctes(source: str, columns: list[tuple[str, int]], prefix: str, seed: int = 42) -> tuple[str, str]:
    """CTEs adding ``hh``: Spark's ``xxhash64`` of ``columns`` (name, byte width 4 or 8), as unsigned 64-bit.

    Spark hashes each column's little-endian bytes with XXH64, each result
    seeding the next, starting from ``seed``.
    """
    p1, p2, p3, p4, p5 = XXH64_PRIMES
    steps: list[dict[str, str]] = []
    for name, width in columns:
        if width == 8:
            v = f"((CAST({name} AS HUGEINT) + {_M}) % {_M})"
            steps += [{"hk": _mul(v, p2)}, {"hk": _rotl("hk", 31)}, {"hk": _mul("hk", p1)},
                      {"hh": f"xor((hh + {p5 + 8}) % {_M}, hk)"}, {"hh": _rotl("hh", 27)},
                      {"hh": f"({_mul('hh', p1)} + {p4}) % {_M}"}]
        else:
            v = f"((CAST({name} AS HUGEINT) + {_M}) % {_W})"
            steps += [{"hk": _mul(v, p1)}, {"hh": f"xor((hh + {p5 + 4}) % {_M}, hk)"}, {"hh": _rotl("hh", 23)},
                      {"hh": f"({_mul('hh', p2)} + {p3}) % {_M}"}]
        steps += [{"hh": f"xor(hh, hh // CAST({2 ** 33} AS HUGEINT))"}, {"hh": _mul("hh", p2)},
                  {"hh": f"xor(hh, hh // CAST({2 ** 29} AS HUGEINT))"}, {"hh": _mul("hh", p3)},
                  {"hh": f"xor(hh, hh // CAST({2 ** 32} AS HUGEINT))"}]
    ctes = [f"{prefix}0 AS (SELECT *, CAST({seed} AS HUGEINT) AS hh, CAST(0 AS HUGEINT) AS hk FROM {source})"]
    for i, assign in enumerate(steps, start=1):
        body = ", ".join(f"{e} AS {c}" for c, e in assign.items())
        ctes.append(f"{prefix}{i} AS (SELECT * REPLACE ({body}) FROM {prefix}{i - 1})")
    return ",\n".join(ctes), f"{prefix}{len(steps)}"


_DRAW_CTES, _DRAW_LAST = _spark_xxhash64_ctes("d", [("seed", 4), ("trial", 8), ("side", 4), ("k", 8)], "dh")

def aa_replay_sql(sample_size: str = "sample_size", trials: str = "num_trials", seed: int = AA_SEED) -> str:
    """DuckDB SQL replaying the resampled A/A t-tests draw by draw: one row per trial.

    ``sample_size`` and ``trials`` are SQL expressions over the 'aa' plan row.
    Exact, but every draw goes through the hash in 128-bit arithmetic, so it
    is meant for small resamplings.
    """
    return _USERS_SQL.format(kind="aa") + f"""
, m AS (SELECT CASE WHEN is_control THEN 0 ELSE 1 END AS side, user_id, ctr AS v FROM u WHERE ctr IS NOT NULL),
  ix AS (SELECT side, v, row_number() OVER (PARTITION BY side ORDER BY user_id) - 1 AS position FROM m),
  sz AS (SELECT side, count(*) AS n FROM m GROUP BY side),
  d AS (SELECT CAST({seed} AS INTEGER) AS seed, id // (2 * s) AS trial, CAST((id // s) % 2 AS INTEGER) AS side,
               id % s AS k
        FROM (SELECT {sample_size} AS s, {trials} AS t FROM p) pp, LATERAL range(0, pp.t * 2 * pp.s) r(id)),
  {_DRAW_CTES},
  pos AS (SELECT trial, h.side,
                 (((CASE WHEN hh >= CAST('9223372036854775808' AS HUGEINT) THEN hh - {_M} ELSE hh END) % n) + n) % n
                   AS position
          FROM {_DRAW_LAST} h JOIN sz USING (side)),
  units AS (SELECT trial, side = 0 AS is_control, v FROM pos JOIN ix USING (side, position))
SELECT (SELECT experiment_id FROM p) AS experiment_id, trial, method, n_control, n_treat, statistic, df, p_value
FROM ({student_sql("units", ["trial"], grid=2000)})
"""
