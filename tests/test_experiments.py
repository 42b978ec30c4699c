import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from feedscope.functions.hashing import hash_bucket
from feedscope.operators import twosample as TS
from feedscope.operators.distributions import qq_fit, qq_points, shared_histogram
from feedscope.operators.ranks import dense_positions, with_counts_below
from feedscope.plans import experiments as X
from tests.oracle import assert_same, duckdb_result

CONTROL = [0.1, 0.2, 0.2, 0.3, 0.4]
TREAT = [0.2, 0.4, 0.5, 0.5, 0.7, 0.9]


@pytest.fixture()
def samples(spark):
    rows = [(True, v) for v in CONTROL] + [(False, v) for v in TREAT] + [(True, None), (False, None)]
    return spark.createDataFrame(rows, "is_control boolean, v double")


def test_student_known_answer(samples):
    r = TS.student_t_test(samples, [], "v").first()
    assert (r.n_control, r.n_treat) == (5, 6)
    assert r.statistic == pytest.approx(-2.473020, abs=1e-6)
    assert r.df == 9
    assert r.p_value == pytest.approx(0.035394, abs=1e-6)


def test_welch_known_answer(samples):
    r = TS.welch_t_test(samples, [], "v").first()
    assert r.statistic == pytest.approx(-2.636575, abs=1e-6)
    assert r.df == pytest.approx(7.361947, abs=1e-6)
    assert r.p_value == pytest.approx(0.032114, abs=1e-6)


def test_mann_whitney_known_answer_and_swap(samples):
    r = TS.mann_whitney_u(samples, [], "v").first()
    assert r.statistic == pytest.approx(3.5)
    assert r.p_value == pytest.approx(0.041723, abs=1e-6)
    assert r.df is None
    swapped = samples.withColumn("is_control", ~F.col("is_control"))
    s = TS.mann_whitney_u(swapped, [], "v").first()
    assert s.statistic == pytest.approx(5 * 6 - 3.5)


def test_mann_whitney_against_pairs(spark):
    import random
    rnd = random.Random(7)
    rows = [(bool(rnd.random() < 0.5), float(rnd.randint(0, 40)) / 10) for _ in range(600)]
    df = spark.createDataFrame(rows, "is_control boolean, v double")
    c = [v for f, v in rows if f]
    t = [v for f, v in rows if not f]
    u = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in c for y in t)
    r = TS.mann_whitney_u(df, [], "v").first()
    assert r.statistic == pytest.approx(u)


def test_undefined_tests_are_null(spark):
    df = spark.createDataFrame([(True, 1.0), (True, 1.0), (False, 1.0), (False, 1.0)], "is_control boolean, v double")
    for fn in (TS.student_t_test, TS.welch_t_test, TS.mann_whitney_u):
        r = fn(df, [], "v").first()
        assert r.p_value is None
    empty = spark.createDataFrame([(True, 1.0), (True, 2.0)], "is_control boolean, v double")
    assert TS.welch_t_test(empty, [], "v").first().statistic is None


def test_counts_below_matches_brute_force(spark):
    import random
    rnd = random.Random(3)
    rows = [(g, float(rnd.randint(0, 500)), rnd.randint(1, 4)) for g in range(3) for _ in range(300)]
    df = spark.createDataFrame(rows, "g int, v double, w long").groupBy("g", "v").agg(F.sum("w").alias("w"))
    got = {(r.g, r.v): r.w_below for r in with_counts_below(df, ["g"], "v", ["w"], num_ranges=16).collect()}
    base = {(r.g, r.v): r.w for r in df.collect()}
    for (g, v), _ in base.items():
        assert got[(g, v)] == sum(w for (g2, v2), w in base.items() if g2 == g and v2 < v)


def test_dense_positions(spark):
    df = spark.createDataFrame([(i % 2, i * 7) for i in range(200)], "g int, u long")
    got = sorted((r.g, r.position, r.u) for r in dense_positions(df, ["g"], "u", num_ranges=8).collect())
    for g in (0, 1):
        pos = [(p, u) for gg, p, u in got if gg == g]
        assert [p for p, _ in pos] == list(range(100))
        assert [u for _, u in pos] == sorted(u for _, u in pos)


def test_hash_buckets_known_values(spark):
    ids = [0, 1, 2, 3, 12345678901, -5]
    got = [r.b for r in spark.createDataFrame([(i,) for i in ids], "id long").select(hash_bucket("id", 500).alias("b")).collect()]
    want = [xxhash.xxh64(struct.pack("<q", i), seed=0).intdigest() % 500 for i in ids]
    assert got == want
    assert got[:4] == [79, 269, 360, 465]


def test_qq_known_answer_and_fit(spark):
    df = spark.createDataFrame([(0, v) for v in CONTROL], "g int, v double")
    pts = sorted((r.position, r.theoretical, r.value) for r in qq_points(df, ["g"], "v").collect())
    want = [-1.128998, -0.485653, 0.0, 0.485653, 1.128998]
    assert [round(t, 6) for _, t, _ in pts] == pytest.approx(want, abs=1e-6)
    assert [v for _, _, v in pts] == sorted(CONTROL)
    fit = qq_fit(qq_points(df, ["g"], "v"), ["g"]).first()
    assert fit.slope == pytest.approx(0.128191, abs=1e-6)
    assert fit.intercept == pytest.approx(0.24, abs=1e-6)
    assert fit.r == pytest.approx(0.977083, abs=1e-6)


def test_histogram_constant_and_sums(spark):
    const = spark.createDataFrame([(1, 0.5), (2, 0.5)], "g int, v double")
    h = shared_histogram(const, "g", "v", 30, "n").collect()
    assert sorted((r.g, r.bin, r.lower, r.upper, r.n) for r in h) == [(1, 0, 0.5, 0.5, 1), (2, 0, 0.5, 0.5, 1)]


def test_user_ctr_sql(spark, sf001):
    assert_same(X.run_user_ctr(spark, sf001), sf001, X.USER_CTR_SQL)


def test_pooled_and_linearized_sql(spark, sf001):
    assert_same(X.run_pooled_ctr(spark, sf001), sf001, X.POOLED_CTR_SQL)
    assert_same(X.run_linearized_likes(spark, sf001), sf001, X.LINEARIZED_LIKES_SQL)
    lin = X.run_linearized_likes(spark, sf001)
    plan = {r.experiment_id: r.control_group for r in X.plan_rows(X.plan_at(spark, sf001), "linearization")}
    for eid, c in plan.items():
        s = lin.where((F.col("experiment_id") == eid) & (F.col("exp_group") == c)).agg(F.sum("linearized_likes")).first()[0]
        assert abs(s) < 1e-6


def test_metric_histogram_sql(spark, sf001):
    assert_same(X.run_metric_histogram(spark, sf001), sf001, X.METRIC_HISTOGRAM_SQL)


@pytest.mark.parametrize("run,sql", [
    (X.run_student_t_test, X.STUDENT_T_STATISTIC_SQL),
    (X.run_welch_t_test, X.WELCH_T_STATISTIC_SQL),
    (X.run_mann_whitney_u, X.MANN_WHITNEY_STATISTIC_SQL),
])
def test_statistics_match_sql(spark, sf001, run, sql):
    got = run(spark, sf001).drop("p_value")
    if "df" in duckdb_result(sf001, sql).columns:
        assert_same(got, sf001, sql)
    else:
        assert_same(got.drop("df"), sf001, sql)


def test_ab_report_shape(spark, sf001):
    rows = X.run_ab_test_report(spark, sf001).collect()
    assert sorted((r.level, r.method) for r in rows) == [
        ("bucket", "mann_whitney"), ("bucket", "welch"), ("user", "mann_whitney"), ("user", "welch")]
    for r in rows:
        assert r.p_value is None or 0 <= r.p_value <= 1


def test_bucket_median_matches_python(spark, sf001):
    import statistics
    hb = X.run_hash_buckets(spark, sf001).collect()
    by = {}
    for r in hb:
        by.setdefault((r.exp_group, r.bucket_id), []).append(r.ctr)
    got = {(r.exp_group, r.bucket_id): r.ctr for r in X.run_bucket_median_ctr(spark, sf001).collect()}
    assert set(got) == set(by)
    for k, vs in by.items():
        vs = [v for v in vs if v is not None]
        want = statistics.median(vs) if vs else None
        assert (got[k] is None and want is None) or got[k] == pytest.approx(want)


def test_aa_resampling_reproducible_and_sound(spark, sf001):
    a = X.aa_resample(spark, X.feed_at(spark, sf001), X.plan_at(spark, sf001), seed=11)
    fpr = a.fpr.first()
    assert fpr.trials == 10000
    assert 0 <= fpr.fpr_pct <= 100
    hist = a.histogram.collect()
    assert len(hist) == 10
    assert sum(r.trials for r in hist) == a.pvalues.where("p_value IS NOT NULL").count()
    again = X.aa_resample(spark, X.feed_at(spark, sf001), X.plan_at(spark, sf001), seed=11).fpr.first()
    assert again.fpr_pct == fpr.fpr_pct


def test_resampling_same_values_rejects_about_alpha(spark):
    import random
    from feedscope.operators.resample import resampled_t_tests
    rnd = random.Random(5)
    vals = [rnd.random() for _ in range(4000)]
    rows = [(i, i % 2 == 0, vals[i // 2]) for i in range(8000)]
    df = spark.createDataFrame(rows, "user_id long, is_control boolean, v double")
    t = resampled_t_tests(spark, df, "v", 100, 2000, seed=1)
    share = t.where("p_value <= 0.05").count() / 2000
    assert 0.03 <= share <= 0.07


def test_pre_period_shape(spark, sf001):
    rows = X.run_pre_period_comparison(spark, sf001).collect()
    assert sorted({(r.period, r.level) for r in rows}) == [("experiment", "bucket"), ("experiment", "user"), ("pre", "bucket"), ("pre", "user")]
    assert len(rows) == 8


def test_ab_by_slice_matches_filtered_tests(spark, sf001):
    feed, plan = X.feed_at(spark, sf001), X.plan_at(spark, sf001)
    got = {(r.dimension, r.dimension_value, r.method): r for r in X.ab_test_by_slice(feed, plan).collect()}
    assert {k[2] for k in got} == {"welch", "mann_whitney"}
    p = X.one_plan(plan, "ab")
    for (dim, val, method), r in got.items():
        if method != "welch":
            continue
        users = (feed.where(X.on_dates("ts", p.date_from, p.date_to) & F.col("exp_group").isin(1, 2))
                 .groupBy("exp_group", "user_id")
                 .agg(F.max(F.struct("ts", *[F.col(x).cast("string").alias(x) for x in X.SLICE_DIMENSIONS])).alias("a"),
                      X.count_likes().alias("likes"), X.count_views().alias("views"))
                 .where(F.col(f"a.{dim}").eqNullSafe(F.lit(val)))
                 .withColumn("ctr", X.ctr()))
        want = TS.welch_t_test(X.flagged(users, 1), [], "ctr").first()
        assert (r.n_control, r.n_treat) == (want.n_control, want.n_treat)
        assert (r.statistic is None and want.statistic is None) or r.statistic == pytest.approx(want.statistic)


@pytest.mark.parametrize("run,sql", [
    (X.run_hash_buckets, X.HASH_BUCKETS_SQL),
    (X.run_bucket_median_ctr, X.BUCKET_MEDIAN_CTR_SQL),
    (X.run_pre_period_comparison, X.PRE_PERIOD_COMPARISON_SQL),
], ids=["hash_buckets", "bucket_median", "pre_period"])
def test_bucket_queries_match_sql(spark, sf001, run, sql):
    assert_same(run(spark, sf001), sf001, sql)


@pytest.mark.parametrize("run,sql", [
    (X.run_student_t_test, X.STUDENT_T_TEST_SQL),
    (X.run_welch_t_test, X.WELCH_T_TEST_SQL),
    (X.run_mann_whitney_u, X.MANN_WHITNEY_U_SQL),
    (X.run_ab_test_report, X.AB_TEST_REPORT_SQL),
    (X.run_linearization_report, X.LINEARIZATION_REPORT_SQL),
], ids=["student", "welch", "mann_whitney", "ab_report", "linearization"])
def test_tests_with_pvalues_match_sql(spark, sf001, run, sql):
    assert_same(run(spark, sf001), sf001, sql)


def test_sql_pvalues_known_answer(spark):
    import duckdb
    con = duckdb.connect()
    con.execute("CREATE TABLE units AS SELECT * FROM (VALUES " + ",".join(
        [f"(true, {v})" for v in [0.1, 0.2, 0.2, 0.3, 0.4]] + [f"(false, {v})" for v in [0.2, 0.4, 0.5, 0.5, 0.7, 0.9]]
    ) + ") t(is_control, v)")
    assert con.execute(X.student_sql("units", [])).fetchall()[0][-1] == pytest.approx(0.035394, abs=1e-6)
    assert con.execute(X.welch_sql("units", [])).fetchall()[0][-1] == pytest.approx(0.032114, abs=1e-6)
    assert con.execute(X.mann_whitney_sql("units", [])).fetchall()[0][-1] == pytest.approx(0.041723, abs=1e-6)


def test_qq_points_brute_force(spark, sf001):
    from statistics import NormalDist
    lin = X.run_linearized_likes(spark, sf001).where("experiment_id = 3").toPandas()
    users = X.linearization_users(X.feed_at(spark, sf001), X.plan_at(spark, sf001)).where("experiment_id = 3").toPandas()
    got = X.run_qq_points(spark, sf001).toPandas()
    nd = NormalDist()
    for (g, metric), sub in got.groupby(["exp_group", "metric"]):
        col = "ctr" if metric == "ctr" else "linearized_likes"
        vals = sorted(users[(users.exp_group == g)][col].dropna().tolist())
        n = len(vals)
        sub = sub.sort_values("position")
        assert sub["position"].tolist() == list(range(1, n + 1))
        assert sub["value"].tolist() == pytest.approx(vals)
        mn = 0.5 ** (1 / n)
        m = [1 - mn] + [(i - 0.3175) / (n + 0.365) for i in range(2, n)] + [mn] if n > 1 else [mn]
        assert sub["theoretical"].tolist() == pytest.approx([nd.inv_cdf(x) for x in m], abs=1e-9)
    assert len(lin) == len(users)


def test_ab_by_slice_sql(spark, sf001):
    assert_same(X.run_ab_test_by_slice(spark, sf001), sf001, X.AB_TEST_BY_SLICE_SQL)


def test_rank_groups_with_null_keys(spark):
    rows = [(None, float(v)) for v in range(50)] + [("a", float(v)) for v in range(30)]
    df = spark.createDataFrame(rows, "g string, v double").groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))
    got = {(r.g, r.v): r.w_below for r in with_counts_below(df, ["g"], "v", ["w"], num_ranges=8).collect()}
    assert len(got) == 80
    assert got[(None, 49.0)] == 49 and got[("a", 29.0)] == 29


def test_aa_draws_replay_in_sql(spark, sf001):
    """A small resampling replayed draw by draw in SQL gives the same trials."""
    from feedscope.operators.resample import resampled_t_tests
    p = X.one_plan(X.plan_at(spark, sf001), "aa")
    users = X.flagged(X.plan_user_ctr(X.feed_at(spark, sf001), p), p.control_group)
    got = resampled_t_tests(spark, users, "ctr", 20, 50, seed=X.AA_SEED).select(
        F.lit(p.experiment_id).cast("long").alias("experiment_id"), "trial", *TS.RESULT)
    assert_same(got, sf001, X.aa_replay_sql("20", "50"))
