"""Reloads that must clear old rows, and ranks and periods at their edges; all rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedscope.operators.distributions import fixed_histogram
from feedscope.plans.user_history import user_attribute_history
from feedscope.plans import audience, etl, experiments
from feedscope.sources.sinks import replace_partitions


def actions(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, day string, os string").select(
        "user_id", F.col("day").cast("timestamp_ntz").alias("ts"), "os", F.lit("ads").alias("source")
    )


def test_reload_empties_covered_dates_only(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    rows = spark.sql("SELECT * FROM VALUES (date'2025-04-01', 1), (date'2025-04-02', 2), (date'2025-04-03', 3) t(event_date, n)")
    replace_partitions(rows, table, ["event_date"])
    covered = [dt.date(2025, 4, 1), dt.date(2025, 4, 2), dt.date(2025, 4, 9)]
    replace_partitions(rows.where("n = 1"), table, ["event_date"], covered=covered)
    assert sorted(r.n for r in spark.read.parquet(table).collect()) == [1, 3]


def test_equal_losses_share_a_rank(spark):
    days = [f"2025-03-{d}" for d in (29, 30, 31)] + [f"2025-04-0{d}" for d in (1, 2, 3)]
    rows = [(u, d, "a") for u in (1, 2) for d in days] + [(1, "2025-04-05", "a")]
    rows += [(3, d, "b") for d in days[:5]] + [(4, "2025-04-05", "c")]
    found = audience.audience_drop_segments(actions(spark, rows), dimensions=["os"]).collect()
    assert {r.dimension_value: r.drop_rank for r in found} == {"a": 1, "b": 1, "c": 3}


def test_weekly_retention_reports_whole_weeks(spark):
    rows = [(1, "2025-03-01", "a"), (1, "2025-03-04", "a"), *[(2, f"2025-03-{d}", "a") for d in ("04", 11, 18)]]
    found = audience.retention_by_source(actions(spark, rows), "2025-03-01", "2025-03-19", 8, "week").collect()
    assert sorted((str(r.cohort_week), r.week_number, r.cohort_size, r.retained) for r in found) == [
        ("2025-03-03", 0, 1, 1), ("2025-03-03", 1, 1, 1)
    ]


def test_receiver_keeps_attributes_from_long_ago(spark):
    rows = spark.sql("""SELECT * FROM VALUES
        (1L, 2L, timestamp_ntz'2025-03-21 10:00:00', 1, 30, 'iOS'),
        (2L, 1L, timestamp_ntz'2025-04-30 10:00:00', 0, 20, 'Android') t(user_id, receiver_id, ts, gender, age, os)""")
    history = user_attribute_history(rows, rows, attributes=["gender", "age", "os"])
    found = etl.message_user_daily_by_receiver(rows, history).where("messages_received > 0").collect()
    assert [(r.user_id, r.gender, r.age, r.os) for r in found] == [(1, 1, 30, "iOS")]


def test_bin_edges_belong_to_the_upper_bin(spark):
    values = spark.createDataFrame([(i / 10,) for i in range(11)], "p double")
    found = fixed_histogram(values, "p", 0.0, 1.0, 10, "n").orderBy("bin").collect()
    assert [r.n for r in found] == [1] * 9 + [2]
    assert [r.lower for r in found] == [i / 10 for i in range(10)]


def test_ambiguous_experiment_needs_an_id(spark):
    plan = spark.sql("SELECT explode(array(1, 2)) experiment_id, 'ab' kind")
    assert experiments.one_plan(plan, "ab", 2).experiment_id == 2
    with pytest.raises(ValueError, match="experiment_id"):
        experiments.one_plan(plan, "ab")
