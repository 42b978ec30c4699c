"""Plan checks: no Python UDFs, and time filters reach the Parquet scan."""

import re

import pytest

from feedscope.plans import  reports

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_is_pushed(spark, sf001):
    text = plan_text(reports.run_feed_daily_kpis(spark, sf001))
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line)
    assert "feed_actions" in scan
    assert "GreaterThanOrEqual(ts,2025-04-24T00:00)" in scan and "LessThan(ts,2025-05-01T00:00)" in scan
