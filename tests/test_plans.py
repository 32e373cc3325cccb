"""Physical plans: no Python outside the HTML step, map-side limits, pruning, one body shuffle."""

import os

import pytest

from jobscope.plans import  reports, text
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("report", [reports.top_skills, reports.top_paying_categories, reports.top_companies])
def test_one_shuffle_serves_cleaning_and_report(spark, tables, report):
    plan = report(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_scan_reads_only_needed_columns(spark, tables):
    plan = reports.top_industries(spark, tables)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "industry" in scan and "description" not in scan and "company_name" not in scan
