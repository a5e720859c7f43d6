"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import re

import pytest
from conftest import data_folder

from hrlens.plans import jobs

PURE_JOBS = [
    "scan_tables",
    "department_name_lookup",
    "employee_tenure",
    "department_roster",
    "employee_directory",
    "salary_rank",
    "salary_quartiles",
    "tenure_comparison",
    "top_salaries",
    "salary_growth",
    "job_history_analysis",
    "location_headcount",
    "job_salary_statistics",
    "salary_distribution",
    "department_salary_analysis",
    "job_experience_salary",
    "top_bottom_jobs",
    "job_turnover_analysis",
    "experience_salary_trend",
    "tenure_histogram",
    "kpi_summary",
    "ingest_staff_extract",
    "validate_report",
]


def plan_of(spark, name: str) -> str:
    df = getattr(jobs, name)(spark, data_folder("sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_in_plans(spark, name):
    plan = plan_of(spark, name)
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


@pytest.mark.parametrize("name", ["salary_rank", "salary_quartiles", "job_salary_statistics"])
def test_no_window_over_a_whole_department(spark, name):
    plan = plan_of(spark, name)
    # Windows partitioned by the group alone run only over the per-block summary,
    # ordered by block; row-level windows are partitioned by (block, group).
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        first = spec.split(",")[0]
        if first.startswith(("department_id", "job_id")):
            assert "_scan_block" in spec, spec


def test_tenure_neighbours_come_from_distinct_hire_dates(spark):
    plan = plan_of(spark, "tenure_comparison")
    below = plan[plan.index("+- Window ") :]
    nodes = re.findall(r"(?m)^[ :|+-]*(?:\*\(\d+\) )?(\w+)", below)
    assert [node for node in nodes if node not in ("Sort", "Exchange", "Project")][:2] == ["Window", "HashAggregate"]


def test_top_salaries_limits_before_the_shuffle(spark):
    plan = plan_of(spark, "top_salaries")
    assert plan.count("WindowGroupLimit") >= 2
    partial = plan.rindex("WindowGroupLimit")
    exchange = plan.index("Exchange hashpartitioning(department_id")
    assert exchange < partial


def test_roster_filter_reaches_the_scan(spark):
    plan = plan_of(spark, "department_roster")
    assert "PushedFilters: [IsNotNull(department_id), EqualTo(department_id,50)]" in plan


def test_aggregate_reads_only_needed_columns_and_broadcasts_dimensions(spark):
    plan = plan_of(spark, "department_salary_analysis")
    assert "ReadSchema: struct<salary:decimal(12,2),department_id:bigint>" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PartialAggregate" in plan or "HashAggregate(keys=[department_id" in plan
