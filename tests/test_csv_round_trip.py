"""Publishing to CSV and reading back: files, header-only outputs and the dashboard."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from edge_tables import edge_tables
from hrlens.operators.lookups import employee_tenure
from hrlens.plans.dashboard import refresh_dashboard
from hrlens.plans.publish import publish_all_reports


@pytest.fixture(scope="module")
def hr(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def published(spark, hr, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("published"))
    counts = {r["report"]: r["row_count"] for r in publish_all_reports(hr, folder).collect()}
    return folder, counts


def test_publish_writes_every_output_and_counts_rows(published):
    folder, counts = published
    assert counts["dept_1"] == 5 and counts["dept_3"] == 0
    assert counts["all_employees"] == 12 and counts["all_departments"] == 4
    assert counts["salary_rank"] == 11 and counts["top_bottom_jobs"] == 6
    assert len(counts) == 4 + 2 + 13
    assert os.path.isdir(os.path.join(folder, "rosters", "department_id=3"))


def test_header_only_roster_for_empty_department(published):
    folder, _ = published
    legal = os.path.join(folder, "rosters", "department_id=3")
    lines = [line for name in os.listdir(legal) if name.endswith(".csv") for line in open(os.path.join(legal, name))]
    assert lines == ["Employee ID,Name,Salary,Hire Date,Department\n"]


def test_rerun_replaces_outputs(spark, hr, published):
    folder, counts = published
    again = {r["report"]: r["row_count"] for r in publish_all_reports(hr, folder).collect()}
    assert again == counts


def test_dashboard_checks_report_inputs(spark, published):
    folder, _ = published
    board = refresh_dashboard(spark, folder)
    check = {r["column_name"]: r for r in board.checks["top_earners"].collect()}
    assert check["salary"]["present"] and check["salary"]["invalid_count"] == 0
    assert check["name"]["null_count"] == 0 and check["salary"]["row_count"] == 10
