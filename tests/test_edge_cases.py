"""Report, chart and metric results on the hand-built edge tables, checked by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from edge_tables import edge_tables

from hrlens.operators import aggregates, charts, lookups, metrics


@pytest.fixture(scope="module")
def hr(spark):
    return edge_tables(spark)


def by_id(df, column):
    return {r["employee_id"]: r[column] for r in df.collect()}


def test_department_name_lookup_marks_unknown_and_null(hr):
    names = {r["department_id"]: r["department_name"] for r in lookups.department_name_lookup(hr).collect()}
    assert names[None] == "Department not found"
    assert names[1] == "Ops"
    assert 99 not in names


def test_tenure_counts_whole_years_only(hr):
    tenure = by_id(lookups.employee_tenure(hr), "tenure")
    assert tenure[2] == 13  # hired on the anniversary day
    assert tenure[3] == 12  # one day short
    assert tenure[11] == 0


def test_directory_defaults_and_cross_department_manager(hr):
    rows = {r["employee_id"]: r for r in lookups.employee_directory(hr, 1).collect()}
    assert rows[1]["phone"] == "N/A" and rows[1]["manager"] == "No Manager"
    assert rows[5]["name"] == " Orr"
    lab = {r["employee_id"]: r for r in lookups.employee_directory(hr, 2).collect()}
    assert lab[6]["manager"] == "Ana Reed"


def test_location_headcount_keeps_empty_department(hr):
    rows = {r["department"]: r for r in aggregates.location_headcount(hr).collect()}
    assert len(rows) == 4
    assert rows["Legal"]["employee_count"] == 0 and rows["Legal"]["average_salary"] == Decimal("0.00")
    assert all(r["region"] == "North" for r in rows.values())


def test_job_salary_statistics_median_and_unassigned(hr):
    rows = {(r["job_id"], r["department"]): r for r in aggregates.job_salary_statistics(hr).collect()}
    assert rows[("ENG", "Lab")]["median_salary"] == 5500.005
    assert rows[("ENG", "N/A")]["total_employees"] == 1


def test_salary_bands_put_null_in_high(hr):
    bands = {r["salary_range"]: r["employee_count"] for r in aggregates.salary_distribution(hr).collect()}
    assert bands == {"Low ( < $3000 )": 1, "Mid ( $3000 - $7000 )": 7, "High ( > $7000 )": 4}


def test_department_means_round_half_away(hr):
    rows = {r["department"]: (r["employee_count"], r["avg_salary"]) for r in aggregates.department_salary_analysis(hr).collect()}
    assert rows == {
        "Ops": (5, Decimal("6000.00")),
        "Lab": (3, Decimal("5666.67")),
        "Desk": (3, Decimal("3000.00")),
    }


def test_top_bottom_repeats_titles_when_few(hr):
    rows = aggregates.top_bottom_jobs(hr).collect()
    assert len(rows) == 6
    assert sorted(r["job_title"] for r in rows) == sorted(["Engineer", "Manager", "Clerk"] * 2)


def test_turnover_counts_titles(hr):
    rows = {r["job_title"]: (r["current_employees"], r["past_employees"], r["turnover_rate"]) for r in aggregates.job_turnover_analysis(hr).collect()}
    assert rows["Engineer"] == (6, 2, 25.0)
    assert rows["Archivist"] == (0, 1, 100.0)
    assert rows["Scout"] == (0, 0, 0.0)


def test_max_salary_falls_back_when_report_is_empty(spark):
    from edge_tables import EMPLOYEES

    unknown_jobs = [(*e[:6], "TMP", *e[7:]) for e in EMPLOYEES]
    hr = edge_tables(spark, employees=unknown_jobs)
    row = metrics.kpi_max_salary(aggregates.job_salary_statistics(hr), hr.employees).collect()[0]
    assert row["value"] == Decimal("10000.00") and row["label"] == "$10,000"


def test_labels_round_half_even_on_the_double(spark):
    df = spark.createDataFrame([("a", 6.25), ("b", 16.666666), ("c", 100.0)], "job_title string, turnover_rate double")
    labels = {r["job_title"]: r["label"] for r in charts.turnover_ranking(df).collect()}
    assert labels == {"a": "6.2%", "b": "16.7%", "c": "100.0%"}
