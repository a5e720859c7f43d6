"""Publishing and the dashboard read the staff no more often than they need."""

from __future__ import annotations

import re
from dataclasses import replace
from decimal import Decimal

from edge_tables import EMPLOYEES, edge_tables
from pyspark.sql.readwriter import DataFrameReader

from hrlens.operators import metrics
from hrlens.operators.aggregates import staff_totals
from hrlens.plans.publish import publish_all_reports


def test_rows_are_counted_without_reading_the_files_again(spark, scratch, monkeypatch):
    repeated = edge_tables(spark, employees=[*EMPLOYEES, EMPLOYEES[9]])
    without_staff = edge_tables(spark, employees=[])
    monkeypatch.setattr(DataFrameReader, "csv", lambda *_, **__: spark.range(0))
    counts = {r.report: r.row_count for r in publish_all_reports(repeated, f"{scratch}/repeated").collect()}
    assert (counts["all_employees"], counts["all_departments"], counts["salary_rank"], counts["job_history_analysis"]) == (13, 4, 12, 4)
    assert (counts["dept_3"], counts["dept_4"]) == (0, 4)
    counts = {r.report: r.row_count for r in publish_all_reports(without_staff, f"{scratch}/empty").collect()}
    assert (counts["all_employees"], counts["salary_rank"], counts["location_headcount"], counts["dept_1"]) == (0, 0, 4, 0)


def test_publishing_groups_the_staff_once(spark, scratch):
    tables = edge_tables(spark)
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    employees = tables.employees.mapInArrow(counted, tables.employees.schema)
    publish_all_reports(replace(tables, employees=employees), scratch)
    assert rows_read.value <= 16 * len(EMPLOYEES)


def test_headline_metrics_read_the_staff_once(spark):
    staff = edge_tables(spark).employees
    report = spark.createDataFrame(
        [("Lab", "Brill", "Engineer", 3, 5.0, Decimal(7), 2)],
        "department string, city string, job_title string, employee_count long, turnover_rate double, max_salary decimal(12,2), tenure long",
    )
    row = metrics.kpi_summary(
        total_employees=metrics.kpi_total_employees(staff),
        max_salary=metrics.kpi_max_salary(report, staff),
        largest_department=metrics.kpi_largest_department(report),
        highest_turnover_role=metrics.kpi_highest_turnover_role(report),
        average_tenure=metrics.kpi_average_tenure(report, staff),
        top_location=metrics.kpi_top_location(report),
    )
    plan = row._jdf.queryExecution().executedPlan().toString()
    columns = {re.sub(r"#\d+L?", "", found) for found in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)}
    assert columns == {"hire_date,salary"}
    assert [tuple(r) for r in row.collect()] == [(12, Decimal(7), "Lab", "Engineer", 2.0, "Brill")]
