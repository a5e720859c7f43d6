"""Jobs on pay history, reporting lines and people of the dumps, against reference SQL and made-up odd cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import data_folder
from pyspark.sql import functions as F

from hrlens.operators.charts import salary_growth_buckets
from hrlens.operators.people import people_set_aside
from hrlens.operators.reporting_lines import reporting_line_rollup
from hrlens.plans import jobs
from hrlens.sources.extract import ingest_staff_extract, read_staff_extract
from hrlens.streaming.staff_master import staff_master, start_staff_master

JOBS = [
    "department_starting_pay",
    "personal_salary_growth",
    "reporting_line_rollup",
    "workforce_movements",
    "reconcile_staff_extract",
    "listing_top_places",
    "staff_master_stream",
    "salary_at_job_change",
    "monthly_payroll",
    "staff_record_versions",
    "retention_curve",
    "matching_people",
    "audit_hr_tables",
    "career_paths",
    "headcount_cube",
    "jobs_held_at_once",
]


def test_reporting_lines_with_circles(spark):
    # 1 <- 2 <- ... <- 40 is one long line; 50, 51 and 52 manage each other, with 53 <- 54 below them;
    # 60 manages themselves; 70's manager is unknown.
    managers = {1: None, **{i: i - 1 for i in range(2, 41)}, 50: 51, 51: 52, 52: 50, 53: 50, 54: 53, 60: 60, 61: 60, 70: 999}
    rows = [(person, manager, person) for person, manager in managers.items()]
    staff = spark.createDataFrame(rows, "employee_id long, manager_id long, salary int")
    got = {r[0]: tuple(r)[1:] for r in reporting_line_rollup(staff).collect()}
    assert len(got) == len(managers)
    assert got[1] == (0, 1, 1, 39, sum(range(2, 41)))
    assert got[40] == (39, 1, 0, 0, 0)
    assert got[50] == (None, None, 2, 4, 51 + 52 + 53 + 54)
    assert got[52] == (None, None, 1, 4, 50 + 51 + 53 + 54)
    assert got[53] == (None, None, 1, 1, 54)
    assert got[60] == (None, None, 1, 1, 61)
    assert got[61] == (None, None, 0, 0, 0)
    assert got[70] == (0, 70, 0, 0, 0)


def test_growth_ranges_count_every_employee(spark):
    growth = jobs.personal_salary_growth(spark, data_folder("sf0.001"))
    ranges = {r["growth_range"]: r["employee_count"] for r in salary_growth_buckets(growth).collect()}
    assert len(ranges) == 5
    labelled = {r[0]: r[1] for r in growth.groupBy("growth_range").count().collect()}
    assert {k: v for k, v in ranges.items() if v} == labelled


def test_people_set_aside_have_a_reason(spark):
    extract = read_staff_extract(spark, data_folder("sf0.001")).limit(3).withColumn("source_file", F.lit("a/b.csv"))
    lines = ingest_staff_extract(extract.withColumn("employee_id", F.col("line_no").cast("string")))
    day = F.lit(dt.date(2020, 1, 1))
    without = people_set_aside(lines.withColumn("hire_date", F.lit(None).cast("date")))
    assert {r["reason"] for r in without.collect()} == {"no hire date"}
    early = people_set_aside(lines.withColumn("hire_date", day).withColumn("exit_date", F.date_sub(day, 1)))
    assert {r["reason"] for r in early.collect()} == {"exit before hire"}
