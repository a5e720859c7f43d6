"""Pay, service and records over time, and people with several ids: made-up odd cases with results worked out by hand."""

from __future__ import annotations

import random

import numpy as np
import pytest
from conftest import data_folder
from edge_tables import d, edge_tables, m
from pyspark.sql import functions as F

from hrlens.functions.dates import parse_lenient_date
from hrlens.functions.text import parse_number
from hrlens.operators import audit, metrics, pay
from hrlens.operators.career_paths import career_paths
from hrlens.operators.linked_groups import linked_groups
from hrlens.operators.pay_levels import pay_level_model
from hrlens.operators.people_sketches import distinct_people, people_sketches
from hrlens.operators.retention import retention_curve
from hrlens.operators.same_people import matching_people
from hrlens.operators.staff_versions import records_as_of, staff_record_versions
from hrlens.plans import jobs
from hrlens.schemas import BASE_TABLES, EXTRACT_FIELDS, PAY_HISTORY
from hrlens.sources.tables import read_hr_tables

PAY = [
    (1, 1, d("2020-01-31"), "ENG", 1, m("1000")),
    (2, 1, d("2020-03-01"), "ENG", 1, m("1200")),
    (3, 1, d("2020-03-01"), "ENG", 2, m("1500")),  # a correction of the record before
    (4, 1, d("2020-05-10"), "ENG", 2, None),
    (5, 2, d("2020-02-10"), "CLK", None, m("500")),
    (6, 3, d("2020-01-01"), "CLK", 1, m("700")),  # never in job history or the staff table
    (7, 4, d("2020-06-01"), "CLK", 1, m("0")),
]
HISTORY = [
    (1, d("2020-02-01"), d("2020-03-01"), "CLK"),
    (1, d("2019-01-01"), d("2020-05-10"), "ENG"),
    (1, d("2020-03-31"), None, "ENG"),
    (2, d("2020-02-10"), d("2020-04-29"), "CLK"),
    (2, d("2020-04-01"), d("2020-03-01"), "CLK"),
    (4, d("2020-06-01"), d("2020-06-30"), "CLK"),
    (9, d("2020-06-01"), d("2020-06-30"), "CLK"),
]


@pytest.fixture(scope="module")
def pay_history(spark):
    return spark.createDataFrame(PAY, PAY_HISTORY)


@pytest.fixture(scope="module")
def job_history(spark):
    return spark.createDataFrame(HISTORY, BASE_TABLES["job_history"])


def test_salary_on_the_first_and_last_day_of_a_job(pay_history, job_history):
    got = {(r[0], r[2]): tuple(r)[4:] for r in pay.salary_at_job_change(pay_history, job_history, "2020-04-15").collect()}
    assert got == {
        (1, d("2020-02-01")): (m("1000"), m("1500"), 50.0),
        (1, d("2019-01-01")): (None, None, 0.0),
        (1, d("2020-03-31")): (m("1500"), m("1500"), 0.0),
        (2, d("2020-02-10")): (m("500"), m("500"), 0.0),
        (2, d("2020-04-01")): (m("500"), m("500"), 0.0),
        (4, d("2020-06-01")): (m("0"), m("0"), 0.0),
        (9, d("2020-06-01")): (None, None, 0.0),
    }


def test_monthly_payroll_counts_the_last_day_of_a_month(spark, pay_history, job_history):
    staff = edge_tables(spark).employees.where("employee_id = 1")
    got = {(r[0], r[1].isoformat()[:7]): tuple(r)[2:] for r in pay.monthly_payroll(pay_history, staff, job_history, "2020-07-31").collect()}
    assert got == {
        (1, "2020-01"): (1, m("1000"), 0),
        (1, "2020-02"): (1, m("1000"), 0),
        (2, "2020-03"): (1, m("1500"), 0),
        (2, "2020-04"): (1, m("1500"), 0),
        (2, "2020-05"): (1, m("0"), 1),
        (2, "2020-06"): (1, m("0"), 1),
        (None, "2020-02"): (1, m("500"), 0),
        (None, "2020-03"): (1, m("500"), 0),  # they left the day before the end of April
        (1, "2020-06"): (1, m("0"), 0),
    }


def lines(spark, rows):
    """Staff lines with the given fields and NULL in all others; ``source_file`` and ``line_no`` count up unless given."""
    kinds = {"line_no": "long", "hire_date": "date", "exit_date": "date", "salary": "double", "performance_rating": "double", "bonus": "double"}
    columns = ["source_file", "line_no", *EXTRACT_FIELDS]
    full = [{"source_file": "a.csv", "line_no": i} | row for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in full], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns))


def test_versions_begin_with_a_change(spark):
    history = [("a", "X", 1.0), ("b", "X", 1.0), ("c", "Y", None), ("c", "X", 2.0), ("e", "X", 1.0)]
    rows = [{"employee_id": "7", "source_file": file, "job_id": job, "salary": pay_} for file, job, pay_ in history]
    rows += [{"employee_id": "8", "source_file": "d", "job_id": None}, {"employee_id": None, "source_file": "a", "job_id": "Z"}]
    versions = staff_record_versions(lines(spark, rows).repartition(4))
    got = [(r.employee_id, r.version, r.valid_from, r.valid_to, r.changed_fields, r.job_id, r.salary) for r in versions.collect()]
    assert sorted(got, key=lambda row: row[:2]) == [
        ("7", 1, "a", "c", [], "X", 1.0),
        ("7", 2, "c", "e", ["salary"], "X", 2.0),
        ("7", 3, "e", None, ["salary"], "X", 1.0),
        ("8", 1, "d", None, [], None, None),
    ]
    stood = {file: sorted((r.employee_id, r.version) for r in records_as_of(versions, file).collect()) for file in "abcdz"}
    assert stood == {"a": [("7", 1)], "b": [("7", 1)], "c": [("7", 2)], "d": [("7", 2), ("8", 1)], "z": [("7", 3), ("8", 1)]}


def test_retention_counts_people_who_have_not_left(spark):
    dates = [("2010-01-01", "2010-06-01"), ("2010-01-01", "2014-01-01"), ("2010-01-01", None), ("2015-01-01", "2030-01-01"), ("2018-06-01", None)]
    rows = [{"employee_id": str(i), "job_id": "A", "hire_date": d(hired), "exit_date": d(left)} for i, (hired, left) in enumerate(dates)]
    rows += [{"employee_id": "x", "job_id": "A", "hire_date": d("2025-01-01")}, {"employee_id": "y", "job_id": None, "hire_date": d("2017-12-01")}]
    got = {(r.job_id, r.year): (r.observed, r.leavers, round(r.retention, 6)) for r in retention_curve(lines(spark, rows), "2019-01-01").collect()}
    # One of five left in the first year. Of the three seen for 1461 days (4 years), one left then.
    want = {("A", year): (3, 1, 0.8) for year in (1, 2, 3)} | {("A", 4): (3, 2, round(0.8 * 2 / 3, 6))}
    want |= {("A", year): (1, 2, round(0.8 * 2 / 3, 6)) for year in (5, 6, 7, 8)} | {(None, 1): (1, 0, 1.0)}
    assert got == want


def test_people_with_several_ids(spark):
    rows = [
        {"employee_id": "20", "email": "A@x", "phone_number": "1"},
        {"employee_id": "3", "email": "a@X", "phone_number": "1", "first_name": "Ann", "last_name": "Ox"},
        {"employee_id": "4", "first_name": "ANN", "last_name": "ox", "email": "a@x", "hire_date": d("2020-01-01")},
        {"employee_id": "5", "email": "a@x", "phone_number": "2"},  # only the email agrees
        {"employee_id": "6", "email": "NULL", "phone_number": "null", "hire_date": d("2020-01-01")},
        {"employee_id": "7", "email": "null", "phone_number": "NULL", "hire_date": d("2020-01-01")},
        {"employee_id": "8", "first_name": "Bo", "hire_date": d("2020-01-02")},
        {"employee_id": "9", "first_name": "Bo", "hire_date": d("2020-01-02")},  # no last names
        {"employee_id": None, "email": "a@x", "phone_number": "2"},
    ]
    got = {r[0]: (r[1], r[2]) for r in matching_people(lines(spark, rows + rows[:2])).collect()}
    assert got == {i: ("20", 3) for i in ("20", "3", "4")} | {i: (i, 1) for i in "56789"}


def test_linked_groups_of_chains_stars_and_circles(spark):
    pick = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 300)]
    links = chain + [(400, i) for i in range(401, 480)] + [(i, 500 + (i - 499) % 9) for i in range(500, 509)] + [(1, 1), (None, 2)] + chain[:9]
    pick.shuffle(links)
    rows = linked_groups(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert len(rows) == 201 + 80 + 9
    assert all(row.first == (row.id if row.id < 100 else 100 if row.id < 400 else 400 if row.id < 500 else 500) for row in rows)
    assert linked_groups(spark.createDataFrame([], "a long, b long")).collect() == []


def test_failing_rows_agree_with_the_counts(spark):
    odd = [(1, d("2020-01-01"), None, "ENG")] * 3 + [(1, d("2024-01-01"), d("2024-01-01"), "CLK"), (2, d("2020-01-02"), d("2020-01-01"), "GONE")]
    odd += [(2, d("2019-01-01"), d("2020-01-01"), "ENG"), (2, d("2020-01-02"), d("2020-02-01"), "ENG"), (77, d("2020-01-01"), None, "ENG")]
    tables = edge_tables(spark, job_history=odd)
    counts = {r.check_name: (r.rows_checked, r.failed_rows) for r in audit.audit_hr_tables(tables).collect()}
    assert len(counts) == 12
    assert counts["job_history.repeated"] == (8, 2)
    assert counts["job_history.reversed"] == (8, 1)
    assert counts["job_history.overlapping"] == (8, 4)
    assert counts["job_history.employee_id"] == counts["job_history.job_id"] == (8, 1)
    for check in ("job_history.overlapping", "job_history.repeated", "departments.manager_id", "employees.department_id"):
        assert audit.failing_rows(tables, check).count() == counts[check][1]


def test_nothing_may_follow_a_number_or_date(spark):
    values = spark.createDataFrame([("4500\n",), ("4500",), ("17-JUN-03\n",), ("2003-06-17\n",)], "v string")
    got = values.select(parse_number(F.col("v")), parse_lenient_date(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [(None, None), (4500.0, None), (None, None), (None, None)]


def test_summary_falls_back_to_the_staff_when_reports_are_empty(spark):
    bare = metrics.summary_of_tables(edge_tables(spark, jobs=[], departments=[]), "2025-04-01").first()
    assert (bare.total_employees, bare.max_salary) == (12, m("10000"))
    assert bare.largest_department is bare.highest_turnover_role is bare.top_location is None
    assert 9 < bare.average_tenure < 12
    nobody = metrics.summary_of_tables(edge_tables(spark, employees=[], jobs=[], departments=[])).first()
    assert set(nobody) == {None}


def test_career_paths_need_later_days(spark):
    history = [(1, "ENG", "2001-01-01"), (1, "MGR", "2002-01-01"), (2, "ENG", "2001-01-01"), (2, "MGR", "2001-01-01"), (3, "ENG", "2001-01-01"), (3, "ENG", "2003-01-01"), (40, "??", "2001-01-01")]
    tables = edge_tables(spark, job_history=[(i, d(day), None, job) for i, job, day in history])
    got = {tuple(r.path): (r.people, r.share) for r in career_paths(tables.job_history, tables.employees, tables.jobs, one_in=4).collect()}
    # Persons 1, 2 and 3 are a manager, an engineer and an engineer now.
    assert got == {("Engineer", "Manager"): (1, 0.25), ("Manager", "Engineer"): (1, 0.25)}
    assert career_paths(tables.job_history, tables.employees, tables.jobs, one_in=2).collect() == []
    assert career_paths(tables.job_history.limit(0), tables.employees, tables.jobs).collect() == []


@pytest.mark.parametrize("doubled", [1, 2])
def test_pay_levels_equal_a_regression_on_all_people(spark, doubled):
    staff = read_hr_tables(spark, data_folder("sf0.001")).employees.withColumn("salary", (F.col("salary") * doubled).cast("decimal(12,2)"))
    people = staff.where("salary > 0").select("employee_id", "job_id", "department_id", F.col("salary").cast("double")).collect()
    value = np.log([r.salary for r in people])
    sides = [np.array([[r[c] == name for name in sorted({p[c] for p in people}, key=str)] for r in people], dtype=float) for c in (1, 2)]

    def fitted(*columns):
        design = np.hstack(columns)
        return design @ np.linalg.lstsq(design, value, rcond=None)[0]

    shares = [1 - ((value - fit) ** 2).sum() / ((value - value.mean()) ** 2).sum() for fit in (fitted(sides[0]), fitted(sides[1]), fitted(*sides))]
    got = {r.employee_id: r for r in pay_level_model(staff).collect()}
    assert len(got) == len(people)
    for r, fit in zip(people, fitted(*sides)):
        mine = got[r.employee_id]
        assert [mine.expected_salary, mine.pay_ratio] == pytest.approx([np.exp(fit), r.salary / np.exp(fit)], rel=1e-7)
        assert [mine.job_share, mine.department_share, mine.joint_share] == pytest.approx(shares, abs=1e-9)


def test_pay_levels_of_equal_salaries_and_nobody(spark):
    staff = edge_tables(spark).employees
    same = pay_level_model(staff.withColumn("salary", F.lit(500).cast("decimal(12,2)"))).collect()
    assert len(same) == 12 and all(r.joint_share is None and r.pay_ratio == pytest.approx(1) for r in same)
    assert pay_level_model(staff.where("salary < 0")).collect() == []


def test_sketches_count_people_over_any_folders(spark, scratch):
    # Made-up dumps: each run has 30,000 people, of whom 20,000 were in the run before; every line stands there twice.
    runs = spark.range(3).withColumnRenamed("id", "run").join(spark.range(30_000)).select(
        F.format_string("run%d/all_employees.csv", "run").alias("source_file"),
        F.lit("all_employees").alias("table_name"),
        (F.col("id") + 10_000 * F.col("run")).cast("string").alias("employee_id"),
    )
    nameless = runs.limit(5).withColumn("employee_id", F.lit(None).cast("string"))
    people_sketches(runs.union(runs).union(nameless)).write.parquet(f"{scratch}/sketches")
    stored = spark.read.parquet(f"{scratch}/sketches")
    found = {r.directory: r.people for r in distinct_people(stored).collect()}
    assert found == pytest.approx({"run0": 30_000, "run1": 30_000, "run2": 30_000, None: 50_000}, rel=0.03)
    some = distinct_people(stored.where("directory <> 'run2'")).where("directory is null").first()
    assert some.people == pytest.approx(40_000, rel=0.03)
    assert distinct_people(stored.where("false")).count() == 0


def test_totals_of_places_add_up(spark):
    tables = read_hr_tables(spark, data_folder("odd"))
    sums = {r.level: (r.heads, r.pay) for r in jobs.headcount_cube(spark, data_folder("odd")).groupBy("level").agg(F.sum("employee_count").alias("heads"), F.sum("payroll").alias("pay")).collect()}
    assert sums["region"] == sums["all"] == tuple(tables.employees.agg(F.count("*"), F.sum("salary")).first())
    assert sums["department"] == sums["city"] == sums["country"]
