"""Headline metrics: one-row DataFrames of (value, label).

A metric prefers one report and falls back to the employee table when that report
is missing or lacks the columns (decided from the schema, without running a
job); an empty report is handled inside the plan, so building a metric starts no
job. With nothing to show, value is NULL and label 'N/A'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlens.functions.dates import DEFAULT_AS_OF, as_date, tenure_years
from hrlens.functions.numbers import money_label, one_decimal_text, text_or_na
from hrlens.operators.aggregates import department_places, job_turnover_analysis
from hrlens.session import materialize
from hrlens.sources.tables import HrTables

LOCATION_COLUMNS = ["city", "region", "location_name"]
FALLBACK_LOCATION_COLUMNS = ["city", "region", "location"]


def _has(df: DataFrame | None, *columns: str) -> bool:
    return df is not None and all(c in df.columns for c in columns)


def _labelled(frame: DataFrame, label: Column) -> DataFrame:
    return frame.select("value", label.alias("label"))


def kpi_total_employees(employees: DataFrame) -> DataFrame:
    """Count of all employee rows; NULL (label 'N/A') when there are none."""
    counted = employees.agg(F.count(F.lit(1)).alias("n")).select(
        F.when(F.col("n") > 0, F.col("n")).cast("long").alias("value")
    )
    return _labelled(counted, text_or_na(F.col("value")))


def _arg_best(value: str, score: str, *ties: str) -> Column:
    """The ``value`` of the row with the largest ``score`` (NULL scores last), ties by ``ties`` ascending."""
    key = F.struct(
        F.col(score).isNull(),
        -F.col(score).cast("double"),
        *[F.struct(F.col(t).isNull(), F.col(t)) for t in ties],
    )
    return F.min_by(F.col(value), key)


def kpi_max_salary(job_statistics: DataFrame | None, employees: DataFrame | None) -> DataFrame:
    """Largest max_salary of the job salary statistics; only when that report has no rows,
    the largest salary of all employees. Label like '$26,000'."""
    fallback = (
        employees.agg(F.max(F.col("salary").cast("decimal(12,2)"))).scalar()
        if _has(employees, "salary")
        else F.lit(None).cast("decimal(12,2)")
    )
    if _has(job_statistics, "max_salary"):
        frame = job_statistics.agg(
            F.count(F.lit(1)).alias("n"), F.max(F.col("max_salary").cast("decimal(12,2)")).alias("m")
        ).select(F.when(F.col("n") > 0, F.col("m")).otherwise(fallback).cast("decimal(12,2)").alias("value"))
    elif employees is not None:
        frame = employees.agg(F.count(F.lit(1))).select(fallback.cast("decimal(12,2)").alias("value"))
    else:
        raise ValueError("kpi_max_salary needs the job salary statistics or the employees")
    return _labelled(frame, F.coalesce(money_label(F.col("value")), F.lit("N/A")))


def kpi_largest_department(
    department_salary: DataFrame | None, employees: DataFrame | None = None
) -> DataFrame:
    """Department of the department_salary_analysis row with most staff (ties: lowest name).

    Fallback when that report is unavailable: the most frequent ``department`` of
    the employee rows, if they carry one.
    """
    if _has(department_salary, "department", "employee_count"):
        frame = department_salary.agg(_arg_best("department", "employee_count", "department"))
    elif _has(employees, "department"):
        frame = employees.agg(F.mode(F.col("department"), True))
    else:
        host = department_salary if department_salary is not None else employees
        frame = host.agg(F.lit(None).cast("string"))
    frame = frame.toDF("value").select(F.col("value").cast("string").alias("value"))
    return _labelled(frame, text_or_na(F.col("value")))


def kpi_highest_turnover_role(turnover: DataFrame | None, host: DataFrame | None = None) -> DataFrame:
    """Job title with the highest turnover rate (ties: lowest title); no other source.

    ``host`` only carries the NULL row when the turnover report is unavailable.
    """
    if _has(turnover, "job_title", "turnover_rate"):
        frame = turnover.agg(_arg_best("job_title", "turnover_rate", "job_title"))
    else:
        base = turnover if turnover is not None else host
        frame = base.agg(F.lit(None).cast("string"))
    frame = frame.toDF("value").select(F.col("value").cast("string").alias("value"))
    return _labelled(frame, text_or_na(F.col("value")))


def kpi_average_tenure(
    tenure_rows: DataFrame | None,
    employees: DataFrame | None,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Mean whole-year tenure of the tenure_comparison rows; only when that report has no
    rows, the mean of (as_of - hire_date) in days / 365.25 over employees with a hire
    date. Label like '8.6 Yrs'."""
    if _has(employees, "hire_date"):
        days = F.datediff(as_date(as_of), F.col("hire_date").cast("date"))
        fallback = employees.agg(F.avg(days) / F.lit(365.25)).scalar()
    else:
        fallback = F.lit(None).cast("double")
    if _has(tenure_rows, "tenure"):
        frame = tenure_rows.agg(
            F.count(F.lit(1)).alias("n"), F.avg(F.col("tenure").cast("double")).alias("m")
        ).select(F.when(F.col("n") > 0, F.col("m")).otherwise(fallback).cast("double").alias("value"))
    elif employees is not None:
        frame = employees.agg(F.count(F.lit(1))).select(fallback.cast("double").alias("value"))
    else:
        raise ValueError("kpi_average_tenure needs the tenure report or the employees")
    label = F.when(F.col("value").isNotNull(), F.concat(one_decimal_text(F.col("value")), F.lit(" Yrs")))
    return _labelled(frame, F.coalesce(label, F.lit("N/A")))


def kpi_top_location(location_report: DataFrame | None, employees: DataFrame | None = None) -> DataFrame:
    """City of the single location-report row with most staff (cities are not summed).

    Ties go to the lowest city, then region, country and department. Uses the
    first present of city, region, location_name; fallback: the most frequent
    city, region or location of the employee rows.
    """
    place = next((c for c in LOCATION_COLUMNS if _has(location_report, c)), None)
    if place is not None and _has(location_report, "employee_count"):
        ties = [c for c in ("city", "region", "country", "department") if c in location_report.columns]
        frame = location_report.agg(_arg_best(place, "employee_count", *ties))
    else:
        fallback_col = next((c for c in FALLBACK_LOCATION_COLUMNS if _has(employees, c)), None)
        host = location_report if location_report is not None else employees
        if fallback_col is not None:
            frame = employees.agg(F.mode(F.col(fallback_col), True))
        else:
            frame = host.agg(F.lit(None).cast("string"))
    frame = frame.toDF("value").select(F.col("value").cast("string").alias("value"))
    return _labelled(frame, text_or_na(F.col("value")))


def kpi_summary(
    total_employees: DataFrame,
    max_salary: DataFrame,
    largest_department: DataFrame,
    highest_turnover_role: DataFrame,
    average_tenure: DataFrame,
    top_location: DataFrame,
) -> DataFrame:
    """The six metric values in one row.

    Each metric is a one-row frame; the other five enter as scalar subqueries,
    so the row is built without joins. Spark computes subqueries over one table in
    one pass, so the metrics that read the employees are all among these five.
    """

    def value(frame: DataFrame) -> Column:
        return frame.select("value").scalar()

    return top_location.select(
        value(total_employees).cast("long").alias("total_employees"),
        value(max_salary).cast("decimal(12,2)").alias("max_salary"),
        value(largest_department).cast("string").alias("largest_department"),
        value(highest_turnover_role).cast("string").alias("highest_turnover_role"),
        value(average_tenure).cast("double").alias("average_tenure"),
        F.col("value").cast("string").alias("top_location"),
    )


def _staff_totals(employees: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Headcount, highest salary and service per department and job id: all that the metrics ask of the staff."""
    days = F.datediff(as_date(as_of), F.col("hire_date"))
    return employees.groupBy("department_id", "job_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("salary").alias("salary"),
        F.sum(F.coalesce(tenure_years(F.col("hire_date"), as_of), F.lit(0))).alias("years"),
        F.sum(days).alias("days"),
        F.count("hire_date").alias("hired"),
    )


def summary_of_tables(tables: HrTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """``kpi_summary`` straight from the HR tables, reading the employees once.

    Their totals per department and job are written to the shared folder. Every metric, and every fallback for
    an empty report, is computed from those few rows.
    """
    totals = materialize(_staff_totals(tables.employees, as_of), "staff-totals")
    names = tables.departments.select("department_id", F.col("department_name").alias("department"))
    per_department = totals.groupBy("department_id").agg(F.sum("n").alias("n"))
    headcount = F.sum(F.coalesce("n", F.lit(0))).alias("employee_count")
    places = department_places(tables).join(per_department, "department_id", "left")
    titled = totals.join(tables.jobs, "job_id")
    holders = titled.groupBy("job_title").agg(F.sum("n").alias("current_employees"))
    service = totals.join(names.select("department_id", F.lit(True).alias("known")), "department_id", "left").agg(
        F.coalesce(
            F.sum(F.when(F.col("known"), F.col("years"))) / F.sum(F.when(F.col("known"), F.col("n"))),
            F.try_divide(F.sum("days"), F.sum("hired")) / F.lit(365.25),
        ).alias("value")
    )
    return kpi_summary(
        total_employees=totals.agg(F.sum("n").alias("value")),
        max_salary=kpi_max_salary(titled.select(F.col("salary").alias("max_salary")), totals),
        largest_department=kpi_largest_department(per_department.join(names, "department_id").groupBy("department").agg(headcount)),
        highest_turnover_role=kpi_highest_turnover_role(job_turnover_analysis(tables, holders)),
        average_tenure=service,
        top_location=kpi_top_location(places.groupBy("region", "country", "city", "department").agg(headcount)),
    )
