"""Key lookups over employees and departments: names, tenure, rosters, directories.

Lookups that the reports need per row (department name, tenure) are joins and
column expressions, never one query per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.functions.dates import DEFAULT_AS_OF, tenure_years
from hrlens.functions.text import full_name
from hrlens.sources.tables import HrTables

DEPARTMENT_NOT_FOUND = "Department not found"
NO_MANAGER = "No Manager"
NO_PHONE = "N/A"


def assigned_staff(tables: HrTables) -> DataFrame:
    """Employees whose department_id matches a departments row, with the department's name.

    departments is a small dimension, so this join is a broadcast hash join and the
    employee rows are never shuffled for it.
    """
    departments = tables.departments.select("department_id", F.col("department_name").alias("department"))
    return tables.employees.join(departments, "department_id", "inner")


def department_name_lookup(tables: HrTables) -> DataFrame:
    """Department name of every department id that employees carry.

    One row per distinct employees.department_id (NULL is one row); the stored
    name, or 'Department not found' for an unknown id, a NULL id or a NULL name.
    """
    ids = tables.employees.select("department_id").distinct()
    names = tables.departments.select("department_id", "department_name")
    return ids.join(names, "department_id", "left").select(
        "department_id", F.coalesce("department_name", F.lit(DEPARTMENT_NOT_FOUND)).alias("department_name")
    )


def employee_tenure(tables: HrTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Whole years of service of every employee at ``as_of`` (planned hires get 0)."""
    return tables.employees.select("employee_id", tenure_years(F.col("hire_date"), as_of).alias("tenure"))


def _department_name_for(tables: HrTables, department_id: int) -> DataFrame:
    return tables.departments.where(F.col("department_id") == F.lit(department_id)).select(
        "department_id", F.col("department_name").alias("_dept_name")
    )


def department_roster(tables: HrTables, department_id: int = 50) -> DataFrame:
    """Staff of one department: id, full name, salary, hire date and the department name.

    The filter on department_id reaches the Parquet scan; the name lookup is a
    left join to the (at most one) matching departments row.
    """
    staff = tables.employees.where(F.col("department_id") == F.lit(department_id))
    name = _department_name_for(tables, department_id)
    return staff.join(name, "department_id", "left").select(
        "employee_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("name"),
        "salary",
        "hire_date",
        F.coalesce("_dept_name", F.lit(DEPARTMENT_NOT_FOUND)).alias("department"),
    )


def department_rosters(tables: HrTables) -> DataFrame:
    """The roster rows of every department at once, with department_id.

    Employees with a NULL or unknown department belong to no roster.
    """
    departments = tables.departments.select(
        "department_id", F.coalesce("department_name", F.lit(DEPARTMENT_NOT_FOUND)).alias("department")
    )
    return tables.employees.join(departments, "department_id", "inner").select(
        "department_id",
        "employee_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("name"),
        "salary",
        "hire_date",
        "department",
    )


def _manager_names(tables: HrTables) -> DataFrame:
    return tables.employees.select(
        F.col("employee_id").alias("_mgr_id"),
        full_name(F.col("first_name"), F.col("last_name")).alias("_mgr_name"),
    )


def _directory_rows(staff: DataFrame, tables: HrTables, narrow_managers: bool = False) -> DataFrame:
    jobs = tables.jobs.select("job_id", "job_title")
    departments = tables.departments.select("department_id", F.col("department_name").alias("department"))
    with_job = staff.join(jobs, "job_id", "inner").join(departments, "department_id", "inner")
    # The manager may sit in any department, so this is a join against all
    # employees: a shuffle join, where adaptive execution splits a manager with
    # very many reports (a skewed key on the left side of a left outer join).
    # For one department, the employee table is first cut down to the managers
    # that department names (a semi join against its distinct manager ids, which
    # Spark broadcasts when small), so the full table is scanned but not shuffled.
    managers = _manager_names(tables)
    if narrow_managers:
        wanted = with_job.select(F.col("manager_id").alias("_mgr_id")).where(F.col("_mgr_id").isNotNull()).distinct()
        managers = managers.join(wanted, "_mgr_id", "left_semi")
    linked = with_job.join(managers, with_job["manager_id"] == managers["_mgr_id"], "left")
    return linked.select(
        "department_id",
        "employee_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("name"),
        "email",
        F.coalesce("phone_number", F.lit(NO_PHONE)).alias("phone"),
        "hire_date",
        "job_title",
        "salary",
        F.coalesce("_mgr_name", F.lit(NO_MANAGER)).alias("manager"),
        "department",
    )


def employee_directory(tables: HrTables, department_id: int = 50) -> DataFrame:
    """Contact list of one department with job title and manager name.

    Only staff whose job_id is in jobs (and whose department exists) appear; the
    phone is 'N/A' when missing and the manager 'No Manager' when there is none.
    """
    staff = tables.employees.where(F.col("department_id") == F.lit(department_id))
    return _directory_rows(staff, tables, narrow_managers=True).drop("department_id")


def employee_directories(tables: HrTables) -> DataFrame:
    """The contact directory of every department at once, with department_id."""
    return _directory_rows(tables.employees, tables)
