"""Reports on what people earned when they were hired, in each job and month, and since.

Pay history has one record per change of pay, with later corrections. A person's
hire record is that with the earliest start date; of several with that date, the
one entered last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlens.functions.dates import DEFAULT_AS_OF, as_date
from hrlens.functions.numbers import cents, mean_money, percent_change
from hrlens.operators.charts import growth_range


def hire_records(pay_history: DataFrame) -> DataFrame:
    """One row per person: start date, department and salary of the hire record.

    A grouped minimum, so records of one person are combined before the shuffle.
    """
    earliest_then_latest_entry = F.struct("start_date", -F.col("record_id"))
    record = F.struct("start_date", "department_id", "salary")
    firsts = pay_history.groupBy("employee_id").agg(F.min_by(record, earliest_then_latest_entry).alias("record"))
    return firsts.select("employee_id", "record.*")


def department_starting_pay(pay_history: DataFrame, departments: DataFrame) -> DataFrame:
    """Hires and mean, lowest and highest starting salary per department name and hire year.

    People whose hire record names no known department are left out. Records are
    first summed up per department id, so few rows meet the department names.
    """
    per_id = (
        hire_records(pay_history)
        .groupBy("department_id", F.year("start_date").cast("long").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("hires"),
            F.sum(cents(F.col("salary"))).alias("sum_cents"),
            F.count("salary").alias("n_salary"),
            F.min("salary").alias("lowest"),
            F.max("salary").alias("highest"),
        )
    )
    named = per_id.join(departments.select("department_id", "department_name"), "department_id")
    return (
        named.groupBy(F.col("department_name").alias("department"), "year")
        .agg(
            F.sum("hires").cast("long").alias("hires"),
            mean_money(F.sum("sum_cents"), F.sum("n_salary")).alias("avg_starting_salary"),
            F.min("lowest").alias("min_starting_salary"),
            F.max("highest").alias("max_starting_salary"),
        )
    )


def personal_salary_growth(pay_history: DataFrame, employees: DataFrame) -> DataFrame:
    """Each current employee's salary against their own salary at hire, with its growth range.

    Employees without pay history are left out. ``charts.salary_growth_buckets``
    counts the result's employees per range.
    """
    firsts = hire_records(pay_history).select("employee_id", F.col("salary").alias("first_salary"))
    growth = employees.select("employee_id", "salary").join(firsts, "employee_id").select(
        "employee_id",
        "first_salary",
        "salary",
        percent_change(F.col("salary"), F.col("first_salary")).alias("growth_pct"),
    )
    return growth.withColumn("growth_range", growth_range(F.col("growth_pct")))


def records_in_force(pay_history: DataFrame) -> DataFrame:
    """One row per person and start date: department and salary of the record entered last.

    A person then has at most one row a day, however many corrections there were; these are combined before the shuffle.
    """
    last = F.max_by(F.struct("department_id", "salary"), "record_id").alias("record")
    return pay_history.groupBy("employee_id", "start_date").agg(last).select("employee_id", "start_date", "record.*")


def salary_at_job_change(pay_history: DataFrame, job_history: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Every past job with the salary on its first and last day, and the change in percent.

    The salary on a day is that of the record with the latest start up to then; it is NULL without one, or if that record
    has none. A job without an end date runs to ``as_of``. Each person's records travel once, as an array by date, so
    a job looks its days up in place.
    """
    records = records_in_force(pay_history).groupBy("employee_id")
    records = records.agg(F.collect_list(F.struct("start_date", "salary")).alias("records"))

    def salary_on(day: Column) -> Column:
        return F.array_max(F.filter("records", lambda record: record["start_date"] <= day))["salary"]

    jobs = job_history.join(records, "employee_id", "left").select(
        "employee_id",
        "job_id",
        "start_date",
        "end_date",
        salary_on(F.col("start_date")).alias("salary_at_start"),
        salary_on(F.coalesce("end_date", as_date(as_of))).alias("salary_at_end"),
    )
    return jobs.withColumn("growth_pct", percent_change(F.col("salary_at_end"), F.col("salary_at_start")))


def last_days(employees: DataFrame, job_history: DataFrame) -> DataFrame:
    """(employee_id, last_day) of everyone who is or was employed; NULL for those who still are.

    People who are not in ``employees`` left at the end of their last job in ``job_history``; without one they are unknown.
    """
    current = employees.select("employee_id", F.lit(None).cast("date").alias("last_day")).distinct()
    past = job_history.groupBy("employee_id").agg(F.max("end_date").alias("last_day")).where("last_day is not null")
    return current.union(past.join(current, "employee_id", "left_anti"))


def monthly_payroll(
    pay_history: DataFrame, employees: DataFrame, job_history: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Headcount, salary total and missing salaries per department for each month before ``as_of``.

    A person counts in the department, and with the salary, of the record that holds on the last day of the month, if
    they are employed that day. Each record only adds a row for the month it begins to count and one for the month it no longer
    does. These are summed per department and month; running totals over those few rows fill the months between.
    """
    person = Window.partitionBy("employee_id").orderBy("start_date")
    records = records_in_force(pay_history).withColumn("next", F.lead("start_date").over(person))
    records = records.join(last_days(employees, job_history), "employee_id")
    until = F.least(F.date_sub("next", 1), "last_day", F.date_sub(as_date(as_of), 1))
    # The month after the last one whose last day is covered.
    ended = F.trunc(F.date_add(until, 1), "month")
    counted = records.select("department_id", "salary", F.trunc("start_date", "month").alias("first"), ended.alias("ended")).where("first < ended")

    def change(month: str, sign: int) -> Column:
        salary = (F.coalesce("salary", F.lit(0)) * sign).cast("decimal(22,2)")
        missing = F.when(F.col("salary").isNull(), sign).otherwise(0)
        return F.struct(F.col(month).alias("month"), F.lit(sign).alias("people"), salary.alias("pay"), missing.alias("missing"))

    changes = counted.select("department_id", F.inline(F.array(change("first", 1), change("ended", -1))))
    changes = changes.groupBy("department_id", "month").agg(*[F.sum(c).alias(c) for c in ("people", "pay", "missing")])
    department = Window.partitionBy("department_id").orderBy("month")
    totals = changes.select(
        "department_id",
        "month",
        F.coalesce(F.lead("month").over(department), F.add_months("month", 1)).alias("next"),
        F.sum("people").over(department).alias("headcount"),
        F.sum("pay").over(department).cast("decimal(22,2)").alias("payroll"),
        F.sum("missing").over(department).alias("missing_salaries"),
    )
    months = F.explode(F.expr("sequence(month, add_months(next, -1), interval 1 month)")).alias("month")
    return totals.where("headcount > 0").select("department_id", months, "headcount", "payroll", "missing_salaries")
