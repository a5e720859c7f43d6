"""Grouped reports: headcounts, salary statistics, bands, experience and turnover.

Pattern used throughout: aggregate the large table by its foreign key first
(Spark combines partial aggregates map-side, so a hot department or job costs no
more than any other), then join the small result to the dimension tables, then
regroup by the names the report shows. Catalyst does not push aggregates below
joins by itself.

Means are exact: sums of cents (or of 31sts of a month) divided by counts and
rounded half away from zero, never a pre-rounded decimal average.

Reports that take ``totals`` start from ``staff_totals`` instead of the employees, so
a caller that needs several of them reads the employees once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.functions.dates import DEFAULT_AS_OF, as_date, month_diff_31sts
from hrlens.functions.numbers import cents, mean_money, round_ratio, whole_quotient
from hrlens.operators.scan import scan_groups
from hrlens.sources.tables import HrTables

NO_DEPARTMENT = "N/A"


def _salary_parts(prefix: str = "") -> list:
    return [
        F.count(F.lit(1)).alias(f"{prefix}n"),
        F.sum(cents(F.col("salary"))).alias(f"{prefix}sum_cents"),
        F.count("salary").alias(f"{prefix}n_salary"),
    ]


def _salary_range_parts() -> list:
    return [*_salary_parts(), F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary")]


def _experience_parts(as_of: dt.date | str) -> list:
    return [F.sum(month_diff_31sts(as_date(as_of), F.col("hire_date"))).alias("sum_m31"), F.count("hire_date").alias("n_hired")]


def staff_totals(tables: HrTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Headcount, salaries and experience of all employees per department id, job id and salary band."""
    return tables.employees.groupBy("department_id", "job_id", salary_band(F.col("salary")).alias("salary_range")).agg(
        *_salary_range_parts(), *_experience_parts(as_of)
    )


def department_salary_analysis(tables: HrTables, totals: DataFrame | None = None) -> DataFrame:
    """Headcount and mean, minimum and maximum salary per department name (assigned staff).

    Departments sharing an exact name merge; departments without staff are absent.
    """
    per_id = totals if totals is not None else tables.employees.groupBy("department_id").agg(*_salary_range_parts())
    named = per_id.join(tables.departments.select("department_id", "department_name"), "department_id")
    by_name = named.groupBy(F.col("department_name").alias("department")).agg(
        F.sum("n").alias("employee_count"),
        F.sum("sum_cents").alias("sum_cents"),
        F.sum("n_salary").alias("n_salary"),
        F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
    )
    return by_name.select(
        "department",
        F.col("employee_count").cast("long").alias("employee_count"),
        mean_money(F.col("sum_cents"), F.col("n_salary")).alias("avg_salary"),
        "min_salary",
        "max_salary",
    )


def department_places(tables: HrTables) -> DataFrame:
    """Region, country, city and name of every department whose location, country and region all exist."""
    return (
        tables.regions.select("region_id", F.col("region_name").alias("region"))
        .join(tables.countries.select("country_id", F.col("country_name").alias("country"), "region_id"), "region_id")
        .join(tables.locations.select("location_id", "city", "country_id"), "country_id")
        .join(
            tables.departments.select("department_id", F.col("department_name").alias("department"), "location_id"),
            "location_id",
        )
    )


def location_headcount(tables: HrTables, totals: DataFrame | None = None) -> DataFrame:
    """Headcount and mean salary per region, country, city and department name.

    A department takes part only when its location, that location's country and
    the country's region all exist; departments without staff give 0 and 0.
    """
    per_id = totals if totals is not None else tables.employees.groupBy("department_id").agg(*_salary_parts())
    staffed = department_places(tables).join(per_id, "department_id", "left")
    grouped = staffed.groupBy("region", "country", "city", "department").agg(
        F.sum(F.coalesce("n", F.lit(0))).alias("employee_count"),
        F.sum("sum_cents").alias("sum_cents"),
        F.sum("n_salary").alias("n_salary"),
    )
    return grouped.select(
        "region",
        "country",
        "city",
        "department",
        F.col("employee_count").cast("long").alias("employee_count"),
        F.coalesce(mean_money(F.col("sum_cents"), F.col("n_salary")), F.lit(0).cast("decimal(12,2)")).alias(
            "average_salary"
        ),
    )


def headcount_cube(tables: HrTables) -> DataFrame:
    """Headcount and payroll per department name, and the totals of every city, country, region and of all staff.

    ``level`` tells what a row counts: department, city, country, region or all; the columns below that level are NULL.
    Staff without a department, or whose department has no known place, are in one region row whose names are all NULL,
    so the regions add up to the total. Unpaid staff count as heads; a payroll without any salary is 0.

    Staff are summed per department first, so the subtotals are made of one row per department.
    """
    per_id = tables.employees.groupBy("department_id").agg(F.count("*").alias("n"), F.sum("salary").alias("pay"))
    placed = department_places(tables).join(per_id, "department_id", "full")
    names = ["region", "country", "city", "department"]
    totals = placed.rollup(*names).agg(
        F.grouping_id(*names).alias("left_out"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("employee_count"),
        F.coalesce(F.sum("pay"), F.lit(0)).cast("decimal(22,2)").alias("payroll"),
    )
    level = F.element_at(F.array(*map(F.lit, ["department", "city", "country", "region", "all"])), F.bit_count("left_out") + 1)
    known = totals.withColumn("level", level).where("region is not null or level in ('region', 'all')")
    return known.select("level", *names, "employee_count", "payroll")


def _median_of_groups(values: DataFrame, group: list[str]) -> DataFrame:
    """Exact median of salary per group from (group, salary, _n) counts of non-NULL salaries.

    The running count over distinct salaries (``scan_groups``) locates the one or
    two middle values; the median is their mean, computed in cents. Only distinct
    salaries travel, and a large group is spread over many tasks.
    """
    scanned = scan_groups(values, group, [F.col("salary").asc()], sums={"k": F.col("_n")})
    total = F.col("k_total")
    low = whole_quotient(total - 1, F.lit(2).cast("long"))
    high = whole_quotient(total, F.lit(2).cast("long"))
    start = F.col("k_before")
    stop = F.col("k_before") + F.col("_n")
    covers_low = (start <= low) & (low < stop)
    covers_high = (start <= high) & (high < stop)
    medians = scanned.groupBy(*group).agg(
        F.max(F.when(covers_low, cents(F.col("salary")))).alias("_low_cents"),
        F.max(F.when(covers_high, cents(F.col("salary")))).alias("_high_cents"),
    )
    return medians.select(
        *group,
        ((F.col("_low_cents") + F.col("_high_cents")).cast("double") / F.lit(200.0)).alias("median_salary"),
    )


def job_salary_statistics(tables: HrTables, with_median: bool = True, totals: DataFrame | None = None) -> DataFrame:
    """Count, mean, median, minimum and maximum salary per job and department name.

    Employees whose job_id is in jobs; staff without a (known) department are
    grouped under 'N/A'. Rows are ordered by avg_salary descending, NULL first.
    ``with_median=False`` skips the median (NULL) for callers needing only extremes.
    """
    jobs = tables.jobs.select("job_id", "job_title")
    departments = tables.departments.select("department_id", "department_name")
    group = ["job_id", "job_title", "department"]

    def named(frame: DataFrame) -> DataFrame:
        return (
            frame.join(jobs, "job_id", "inner")
            .join(departments, "department_id", "left")
            .withColumn("department", F.coalesce("department_name", F.lit(NO_DEPARTMENT)))
        )

    per_key = totals if totals is not None else tables.employees.groupBy("job_id", "department_id").agg(*_salary_range_parts())
    stats = named(per_key).groupBy(*group).agg(
        F.sum("n").alias("total_employees"),
        F.sum("sum_cents").alias("sum_cents"),
        F.sum("n_salary").alias("n_salary"),
        F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
    )
    if with_median:
        paid = tables.employees.where(F.col("salary").isNotNull()).select("job_id", "department_id", "salary")
        values = named(paid).groupBy(*group, "salary").agg(F.count(F.lit(1)).alias("_n"))
        medians = _median_of_groups(values, group)
        stats = stats.join(medians, group, "left")
    else:
        stats = stats.withColumn("median_salary", F.lit(None).cast("double"))
    out = stats.select(
        *group,
        F.col("total_employees").cast("long").alias("total_employees"),
        mean_money(F.col("sum_cents"), F.col("n_salary")).alias("avg_salary"),
        "median_salary",
        "min_salary",
        "max_salary",
    )
    return out.orderBy(
        F.col("avg_salary").desc_nulls_first(), F.col("job_id").asc_nulls_last(), F.col("department").asc_nulls_last()
    )


def salary_band(salary: F.Column, low: int = 3000, high: int = 7000) -> F.Column:
    """Band label: Low below ``low``, Mid from ``low`` to ``high`` inclusive, High otherwise.

    A NULL salary is neither below nor between, so it lands in High.
    """
    return (
        F.when(salary < F.lit(low), F.lit(f"Low ( < ${low} )"))
        .when(salary.between(F.lit(low), F.lit(high)), F.lit(f"Mid ( ${low} - ${high} )"))
        .otherwise(F.lit(f"High ( > ${high} )"))
    )


def salary_distribution(
    tables: HrTables, low: int = 3000, high: int = 7000, totals: DataFrame | None = None
) -> DataFrame:
    """Number of employees (all rows) in the Low, Mid and High bands; empty bands are absent.

    ``totals`` have the default bands, whatever ``low`` and ``high`` are.
    """
    if totals is not None:
        return totals.groupBy("salary_range").agg(F.sum("n").cast("long").alias("employee_count"))
    return tables.employees.groupBy(salary_band(F.col("salary"), low, high).alias("salary_range")).agg(
        F.count(F.lit(1)).cast("long").alias("employee_count")
    )


def _title_salary_and_experience(tables: HrTables, as_of: dt.date | str, totals: DataFrame | None = None) -> DataFrame:
    per_job = totals if totals is not None else tables.employees.groupBy("job_id").agg(*_salary_parts(), *_experience_parts(as_of))
    titled = per_job.join(tables.jobs.select("job_id", "job_title"), "job_id", "inner")
    return titled.groupBy("job_title").agg(
        F.sum("sum_cents").alias("sum_cents"),
        F.sum("n_salary").alias("n_salary"),
        F.sum("sum_m31").alias("sum_m31"),
        F.sum("n_hired").alias("n_hired"),
    )


def job_experience_salary(
    tables: HrTables, as_of: dt.date | str = DEFAULT_AS_OF, totals: DataFrame | None = None
) -> DataFrame:
    """Mean salary and mean fractional years since hire per job title.

    Years are month differences / 12 (negative for planned hires), averaged over
    known hire dates and rounded to one place: the exact mean is
    sum(31sts) / (372 x count). ``totals`` must be of the same day.
    """
    per_title = _title_salary_and_experience(tables, as_of, totals)
    tenths = round_ratio(F.col("sum_m31") * F.lit(10), F.col("n_hired") * F.lit(372))
    return per_title.select(
        "job_title",
        mean_money(F.col("sum_cents"), F.col("n_salary")).alias("avg_salary"),
        (tenths.cast("double") / F.lit(10.0)).alias("avg_experience_years"),
    )


def top_bottom_jobs(tables: HrTables, k: int = 5, totals: DataFrame | None = None) -> DataFrame:
    """The k titles with the highest mean salary, then the k with the lowest.

    Ties are broken by title. With fewer than 2k titles a title can appear in both
    halves. Row order is part of the result.
    """
    per_title = _title_salary_and_experience(tables, DEFAULT_AS_OF, totals).select(
        "job_title", mean_money(F.col("sum_cents"), F.col("n_salary")).alias("avg_salary")
    )
    highest = [F.col("avg_salary").desc_nulls_first(), F.col("job_title").asc_nulls_last()]
    lowest = [F.col("avg_salary").asc_nulls_last(), F.col("job_title").asc_nulls_last()]
    avg, title = F.col("avg_salary"), F.col("job_title")
    # One ascending key per half that reproduces that half's order, so the two
    # k-row halves are put in order by a plain sort, with no window.
    keys = [
        F.struct(avg.isNotNull().alias("a"), (-avg).alias("b"), title.isNull().alias("c"), title.alias("d")),
        F.struct(avg.isNull().alias("a"), avg.alias("b"), title.isNull().alias("c"), title.alias("d")),
    ]
    # Each half is a TakeOrderedAndProject: every task keeps its own top k and the
    # k-row results are merged.
    halves = [
        per_title.orderBy(*order).limit(k).select("job_title", "avg_salary", F.lit(half).alias("_half"), key.alias("_key"))
        for half, (order, key) in enumerate(zip((highest, lowest), keys))
    ]
    return halves[0].unionByName(halves[1]).orderBy("_half", "_key").select("job_title", "avg_salary")


def job_turnover_analysis(tables: HrTables, current: DataFrame | None = None) -> DataFrame:
    """Per job title: distinct current holders, distinct past holders and their share.

    "Turnover" counts people who held the title in job history (whether or not
    they still work here), not leavers; one person can count on both sides.
    Counting distinct (title, employee) pairs first spreads a large title over
    many tasks; summing per-id counts instead would double count titles shared by
    several job ids. Ids absent from jobs count nowhere. A caller that has the number of
    ``current_employees`` per job_title already passes it as ``current``.
    """
    titles = tables.jobs.select("job_id", "job_title")

    def holders(frame: DataFrame, alias: str) -> DataFrame:
        pairs = frame.select("job_id", "employee_id").join(titles, "job_id", "inner")
        distinct_pairs = pairs.select("job_title", "employee_id").distinct()
        return distinct_pairs.groupBy("job_title").agg(F.count(F.lit(1)).alias(alias))

    current = current if current is not None else holders(tables.employees, "current_employees")
    past = holders(tables.job_history, "past_employees")
    every_title = titles.select("job_title").distinct()
    merged = every_title.join(current, "job_title", "left").join(past, "job_title", "left")
    cur = F.coalesce("current_employees", F.lit(0)).cast("long")
    old = F.coalesce("past_employees", F.lit(0)).cast("long")
    rate = F.when(cur + old == 0, F.lit(0.0)).otherwise(
        (old.cast("double") * F.lit(100.0)) / (cur + old).cast("double")
    )
    return merged.select(
        "job_title",
        cur.alias("current_employees"),
        old.alias("past_employees"),
        rate.alias("turnover_rate"),
    )
