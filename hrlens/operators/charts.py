"""Chart datasets of the dashboard, derived from the published reports.

Each function takes report DataFrames (straight from the report operators, or
read back from the published CSV files) and returns the rows a chart draws.
Whole-table statistics (regression fit, histogram range) are scalar subqueries:
Spark computes them once and uses the values as constants, with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.functions.numbers import cents, mean_money, money_label, one_decimal_text, whole_quotient

SALARY_METRICS = ["avg_salary", "min_salary", "max_salary"]

# Salary growth ranges: (order, label, inclusive upper edge); the last has no edge.
GROWTH_BUCKETS = [
    (1, "Decrease >50%", -50.0001),
    (2, "Decrease 0-50%", -0.0001),
    (3, "No Change", 0.0001),
    (4, "Increase 0-50%", 50.0001),
    (5, "Increase >50%", None),
]


def department_salary_series(department_salary: DataFrame) -> DataFrame:
    """Mean, minimum and maximum salary per department as three series (one row each).

    rounded_value is the value rounded to a whole number with halves to even.
    """
    wide = department_salary.select("department", *[F.col(c).cast("double").alias(c) for c in SALARY_METRICS])
    long = wide.unpivot(["department"], SALARY_METRICS, "metric", "value")
    return long.select("department", "metric", "value", F.bround("value", 0).alias("rounded_value"))


def experience_salary_trend(experience_salary: DataFrame) -> DataFrame:
    """Least-squares line of mean salary on mean experience, one unweighted point per title.

    The fit is over titles (already averaged), not over employees. slope,
    intercept and r2 repeat on every row; all are NULL with fewer than two
    points or when every x is equal (r2 is 1 when every y is equal).
    """
    points = experience_salary.where(
        F.col("avg_experience_years").isNotNull() & F.col("avg_salary").isNotNull()
    ).select(
        "job_title",
        F.col("avg_experience_years").cast("double").alias("avg_experience_years"),
        F.col("avg_salary").cast("double").alias("avg_salary"),
    )
    x, y = F.col("avg_experience_years"), F.col("avg_salary")
    # Exact decimal sums (x has one decimal place, y two) make the fit independent
    # of row order and partitioning; only the final ratios are floating point.
    xd = x.cast("decimal(20,1)")
    yd = y.cast("decimal(20,2)")
    sums = points.agg(
        F.count(F.lit(1)).cast("decimal(20,0)").alias("n"),
        F.sum(xd).alias("sx"),
        F.sum(yd).alias("sy"),
        F.sum(xd * xd).alias("sxx"),
        F.sum(xd * yd).alias("sxy"),
        F.sum(yd * yd).alias("syy"),
    )
    n = F.col("n")
    cxx = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    cxy = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    cyy = (n * F.col("syy") - F.col("sy") * F.col("sy")).cast("double")
    defined = (n >= 2) & (cxx != 0)
    slope_value = F.when(defined, cxy / cxx)
    fit = sums.select(
        F.struct(
            slope_value.alias("slope"),
            F.when(defined, (F.col("sy").cast("double") - slope_value * F.col("sx").cast("double")) / n.cast("double")).alias(
                "intercept"
            ),
            F.when(defined, F.when(cyy == 0, F.lit(1.0)).otherwise((cxy * cxy) / (cxx * cyy))).alias("r2"),
        ).alias("fit")
    ).scalar()
    slope, intercept, r2 = fit.getField("slope"), fit.getField("intercept"), fit.getField("r2")
    return points.select(
        "job_title",
        "avg_experience_years",
        "avg_salary",
        (slope * x + intercept).alias("fitted_salary"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        r2.alias("r2"),
    )


def hiring_trends(employees: DataFrame) -> DataFrame:
    """Hires per calendar year (rows with a hire date, planned hires included), in year order."""
    return (
        employees.where(F.col("hire_date").isNotNull())
        .groupBy(F.year("hire_date").cast("long").alias("year"))
        .agg(F.count(F.lit(1)).cast("long").alias("hires"))
        .orderBy("year")
    )


def department_hiring_trends(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Hires per department name and calendar year, with the mean salary of that cohort.

    Assigned staff with a hire date; departments sharing a name merge. Employees
    are first counted per (department id, year) -- combined map-side -- so only
    one small row per pair meets the department names. avg_salary is the exact
    mean of the cohort's non-NULL salaries, to two places, halves away from zero.
    """
    per_id = (
        employees.where(F.col("hire_date").isNotNull())
        .groupBy("department_id", F.year("hire_date").cast("long").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("hires"),
            F.sum(cents(F.col("salary"))).alias("sum_cents"),
            F.count("salary").alias("n_salary"),
        )
    )
    named = per_id.join(departments.select("department_id", "department_name"), "department_id")
    by_name = named.groupBy(F.col("department_name").alias("department"), "year").agg(
        F.sum("hires").cast("long").alias("hires"),
        F.sum("sum_cents").alias("sum_cents"),
        F.sum("n_salary").alias("n_salary"),
    )
    return by_name.select(
        "department", "year", "hires", mean_money(F.col("sum_cents"), F.col("n_salary")).alias("avg_salary")
    ).orderBy("department", "year")


def turnover_ranking(turnover: DataFrame) -> DataFrame:
    """Titles by turnover rate, lowest first, with a percent label such as '16.7%'."""
    rows = turnover.where(F.col("job_title").isNotNull() & F.col("turnover_rate").isNotNull())
    return rows.select(
        "job_title",
        F.col("turnover_rate").cast("double").alias("turnover_rate"),
        F.concat(one_decimal_text(F.col("turnover_rate")), F.lit("%")).alias("label"),
    ).orderBy("turnover_rate", "job_title")


def tenure_histogram(tenure_rows: DataFrame, max_bins: int = 20) -> DataFrame:
    """Percent of rows per tenure band of whole years, at most ``max_bins`` bands.

    With m and M the smallest and largest tenure, the band width is the smallest
    whole number w with max_bins * w >= M - m + 1; band k covers
    [m + k*w, m + (k+1)*w). Only non-empty bands appear.
    """
    values = tenure_rows.where(F.col("tenure").isNotNull()).select(F.col("tenure").cast("long").alias("t"))
    stats = values.agg(
        F.struct(F.min("t").alias("lo"), F.max("t").alias("hi"), F.count(F.lit(1)).alias("n")).alias("s")
    ).scalar()
    lo, hi, n = stats.getField("lo"), stats.getField("hi"), stats.getField("n")
    bins = F.lit(max_bins).cast("long")
    width = whole_quotient(hi - lo + bins, bins)
    band = whole_quotient(F.col("t") - lo, width)
    counted = values.groupBy(band.alias("k")).agg(F.count(F.lit(1)).alias("employee_count"))
    return counted.select(
        (lo + F.col("k") * width).cast("long").alias("bin_start"),
        (lo + (F.col("k") + 1) * width).cast("long").alias("bin_end"),
        F.col("employee_count").cast("long").alias("employee_count"),
        (F.col("employee_count").cast("double") * F.lit(100.0) / n.cast("double")).alias("pct"),
    ).orderBy("bin_start")


def salary_band_ranking(distribution: DataFrame) -> DataFrame:
    """Salary bands by headcount, largest first (ties by band label)."""
    rows = distribution.where(F.col("salary_range").isNotNull() & F.col("employee_count").isNotNull())
    return rows.select("salary_range", F.col("employee_count").cast("long").alias("employee_count")).orderBy(
        F.col("employee_count").desc(), F.col("salary_range").asc()
    )


def location_salary_points(location_report: DataFrame) -> DataFrame:
    """City, department, mean salary and headcount per location-report row; no regrouping."""
    needed = ["city", "average_salary", "employee_count"]
    rows = location_report
    for column in needed:
        rows = rows.where(F.col(column).isNotNull())
    department = F.col("department") if "department" in location_report.columns else F.lit(None).cast("string")
    return rows.select(
        "city",
        department.alias("department"),
        F.col("average_salary").cast("decimal(12,2)").alias("average_salary"),
        F.col("employee_count").cast("long").alias("employee_count"),
    )


def growth_bucket(growth: F.Column) -> F.Column:
    """Order (1-5) of the growth range holding ``growth``; ranges include their upper edge."""
    expr = None
    for order, _, edge in GROWTH_BUCKETS:
        if edge is None:
            expr = expr.otherwise(F.lit(order))
        elif expr is None:
            expr = F.when(growth <= F.lit(edge), F.lit(order))
        else:
            expr = expr.when(growth <= F.lit(edge), F.lit(order))
    return expr


def growth_range(growth: F.Column) -> F.Column:
    """Label of the growth range holding ``growth``."""
    labels = F.array(*[F.lit(label) for _, label, _ in GROWTH_BUCKETS])
    return F.element_at(labels, growth_bucket(growth))


def salary_growth_buckets(growth_rows: DataFrame) -> DataFrame:
    """Employees per growth range, always five rows in range order, empty ranges as 0.

    One aggregate computes all five counts (a single pass, combined map-side);
    they are then laid out as rows, so no label table or join is needed.
    """
    values = growth_rows.where(F.col("growth_pct").isNotNull()).select(
        growth_bucket(F.col("growth_pct").cast("double")).alias("b")
    )
    counts = values.agg(*[F.count_if(F.col("b") == order).alias(f"c{order}") for order, _, _ in GROWTH_BUCKETS])
    entries = F.array(
        *[
            F.struct(
                F.lit(order).cast("long").alias("bucket_order"),
                F.lit(label).alias("growth_range"),
                F.col(f"c{order}").cast("long").alias("employee_count"),
            )
            for order, label, _ in GROWTH_BUCKETS
        ]
    )
    return counts.select(F.inline(entries)).orderBy("bucket_order")


def top_earners(top_salary_rows: DataFrame, n: int = 15) -> DataFrame:
    """The n highest salaries among the given rows (ties by employee_id), with a '$' label.

    Fed with the per-department top three, this can miss the company's best paid
    when a department has three better -- the chart shows top-three rows only.
    """
    rows = top_salary_rows.where(F.col("name").isNotNull() & F.col("salary").isNotNull())
    best = rows.orderBy(F.col("salary").desc(), F.col("employee_id").asc_nulls_last()).limit(n)
    return best.select(
        F.col("employee_id").cast("long").alias("employee_id"),
        "name",
        F.col("salary").cast("decimal(12,2)").alias("salary"),
        money_label(F.col("salary")).alias("label"),
    )
