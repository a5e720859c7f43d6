"""Runnable jobs: each reads its input tables from a folder and returns its result.

Every function takes ``(spark, folder)``, where ``folder`` holds the Parquet
tables (``<folder>/<table>.parquet``), and returns a DataFrame. Some jobs write
intermediate tables to the shared folder when they are called. The
operators they call take DataFrames, so the same logic runs on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hrlens.operators import (
    aggregates,
    audit,
    career_paths as careers,
    charts,
    cleaning,
    lookups,
    metrics,
    pay,
    pay_levels,
    people,
    people_sketches,
    rankings,
    reporting_lines,
    retention,
    same_people,
    sequences,
    staff_versions,
)
from hrlens.plans import dashboard, publish
from hrlens.reference_sql import reference_sql
from hrlens.session import fresh_output_folder
from hrlens.sources import exports, extract
from hrlens.sources.tables import read_hr_tables, read_pay_history, scan_tables as _scan_tables
from hrlens.streaming import extract_stream, staff_master


def scan_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each HR base table, after checking every table's schema."""
    return _scan_tables(read_hr_tables(spark, folder))


def department_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Department name for every department id employees carry ('Department not found' when unknown)."""
    return lookups.department_name_lookup(read_hr_tables(spark, folder))


def employee_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Whole years of service of every employee at 2025-04-01."""
    return lookups.employee_tenure(read_hr_tables(spark, folder))


def department_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Staff of department 50 with salary, hire date and the department's name."""
    return lookups.department_roster(read_hr_tables(spark, folder), department_id=50)


def employee_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Contact list of department 50 with job title and manager name."""
    return lookups.employee_directory(read_hr_tables(spark, folder), department_id=50)


def salary_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank and dense rank of every assigned employee's salary within the department."""
    return rankings.salary_rank(read_hr_tables(spark, folder))


def salary_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Four equal-count salary groups per department, 1 being the lowest paid."""
    return rankings.salary_quartiles(read_hr_tables(spark, folder))


def top_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-paid people of each department, ties kept."""
    return rankings.top_salaries(read_hr_tables(spark, folder))


def tenure_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each assigned employee's tenure beside the previous and next hire's."""
    return sequences.tenure_comparison(read_hr_tables(spark, folder))


def salary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each assigned employee's salary against the department's earliest hire, in percent."""
    return sequences.salary_growth(read_hr_tables(spark, folder))


def job_history_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Past jobs of current employees with their length in months and record counts."""
    return sequences.job_history_analysis(read_hr_tables(spark, folder))


def location_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount and mean salary per region, country, city and department name."""
    return aggregates.location_headcount(read_hr_tables(spark, folder))


def job_salary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, median, minimum and maximum salary per job and department name."""
    return aggregates.job_salary_statistics(read_hr_tables(spark, folder))


def salary_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Employees in the Low, Mid and High salary bands."""
    return aggregates.salary_distribution(read_hr_tables(spark, folder))


def department_salary_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount and mean, minimum and maximum salary per department name."""
    return aggregates.department_salary_analysis(read_hr_tables(spark, folder))


def job_experience_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary and mean years since hire per job title."""
    return aggregates.job_experience_salary(read_hr_tables(spark, folder))


def top_bottom_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The five job titles with the highest mean salary, then the five with the lowest."""
    return aggregates.top_bottom_jobs(read_hr_tables(spark, folder))


def job_turnover_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Current and past holders per job title and the share of past holders."""
    return aggregates.job_turnover_analysis(read_hr_tables(spark, folder))


def department_salary_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, minimum and maximum salary per department as three chart series."""
    return charts.department_salary_series(aggregates.department_salary_analysis(read_hr_tables(spark, folder)))


def experience_salary_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of mean salary on mean experience over job titles."""
    return charts.experience_salary_trend(aggregates.job_experience_salary(read_hr_tables(spark, folder)))


def hiring_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Hires per calendar year, in year order."""
    return charts.hiring_trends(read_hr_tables(spark, folder).employees)


def department_hiring_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Hires per department name and year with the cohort's mean salary."""
    tables = read_hr_tables(spark, folder)
    return charts.department_hiring_trends(tables.employees, tables.departments)


def turnover_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Job titles by turnover rate, lowest first, with percent labels."""
    return charts.turnover_ranking(aggregates.job_turnover_analysis(read_hr_tables(spark, folder)))


def tenure_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Share of assigned staff per tenure band, at most twenty bands."""
    return charts.tenure_histogram(sequences.tenure_values(read_hr_tables(spark, folder)))


def salary_band_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Salary bands by headcount, largest first."""
    return charts.salary_band_ranking(aggregates.salary_distribution(read_hr_tables(spark, folder)))


def location_salary_points(spark: SparkSession, folder: str) -> DataFrame:
    """City, department, mean salary and headcount points of the location report."""
    return charts.location_salary_points(aggregates.location_headcount(read_hr_tables(spark, folder)))


def salary_growth_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned staff in five ordered salary-growth ranges, empty ranges as zero."""
    return charts.salary_growth_buckets(sequences.salary_growth(read_hr_tables(spark, folder)))


def top_earners(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen highest salaries among the per-department top three, with labels."""
    return charts.top_earners(rankings.top_salaries(read_hr_tables(spark, folder)))


def _kpi_frames(tables) -> dict[str, DataFrame]:
    return {
        "total_employees": metrics.kpi_total_employees(tables.employees),
        "max_salary": metrics.kpi_max_salary(
            aggregates.job_salary_statistics(tables, with_median=False), tables.employees
        ),
        "largest_department": metrics.kpi_largest_department(
            aggregates.department_salary_analysis(tables), tables.employees
        ),
        "highest_turnover_role": metrics.kpi_highest_turnover_role(aggregates.job_turnover_analysis(tables)),
        "average_tenure": metrics.kpi_average_tenure(sequences.tenure_values(tables), tables.employees),
        "top_location": metrics.kpi_top_location(aggregates.location_headcount(tables), tables.employees),
    }


def kpi_total_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Headline count of all employees."""
    return metrics.kpi_total_employees(read_hr_tables(spark, folder).employees)


def kpi_max_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline highest salary from the job salary statistics."""
    return _kpi_frames(read_hr_tables(spark, folder))["max_salary"]


def kpi_largest_department(spark: SparkSession, folder: str) -> DataFrame:
    """Headline department with the most staff."""
    return _kpi_frames(read_hr_tables(spark, folder))["largest_department"]


def kpi_highest_turnover_role(spark: SparkSession, folder: str) -> DataFrame:
    """Headline job title with the highest turnover rate."""
    return _kpi_frames(read_hr_tables(spark, folder))["highest_turnover_role"]


def kpi_average_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Headline mean years of service of assigned staff."""
    return _kpi_frames(read_hr_tables(spark, folder))["average_tenure"]


def kpi_top_location(spark: SparkSession, folder: str) -> DataFrame:
    """Headline city of the single largest department."""
    return _kpi_frames(read_hr_tables(spark, folder))["top_location"]


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All six headline metrics of the tables in one row."""
    return metrics.summary_of_tables(read_hr_tables(spark, folder))


def _extract(spark: SparkSession, folder: str) -> DataFrame:
    return extract.read_staff_extract(spark, folder)


def _clean_extract_text(spark: SparkSession, folder: str) -> DataFrame:
    fields = extract.EXTRACT_FIELDS
    return cleaning.clean_strings(cleaning.nullify_tokens(_extract(spark, folder), fields), fields)


def nullify_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Extract lines with whole-value missing-data tokens turned into NULL."""
    return cleaning.nullify_tokens(_extract(spark, folder), extract.EXTRACT_FIELDS)


def clean_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract lines after token nulling and string cleaning."""
    return _clean_extract_text(spark, folder)


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Hire and exit dates of the cleaned extract lines."""
    cleaned = cleaning.parse_dates(_clean_extract_text(spark, folder), extract.EXTRACT_DATES)
    return cleaned.select("source_file", "line_no", "hire_date", "exit_date")


def coerce_numerics(spark: SparkSession, folder: str) -> DataFrame:
    """Salary, rating and bonus of the cleaned extract lines as numbers."""
    cleaned = cleaning.coerce_numerics(_clean_extract_text(spark, folder), extract.EXTRACT_NUMBERS)
    return cleaned.select("source_file", "line_no", "salary", "performance_rating", "bonus")


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract line cleaned and typed."""
    return extract.clean_extract(_extract(spark, folder))


def validate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Presence and NULL / unreadable counts of the checked columns of the cleaned extract."""
    return cleaning.validate_report(
        _clean_extract_text(spark, folder),
        ["employee_id", "last_name", "job_title", "hire_date", "exit_date", "salary", "bonus"],
        numeric=["salary", "bonus"],
        dates=["hire_date", "exit_date"],
    )


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned extract lines having employee id, hire date and salary."""
    cleaned = extract.clean_extract(_extract(spark, folder))
    complete = cleaning.drop_incomplete(cleaned, ["employee_id", "hire_date", "salary"])
    return complete.select("source_file", "line_no", "employee_id", "hire_date", "salary")


def load_csv_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Tables loaded from each export folder of the extract, with their line counts."""
    return extract.load_csv_directory(_extract(spark, folder))


def ingest_staff_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, typed lines of the extract's .csv files, each with its table name."""
    return extract.ingest_staff_extract(_extract(spark, folder))


def extract_headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Headline metrics of each export folder computed from its employee dump."""
    return extract.extract_headline_metrics(extract.ingest_staff_extract(_extract(spark, folder)))


def extract_hiring_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Hires per export folder and calendar year from the cleaned employee dumps."""
    return extract.extract_hiring_trends(extract.ingest_staff_extract(_extract(spark, folder)))


def _fresh(spark: SparkSession, label: str) -> str:
    return fresh_output_folder(spark, label)


def publish_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes every output of the tables into a new folder under the shared folder."""
    return publish.publish_all_reports(read_hr_tables(spark, folder), _fresh(spark, "reports"))


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the reports, reads the folder back and returns the headline metric row."""
    out = _fresh(spark, "reports")
    publish.publish_all_reports(read_hr_tables(spark, folder), out)
    return dashboard.refresh_dashboard(spark, out).metrics


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header fields of every published output and the column names they normalize to."""
    out = _fresh(spark, "reports")
    published = publish.publish_all_reports(read_hr_tables(spark, folder), out)
    return publish.published_headers(spark, out, published)


def export_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Dumps the employees table as CSV and returns the file read back."""
    return exports.export_employees(read_hr_tables(spark, folder), f"{_fresh(spark, 'dump')}/all_employees.csv")


def export_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Dumps the departments table as CSV and returns the file read back."""
    return exports.export_departments(read_hr_tables(spark, folder), f"{_fresh(spark, 'dump')}/all_departments.csv")


def export_department_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one roster per department and returns all rosters read back."""
    return exports.export_department_rosters(read_hr_tables(spark, folder), f"{_fresh(spark, 'rosters')}/rosters")


def export_employee_directories(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every department's contact directory and returns them read back."""
    return exports.export_employee_directories(
        read_hr_tables(spark, folder), f"{_fresh(spark, 'directories')}/directories"
    )


def export_query(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the result of an ad-hoc SQL query over the HR tables and reads it back."""
    # The ad-hoc question asked here: headcount, payroll and latest hire per department name.
    query = reference_sql("export_query")
    return exports.export_query(spark, read_hr_tables(spark, folder), query, f"{_fresh(spark, 'export')}/headcount.csv")


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the department salary analysis as a report file and reads it back."""
    tables = read_hr_tables(spark, folder)
    return exports.write_and_read_report(
        aggregates.department_salary_analysis(tables),
        "department_salary_analysis",
        f"{_fresh(spark, 'report')}/department_salary_analysis.csv",
    )


def stream_extract_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingests the extract with the incremental (streaming) job and returns what it appended.

    The stream processes every file available now, then stops; its checkpoint
    sits beside the output, so a rerun would add only newly landed lines.
    """
    out = _fresh(spark, "stream")
    query = extract_stream.start_extract_ingest(
        spark, folder, f"{out}/clean", f"{out}/checkpoint", file_pattern="staff_extract*.parquet"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/clean").select(*extract.INGESTED_COLUMNS)


def department_starting_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Hires and starting salaries per department name and hire year, from pay history."""
    return pay.department_starting_pay(read_pay_history(spark, folder), read_hr_tables(spark, folder).departments)


def personal_salary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's salary against their own salary at hire, in percent."""
    return pay.personal_salary_growth(read_pay_history(spark, folder), read_hr_tables(spark, folder).employees)


def reporting_line_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Level of every employee, and the number and salaries of all people below them."""
    return reporting_lines.reporting_line_rollup(read_hr_tables(spark, folder).employees)


def workforce_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly headcount, joiners, leavers and attrition per department, from the newest line of every person."""
    return people.workforce_movements(ingest_staff_extract(spark, folder))


def reconcile_staff_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Fields in which the newest dump line of each person differs from the employees table."""
    return people.reconcile_staff_extract(
        ingest_staff_extract(spark, folder), read_hr_tables(spark, folder).employees
    )


def listing_top_places(spark: SparkSession, folder: str) -> DataFrame:
    """Largest department and top city of each export folder whose employee dump names them."""
    return extract.listing_top_places(extract.read_staff_listing(spark, folder))


def staff_master_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Takes the extract in as a stream and returns the current record of every person."""
    out = _fresh(spark, "staff-master")
    staff_master.start_staff_master(
        spark, folder, f"{out}/master", f"{out}/checkpoint", file_pattern="staff_extract*.parquet"
    ).awaitTermination()
    return staff_master.staff_master(spark, f"{out}/master")


def salary_at_job_change(spark: SparkSession, folder: str) -> DataFrame:
    """What each past job paid on the day it began and on the day it ended."""
    return pay.salary_at_job_change(read_pay_history(spark, folder), read_hr_tables(spark, folder).job_history)


def monthly_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount and salary cost of every department for each month since the first hire."""
    tables = read_hr_tables(spark, folder)
    return pay.monthly_payroll(read_pay_history(spark, folder), tables.employees, tables.job_history)


def staff_record_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every person's record over the dumps, with the files between which it was valid."""
    return staff_versions.staff_record_versions(ingest_staff_extract(spark, folder))


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated share of hires who are still employed after each year of service, per job."""
    return retention.retention_curve(ingest_staff_extract(spark, folder))


def matching_people(spark: SparkSession, folder: str) -> DataFrame:
    """One common person id for all employee ids that a person has had."""
    return same_people.matching_people(ingest_staff_extract(spark, folder))


def audit_hr_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of rows with links to nothing, and of repeated, reversed or overlapping job history."""
    return audit.audit_hr_tables(read_hr_tables(spark, folder))


def career_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of job titles that at least one in ten thousand people with job history have gone through."""
    tables = read_hr_tables(spark, folder)
    return careers.career_paths(tables.job_history, tables.employees, tables.jobs)


def pay_level_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every salary beside the one expected for its job and department, and how much of pay these explain."""
    return pay_levels.pay_level_model(read_hr_tables(spark, folder).employees)


def headcount_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount and payroll per department, with the totals of every city, country and region."""
    return aggregates.headcount_cube(read_hr_tables(spark, folder))


def jobs_held_at_once(spark: SparkSession, folder: str) -> DataFrame:
    """The most jobs that each person's history has them hold on one day."""
    return sequences.jobs_held_at_once(read_hr_tables(spark, folder).job_history)


def people_per_export_run(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct people in each export folder and in all of them."""
    return people_sketches.distinct_people(people_sketches.people_sketches(ingest_staff_extract(spark, folder)))
