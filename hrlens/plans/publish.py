"""Publishing every report of the HR tables as CSV outputs in one folder.

Writes a roster per department (header-only when the department has no staff),
the employee and department dumps and the thirteen analytical reports. Every
output replaces its earlier version, so rerunning after a stop part way through
leaves the same complete set. Returns one row per output with its row count; rows
are counted while they are written. The part files are gzip-compressed CSV, since the
outputs repeat most of the staff table seven times as text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hrlens.functions.dates import DEFAULT_AS_OF
from hrlens.operators import aggregates, rankings, sequences
from hrlens.operators.cleaning import normalize_header_expr
from hrlens.operators.lookups import department_rosters
from hrlens.session import materialize
from hrlens.sources.csv_files import (
    hadoop_fs,
    list_csv_entries,
    partitioned_with_headers,
    read_csv_text,
    table_name_for_file,
    write_report,
)
from hrlens.sources.exports import export_departments, export_employees
from hrlens.sources.tables import HrTables

ROSTER_FOLDER = "rosters"

# Outputs written at the same time during a publish run.
PARALLEL_OUTPUTS = 4

COMPRESSION = "gzip"


def _publish_one(build: Callable[[HrTables], DataFrame], tables: HrTables, path: str, written: Observation) -> None:
    write_report(_count_rows(build(tables), written), path, compression=COMPRESSION)


def report_builders(
    as_of: dt.date | str = DEFAULT_AS_OF, totals: DataFrame | None = None, places: DataFrame | None = None
) -> dict[str, Callable[[HrTables], DataFrame]]:
    """The thirteen published reports, in publishing order.

    With ``totals`` (``staff_totals`` of ``as_of``) and ``places`` (``salary_places``) of the same tables, the
    reports made of them do not group the employees again.
    """
    return {
        "salary_rank": lambda t: rankings.salary_rank(t, places),
        "salary_quartiles": lambda t: rankings.salary_quartiles(t, places=places),
        "tenure_comparison": lambda t: sequences.tenure_comparison(t, as_of),
        "top_salaries": lambda t: rankings.top_salaries(t, places=places),
        "salary_growth": sequences.salary_growth,
        "job_history_analysis": lambda t: sequences.job_history_analysis(t, as_of),
        "location_headcount": lambda t: aggregates.location_headcount(t, totals),
        "job_salary_statistics": lambda t: aggregates.job_salary_statistics(t, totals=totals),
        "salary_distribution": lambda t: aggregates.salary_distribution(t, totals=totals),
        "department_salary_analysis": lambda t: aggregates.department_salary_analysis(t, totals),
        "job_experience_salary": lambda t: aggregates.job_experience_salary(t, as_of, totals),
        "top_bottom_jobs": lambda t: aggregates.top_bottom_jobs(t, totals=totals),
        "job_turnover_analysis": aggregates.job_turnover_analysis,
    }


def _count_rows(rows: DataFrame, written: Observation) -> DataFrame:
    """``rows`` as they are; writing them leaves their number in ``written``."""
    return rows.observe(written, F.count(F.lit(1)).alias("row_count"))


def publish_all_reports(tables: HrTables, folder: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Writes every output under ``folder`` and returns (report, row_count) per output.

    Layout: ``rosters/department_id=<id>/`` (one roster per department),
    ``all_employees.csv``, ``all_departments.csv`` and ``<report>.csv`` for each
    report -- every one a CSV dataset of part files with a header line.
    """
    spark = tables.employees.sparkSession
    folder = folder.rstrip("/")
    # Every output is independent: they run as concurrent Spark jobs, so the
    # cluster is not idle while one small output finishes its last task.
    roster_rows = department_rosters(tables)
    rosters = f"{folder}/{ROSTER_FOLDER}"
    # Written once, since most reports start from these groups of the staff.
    totals = materialize(aggregates.staff_totals(tables, as_of), "staff-totals")
    builders = report_builders(as_of, totals, rankings.salary_places(tables))
    written = {name: Observation() for name in ["all_employees", "all_departments", *builders]}
    staff = replace(tables, employees=_count_rows(tables.employees, written["all_employees"]))
    departments = replace(tables, departments=_count_rows(tables.departments, written["all_departments"]))
    outputs = [
        lambda: partitioned_with_headers(spark, roster_rows, tables.departments, rosters, compression=COMPRESSION),
        lambda: export_employees(staff, f"{folder}/all_employees.csv", COMPRESSION),
        lambda: export_departments(departments, f"{folder}/all_departments.csv", COMPRESSION),
    ]
    for name, build in builders.items():
        outputs.append(lambda build=build, name=name: _publish_one(build, tables, f"{folder}/{name}.csv", written[name]))
    with ThreadPoolExecutor(max_workers=PARALLEL_OUTPUTS) as pool:
        for future in [pool.submit(output) for output in outputs]:
            future.result()

    # Roster sizes come from the totals, not from listing every department's folder again.
    ids = tables.departments.select("department_id")
    roster_sizes = totals.join(ids, "department_id").groupBy("department_id").agg(F.sum("n").alias("n"))
    roster_counts = (
        ids.join(roster_sizes, "department_id", "left")
        .select(
            F.concat(F.lit("dept_"), F.col("department_id").cast("string")).alias("report"),
            F.coalesce("n", F.lit(0)).cast("long").alias("row_count"),
        )
    )
    # One row per department and report: small, and kept so that using the result reads nothing again.
    counts = [tuple(row) for row in roster_counts.collect()] + [(name, count.get["row_count"]) for name, count in written.items()]
    return spark.createDataFrame(counts, "report string, row_count bigint")


def published_headers(spark: SparkSession, folder: str, published: DataFrame) -> DataFrame:
    """(report, header, column_name) for every header field of every published output.

    Each CSV dataset's header is read from the files; rosters share one header,
    read once from the roster folder and listed for every roster output.
    """
    pairs = []
    for name, path in list_csv_entries(spark, folder):
        pairs += [(table_name_for_file(name), header) for header in read_csv_text(spark, path).columns]
    roster_header = read_csv_text(spark, one_roster_folder(spark, f"{folder.rstrip('/')}/{ROSTER_FOLDER}")).columns
    files = spark.createDataFrame(pairs, "report string, header string")
    rosters = published.where(F.col("report").startswith("dept_")).select(
        "report", F.explode(F.array(*[F.lit(h) for h in roster_header])).alias("header")
    )
    both = files.unionByName(rosters)
    return both.select("report", "header", normalize_header_expr(F.col("header")).alias("column_name"))


def one_roster_folder(spark: SparkSession, rosters: str) -> str:
    """Any one department's roster folder (all rosters share the header)."""
    fs, root = hadoop_fs(spark, rosters)
    for status in fs.listStatus(root):
        if status.isDirectory():
            return status.getPath().toString()
    raise FileNotFoundError(f"no roster under {rosters}")
