"""The dashboard job: from a folder of published reports to chart data and headline metrics.

Every '.csv' entry of the folder is loaded as a table named after its stem, its
headers are normalized and its values cleaned, and each known report is cast
back to its own column types -- so going through the text files changes no
value. Each chart checks that its report has the columns it needs before use;
a chart whose input is missing is left out rather than failing the refresh.
"""

from __future__ import annotations

import datetime as dt
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hrlens.functions.dates import DEFAULT_AS_OF
from hrlens.operators import charts, metrics
from hrlens.operators.cleaning import (
    adopt_columns,
    cast_to_schema,
    clean_table,
    normalize_headers,
    report_texts,
    restore_report_types,
    validate_report,
)
from hrlens.schemas import BASE_TABLES, REPORTS, display_header
from hrlens.sources.csv_files import load_csv_folder

# Report each chart reads and the columns it needs.
CHART_INPUTS: dict[str, tuple[str, list[str]]] = {
    "department_salary_series": ("department_salary_analysis", ["department", "avg_salary", "min_salary", "max_salary"]),
    "experience_salary_trend": ("job_experience_salary", ["avg_experience_years", "avg_salary", "job_title"]),
    "hiring_trends": ("all_employees", ["hire_date"]),
    "turnover_ranking": ("job_turnover_analysis", ["job_title", "turnover_rate"]),
    "tenure_histogram": ("tenure_comparison", ["tenure"]),
    "salary_band_ranking": ("salary_distribution", ["salary_range", "employee_count"]),
    "location_salary_points": ("location_headcount", ["city", "average_salary", "employee_count"]),
    "salary_growth_buckets": ("salary_growth", ["growth_pct"]),
    "top_earners": ("top_salaries", ["name", "salary"]),
}

# Other names under which a report may have been published.
_OTHER_NAMES = {"location_employee_report": "location_headcount"}

_DUMPS = {"all_employees": BASE_TABLES["employees"], "all_departments": BASE_TABLES["departments"]}


@dataclass
class Dashboard:
    """The headline metric row, the chart datasets, and per chart a (lazy) check of its
    input: presence, NULL and unreadable counts of the columns the chart needs."""

    metrics: DataFrame
    datasets: dict[str, DataFrame]
    checks: dict[str, DataFrame]


def published_headers() -> dict[str, list[str]]:
    """The header line each published dump and report is written with."""
    headers = {name: [display_header(f.name) for f in schema.fields] for name, schema in REPORTS.items()}
    headers.update({name: [f.name.upper() for f in schema.fields] for name, schema in _DUMPS.items()})
    return headers


def read_texts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The published folder as a catalog of text tables under the reports' current names."""
    found = load_csv_folder(spark, folder, published_headers())
    for other, name in _OTHER_NAMES.items():
        if other in found and name not in found:
            found[name] = found.pop(other)
    return {name: normalize_headers(raw) for name, raw in found.items()}


def read_published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The published folder as a catalog of typed tables (dumps and reports)."""
    return _typed(read_texts(spark, folder))


def _typed(texts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    catalog = {}
    for name, table in texts.items():
        if name in _DUMPS:
            catalog[name] = cast_to_schema(clean_table(table), _DUMPS[name])
        elif name in REPORTS:
            catalog[name] = restore_report_types(table, REPORTS[name])
        else:
            catalog[name] = clean_table(table)
    return catalog


def _usable(catalog: dict[str, DataFrame], report: str, needed: list[str]) -> DataFrame | None:
    frame = catalog.get(report)
    if report == "salary_distribution" and frame is not None:
        frame = adopt_columns(frame, needed)
    if frame is None or not all(c in frame.columns for c in needed):
        warnings.warn(f"{report} is missing or lacks {needed}; its chart is left out", stacklevel=3)
        return None
    return frame


def _input_check(frame: DataFrame, needed: list[str], text: DataFrame | None) -> DataFrame:
    """Counts over the text as it was read, where there is one: a typed column hides what could not be read."""
    types = dict(frame.dtypes)
    numeric = [c for c in needed if types.get(c, "string") not in ("string", "date")]
    dates = [c for c in needed if types.get(c) == "date"]
    if text is not None and not all(c in text.columns for c in needed):
        text = adopt_columns(text, needed)
    return validate_report(frame if text is None else text, needed, numeric=numeric, dates=dates)


def build_dashboard(
    catalog: dict[str, DataFrame],
    as_of: dt.date | str = DEFAULT_AS_OF,
    texts: dict[str, DataFrame] | None = None,
) -> Dashboard:
    """Chart datasets and the headline metric row from a catalog of typed reports.

    ``texts`` has the reports as they were read; the input checks then count what could not be typed.
    """
    builders = {
        "department_salary_series": charts.department_salary_series,
        "experience_salary_trend": charts.experience_salary_trend,
        "hiring_trends": charts.hiring_trends,
        "turnover_ranking": charts.turnover_ranking,
        "tenure_histogram": charts.tenure_histogram,
        "salary_band_ranking": charts.salary_band_ranking,
        "location_salary_points": charts.location_salary_points,
        "salary_growth_buckets": charts.salary_growth_buckets,
        "top_earners": charts.top_earners,
    }
    datasets = {}
    checks = {}
    for chart, (report, needed) in CHART_INPUTS.items():
        frame = _usable(catalog, report, needed)
        if frame is not None:
            datasets[chart] = builders[chart](frame)
            checks[chart] = _input_check(frame, needed, (texts or {}).get(report))

    employees = catalog.get("all_employees")
    if employees is None:
        raise ValueError("the published folder has no all_employees dump")
    row = metrics.kpi_summary(
        total_employees=metrics.kpi_total_employees(employees),
        max_salary=metrics.kpi_max_salary(catalog.get("job_salary_statistics"), employees),
        largest_department=metrics.kpi_largest_department(catalog.get("department_salary_analysis"), employees),
        highest_turnover_role=metrics.kpi_highest_turnover_role(catalog.get("job_turnover_analysis"), employees),
        average_tenure=metrics.kpi_average_tenure(catalog.get("tenure_comparison"), employees, as_of),
        top_location=metrics.kpi_top_location(catalog.get("location_headcount"), employees),
    )
    return Dashboard(metrics=row, datasets=datasets, checks=checks)


def refresh_dashboard(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF) -> Dashboard:
    """Reads the published report folder back and builds the dashboard's data."""
    texts = read_texts(spark, folder)
    cleaned = {name: report_texts(table, REPORTS.get(name, _DUMPS.get(name))) for name, table in texts.items() if name in REPORTS or name in _DUMPS}
    return build_dashboard(_typed(texts), as_of, cleaned)
