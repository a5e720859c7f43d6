"""Fixed schemas of the HR base tables, the staff extract and every published report.

Reports are read back from CSV as text and cast to these schemas, so a report's
types are part of its definition, not something inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ID = T.LongType()
_MONEY = T.DecimalType(12, 2)
_FRACTION = T.DecimalType(4, 2)
_TEXT = T.StringType()
_DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BASE_TABLES: dict[str, T.StructType] = {
    "regions": _struct(("region_id", _ID), ("region_name", _TEXT)),
    "countries": _struct(("country_id", _TEXT), ("country_name", _TEXT), ("region_id", _ID)),
    "locations": _struct(
        ("location_id", _ID),
        ("street_address", _TEXT),
        ("postal_code", _TEXT),
        ("city", _TEXT),
        ("state_province", _TEXT),
        ("country_id", _TEXT),
    ),
    "jobs": _struct(("job_id", _TEXT), ("job_title", _TEXT)),
    "departments": _struct(
        ("department_id", _ID),
        ("department_name", _TEXT),
        ("manager_id", _ID),
        ("location_id", _ID),
    ),
    "employees": _struct(
        ("employee_id", _ID),
        ("first_name", _TEXT),
        ("last_name", _TEXT),
        ("email", _TEXT),
        ("phone_number", _TEXT),
        ("hire_date", _DATE),
        ("job_id", _TEXT),
        ("salary", _MONEY),
        ("commission_pct", _FRACTION),
        ("manager_id", _ID),
        ("department_id", _ID),
    ),
    "job_history": _struct(
        ("employee_id", _ID),
        ("start_date", _DATE),
        ("end_date", _DATE),
        ("job_id", _TEXT),
    ),
}

# The text fields of one staff extract line, in file order.
EXTRACT_FIELDS: list[str] = [
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "phone_number",
    "hire_date",
    "job_id",
    "salary",
    "commission_pct",
    "manager_id",
    "department_id",
    "exit_date",
    "performance_rating",
    "bonus",
]

STAFF_EXTRACT = _struct(
    ("source_file", _TEXT), ("line_no", _ID), *[(name, _TEXT) for name in EXTRACT_FIELDS]
)

# A dump that names places instead of ids.
STAFF_LISTING = _struct(
    ("source_file", _TEXT), ("line_no", _ID), ("employee_id", _TEXT), ("department", _TEXT), ("city", _TEXT)
)

# What people earned from which day on; record_id tells the order of entry.
PAY_HISTORY = _struct(
    ("record_id", _ID),
    ("employee_id", _ID),
    ("start_date", _DATE),
    ("job_id", _TEXT),
    ("department_id", _ID),
    ("salary", _MONEY),
)

# Report name -> output schema. These are the column names used in code; the CSV
# header of each column is given by display_header().
REPORTS: dict[str, T.StructType] = {
    "department_roster": _struct(
        ("employee_id", _ID), ("name", _TEXT), ("salary", _MONEY), ("hire_date", _DATE), ("department", _TEXT)
    ),
    "employee_directory": _struct(
        ("employee_id", _ID),
        ("name", _TEXT),
        ("email", _TEXT),
        ("phone", _TEXT),
        ("hire_date", _DATE),
        ("job_title", _TEXT),
        ("salary", _MONEY),
        ("manager", _TEXT),
        ("department", _TEXT),
    ),
    "salary_rank": _struct(
        ("department", _TEXT),
        ("employee_id", _ID),
        ("name", _TEXT),
        ("salary", _MONEY),
        ("rank", _ID),
        ("dense_rank", _ID),
    ),
    "salary_quartiles": _struct(
        ("department", _TEXT), ("employee_id", _ID), ("name", _TEXT), ("salary", _MONEY), ("quartile", _ID)
    ),
    "tenure_comparison": _struct(
        ("department", _TEXT),
        ("employee_id", _ID),
        ("name", _TEXT),
        ("hire_date", _DATE),
        ("tenure", _ID),
        ("prev_tenure", _ID),
        ("next_tenure", _ID),
    ),
    "top_salaries": _struct(
        ("department", _TEXT), ("employee_id", _ID), ("name", _TEXT), ("salary", _MONEY), ("rank", _ID)
    ),
    "salary_growth": _struct(
        ("department", _TEXT),
        ("employee_id", _ID),
        ("name", _TEXT),
        ("hire_date", _DATE),
        ("salary", _MONEY),
        ("first_salary", _MONEY),
        ("growth_pct", T.DoubleType()),
    ),
    "job_history_analysis": _struct(
        ("employee_id", _ID),
        ("name", _TEXT),
        ("job_title", _TEXT),
        ("start_date", _DATE),
        ("end_date", _DATE),
        ("tenure_months", T.DoubleType()),
        ("job_switch_count", _ID),
    ),
    "location_headcount": _struct(
        ("region", _TEXT),
        ("country", _TEXT),
        ("city", _TEXT),
        ("department", _TEXT),
        ("employee_count", _ID),
        ("average_salary", _MONEY),
    ),
    "job_salary_statistics": _struct(
        ("job_id", _TEXT),
        ("job_title", _TEXT),
        ("department", _TEXT),
        ("total_employees", _ID),
        ("avg_salary", _MONEY),
        ("median_salary", T.DoubleType()),
        ("min_salary", _MONEY),
        ("max_salary", _MONEY),
    ),
    "salary_distribution": _struct(("salary_range", _TEXT), ("employee_count", _ID)),
    "department_salary_analysis": _struct(
        ("department", _TEXT),
        ("employee_count", _ID),
        ("avg_salary", _MONEY),
        ("min_salary", _MONEY),
        ("max_salary", _MONEY),
    ),
    "job_experience_salary": _struct(
        ("job_title", _TEXT), ("avg_salary", _MONEY), ("avg_experience_years", T.DoubleType())
    ),
    "top_bottom_jobs": _struct(("job_title", _TEXT), ("avg_salary", _MONEY)),
    "job_turnover_analysis": _struct(
        ("job_title", _TEXT),
        ("current_employees", _ID),
        ("past_employees", _ID),
        ("turnover_rate", T.DoubleType()),
    ),
}

# Columns whose CSV header is not simply the title-cased name.
SPECIAL_HEADERS: dict[str, str] = {
    "employee_id": "Employee ID",
    "job_id": "Job ID",
    "growth_pct": "Growth %",
    "tenure_months": "Tenure (Months)",
    "avg_experience_years": "Avg Experience (Years)",
    "turnover_rate": "Turnover Rate (%)",
}


def display_header(column: str) -> str:
    """CSV header of a report column: title case with spaces, plus a few fixed labels."""
    if column in SPECIAL_HEADERS:
        return SPECIAL_HEADERS[column]
    return " ".join(part.capitalize() for part in column.split("_"))


def normalized_header(header: str) -> str:
    """Column name a header turns into when read back: trimmed, lower case, spaces to '_'."""
    return header.strip().lower().replace(" ", "_")


def column_for_header(header: str, schema: T.StructType) -> str | None:
    """Maps a normalized header back to the report column it was written from."""
    by_normalized = {normalized_header(display_header(f.name)): f.name for f in schema.fields}
    return by_normalized.get(normalized_header(header))
