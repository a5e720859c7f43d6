"""Cleaning rules on dirty CSV values (made-up values for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hrlens.functions.dates import parse_lenient_date
from hrlens.functions.text import clean_string, nullify_token, parse_number
from hrlens.operators.cleaning import adopt_columns, clean_table, normalize_headers, validate_report
from hrlens.schemas import normalized_header


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def apply(spark, values, expr):
    return [r[0] for r in one_column(spark, values).select(expr(F.col("v"))).collect()]


def test_headers_normalize_and_are_idempotent():
    assert normalized_header(" Hire Date ") == "hire_date"
    assert normalized_header("Growth %") == "growth_%"
    assert normalized_header("Turnover Rate (%)") == "turnover_rate_(%)"
    assert normalized_header(normalized_header("Tenure (Months)")) == "tenure_(months)"


def test_normalize_headers_renames_frame(spark):
    df = spark.createDataFrame([(1, 2)], "`Employee ID` long, `Growth %` long")
    assert normalize_headers(df).columns == ["employee_id", "growth_%"]


def test_tokens_are_whole_values_with_case_and_spaces(spark):
    values = ["NULL", "null", "", "NA", "N/A", "NaN", "nan", "Null", " NULL ", "None", "<NA>", "x"]
    got = apply(spark, values, nullify_token)
    assert got == [None] * 7 + ["Null", " NULL ", "None", "<NA>", "x"]


def test_clean_string_trims_unquotes_and_maps_none(spark):
    values = ["\tOps ", 'O"ps', "None", " <NA> ", " NULL ", "a  b"]
    assert apply(spark, values, clean_string) == ["Ops", "Ops", None, None, "NULL", "a  b"]


def test_dates_day_month_year_then_iso(spark):
    values = ["9-feb-04", "01-JAN-68", "01-JAN-69", "31-FEB-04", "2003-06-17", "2003/06/17", "17-JUN-03", None, "2003-02-31"]
    assert apply(spark, values, parse_lenient_date) == [
        dt.date(2004, 2, 9),
        dt.date(2068, 1, 1),
        dt.date(1969, 1, 1),
        None,
        dt.date(2003, 6, 17),
        None,
        dt.date(2003, 6, 17),
        None,
        None,
    ]


def test_numbers_after_removing_dollar_and_commas(spark):
    values = ["$12,500.50", ".4", "1e3", "4.5e3", "12%", "1d", "abc", "NaN", "Infinity", "", "-3", "+2.5"]
    assert apply(spark, values, parse_number) == [12500.5, 0.4, 1000.0, 4500.0, None, None, None, None, None, None, -3.0, 2.5]


def test_clean_table_order_keeps_padded_null_text(spark):
    df = spark.createDataFrame([(" NULL ", "NULL", " 17-JUN-03 ", "$4,500.25")], "first_name string, last_name string, hire_date string, salary string")
    row = clean_table(df).collect()[0]
    assert row["first_name"] == "NULL" and row["last_name"] is None
    assert row["hire_date"] == dt.date(2003, 6, 17) and row["salary"] == 4500.25


def test_adopt_columns_by_position(spark):
    df = spark.createDataFrame([("a", 1, 2)], "band string, n long, x long")
    assert adopt_columns(df, ["salary_range", "employee_count"]).columns == ["salary_range", "employee_count", "x"]
    assert adopt_columns(df, ["band"]).columns == ["band", "n", "x"]
    with pytest.raises(ValueError):
        adopt_columns(df.select("band"), ["salary_range", "employee_count"])


def test_validate_report_counts_without_failing(spark):
    df = spark.createDataFrame(
        [("1", "2003-06-17", "abc"), (None, "31-FEB-04", "$1,000"), ("3", None, None)],
        "employee_id string, hire_date string, salary string",
    )
    rows = {r["column_name"]: r for r in validate_report(df, ["employee_id", "hire_date", "salary", "job_title"], ["salary"], ["hire_date"]).collect()}
    assert (rows["employee_id"]["null_count"], rows["employee_id"]["invalid_count"]) == (1, 0)
    assert (rows["hire_date"]["null_count"], rows["hire_date"]["invalid_count"]) == (1, 1)
    assert (rows["salary"]["null_count"], rows["salary"]["invalid_count"]) == (1, 1)
    assert rows["job_title"]["present"] is False and rows["job_title"]["null_count"] is None
    assert all(r["row_count"] == 3 for r in rows.values())
