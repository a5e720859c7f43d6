"""The staff extract: lines of CSV dumps from many export runs, as one table.

Each row of ``staff_extract`` is one data line of the file ``source_file`` (an
export folder and a file name) with every field as raw text. Export folders are
told apart by the part of source_file before the last '/'; only files whose name
ends in '.csv' (case matters) are loaded, and each becomes a table named after
its file stem.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.functions.dates import DEFAULT_AS_OF, as_date
from hrlens.operators.cleaning import clean_strings, clean_table, nullify_tokens
from hrlens.schemas import EXTRACT_FIELDS, STAFF_EXTRACT, STAFF_LISTING
from hrlens.sources.tables import conform

__all__ = ["EXTRACT_FIELDS", "EXTRACT_DATES", "EXTRACT_NUMBERS", "INGESTED_COLUMNS"]

EXTRACT_DATES = ["hire_date", "exit_date"]
EXTRACT_NUMBERS = ["salary", "performance_rating", "bonus"]
INGESTED_COLUMNS = ["source_file", "line_no", "table_name", *EXTRACT_FIELDS]


def read_staff_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The staff extract table stored under ``folder``, checked against its fixed schema."""
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/staff_extract.parquet"), STAFF_EXTRACT, "staff_extract")


def directory_of(source_file: Column) -> Column:
    """The export folder: source_file up to (not including) its last '/'."""
    return F.regexp_extract(source_file, r"^(.*)/[^/]*$", 1)


def file_name_of(source_file: Column) -> Column:
    return F.regexp_extract(source_file, r"([^/]*)$", 1)


def is_csv(file_name: Column) -> Column:
    return file_name.endswith(".csv")


def table_name_of(file_name: Column) -> Column:
    """File name without '.csv', lower case, spaces and hyphens turned into '_'."""
    stem = F.regexp_replace(file_name, r"\.csv$", "")
    return F.regexp_replace(F.lower(stem), "[ -]", "_")


def csv_lines(extract: DataFrame) -> DataFrame:
    """Lines of .csv files only, with their directory and table name."""
    name = file_name_of(F.col("source_file"))
    return extract.where(is_csv(name)).select(
        "*",
        directory_of(F.col("source_file")).alias("directory"),
        table_name_of(name).alias("table_name"),
    )


def load_csv_directory(extract: DataFrame) -> DataFrame:
    """What loading every export folder gives: one row per folder and loaded table with its line count."""
    return (
        csv_lines(extract)
        .groupBy("directory", "table_name")
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    )


def ingest_staff_extract(extract: DataFrame) -> DataFrame:
    """Cleaned, typed staff lines of the .csv files, each with its table name.

    Text fields are cleaned; hire and exit dates become dates; salary, rating and
    bonus become doubles; ids and commission stay cleaned text. Repeated lines stay.
    """
    lines = csv_lines(extract).select(*INGESTED_COLUMNS)
    cleaned = clean_table(lines, date_columns=EXTRACT_DATES, numeric_columns=EXTRACT_NUMBERS)
    return cleaned.select(*INGESTED_COLUMNS)


def clean_extract(extract: DataFrame) -> DataFrame:
    """Every extract line, whatever its file name, cleaned and typed like ingest_staff_extract."""
    return clean_table(extract, date_columns=EXTRACT_DATES, numeric_columns=EXTRACT_NUMBERS).select(
        "source_file", "line_no", *EXTRACT_FIELDS
    )


def employee_dump_lines(ingested: DataFrame) -> DataFrame:
    """Lines of each export folder's employee dump (table all_employees), with the folder."""
    return ingested.where(F.col("table_name") == "all_employees").withColumn(
        "directory", directory_of(F.col("source_file"))
    )


def extract_headline_metrics(ingested: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Headline metrics per export folder from its employee dump alone.

    total_employees counts lines (repeats included), max_salary is the largest
    salary and average_tenure the mean of (as_of - hire_date) days / 365.25.
    The metrics that need report files are not produced.
    """
    days = F.datediff(as_date(as_of), F.col("hire_date"))
    return (
        employee_dump_lines(ingested)
        .groupBy("directory")
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_employees"),
            F.max("salary").cast("double").alias("max_salary"),
            (F.avg(days) / F.lit(365.25)).alias("average_tenure"),
        )
    )


def extract_hiring_trends(ingested: DataFrame) -> DataFrame:
    """Hires per export folder and calendar year from the cleaned employee dumps."""
    return (
        employee_dump_lines(ingested)
        .where(F.col("hire_date").isNotNull())
        .groupBy("directory", F.year("hire_date").cast("long").alias("year"))
        .agg(F.count(F.lit(1)).cast("long").alias("hires"))
    )


def read_staff_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The dumps that name places instead of ids, checked against their fixed schema."""
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/staff_listing.parquet"), STAFF_LISTING, "staff_listing")


def listing_top_places(listing: DataFrame) -> DataFrame:
    """Most frequent department and city of each export folder's employee dump.

    Ties go to the lowest text; a folder whose dump names no place gives NULL. Lines
    are first counted per folder and place, so a large folder is not gathered.
    """
    lines = employee_dump_lines(csv_lines(listing))
    cleaned = clean_strings(nullify_tokens(lines, ["department", "city"]), ["department", "city"])
    kinds = F.array(
        F.struct(F.lit("department").alias("kind"), F.col("department").alias("place")),
        F.struct(F.lit("city").alias("kind"), F.col("city").alias("place")),
    )
    counted = cleaned.select("directory", F.inline(kinds)).groupBy("directory", "kind", "place").agg(
        F.count(F.lit(1)).alias("n")
    )

    def top(kind: str) -> Column:
        known = (F.col("kind") == kind) & F.col("place").isNotNull()
        return F.min_by("place", F.when(known, F.struct(-F.col("n"), F.col("place"))))

    return counted.groupBy("directory").agg(
        top("department").alias("largest_department"), top("city").alias("top_location")
    )
