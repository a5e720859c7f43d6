"""From the lines of many CSV dumps to people.

The same person appears in many dumps, sometimes more than once in one. Their
newest line counts: that of the greatest file name, then of the greatest line
number. All functions take lines as ``ingest_staff_extract`` gives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlens.operators.cleaning import clean_strings
from hrlens.schemas import EXTRACT_FIELDS

#: Fields that the employees table and the dumps share and that are compared.
COMPARED_FIELDS = ["last_name", "email", "hire_date", "job_id", "salary", "manager_id", "department_id"]

_LINE = ["source_file", "line_no", *[c for c in EXTRACT_FIELDS if c != "employee_id"]]


def newest_lines(lines: DataFrame) -> DataFrame:
    """One row per known employee_id: all fields of the newest line, and lines_seen, the number of lines.

    A grouped maximum, so lines of one person are combined before the shuffle.
    Given earlier results with their lines_seen, it merges them.
    """
    seen = F.sum("lines_seen") if "lines_seen" in lines.columns else F.count(F.lit(1))
    newest = F.max_by(F.struct(*_LINE), F.struct("source_file", "line_no"))
    people = lines.where(F.col("employee_id").isNotNull()).groupBy("employee_id")
    return people.agg(newest.alias("line"), seen.cast("long").alias("lines_seen")).select(
        "employee_id", "line.*", "lines_seen"
    )


def _set_aside_reason() -> F.Column:
    return F.when(F.col("hire_date").isNull(), "no hire date").when(
        F.col("exit_date") < F.col("hire_date"), "exit before hire"
    )


def people_set_aside(lines: DataFrame) -> DataFrame:
    """People that ``workforce_movements`` cannot count, with the reason."""
    return newest_lines(lines).withColumn("reason", _set_aside_reason()).where("reason is not null")


def countable_people(lines: DataFrame) -> DataFrame:
    """The newest line of everyone with a hire date and no exit before it."""
    return newest_lines(lines).where(_set_aside_reason().isNull())


def workforce_movements(lines: DataFrame) -> DataFrame:
    """Headcount, joiners, leavers and attrition per department and year, without gaps.

    Years run from a department's first joining year to the last year with any
    movement in the company. People are first counted per department and year; the
    running headcount is taken over those few rows.
    """
    people = countable_people(lines)
    moves = F.array(
        F.struct(F.year("hire_date").alias("year"), F.lit(1).alias("joined"), F.lit(0).alias("left")),
        F.struct(F.year("exit_date").alias("year"), F.lit(0).alias("joined"), F.lit(1).alias("left")),
    )
    counted = (
        people.select("department_id", F.inline(moves))
        .where("year is not null")
        .groupBy("department_id", "year")
        .agg(F.sum("joined").alias("joiners"), F.sum("left").alias("leavers"))
    )
    last_year = counted.agg(F.max("year")).scalar()
    department = Window.partitionBy("department_id").orderBy("year")
    # A department's row also stands for the quiet years up to its next one.
    next_year = F.coalesce(F.lead("year").over(department), last_year + 1)
    filled = (
        counted.withColumn("closing", F.sum(F.col("joiners") - F.col("leavers")).over(department))
        .withColumn("years", F.sequence("year", next_year - 1))
        .select("department_id", "joiners", "leavers", "closing", F.posexplode("years").alias("quiet", "year"))
    )
    joiners = F.when(F.col("quiet") == 0, F.col("joiners")).otherwise(0)
    leavers = F.when(F.col("quiet") == 0, F.col("leavers")).otherwise(0)
    opening = F.col("closing") - joiners + leavers
    mean = (opening + F.col("closing")) / F.lit(2.0)
    return filled.select(
        "department_id",
        F.col("year").cast("long").alias("year"),
        opening.cast("long").alias("opening_headcount"),
        joiners.cast("long").alias("joiners"),
        leavers.cast("long").alias("leavers"),
        F.col("closing").cast("long").alias("closing_headcount"),
        F.when(mean == 0, F.lit(0.0)).otherwise(leavers * F.lit(100.0) / mean).alias("attrition_rate"),
    )


def reconcile_staff_extract(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Every person of the dumps or the employees table, and the fields in which the two differ.

    status is 'same', 'different', 'extract only' or 'table only'. Salaries are
    compared to the cent; text that could not be read as a date or number is NULL
    and differs from a known value.
    """
    ids = ["employee_id", "manager_id", "department_id"]
    table = clean_strings(employees.select("employee_id", *COMPARED_FIELDS), ["last_name", "email", "job_id"])
    table = table.withColumns({c: F.col(c).cast("string") for c in ids})
    dumped = newest_lines(lines).select("employee_id", F.struct(*COMPARED_FIELDS).alias("dumped"))
    both = dumped.join(table.select("employee_id", F.struct(*COMPARED_FIELDS).alias("stored")), "employee_id", "full")

    def differs(field: str) -> F.Column:
        one, other = F.col(f"dumped.{field}"), F.col(f"stored.{field}")
        if field == "salary":
            one, other = F.round(one, 2), other.cast("double")
        return F.when(~one.eqNullSafe(other), F.lit(field))

    fields = F.array_compact(F.array(*[differs(c) for c in COMPARED_FIELDS]))
    on_both = F.col("dumped").isNotNull() & F.col("stored").isNotNull()
    status = (
        F.when(F.col("stored").isNull(), "extract only")
        .when(F.col("dumped").isNull(), "table only")
        .when(F.size("differing_fields") == 0, "same")
        .otherwise("different")
    )
    found = both.withColumn("differing_fields", F.when(on_both, fields).otherwise(F.array().cast("array<string>")))
    return found.select("employee_id", status.alias("status"), "differing_fields")
