"""The history of every person's staff record, from the CSV dumps of one export after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlens.schemas import EXTRACT_FIELDS

#: The fields that make a record.
RECORD_FIELDS = [field for field in EXTRACT_FIELDS if field != "employee_id"]


def staff_record_versions(lines: DataFrame) -> DataFrame:
    """One row per person and version of their record: its fields, the files between which it was valid, and what changed.

    ``lines`` are those of ``ingest_staff_extract``; lines without an employee id are left out. Files follow each other by
    name; of several lines of a person in a file, the last counts. A version begins with the first file in which a field
    differs from the person's line before, NULL being equal to NULL, and is valid up to the next version's first file. A file without the
    person changes nothing.

    The lines of a person are first cut down to one per file, before the shuffle where possible, so the ordered
    part has no more rows of a person than there are files.
    """
    record = F.max_by(F.struct(*RECORD_FIELDS), "line_no").alias("record")
    known = lines.where("employee_id is not null").groupBy("employee_id", "source_file").agg(record)
    person = Window.partitionBy("employee_id").orderBy("source_file")
    before = known.withColumns({"before": F.lag("record").over(person), "first": F.row_number().over(person) == 1})
    versions = before.where(F.col("first") | ~F.col("record").eqNullSafe(F.col("before")))
    differs = [F.when(~F.col(f"record.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in RECORD_FIELDS]
    changed = F.when(F.col("first"), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return versions.select(
        "employee_id",
        F.row_number().over(person).cast("long").alias("version"),
        F.col("source_file").alias("valid_from"),
        F.lead("source_file").over(person).alias("valid_to"),
        changed.alias("changed_fields"),
        "record.*",
    )


def records_as_of(versions: DataFrame, source_file: str) -> DataFrame:
    """The records as they stood after the export file ``source_file``: one row per person known by then."""
    begun = F.col("valid_from") <= source_file
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > source_file)))
