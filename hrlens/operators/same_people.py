"""People who are on file under several employee ids, such as staff who left and were hired again."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlens.operators.linked_groups import linked_groups


def _known(field: str) -> Column:
    """The text in lower case; NULL if it only says that it is missing."""
    text = F.lower(field)
    return F.when(text != "null", text)


def _traits() -> list[Column]:
    """What identifies a person, as texts: email, phone number, full name and hire date."""
    name = F.when(_known("first_name").isNotNull() & _known("last_name").isNotNull(), F.to_json(F.array(_known("first_name"), _known("last_name"))))
    return [_known("email"), _known("phone_number"), name, F.col("hire_date").cast("string")]


def matching_people(lines: DataFrame) -> DataFrame:
    """The person behind every employee id of the dumps: (employee_id, person_id, id_count).

    Two ids belong to one person if a line of each agree in two of email, phone number, full name and hire date, or if other ids
    connect them. The lowest id names the person. ``lines`` are those of ``ingest_staff_extract``.

    Lines that agree in two traits share a key made of these, so ids are compared by key and never pair by pair; each key
    links its ids to the lowest one only.
    """
    known = lines.where("employee_id is not null")
    traits = [trait.alias(f"t{i}") for i, trait in enumerate(_traits())]
    pairs = [
        F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(F.lit(a + b).alias("which"), F.col(a).alias("a"), F.col(b).alias("b")))
        for a, b in combinations(["t0", "t1", "t2", "t3"], 2)
    ]
    keys = known.select("employee_id", *traits).select("employee_id", F.explode(F.array_compact(F.array(*pairs))).alias("key")).distinct()
    lowest = keys.groupBy("key").agg(F.min("employee_id").alias("a"), F.max("employee_id").alias("last")).where("a < last")
    groups = linked_groups(keys.join(lowest, "key").select("a", F.col("employee_id").alias("b")))
    ids = known.select("employee_id").distinct().join(groups.withColumnRenamed("id", "employee_id"), "employee_id", "left")
    ids = ids.select("employee_id", F.coalesce("first", "employee_id").alias("person_id"))
    counts = groups.groupBy(F.col("first").alias("person_id")).agg(F.count(F.lit(1)).alias("n"))
    return ids.join(counts, "person_id", "left").select("employee_id", "person_id", F.coalesce("n", F.lit(1)).cast("long").alias("id_count"))
