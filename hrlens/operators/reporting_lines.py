"""Org chart totals over reporting lines of any length.

Every employee first looks one manager up, then two, four, eight and so on: each
step joins the table with itself, so a line of n managers takes about log2(n)
steps, and no line or team is ever gathered in one task. Each step is written to
the shared folder, which keeps the plan short.

Lines that run into a circle (people who manage each other) never end. After
enough steps everyone on such a line looks up to somebody on the circle, which
gives the circle's team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.session import materialize

_PAY = "decimal(38,2)"


def _known_managers(employees: DataFrame) -> DataFrame:
    """(employee_id, salary, manager_id), the manager NULL unless they are in the table."""
    managers = employees.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("known"))
    return employees.join(managers, "manager_id", "left").select(
        "employee_id", F.col("salary").cast(_PAY).alias("salary"), F.when(F.col("known"), F.col("manager_id")).alias("manager_id")
    )


def _look_further(lines: DataFrame) -> DataFrame:
    """Doubles the distance that every row looks up, and the depth of team that it has summed up."""
    above = lines.select(
        F.col("employee_id").alias("ahead"),
        F.col("ahead").alias("ahead_above"),
        F.col("level").alias("level_above"),
        F.col("top_id").alias("top_above"),
    )
    below = (
        lines.where(F.col("ahead").isNotNull())
        .groupBy(F.col("ahead").alias("employee_id"))
        .agg(F.sum("people").alias("people_below"), F.sum("pay").cast(_PAY).alias("pay_below"))
    )
    moved = lines.join(above, "ahead", "left").join(below, "employee_id", "left")
    return moved.select(
        "employee_id",
        "salary",
        "manager_id",
        F.col("ahead_above").alias("ahead"),
        F.when(F.col("ahead").isNull(), F.col("level")).otherwise(F.col("level") + F.col("level_above")).alias("level"),
        F.when(F.col("ahead").isNull(), F.col("top_id")).otherwise(F.col("top_above")).alias("top_id"),
        (F.col("people") + F.coalesce("people_below", F.lit(0))).alias("people"),
        (F.col("pay") + F.coalesce("pay_below", F.lit(0))).cast(_PAY).alias("pay"),
    )


def _open_ends(lines: DataFrame) -> tuple[int, int]:
    """Rows whose line has not ended yet, and how many people they look up to."""
    return tuple(lines.agg(F.count("ahead"), F.count_distinct("ahead")).first())


def _circle_teams(lines: DataFrame) -> DataFrame:
    """(employee_id, circle_people, circle_pay) for everyone on a circle: all who report to it, themselves included."""
    teams = (
        lines.where(F.col("ahead").isNotNull())
        .groupBy(F.col("ahead").alias("employee_id"))
        .agg(F.count(F.lit(1)).alias("people"), F.sum("salary").cast(_PAY).alias("pay"))
    )
    members = teams.join(lines.select("employee_id", F.col("manager_id").alias("ahead")), "employee_id")
    members = materialize(members.withColumn("circle", F.col("employee_id")), "circles")
    changed = True
    while changed:  # the lowest id on the circle names it; the distance looked at doubles here too
        above = members.select(
            F.col("employee_id").alias("ahead"), F.col("ahead").alias("ahead_above"), F.col("circle").alias("circle_above")
        )
        members = materialize(
            members.join(above, "ahead").select(
                "employee_id",
                "people",
                "pay",
                F.col("ahead_above").alias("ahead"),
                F.least("circle", "circle_above").alias("circle"),
                (F.col("circle_above") < F.col("circle")).alias("changed"),
            ),
            "circles",
        )
        changed = members.agg(F.max("changed")).first()[0]
    totals = members.groupBy("circle").agg(
        F.sum("people").alias("circle_people"), F.sum("pay").cast(_PAY).alias("circle_pay")
    )
    return members.select("employee_id", "circle").join(totals, "circle").drop("circle")


def reporting_line_rollup(employees: DataFrame) -> DataFrame:
    """Level, top manager and team totals of every employee.

    ``level`` is the number of managers above and ``top_manager_id`` the last of
    them (oneself at level 0); both are NULL when the line runs into a circle. Team
    totals count everyone below once, however far, and never the person themselves.
    An unknown manager counts as none.
    """
    start = _known_managers(employees.select("employee_id", "manager_id", "salary"))
    has_manager = F.col("manager_id").isNotNull()
    lines = materialize(
        start.select(
            "*",
            F.col("manager_id").alias("ahead"),
            F.when(has_manager, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("level"),
            F.when(~has_manager, F.col("employee_id")).alias("top_id"),
            F.lit(1).cast("long").alias("people"),
            F.coalesce("salary", F.lit(0)).cast(_PAY).alias("pay"),
        ),
        "reporting-lines",
    )
    before, now = None, _open_ends(lines)
    while now[0] and now != before:  # what no longer changes runs in circles
        lines = materialize(_look_further(lines), "reporting-lines")
        before, now = now, _open_ends(lines)

    direct = (
        lines.where("manager_id != employee_id")
        .groupBy(F.col("manager_id").alias("employee_id"))
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    )
    result = lines.join(direct, "employee_id", "left")
    people, pay = F.col("people"), F.col("pay")
    if now[0]:
        result = result.join(_circle_teams(lines), "employee_id", "left")
        people = F.coalesce("circle_people", people)
        pay = F.when(F.col("circle_people").isNotNull(), F.coalesce("circle_pay", F.lit(0))).otherwise(pay)
    own_pay = F.coalesce("salary", F.lit(0))
    return result.select(
        "employee_id",
        F.when(F.col("ahead").isNull(), F.col("level")).alias("level"),
        F.when(F.col("ahead").isNull(), F.col("top_id")).alias("top_manager_id"),
        F.coalesce("direct_reports", F.lit(0)).cast("long").alias("direct_reports"),
        (people - 1).cast("long").alias("total_reports"),
        (pay - own_pay).cast("decimal(22,2)").alias("team_salary"),
    )
