"""Records that the reports silently leave out or count twice.

Every table is read once: each of its rows gets a mark per check, NULL where the check does not concern it. The same marks give
the counts and the failing rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlens.sources.tables import HrTables

#: Columns that refer to the first column of another table.
LINKS = {
    "countries.region_id": "regions",
    "locations.country_id": "countries",
    "departments.location_id": "locations",
    "departments.manager_id": "employees",
    "employees.job_id": "jobs",
    "employees.manager_id": "employees",
    "employees.department_id": "departments",
    "job_history.employee_id": "employees",
    "job_history.job_id": "jobs",
}


def _with_periods(history: DataFrame) -> DataFrame:
    """Job history with marks for repeated, reversed and overlapping rows.

    Equal rows are first counted, so the ordered part has each of a person's different periods once. In the order of their start,
    a period overlaps an earlier one if the latest end so far reaches it, and a later one if it reaches the next start.
    """
    columns = history.columns
    counted = history.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    end = F.coalesce("end_date", F.lit("9999-12-31").cast("date"))
    counted = counted.withColumns({"end": end, "reversed": end < F.col("start_date")})
    person = Window.partitionBy("employee_id", "reversed").orderBy("start_date", "end", "job_id")
    earlier = F.max("end").over(person.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("start_date")
    later = F.lead("start_date").over(person) <= F.col("end")
    overlapping = ~F.col("reversed") & (F.coalesce(earlier, F.lit(False)) | F.coalesce(later, F.lit(False)))
    counted = counted.withColumn("overlapping", overlapping)
    copies = counted.withColumn("copy", F.explode(F.expr("sequence(1L, copies)")))
    return copies.select(
        *columns,
        (F.col("copy") > 1).alias("job_history.repeated"),
        F.col("reversed").alias("job_history.reversed"),
        F.col("overlapping").alias("job_history.overlapping"),
    )


def marked_tables(tables: HrTables) -> dict[str, DataFrame]:
    """Each checked table with a boolean column per check, named after it: true where the row fails."""
    frames = tables.as_dict()
    marked = {name: frames[name] for name in dict.fromkeys(check.split(".")[0] for check in LINKS)}
    marked["job_history"] = _with_periods(tables.job_history)
    for check, target in LINKS.items():
        table, column = check.split(".")
        key = frames[target].columns[0]
        known = frames[target].select(F.col(key).alias("_key")).distinct().withColumn("_known", F.lit(True))
        rows = marked[table].join(known, F.col(column) == F.col("_key"), "left")
        marked[table] = rows.withColumn(check, F.when(F.col(column).isNotNull(), F.col("_known").isNull())).drop("_key", "_known")
    return marked


def failing_rows(tables: HrTables, check: str) -> DataFrame:
    """The rows that fail one check, as they are stored; of rows that are equal, all but the first are repeated."""
    table = check.split(".")[0]
    return marked_tables(tables)[table].where(F.col(f"`{check}`")).select(*tables.as_dict()[table].columns)


def audit_hr_tables(tables: HrTables) -> DataFrame:
    """(check_name, rows_checked, failed_rows) of every check, also of those that find nothing."""
    found = []
    for table, rows in marked_tables(tables).items():
        checks = [column for column in rows.columns if column.startswith(f"{table}.")]
        counts = [(F.count(f"`{check}`"), F.count_if(F.col(f"`{check}`"))) for check in checks]
        totals = rows.agg(*[F.struct(n.alias("n"), failed.alias("failed")).alias(f"c{i}") for i, (n, failed) in enumerate(counts)])
        entries = [
            F.struct(F.lit(check).alias("check_name"), F.col(f"c{i}.n").alias("rows_checked"), F.col(f"c{i}.failed").alias("failed_rows"))
            for i, check in enumerate(checks)
        ]
        found.append(totals.select(F.inline(F.array(*entries))))
    return reduce(DataFrame.union, found)
