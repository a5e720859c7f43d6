"""Reading the seven HR base tables with fixed column names and types.

Each table is a Parquet dataset ``<folder>/<table>.parquet``. The stored schema is
checked against the fixed one before any data is read: a missing column or a
different type is an error, never a silently NULL column. Only the declared
columns are selected, so Catalyst prunes everything else at the scan.

Join strategy: the five dimension tables (regions, countries, locations, jobs,
departments) are small and of fixed size, so the planner's size check
(``spark.sql.autoBroadcastJoinThreshold``) broadcasts them; nothing here forces a
broadcast. Facts (employees, job history) are joined by shuffles, and adaptive
execution re-plans joins on measured sizes and splits skewed join keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrlens.schemas import BASE_TABLES, PAY_HISTORY

TABLE_ORDER = ["regions", "countries", "locations", "departments", "jobs", "employees", "job_history"]


# Whole years of service as a SQL function: months between the dates (whole when the
# days of month match or both are month ends, else day difference / 31), / 12,
# cut towards zero; a plain expression, so Spark inlines it into the query.
TENURE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION tenure_years(hire_date DATE, as_of DATE)
RETURNS BIGINT
RETURN CAST(months_between(as_of, hire_date, false) / 12 AS BIGINT)
"""


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


@dataclass(frozen=True)
class HrTables:
    regions: DataFrame
    countries: DataFrame
    locations: DataFrame
    departments: DataFrame
    jobs: DataFrame
    employees: DataFrame
    job_history: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_ORDER}

    def register_views(self) -> None:
        """Registers every table as a temporary view under its own name, plus the SQL
        function ``tenure_years(hire_date, as_of)`` for ad-hoc queries."""
        for name, df in self.as_dict().items():
            df.createOrReplaceTempView(name)
        self.employees.sparkSession.sql(TENURE_FUNCTION)


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Selects the declared columns of ``schema`` from ``df`` after checking their types."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    df = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
    return conform(df, BASE_TABLES[table], table)


def read_hr_tables(spark: SparkSession, folder: str) -> HrTables:
    """Binds the seven HR tables stored under ``folder`` to their fixed schemas."""
    return HrTables(**{name: read_table(spark, folder, name) for name in TABLE_ORDER})


def read_pay_history(spark: SparkSession, folder: str) -> DataFrame:
    """The pay history stored under ``folder``, checked against its fixed schema."""
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/pay_history.parquet"), PAY_HISTORY, "pay_history")


def from_frames(frames: dict[str, DataFrame]) -> HrTables:
    """Builds the table bundle from DataFrames that already exist (tests, other sources)."""
    return HrTables(**{name: conform(frames[name], BASE_TABLES[name], name) for name in TABLE_ORDER})


def scan_tables(tables: HrTables) -> DataFrame:
    """One row per base table with its row count, repeated rows included.

    The seven counts are one Spark job: each is a global aggregate, and the union
    runs them side by side.
    """
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count")
        )
        for name, df in tables.as_dict().items()
    ]
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out
