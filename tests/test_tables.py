"""Reading the base tables: fixed schemas are enforced, not silently patched."""

from __future__ import annotations

import os

import pytest
from conftest import data_folder

from hrlens.sources.tables import SchemaMismatch, read_hr_tables, read_table


def test_reads_all_tables_with_declared_columns(spark):
    tables = read_hr_tables(spark, data_folder("sf0.001"))
    assert tables.locations.columns == [
        "location_id",
        "street_address",
        "postal_code",
        "city",
        "state_province",
        "country_id",
    ]
    assert dict(tables.employees.dtypes)["salary"] == "decimal(12,2)"


def test_wrong_type_is_an_error(spark, scratch):
    regions = spark.read.parquet(os.path.join(data_folder("sf0.001"), "regions.parquet"))
    regions.selectExpr("CAST(region_id AS STRING) AS region_id", "region_name").write.parquet(
        os.path.join(scratch, "regions.parquet")
    )
    with pytest.raises(SchemaMismatch, match="region_id is string"):
        read_table(spark, scratch, "regions")


def test_missing_column_is_an_error(spark, scratch):
    jobs = spark.read.parquet(os.path.join(data_folder("sf0.001"), "jobs.parquet"))
    jobs.select("job_id").write.parquet(os.path.join(scratch, "jobs.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column job_title"):
        read_table(spark, scratch, "jobs")
