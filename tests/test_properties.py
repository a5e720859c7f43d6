"""Properties that hold on any input: totals, group sizes, shares, order, partitioning."""

from __future__ import annotations

import pytest
from conftest import data_folder

from hrlens.operators import aggregates
from hrlens.sources.tables import read_hr_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def hr(spark, request):
    return read_hr_tables(spark, data_folder(request.param))


def test_band_counts_sum_to_headcount(hr):
    total = sum(r["employee_count"] for r in aggregates.salary_distribution(hr).collect())
    assert total == hr.employees.count()


def test_job_statistics_ordered_by_mean_descending_nulls_first(hr):
    means = [r["avg_salary"] for r in aggregates.job_salary_statistics(hr).collect()]
    nulls = [m for m in means if m is None]
    assert means[: len(nulls)] == nulls
    rest = means[len(nulls) :]
    assert rest == sorted(rest, reverse=True)
