"""How much of pay is explained by job and department, and whose salary is out of line with both."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fit(job: np.ndarray, department: np.ndarray, n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Fitted mean of each cell: one value per job plus one per department, by least squares over all people.

    ``n`` and ``total`` are the number of people of each cell and the sum of their values. The larger side is eliminated, so
    the equations to solve are as many as the smaller side has members. Where the solution is not unique the cells' means are.
    """
    if job.max() > department.max():
        job, department = department, job
    counts, width = np.zeros((job.max() + 1, department.max() + 1)), department.max() + 1
    np.add.at(counts, (job, department), n)
    own, others = np.bincount(job, total), np.bincount(department, total, width)
    share = counts / counts.sum(axis=0)
    first = np.linalg.lstsq(np.diag(counts.sum(axis=1)) - share @ counts.T, own - share @ others, rcond=1e-12)[0]
    second = (others - first @ counts) / counts.sum(axis=0)
    return first[job] + second[department]


def pay_level_model(employees: DataFrame) -> DataFrame:
    """Every salary above 0 beside the one expected for its job and department, and the share of pay that these explain.

    The expected salary is a general level times a factor for the job times one for the department, chosen so that the squared differences
    between the logarithms of real and expected salaries are least in sum. Shares are one minus the part of the variance of
    the logarithms that remains; they are NULL if all salaries are equal. NULL is a department of its own.

    The staff is read twice: to sum up each pair of job and department, and to look the expected salaries up. Only the sums,
    one row per pair in use, come to the driver; their number depends on the structure of the company, not on its size.
    """
    paid = employees.where("salary > 0").select("employee_id", "job_id", "department_id", "salary")
    value = F.ln(F.col("salary").cast("double"))
    cells = paid.groupBy("job_id", "department_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"), F.var_pop(value).alias("spread"), F.min("salary").alias("low"), F.max("salary").alias("high")
    )
    cells = cells.toPandas()
    schema = f"job string, department {dict(paid.dtypes)['department_id']}, expected_salary double, job_share double, department_share double, joint_share double"
    rows = []
    if len(cells):
        n, total = cells["n"].to_numpy(float), cells["total"].to_numpy(float)
        job, department = (cells[c].astype(object).where(cells[c].notna(), None).map(repr).factorize()[0] for c in ("job_id", "department_id"))
        fitted, mean = _fit(job, department, n, total), total.sum() / n.sum()
        variance = (n * (cells["spread"].to_numpy(float) + (total / n - mean) ** 2)).sum()

        def share(means: np.ndarray) -> float | None:
            return None if cells["low"].min() == cells["high"].max() else float((n * (means - mean) ** 2).sum() / variance)

        shares = [share((np.bincount(side, total) / np.bincount(side, n))[side]) for side in (job, department)] + [share(fitted)]
        keys = zip(cells["job_id"], cells["department_id"])
        rows = [(j, None if d != d or d is None else int(d), float(np.exp(f)), *shares) for (j, d), f in zip(keys, fitted)]
    expected = employees.sparkSession.createDataFrame(rows, schema)
    same = F.col("job_id").eqNullSafe(F.col("job")) & F.col("department_id").eqNullSafe(F.col("department"))
    return paid.join(expected, same).select(
        "employee_id",
        "salary",
        "expected_salary",
        (F.col("salary").cast("double") / F.col("expected_salary")).alias("pay_ratio"),
        "job_share",
        "department_share",
        "joint_share",
    )
