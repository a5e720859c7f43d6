"""Values that must survive arithmetic, ties and a trip through text files."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from hrlens.functions.numbers import round_ratio
from hrlens.plans.dashboard import refresh_dashboard
from hrlens.plans.publish import publish_all_reports
from hrlens.schemas import BASE_TABLES
from hrlens.session import materialize, release_scratch
from hrlens.sources.tables import HrTables, read_hr_tables

LARGE_ID = 9007199254740993


def staff_with_line_breaks(spark, folder) -> HrTables:
    """The tables with three made-up employees whose names hold line breaks, commas and quotes."""
    tables = read_hr_tables(spark, folder)
    job, department = tables.jobs.first()["job_id"], 10
    names = ["line\nfeed", 'carriage\rreturn, "quoted"', "plain"]
    rows = [
        (LARGE_ID + i, name, "Name", f"M{i}", None, dt.date(2001, 1, 1 + i), job, Decimal("999999.99"), None, None, department)
        for i, name in enumerate(names)
    ]
    return HrTables(**{**tables.as_dict(), "employees": spark.createDataFrame(rows, BASE_TABLES["employees"])})


def test_round_ratio_equals_integer_arithmetic(spark):
    pick = random.Random(4)
    pairs = [(pick.randrange(-(10**15), 10**15), pick.randrange(1, 10 ** pick.randrange(1, 13))) for _ in range(2000)]
    pairs += [(116685100, 1234567), (1, 2), (-1, 2), (3, -2), (0, 7)]
    rows = spark.createDataFrame(pairs, "n long, d long").select("n", "d", round_ratio(F.col("n"), F.col("d")).alias("r")).collect()
    for r in rows:
        whole = (2 * abs(r.n) + abs(r.d)) // (2 * abs(r.d))
        assert r.r == (-whole if (r.n < 0) != (r.d < 0) else whole)
    assert spark.range(1).select(round_ratio(F.lit(1), F.lit(0)).alias("r")).first().r is None


def test_released_scratch_is_gone(spark):
    kept = materialize(spark.range(3))
    file = kept.inputFiles()[0].removeprefix("file://")
    assert kept.count() == 3 and os.path.exists(file)
    release_scratch(spark)
    assert not os.path.exists(os.path.dirname(file))
