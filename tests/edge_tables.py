"""Small hand-built HR tables with the awkward cases: NULLs, ties, month ends,
planned hires, empty departments, unknown ids. All names and values are made up
for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import SparkSession

from hrlens.schemas import BASE_TABLES
from hrlens.sources.tables import HrTables, from_frames, read_hr_tables


def d(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def m(text: str | None) -> Decimal | None:
    return Decimal(text).quantize(Decimal("0.01")) if text is not None else None


EMPLOYEES = [
    (1, "Ana", "Reed", "e1", None, d("2010-01-15"), "MGR", m("10000"), None, None, 1),
    (2, "Bo", "Lind", "e2", "555.02", d("2012-04-01"), "ENG", m("7000"), Decimal("0.40"), 1, 1),
    (3, "Cy", "Moss", "e3", "555.03", d("2012-04-02"), "ENG", m("5000"), None, 1, 1),
    (4, "Di", "Nash", "e4", "555.04", d("2016-02-29"), "ENG", m("5000"), None, 1, 1),
    (5, None, "Orr", "e5", "555.05", d("2020-07-31"), "CLK", m("2999.99"), None, 2, 1),
    (6, "Fay", "Pike", "e6", "555.06", d("2015-06-10"), "MGR", m("6000"), None, 1, 2),
    (7, "Gil", "Quay", "e7", "555.07", d("2015-06-10"), "ENG", m("4000"), None, 6, 2),
    (8, "Hal", "Rudd, Jr", "e8", "555.08", d("2019-09-09"), "ENG", m("7000.01"), None, 6, 2),
    (9, "Ida", "Shaw", "e9", "555.09", d("2018-03-03"), "CLK", m("3000"), None, 1, 4),
    (10, "Jo", "Teal", "e10", "555.10", d("2021-11-20"), "CLK", None, None, 9, 4),
    (11, "Kit", "Ure", "e11", "555.11", d("2025-01-05"), "CLK", m("3000"), None, 9, 4),
    (12, "Lu", "Vane", "e12", "555.12", d("1999-12-31"), "ENG", m("8000"), None, 1, None),
]

DEPARTMENTS = [(1, "Ops", 1, 10), (2, "Lab", 6, 20), (3, "Legal", None, 20), (4, "Desk", 9, 20)]
JOBS = [("ENG", "Engineer"), ("MGR", "Manager"), ("CLK", "Clerk"), ("OLD", "Archivist"), ("NEW", "Scout")]
HISTORY = [
    (1, d("2008-01-31"), d("2009-02-28"), "ENG"),
    (2, d("2010-01-01"), d("2010-12-31"), "ENG"),
    (2, d("2011-01-01"), d("2012-03-31"), "ENG"),
    (9, d("2024-10-01"), None, "OLD"),
]
REGIONS = [(1, "North"), (2, "South")]
COUNTRIES = [("AA", "Avalon", 1)]
LOCATIONS = [(10, None, None, "Alton", None, "AA"), (20, None, None, "Brill", None, "AA")]


_WRITTEN: dict[tuple, str] = {}


def edge_tables(spark: SparkSession, **overrides) -> HrTables:
    """The edge tables (with some replaced), stored as Parquet and read back like real tables."""
    key = tuple(sorted((name, tuple(rows)) for name, rows in overrides.items()))
    if key not in _WRITTEN:
        folder = tempfile.mkdtemp(prefix="hrlens-edge-")
        for name, frame in _frames(spark, **overrides).as_dict().items():
            frame.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        _WRITTEN[key] = folder
    return read_hr_tables(spark, _WRITTEN[key])


def _frames(spark: SparkSession, **overrides) -> HrTables:
    rows = {
        "regions": REGIONS,
        "countries": COUNTRIES,
        "locations": LOCATIONS,
        "departments": DEPARTMENTS,
        "jobs": JOBS,
        "employees": EMPLOYEES,
        "job_history": HISTORY,
    }
    rows.update(overrides)
    frames = {name: spark.createDataFrame(data, BASE_TABLES[name]) for name, data in rows.items()}
    return from_frames(frames)
