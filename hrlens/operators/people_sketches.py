"""Distinct people over any choice of export folders, from one small sketch per folder.

Counts of distinct people do not add up over folders, since most people are in several. Sketches do: store those of
``people_sketches`` once, add the new folders' later, and count over any of them without reading their lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.sources.extract import employee_dump_lines

#: A sketch has 2 ** SKETCH_BITS bytes; its standard error is then about 0.8 %.
SKETCH_BITS = 14


def people_sketches(lines: DataFrame) -> DataFrame:
    """(directory, sketch) of the employee ids in each export folder's employee dump; lines without an id do not count.

    ``lines`` are those of ``ingest_staff_extract``.
    """
    known = employee_dump_lines(lines).where("employee_id is not null")
    return known.groupBy("directory").agg(F.hll_sketch_agg("employee_id", SKETCH_BITS).alias("sketch"))


def distinct_people(sketches: DataFrame) -> DataFrame:
    """(directory, people): the estimated number of people in each folder, and in all given folders where ``directory`` is NULL."""
    merged = sketches.rollup("directory").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("directory", F.hll_sketch_estimate("sketch").alias("people")).where("people is not null")
