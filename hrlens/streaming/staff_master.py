"""One current record per person, kept up to date while CSV dumps keep arriving.

Each batch of new lines is summed up to one row per person (the newest line and
the number of lines) and appended to the ``people`` folder; lines without an
employee_id go to ``unassigned``. The current records are the merged summaries.
Merging does not depend on the order of lines or on how they were split into
batches, and a batch that runs again after a failure only repeats its own rows,
which readers count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hrlens.operators.people import newest_lines
from hrlens.streaming.extract_stream import ingest_extract_stream


def start_staff_master(
    spark: SparkSession, source_folder: str, target_folder: str, checkpoint_folder: str, file_pattern: str | None = None
) -> StreamingQuery:
    """Takes in all lines that have arrived since the last run, then stops.

    Progress lives in ``checkpoint_folder``: a query started again goes on where the last one ended.
    """

    def append(lines: DataFrame, batch: int) -> None:
        number = F.lit(batch).cast("long").alias("batch")
        newest_lines(lines).select("*", number).write.mode("append").parquet(f"{target_folder}/people")
        unassigned = lines.where(F.col("employee_id").isNull()).select("*", number)
        unassigned.write.mode("append").parquet(f"{target_folder}/unassigned")

    return (
        ingest_extract_stream(spark, source_folder, file_pattern)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint_folder)
        .trigger(availableNow=True)
        .start()
    )


def staff_master(spark: SparkSession, target_folder: str) -> DataFrame:
    """The current record of every person: all fields of their newest line, and lines_seen."""
    summaries = spark.read.parquet(f"{target_folder}/people")
    return newest_lines(summaries.dropDuplicates(["employee_id", "batch"]))


def unassigned_lines(spark: SparkSession, target_folder: str) -> DataFrame:
    """Lines that name no employee."""
    lines = spark.read.parquet(f"{target_folder}/unassigned")
    return lines.dropDuplicates(["source_file", "line_no", "batch"]).drop("batch")
