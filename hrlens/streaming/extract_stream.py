"""Incremental ingestion of staff extract lines as new export runs land.

Export runs keep arriving: each adds Parquet files of raw extract lines to a
folder. Instead of re-reading everything on every refresh, a Structured
Streaming query picks up only the new files, applies exactly the cleaning of
``ingest_staff_extract`` (stateless projections and filters, so each file is
processed once) and appends the cleaned lines to a Parquet folder. Progress
lives in the query's checkpoint folder, so a restarted or failed query resumes
where it stopped without duplicating or losing lines.

Headline metrics per export folder are a streaming aggregation whose state holds
one row per folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hrlens.functions.dates import DEFAULT_AS_OF
from hrlens.schemas import STAFF_EXTRACT
from hrlens.sources.extract import extract_headline_metrics, ingest_staff_extract


def extract_line_stream(
    spark: SparkSession,
    source_folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw extract lines of the Parquet files landing in ``source_folder``, as a stream.

    ``file_pattern`` (a glob such as ``staff_extract*.parquet``) restricts the
    entries taken when the folder also holds other tables. An entry is a single
    file or a folder of part files, whatever their names, with or without
    partition folders (``run=2024-01/``).
    """
    reader = spark.readStream.schema(STAFF_EXTRACT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not file_pattern:
        return reader.parquet(source_folder)
    # With a pattern, Spark needs the folder by name to tell which parts of a path are partition columns.
    return reader.option("basePath", source_folder).parquet(f"{source_folder.rstrip('/')}/{file_pattern}")


def ingest_extract_stream(spark: SparkSession, source_folder: str, file_pattern: str | None = None) -> DataFrame:
    """Cleaned, typed staff lines of the .csv files, computed as new lines arrive."""
    return ingest_staff_extract(extract_line_stream(spark, source_folder, file_pattern))


def start_extract_ingest(
    spark: SparkSession,
    source_folder: str,
    target_folder: str,
    checkpoint_folder: str,
    once: bool = True,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Starts appending newly arrived cleaned lines to ``target_folder``.

    ``once`` processes everything available now and stops (for scheduled runs);
    otherwise the query keeps running and picks up files as they land.
    """
    writer = (
        ingest_extract_stream(spark, source_folder, file_pattern)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_folder)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(target_folder)


def headline_metrics_stream(spark: SparkSession, source_folder: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per export folder: line count, top salary and mean tenure of its employee dump, kept up to date."""
    return extract_headline_metrics(ingest_extract_stream(spark, source_folder), as_of)


def start_headline_metrics(
    spark: SparkSession,
    source_folder: str,
    table_name: str,
    checkpoint_folder: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> StreamingQuery:
    """Keeps the per-folder metrics in a queryable in-memory table, processing what is available now.

    The state is one row per export folder, so it grows with the number of
    export runs, not with the number of lines.
    """
    return (
        headline_metrics_stream(spark, source_folder, as_of)
        .writeStream.format("memory")
        .queryName(table_name)
        .outputMode("complete")
        .option("checkpointLocation", checkpoint_folder)
        .trigger(availableNow=True)
        .start()
    )
