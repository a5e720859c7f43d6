"""Incremental extract ingestion equals the batch job over the same files."""

from __future__ import annotations

import os

from conftest import data_folder
from helpers import assert_same_rows
from pyspark.sql import functions as F

from hrlens.operators.people import newest_lines
from hrlens.plans import jobs
from hrlens.sources.extract import extract_headline_metrics, ingest_staff_extract, read_staff_extract
from hrlens.streaming.extract_stream import start_extract_ingest, start_headline_metrics


def test_stream_ingests_new_runs_once(spark, scratch):
    extract = read_staff_extract(spark, data_folder("sf0.001"))
    runs = sorted(r["source_file"] for r in extract.select("source_file").distinct().collect())
    source = os.path.join(scratch, "landing")
    target = os.path.join(scratch, "clean")
    checkpoint = os.path.join(scratch, "checkpoint")

    first, second = runs[: len(runs) // 2], runs[len(runs) // 2 :]
    extract.where(F.col("source_file").isin(first)).write.mode("append").parquet(source)
    start_extract_ingest(spark, source, target, checkpoint).awaitTermination()
    got = spark.read.parquet(target)
    want = ingest_staff_extract(extract.where(F.col("source_file").isin(first)))
    assert_same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()])

    extract.where(F.col("source_file").isin(second)).write.mode("append").parquet(source)
    start_extract_ingest(spark, source, target, checkpoint).awaitTermination()
    got = spark.read.parquet(target)
    want = ingest_staff_extract(extract)
    assert_same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()])


def test_stream_metrics_match_batch(spark, scratch):
    extract = read_staff_extract(spark, data_folder("sf0.001"))
    source = os.path.join(scratch, "landing")
    extract.write.mode("append").parquet(source)
    query = start_headline_metrics(spark, source, "extract_metrics_test", os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    got = spark.table("extract_metrics_test")
    want = extract_headline_metrics(ingest_staff_extract(extract))
    assert_same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()])


def _store_as_folder(spark, folder):
    """The extract as a folder of part files, beside another table."""
    extract = read_staff_extract(spark, data_folder("sf0.001"))
    extract.repartition(3).write.parquet(os.path.join(folder, "staff_extract.parquet"))
    spark.range(3).write.parquet(os.path.join(folder, "staff_listing.parquet"))
    return extract


def test_staff_master_reads_a_table_of_part_files(spark, scratch):
    lines = ingest_staff_extract(_store_as_folder(spark, scratch))
    got = jobs.staff_master_stream(spark, scratch)
    want = newest_lines(lines).select(*got.columns)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_ingest_reads_a_table_of_part_files(spark, scratch):
    want = ingest_staff_extract(_store_as_folder(spark, scratch))
    got = jobs.stream_extract_ingest(spark, scratch)
    assert_same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()])


def test_ingest_reads_a_table_of_partition_folders(spark, scratch):
    extract = read_staff_extract(spark, data_folder("sf0.001"))
    parts = extract.withColumn("part", F.col("line_no") % 3)
    parts.write.partitionBy("part").parquet(os.path.join(scratch, "staff_extract.parquet"))
    want = ingest_staff_extract(extract)
    got = jobs.stream_extract_ingest(spark, scratch)
    assert_same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()])
