"""Session settings the library relies on.

Jobs that materialise intermediate data write it under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never to a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_made: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and scratch output."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach."
        )
    return folder.rstrip("/")


def fresh_output_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run's output."""
    path = f"{shared_folder(spark)}/hrlens-{label}-{uuid.uuid4().hex}"
    _made.append(path)
    return path


def release_scratch(spark: SparkSession) -> None:
    """Removes the folders that ``fresh_output_folder`` named in this process.

    Call it when the results that were built so far have been used: they may read these folders.
    """
    while _made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Writes ``df`` as a Parquet table in the shared folder and returns a frame reading it.

    Used where two branches of a plan must see exactly the same rows (for example
    the same block assignment of a range repartition), and to cut lineage so that
    a lost executor never recomputes from the start. One write job; later reads
    are columnar and read only the columns each branch needs.
    """
    path = fresh_output_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
