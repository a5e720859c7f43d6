"""The block-split ordered scan against Spark's own window functions (brute force).

The data has one group holding most rows, so with a handful of blocks that
group is cut across many of them; ties and NULLs in the ordering are included.
"""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from hrlens.operators.scan import scan_groups


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        group = 0 if rng.random() < 0.6 else rng.randint(1, 6)
        value = None if rng.random() < 0.05 else rng.randint(0, 40)
        out.append((i, group, value, rng.randint(-5, 5)))
    return out


def _brute(df):
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last(), F.col("id"))
    whole = Window.partitionBy("g")
    return df.select(
        "id",
        (F.coalesce(F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("x_before"),
        F.sum("x").over(whole).alias("x_total"),
        F.lag("x").over(w).alias("prev_x"),
        F.lead("x").over(w).alias("next_x"),
    )


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), blocks=st.integers(2, 9))
def test_scan_matches_window(spark, seed, blocks):
    df = spark.createDataFrame(_rows(seed, 300), "id long, g long, v long, x long")
    got = scan_groups(
        df, ["g"], [F.col("v").asc_nulls_last(), F.col("id").asc()], sums={"x": F.col("x")}, neighbours=["x"], blocks=blocks
    ).select("id", "x_before", "x_total", "prev_x", "next_x")
    assert sorted(got.collect()) == sorted(_brute(df).collect())


def test_hot_group_spans_several_blocks(spark):
    df = spark.createDataFrame(_rows(11, 400), "id long, g long, v long, x long")
    ranged = df.repartitionByRange(6, F.col("g"), F.col("v").asc_nulls_last(), F.col("id"))
    blocks = ranged.where(F.col("g") == 0).select(F.spark_partition_id().alias("b")).distinct().count()
    assert blocks > 1
