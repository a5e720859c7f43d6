"""Hard negatives against a search through all rows."""

from __future__ import annotations

import math
import random

import pytest

from hrlens.llm import hard_negatives as mined


def searched(rows, is_anchor, positives=5, negatives=5, low=80, high=100):
    """All results by comparing every pair of rows."""
    usable = {}
    for name, vector, label in rows:
        if None not in (name, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[name] = ([math.floor(256 * x) for x in vector], label)
    found = set()
    for anchor, (vector, label) in usable.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), name) for name, (other, _) in usable.items() if name != anchor)
        near = [(name, -score) for score, name in scored if usable[name][1] == label][:positives]
        for positive, score in near:
            window = [(n, -s) for s, n in scored if usable[n][1] != label and low * score <= -100 * s <= high * score]
            found |= {(anchor, positive, i + 1, n, score, s) for i, (n, s) in enumerate(window[:negatives])}
    return found


def invented_vectors(count, width, seed):
    """Made-up vectors in loose clusters, with copies, a very long one, and labels of very different frequency."""
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 0.2) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(count):
        vector = [x + pick.gauss(0, 0.1) for x in centres[pick.randrange(6)]]
        rows.append((i, [float(round(x * 1024)) / 1024 for x in vector], pick.choice("aaaaaabbc")))
    rows += [(count + i, rows[3][1], "ab"[i % 2]) for i in range(40)]
    rows += [(count + 50, [90.0] * width, "b"), (count + 51, [0.0] * width, "a"), (count + 52, [], "a"), (count + 53, rows[1][1][:3], "b")]
    rows += [(count + 60, None, "a"), (count + 61, [None] * width, "a"), (count + 62, [math.inf] * width, "a"), (None, rows[2][1], "a")]
    return rows + [(count + 63, rows[2][1], None), (count + 64, [math.nan] + [0.0] * (width - 1), "b"), (count + 70, rows[5][1], "alone")]


@pytest.mark.parametrize("block", [mined.BLOCK_VALUES, 800])
def test_equals_a_search_through_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(mined, "BLOCK_VALUES", block)
    rows = invented_vectors(400, 20, 1)
    table = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, embedding array<double>, label string, part string")
    got = mined.hard_negatives(table.repartition(5), "vec_id % 9 = 0").collect()
    want = searched(rows, lambda name: name % 9 == 0)
    assert len(got) == len(want) > 300
    assert {tuple(row) for row in got} == want


def test_other_windows(spark):
    rows = invented_vectors(200, 7, 2)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    got = mined.hard_negatives(table, "vec_id < 30", positives=2, negatives=9, low_percent=50, high_percent=95).collect()
    assert {tuple(row) for row in got} == searched(rows, lambda name: name < 30, 2, 9, 50, 95)


def test_repeated_ids_and_empty_tables(spark):
    schema = "vec_id long, embedding array<double>, label int"
    rows = [(0, [1.0], 1), (0, [1.0], 1), (1, [0.9], 1), (1, [0.5], 1), (2, [0.8], 2), (2, [0.75], 2)]
    got = mined.hard_negatives(spark.createDataFrame(rows, schema), "vec_id = 0").collect()
    assert [tuple(row) for row in got] == [(0, 1, 1, 2, 256 * 230, 256 * 204)]
    assert mined.hard_negatives(spark.createDataFrame([], schema), "vec_id = 0").collect() == []
    assert mined.hard_negatives(spark.createDataFrame(rows, schema), "vec_id = 5").collect() == []
