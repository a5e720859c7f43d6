"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from hrlens.llm.merkle_manifest import build_manifest, proofs, verify

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, rank int"


def hashed(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    fields = ["-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:3]]
    return hashed("".join(fields))


def climb(nodes):
    """The top of a list of nodes, and for each node its siblings before and after, level by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 3
            ways[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
            at[i] = place // 3
        nodes = [hashed("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], {})[row[0]] = leaf(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    tops = {name: climb([groups[name][i] for i in sorted(groups[name])]) for name in names}
    root, above = climb([tops[name][0] for name in names])
    found = {}
    for name, rest in zip(names, above):
        for i, way in zip(sorted(groups[name]), tops[name][1]):
            found[i] = (groups[name][i], tops[name][0], root, way + rest)
    return found


def invented_rows():
    """Made-up documents: a large group, groups of one to ten, a nameless one, and ids far apart and below zero."""
    pick = random.Random(4)
    ids = pick.sample(range(-500, 3000), 1500) + [2**40 + 5, 2**40 + 6, -(2**50), 2**62, 7_000_000]
    names = ["large"] * 900 + [pick.choice(["é", "z", "a", "", None, "\U0001f600", "\uffee"]) for _ in ids]
    return [(i, name, pick.choice([None, "", "one\ntwo", "x" * 5000, f"text {i}"]), 1) for i, name in zip(ids, names)] + [(10**9, "alone", "only", 1)]


def test_equals_a_plain_tree(spark):
    rows = invented_rows()
    want = plain_manifest(rows)
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    manifest = build_manifest(documents, COLUMNS)
    altered = documents.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    got = {row.id: row for row in verify(manifest, altered, COLUMNS).collect()}
    ways = {row.id: list(zip(row.before, row.after)) for row in proofs(manifest).collect()}
    assert len(got) == len(rows) and got.keys() == want.keys() == ways.keys()
    for i, name, text, _ in rows:
        digest, top, root, way = want[i]
        changed = i % 2 == 0 and "\n" in (text or "")
        node = leaf((i, name, text.replace("\n", ""))) if changed else digest
        for before, after in way:
            node = hashed(before + node + after)
        assert (got[i].leaf, got[i].subroot, got[i].root, ways[i]) == (digest, top, root, way)
        assert got[i].proof_sha256 == hashed("".join(side for step in way for side in step))
        assert (got[i].folded_root, got[i].verified) == (node, not changed)


def test_repeated_missing_and_unknown_rows(spark):
    rows = [(1, "a", "x", 1), (1, "a", "y", 1), (2, "a", "x", 1), (None, "a", "x", 1), (3, "b", "gone", 1)]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS)
    received = [(1, "a", min("xy", key=lambda text: leaf((1, "a", text))), 1), (2, "b", "x", 1), (9, "a", "new", 1)]
    found = verify(manifest, spark.createDataFrame(received, SCHEMA), COLUMNS).collect()
    assert sorted((row.id, row.verified) for row in found) == [(1, True), (1, True), (2, False), (3, False)]
    assert {row.folded_root for row in found if row.id == 3} == {None}


def test_small_and_empty_tables(spark):
    one = spark.createDataFrame([(5, None, None, 1)], SCHEMA)
    row = verify(build_manifest(one, COLUMNS), one, COLUMNS).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf((5, None, None)) and row.verified
    assert row.proof_sha256 == hashed("")
    empty = build_manifest(one.limit(0), COLUMNS)
    assert empty.root is None
    assert verify(empty, one, COLUMNS).collect() == proofs(empty).collect() == []
