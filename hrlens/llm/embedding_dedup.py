"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by sign flips and fast Hadamard transforms, and its hash is the axis that it then lies closest to. Two such
hashes are the key of a table. Besides its own bucket a vector visits those that it would have fallen into after a
small change. Vectors that meet in a bucket are compared by cosine; a pair that meets more than once
counts the first time only.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.llm.similar_groups import connected_components, joined
from hrlens.llm.word_hashes import mix
from hrlens.session import materialize

#: Tables, hashes in a table's key, and buckets that a vector visits besides its own.
TABLES, HASHES, VISITS = 8, 3, 3
#: Vectors of one bucket that a task holds; a larger bucket is compared block by block.
BLOCK = 2048
#: Keys of small buckets that are compared in one call.
TASK_KEYS = 50_000


def _rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of sign flips and a Hadamard transform; the width is a power of two."""
    width = vectors.shape[1]
    for turn in range(3):
        signs = mix(np.arange(width, dtype=np.uint64) + np.uint64((seed * 3 + turn + 1) << 32)) & np.uint64(1)
        vectors = vectors * (1.0 - 2.0 * signs)
        step = 1
        while step < width:
            pairs = vectors.reshape(len(vectors), -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), width)
            step *= 2
    return vectors / np.sqrt(width) ** 3


def buckets(vectors: np.ndarray) -> np.ndarray:
    """(vectors, TABLES, 1 + VISITS) bucket keys of unit vectors, the own bucket first."""
    width = 1 << max(0, int(vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    rows, keys = np.arange(len(vectors)), np.zeros((len(vectors), TABLES, 1 + VISITS), dtype=np.uint64)
    for table in range(TABLES):
        axes, losses = [], []
        for turn in range(HASHES):
            turned = _rotate(padded, table * HASHES + turn)
            far = np.abs(turned)
            first = far.argmax(axis=1)
            best = far[rows, first]
            far[rows, first] = -1
            second = far.argmax(axis=1)
            axes.append([2 * axis + (turned[rows, axis] < 0) for axis in (first, second)])
            losses.append(best - far[rows, second])
        own = [choice[0] for choice in axes]
        order = np.argsort(np.stack(losses, axis=1), axis=1)
        for visit in range(1 + VISITS):
            code = np.full(len(vectors), table, dtype=np.uint64)
            for turn in range(HASHES):
                moved = (order[:, visit - 1] == turn) if visit else np.zeros(len(vectors), dtype=bool)
                code = mix(code * np.uint64(4 * width + 1) + np.where(moved, axes[turn][1], own[turn]).astype(np.uint64) + np.uint64(1))
            keys[:, table, visit] = code
    return keys


def _meetings(keys_a: np.ndarray, keys_b: np.ndarray) -> np.ndarray:
    """The smallest bucket in which each pair of rows meets, where at least one of the two is at home."""
    homes_a, homes_b = keys_a[:, :, 0], keys_b[:, :, 0]
    first = np.full(len(keys_a), np.iinfo(np.uint64).max)
    for visit in range(1 + VISITS):
        for home, other in ((homes_a, keys_b[:, :, visit]), (homes_b, keys_a[:, :, visit])):
            first = np.minimum(first, np.where(home == other, home, np.iinfo(np.uint64).max).min(axis=1))
    return first


def _bucket_pairs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places with equal keys, in steps; ``keys`` is sorted."""
    first, step = np.arange(len(keys)), 1
    while len(first):
        first = first[first + step < len(keys)]
        first = first[keys[first] == keys[first + step]]
        yield first, first + step
        step += 1


def _compare(cosine: float):
    def links(table: pa.Table) -> pa.Table:
        """Link counts from the buckets of a task, with one neighbour to join each linked vector to."""
        table = table.sort_by("key")
        ids, places = np.unique(table["id"].to_numpy(), return_inverse=True)
        bucket, weight, block = (table[name].to_numpy() for name in ("key", "copies", "block"))
        held = table["vector"].combine_chunks()
        width = np.diff(held.offsets.to_numpy())
        vectors = np.zeros((len(held), width.max()))
        vectors[np.arange(width.max()) < width[:, None]] = held.flatten().to_numpy()
        vectors /= np.sqrt((vectors**2).sum(axis=1))[:, None]
        keys = table["keys"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(held), TABLES, 1 + VISITS)
        crossing = table["low"][0] != table["high"][0]
        found = [(np.zeros(0, dtype=np.int64),) * 2]
        for a, b in _bucket_pairs(bucket):
            near = (np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine) & (width[a] == width[b])
            near &= (block[a] != block[b]) | (not crossing)
            a, b = a[near], b[near]
            once = _meetings(keys[a], keys[b]) == bucket[a].view(np.uint64)
            found.append((a[once], b[once]))
        a, b = (np.concatenate(side) for side in zip(*found))
        counts = np.bincount(places[a], weight[b], len(ids)) + np.bincount(places[b], weight[a], len(ids))
        linked = np.flatnonzero(counts)
        group = joined(len(ids), places[a], places[b])
        return pa.table({"id": ids[linked], "near": ids[group[linked]], "n": counts[linked].astype(np.int64)})

    return links


def similar_vectors(
    embeddings: DataFrame,
    cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings``.

    Vectors of the same label are linked from this ``cosine`` on. ``n_links`` counts the other vectors that a vector is
    linked with, ``component_id`` is the smallest id that links reach, and that vector is kept. A vector that is
    NULL, empty, zero or holds a NULL or non-finite component, or whose label or id is NULL, has no links and is kept. Rows
    that repeat an id are one vector each and share a component if they are linked.
    """
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("string").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x <> 0)"
    usable = rows.where("id is not null and label is not null").where(finite)
    sets = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    sets = materialize(sets, "vectors")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch["vector"].to_pylist()
            keys: list = [None] * len(held)
            labels = np.array([hash_label(label) for label in batch["label"].to_pylist()], dtype=np.uint64)
            for width in set(map(len, held)):
                same = [i for i, vector in enumerate(held) if len(vector) == width]
                vectors = np.array([held[i] for i in same])
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                made = mix(buckets(vectors) + labels[same][:, None, None] + np.uint64(width))
                for i, row in zip(same, made.reshape(len(same), -1).view(np.int64)):
                    keys[i] = row
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["copies"], batch["vector"], pa.array(keys, pa.list_(pa.int64()))],
                ["id", "copies", "vector", "keys"],
            )

    signed = sets.mapInArrow(sign, "id long, copies long, vector array<double>, keys array<long>")
    signed = materialize(signed, "buckets")
    placed = signed.select("id", F.explode(F.array_distinct("keys")).alias("key"))
    full = placed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = placed.join(full, "key").withColumn("blocks", F.expr(f"int((n - 1) div {BLOCK} + 1)"))
    tasks = signed.count() * TABLES // TASK_KEYS + 1
    shared = shared.withColumn("block", F.expr("int(pmod(xxhash64(id), blocks))"))
    shared = shared.withColumn("task", F.when(F.col("blocks") > 1, F.col("key")).otherwise(F.pmod("key", F.lit(tasks))))
    shared = shared.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    shared = shared.select("id", "key", "task", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    pairs = shared.join(signed, "id").groupBy("task", "low", "high").applyInArrow(_compare(cosine), "id long, near long, n long")
    pairs = materialize(pairs, "links")
    counts = pairs.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(pairs.select(F.col("id").alias("a"), F.col("near").alias("b")))
    sets = sets.join(counts, "id", "left").join(groups, "id", "left")
    sets = sets.select(
        "label",
        "vector",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = usable.join(sets, ["label", "vector"]).select("id", "n_links", "component_id")
    others = rows.where(~F.coalesce(F.expr(f"id is not null and label is not null and {finite}"), F.lit(False)))
    alone = others.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    return linked.union(alone).select(F.col("id").alias("vec_id"), "n_links", "component_id", kept)


def hash_label(label: str) -> int:
    """A 64-bit number for a label, the same in every task."""
    return int.from_bytes(blake2b(label.encode(), digest_size=8).digest(), "little")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
