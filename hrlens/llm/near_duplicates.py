"""Near-duplicate documents by MinHash with tensored tables.

A document is its set of distinct word shingles. Two small collections of hashes,
each entry made of a few minima, are computed per document. Every pair of an entry of the first
and an entry of the second is the key of one table, so m + m entries serve
m * m tables. Documents that share a key are compared on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.llm.similar_groups import (
    connected_components,
    groups_by_key,
    link_all,
    may_be_among,
    membership_filter,
    verified_links,
)
from hrlens.llm.word_hashes import hashed_words, mix, ngrams
from hrlens.session import materialize

#: Two sets that share just the wanted part of their union miss every table with at most this probability.
MISS = 0.001
#: Entries of each collection up to which an entry has more than one minimum, and the most minima in one.
FEW_ENTRIES, MOST_MINIMA = 12, 3
#: Keys that one task counts.
TASK_KEYS = 1_000_000


def table_sizes(percent: int) -> tuple[int, int]:
    """Entries of each collection, and minima in an entry, that keep to ``MISS`` for sets that share ``percent`` % of their union.

    For 80 % these are 11 and 3, with a probability of 0.0007.
    """
    for minima in range(MOST_MINIMA, 0, -1):
        differ = 1 - (min(max(percent, 1), 99) / 100) ** minima
        entries = math.ceil(math.log(1 - math.sqrt(1 - MISS)) / math.log(differ))
        if entries <= FEW_ENTRIES:
            break
    return entries, minima


def shingle_sets(texts: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """Blocks of sorted, distinct shingle hashes, one array per text."""
    for first, last, words, bounds in hashed_words(texts):
        found, cuts = ngrams(words, bounds, size)
        yield [np.unique(found[cuts[i] : cuts[i + 1]]) for i in range(last - first)]


def _entries(sets: list[np.ndarray], count: int, minima: int) -> np.ndarray:
    """A row of 2 * ``count`` hashes for every set; none of the sets is empty."""
    seeds = mix(np.arange(1, 4 * count * minima + 1, dtype=np.uint64) << np.uint64(20)).reshape(2, -1)
    joined = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    entries = np.zeros((2 * count, len(sets)), dtype=np.uint64)
    for i in range(2 * count * minima):
        least = np.minimum.reduceat((joined ^ seeds[0, i]) * (seeds[1, i] | np.uint64(1)), starts)
        entries[i // minima] = mix(entries[i // minima] + least)
    return entries.T


def signatures(documents: DataFrame, id_column: str, text_column: str, shingle_words: int, percent: int) -> DataFrame:
    """(id, n_shingles, digest, entries) of every row; the digest is equal for equal sets only."""
    count, minima = table_sizes(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, entries = [], [], []
            for sets in shingle_sets(batch["text"], shingle_words):
                sizes += map(len, sets)
                digests += [(mix(s).sum(dtype=np.uint64) ^ np.uint64(len(s))).astype(np.int64) for s in sets]
                made = iter(_entries([s for s in sets if len(s)], count, minima).view(np.int64) if any(map(len, sets)) else ())
                entries += [next(made) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(entries, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "entries"],
            )

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(sign, "id long, n_shingles long, digest long, entries array<long>")


def _compare(shingle_words: int, percent: int):
    count, _ = table_sizes(percent)

    def groups(table: pa.Table) -> np.ndarray:
        sets = [s for block in shingle_sets(table["text"].combine_chunks(), shingle_words) for s in block]
        sizes = np.array([len(s) for s in sets])
        entries = np.array(table["entries"].to_pylist(), dtype=np.int64)

        def partners(i: int, earlier: np.ndarray) -> np.ndarray:
            met = entries[earlier] == entries[i]
            near = met[:, :count].any(axis=1) & met[:, count:].any(axis=1)
            near &= 100 * np.minimum(sizes[earlier], sizes[i]) >= percent * np.maximum(sizes[earlier], sizes[i])
            return earlier[near]

        def same(i: int, j: int) -> bool:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            return 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared)

        return link_all(len(sets), partners, same)

    return groups


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``documents``.

    Documents are linked when their sets share at least ``percent`` % of their union; the component
    is the smallest id that links reach, and the document with that id is kept. A document
    without words has an empty set and is linked with nothing. Rows that repeat an id are one document and
    stay or go together; a row without an id is linked with nothing and kept. Other columns are ignored.
    """
    signed = materialize(signatures(documents, id_column, text_column, shingle_words, percent), "signatures")
    count, _ = table_sizes(percent)
    usable = signed.where("id is not null and n_shingles > 0")
    equal = usable.groupBy("digest", "n_shingles").agg(F.min("id").alias("id"), F.any_value("entries").alias("entries"))
    equal = materialize(equal, "sets")
    pairs = F.expr(
        f"flatten(transform(slice(entries, 1, {count}), (a, i) -> "
        f"transform(slice(entries, {count + 1}, {count}), (b, j) -> xxhash64(a, b, i, j))))"
    )
    # A few bytes of entries become many keys, so the sets are spread over more tasks first.
    spread = equal.select("id", "entries").repartition(equal.count() * count**2 // TASK_KEYS + 1)
    close = groups_by_key(spread.select("id", pairs.alias("keys")))
    close = materialize(close.join(equal.select("id", "entries"), "id"), "candidates")
    held = membership_filter(close)
    in_groups = F.pandas_udf(lambda ids: pd.Series(may_be_among(held, pa.array(ids))), "boolean")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = texts.where("id is not null").where(in_groups("id"))
    members = close.join(texts, "id").select("component", "id", "text", "entries")
    similar = verified_links(members, "text", _compare(shingle_words, percent))
    copies = usable.join(equal.select("digest", "n_shingles", F.col("id").alias("b")), ["digest", "n_shingles"])
    links = similar.union(copies.where("id <> b").select("id", "b"))
    found = connected_components(links)
    return signed.join(found, "id", "left").select(
        "id",
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, 85 % of the union shared."""
    found = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, percent=85)
    return found.withColumnRenamed("id", "doc_id")
