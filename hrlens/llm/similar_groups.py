"""Groups of similar items: shared keys, verified links, connected components.

Every step works on rows of (key, id) or (id, id). A key or an item that very
many others share is reduced before each shuffle, and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.llm.word_hashes import mix
from hrlens.session import materialize

#: Bits per id of the filter that keeps rows without a partner out of a join, and of the whole filter at most (32 MB). A
#: fuller filter only lets more rows pass.
ID_BITS, FILTER_BITS = 16, 1 << 28

#: Texts that one task compares with each other hold about this many characters.
GROUP_CHARS = 4_000_000

#: Texts that one task compares under their keys hold about this many characters.
KEY_CHARS = 1_000_000

#: Earlier items that an item is compared with first.
FIRST_ITEMS = 64

#: Links that a task joins in memory at a time.
PORTION = 1_000_000


def joined(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that links reach from each of ``count`` places."""
    group = np.arange(count)
    while True:
        least = np.minimum(group[a], group[b])
        moved = group.copy()
        np.minimum.at(moved, group[a], least)
        np.minimum.at(moved, group[b], least)
        moved = moved[moved]
        if (moved == group).all():
            return group
        group = moved


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task, a portion at a time, as one link from each id to the smallest id that the portion joins it to."""

    def star(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        links = pa.Table.from_batches(held)
        ids, places = np.unique(np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True)
        group = joined(len(ids), places[: len(links)], places[len(links) :])
        leaves = np.flatnonzero(group != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[leaves]), pa.array(ids[group[leaves]])], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= PORTION:
            yield star(held)
            held = []
    if held:
        yield star(held)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in the (a, b) rows of ``links``; the component is its smallest id.

    Each pass first joins what the links of one task connect. Then every id is joined to the neighbour (or
    itself) that is first: by id, which ends stars at once, and in every other pass in a random order, which
    shrinks long chains by a constant share. Rows with NULL or equal ids link nothing.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "links")
    roots = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("root", F.col("id"))
    turn = 0
    while not links.isEmpty():
        rank = lambda c: F.xxhash64(c, F.lit(turn)) if turn % 2 else F.lit(0).cast("long")
        order = lambda c: F.struct(rank(c).alias("rank"), F.col(c).alias("id"))
        near = links.mapInArrow(_stars, "a long, b long")
        both = near.union(near.select("b", "a"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("near"))
        first = materialize(first.select("a", F.least("near", order("a"))["id"].alias("to")), "steps")
        roots = roots.join(first.select(F.col("a").alias("root"), "to"), "root", "left")
        roots = roots.select("id", F.coalesce("to", "root").alias("root"))
        moved = near.join(first, "a").select("b", F.col("to").alias("a"))
        moved = moved.join(first.select(F.col("a").alias("b"), F.col("to").alias("c")), "b")
        moved = moved.where("a <> c").select(F.greatest("a", "c").alias("a"), F.least("a", "c").alias("b"))
        links = materialize(moved.distinct(), "links")
        turn += 1
    smallest = roots.groupBy("root").agg(F.min("id").alias("component"))
    return roots.join(smallest, "root").select("id", "component")


def _places(ids: pa.Array, bits: int) -> np.ndarray:
    return mix(ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) % np.uint64(bits)


def membership_filter(ids: DataFrame) -> np.ndarray:
    """Bits by which ``may_be_among`` tells ids that are surely not in the column ``id`` of ``ids``."""
    size = min(max(64, 1 << (ID_BITS * ids.count()).bit_length()), FILTER_BITS)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.unique(_places(batch["id"], size))
            bits = (np.uint64(1) << (places % np.uint64(64))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((places // np.uint64(64)).view(np.int64)), pa.array(bits)], ["word", "bits"])

    words = ids.where("id is not null").select("id").mapInArrow(set_bits, "word long, bits long")
    words = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    held = np.zeros(size // 64, dtype=np.int64)
    held[words["word"].to_numpy()] = words["bits"].to_numpy()
    return held.view(np.uint64)


def may_be_among(held: np.ndarray, ids: pa.Array) -> np.ndarray:
    """False for ids that the filter was not made from; true for all others and a few more."""
    places = _places(ids, 64 * len(held))
    return (held[places // np.uint64(64)] >> (places % np.uint64(64)) & np.uint64(1)).astype(bool)


def sharing_a_key(items: DataFrame, sides: bool = False) -> DataFrame:
    """(id, key, first) of each id and key that it shares with another id; ``first`` is the smallest of the key's ids.

    ``items`` has (id, keys) with ``keys`` an array. Most keys have one id only; a filter keeps these from being
    shuffled again. With ``sides``, the lowest bit of a key is not part of it: it tells an id that holds the key (1) from
    one that only looks for it (0). Keys that no id holds are left out then, and the result has the bit as ``holds``.
    """
    bit = 1 if sides else 0
    key, holds = F.col("key").bitwiseAND(~bit).alias("key"), F.col("key").bitwiseAND(bit).cast("byte").alias("holds")
    ends = items.select("id", F.explode("keys").alias("key")).select("id", key, holds).groupBy("key")
    ends = ends.agg(F.min("id").alias("first"), F.max("id").alias("last"), F.max("holds").alias("held"))
    shared = materialize(ends.where(f"first < last and held = {bit}").select("key", "first"), "shared-keys")
    held = membership_filter(shared.select(F.col("key").alias("id")))

    def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            near = np.flatnonzero(may_be_among(held, pa.array(keys & ~bit)))
            owners = np.repeat(np.arange(len(batch)), batch["keys"].value_lengths().fill_null(0).to_numpy())[near]
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(owners)), pa.array(keys[near])], ["id", "key"])

    rows = items.select("id", "keys").mapInArrow(shared_keys, "id long, key long").select("id", key, holds)
    return rows.join(shared, "key").select("id", "key", "first", *["holds"] * bit)


def groups_by_key(items: DataFrame) -> DataFrame:
    """(id, component) of ids that share a key, directly or through others.

    ``items`` is as for ``sharing_a_key``. Each key links its ids to the smallest
    of them, so a key with m ids gives m - 1 links and not all pairs.
    """
    return connected_components(sharing_a_key(items).where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")))


def link_all(count: int, partners: Callable[[int, np.ndarray], np.ndarray], same: Callable[[int, int], bool]) -> np.ndarray:
    """The group of each of ``count`` items; items of a group are not compared again.

    ``partners(i, earlier)`` gives those of the items ``earlier`` that may be similar to item i, ``same(i, j)`` decides.
    An item meets the ones just before it first: in a large group it finds its own among them, and is spared the rest.
    """
    group = np.arange(count)
    for i in range(1, count):
        end, size = i, FIRST_ITEMS
        while end:
            start = max(0, end - size)
            rest = start + np.flatnonzero(group[start:end] != group[i])
            rest = partners(i, rest) if len(rest) else rest
            while len(rest):
                j = rest[0]
                if same(i, int(j)):
                    seen = group[: i + 1]
                    seen[seen == group[i]] = group[j]
                rest = rest[1:]
                rest = rest[group[rest] != group[i]]
            end, size = start, 8 * size
    return group


def _in_blocks(members: DataFrame, group: str, texts: str, limit: int) -> DataFrame:
    """``members`` with (low, high), a pair of blocks of their group: a group of more than ``limit`` characters has several.

    Each row stands in all pairs that have its block, so that any two members of a group meet in one of them.
    """
    size = members.groupBy(group).agg(F.sum(F.length(texts)).alias("chars"))
    size = size.select(group, F.ceil(F.col("chars") / limit).cast("int").alias("blocks"))
    rows = members.join(size, group).withColumn("block", F.expr("int(pmod(xxhash64(id), greatest(blocks, 1)))"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, greatest(blocks, 1) - 1)")))
    return rows.select(
        *members.columns,
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    )


def _to_hubs(ids: np.ndarray, group: np.ndarray) -> pa.Table:
    """A link from each of the ascending ``ids`` to the first one of its group."""
    _, first, which = np.unique(group, return_index=True, return_inverse=True)
    hub = ids[first][which]
    found = hub != ids
    return pa.table({"a": ids[found], "b": hub[found]})


def verified_links(members: DataFrame, texts: str, compare: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """(a, b) links between the ids that ``compare`` puts into one group.

    ``members`` has (component, id, <texts>, ...). The members of a component meet in one task, and
    those of a large one in several: it is cut into blocks of ``GROUP_CHARS``, and each
    pair of blocks is a task. ``compare`` gets a task's rows and returns a group number per row.
    """

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        return _to_hubs(table["id"].to_numpy(), compare(table))

    rows = _in_blocks(members, "component", texts, GROUP_CHARS)
    return rows.groupBy("component", "low", "high").applyInArrow(links, "a long, b long")


def link_by_key(keys: np.ndarray, items: np.ndarray, similar: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The group of each item, by links between items that have a row of the same key; equal ``keys`` stand together.

    ``similar(rows, others)`` tells which pairs of rows to link. Each row meets the next one of its key, then the one after
    that, and so on; items that links connect already are not compared again.
    """
    group = np.arange(items.max(initial=-1) + 1)
    rows, step = np.arange(len(keys)), 1
    while len(rows := rows[: np.searchsorted(rows, len(keys) - step)]):
        rows = rows[keys[rows] == keys[rows + step]]
        apart = rows[group[items[rows]] != group[items[rows + step]]]
        linked = apart[similar(apart, apart + step)] if len(apart) else apart
        if len(linked):
            ends = group[items[linked]], group[items[linked + step]]
            group = joined(len(group), *ends)[group]
        step += 1
    return group


def links_by_key(members: DataFrame, texts: str, compare: Callable[[pa.Table], Callable]) -> DataFrame:
    """(a, b) links between similar ids among those that share a key.

    ``members`` has (key, id, <texts>, ...). Ids meet only under a key that both have, never because others connect
    them. A task compares many small keys at once, about ``KEY_CHARS`` in all; larger ones are cut into blocks of that
    size. ``compare`` gets a task's rows and returns the function that ``link_by_key`` calls.
    """

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("low", "ascending"), ("high", "ascending"), ("id", "ascending")])
        keys = np.stack([table[name].to_numpy() for name in ("key", "low", "high")], axis=1)
        cuts = np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))])
        ids, items = np.unique(table["id"].to_numpy(), return_inverse=True)
        return _to_hubs(ids, link_by_key(cuts, items, compare(table)))

    rows = _in_blocks(members, "key", texts, KEY_CHARS)
    tasks = (members.agg(F.sum(F.length(texts))).first()[0] or 0) // KEY_CHARS + 1
    rows = rows.withColumn("task", F.pmod(F.xxhash64("key", "low", "high"), F.lit(tasks)))
    return rows.repartition(tasks, "task").groupBy("task").applyInArrow(links, "a long, b long")
