"""A Merkle tree over a table of documents, with a proof for each document.

The documents of a group (such as a source) are the leaves of one tree, in the order of their ids; the groups' roots are the
leaves of the tree above. A leaf's place is its rank in its group, which is read from bitmaps: each group has a bit
per id, in 64-bit words of which only those with a bit are kept. A directory has the number of bits before each word.
With the places known, nodes go straight to their slot in bricks of ``BRICK`` consecutive nodes; a task
computes ``HEIGHT`` levels of a brick, and the tops of the bricks are the nodes of the next round.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlens.operators.scan import scan_groups
from hrlens.session import materialize

#: Nodes that become one node of the level above.
RUN = 3
#: Levels that one task computes, and the nodes below them.
HEIGHT = 6
BRICK = RUN**HEIGHT
#: Bits of a word's number that one directory resolves, so that it has at most 65,536 entries.
DIRECTORY_BITS = 16

_NODES = "tree string, rank long, n long, digest string"
_PATHS = "tree string, rank long, top string, path array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """The places and digests of all leaves, the way up from each brick of them, and the root.

    ``leaves`` has (id, tree, rank, n, digest), where n is the number of leaves in the group; ``bricks`` has
    (tree, rank, top, path), where top is the root of the group. The root is None if there are no leaves.
    """

    leaves: DataFrame
    bricks: DataFrame
    root: str | None


def _field(value: Column) -> Column:
    """A value with its length in bytes in front, so that no two rows give the same text; ``-`` for NULL."""
    text = value.cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf_digests(documents: DataFrame, columns: list[str], id_column: str, group_column: str) -> DataFrame:
    """(id, tree, named, digest) of every row: the SHA-256 of all ``columns``, in this order."""
    return documents.select(
        F.col(id_column).cast("long").alias("id"),
        _field(F.col(group_column)).alias("tree"),
        F.col(group_column).cast("string").alias("named"),
        F.sha2(F.concat(*[_field(F.col(c)) for c in columns]), 256).alias("digest"),
    )


def _directory(entries: DataFrame) -> DataFrame:
    """Adds to (tree, word, number, ...) the sum of the numbers ``before`` each word in its tree.

    A tree's words are summed in groups with equal leading digits, these again, and so on; no group has over 65,536 members.
    """
    lowest, highest = entries.agg(F.min("word"), F.max("word")).first()
    narrow = lowest is None or highest - lowest < 1 << DIRECTORY_BITS
    chapter = F.lit(0) if narrow else F.shiftright("word", DIRECTORY_BITS)
    earlier = Window.partitionBy("tree", "chapter").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    found = entries.withColumn("chapter", chapter).withColumn("before", F.coalesce(F.sum("number").over(earlier), F.lit(0)))
    if narrow:
        return found.drop("chapter")
    above = entries.groupBy("tree", chapter.alias("word")).agg(F.sum("number").alias("number"))
    above = _directory(materialize(above, "directory")).select("tree", F.col("word").alias("chapter"), F.col("before").alias("start"))
    return found.join(above, ["tree", "chapter"]).withColumn("before", F.col("before") + F.col("start")).drop("chapter", "start")


def _ranked(leaves: DataFrame) -> DataFrame:
    """Adds the place of each leaf in its tree, from 0, and the number of places there."""
    word = F.shiftright("id", 6)
    words = leaves.groupBy("tree", word.alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(id & 63)))").alias("bits"))
    words = materialize(words.withColumn("number", F.bit_count("bits").cast("long")), "bitmaps")
    sizes = words.groupBy("tree").agg(F.sum("number").alias("n"))
    found = leaves.withColumn("word", word).join(_directory(words).join(sizes, "tree"), ["tree", "word"])
    rank = F.expr("before + bit_count(bits & ~shiftleft(-1L, int(id & 63)))")
    return found.select("id", "tree", rank.cast("long").alias("rank"), "n", "digest")


def _hash(text: bytes) -> bytes:
    return sha256(text).hexdigest().encode()


def _levels(nodes: pa.Table) -> list[list[bytes]]:
    """The nodes of a brick and all levels above them, up to its top.

    The brick ends early where it is the whole tree and one node is left. Of leaves with the same place, the smallest counts.
    """
    slots: dict[int, bytes] = {}
    for place, digest in zip(nodes["rank"].to_pylist(), nodes["digest"].to_pylist()):
        slots[place % BRICK] = min(slots.get(place % BRICK, b"g"), digest.encode())
    total, level = nodes["n"][0].as_py(), [slots[place] for place in range(len(slots))]
    levels = [level]
    while total > 1 and len(levels) <= HEIGHT:
        level = [_hash(b"".join(level[i : i + RUN])) for i in range(0, len(level), RUN)]
        levels.append(level)
        total = -(-total // RUN)
    return levels


def _way_up(levels: list[list[bytes]], place: int) -> list[tuple[bytes, bytes]]:
    """The siblings before and after a node, level by level up to the top of its brick."""
    path = []
    for level in levels[:-1]:
        first = place - place % RUN
        path.append((b"".join(level[first:place]), b"".join(level[place + 1 : first + RUN])))
        place //= RUN
    return path


def _bricks(nodes: DataFrame):
    return nodes.withColumn("brick", F.expr(f"rank div {BRICK}")).groupBy("tree", "brick")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their bricks, the tops of the bricks of these, and so on until each tree has one node."""

    def top(brick: pa.Table) -> pa.Table:
        first, total = brick["rank"][0].as_py(), brick["n"][0].as_py()
        row = {"tree": brick["tree"][0].as_py(), "rank": first // BRICK, "n": -(-total // BRICK), "digest": _levels(brick)[-1][0].decode()}
        return pa.Table.from_pylist([row])

    rounds, most = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        rounds.append(materialize(_bricks(rounds[-1].select("tree", "rank", "n", "digest")).applyInArrow(top, _NODES), "nodes"))
        most = -(-most // BRICK)
    return rounds


def _descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The way up from each brick of the first of ``rounds``; ``tops`` has that of the single nodes of the last."""

    def extend(brick: pa.Table, above: pa.Table) -> pa.Table:
        levels, upper = _levels(brick), above.to_pylist()[0]
        rows = []
        for place in brick["rank"].to_pylist():
            path = [{"before": before.decode(), "after": after.decode()} for before, after in _way_up(levels, place % BRICK)]
            rows.append({"tree": upper["tree"], "rank": place, "top": upper["top"], "path": path + upper["path"]})
        return pa.Table.from_pylist(rows, above.select(["tree", "rank", "top", "path"]).schema)

    for nodes in reversed(rounds[1:-1]):
        tops = materialize(_bricks(nodes).cogroup(_by_rank(tops)).applyInArrow(extend, _PATHS), "paths")
    return tops


def _by_rank(paths: DataFrame):
    return paths.withColumn("brick", F.col("rank")).groupBy("tree", "brick")


def build_manifest(documents: DataFrame, columns: list[str], id_column: str = "doc_id", group_column: str = "source") -> Manifest:
    """The Merkle tree of ``documents``, over the values of ``columns``.

    Groups are ordered by name, NULL first. Rows that repeat an id within a group share a leaf, that with the smallest digest. Rows
    without an id are not in the tree. Columns that are not listed play no part.
    """
    leaves = materialize(leaf_digests(documents, columns, id_column, group_column), "leaves").where("id is not null")
    ranked = materialize(_ranked(leaves), "places")
    rounds = _climb(ranked)
    names = leaves.groupBy("tree").agg(F.any_value("named").alias("named"), F.lit(0).alias("all"))
    groups = names.join(rounds[-1].groupBy("tree").agg(F.min("digest").alias("digest")), "tree")
    groups = scan_groups(groups, ["all"], [F.asc_nulls_first("named")], {"k": F.lit(1)})
    groups = materialize(groups.select("tree", "digest", F.col("k_before").cast("long").alias("rank"), F.col("k_total").cast("long").alias("n")), "groups")
    above = _climb(groups.select(F.lit("").alias("tree"), "rank", "n", "digest"))
    root = above[-1].first()
    end = above[-1].select("tree", "rank", F.col("digest").alias("top"), F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("path"))
    ways = _descend([above[0], *above], end)
    tops = groups.select(F.col("tree").alias("group"), F.col("rank"), F.col("digest").alias("subroot")).join(ways.select("rank", "path"), "rank")
    tops = tops.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("rank"), F.col("subroot").alias("top"), "path")
    return Manifest(ranked, _descend(rounds, materialize(tops, "paths")), root and root["digest"])


def _with_siblings(manifest: Manifest, leaves: DataFrame, answer: Callable[[dict, list[tuple[bytes, bytes]]], dict], schema: str) -> DataFrame:
    """What ``answer`` makes of each leaf and its siblings all the way up."""
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}
    columns = {name: kinds[kind] for name, kind in (part.split() for part in schema.split(", "))}

    def walk(brick: pa.Table, above: pa.Table) -> pa.Table:
        levels, upper = _levels(brick), above.to_pylist()[0]
        rest = [(step["before"].encode(), step["after"].encode()) for step in upper["path"]]
        rows = []
        for row in brick.to_pylist():
            rows.append(answer(row | {"top": upper["top"]}, _way_up(levels, row["rank"] % BRICK) + rest))
        return pa.table({name: pa.array([row[name] for row in rows], kind) for name, kind in columns.items()})

    return _bricks(leaves).cogroup(_by_rank(manifest.bricks)).applyInArrow(walk, schema)


def verify(manifest: Manifest, received: DataFrame, columns: list[str], id_column: str = "doc_id", group_column: str = "source") -> DataFrame:
    """Checks documents as they were received against the manifest.

    Has a row for each leaf: (id, leaf, subroot, root, proof_sha256, folded_root, verified). ``folded_root`` is the root that the
    received document gives with the siblings of its leaf, whose digests are hashed in ``proof_sha256``. A document
    that was not received has no such root and is not verified; received ones that are not in the manifest are not in the
    result. Of received rows that repeat an id, the one with the smallest digest counts.
    """
    root = manifest.root
    shown = leaf_digests(received, columns, id_column, group_column).where("id is not null")
    shown = shown.groupBy("id").agg(F.min("digest").alias("shown"))

    def fold(row: dict, path: list[tuple[bytes, bytes]]) -> dict:
        node = row["shown"] and row["shown"].encode()
        for before, after in path if node else ():
            node = _hash(before + node + after)
        proof = _hash(b"".join(side for step in path for side in step)).decode()
        folded = node and node.decode()
        found = {"id": row["id"], "leaf": row["digest"], "subroot": row["top"], "root": root}
        return found | {"proof_sha256": proof, "folded_root": folded, "verified": folded == root}

    schema = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _with_siblings(manifest, manifest.leaves.join(shown, "id", "left"), fold, schema)


def proofs(manifest: Manifest) -> DataFrame:
    """(id, leaf, before, after) for each leaf: the digests to put before and after the node on each level up to the root."""

    def siblings(row: dict, path: list[tuple[bytes, bytes]]) -> dict:
        before, after = ([side.decode() for side in sides] for sides in zip(*path)) if path else ([], [])
        return {"id": row["id"], "leaf": row["digest"], "before": before, "after": after}

    return _with_siblings(manifest, manifest.leaves, siblings, "id long, leaf string, before array<string>, after array<string>")
