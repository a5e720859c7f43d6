"""Packing of documents into sequences of fixed length, best fit first.

Open bins are kept in order of the room they have left. Each carries one bitmap of the sources and one of the
duplicate clusters that it holds. A piece goes to the fullest bin with enough room that has neither
its source nor its cluster; the search moves on to the next roomier bin until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.llm.near_duplicates import near_duplicate_groups

#: Words in a sequence, with one for the end of each document.
CAPACITY = 2048
#: Pieces that are packed together; each such shard has its own bins.
SHARD_PIECES = 4096


class BestFit:
    """The open bins of one shard."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.bins = 0
        self._open: list[tuple[int, int, int, int]] = []
        self._bits: dict[object, int] = {}

    def _bit(self, value: object) -> int:
        """The bit of a source or cluster; NULL conflicts with nothing."""
        return 0 if value is None else 1 << self._bits.setdefault(value, len(self._bits))

    def place(self, size: int, source: object, cluster: object) -> tuple[int, int]:
        """The bin of a piece and the place in it where the piece begins."""
        mine = (self._bit(("source", source)) if source is not None else 0, self._bit(("cluster", cluster)) if cluster is not None else 0)
        at = bisect_left(self._open, (size,))
        while at < len(self._open) and (self._open[at][2] & mine[0] or self._open[at][3] & mine[1]):
            at += 1
        if at < len(self._open):
            room, number, sources, clusters = self._open.pop(at)
        else:
            room, number, sources, clusters = self.capacity, self.bins, 0, 0
            self.bins += 1
        if room > size:
            insort(self._open, (room - size, number, sources | mine[0], clusters | mine[1]))
        return number, self.capacity - room


def pack(
    documents: DataFrame,
    size: str,
    source: str,
    cluster: str,
    id_column: str = "doc_id",
    capacity: int = CAPACITY,
) -> DataFrame:
    """Where each piece of each document goes: (doc_id, first_word, n_words, shard, bin, position).

    ``size``, ``source`` and ``cluster`` are SQL expressions over ``documents``. A document longer than ``capacity``
    is cut into full pieces and a rest. No bin holds more than ``capacity``, two pieces of one source, or two of one cluster; a NULL
    source or cluster conflicts with nothing. A document of size 0 or NULL takes no room and has one piece of 0 words. Every
    row is packed, also if it repeats another.
    """
    sized = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.greatest(F.coalesce(F.expr(size), F.lit(0)), F.lit(0)).cast("long").alias("size"),
        F.expr(source).cast("string").alias("source"),
        F.expr(cluster).cast("string").alias("cluster"),
    )
    pieces = sized.withColumn("first_word", F.explode(F.expr(f"sequence(0L, greatest(size - 1, 0L), {capacity}L)")))
    pieces = pieces.withColumn("n_words", F.least(F.lit(capacity).cast("long"), F.col("size") - F.col("first_word")))
    shards = documents.count() // SHARD_PIECES + 1
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster", "first_word"), F.lit(shards)))
    order = ["shard", F.desc("n_words"), "doc_id", "first_word", "source", "cluster"]
    ordered = dealt.repartition("shard").sortWithinPartitions(*order)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, part, placed, bins = None, 0, 0, BestFit(capacity)
        for batch in batches:
            found = []
            columns = (batch[name].to_pylist() for name in ("shard", "n_words", "source", "cluster"))
            for number, words, source_, cluster_ in zip(*columns):
                if number != shard or placed == 2 * SHARD_PIECES:
                    part = 0 if number != shard else part + 1
                    shard, placed, bins = number, 0, BestFit(capacity)
                placed += 1
                found.append((f"{shard}-{part}", *bins.place(words, source_, cluster_)))
            names, numbers, positions = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["first_word"], batch["n_words"], pa.array(names, pa.string()), pa.array(numbers, pa.int64()), pa.array(positions, pa.int64())],
                ["doc_id", "first_word", "n_words", "shard", "bin", "position"],
            )

    return ordered.mapInArrow(fill, "doc_id long, first_word long, n_words long, shard string, bin long, position long")


#: Words of a text and one for its end.
TEXT_SIZE = r"size(filter(split(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), w -> w <> '')) + 1"
#: Texts that are equal but for case and white space are one cluster.
TEXT_CLUSTER = r"xxhash64(lower(regexp_replace(text, '[\\x20\\x09-\\x0D]+', ' ')))"


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 words, no source and no two near duplicates in one."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    groups = near_duplicate_groups(documents).where("n_shingles > 0")
    groups = groups.select(F.col("id").alias("doc_id"), "component_id").distinct()
    # Texts without words and rows without an id are in no group; equal ones are still kept apart.
    sized = documents.select("doc_id", "source", F.expr(TEXT_SIZE).alias("size"), F.expr(TEXT_CLUSTER).alias("same"))
    return pack(sized.join(groups, "doc_id", "left"), "size", "source", "coalesce(component_id, same)")
