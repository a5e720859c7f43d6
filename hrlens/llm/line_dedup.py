"""Removal of lines that repeat, exactly or with a few edits, anywhere in a table of documents.

Two lines within k edits have one of k + 1 segments in common, shifted by no more than the edits
allow. Each line gives keys for its own segments and for the shifted substrings at which a line of its length, or
up to k bytes shorter, would have them. A line is compared by edit distance with those that have a segment it looks for.
Every line with a word is compared, and one rule holds for lines of all lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.llm.similar_groups import (
    connected_components,
    links_by_key,
    may_be_among,
    membership_filter,
    sharing_a_key,
)
from hrlens.llm.word_hashes import blocks, mix, prefix_hashes, span_hashes, text_bytes, word_spans
from hrlens.session import materialize

#: Bytes that may be inserted, deleted or replaced between two lines that count as the same, at most.
EDITS = 2
#: One edit is allowed for so many bytes of the shorter line: in a few words, a changed letter makes another text.
EDIT_BYTES = 16
#: A line that at least so many documents have stays in one of them only.
SHARED = 2


def _shifts(edits: int) -> list[tuple[int, int, int]]:
    """(missing bytes, segment, shift) of all substrings that have to be looked up."""
    found = []
    for missing in range(edits + 1):
        for segment in range(edits + 1):
            after = edits - segment
            low, high = max(-segment, missing - after), min(segment, missing + after)
            found += [(missing, segment, shift) for shift in range(low, high + 1)]
    return found


SHIFTS = _shifts(EDITS)
#: Whether lines with so many edits (row) need the substring (column); fewer edits need fewer of the same ones.
_NEEDED = np.array([[edits > 0 and shift in _shifts(edits) for shift in SHIFTS] for edits in range(EDITS + 1)])


def allowed_edits(length):
    """The edits allowed between two lines, the shorter of which has ``length`` bytes."""
    return np.clip(length // EDIT_BYTES, 0, EDITS)


def segment_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row of keys for each line [start, end) of the text behind ``sums``; places without a segment repeat one key of its own.

    The lowest bit tells the line's own segments (1) from substrings that it looks for (0).
    """
    keys = np.zeros((len(starts), len(SHIFTS)), dtype=np.uint64)
    for column, (missing, segment, shift) in enumerate(SHIFTS):
        length = ends - starts - missing
        edits = allowed_edits(length)
        needed = _NEEDED[edits, column]
        begin = np.where(needed, starts + length * segment // (edits + 1) + shift, starts)
        end = np.where(needed, starts + length * (segment + 1) // (edits + 1) + shift, ends)
        part = span_hashes(sums, begin, end)
        key = mix(part + np.where(needed, length * (EDITS + 1) + segment, 0).astype(np.uint64))
        own = needed if missing == shift == 0 else np.zeros(len(starts), dtype=bool)
        keys[:, column] = key & ~np.uint64(1) | own.astype(np.uint64)
    return keys


def _lines(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of (row, line number, start, end, sums, bytes) of the lines with a word, outer white space cut off."""
    data, bounds = text_bytes(texts)
    for first, last in blocks(bounds):
        part, rows = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        feeds = np.flatnonzero(part == 10)
        cuts = np.unique(np.concatenate([rows[:-1][np.diff(rows) > 0], feeds + 1]))
        cuts = cuts[cuts < len(part)]
        starts, ends, words = word_spans(part, np.append(cuts, len(part)))
        full = np.flatnonzero(np.diff(words))
        row = np.searchsorted(rows, cuts[full], side="right") - 1
        number = np.searchsorted(feeds, cuts[full]) - np.searchsorted(feeds, rows[row])
        yield first + row, number, starts[words[full]], ends[words[full + 1] - 1], prefix_hashes(part), part


def within_edits(a: bytes, b: bytes, edits: int = EDITS) -> bool:
    """Whether ``edits`` changes of a byte turn one text into the other.

    For each number of edits one small integer has a bit per diagonal of the band that is still reachable.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    same = len(commonprefix((a, b)))
    a, b = a[same:][::-1], b[same:][::-1]
    same = len(commonprefix((a, b)))
    a, b = a[same:], b[same:]
    if max(len(a), len(b)) <= edits:
        return True
    places: dict[int, int] = {}
    for i, byte in enumerate(a):
        places[byte] = places.get(byte, 0) | 1 << (i + edits)
    band = (1 << (2 * edits + 1)) - 1
    reach = [((2 << e) - 1) << edits & band for e in range(edits + 1)]
    for j, byte in enumerate(b):
        equal = places.get(byte, 0) >> j & band
        below = after = 0
        for e, now in enumerate(reach):
            after = (now & equal | below | below >> 1 | after << 1) & band
            below, reach[e] = now, after
        if not after:
            return False
    return bool(reach[edits] >> (len(a) - len(b) + edits) & 1)


def _compare(table: pa.Table) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Tells for pairs of rows, one of which holds the segment, whether their lines are within the allowed edits."""
    _, first, which = np.unique(table["id"].to_numpy(), return_index=True, return_inverse=True)
    lines = [line.lower() for line in table["line"].take(pa.array(first)).to_pylist()]
    sizes, holds = np.array([len(line) for line in lines]), table["holds"].to_numpy() > 0
    # An edit changes at most two of the counts of a line's bytes, by one each.
    bags = np.stack([np.bincount(np.frombuffer(line, dtype=np.uint8) & 63, minlength=64).astype(np.int16) for line in lines])

    def similar(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        a, b = which[rows], which[others]
        edits = allowed_edits(np.minimum(sizes[a], sizes[b]))
        near = np.flatnonzero((holds[rows] | holds[others]) & (np.abs(sizes[a] - sizes[b]) <= edits))
        near = near[np.abs(bags[a[near]] - bags[b[near]]).sum(axis=1) <= 2 * edits[near]]
        pairs = zip(a[near].tolist(), b[near].tolist(), edits[near].tolist(), strict=True)
        same = np.zeros(len(rows), dtype=bool)
        same[near] = [within_edits(lines[i], lines[j], k) for i, j, k in pairs]
        return same

    return similar


def repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shared: int = SHARED) -> DataFrame:
    """(id, text_hash, lines): the numbers, from 0, of the lines to take out of each document.

    Lines are cut at line feeds and compared without case (A-Z) and outer white space. Two are the same within one edit
    for each ``EDIT_BYTES`` bytes of the shorter one, up to ``EDITS``, and so are all lines that such links connect. Within a
    document the first of them stays. If ``shared`` documents or more have them, only that of the smallest id stays. Rows that
    repeat both id and text are one document. Rows without an id are left alone; documents that lose no line
    are not in the result.
    """
    text = F.col(text_column)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    rows = rows.where("id is not null")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, number, starts, ends, sums, _ in _lines(batch["text"]):
                places = [batch[name].take(pa.array(row)) for name in ("id", "text_hash")]
                lines = pa.array(span_hashes(sums, starts, ends).view(np.int64))
                yield pa.RecordBatch.from_arrays([*places, pa.array(number, pa.int32()), lines], ["doc", "text_hash", "number", "id"])

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keys of the lines that are long enough for an edit; others can only equal lines with the same hash."""
        for batch in batches:
            for _, _, starts, ends, sums, _ in _lines(batch["text"]):
                long = ends - starts >= EDIT_BYTES
                ids, first = np.unique(span_hashes(sums, starts[long], ends[long]), return_index=True)
                keys = segment_keys(sums, starts[long][first], ends[long][first]).view(np.int64)
                keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), len(SHIFTS)).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), keys], ["id", "keys"])

    found = materialize(rows.mapInArrow(find, "doc long, text_hash long, number int, id long"), "lines")
    keys = rows.select("text").mapInArrow(list_keys, "id long, keys array<long>")
    close = sharing_a_key(keys.select("id", F.array_distinct("keys").alias("keys")), sides=True)
    close = materialize(close.groupBy("key", "id").agg(F.max("holds").alias("holds")), "candidates")
    held = membership_filter(close)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, starts, ends, sums, data in _lines(batch["text"]):
                ids = pa.array(span_hashes(sums, starts, ends).view(np.int64))
                near = np.flatnonzero(may_be_among(held, ids))
                texts = [data[starts[i] : ends[i]].tobytes() for i in near]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(near)), pa.array(texts, pa.binary())], ["id", "line"])

    texts = rows.select("text").mapInArrow(read, "id long, line binary").groupBy("id").agg(F.first("line").alias("line"))
    members = materialize(close.join(texts, "id"), "candidate-lines")
    groups = materialize(connected_components(links_by_key(members, "line", _compare)), "same-lines")
    placed = found.join(groups, "id", "left").select("doc", "text_hash", "number", F.coalesce("component", "id").alias("line"))
    document = F.struct("doc", "text_hash")
    inside = placed.groupBy("line", "doc", "text_hash").agg(F.min("number").alias("number"), F.count("*").alias("n"))
    first = inside.groupBy("line").agg(F.min(document).alias("first"), F.sum("n").alias("n"), F.count("*").alias("documents"))
    # Written first, so that the many places of a common line can be split over tasks when they are joined to it.
    first = materialize(first.where("n > 1"), "repeated-lines")
    everywhere = ((F.col("documents") >= shared) & (document > F.col("first"))).alias("everywhere")
    again = placed.join(first, "line").select("doc", "text_hash", F.struct("line", "number", everywhere).alias("place"))
    again = again.groupBy("doc", "text_hash").agg(F.array_sort(F.collect_set("place")).alias("places"))
    taken = F.expr("filter(places, (place, i) -> place.everywhere or i > 0 and place.line = places[greatest(i - 1, 0)].line).number")
    return again.select(F.col("doc").alias("id"), "text_hash", F.array_sort(taken).alias("lines")).where("size(lines) > 0")


def without_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shared: int = SHARED) -> DataFrame:
    """``documents`` without the lines that ``repeated_lines`` lists; the number of lines taken is in ``n_removed``.

    Every row stays, also one that has no line left. A column named ``n_removed`` is replaced.
    """
    documents = documents.drop("n_removed")
    columns = [f"{'_' * max(map(len, documents.columns))}_{name}" for name in ("id", "text_hash", "lines")]
    again = repeated_lines(documents, id_column, text_column, shared).toDF(*columns)
    id_, text_hash, lines = map(F.col, columns)
    same = (F.col(id_column).cast("long") == id_) & (F.xxhash64(text_column) == text_hash)
    kept = F.filter(F.split(text_column, "\n"), lambda line, i: ~F.array_contains(lines, i))
    text = F.when(id_.isNull(), F.col(text_column)).otherwise(F.array_join(kept, "\n"))
    joined = documents.join(again, same, "left").withColumn(text_column, text)
    return joined.withColumn("n_removed", F.coalesce(F.size(lines), F.lit(0))).drop(*columns)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat across or within them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(documents)
