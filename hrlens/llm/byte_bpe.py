"""Byte-level BPE: texts to token ids and back.

The distinct pieces of a batch are sorted by length into padded matrices, one row per
piece. In each round every row merges its leftmost pair of lowest rank; finished rows
leave the matrix. Pairs are looked up in a hash table held in numpy arrays.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a text is split before merging; this is the pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs between which PATTERN always cuts. Each is split further, and encoded, only when it is new to a worker.
#: Python counts four control characters as white space that the pattern does not.
RUNS = r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+"

#: Pieces with more bytes merge in a heap: a row that long would need as many rounds as it has bytes.
LONGEST_ROW = 256
#: Rows of one matrix, and the number and length of the runs whose ids a worker remembers.
ROWS = 1 << 15
REMEMBERED, LONGEST_REMEMBERED = 500_000, 64

_PATTERN, _RUNS = regex.compile(PATTERN), re.compile(RUNS)
_NONE = np.int32(np.iinfo(np.int32).max)


class BytePairEncoder:
    """Encodes and decodes by the ranks of a vocabulary, a mapping from bytes to rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.first_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self._known: dict[str, bytes] = {}
        self._build_pairs()

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoder:
        """Reads lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _build_pairs(self) -> None:
        """A table of all pairs of tokens that together are a token, with linear probing."""
        ranks = self.ranks
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        keys, merged = np.array(pairs, dtype=np.int64).T if pairs else np.zeros((2, 0), dtype=np.int64)
        self._bits = max(4, int(len(keys) * 4).bit_length())
        self._keys = np.full((1 << self._bits) + 64, -1, dtype=np.int64)
        self._merged = np.full(len(self._keys), _NONE, dtype=np.int32)
        self._probes, left, slots = 0, np.arange(len(keys)), self._slots(keys)
        while len(left):
            at = slots[left] + self._probes
            _, first = np.unique(at, return_index=True)
            placed = first[self._keys[at[first]] == -1]
            self._keys[at[placed]], self._merged[at[placed]] = keys[left[placed]], merged[left[placed]]
            left = np.delete(left, placed)
            self._probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self._bits)).astype(np.int64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair; ``_NONE`` where it is no token or a side is padding (-1)."""
        keys = left.astype(np.int64) << 32 | (right.astype(np.int64) & 0xFFFFFFFF)
        slots, found = self._slots(keys), np.full(keys.shape, _NONE, dtype=np.int32)
        for step in range(self._probes):
            hit = self._keys[slots + step] == keys
            found[hit] = self._merged[slots[hit] + step]
        found[(left < 0) | (right < 0)] = _NONE
        return found

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces of similar length, as little-endian 32-bit integers."""
        lengths = np.array([len(piece) for piece in pieces])
        ids = np.full((len(pieces), int(lengths.max()) + 1), -1, dtype=np.int32)
        inside = np.arange(ids.shape[1]) < lengths[:, None]
        ids[inside] = self.first_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        done = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            best = ranks[every, at]
            over = best == _NONE
            if over.any():
                held, width = ids[over].astype("<u4").tobytes(), 4 * ids.shape[1]
                for i, (row, size) in enumerate(zip(rows[over].tolist(), (4 * lengths[over]).tolist())):
                    done[row] = held[i * width : i * width + size]
                going = ~over
                rows, ids, ranks, lengths, at, best = (x[going] for x in (rows, ids, ranks, lengths, at, best))
                every = np.arange(len(rows))
                if not len(rows):
                    break
            ids[every, at] = best
            later = np.arange(ids.shape[1] - 1)
            ids[:, :-1] = np.where(later > at[:, None], ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            ranks[:, :-1] = np.where(later[:-1] > at[:, None], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = _NONE
            ranks[every, at] = self._pair_ranks(ids[every, at], ids[every, at + 1])
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self._pair_ranks(ids[before, at[before] - 1], ids[before, at[before]])
            lengths = lengths - 1
            width = int(lengths.max()) + 1
            ids, ranks = ids[:, :width], ranks[:, : width - 1]
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """Ids of one very long piece, by the same order of merges, in n log n steps."""
        ids: list[int] = self.first_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        size, ranks = [1] * len(ids), self.ranks
        starts = range(len(ids))
        queue = [(rank, i, 1, 1) for i in starts[:-1] if (rank := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(queue)

        def offer(i: int) -> None:
            j = after[i]
            if j < len(ids) and (rank := ranks.get(piece[i : j + size[j]])) is not None:
                heapq.heappush(queue, (rank, i, size[i], size[j]))

        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if size[i] != left or j >= len(ids) or size[j] != right:
                continue
            ids[i], size[i], size[j], after[i] = rank, left + right, 0, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return np.array([token for token, n in zip(ids, size) if n], dtype="<u4").tobytes()

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of each piece; a piece that is a token itself is not merged."""
        found, rows = {}, []
        for piece in pieces:
            data = piece.encode()
            if (rank := self.ranks.get(data)) is not None:
                found[piece] = rank.to_bytes(4, "little")
            elif len(data) > LONGEST_ROW:
                found[piece] = self._merge_long(data)
            else:
                rows.append((len(data), data, piece))
        rows.sort()
        start = 0
        while start < len(rows):
            widest = rows[start][0] + rows[start][0] // 4
            end = bisect_right(rows, widest, start, min(start + ROWS, len(rows)), key=lambda row: row[0])
            found.update(zip((row[2] for row in rows[start:end]), self._merge_rows([row[1] for row in rows[start:end]])))
            start = end
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; NULL reads as empty."""
        runs = [_RUNS.findall(text) if text else [] for text in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = list(set().union(*runs).difference(self._known))
        split = [_PATTERN.findall(run) for run in new]
        ids = self._encode_pieces(set().union(*split)).__getitem__
        self._known.update((run, b"".join(map(ids, parts))) for run, parts in zip(new, split))
        known = self._known.__getitem__
        encoded = [b"".join(map(known, parts)) for parts in runs]
        for run in new:
            if len(run) > LONGEST_REMEMBERED:
                del self._known[run]
        return encoded

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(path: str) -> BytePairEncoder:
    return BytePairEncoder.from_file(path)


def _slices(batch: pa.RecordBatch, limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``limit`` characters of text each."""
    start, held = 0, 0
    for row, size in enumerate(pc.utf8_length(batch["text"]).fill_null(0).to_pylist()):
        if row > start and held + size > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    yield batch.slice(start)


def encode_texts(documents: DataFrame, ranks_path: str, text_column: str = "text") -> DataFrame:
    """``documents`` with ``token_ids``, the ids of the whole text as little-endian 32-bit integers.

    ``ranks_path`` is a rank file that every executor can open. NULL and empty texts give no ids. The text
    is returned as it was; a column named ``token_ids`` is replaced.
    """
    rest = documents.drop("token_ids")
    rows = rest.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_path)
        for batch in batches:
            for part in _slices(batch):
                ids = pa.array(encoder.encode(part["text"].to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([part["row"], ids], ["row", "token_ids"])

    schema = rows.select("row").schema.add("token_ids", "binary")
    return rows.mapInArrow(encode, schema).select("row.*", "token_ids")


def decode_ids(tokens: DataFrame, ranks_path: str, ids_column: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that the ids stand for; NULL gives NULL."""
    rest = tokens.drop("decoded")
    rows = rest.select(F.struct("*").alias("row"), F.col(ids_column).alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_path)
        for batch in batches:
            data = [None if ids is None else encoder.decode(ids) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(data, pa.binary())], ["row", "decoded"])

    schema = rows.select("row").schema.add("decoded", "binary")
    return rows.mapInArrow(decode, schema).select("row.*", "decoded")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(documents, ranks).select("doc_id", "token_ids")
    return decode_ids(encoded, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
