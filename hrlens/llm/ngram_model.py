"""Word bigram model with deleted interpolation, learned from and applied to whole tables.

The probability of a word mixes three estimates: its share after the word before it, its share of all words,
and a uniform one. The mixture depends on how often the word before it was seen. Its weights come from
expectation-maximisation in which every training word is held out in turn: it is taken off the counts
that predict it.

Documents are dealt into chunks. A chunk asks for each distinct word and word pair once, packed and ordered by
hash; the tasks that add up the counts answer in the order of the question. So no word, however common,
gives more than one row per chunk, and no vocabulary has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.llm.word_hashes import hashed_words, mix
from hrlens.session import fresh_output_folder

#: Bytes of text in a chunk.
CHUNK_BYTES = 8_000_000
#: Bits of a hash besides those that choose the counting task.
KEY_BITS = 48

_END = np.uint64(0xE57D)
#: Estimates are grouped by quarters of a power of two for the weights; 0 is its own group.
_STEPS, _LEVELS = 4, 256
_PASSES = 60


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end mark after each text, and the texts' bounds in them."""
    words, sizes = [], []
    for part in texts.chunks:
        for _, _, found, bounds in hashed_words(part):
            words.append(found)
            sizes.append(np.diff(bounds))
    counts = np.concatenate(sizes) if sizes else np.zeros(0, dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(counts + 1)])
    tokens = np.full(bounds[-1], _END)
    inside = np.ones(len(tokens), dtype=bool)
    inside[bounds[1:] - 1] = False
    tokens[inside] = np.concatenate(words) if words else []
    return tokens, bounds


def _planes(values: np.ndarray) -> bytes:
    """The values with all first bytes together, then all second bytes: small or sorted numbers then compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    """The numbers that ``_planes`` packed."""
    size = np.dtype(kind).itemsize
    return np.frombuffer(planes, dtype=np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _questions(tokens: np.ndarray, bounds: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of words and word pairs in order, and the place of each token's word and pair in them."""
    before = np.concatenate([[_END], tokens[:-1]])
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
    keys = np.concatenate([mix(tokens), pairs]) & np.uint64((1 << (KEY_BITS + bits)) - 1)
    return np.unique(keys, return_inverse=True)


def _counts(documents: DataFrame, bits: int) -> DataFrame:
    """A row per document with the training counts of its words and word pairs, in the order of the text."""

    def ask(table: pa.Table) -> pa.Table:
        tokens, bounds = _tokens(table["text"])
        keys, places = _questions(tokens, bounds, bits)
        learns = np.repeat(~table["held_out"].to_numpy(), np.diff(bounds))
        seen = np.bincount(places[np.tile(learns, 2)], minlength=len(keys)).astype(np.uint32)
        cuts = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(KEY_BITS))
        parts = np.flatnonzero(np.diff(cuts))
        return pa.table(
            {
                "part": pa.array(parts, pa.int32()),
                "chunk": pa.array(np.full(len(parts), table["chunk"][0].as_py()), pa.int32()),
                "keys": pa.array([_planes(keys[cuts[i] : cuts[i + 1]]) for i in parts], pa.binary()),
                "seen": pa.array([_planes(seen[cuts[i] : cuts[i + 1]]) for i in parts], pa.binary()),
            }
        )

    def add_up(table: pa.Table) -> pa.Table:
        asked = [_values(keys, np.uint64) for keys in table["keys"].to_pylist()]
        _, places = np.unique(np.concatenate(asked), return_inverse=True)
        seen = np.concatenate([_values(counts, np.uint32) for counts in table["seen"].to_pylist()])
        totals = np.bincount(places, weights=seen).astype(np.int64)[places]
        answers = [_planes(part) for part in np.split(totals, np.cumsum([len(keys) for keys in asked])[:-1])]
        return pa.table({"chunk": table["chunk"], "part": table["part"], "totals": pa.array(answers, pa.binary())})

    def read(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, bounds = _tokens(table["text"])
        _, places = _questions(tokens, bounds, bits)
        totals = np.concatenate([_values(part, np.int64) for part in answers.sort_by("part")["totals"].to_pylist()])
        words, pairs = totals[places[: len(tokens)]], totals[places[len(tokens) :]]
        starts = bounds[:-1]
        learns = np.repeat(~table["held_out"].to_numpy(), np.diff(bounds))
        types = np.where(learns, 1 / np.maximum(words, 1), 0)
        pack = lambda values: pa.array([_planes(part) for part in np.split(values.astype(np.float32), bounds[1:-1])], pa.binary())
        return pa.table(
            {
                "id": table["id"],
                "held_out": table["held_out"],
                "n_tokens": pa.array(np.diff(bounds), pa.int64()),
                "n_known": pa.array(np.add.reduceat(words > 0, starts, dtype=np.int64), pa.int64()),
                "log_counts": np.add.reduceat(np.log10(words + 0.5), starts),
                "types": np.add.reduceat(types, starts),
                "word_counts": pack(words),
                "pair_counts": pack(pairs),
            }
        )

    dealt = documents.groupBy("chunk")
    asked = dealt.applyInArrow(ask, "part int, chunk int, keys binary, seen binary")
    answers = asked.groupBy("part").applyInArrow(add_up, "chunk int, part int, totals binary")
    schema = "id long, held_out boolean, n_tokens long, n_known long, log_counts double, types double, word_counts binary, pair_counts binary"
    return dealt.cogroup(answers.groupBy("chunk")).applyInArrow(read, schema)


def _estimates(batch: pa.RecordBatch, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of words, pairs and words before, and the bounds of the batch's documents in them."""
    none = np.zeros(0, dtype=np.float32)
    words, pairs = (
        np.concatenate([none, *(_values(counts, np.float32) for counts in batch[name].to_pylist())]).astype(np.float64)
        for name in ("word_counts", "pair_counts")
    )
    bounds = np.concatenate([[0], np.cumsum(batch["n_tokens"].to_numpy())])
    before = np.concatenate([[0], words[:-1]])
    before[bounds[:-1]] = texts
    return words, pairs, before, bounds


def _level(share: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        steps = np.round(-_STEPS * np.log2(share))
    return np.where(share > 0, np.minimum(steps, _LEVELS - 2), _LEVELS - 1).astype(np.int64)


def _bucket(before: np.ndarray) -> np.ndarray:
    """Contexts are grouped by the power of two of their count; 0 is for contexts never seen."""
    return np.where(before > 0, np.floor(np.log2(np.maximum(before, 1))) + 1, 0).astype(np.int64)


def _learned_weights(counts: DataFrame, tokens: int, types: int, texts: int) -> np.ndarray:
    """Weights of the pair, word and uniform estimates for each context bucket.

    All training words take part, summed up by bucket and by the levels of both estimates, which
    bounds what reaches the driver whatever the input.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, pairs, before, _ = _estimates(batch, texts)
            pair = _level((pairs - 1) / np.maximum(before - 1, 1))
            word = _level((words - 1) / max(tokens - 1, 1))
            cells, seen = np.unique((_bucket(before) * _LEVELS + pair) * _LEVELS + word, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(seen)], ["cell", "seen"])

    learns = counts.where("not held_out").select("n_tokens", "word_counts", "pair_counts")
    cells = learns.mapInArrow(tally, "cell long, seen long").groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    cell, seen = cells["cell"].to_numpy(), cells["seen"].to_numpy()
    share = np.append(2.0 ** (-np.arange(_LEVELS - 1) / _STEPS), 0)
    bucket = cell // _LEVELS**2
    given = np.stack([share[cell // _LEVELS % _LEVELS], share[cell % _LEVELS], np.full(len(cell), 1 / (types + 1))])
    weights = np.full((3, 66), 1 / 3)
    for _ in range(_PASSES):
        parts = weights[:, bucket] * given
        parts *= seen / parts.sum(axis=0)
        sums = np.stack([np.bincount(bucket, part, minlength=66) for part in parts]) + 0.01
        weights = sums / sums.sum(axis=0)
    weights[0, 0] = 0
    weights[1:, 0] = weights[1:, 1] / weights[1:, 1].sum()
    return weights


def score_texts(documents: DataFrame, id_column: str, text_column: str, held_out: Column) -> DataFrame:
    """A row per row of ``documents``: id, counts, and the log10 probability of its text.

    The model learns from the rows for which ``held_out`` is not true. ``base_score`` is the same for single words
    with 0.5 added to every count. A NULL or empty text is its end mark alone. Repeated rows count as often as they
    occur; other columns are ignored.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    bits = int(size // CHUNK_BYTES).bit_length()
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text_column).alias("text"),
    )
    chunk = F.pmod(F.xxhash64("id", "text"), F.lit(size // CHUNK_BYTES + 1)).cast("int")
    path = fresh_output_folder(spark, "word-counts")
    _counts(rows.withColumn("chunk", chunk), bits).write.option("compression", "zstd").parquet(path)
    counts = spark.read.parquet(path)

    learned = counts.where("not held_out").agg(F.sum("n_tokens"), F.sum("types"), F.count("*")).first()
    tokens, types, texts = learned[0] or 0, round(learned[1] or 0), learned[2]
    weights = _learned_weights(counts, tokens, types, texts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, pairs, before, bounds = _estimates(batch, texts)
            pair, word, none = weights[:, _bucket(before)]
            found = pair * pairs / np.maximum(before, 1) + word * words / max(tokens, 1) + none / (types + 1)
            scores = np.add.reduceat(np.log10(found), bounds[:-1]) if len(found) else found
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["held_out"], batch["n_tokens"], batch["n_known"], batch["log_counts"], pa.array(scores)],
                ["id", "held_out", "n_tokens", "n_known", "log_counts", "score"],
            )

    schema = "id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"
    scored = counts.drop("types").mapInArrow(score, schema)
    unit = float(np.log10(tokens + 0.5 * (types + 1)))
    return scored.select(
        "id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * unit).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of the four fifths whose id has a CRC other than 1 modulo 5."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(documents, "doc_id", "text", held_out).withColumnRenamed("id", "doc_id")
