"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound into one vector: the first letter's is shifted
by two places, the second's by one, and all are multiplied. The sum of these vectors is the profile of a text, and that
of all texts of a language is the language's prototype. A text has the language whose prototype has the highest
cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.llm.word_hashes import mix

#: Places of a vector.
DIMENSIONS = 1024
#: Languages that are learned: the most frequent ones. The prototypes of all are sent to every task, 4 kB each.
LANGUAGES = 1000
#: Texts and characters that are turned into vectors together.
BLOCK_TEXTS, BLOCK_CHARS = 128, 1 << 20
#: Letter triples whose vectors are held at a time.
TRIPLES = 4096
#: The language of a text without a letter.
UNKNOWN = "und"


@dataclass(frozen=True)
class Prototypes:
    """Language names, and a row of unit length for each."""

    names: list[str]
    vectors: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def _letter_vectors(codes: np.ndarray) -> np.ndarray:
    """A row of +1 and -1 for each code point, the same in every task."""
    words = mix((codes.astype(np.uint64)[:, None] << np.uint64(32)) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64))
    return 1 - 2 * np.unpackbits(words.view(np.uint8), axis=1).astype(np.int8)


def _blocks(texts: list[str]) -> Iterator[tuple[list[str], list[int]]]:
    """Texts, or parts of very long ones, with their places; a word that a cut goes through counts as two."""
    held, places, size = [], [], 0
    for place, text in enumerate(texts):
        for start in range(0, len(text), BLOCK_CHARS):
            part = text[start : start + BLOCK_CHARS]
            if held and (len(held) == BLOCK_TEXTS or size + len(part) > BLOCK_CHARS):
                yield held, places
                held, places, size = [], [], 0
            held.append(part.lower())
            places.append(place)
            size += len(part)
    if held:
        yield held, places


def profiles(texts: list[str], owners: np.ndarray, count: int) -> np.ndarray:
    """``count`` rows: the sums of the vectors of all triples in the texts that belong to each owner.

    A triple is a letter with its two neighbours; white space, digits and all other characters are one same neighbour.
    """
    sums = np.zeros((count, DIMENSIONS))
    for parts, places in _blocks(texts):
        codes = np.frombuffer(("\n" + "\n".join(parts) + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = _letters()[codes]
        symbols = np.unique(np.where(letter, codes, 0))
        number = np.zeros(0x110000, dtype=np.int64)
        number[symbols] = np.arange(len(symbols))
        numbered = np.where(letter, number[codes], number[0])
        middle = np.flatnonzero(letter)
        text = np.repeat(np.arange(len(parts)), [len(part) + 1 for part in parts])[middle - 1]
        triple = (numbered[middle - 1] * len(symbols) + numbered[middle]) * len(symbols) + numbered[middle + 1]
        rows, row = np.unique(owners[places], return_inverse=True)
        found, often = np.unique(row[text] * len(symbols) ** 3 + triple, return_counts=True)
        triples, column = np.unique(found % len(symbols) ** 3, return_inverse=True)
        row = found // len(symbols) ** 3
        vectors = _letter_vectors(symbols)
        first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
        for start in range(0, len(triples), TRIPLES):
            some = triples[start : start + TRIPLES]
            bound = first[some // len(symbols) ** 2] * second[some // len(symbols) % len(symbols)] * vectors[some % len(symbols)]
            here = (column >= start) & (column < start + TRIPLES)
            counts = np.zeros((len(rows), len(some)), dtype=np.float32)
            counts[row[here], column[here] - start] = often[here]
            sums[rows] += counts @ bound.astype(np.float32)
    return sums


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", languages: int = LANGUAGES) -> Prototypes:
    """The prototypes of the ``languages`` most frequent languages of ``labelled``, from all of its texts.

    Rows without a text, a letter or a language teach nothing. Of equally frequent languages, the first by name is taken.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    known = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()
    names = sorted(row["lang"] for row in known)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, sums = {name: i for i, name in enumerate(names)}, np.zeros((len(names), DIMENSIONS))
        for batch in batches:
            owners = np.array([numbers.get(name, -1) for name in batch["lang"].to_pylist()], dtype=np.int64)
            texts = batch["text"].to_pylist()
            taught = np.flatnonzero(owners >= 0)
            sums += profiles([texts[i] for i in taught], owners[taught], len(names))
        language, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(place), pa.array(sums[language, place])], ["language", "place", "sum"])

    parts = rows.mapInArrow(add_up, "language long, place long, sum double")
    found = parts.groupBy("language", "place").agg(F.sum("sum").alias("sum")).toArrow()
    vectors = np.zeros((len(names), DIMENSIONS))
    vectors[found["language"].to_numpy(), found["place"].to_numpy()] = found["sum"].to_numpy()
    length = np.sqrt((vectors**2).sum(axis=1))
    return Prototypes([name for name, size in zip(names, length) if size], (vectors[length > 0] / length[length > 0, None]).astype(np.float32))


def with_language(documents: DataFrame, prototypes: Prototypes, text_column: str = "text") -> DataFrame:
    """``documents`` with the language of every text in ``lang_pred`` and its cosine, at least 0, in ``score``.

    A text that is NULL or has no letter gets ``und`` and 0, as do all texts if no language was learned. Of languages with equal
    cosines, the first by name counts. Every row stays; columns named ``lang_pred`` and ``score`` are replaced.
    """

    def guess(texts: pd.Series) -> pd.DataFrame:
        named, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for start in range(0, len(texts), BLOCK_TEXTS):
            held = [text if isinstance(text, str) else "" for text in texts.iloc[start : start + BLOCK_TEXTS]]
            made = profiles(held, np.arange(len(held)), len(held))
            length = np.sqrt((made**2).sum(axis=1))
            for row in np.flatnonzero(length) if prototypes.names else ():
                near = prototypes.vectors @ (made[row] / length[row])
                named[start + row], scores[start + row] = prototypes.names[near.argmax()], min(max(near.max(), 0.0), 1.0)
        return pd.DataFrame({"lang_pred": named, "score": scores})

    found = F.pandas_udf(guess, "lang_pred string, score double")(F.col(text_column).cast("string"))
    rest = [F.col(f"`{name}`") for name in documents.columns if name not in ("lang_pred", "score")]
    return documents.select(*rest, found.alias("lang_pred")).select(*rest, "lang_pred.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    prototypes = learn_languages(documents.where(~held_out))
    found = with_language(documents.select("doc_id", held_out.alias("held_out"), "text"), prototypes)
    return found.drop("text")
