"""Severity of toxic language by ordinal regression on sparse text features.

All grades share one weight per feature; only the thresholds between grades differ. A text's score is
the sum of the weights of its words and word beginnings, and the distance of the score to each
threshold gives the chance that the text is of a higher grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.llm.word_hashes import blocks, prefix_hashes, span_hashes, text_bytes, word_spans

#: Labelled texts that the model is fitted on at most; those of the smallest hashed ids are taken.
SAMPLE_ROWS = 12_000
FEATURE_BITS = 20
#: Beginnings of a word, in bytes, that count as features beside the word: they find inflected and compound forms.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Features in fewer texts of the sample are left out.
LEAST_TEXTS = 4
#: A text counts as toxic from this chance of a grade above 0: one insult in a long text already matters.
TOXIC_CHANCE = 0.25
_STEPS, _RATE, _SHRINK = 300, 0.5, 1e-3


def text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The distinct feature numbers of each text; only those that ``wanted`` marks, if given."""
    data, bounds = text_bytes(texts)
    for first, last in blocks(bounds):
        part = data[bounds[first] : bounds[last]]
        starts, ends, words = word_spans(part, bounds[first : last + 1] - bounds[first])
        sums = prefix_hashes(part)
        found = [span_hashes(sums, starts, ends)]
        found += [span_hashes(sums, starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in BEGINNINGS]
        features = (np.stack(found, axis=1) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
        if wanted is None:
            yield from (np.unique(features[words[i] : words[i + 1]]) for i in range(last - first))
            continue
        hits, columns = np.nonzero(wanted[features])
        cuts = np.searchsorted(hits, words)
        hit = features[hits, columns]
        yield from (np.unique(hit[cuts[i] : cuts[i + 1]]) for i in range(last - first))


@dataclass(frozen=True)
class SeverityModel:
    """One weight per feature, and the ascending thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: pa.Array) -> np.ndarray:
        """A row per text with the chance of a grade above 0, above 1, and so on."""
        scores = np.array([self.weights[found].sum() for found in text_features(texts, self.weights != 0)])
        return _chance(scores[:, None] - self.thresholds)


def _chance(distance: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(distance, -40, 40)))


def _specific(features: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log ratio of the share of toxic texts with each feature to that of other texts; 0 for rare features."""
    size = 1 << FEATURE_BITS
    with_toxic = np.bincount(features[toxic[rows]], minlength=size)
    with_clean = np.bincount(features[~toxic[rows]], minlength=size)
    ratio = np.log((with_toxic + 0.5) / (toxic.sum() + 1)) - np.log((with_clean + 0.5) / ((~toxic).sum() + 1))
    return np.where(with_toxic + with_clean >= LEAST_TEXTS, ratio, 0)


def fit_severity(features: list[np.ndarray], toxic: np.ndarray, grades: np.ndarray | None = None) -> SeverityModel:
    """Fits the model to texts with a grade each, 0 for harmless ones.

    Without ``grades``, a toxic text is of grade 2 if its share of features that are specific to toxic
    texts is above the median of the toxic texts, else of grade 1.
    """
    if not toxic.any() or toxic.all():
        return SeverityModel(np.zeros(1 << FEATURE_BITS), np.full(2, 30.0 if not toxic.any() else -30.0))
    sizes = np.array([len(found) for found in features])
    rows, flat = np.repeat(np.arange(len(features)), sizes), np.concatenate(features)
    ratio = _specific(flat, rows, toxic)
    if grades is None:
        share = np.bincount(rows, ratio[flat] > 3, minlength=len(sizes)) / np.maximum(sizes, 1)
        grades = np.where(toxic, 1 + (share > np.median(share[toxic])), 0)
    telling = np.abs(ratio[flat]) > 1
    rows, flat = rows[telling], flat[telling]
    used, flat = np.unique(flat, return_inverse=True)
    values = ratio[used]
    weights, levels = np.full(len(used), 0.1), np.arange(1.0, grades.max() + 1)
    higher = grades[:, None] > np.arange(len(levels))
    weight_steps, level_steps = np.full(len(used), 1e-8), np.full(len(levels), 1e-8)
    for _ in range(_STEPS):
        scores = np.bincount(rows, (weights * values)[flat], minlength=len(sizes))
        error = _chance(scores[:, None] - levels) - higher
        slope = np.bincount(flat, error.sum(axis=1)[rows], minlength=len(used)) * values / len(sizes) + _SHRINK * weights
        weight_steps += slope**2
        weights = weights - _RATE * 0.2 * slope / np.sqrt(weight_steps)
        down = -error.sum(axis=0) / len(sizes)
        level_steps += down**2
        levels = np.sort(levels - _RATE * down / np.sqrt(level_steps))
    full = np.zeros(1 << FEATURE_BITS)
    full[used] = weights * values
    return SeverityModel(full, levels)


def learn_severity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> SeverityModel:
    """A model of the texts whose ``toxic`` label is 0 or 1, from at most ``SAMPLE_ROWS`` of them."""
    known = labels.where(f"{id_column} is not null and toxic is not null").select(F.col(id_column).alias("id"), "toxic")
    known = known.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array([found.tobytes() for found in text_features(batch["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([features, batch["toxic"]], ["features", "toxic"])

    sample = texts.join(F.broadcast(known), "id").select("text", F.col("toxic").cast("int").alias("toxic"))
    rows = sample.mapInArrow(extract, "features binary, toxic int").toArrow()
    features = [np.frombuffer(found, dtype=np.int32) for found in rows["features"].to_pylist()]
    return fit_severity(features, rows["toxic"].to_numpy() > 0)


def with_severity(documents: DataFrame, model: SeverityModel, text_column: str = "text") -> DataFrame:
    """``documents`` with ``severity``, the expected grade, and ``toxic``, whether a grade above 0 has at least ``TOXIC_CHANCE``.

    NULL and empty texts score 0 features and come out as harmless as the model's thresholds say. Columns of these names
    are replaced.
    """
    weights, thresholds = model.weights.astype(np.float32), model.thresholds

    @F.arrow_udf("severity double, toxic boolean")
    def grade(texts: pa.Array) -> pa.Array:
        above = SeverityModel(weights, thresholds).above(texts)
        columns = [pa.array(above.sum(axis=1)), pa.array(above[:, 0] >= TOXIC_CHANCE)]
        return pa.StructArray.from_arrays(columns, ["severity", "toxic"])

    graded = documents.withColumn("severity", grade(text_column))
    return graded.withColumn("toxic", F.col("severity.toxic")).withColumn("severity", F.col("severity.severity"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document by a model of the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = learn_severity(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_severity(documents, model).drop("text")
