"""Hard negatives for training embeddings: rows of other labels that score nearly as high as a true match.

Scores are integer inner products. Each block of anchors meets each block of rows in one task, which searches its
rows by a threshold that falls until enough are found. For a threshold, the index lists the values of every
dimension, but leaves out the first dimensions of a row as long as their norm shows that they alone cannot reach it.
Partial scores are added up from the last dimension on; a row is given up when the norms of what is left cannot
lift it to the threshold. The few rows that remain are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlens.session import materialize

#: Thresholds tried in turn, as shares of the highest score that the norms allow. The last one finds all that is left.
LEVELS = (0.7, 0.5, 0.35, 0.25, 0.15, 0.0)
#: Dimensions whose values are listed, and added up, together.
STEP = 8
#: Vector components in a block of rows or anchors.
BLOCK_VALUES = 1 << 21
#: Vectors from this norm on take no part, as their scores may not fit 64 bits.
LARGEST_NORM = 2.0**31

Take = Callable[[int, np.ndarray, np.ndarray, float], bool]


def _norms(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The norm of the dimensions before each cut, for every row."""
    sums = np.zeros((len(values), values.shape[1] + 1))
    np.cumsum(values**2, axis=1, out=sums[:, 1:])
    return np.sqrt(sums[:, cuts])


def search(rows: np.ndarray, anchors: np.ndarray, highest: np.ndarray, take: Take) -> None:
    """Shows ``take`` the rows that score high with each anchor, more and more until it returns true.

    ``take`` gets an anchor, places of rows, their scores and a threshold: all rows with at least this score are there.
    The threshold ends at 0. ``highest`` is the highest score of use to each anchor; thresholds above it are skipped.
    """
    order = np.argsort((rows.astype(np.float64) ** 2).sum(axis=0), kind="stable")
    rows, anchors = rows[:, order], anchors[:, order]
    values, wanted = rows.astype(np.float64), anchors.astype(np.float64)
    cuts = np.append(np.arange(0, rows.shape[1], STEP), rows.shape[1])
    groups = len(cuts) - 1
    row_norms, anchor_norms = _norms(values, cuts), _norms(wanted, cuts)
    largest, waiting = row_norms[:, -1].max(initial=0), np.arange(len(anchors))
    for level in LEVELS:
        reach = level * largest
        thresholds = reach * anchor_norms[:, -1]
        now = waiting[(thresholds[waiting] <= highest[waiting]) | (level == 0)]
        if not len(now):
            continue
        covered = (row_norms[:, 1:] < reach).sum(axis=1)
        by = np.argsort(covered, kind="stable")
        listed = np.searchsorted(covered[by], np.arange(groups), side="right")
        index = [values[by[: listed[g]], cuts[g] : cuts[g + 1]] for g in range(groups)]
        norms, filled = row_norms[by], []
        for anchor in now:
            threshold, slack = thresholds[anchor], 1e-9 * largest * anchor_norms[anchor, -1]
            places = np.arange(listed[-1] if groups else 0)
            partial = np.zeros(len(places))
            for g in reversed(range(groups)):
                inside = np.searchsorted(places, listed[g])
                held = index[g] if inside == listed[g] else index[g][places[:inside]]
                partial[:inside] += held @ wanted[anchor, cuts[g] : cuts[g + 1]]
                alive = np.ones(len(places), dtype=bool)
                alive[:inside] = partial[:inside] + norms[places[:inside], g] * anchor_norms[anchor, g] >= threshold - slack
                places, partial = places[alive], partial[alive]
            found = by[places]
            scores = rows[found] @ anchors[anchor]
            high = scores >= threshold
            if take(int(anchor), found[high], scores[high], threshold):
                filled.append(anchor)
        waiting = np.setdiff1d(waiting, filled)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    held = vectors.combine_chunks()
    sizes = np.diff(held.offsets.to_numpy())
    made = np.zeros((len(held), width), dtype=np.int64)
    made[np.arange(width) < sizes[:, None]] = held.flatten().to_numpy()
    return made


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by id; an id counts once."""
    order = np.lexsort((ids, -scores))
    _, first = np.unique(ids[order], return_index=True)
    return order[np.sort(first)[:count]]


def _meet(rows: DataFrame, anchors: DataFrame, search_block: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Brings every block of rows together with every block of anchors that have the same ``part``.

    Both sides hold their numbers of blocks in ``row_blocks`` and ``anchor_blocks``.
    """
    mine, others = "int(pmod(xxhash64(id), {}))", "explode(sequence(0, int({}) - 1))"
    rows = rows.where("anchor_blocks > 0").select(
        "part", "id", "label", "vector", F.expr(mine.format("row_blocks")).alias("a"), F.expr(others.format("anchor_blocks")).alias("b")
    )
    anchors = anchors.withColumn("b", F.expr(mine.format("anchor_blocks"))).withColumn("a", F.expr(others.format("row_blocks")))
    # Both sides come from one table; new names for their columns keep them apart.
    rows, anchors = rows.toDF(*rows.columns), anchors.toDF(*anchors.columns)
    return rows.groupBy("part", "a", "b").cogroup(anchors.groupBy("part", "a", "b")).applyInArrow(search_block, schema)


def hard_negatives(
    embeddings: DataFrame,
    anchors: str,
    positives: int = 5,
    negatives: int = 5,
    low_percent: int = 80,
    high_percent: int = 100,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), the hardest negative first.

    ``anchors`` is an SQL condition that picks the anchors. An anchor's positives are the ``positives`` other rows of its
    label with the highest scores; for each, the result has the ``negatives`` rows of other labels with the highest scores from
    ``low_percent`` to ``high_percent`` % of the positive's. Ties go to the smaller id. Scores are inner products of
    the components times ``scale``, rounded down.

    Rows without an id, a label or a vector, with a NULL or non-finite component, or of a norm from ``LARGEST_NORM`` on,
    take no part. A shorter vector counts as filled up with zeros. Rows that repeat an id count once for an anchor, with
    their best score; of anchors that do, the one with the smallest label, then vector, counts. An anchor
    without a positive that scores 0 or more has no negatives, as no score lies in the window. Other columns are ignored.
    """
    whole = F.transform(F.col(vector_column).cast("array<double>"), lambda x: x * scale)
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("string").alias("label"),
        whole.alias("vector"),
        F.coalesce(F.expr(anchors), F.lit(False)).alias("anchor"),
    )
    small = f"aggregate(vector, 0D, (sum, x) -> sum + x * x) < {LARGEST_NORM**2}D"
    rows = rows.where("id is not null and label is not null").where("forall(vector, x -> x is not null and not isnan(x))").where(small)
    rows = materialize(rows.withColumn("vector", F.expr("transform(vector, x -> floor(x))")), "vectors")
    width, count = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*")).first()
    block = max(1, BLOCK_VALUES // max(1, width))

    def blocks(number: str) -> F.Column:
        return F.ceil(F.expr(number) / block)

    # Positives: only rows and anchors of one label meet.
    picked = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    sizes = rows.groupBy("label").agg(blocks("count(*)").alias("row_blocks"), blocks("count_if(anchor)").alias("anchor_blocks"))
    same = sizes.withColumn("part", F.col("label")).where("anchor_blocks > 0")

    def find_positives(held: pa.Table, asked: pa.Table) -> pa.Table:
        ids, names, found = held["id"].to_numpy(), asked["id"].to_numpy(), []

        def take(anchor: int, places: np.ndarray, scores: np.ndarray, threshold: float) -> bool:
            other = ids[places] != names[anchor]
            places, scores = places[other], scores[other]
            best = _best(ids[places], scores, positives)
            if len(best) < positives and threshold > 0:
                return False
            found.extend((names[anchor], ids[places[i]], scores[i]) for i in best)
            return True

        if held.num_rows and asked.num_rows:
            search(_matrix(held["vector"], width), _matrix(asked["vector"], width), np.full(len(names), np.inf), take)
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    schema = "anchor_id long, positive_id long, positive_score long"
    near = _meet(rows.join(same, "label"), picked.join(same, "label"), find_positives, schema)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    # Negatives: all rows meet the anchors, which now know the scores to look for.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    asked = materialize(picked.join(near, "id"), "anchors")
    everywhere = {
        "part": F.lit("all"),
        "row_blocks": F.lit(max(cores, -(-count // block))),
        "anchor_blocks": F.lit(-(-asked.count() // block)),
    }

    def find_negatives(held: pa.Table, asked: pa.Table) -> pa.Table:
        ids, labels = held["id"].to_numpy(), held["label"].to_numpy(zero_copy_only=False)
        names, own = asked["id"].to_numpy(), asked["label"].to_pylist()
        windows = [[(p["positive_id"], p["positive_score"]) for p in row] for row in asked["positives"].to_pylist()]
        found = []

        def take(anchor: int, places: np.ndarray, scores: np.ndarray, threshold: float) -> bool:
            other = labels[places] != own[anchor]
            places, scores = places[other], scores[other]
            chosen = []
            for positive, score in windows[anchor]:
                inside = np.flatnonzero((100 * scores >= low_percent * score) & (100 * scores <= high_percent * score))
                best = inside[_best(ids[places[inside]], scores[inside], negatives)]
                if len(best) < negatives and 100 * threshold > low_percent * score and threshold > 0:
                    return False
                chosen += [(names[anchor], positive, score, ids[places[i]], scores[i]) for i in best]
            found.extend(chosen)
            return True

        if held.num_rows and asked.num_rows:
            highest = np.array([max(score for _, score in row) * high_percent / 100 for row in windows])
            search(_matrix(held["vector"], width), _matrix(asked["vector"], width), highest, take)
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = _meet(rows.withColumns(everywhere), asked.withColumns(everywhere), find_negatives, schema + ", negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table({name: pa.array(map(int, column), pa.int64()) for name, column in zip(names, columns)})
