"""Hard negatives for contrastive training: rows of another label that score close to, but below, a positive.

Scores are inner products of quantised vectors.  Anchors are held in blocks of bounded size, each as an inverted index
over the dimensions; every task runs its rows past the index and keeps the best matches of each window of scores.

* An anchor is listed under a dimension only while the norm of its remaining entries could still lift a row over
  the threshold.  Past that point a row must have gathered a score already to stay a candidate.
* Partial scores are added up slab by slab; pairs whose remaining norms can't reach the threshold are dropped.
* Thresholds start high and are lowered until the windows are full or their lower ends are reached.  The worst match of a full window is the
  threshold for all rows that follow.

Large tables are searched in nested samples first.  The worst match of a window full within a sample is a lower bound for the
whole table, so tasks send few rows that don't last.  The result doesn't depend on it.

Rows without an id, a label or a usable vector take no part.  Rows with the id of the anchor aren't its partners;
other repeated rows count as often as they occur, but a repeated positive is mined once.  Entries are kept within 2 ** 20 after quantising, so scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lensmeter.llm.tables import table, written
from lensmeter.llm.vectors import usable_vectors

FARTHEST = 1 << 20
#: Anchors in a broadcast block, anchors and rows compared at a time, and dimensions in a slab.
BLOCK = 16384
ANCHORS = 512
ROWS = 4096
SLAB = 8
#: Rows of the smallest sample, and how much larger the next one is.
SAMPLE = 1 << 17
GROWTH = 32
MATCH = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def _points(vectors: pa.Array, levels: int) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return np.clip(np.floor(entries * levels), -FARTHEST, FARTHEST)


def _norms_from(points: np.ndarray) -> np.ndarray:
    """Norm of each row's entries from every slab on (one more column, zero, after the last), rounded up."""
    squares = np.add.reduceat(points * points, np.arange(0, points.shape[1], SLAB), axis=1)
    return np.pad(np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-9), ((0, 0), (0, 1)))


def pairs_over(anchors: np.ndarray, rows: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor number, row number and score of all pairs that score at least the anchor's threshold."""
    slabs = [slice(i, i + SLAB) for i in range(0, anchors.shape[1], SLAB)]
    anchor_rest, row_rest = _norms_from(anchors), _norms_from(rows)
    # The first slab from which on an anchor is not listed.
    covered = (anchor_rest * row_rest[:, 0].max(initial=0) < thresholds[:, None]).argmax(axis=1)
    covered[anchor_rest[:, -1] >= thresholds] = len(slabs)
    listed = np.arange(len(anchors))
    partial = np.zeros((len(anchors), len(rows)))
    a, r, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for at, slab in enumerate(slabs):
        near = partial + anchor_rest[listed, at, None] * row_rest[None, :, at] >= thresholds[listed, None]
        leaves = (covered[listed] <= at) | (near.mean(axis=1) < 0.02)
        if leaves.any():
            i, j = np.nonzero(near[leaves])
            a, r, score = np.append(a, listed[leaves][i]), np.append(r, j), np.append(score, partial[leaves][i, j])
            listed, partial = listed[~leaves], partial[~leaves]
        partial += anchors[listed, slab] @ rows[:, slab].T
        score += np.einsum("ij,ij->i", anchors[a, slab], rows[r, slab])
        near = score + anchor_rest[a, at + 1] * row_rest[r, at + 1] >= thresholds[a]
        a, r, score = a[near], r[near], score[near]
    i, j = np.nonzero(partial >= thresholds[listed, None])
    return np.append(a, listed[i]), np.append(r, j), np.append(score, partial[i, j])


class Windows:
    """Score windows of some anchors, ``per`` for each, and the ``k`` best matches found in each."""

    def __init__(self, index: dict, part: slice, same_label: bool, k: int):
        self.ids, self.labels, self.points = (index[c][part] for c in ("ids", "labels", "points"))
        self.highest, self.lowest = index["highest"][part], index["lowest"][part].copy()
        self.per, self.k, self.same_label = self.highest.shape[1], k, same_label
        self.window, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.top = (self.points**2).sum(axis=1)

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        """Take in the matches among ``rows``."""
        reach = np.sqrt(self.top * (rows * rows).sum(axis=1).max(initial=0))
        floor = np.maximum(self.lowest.min(axis=1), -reach - 1)
        full = np.bincount(self.window, minlength=self.lowest.size).reshape(self.lowest.shape) >= self.k
        open_windows = self.lowest <= self.highest
        start = np.where((full | ~open_windows).all(axis=1), floor, np.maximum(floor, np.minimum(self.top / 2, self.highest.max(axis=1))))
        todo = np.flatnonzero(open_windows.any(axis=1) & (floor <= reach + 1))
        while len(todo):
            a, r, score = pairs_over(self.points[todo], rows, start[todo])
            a = todo[a]
            fits = (self.ids[a] != ids[r]) & ((self.labels[a] == labels[r]) == self.same_label)
            a, r, score = a[fits], r[fits], score[fits]
            inside = (score[:, None] <= self.highest[a]) & (score[:, None] >= self.lowest[a])
            pair, place = np.nonzero(inside)
            window = a[pair] * self.per + place
            count = np.bincount(window, minlength=self.lowest.size).reshape(self.lowest.shape)
            done = (start <= floor) | ((count >= self.k) | ~open_windows).all(axis=1)
            ready = done[a[pair]]
            self._keep(window[ready], score[pair][ready], ids[r[pair]][ready])
            todo = todo[~done[todo]]
            lower = np.where(start > self.top / 16, start / 2, floor)
            start = np.maximum(floor, lower)

    def _keep(self, window: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        window, score, ids = np.append(self.window, window), np.append(self.score, score), np.append(self.id, ids)
        order = np.lexsort((ids, -score, window))
        window = window[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        kept = rank < self.k
        self.window, self.score, self.id = window[kept], score[order][kept], ids[order][kept]
        last = rank[kept] == self.k - 1
        self.lowest.ravel()[self.window[last]] = self.score[last]


def _matches(points: DataFrame, index: dict, same_label: bool, k: int, levels: int) -> DataFrame:
    """The ``k`` best matches of every window within each task, and of those the best of all (with ``rank``)."""
    sent = points.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value
        parts = [Windows(index, slice(i, i + ANCHORS), same_label, k) for i in range(0, len(index["ids"]), ANCHORS)]
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                ids, labels = (batch.column(i).to_numpy() for i in (0, 1))
                rows = _points(batch.column(2), levels)
                for part in parts:
                    part.add(ids, labels, rows)
        for number, part in enumerate(parts):
            anchor, place = np.divmod(part.window, part.per)
            at = anchor + number * ANCHORS
            columns = [index["ids"][at], index["positives"][at, place], index["positive_scores"][at, place], part.id, part.score.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score", "id", "score"])

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return points.select("id", "label", "vector").mapInArrow(run, MATCH).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def best_matches(points: DataFrame, n: int, index: dict, same_label: bool, k: int, levels: int) -> DataFrame:
    """The ``k`` best rows of every window of ``index``, searched in growing samples first."""
    share = 1
    while n // share > SAMPLE * GROWTH:
        share *= GROWTH
    while share > 1:
        sample = points.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).repartition(-(-n // share // SAMPLE))
        found = _matches(sample, index, same_label, k, levels).where(F.col("rank") == k).toPandas()  # one row a window at most
        order = np.argsort(index["ids"])
        at = order[np.searchsorted(index["ids"], found["anchor_id"], sorter=order)]
        place = (index["positives"][at] == found["positive_id"].to_numpy()[:, None]).argmax(axis=1)
        index["lowest"][at, place] = np.maximum(index["lowest"][at, place], found["score"])
        share //= GROWTH
    return _matches(points, index, same_label, k, levels)


def hard_negatives(
    rows: DataFrame, vector: str, columns: dict[str, str], anchor: Column, levels: int, positives: int, negatives: int, lowest: int, highest: int, block: int = BLOCK
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score ``lowest`` to ``highest`` percent of the positive.

    ``columns`` names the columns ``id`` and ``label`` (whole numbers); ``anchor`` is a condition on ``id``.
    """
    usable = usable_vectors(rows, vector, columns).where("id is not null and label is not null")
    points = usable.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), "vector")
    n = points.count()
    anchors = points.where(anchor).dropDuplicates(["id"])
    blocks = max(1, -(-anchors.count() // block))
    found = []
    for number in range(blocks):
        held = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if not held.num_rows:
            continue
        index = {"ids": held["id"].to_numpy(), "labels": held["label"].to_numpy(), "points": _points(held["vector"].combine_chunks(), levels)}
        one = np.zeros((held.num_rows, 1))
        index |= {"highest": one + np.inf, "lowest": one - np.inf, "positives": one.astype(np.int64), "positive_scores": one.astype(np.int64)}
        near = best_matches(points, n, index, True, positives, levels).toPandas()  # ``positives`` rows for each anchor of the block
        order = np.argsort(index["ids"])
        at = order[np.searchsorted(index["ids"], near["anchor_id"], sorter=order)]
        shape = (held.num_rows, positives)
        ids, scores, present = np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.zeros(shape, bool)
        place = near["rank"].to_numpy() - 1
        ids[at, place], scores[at, place], present[at, place] = near["id"], near["score"], True
        present[:, 1:] &= ids[:, 1:] != ids[:, :-1]
        index |= {"positives": ids, "positive_scores": scores}
        index["highest"] = np.where(present, scores * highest // 100, -np.inf)
        index["lowest"] = np.where(present, -(-scores * lowest // 100), np.inf).astype(float)
        found.append(written(best_matches(points, n, index, False, negatives, levels), "hard-negatives"))
    if not found:
        return points.sparkSession.createDataFrame([], f"{MATCH}, rank int")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def mined_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Ten hard negatives for each of five positives of every hundredth embedding.

    Every seventh label is moved on by one first, so that some near rows are negatives.
    """
    rows = table(spark, tables, "embeddings")
    rows = rows.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    found = hard_negatives(
        rows, "embedding", {"id": "vec_id", "label": "label"}, F.col("id") % 100 == 0, levels=256, positives=5, negatives=10, lowest=30, highest=90
    )
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
