"""Whitening, hard negatives and the shingle join against brute force, on rows made up here."""
import random

import numpy as np
import pytest

from lensmeter.llm import hard_negatives, whitening
from pyspark.sql import functions as F

VECTORS = "vec_id long, embedding array<float>, label int, n string, component string, vector int, rank int"


def vectors(spark, rows):
    """Rows with extra columns that are named like those of the operators."""
    return spark.createDataFrame([(i, v, l, "n", "c", 3, 4) for i, v, l in rows], VECTORS)


def embeddings(count, seed=3, dimensions=20):
    made = np.random.default_rng(seed)
    centres = made.normal(size=(4, dimensions))
    return [(i, (centres[i % 4] * 0.7 + made.normal(size=dimensions)).astype(np.float32).tolist(), i % 4) for i in range(count)]


ODD_VECTORS = [(900, None, 1), (901, [None] * 20, 1), (902, [float("nan")] * 20, 1), (903, [float("inf")] * 20, 1), (904, [1.0], 1), (905, [], 1)]


def test_cross_products_are_exact_at_any_size():
    made = np.random.default_rng(1)
    for low, high in [(-3, 4), (10**6, 10**6 + 90), (-(1 << 40), 1 << 40), (7, 8)]:
        x = made.integers(low, high, size=(131, 5))
        assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitened_vectors_equal_the_eigenvectors_of_numpy(spark):
    rows = [*embeddings(300), *embeddings(3), (None, *embeddings(1)[0][1:])]
    found = whitening.whitened(vectors(spark, [*rows, *ODD_VECTORS]), "vec_id", "embedding", levels=64, offset=1_000_000, most=8).toPandas()
    assert len(found) == len(rows) * 8 and found["n"].unique().tolist() == [len(rows)]
    x = np.floor(64 * np.array([v for _, v, _ in rows], float)).astype(int) + 1_000_000
    centred = x - x.sum(axis=0) / len(x)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = np.abs(centred @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    first = found[found["id"] == 7].sort_values("component")
    assert np.allclose(np.abs(first["whitened"]), expected[7], atol=1e-6)
    assert int(first["deviation"].iloc[0]) == int(((len(x) * x[7] - x.sum(axis=0)) ** 2).sum())
    assert np.allclose(first["explained"], values[::-1][:8] / values.sum()) and found["identity_error"].max() < 1e-9


def test_vectors_that_do_not_vary_have_no_components(spark):
    for rows in [[], ODD_VECTORS[:4], [(1, [0.5, 0.25], 0)], [(i, [0.5, 0.25], 0) for i in range(5)]]:
        assert whitening.whitened(vectors(spark, rows), "vec_id", "embedding").count() == 0


def brute_negatives(rows, positives, negatives):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x, out = np.floor(256 * np.array([r[1] for r in rows], float)), []
    for a in np.flatnonzero(ids % 10 == 0):
        score = (x @ x[a]).astype(int)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:negatives]
            out += [(ids[a], ids[p], rank + 1, ids[i], score[p], score[i]) for rank, i in enumerate(fits)]
    return sorted(tuple(int(v) for v in row) for row in out)


@pytest.mark.parametrize("sample, block", [(1 << 17, 1 << 14), (10, 7)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, sample, block):
    monkeypatch.setattr(hard_negatives, "SAMPLE", sample)
    monkeypatch.setattr(hard_negatives, "GROWTH", 4)
    # Equal vectors tie, and the last label has too few rows for five positives.
    rows = [*embeddings(200), *[(200 + i, embeddings(1)[0][1], 1) for i in range(12)], (220, embeddings(9)[8][1], 8), (221, embeddings(9)[8][1], 8)]
    unused = [*ODD_VECTORS, (None, rows[0][1], 1), (910, rows[0][1], None)]
    found = hard_negatives.hard_negatives(
        vectors(spark, [*rows, *unused]), "embedding", {"id": "vec_id", "label": "label"}, F.col("id") % 10 == 0,
        levels=256, positives=5, negatives=6, lowest=30, highest=90, block=block,
    )
    found = found.select("anchor_id", "positive_id", "rank", "id", "positive_score", "score")
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, 5, 6)


def test_hard_negatives_of_an_empty_table(spark):
    found = hard_negatives.hard_negatives(
        vectors(spark, []), "embedding", {"id": "vec_id", "label": "label"}, F.lit(True), levels=256, positives=5, negatives=5, lowest=30, highest=90
    )
    assert found.count() == 0


def shingles(text, size):
    words = (text or "").lower().split()
    return {" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_components(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return sorted((i is None, i or 0, len(s), least[r] if s else i) for (i, _), s, r in zip(rows, sets, root))
