"""Whitening of embeddings from exact integer cross-products.

Components become whole numbers, and the covariance of those is found without rounding.  Every task
shifts its numbers to start at zero in each dimension and packs their bits, plane by plane, across
rows into 64-bit words.  The popcount of two planes ANDed, weighted by the places of both bits, adds up
to the cross-product of two dimensions.  Spark adds the sums of all tasks; they are centred as
integers, and only the finished covariance is turned into floating-point numbers for its eigenvectors.

What reaches the driver grows with the square of the dimensions, not with the rows.

Vectors that are null, or hold a null or non-finite entry, are left out, and so are those with another
length than the most common one (of equally common ones, the longest).  Whole numbers are kept within
2 ** 40 on either side of the offset.  Rows without an id and repeated rows count like any other.  Directions in which the
vectors do not vary have no component, so equal vectors, a single one and an empty table give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.llm.tables import table
from lensmeter.llm.vectors import usable_vectors

#: Whole numbers lie at most this far from the offset.
FARTHEST = 1 << 40


def _whole(vectors: pa.Array, levels: int, offset: int) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return np.clip(np.floor(entries * levels), -FARTHEST, FARTHEST).astype(np.int64) + offset


def cross_products(x: np.ndarray) -> np.ndarray:
    """Sums of ``x[:, i] * x[:, j]`` over all rows, as Python integers, from the popcounts of shared bits."""
    rows, dimensions = x.shape
    low = x.min(axis=0)
    shifted = (x - low).T
    width = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((width, dimensions, -(-rows // 64) * 8), np.uint8)
    for place in range(width):
        octets = np.packbits((shifted >> place & 1).astype(np.uint8), axis=1)
        padded[place, :, : octets.shape[1]] = octets
    planes = padded.view(np.uint64)
    kind = np.int64 if 2 * width + rows.bit_length() < 62 else object
    weights = np.array([1 << place for place in range(width)], kind)
    found = np.zeros((dimensions, dimensions), kind)
    for i in range(dimensions):
        for place in range(width):
            shared = np.bitwise_count(planes[place, i] & planes[:, i:]).sum(axis=2, dtype=np.int64)
            found[i, i:] += weights[place] * (weights @ shared.astype(kind))
    found = found.astype(object)
    found += np.triu(found, 1).T
    low, sums = low.astype(object), shifted.sum(axis=1).astype(object)
    return found + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def scatter(vectors: DataFrame, levels: int, offset: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors, their sums by dimension and their cross-products, all exact (``vectors`` have one length)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                # A first dimension that is always one brings the count and the sums along.
                x = _whole(batch.column(0), levels, offset)
                found = cross_products(np.column_stack([np.ones(len(x), np.int64), x]))
                total = found if total is None else total + found
        if total is not None:
            i, j = np.triu_indices(len(total))
            sums = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "total"])

    sums = vectors.select("vector").mapInArrow(run, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    found = {(r.i, r.j): int(r.total) for r in sums.collect()}  # one row for each pair of dimensions
    if not found:
        return 0, [], []
    dimensions = max(j for _, j in found)
    products = [[found[min(i, j), max(i, j)] for j in range(1, dimensions + 1)] for i in range(1, dimensions + 1)]
    return found[0, 0], [found[0, j] for j in range(1, dimensions + 1)], products


def principal_components(n: int, sums: list[int], products: list[list[int]], most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Eigenvalues (falling), eigenvectors (columns) and trace of the covariance, for up to ``most`` directions that vary."""
    centred = [[(n * p - a * b) / (n * n) for p, b in zip(row, sums)] for row, a in zip(products, sums)]
    covariance = np.array(centred, float)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    varying = int((values > values[0] * len(values) * np.finfo(float).eps * 8).sum())
    return values[: min(most, varying)], vectors[:, : min(most, varying)], float(np.trace(covariance))


def whitened(rows: DataFrame, id_column: str, vector: str, levels: int = 64, offset: int = 0, most: int = 32) -> DataFrame:
    """Whitened coordinates of every usable vector, one row for each component.

    An entry ``c`` becomes ``floor(levels * c) + offset``.  ``id``, ``component`` (from 1), ``n`` vectors, ``deviation`` (sum over dimensions of
    ``(n * x - sum) ** 2``, exact), ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (how far the covariance of
    ``whitened`` lies from the identity, measured over all rows).
    """
    usable = usable_vectors(rows, vector, {"id": id_column})
    kind = usable.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    n, sums, products = scatter(usable, levels, offset)
    if not n:
        return usable.sparkSession.createDataFrame([], schema)
    values, directions, trace = principal_components(n, sums, products, most)
    # The whole part of each mean is taken off as an integer, so the offset costs no precision.
    middle = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], object)
    fraction, scaled = (rest / n).astype(float), directions / np.sqrt(values)

    def projected(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x = _whole(vectors, levels, offset) - middle
        return x, (x - fraction) @ scaled

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(values) + 1, len(values) + 1))
        for batch in batches:
            y = np.column_stack([np.ones(batch.num_rows), projected(batch.column(0))[1]])
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    sides = len(values) + 1
    sent = usable.select("vector").mapInArrow(moments, "at bigint, total double").groupBy("at").agg(F.sum("total").alias("total"))
    found = np.array([r.total for r in sent.orderBy("at").collect()]).reshape(sides, sides) / n
    error = float(np.abs(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]) - np.eye(sides - 1)).max(initial=0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for whole in batches:
            for start in range(0, whole.num_rows if count else 0, 2048):
                batch = whole.slice(start, 2048)
                x, y = projected(batch.column(1))
                x = x.astype(object)
                deviation = n * n * (x * x).sum(axis=1) - 2 * n * (x @ rest) + int((rest * rest).sum())
                each = np.repeat(np.arange(batch.num_rows), count)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                        pa.array(np.full(len(each), n)),
                        pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)).take(pa.array(each)),
                        pa.array(y.ravel()),
                        pa.array(np.tile(values / trace, batch.num_rows)),
                        pa.array(np.full(len(each), error)),
                    ],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return usable.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings on their first 32 components, at 64 levels a unit."""
    found = whitened(table(spark, tables, "embeddings"), "vec_id", "embedding", levels=64, offset=1_000_000, most=32)
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
