"""Vectors of a table as plain arrays of doubles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector: str, columns: dict[str, str]) -> DataFrame:
    """The given columns (new name: old name) and ``vector`` of the rows with a usable vector.

    Left out are vectors that are null, empty or hold a null or non-finite entry, and those with another length
    than the most common one (of equally common ones, the longest).
    """
    entries = F.col(vector).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    kept = rows.select(*[F.col(old).alias(new) for new, old in columns.items()], F.when(finite, entries).alias("vector")).where(F.size("vector") > 0)
    usual = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return kept.where(F.size("vector") == (usual.length if usual else 0))
