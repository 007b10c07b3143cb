"""A stored count view that takes additive deltas exactly once.

The view is kept in hash buckets (:mod:`lensmeter.plans.keyed_view`), so a delta rewrites
only the buckets that hold its keys.  The published version names every delta it
already holds: a delta whose id is listed is ignored, so replaying it changes
nothing, and a crash before publication leaves the old version live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.operators.merges import merge_counts
from lensmeter.plans.keyed_view import KeyedView


class CountStore:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], buckets: int = 16):
        self.keys = list(keys)
        self.view = KeyedView(spark, root, keys, buckets)

    def publish(self, view: DataFrame, view_id: str) -> None:
        """Replace the whole view (for instance with a fresh recount)."""
        self.view.replace(view.select(*self.keys, F.col("count").cast("bigint")), {"applied": [view_id]})

    def read(self) -> DataFrame:
        return self.view.read()

    def apply(self, delta: DataFrame, delta_id: str) -> bool:
        """Add ``delta`` (``keys..., count``) into the view; False when already applied.

        Matching keys are incremented and new keys inserted: one aggregation
        over the union of the delta and the buckets it falls into.
        """
        applied = (self.view.pointer() or {}).get("applied", [])
        if delta_id in applied:
            return False
        self.view.update(delta, lambda rows, added: merge_counts(rows, added, self.keys, "full"), {"applied": [*applied, delta_id]})
        return True
