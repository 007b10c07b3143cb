"""Merging batch-layer and speed-layer counts.

The batch layer counts history, the speed layer counts what arrived since;
the served total adds them key by key.  Merges are written as one
aggregation over the union of both sides with a side tag -- the same result
as a full outer join and add, but a single shuffle with map-side partial
sums and no join to skew.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.functions.job_text_sql import ALL_LAYER_JOBS_SQL, HISTORY_JOBS_SQL, MESSAGE_JOBS_SQL, STAGED_JOBS_SQL
from lensmeter.functions.prescriptions import max_meridian
from lensmeter.operators.monitoring import to_epoch_ms
from lensmeter.operators.views import POWER_KEY
from lensmeter.sources import jobs as job_sources

# Default cutover between batch and speed sides: 2026-02-02 00:00:00 UTC, in epoch ms.
DEFAULT_CUTOVER_MS = 1769990400000
# Default arrival time through which the batch view covers the stream.
DEFAULT_COVERED_THROUGH = _dt.datetime(2026, 2, 3, tzinfo=_dt.timezone.utc)


def merge_counts(batch: DataFrame, speed: DataFrame, keys: list[str], how: str = "full") -> DataFrame:
    """Add two count views key by key: ``batch_count``, ``speed_count``, ``count``.

    A side that lacks a key contributes 0.  ``how="left"`` keeps only keys
    the batch side has (what a left join of batch and speed counts gives); ``"full"``
    keeps keys of either side.
    """
    if how not in ("full", "left"):
        raise ValueError("how must be 'full' or 'left'")
    zero = F.lit(0).cast("bigint")
    tagged = batch.select(*keys, F.col("count").cast("bigint").alias("_b"), zero.alias("_s")).unionByName(
        speed.select(*keys, zero.alias("_b"), F.col("count").cast("bigint").alias("_s"))
    )
    merged = tagged.groupBy(*keys).agg(
        F.sum("_b").cast("bigint").alias("batch_count"),
        F.sum("_s").cast("bigint").alias("speed_count"),
        F.count_if(F.col("_b") > 0).alias("_on_batch"),
    )
    if how == "left":
        merged = merged.where(F.col("_on_batch") > 0)
    return merged.select(
        *keys, "batch_count", "speed_count", (F.col("batch_count") + F.col("speed_count")).alias("count")
    )


def split_counts(jobs: DataFrame, keys: dict, is_batch) -> DataFrame:
    """Count jobs per key in one pass, split into batch and speed sides by ``is_batch``."""
    keyed = jobs.select(*[expr.alias(name) for name, expr in keys.items()], is_batch.alias("_is_batch"))
    merged = keyed.groupBy(*keys).agg(
        F.count_if("_is_batch").alias("batch_count"),
        F.count_if(~F.col("_is_batch")).alias("speed_count"),
    )
    return merged.select(
        *keys, "batch_count", "speed_count", (F.col("batch_count") + F.col("speed_count")).alias("count")
    )


def _power_key_exprs() -> dict:
    return {
        "meridian": max_meridian("sph", "cyl"),
        "n_index": F.col("index"),
        "lab": F.col("lab_id"),
    }


def serving_merge_full(spark: SparkSession, root: str, cutover_ms: int = DEFAULT_CUTOVER_MS) -> DataFrame:
    """Power counts of all layers split at an event-time cutover, keys of either side kept."""
    jobs = job_sources.all_layer_jobs(spark, root, ["timestamp", "lab_id", "index", "sph", "cyl"])
    return split_counts(jobs, _power_key_exprs(), F.col("timestamp") < F.lit(int(cutover_ms)))


def serving_merge_left(spark: SparkSession, root: str, cutover_ms: int = DEFAULT_CUTOVER_MS) -> DataFrame:
    """Left merge: only keys the batch side (event time before the cutover) has."""
    return serving_merge_full(spark, root, cutover_ms).where(F.col("batch_count") > 0)


def serving_index_total(spark: SparkSession, root: str) -> DataFrame:
    """Index view total: history and staged rows on the batch side, distinct messages on the speed side."""
    jobs = job_sources.all_layer_jobs(spark, root, ["lab_id", "index"])
    keys = {"n_index": F.col("index"), "lab": F.col("lab_id")}
    return split_counts(jobs, keys, F.col("layer") != F.lit("stream"))


def uncovered_jobs(spark: SparkSession, root: str, covered_through: _dt.datetime | int) -> DataFrame:
    """Distinct valid job messages that arrived at or after ``covered_through``.

    The bound is a plain timestamp, so it is pushed into the scan.
    """
    since = F.timestamp_millis(F.lit(int(to_epoch_ms(covered_through))))
    return job_sources.message_jobs(spark, root).where(F.col("msg_time") >= since)


def speed_view_cutover(
    spark: SparkSession, root: str, covered_through: _dt.datetime | int = DEFAULT_COVERED_THROUGH
) -> DataFrame:
    """Power counts of the distinct job messages that arrived at or after ``covered_through``."""
    uncovered = uncovered_jobs(spark, root, covered_through)
    return job_sources.power_keys(uncovered).groupBy(*POWER_KEY).agg(F.count(F.lit(1)).alias("count"))


def speed_index_cutover(
    spark: SparkSession, root: str, covered_through: _dt.datetime | int = DEFAULT_COVERED_THROUGH
) -> DataFrame:
    """Index counts of the distinct job messages that arrived at or after ``covered_through``."""
    uncovered = uncovered_jobs(spark, root, covered_through)
    return uncovered.groupBy(F.col("index").alias("n_index"), F.col("lab_id").alias("lab")).agg(
        F.count(F.lit(1)).alias("count")
    )


# The same results stated in SQL (DuckDB).
_SPLIT_POWER = f"""SELECT meridian, "index" AS n_index, lab_id AS lab,
  count(*) FILTER (WHERE "timestamp" < {DEFAULT_CUTOVER_MS})::BIGINT AS batch_count,
  count(*) FILTER (WHERE "timestamp" >= {DEFAULT_CUTOVER_MS})::BIGINT AS speed_count,
  count(*)::BIGINT AS count
FROM {ALL_LAYER_JOBS_SQL} GROUP BY ALL"""
SERVING_MERGE_FULL_SQL = _SPLIT_POWER
SERVING_MERGE_LEFT_SQL = f"SELECT * FROM ({_SPLIT_POWER}) WHERE batch_count > 0"
SERVING_INDEX_TOTAL_SQL = f"""WITH b AS (
  SELECT "index", lab_id FROM {HISTORY_JOBS_SQL} UNION ALL SELECT "index", lab_id FROM {STAGED_JOBS_SQL}),
s AS (SELECT "index", lab_id FROM {MESSAGE_JOBS_SQL}),
t AS (SELECT "index", lab_id, 1 AS isb FROM b UNION ALL SELECT "index", lab_id, 0 FROM s)
SELECT "index" AS n_index, lab_id AS lab, sum(isb)::BIGINT AS batch_count, sum(1 - isb)::BIGINT AS speed_count,
  count(*)::BIGINT AS count FROM t GROUP BY ALL"""
SPEED_VIEW_CUTOVER_SQL = f"""SELECT meridian, "index" AS n_index, lab_id AS lab, count(*)::BIGINT AS count
FROM {MESSAGE_JOBS_SQL} WHERE msg_time >= TIMESTAMP '2026-02-03 00:00:00' GROUP BY ALL"""
SPEED_INDEX_CUTOVER_SQL = f"""SELECT "index" AS n_index, lab_id AS lab, count(*)::BIGINT AS count
FROM {MESSAGE_JOBS_SQL} WHERE msg_time >= TIMESTAMP '2026-02-03 00:00:00' GROUP BY ALL"""
