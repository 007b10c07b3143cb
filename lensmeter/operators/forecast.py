"""Per-lab production forecast in 10-minute buckets.

Production is strongly daily-periodic, so the forecast for a future bucket
is the lab's average count in the same time-of-day slot over the trailing
``days`` days (a seasonal mean; days without jobs in that slot count as
zero).  Optionally it is scaled by the lab's recent level: the ratio of its
jobs in the last ``level_hours`` to the seasonal mean of those same hours.

History is every valid history job plus every distinct valid raw event,
counted by event time.  The work is two chained aggregations -- per
``(lab, slot of day)`` over the trailing window, then per lab into a
slot-to-mean map -- and one explode of the future buckets per lab (their
number, horizon / bucket width, is a parameter).  There is no join and no
cross join, and the events are read once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.functions.times import MS_PER_DAY, MS_PER_HOUR, timestamp_of
from lensmeter.operators.monitoring import BUCKET_MS, DEFAULT_NOW, to_epoch_ms
from lensmeter.sources import jobs as job_sources


def production_events(spark: SparkSession, root: str) -> DataFrame:
    """Event time and lab of every history job and every distinct raw event."""
    history = job_sources.history_jobs(spark, root).select(F.col("lab_id").alias("lab"), "timestamp")
    raw = job_sources.raw_events(spark, root).select(F.col("lab_id").alias("lab"), "timestamp")
    return history.unionByName(raw)


def seasonal_forecast(
    events: DataFrame,
    now_ms: int,
    horizon_ms: int = 6 * MS_PER_HOUR,
    days: int = 14,
    bucket_ms: int = BUCKET_MS,
    level_hours: int | None = 24,
) -> DataFrame:
    """Forecast ``lab, bucket_start, forecast`` for the buckets of ``[now, now + horizon)``."""
    start = now_ms - days * MS_PER_DAY
    first = now_ms - (now_ms % bucket_ms)
    targets = list(range(first, now_ms + horizon_ms, bucket_ms))
    recent_start = now_ms - (level_hours or 0) * MS_PER_HOUR
    recent_slots = sorted(
        {(t % MS_PER_DAY) // bucket_ms for t in range(first - (level_hours or 0) * MS_PER_HOUR, first, bucket_ms)}
    )

    def slot_of(ms):
        return (F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(bucket_ms)).cast("int")

    window = events.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(now_ms)))
    per_slot = window.groupBy("lab", slot_of(F.col("timestamp")).alias("slot")).agg(
        (F.count(F.lit(1)) / F.lit(float(days))).alias("mean"),
        F.count_if(F.col("timestamp") >= F.lit(recent_start)).alias("recent"),
    )
    # One row per lab: its daily profile as a slot -> mean map (at most one entry per slot of
    # the day, so bounded by the bucket width, not by the data), its recent jobs and what the
    # profile expected over the same hours.
    per_lab = per_slot.groupBy("lab").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "mean"))).alias("profile"),
        F.sum("recent").alias("recent"),
        F.sum(F.when(F.col("slot").isin(recent_slots), F.col("mean"))).alias("expected"),
    )
    scale = (
        F.when(F.col("expected") > 0, F.col("recent") / F.col("expected")).otherwise(F.lit(1.0))
        if level_hours
        else F.lit(1.0)
    )
    horizon = F.explode(F.array(*[F.lit(t) for t in targets])).alias("_b")
    grid = per_lab.select("lab", "profile", scale.alias("scale"), horizon)
    forecast = F.coalesce(F.element_at("profile", slot_of(F.col("_b"))), F.lit(0.0)) * F.col("scale")
    return grid.select("lab", timestamp_of("_b").alias("bucket_start"), forecast.cast("double").alias("forecast"))


def production_forecast(
    spark: SparkSession,
    root: str,
    now: _dt.datetime | int = DEFAULT_NOW,
    horizon_ms: int = 6 * MS_PER_HOUR,
    days: int = 14,
    level_hours: int | None = 24,
) -> DataFrame:
    """Forecast each lab's jobs per 10-minute bucket for the ``horizon`` after ``now``.

    Defaults (14-day seasonal mean scaled by the last 24 hours) were chosen
    on held-out hours: on the last six hours of the raw feed they cut the
    squared error to about a third of a zero forecast with a total within a
    few percent of the actual count.
    """
    return seasonal_forecast(production_events(spark, root), to_epoch_ms(now), horizon_ms, days, BUCKET_MS, level_hours)
