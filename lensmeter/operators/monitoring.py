"""Production monitoring over the raw event feed.

Raw events are what labs report as they make jobs.  These operators turn them
into the dashboard's numbers: trailing-range time series with explicit empty
cells, production shares with small labs folded together, recent leaders per
refractive index and labs that have gone quiet.

Time ranges are half-open ``[start, end)`` in event time (epoch milliseconds,
UTC); a late arrival counts by when the job was made, not when it arrived.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.functions.job_text_sql import enriched_raw_events_sql
from lensmeter.functions.times import MS_PER_HOUR, MS_PER_MINUTE, bucket_start, floor_ms, timestamp_of
from lensmeter.operators.views import ranked_within
from lensmeter.sources import jobs as job_sources

ENRICHED_COLUMNS = [
    "topic", "partition", "offset", "timestamp", "lab_id", "sph", "cyl", "axis", "add", "meridian", "index",
]
# Default moment the dashboard looks back from: 2026-02-04 00:00:00 UTC.
DEFAULT_NOW = _dt.datetime(2026, 2, 4, tzinfo=_dt.timezone.utc)
BUCKET_MS = 10 * MS_PER_MINUTE
SHARE_THRESHOLD = 0.05
OTHERS = "Others"


def to_epoch_ms(moment: _dt.datetime | int | None) -> int | None:
    """Epoch milliseconds of an aware datetime (naive means UTC) or of an int as given."""
    if moment is None or isinstance(moment, int):
        return moment
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    return int(moment.timestamp() * 1000)


def in_range(ms: Column | str, start_ms: int | None, end_ms: int | None) -> Column:
    c = F.col(ms) if isinstance(ms, str) else ms
    cond = F.lit(True)
    if start_ms is not None:
        cond = cond & (c >= F.lit(int(start_ms)))
    if end_ms is not None:
        cond = cond & (c < F.lit(int(end_ms)))
    return cond


def enrich_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct valid raw event as an enriched job with ``meridian`` and derived ``index``."""
    return job_sources.raw_events(spark, root).select(*ENRICHED_COLUMNS)


def recent_jobs(
    spark: SparkSession, root: str, now: _dt.datetime | int = DEFAULT_NOW, span_ms: int = 2 * MS_PER_HOUR
) -> DataFrame:
    """Enriched jobs whose event time lies in ``[now - span, now)``."""
    end = to_epoch_ms(now)
    return enrich_raw_events(spark, root).where(in_range("timestamp", end - span_ms, end))


def production_series(
    spark: SparkSession,
    root: str,
    now: _dt.datetime | int = DEFAULT_NOW,
    span_ms: int = 2 * MS_PER_HOUR,
    bucket_ms: int = BUCKET_MS,
) -> DataFrame:
    """Jobs per lab per epoch-aligned bucket over ``[now - span, now)``, gaps as NULL.

    Every bucket overlapping the range appears for every lab with an event
    in the range.  Counts are gathered per lab into a bucket -> count map
    (at most span / bucket width entries, a parameter) and the fixed list of
    bucket starts is exploded per lab; a bucket missing from the map reads
    as NULL.  One aggregation chain, no join.
    """
    end = to_epoch_ms(now)
    start = end - span_ms
    events = job_sources.raw_events(spark, root).where(in_range("timestamp", start, end))
    counts = events.groupBy(F.col("lab_id").alias("lab"), floor_ms("timestamp", bucket_ms).alias("_b")).agg(
        F.count(F.lit(1)).alias("count")
    )
    per_lab = counts.groupBy("lab").agg(F.map_from_entries(F.collect_list(F.struct("_b", "count"))).alias("_m"))
    first = start - (start % bucket_ms)
    starts = F.array(*[F.lit(b) for b in range(first, end, bucket_ms)])
    return per_lab.select("lab", "_m", F.explode(starts).alias("_b")).select(
        timestamp_of("_b").alias("bucket_start"),
        "lab",
        F.element_at("_m", F.col("_b")).cast("bigint").alias("count"),
    )


def fold_small_shares(lab_counts: DataFrame, threshold: float = SHARE_THRESHOLD) -> DataFrame:
    """Shares of ``lab, count`` rows, labs at or under ``threshold`` folded into ``Others``.

    The total is a scalar subquery (one value), so no join and no single
    task holds the per-lab table.  A lab really named ``Others`` is part of
    the folded row.
    """
    total = lab_counts.select(F.sum("count")).scalar()
    with_total = lab_counts.withColumn("_total", total)
    share = F.col("count") / F.col("_total")
    folded = F.when((share <= F.lit(float(threshold))) | (F.col("lab") == F.lit(OTHERS)), F.lit(OTHERS)).otherwise(
        F.col("lab")
    )
    regrouped = with_total.groupBy(folded.alias("lab")).agg(
        F.sum("count").cast("bigint").alias("count"), F.max("_total").alias("_total")
    )
    return regrouped.select("lab", "count", (F.col("count") / F.col("_total")).cast("double").alias("share"))


def production_share(
    spark: SparkSession,
    root: str,
    start: _dt.datetime | int | None = None,
    end: _dt.datetime | int | None = None,
    threshold: float = SHARE_THRESHOLD,
) -> DataFrame:
    """Each lab's share of raw events in ``[start, end)``, small labs folded into ``Others``."""
    events = job_sources.raw_events(spark, root).where(in_range("timestamp", to_epoch_ms(start), to_epoch_ms(end)))
    lab_counts = events.groupBy(F.col("lab_id").alias("lab")).agg(F.count(F.lit(1)).alias("count"))
    return fold_small_shares(lab_counts, threshold)


def recent_lab_leaderboard(
    spark: SparkSession,
    root: str,
    now: _dt.datetime | int = DEFAULT_NOW,
    span_ms: int = 2 * MS_PER_HOUR,
    n: int = 3,
) -> DataFrame:
    """Per derived index, the ``n`` labs with most jobs in the trailing span."""
    recent = recent_jobs(spark, root, now, span_ms)
    counts = recent.groupBy("index", F.col("lab_id").alias("lab")).agg(F.count(F.lit(1)).alias("count"))
    return ranked_within(counts, "index", n)


def index_production_series(
    spark: SparkSession,
    root: str,
    now: _dt.datetime | int = DEFAULT_NOW,
    span_ms: int = 24 * MS_PER_HOUR,
    bucket_ms: int = BUCKET_MS,
) -> DataFrame:
    """Jobs per derived index per bucket over the trailing span (non-empty cells only)."""
    end = to_epoch_ms(now)
    events = job_sources.raw_events(spark, root).where(in_range("timestamp", end - span_ms, end))
    return events.groupBy(bucket_start("timestamp", bucket_ms).alias("bucket_start"), "index").agg(
        F.count(F.lit(1)).alias("count")
    )


def silent_lab_alerts(
    spark: SparkSession,
    root: str,
    now: _dt.datetime | int = DEFAULT_NOW,
    lookback_ms: int = 24 * MS_PER_HOUR,
    quiet_ms: int = 30 * MS_PER_MINUTE,
) -> DataFrame:
    """Labs with events in the last ``lookback`` but none in the last ``quiet`` before ``now``."""
    end = to_epoch_ms(now)
    events = job_sources.raw_events(spark, root).where(in_range("timestamp", end - lookback_ms, end))
    per_lab = events.groupBy(F.col("lab_id").alias("lab")).agg(
        F.max("timestamp").alias("_last"),
        F.count(F.lit(1)).alias("events_24h"),
        F.count_if(F.col("timestamp") >= F.lit(end - quiet_ms)).alias("_quiet"),
    )
    return per_lab.where(F.col("_quiet") == 0).select(
        "lab", timestamp_of("_last").alias("last_event_time"), "events_24h"
    )


# The same results stated in SQL (DuckDB), at the default parameters.
_ENRICHED = enriched_raw_events_sql("raw_messages")
_NOW_MS = 1770163200000  # 2026-02-04 00:00:00 UTC
ENRICH_RAW_EVENTS_SQL = f"""SELECT topic, "partition", "offset", "timestamp", lab_id, sph, cyl, axis, "add",
  meridian, "index" FROM {_ENRICHED}"""
RECENT_JOBS_SQL = f"""{ENRICH_RAW_EVENTS_SQL}
WHERE "timestamp" >= {_NOW_MS - 2 * MS_PER_HOUR} AND "timestamp" < {_NOW_MS}"""
PRODUCTION_SERIES_SQL = f"""WITH ev AS (SELECT * FROM {_ENRICHED}
  WHERE "timestamp" >= {_NOW_MS - 2 * MS_PER_HOUR} AND "timestamp" < {_NOW_MS}),
labs AS (SELECT DISTINCT lab_id AS lab FROM ev),
buckets AS (SELECT unnest(range({_NOW_MS - 2 * MS_PER_HOUR}::BIGINT, {_NOW_MS}::BIGINT, {BUCKET_MS}::BIGINT)) AS b),
counts AS (SELECT "timestamp" - ("timestamp" % {BUCKET_MS}) AS b, lab_id AS lab, count(*)::BIGINT AS c
  FROM ev GROUP BY ALL)
SELECT make_timestamp(buckets.b * 1000) AS bucket_start, labs.lab, counts.c AS count
FROM buckets, labs LEFT JOIN counts ON counts.b = buckets.b AND counts.lab = labs.lab"""
PRODUCTION_SHARE_SQL = f"""WITH c AS (SELECT lab_id AS lab, count(*) AS n FROM {_ENRICHED} GROUP BY ALL),
t AS (SELECT sum(n) AS total FROM c),
f AS (SELECT CASE WHEN n / total <= {SHARE_THRESHOLD} OR lab = '{OTHERS}' THEN '{OTHERS}' ELSE lab END AS lab, n
      FROM c, t)
SELECT lab, sum(n)::BIGINT AS count, sum(n) / (SELECT total FROM t) AS share FROM f GROUP BY lab"""
RECENT_LAB_LEADERBOARD_SQL = f"""SELECT "index", rank, lab, count FROM (
  SELECT "index", lab, count,
         row_number() OVER (PARTITION BY "index" ORDER BY count DESC, encode(lab) DESC)::BIGINT AS rank
  FROM (SELECT "index", lab_id AS lab, count(*)::BIGINT AS count FROM ({RECENT_JOBS_SQL}) GROUP BY ALL))
WHERE rank <= 3"""
INDEX_PRODUCTION_SERIES_SQL = f"""SELECT make_timestamp(("timestamp" - ("timestamp" % {BUCKET_MS})) * 1000)
  AS bucket_start, "index", count(*)::BIGINT AS count
FROM {_ENRICHED} WHERE "timestamp" >= {_NOW_MS - 24 * MS_PER_HOUR} AND "timestamp" < {_NOW_MS} GROUP BY ALL"""
SILENT_LAB_ALERTS_SQL = f"""SELECT lab_id AS lab, make_timestamp(max("timestamp") * 1000) AS last_event_time,
  count(*)::BIGINT AS events_24h
FROM {_ENRICHED} WHERE "timestamp" >= {_NOW_MS - 24 * MS_PER_HOUR} AND "timestamp" < {_NOW_MS}
GROUP BY lab_id HAVING count(*) FILTER (WHERE "timestamp" >= {_NOW_MS - 30 * MS_PER_MINUTE}) = 0"""
