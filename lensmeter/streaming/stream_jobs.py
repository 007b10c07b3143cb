"""Runnable streaming jobs over a folder of stored topic tables.

Each job streams a topic table (``job_messages`` or ``raw_messages``) until
it is caught up, with its checkpoint and outputs in a fresh folder under the
session's shared work folder, and returns its result read back.  Pointing
the same functions at Kafka only changes the source
(:func:`lensmeter.streaming.sources.message_stream`).
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from lensmeter.functions.job_text_sql import (
    DISTINCT_MESSAGES_SQL,
    HISTORY_JOBS_SQL,
    MESSAGE_JOBS_SQL,
    decoded_raw_events_sql,
    enriched_raw_events_sql,
)
from lensmeter.operators.monitoring import ENRICH_RAW_EVENTS_SQL, PRODUCTION_SHARE_SQL
from lensmeter.plans.system_jobs import open_store, published_history
from lensmeter.storage import new_run_dir
from lensmeter.streaming import etl, history_lookup, live_views, speed_layer, stoppages
from lensmeter.streaming.sources import table_stream

# Points where the restart drill stops the speed layer: after the staging files of the
# first batch (a half-written batch), then after that batch's completion marker.
DEFAULT_STOPS = ("staged", "complete")


class StopRequested(Exception):
    """Raised inside a micro-batch to stop the stream at a chosen point."""


def raw_event_etl(spark: SparkSession, root: str) -> DataFrame:
    """Stream raw events into enriched jobs, job messages, metric lines and a quarantine."""
    folder = new_run_dir(spark, "raw_event_etl")
    etl.start_raw_event_etl(table_stream(spark, root, "raw_messages"), folder).awaitTermination()
    return etl.enriched_jobs(spark, folder)


def stream_lab_metric_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream every raw event with a time and a lab into a metric line tagged by lab only."""
    folder = new_run_dir(spark, "stream_lab_metric_lines")
    etl.start_lab_metric_lines(table_stream(spark, root, "raw_messages"), folder).awaitTermination()
    return etl.lab_metric_lines(spark, folder)


def raw_message_log(spark: SparkSession, root: str) -> DataFrame:
    """Consume the raw topic from the earliest offset, keeping each message once as text."""
    folder = new_run_dir(spark, "raw_message_log")
    etl.start_message_log(table_stream(spark, root, "raw_messages"), folder).awaitTermination()
    return etl.message_log(spark, folder)


def stream_production(spark: SparkSession, root: str) -> DataFrame:
    """Live 10-minute production per lab over the raw stream, nothing dropped for lateness."""
    return live_views.run_stream_production(
        spark, table_stream(spark, root, "raw_messages"), new_run_dir(spark, "stream_production")
    )


def stream_production_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """10-minute production per lab, buckets closed after a 30-minute lateness allowance."""
    return live_views.run_stream_production_watermarked(
        spark, table_stream(spark, root, "raw_messages"), new_run_dir(spark, "stream_production_watermarked")
    )


def stream_production_share(spark: SparkSession, root: str) -> DataFrame:
    """Live production share per lab with small labs folded into ``Others``."""
    return live_views.run_stream_production_share(
        spark, table_stream(spark, root, "raw_messages"), new_run_dir(spark, "stream_production_share")
    )


def stream_lab_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Live ranking of labs by jobs within each stored index over the job stream."""
    return live_views.run_stream_lab_leaderboard(
        spark, table_stream(spark, root, "job_messages"), new_run_dir(spark, "stream_lab_leaderboard")
    )


def stream_lab_stoppages(spark: SparkSession, root: str) -> DataFrame:
    """Log when each lab stops producing for over 30 minutes and when it resumes."""
    folder = new_run_dir(spark, "stream_lab_stoppages")
    for query in stoppages.start_stoppage_log(table_stream(spark, root, "raw_messages"), folder):
        query.awaitTermination()
    return stoppages.stoppages(spark, folder)


def stream_history_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Look up every distinct job of the job stream in the published view of the stored history."""
    store = published_history(spark, root, "stream_history_lookup")
    folder = f"{store.root}/lookup"
    history_lookup.start_history_lookup(store, table_stream(spark, root, "job_messages"), folder).awaitTermination()
    return history_lookup.lookups(spark, folder)


def run_with_stops(start, stops: tuple[str, ...]) -> int:
    """Run a stream to the end, stopping it at each step of ``stops`` in turn and restarting.

    ``start(on_progress)`` starts the stream from its checkpoint.  Returns
    the number of restarts.
    """
    pending = list(stops)

    def on_progress(batch_id: int, step: str) -> None:
        if pending and step == pending[0]:
            pending.pop(0)
            raise StopRequested(f"stop after {step} of batch {batch_id}")

    restarts = 0
    while True:
        query = start(on_progress)
        try:
            query.awaitTermination()
            return restarts
        except StreamingQueryException as err:
            if "StopRequested" not in str(err):
                raise
            restarts += 1


def stream_restart_recovery(
    spark: SparkSession, root: str, stops: tuple[str, ...] = DEFAULT_STOPS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Speed-layer power counts after stopping and resuming the stream from its checkpoint."""
    store = open_store(spark, root, "stream_restart_recovery")

    def start(on_progress):
        messages = table_stream(spark, root, "job_messages", max_files_per_trigger)
        return speed_layer.start_speed_layer(store, messages, on_progress=on_progress)

    run_with_stops(start, stops)
    return speed_layer.speed_counts(store, "power")


# The same results stated in SQL (DuckDB), for the streams whose final result is fixed.
STREAM_LAB_METRIC_LINES_SQL = f"""SELECT topic, "partition", "offset",
  'total_production,lab_id=' || regexp_replace(lab_id, '([,= ])', '\\\\\\1', 'g')
  || ' value=1 ' || CAST(CAST("timestamp" AS HUGEINT) * 1000000 AS VARCHAR) AS line
FROM {decoded_raw_events_sql(DISTINCT_MESSAGES_SQL.format(table="raw_messages"), "text", 'topic, "partition", "offset"')}
WHERE NOT unparsable AND "timestamp" IS NOT NULL AND lab_id IS NOT NULL"""
RAW_EVENT_ETL_SQL = ENRICH_RAW_EVENTS_SQL
STREAM_RESTART_RECOVERY_SQL = f"""SELECT meridian, "index" AS n_index, lab_id AS lab, count(*)::BIGINT AS count
FROM {MESSAGE_JOBS_SQL} GROUP BY ALL"""
STREAM_PRODUCTION_SHARE_SQL = PRODUCTION_SHARE_SQL
STREAM_LAB_LEADERBOARD_SQL = f"""SELECT n_index, rank, lab, count FROM (
  SELECT n_index, lab, count,
         row_number() OVER (PARTITION BY n_index ORDER BY count DESC, encode(lab) DESC)::BIGINT AS rank
  FROM (SELECT "index" AS n_index, lab_id AS lab, count(*)::BIGINT AS count FROM {MESSAGE_JOBS_SQL} GROUP BY ALL))
WHERE rank <= 11"""
STREAM_PRODUCTION_SQL = f"""SELECT make_timestamp(b * 1000) AS window_start, make_timestamp((b + 600000) * 1000) AS window_end,
  lab_id AS lab, count(*)::BIGINT AS count
FROM (SELECT "timestamp" - (("timestamp" % 600000) + 600000) % 600000 AS b, lab_id
      FROM {enriched_raw_events_sql("raw_messages")}) GROUP BY ALL"""
STREAM_HISTORY_LOOKUP_SQL = f"""SELECT topic, "partition", "offset", m.meridian, m."index" AS n_index, m.lab_id AS lab,
  coalesce(jobs, 0)::BIGINT AS history_count
FROM {MESSAGE_JOBS_SQL} m LEFT JOIN (SELECT meridian, "index", lab_id, count(*) AS jobs FROM {HISTORY_JOBS_SQL} GROUP BY ALL) h
  ON m.meridian = h.meridian AND m."index" = h."index" AND m.lab_id = h.lab_id"""
