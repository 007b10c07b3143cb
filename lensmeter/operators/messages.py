"""Operators over the topic logs: decoding, re-encoding, metric lines and log health.

A message is identified by ``(topic, partition, offset)``; a redelivered
message is an exact copy and counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.functions.job_text_sql import MESSAGE_JOBS_SQL, enriched_raw_events_sql
from lensmeter.functions.times import MS_PER_HOUR, epoch_ms, epoch_ns
from lensmeter.operators.monitoring import enrich_raw_events
from lensmeter.sources import jobs as job_sources
from lensmeter.sources import tables
from lensmeter.sources.tables import MESSAGE_ID

DECODED_MESSAGE_COLUMNS = [
    "topic", "partition", "offset", "msg_time", "timestamp", "lab_id", "index", "sph", "cyl", "axis", "add",
]
# Series name and tag keys of the production metric line.
METRIC_SERIES = "total_production"
METRIC_LAB_TAG = "lab_id"
METRIC_INDEX_TAG = "index"


def raw_message_log(spark: SparkSession, root: str, name: str = "raw_messages") -> DataFrame:
    """Each distinct message of a topic once, key and value as UTF-8 text, content untouched."""
    return tables.message_log_text(spark, root, name)


def decode_job_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct valid job message as a typed job."""
    return job_sources.message_jobs(spark, root).select(*DECODED_MESSAGE_COLUMNS)


def job_json(jobs: DataFrame) -> Column:
    """Job JSON text of typed job columns: the wire shape with a nested prescription.

    A NULL ``axis`` or ``add`` is left out of the text; decoding gives NULL back.
    """
    return F.to_json(
        F.struct(
            F.col("timestamp"),
            F.col("lab_id"),
            F.struct("sph", "cyl", "axis", "add").alias("prescription"),
            F.col("index"),
        )
    )


def encode_job_json(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct valid job message rendered back to job JSON text."""
    jobs = job_sources.message_jobs(spark, root)
    return jobs.select(*MESSAGE_ID, job_json(jobs).alias("line"))


def escape_tag(value: Column | str) -> Column:
    """Escape a metric tag value: a backslash before every comma, equals sign and space."""
    c = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(c, r"([,= ])", r"\\$1")


def metric_line(
    lab: Column | str = "lab_id", index: Column | str | None = "index", ms: Column | str = "timestamp"
) -> Column:
    """``total_production,lab_id=L,index=I value=1 N`` with N the exact epoch nanoseconds.

    Without ``index`` the line has no index tag.
    """
    return F.concat(
        F.lit(f"{METRIC_SERIES},{METRIC_LAB_TAG}="),
        escape_tag(lab),
        *([] if index is None else [F.lit(f",{METRIC_INDEX_TAG}="), escape_tag(index)]),
        F.lit(" value=1 "),
        epoch_ns(ms).cast("string"),
    )


def metric_line_export(spark: SparkSession, root: str) -> DataFrame:
    """One production metric line per enriched raw event."""
    return enrich_raw_events(spark, root).select(*MESSAGE_ID, metric_line().alias("line"))


def late_job_report(spark: SparkSession, root: str, threshold_ms: int = MS_PER_HOUR) -> DataFrame:
    """Per lab: streamed jobs, how many arrived more than ``threshold_ms`` after being made, worst lag."""
    jobs = job_sources.message_jobs(spark, root)
    lag = (epoch_ms("msg_time") - F.col("timestamp")).alias("lag_ms")
    return (
        jobs.select(F.col("lab_id").alias("lab"), lag)
        .groupBy("lab")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_if(F.col("lag_ms") > F.lit(int(threshold_ms))).alias("late_jobs"),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )


def late_raw_event_report(spark: SparkSession, root: str, threshold_ms: int = MS_PER_HOUR) -> DataFrame:
    """Per lab: distinct raw events, how many reached the raw topic more than ``threshold_ms`` late, worst lag."""
    events = job_sources.raw_events(spark, root)
    lag = (epoch_ms("msg_time") - F.col("timestamp")).alias("lag_ms")
    return (
        events.select(F.col("lab_id").alias("lab"), lag)
        .groupBy("lab")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("lag_ms") > F.lit(int(threshold_ms))).alias("late_events"),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )


def partition_summary(log: DataFrame) -> DataFrame:
    """Per (topic, partition): deliveries, distinct offsets, redeliveries, offset span and gaps.

    Two aggregations: the first is keyed by the message id and folds the
    copies of each message (so no partition's traffic lands in one task),
    the second adds up one row per message.
    """
    per_message = log.groupBy(*MESSAGE_ID).agg(
        F.count(F.lit(1)).alias("_copies"), F.min("msg_time").alias("_first"), F.max("msg_time").alias("_last")
    )
    per_partition = per_message.groupBy("topic", "partition").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("_first").alias("first_msg_time"),
        F.max("_last").alias("last_msg_time"),
    )
    return per_partition.select(
        "topic",
        "partition",
        "rows",
        "messages",
        (F.col("rows") - F.col("messages")).alias("redelivered"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        "first_msg_time",
        "last_msg_time",
    )


def topic_partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Log health of both topic tables, one row per topic partition."""
    cols = [*MESSAGE_ID, "msg_time"]
    log = tables.topic_log(spark, root, "job_messages").select(*cols).unionByName(
        tables.topic_log(spark, root, "raw_messages").select(*cols)
    )
    return partition_summary(log)


# The same results stated in SQL (DuckDB).
RAW_MESSAGE_LOG_SQL = """SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", msg_time,
  decode(key) AS key_text, decode(value) AS value_text FROM raw_messages"""
DECODE_JOB_MESSAGES_SQL = f"""SELECT topic, "partition", "offset", msg_time, "timestamp", lab_id, "index", sph, cyl,
  axis, "add" FROM {MESSAGE_JOBS_SQL}"""
METRIC_LINE_EXPORT_SQL = f"""SELECT topic, "partition", "offset",
  'total_production,lab_id=' || regexp_replace(lab_id, '([,= ])', '\\\\\\1', 'g')
  || ',index=' || regexp_replace("index", '([,= ])', '\\\\\\1', 'g')
  || ' value=1 ' || CAST(CAST("timestamp" AS HUGEINT) * 1000000 AS VARCHAR) AS line
FROM {enriched_raw_events_sql("raw_messages")}"""
LATE_JOB_REPORT_SQL = f"""SELECT lab_id AS lab, count(*)::BIGINT AS jobs,
  count(*) FILTER (WHERE epoch_us(msg_time) // 1000 - "timestamp" > {MS_PER_HOUR})::BIGINT AS late_jobs,
  max(epoch_us(msg_time) // 1000 - "timestamp")::BIGINT AS max_lag_ms
FROM {MESSAGE_JOBS_SQL} GROUP BY lab_id"""
LATE_RAW_EVENT_REPORT_SQL = f"""SELECT lab_id AS lab, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE epoch_us(msg_time) // 1000 - "timestamp" > {MS_PER_HOUR})::BIGINT AS late_events,
  max(epoch_us(msg_time) // 1000 - "timestamp")::BIGINT AS max_lag_ms
FROM {enriched_raw_events_sql("raw_messages")} GROUP BY lab_id"""
TOPIC_PARTITION_SUMMARY_SQL = """WITH log AS (
  SELECT topic, "partition", "offset", msg_time FROM job_messages
  UNION ALL SELECT topic, "partition", "offset", msg_time FROM raw_messages)
SELECT topic, "partition", count(*)::BIGINT AS rows, count(DISTINCT "offset")::BIGINT AS messages,
  (count(*) - count(DISTINCT "offset"))::BIGINT AS redelivered, min("offset") AS min_offset,
  max("offset") AS max_offset, (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing,
  min(msg_time) AS first_msg_time, max(msg_time) AS last_msg_time
FROM log GROUP BY topic, "partition\""""
