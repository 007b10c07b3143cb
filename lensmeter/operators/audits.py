"""Data-quality and planning reports over the stored job lines.

These reports look at what is stored rather than at the counted views:
repeated history lines, per-segment health, rejected lines and why, labels
that disagree with the power they describe, spelling variants of lab names,
and approximate per-lab statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lensmeter.functions.job_text import decode_jobs, decode_raw_events, utf8_text
from lensmeter.functions.job_text_sql import (
    ALL_LAYER_JOBS_SQL,
    DISTINCT_MESSAGES_SQL,
    HISTORY_JOBS_SQL,
    INDEX_BAND_SQL,
    STAGED_JOBS_SQL,
    decoded_jobs_sql,
    decoded_raw_events_sql,
)
from lensmeter.functions.prescriptions import index_band, max_meridian
from lensmeter.functions.times import MS_PER_DAY, timestamp_of, utc_day, utc_hour
from lensmeter.sources import jobs as job_sources
from lensmeter.sources import tables
from lensmeter.sources.tables import MESSAGE_ID

# Relative accuracy parameter of the quantile sketch: rank error about 1/10000 of a lab's jobs.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def read_master_history(spark: SparkSession, root: str) -> DataFrame:
    """All history segments as one table of typed jobs, repeated lines kept."""
    return job_sources.history_jobs(spark, root).select(
        "segment", "timestamp", "lab_id", "index", "sph", "cyl", "axis", "add"
    )


def read_staged_batches(spark: SparkSession, root: str, through_batch: int | None = None) -> DataFrame:
    """Typed jobs of every part file of the staged batches up to ``through_batch``."""
    return job_sources.staged_jobs(spark, root, through_batch).select(
        "batch_id", "file_name", "line_no", "timestamp", "lab_id", "index", "sph", "cyl", "axis", "add"
    )


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """History line texts stored more than once, with copy count and sorted segment labels.

    ``collect_set`` is merged map-side, so a line repeated in a third of all
    rows ships one small set per task; the set is bounded by the number of
    segments, not rows.
    """
    lines = tables.master_lines(spark, root)
    return (
        lines.groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), F.collect_set("segment").alias("_segs"))
        .where(F.col("copies") >= 2)
        .select("line", "copies", F.sort_array("_segs").alias("segments"))
    )


def segment_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per history segment: lines, valid jobs, rejects and the event-time span of its jobs."""
    decoded = decode_jobs(tables.master_lines(spark, root), "line", ["segment"])
    ts = F.when(F.col("valid"), F.col("timestamp"))
    per = decoded.groupBy("segment").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("valid").alias("valid_jobs"),
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
    )
    return per.select(
        "segment",
        "lines",
        "valid_jobs",
        (F.col("lines") - F.col("valid_jobs")).alias("rejected"),
        timestamp_of("_first").alias("first_event_time"),
        timestamp_of("_last").alias("last_event_time"),
    )


def hourly_production_profile(spark: SparkSession, root: str) -> DataFrame:
    """History jobs per lab per UTC hour of day."""
    jobs = job_sources.history_jobs(spark, root)
    return jobs.groupBy(F.col("lab_id").alias("lab"), utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("count")
    )


def daily_lab_production(spark: SparkSession, root: str) -> DataFrame:
    """Jobs per UTC day of event time and lab, over history, staged batches and the stream."""
    jobs = job_sources.all_layer_jobs(spark, root, ["timestamp", "lab_id"])
    return jobs.groupBy(utc_day("timestamp").alias("day"), F.col("lab_id").alias("lab")).agg(
        F.count(F.lit(1)).alias("count")
    )


def lab_daily_trend(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Jobs per lab per UTC day over all layers, with the trailing ``days``-day sum and daily mean.

    The trailing window is a range frame over day numbers, so days on which
    a lab made nothing count as zero.  The window runs per lab over the
    small per-day table (one row per lab and day).
    """
    daily = daily_lab_production(spark, root).withColumn("_d", F.unix_date("day"))
    trailing = Window.partitionBy("lab").orderBy("_d").rangeBetween(-(int(days) - 1), 0)
    return daily.select(
        "day",
        "lab",
        "count",
        F.sum("count").over(trailing).cast("bigint").alias("trailing_jobs"),
        (F.sum("count").over(trailing) / F.lit(float(days))).alias("trailing_mean"),
    )


def index_audit(spark: SparkSession, root: str) -> DataFrame:
    """History jobs whose stored index text differs from the band of their strongest meridian."""
    jobs = job_sources.history_jobs(spark, root)
    derived = index_band(max_meridian("sph", "cyl"))
    return (
        jobs.select(F.col("lab_id").alias("lab"), F.col("index").alias("n_index"), derived.alias("derived_index"))
        .where(F.col("n_index") != F.col("derived_index"))
        .groupBy("lab", "n_index", "derived_index")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def approx_power_quantiles(spark: SparkSession, root: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per lab: exact job count and approximate median and 90th-percentile strongest meridian.

    ``percentile_approx`` keeps a mergeable sketch per task, so a lab with a
    third of the jobs is summarised in parallel; every returned value is one
    of the lab's own meridians.
    """
    jobs = job_sources.history_jobs(spark, root)
    q = F.percentile_approx(max_meridian("sph", "cyl"), [0.5, 0.9], accuracy)
    per = jobs.groupBy(F.col("lab_id").alias("lab")).agg(F.count(F.lit(1)).alias("jobs"), q.alias("_q"))
    return per.select("lab", "jobs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_prescriptions(spark: SparkSession, root: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per lab: exact job count and an estimate (HyperLogLog++) of distinct prescriptions.

    A prescription is ``(sph, cyl, axis, add)``; adding ``0.0`` folds ``-0.0``
    into ``0.0``, and a NULL axis or add is a value of its own.
    """
    jobs = job_sources.history_jobs(spark, root)
    rx = F.struct(
        (F.col("sph") + F.lit(0.0)).alias("sph"),
        (F.col("cyl") + F.lit(0.0)).alias("cyl"),
        F.col("axis"),
        (F.col("add") + F.lit(0.0)).alias("add"),
    )
    return jobs.groupBy(F.col("lab_id").alias("lab")).agg(
        F.count(F.lit(1)).alias("jobs"), F.approx_count_distinct(rx, rsd).alias("distinct_prescriptions")
    )


def job_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every job text of the three job stores that cannot be counted, with where it sits and why.

    ``reason`` is ``unparsable`` when the text is not one JSON object and
    ``invalid`` when it is an object missing a required, well-typed field.
    """
    decoded = job_sources.decoded_sources(spark, root)
    return decoded.where(~F.col("valid")).select(
        "source",
        "position",
        "line",
        F.when(F.col("unparsable"), F.lit("unparsable")).otherwise(F.lit("invalid")).alias("reason"),
    )


def reject_rate_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per input table: units, rejected units, unparsable rejects and the reject rate."""
    jobs = job_sources.decoded_sources(spark, root).select("source", "valid", "unparsable")
    raw_log = tables.topic_log(spark, root, "raw_messages").select(*MESSAGE_ID, utf8_text("value").alias("text"))
    raw = tables.distinct_messages(
        decode_raw_events(raw_log, "text", list(MESSAGE_ID)).select(*MESSAGE_ID, "valid", "unparsable")
    ).select(F.lit("raw_messages").alias("source"), "valid", "unparsable")
    per = jobs.unionByName(raw).groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("valid")).alias("rejected"),
        F.count_if(~F.col("valid") & F.col("unparsable")).alias("unparsable"),
    )
    return per.select(
        "source", "lines", "rejected", "unparsable", (F.col("rejected") / F.col("lines")).cast("double").alias(
            "reject_rate"
        )
    )


def raw_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw events per lab, reason and first failing field, to follow up with the labs.

    Each distinct raw message counts once.  ``lab`` is the event's ``lab_id``
    when that is readable text (NULL otherwise); ``reason`` is
    ``unparsable`` or ``invalid``; ``problem`` names the first of
    ``timestamp``, ``lab_id``, ``sph``, ``cyl`` that is missing or of the
    wrong JSON type (``text`` for unparsable messages).
    """
    log = tables.topic_log(spark, root, "raw_messages").select(*MESSAGE_ID, utf8_text("value").alias("text"))
    decoded = decode_raw_events(log, "text", list(MESSAGE_ID)).where(~F.col("valid"))
    problem = (
        F.when(F.col("unparsable"), F.lit("text"))
        .when(F.col("timestamp").isNull(), F.lit("timestamp"))
        .when(F.col("lab_id").isNull(), F.lit("lab_id"))
        .when(F.col("sph").isNull(), F.lit("sph"))
        .otherwise(F.lit("cyl"))
    )
    rejects = tables.distinct_messages(
        decoded.select(
            *MESSAGE_ID,
            F.col("lab_id").alias("lab"),
            F.when(F.col("unparsable"), F.lit("unparsable")).otherwise(F.lit("invalid")).alias("reason"),
            problem.alias("problem"),
        )
    )
    return rejects.groupBy("lab", "reason", "problem").agg(F.count(F.lit(1)).alias("messages"))


def lab_key(lab: str = "lab") -> F.Column:
    """Lab name with surrounding Unicode white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(lab), r"(?U)^\s+|\s+$", ""))


def lab_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Lab spellings that differ only in case or surrounding white space, with jobs under each.

    Jobs are first counted per stored spelling (one row per lab), so the
    window over ``lab_key`` sees a handful of rows per key.
    """
    jobs = job_sources.all_layer_jobs(spark, root, ["lab_id"])
    per_lab = jobs.groupBy(F.col("lab_id").alias("lab")).agg(F.count(F.lit(1)).alias("jobs"))
    keyed = per_lab.withColumn("lab_key", lab_key())
    spellings = F.count(F.lit(1)).over(Window.partitionBy("lab_key"))
    return keyed.withColumn("_n", spellings).where(F.col("_n") >= 2).select("lab_key", "lab", "jobs")


# The same results stated in SQL (DuckDB).
READ_STAGED_BATCHES_SQL = f"""SELECT batch_id, file_name, line_no, "timestamp", lab_id, "index", sph, cyl, axis, "add"
FROM {STAGED_JOBS_SQL}"""
LAB_NAME_VARIANTS_SQL = f"""WITH per_lab AS (SELECT lab_id AS lab, count(*)::BIGINT AS jobs FROM {ALL_LAYER_JOBS_SQL} GROUP BY ALL),
keyed AS (SELECT lower(regexp_replace(lab, '^\\s+|\\s+$', '', 'g')) AS lab_key, lab, jobs FROM per_lab)
SELECT lab_key, lab, jobs FROM keyed
WHERE lab_key IN (SELECT lab_key FROM keyed GROUP BY lab_key HAVING count(*) >= 2)"""
READ_MASTER_HISTORY_SQL = f"""SELECT segment, "timestamp", lab_id, "index", sph, cyl, axis, "add"
FROM {HISTORY_JOBS_SQL}"""
DUPLICATE_LINE_REPORT_SQL = """SELECT line, count(*)::BIGINT AS copies,
  list_sort(list_distinct(list(segment))) AS segments
FROM master_lines GROUP BY line HAVING count(*) >= 2"""
SEGMENT_INVENTORY_SQL = f"""SELECT segment, count(*)::BIGINT AS lines, count(*) FILTER (WHERE valid)::BIGINT AS valid_jobs,
  count(*) FILTER (WHERE NOT valid)::BIGINT AS rejected,
  make_timestamp(min("timestamp") FILTER (WHERE valid) * 1000) AS first_event_time,
  make_timestamp(max("timestamp") FILTER (WHERE valid) * 1000) AS last_event_time
FROM (SELECT *, ("timestamp" IS NOT NULL AND lab_id IS NOT NULL AND "index" IS NOT NULL AND sph IS NOT NULL
                 AND cyl IS NOT NULL) AS valid FROM {decoded_jobs_sql("master_lines", "line", "segment")})
GROUP BY segment"""
HOURLY_PRODUCTION_PROFILE_SQL = f"""SELECT lab_id AS lab, (("timestamp" % {MS_PER_DAY} + {MS_PER_DAY}) % {MS_PER_DAY}
  // 3600000)::INTEGER AS hour, count(*)::BIGINT AS count FROM {HISTORY_JOBS_SQL} GROUP BY ALL"""
DAILY_LAB_PRODUCTION_SQL = f"""SELECT CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, lab_id AS lab,
  count(*)::BIGINT AS count FROM {ALL_LAYER_JOBS_SQL} GROUP BY ALL"""
RAW_REJECT_REPORT_SQL = f"""SELECT lab_id AS lab, CASE WHEN unparsable THEN 'unparsable' ELSE 'invalid' END AS reason,
  CASE WHEN unparsable THEN 'text' WHEN "timestamp" IS NULL THEN 'timestamp' WHEN lab_id IS NULL THEN 'lab_id'
       WHEN sph IS NULL THEN 'sph' ELSE 'cyl' END AS problem, count(*)::BIGINT AS messages
FROM {decoded_raw_events_sql(DISTINCT_MESSAGES_SQL.format(table="raw_messages"), "text", "text")}
WHERE NOT valid GROUP BY ALL"""
LAB_DAILY_TREND_SQL = f"""SELECT day, lab, count,
  sum(count) OVER w::BIGINT AS trailing_jobs, sum(count) OVER w / 7.0 AS trailing_mean
FROM ({DAILY_LAB_PRODUCTION_SQL})
WINDOW w AS (PARTITION BY lab ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""
INDEX_AUDIT_SQL = f"""SELECT lab_id AS lab, "index" AS n_index, {INDEX_BAND_SQL} AS derived_index,
  count(*)::BIGINT AS count
FROM {HISTORY_JOBS_SQL} WHERE "index" <> {INDEX_BAND_SQL} GROUP BY ALL"""
_REJECT_SOURCES = f"""(SELECT 'master_lines' AS source, segment AS position, line, valid, unparsable
  FROM (SELECT *, ("timestamp" IS NOT NULL AND lab_id IS NOT NULL AND "index" IS NOT NULL AND sph IS NOT NULL
        AND cyl IS NOT NULL) AS valid FROM {decoded_jobs_sql("master_lines", "line", "segment, line")})
  UNION ALL
  SELECT 'staged_lines', batch_id || '/' || file_name || '/' || line_no, line, valid, unparsable
  FROM (SELECT *, ("timestamp" IS NOT NULL AND lab_id IS NOT NULL AND "index" IS NOT NULL AND sph IS NOT NULL
        AND cyl IS NOT NULL) AS valid
        FROM {decoded_jobs_sql("staged_lines", "line", "batch_id, file_name, line_no, line")})
  UNION ALL
  SELECT 'job_messages', "partition" || '/' || "offset", text, valid, unparsable
  FROM (SELECT *, ("timestamp" IS NOT NULL AND lab_id IS NOT NULL AND "index" IS NOT NULL AND sph IS NOT NULL
        AND cyl IS NOT NULL) AS valid
        FROM {decoded_jobs_sql(DISTINCT_MESSAGES_SQL.format(table="job_messages"), "text",
                               '"partition", "offset", text')}))"""
JOB_LINE_REJECTS_SQL = f"""SELECT source, position, line,
  CASE WHEN unparsable THEN 'unparsable' ELSE 'invalid' END AS reason
FROM {_REJECT_SOURCES} WHERE NOT valid"""
REJECT_RATE_BY_SOURCE_SQL = f"""SELECT source, count(*)::BIGINT AS lines, count(*) FILTER (WHERE NOT valid)::BIGINT AS rejected,
  count(*) FILTER (WHERE NOT valid AND unparsable)::BIGINT AS unparsable,
  count(*) FILTER (WHERE NOT valid) / count(*) AS reject_rate
FROM (SELECT source, valid, unparsable FROM {_REJECT_SOURCES}
      UNION ALL SELECT 'raw_messages', valid, unparsable
      FROM {decoded_raw_events_sql(DISTINCT_MESSAGES_SQL.format(table="raw_messages"), "text", "text")})
GROUP BY source"""
