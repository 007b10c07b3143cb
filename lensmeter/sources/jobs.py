"""Typed jobs from each stored layer.

All readers decode JSON text on the executors with
:mod:`lensmeter.functions.job_text` and keep only valid jobs.  Topic logs
are decoded *before* de-duplication: the shuffle that removes redelivered
copies then carries a few typed columns instead of the whole message value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.functions.job_text import (
    JOB_COLUMNS,
    decode_jobs,
    enrich,
    utf8_text,
    valid_jobs,
    valid_raw_events,
)
from lensmeter.functions.prescriptions import max_meridian
from lensmeter.sources import tables
from lensmeter.sources.tables import MESSAGE_ID


def history_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Valid jobs of every history line, repeats kept: ``segment`` + job columns."""
    return valid_jobs(tables.master_lines(spark, root), "line", ["segment"])


def staged_jobs(spark: SparkSession, root: str, through_batch: int | None = None) -> DataFrame:
    """Valid jobs of every staged row up to ``through_batch``, each row once."""
    return valid_jobs(
        tables.staged_lines(spark, root, through_batch), "line", ["batch_id", "file_name", "line_no"]
    )


def message_jobs(spark: SparkSession, root: str, name: str = "job_messages") -> DataFrame:
    """Valid jobs of each distinct job message: message id, ``msg_time`` + job columns."""
    log = tables.topic_log(spark, root, name).select(*MESSAGE_ID, "msg_time", utf8_text("value").alias("text"))
    return tables.distinct_messages(valid_jobs(log, "text", [*MESSAGE_ID, "msg_time"]))


def raw_events(spark: SparkSession, root: str, name: str = "raw_messages") -> DataFrame:
    """Valid raw events of each distinct raw message, enriched with ``meridian`` and ``index``."""
    log = tables.topic_log(spark, root, name).select(*MESSAGE_ID, "msg_time", utf8_text("value").alias("text"))
    return enrich(tables.distinct_messages(valid_raw_events(log, "text", [*MESSAGE_ID, "msg_time"])))


def power_keys(jobs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project jobs onto the power-view key ``(meridian, n_index, lab)``, after the columns ``keep``."""
    return jobs.select(
        *(keep or []),
        max_meridian("sph", "cyl").alias("meridian"),
        F.col("index").alias("n_index"),
        F.col("lab_id").alias("lab"),
    )


def all_layer_jobs(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Every job the system has ingested, each counted once per layer rule.

    History lines all count (repeats included), staged rows once each, and
    each distinct job message once.  ``layer`` tells which store a row came
    from.  ``columns`` narrows the job columns carried (default: all).
    """
    cols = columns or JOB_COLUMNS
    history = history_jobs(spark, root).select(*cols, F.lit("history").alias("layer"))
    staged = staged_jobs(spark, root).select(*cols, F.lit("staged").alias("layer"))
    stream = message_jobs(spark, root).select(*cols, F.lit("stream").alias("layer"))
    return history.unionByName(staged).unionByName(stream)


def decoded_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every job text of the three job stores, decoded but not filtered.

    One row per history line, per staged row and per distinct job message,
    with ``source`` (table name), ``position`` (where the text sits), the
    text (for messages, only when invalid) and the ``valid`` and
    ``unparsable`` flags.
    """
    history = decode_jobs(
        tables.master_lines(spark, root).select(
            F.lit("master_lines").alias("source"), F.col("segment").alias("position"), "line"
        ),
        "line",
        ["source", "position", "line"],
    )
    staged = decode_jobs(
        tables.staged_lines(spark, root).select(
            F.lit("staged_lines").alias("source"),
            F.concat_ws("/", F.col("batch_id").cast("string"), "file_name", F.col("line_no").cast("string")).alias(
                "position"
            ),
            "line",
        ),
        "line",
        ["source", "position", "line"],
    )
    # Messages are decoded before their copies are folded, and only invalid ones keep their
    # text, so the folding shuffle carries ids and flags for the valid majority.
    log = tables.topic_log(spark, root, "job_messages").select(*MESSAGE_ID, utf8_text("value").alias("line"))
    decoded = decode_jobs(log, "line", [*MESSAGE_ID, "line"]).select(
        *MESSAGE_ID, "valid", "unparsable", F.when(~F.col("valid"), F.col("line")).alias("line")
    )
    stream = tables.distinct_messages(decoded).select(
        F.lit("job_messages").alias("source"),
        F.concat_ws("/", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("position"),
        "line",
        "unparsable",
        "valid",
    )
    history_flags = history.select("source", "position", "line", "unparsable", "valid")
    staged_flags = staged.select("source", "position", "line", "unparsable", "valid")
    return history_flags.unionByName(staged_flags).unionByName(stream)
