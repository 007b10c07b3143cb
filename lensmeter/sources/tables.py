"""Readers for the stored inputs of the lens-job system.

A *table root* is a folder that holds one Parquet dataset per table
(``<root>/<name>.parquet``, a file or a directory of part files):

* ``master_lines``  -- job history: ``segment``, ``line``
* ``staged_lines``  -- micro-batches waiting for the history:
  ``batch_id``, ``file_name``, ``line_no``, ``line``, ``staged_at``
* ``job_messages`` / ``raw_messages`` -- topic logs with the message
  envelope ``topic, partition, offset, key, value, msg_time``
* ``legacy_jobs``   -- jobs exported by the older system

Only the columns a query selects are read: the readers return lazy
DataFrames, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.functions.job_text import utf8_text

MESSAGE_ID = ["topic", "partition", "offset"]

MESSAGE_ENVELOPE_SCHEMA = (
    "topic string, partition int, offset bigint, key binary, value binary, msg_time timestamp"
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def master_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every history line with its segment label; repeated lines are kept."""
    return read_table(spark, root, "master_lines").select("segment", "line")


def history_text(spark: SparkSession, folder: str) -> DataFrame:
    """History kept as JSON-lines text files under ``<folder>/segment=<label>/``: ``segment, line``.

    Every file of every segment folder is read (a union of all segments;
    repeated lines are kept).
    """
    df = spark.read.option("basePath", folder).text(f"{folder}/segment=*")
    return df.select(F.col("segment").cast("string"), F.col("value").alias("line"))


def staged_lines(spark: SparkSession, root: str, through_batch: int | None = None) -> DataFrame:
    """Staged rows from every part file of every batch up to ``through_batch``.

    The bound is a plain column predicate, so it reaches the Parquet scan
    (and prunes ``batch_id=`` directories when the staging area is
    partitioned that way).
    """
    df = read_table(spark, root, "staged_lines").select("batch_id", "file_name", "line_no", "line", "staged_at")
    if through_batch is not None:
        df = df.where(F.col("batch_id") <= F.lit(int(through_batch)))
    return df


def topic_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A topic log as delivered: a message may appear more than once."""
    return read_table(spark, root, name).select("topic", "partition", "offset", "key", "value", "msg_time")


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message id ``(topic, partition, offset)``.

    A redelivered message is an exact copy of the row (the topic log's
    guarantee), so removing whole-row duplicates of any projection that
    keeps the message id leaves exactly one row per message.  Whole-row
    ``distinct`` plans as a hash aggregate; ``dropDuplicates`` on the id
    alone would need ``first()`` over text columns, which Spark can only
    run as a sort aggregate.  The shuffle is keyed on values that include
    the unique message id, so a hot lab or topic cannot skew it.
    """
    if not set(MESSAGE_ID) <= set(df.columns):
        raise ValueError("distinct_messages needs the message id columns")
    return df.distinct()


def message_log_text(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Each distinct message once, with key and value decoded as UTF-8 text."""
    log = distinct_messages(topic_log(spark, root, name))
    return log.select(
        *MESSAGE_ID,
        "msg_time",
        F.when(F.col("key").isNotNull(), utf8_text("key")).alias("key_text"),
        utf8_text("value").alias("value_text"),
    )
