"""Continuous ETL of the raw event topic.

Raw events are read as a stream with the message envelope schema.  Each
message is let through once, even when it is redelivered in
a later micro-batch or after a restart.  Each micro-batch then writes, under
its batch id:

* ``enriched/``   -- the valid events as enriched jobs (meridian, index band),
* ``job_topic/``  -- each enriched job as job JSON, the message published to the job topic,
* ``metrics/``    -- one production metric line per enriched job,
* ``quarantine/`` -- invalid messages with their position, text and reason,

and a completion marker last.  A replayed batch overwrites its own folders.
With ``kafka_job_topic`` set, the job JSON is also published to Kafka; with
``metric_sender`` set, metric lines are handed to it in chunks per partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.functions.job_text import decode_raw_events, enrich, utf8_text
from lensmeter.operators.messages import job_json, metric_line
from lensmeter.plans.exports import send_in_chunks
from lensmeter.sources.tables import MESSAGE_ID
from lensmeter.storage import Files
from lensmeter.streaming.redeliveries import first_deliveries, start_stream
from lensmeter.streaming.replays import is_complete, stream_id

ENRICHED_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp bigint, lab_id string, sph double, cyl double, "
    "axis int, add double, meridian double, index string"
)
MESSAGE_LOG_SCHEMA = (
    "topic string, partition int, offset bigint, msg_time timestamp, key_text string, value_text string"
)


def read_batches(spark: SparkSession, folder: str, name: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Output ``name`` of the completed micro-batches under ``folder``."""
    files = Files(spark)
    done = sorted(int(n.split(".")[0]) for n in files.children(f"{folder}/batches") if n.endswith(".json"))
    present = set(files.children(f"{folder}/{name}"))
    paths = [f"{folder}/{name}/batch_id={b}" for b in done if f"batch_id={b}" in present]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).option("basePath", f"{folder}/{name}").load(paths).drop("batch_id")


def start_raw_event_etl(
    messages: DataFrame,
    folder: str,
    trigger: dict | None = None,
    kafka_job_topic: dict | None = None,
    metric_sender: Callable[[list[str]], None] | None = None,
    chunk_size: int = 5000,
):
    """Start the raw-event ETL stream; outputs and checkpoint live under ``folder``."""
    files = Files(messages.sparkSession)
    # Decoded first, so that only invalid messages carry their text through the de-duplication.
    texts = messages.select(*MESSAGE_ID, "msg_time", utf8_text("value").alias("text"))
    events = decode_raw_events(texts, "text").withColumn("text", F.when(~F.col("valid"), F.col("text")))
    distinct = first_deliveries(events)

    def write(df: DataFrame, epoch_id: int) -> None:
        b = int(epoch_id)
        if is_complete(df, files, f"{folder}/batches/{b}.json"):
            return
        decoded = df.persist()
        try:
            if decoded.isEmpty():
                return
            jobs = enrich(decoded.where("valid")).select(*[c.split()[0] for c in ENRICHED_SCHEMA.split(", ")])
            jobs.write.mode("overwrite").parquet(f"{folder}/enriched/batch_id={b}")
            published = jobs.select(*MESSAGE_ID, job_json(jobs).alias("value"))
            published.select("value").write.mode("overwrite").text(f"{folder}/job_topic/batch_id={b}")
            if kafka_job_topic:
                published.select(F.col("value")).write.format("kafka").options(**kafka_job_topic).save()
            lines = jobs.select(metric_line().alias("line"))
            lines.write.mode("overwrite").text(f"{folder}/metrics/batch_id={b}")
            if metric_sender is not None:
                send_in_chunks(lines, metric_sender, chunk_size)
            decoded.where(~F.col("valid")).select(
                *MESSAGE_ID,
                F.col("text").alias("line"),
                F.when(F.col("unparsable"), F.lit("unparsable")).otherwise(F.lit("invalid")).alias("reason"),
            ).write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={b}")
            files.write_json(f"{folder}/batches/{b}.json", {"epoch": b, "query": stream_id(df)})
        finally:
            decoded.unpersist()

    return start_stream(
        distinct.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
    )


def start_lab_metric_lines(
    messages: DataFrame,
    folder: str,
    trigger: dict | None = None,
    metric_sender: Callable[[list[str]], None] | None = None,
    chunk_size: int = 5000,
):
    """Stream one metric line, tagged by lab only, for every raw event with a time and a lab.

    The prescription may be missing or unusable.  Lines are kept by message id under ``folder`` and,
    with ``metric_sender`` set, handed to it in chunks per partition.
    """
    files = Files(messages.sparkSession)
    texts = messages.select(*MESSAGE_ID, "msg_time", utf8_text("value").alias("text"))
    events = decode_raw_events(texts, "text", [*MESSAGE_ID, "msg_time"]).where(
        ~F.col("unparsable") & F.col("timestamp").isNotNull() & F.col("lab_id").isNotNull()
    )
    lines = first_deliveries(events.select(*MESSAGE_ID, "msg_time", metric_line(index=None).alias("line")))

    def write(df: DataFrame, epoch_id: int) -> None:
        b = int(epoch_id)
        if is_complete(df, files, f"{folder}/batches/{b}.json"):
            return
        df.drop("msg_time").write.mode("overwrite").parquet(f"{folder}/lines/batch_id={b}")
        if metric_sender is not None:
            send_in_chunks(df.sparkSession.read.parquet(f"{folder}/lines/batch_id={b}").select("line"), metric_sender, chunk_size)
        files.write_json(f"{folder}/batches/{b}.json", {"epoch": b, "query": stream_id(df)})

    return start_stream(
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
    )


def lab_metric_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lab metric lines of the completed micro-batches, by message id."""
    return read_batches(spark, folder, "lines", "topic string, partition int, offset bigint, line string")


def enriched_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched jobs of the completed ETL micro-batches."""
    return read_batches(spark, folder, "enriched", ENRICHED_SCHEMA)


def quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid raw messages set aside by the completed ETL micro-batches."""
    return read_batches(
        spark, folder, "quarantine", "topic string, partition int, offset bigint, line string, reason string"
    )


def start_message_log(messages: DataFrame, folder: str, trigger: dict | None = None):
    """Keep each message of a topic once, as text, committing consumed positions in the checkpoint."""
    files = Files(messages.sparkSession)
    log = first_deliveries(messages).select(
        *MESSAGE_ID,
        "msg_time",
        F.when(F.col("key").isNotNull(), utf8_text("key")).alias("key_text"),
        utf8_text("value").alias("value_text"),
    )

    def write(df: DataFrame, epoch_id: int) -> None:
        if is_complete(df, files, f"{folder}/batches/{int(epoch_id)}.json"):
            return
        df.write.mode("overwrite").parquet(f"{folder}/log/batch_id={int(epoch_id)}")
        files.write_json(f"{folder}/batches/{int(epoch_id)}.json", {"epoch": int(epoch_id), "query": stream_id(df)})

    return start_stream(
        log.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
    )


def message_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, folder, "log", MESSAGE_LOG_SCHEMA)
