"""Live views kept current by Structured Streaming aggregations.

The aggregations run in Spark's state store.  In *update* mode each
micro-batch emits the new value of every key it changed; those rows are
written under the batch id, and the current view is, per key, the row of
the latest completed batch.  Nothing is dropped for lateness: without a
watermark every bucket stays open.  The *watermarked* production view uses
append mode instead: a bucket is emitted once, when the watermark passes its
end, and events later than the allowance are dropped.

Redelivered messages are removed before any counting
(:mod:`lensmeter.streaming.redeliveries`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lensmeter.functions.job_text import decode_raw_events, utf8_text
from lensmeter.functions.times import MS_PER_MINUTE, bucket_start, timestamp_of
from lensmeter.operators.monitoring import SHARE_THRESHOLD, fold_small_shares
from lensmeter.operators.views import ranked_within
from lensmeter.sources.tables import MESSAGE_ID
from lensmeter.storage import Files
from lensmeter.streaming.redeliveries import first_deliveries, start_stream
from lensmeter.streaming.replays import is_complete, stream_id
from lensmeter.streaming.speed_layer import distinct_valid_jobs

BUCKET = "10 minutes"


def raw_event_times(messages: DataFrame) -> DataFrame:
    """Distinct valid raw events of a message stream: ``lab`` and ``timestamp`` (epoch milliseconds)."""
    decoded = decode_raw_events(
        messages.select(*MESSAGE_ID, "msg_time", utf8_text("value").alias("text")), "text", [*MESSAGE_ID, "msg_time"]
    ).where("valid").drop("valid", "unparsable")
    return first_deliveries(decoded).select(F.col("lab_id").alias("lab"), "timestamp")


def distinct_jobs(messages: DataFrame) -> DataFrame:
    """Distinct valid jobs of a job-message stream."""
    return distinct_valid_jobs(messages)


def start_update_view(
    agg: DataFrame, folder: str, keys: list[str], trigger: dict | None = None, consolidate_every: int = 50
):
    """Run a streaming aggregation in update mode, keeping each batch's updated rows.

    Every ``consolidate_every`` batches the current view is written as a
    base snapshot (tagged with its last batch id), so reading the view costs
    the base plus the updates after it, not every update since the start.
    """
    files = Files(agg.sparkSession)
    spark = agg.sparkSession

    def write(df: DataFrame, epoch_id: int) -> None:
        b = int(epoch_id)
        if is_complete(df, files, f"{folder}/batches/{b}.json"):
            return
        df.write.mode("overwrite").parquet(f"{folder}/updates/batch_id={b}")
        files.write_json(f"{folder}/batches/{b}.json", {"epoch": b, "query": stream_id(df)})
        if consolidate_every and (b + 1) % int(consolidate_every) == 0:
            current = current_view(spark, folder, keys, None)
            current.write.mode("overwrite").parquet(f"{folder}/base/through={b}")
            files.write_json(f"{folder}/base/_pointer/{b:020d}.json", {"through": b})

    return start_stream(
        agg.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
    )


def current_view(spark: SparkSession, folder: str, keys: list[str], schema: str | None) -> DataFrame:
    """Per key, the latest value: the base snapshot overlaid with the updates of later completed batches."""
    files = Files(spark)
    base = files.latest_pointer(f"{folder}/base")
    through = base["through"] if base else -1
    done = sorted(int(n.split(".")[0]) for n in files.children(f"{folder}/batches") if n.endswith(".json"))
    present = set(files.children(f"{folder}/updates"))
    paths = [f"{folder}/updates/batch_id={b}" for b in done if b > through and f"batch_id={b}" in present]
    parts = []
    if base:
        parts.append(spark.read.parquet(f"{folder}/base/through={through}").withColumn("batch_id", F.lit(through)))
    if paths:
        updates = spark.read.option("basePath", f"{folder}/updates").parquet(*paths)
        parts.append(updates.withColumn("batch_id", F.col("batch_id").cast("int")))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return rows.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r", "batch_id")


def production_counts(messages: DataFrame) -> DataFrame:
    """Streaming count of distinct raw events per lab per 10-minute event-time bucket.

    Events timed outside the years 1 to 9999 count in a bucket without a start.
    """
    start = bucket_start("timestamp", 10 * MS_PER_MINUTE).alias("window_start")
    counts = raw_event_times(messages).groupBy(start, "lab").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {BUCKET}")).alias("window_end"), "lab", "count")


def run_stream_production(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    """Live production per lab and bucket; return the current view once caught up."""
    start_update_view(production_counts(messages), folder, ["window_start", "lab"]).awaitTermination()
    return current_view(
        spark, folder, ["window_start", "lab"],
        "window_start timestamp, window_end timestamp, lab string, count bigint",
    )


def dated_ahead(tolerance_ms: int) -> Column:
    """Whether an event is dated more than ``tolerance_ms`` after the broker received it, or outside the calendar."""
    latest = F.unix_millis("msg_time") + F.lit(int(tolerance_ms))
    return F.coalesce((F.col("timestamp") > latest) | timestamp_of("timestamp").isNull(), F.lit(False))


def start_ahead_table(events: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep events dated ahead under ``folder/ahead``, to follow up the clocks of their labs."""
    return (
        events.writeStream.format("parquet")
        .option("path", f"{folder}/ahead")
        .option("checkpointLocation", f"{folder}/ahead_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_stream_production_watermarked(
    spark: SparkSession,
    messages: DataFrame,
    folder: str,
    lateness_ms: int = 30 * MS_PER_MINUTE,
    tolerance_ms: int = 10 * MS_PER_MINUTE,
) -> DataFrame:
    """Production per lab and bucket, each bucket emitted once its lateness allowance has passed.

    Events whose time is behind the watermark (latest event time seen minus
    the allowance) are dropped; buckets still open when the stream is caught
    up are not emitted yet.  An event dated more than ``tolerance_ms`` after its arrival
    would move the watermark and close buckets early; such events go to ``folder/ahead`` instead
    (a redelivered one as often as it arrives).
    """
    files = Files(spark)
    decoded = decode_raw_events(
        messages.select(*MESSAGE_ID, "msg_time", utf8_text("value").alias("text")), "text", [*MESSAGE_ID, "msg_time"]
    ).where("valid").select(*MESSAGE_ID, "msg_time", F.col("lab_id").alias("lab"), "timestamp")
    ahead = start_ahead_table(decoded.where(dated_ahead(tolerance_ms)), folder)
    events = (
        first_deliveries(decoded.where(~dated_ahead(tolerance_ms)))
        .select("lab", timestamp_of("timestamp").alias("event_time"))
        .withWatermark("event_time", f"{int(lateness_ms)} milliseconds")
    )
    counts = events.groupBy(F.window("event_time", BUCKET), "lab").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "lab", "count"
    )

    def write(df: DataFrame, epoch_id: int) -> None:
        if is_complete(df, files, f"{folder}/batches/{int(epoch_id)}.json"):
            return
        df.write.mode("overwrite").parquet(f"{folder}/closed/batch_id={int(epoch_id)}")
        files.write_json(f"{folder}/batches/{int(epoch_id)}.json", {"epoch": int(epoch_id), "query": stream_id(df)})

    start_stream(
        counts.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
    ).awaitTermination()
    ahead.awaitTermination()
    if not files.exists(f"{folder}/closed"):
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, lab string, count bigint")
    return spark.read.parquet(f"{folder}/closed").drop("batch_id")


def run_stream_production_share(
    spark: SparkSession, messages: DataFrame, folder: str, threshold: float = SHARE_THRESHOLD
) -> DataFrame:
    """Live per-lab raw-event counts; return the current shares with small labs folded."""
    counts = raw_event_times(messages).groupBy("lab").agg(F.count(F.lit(1)).alias("count"))
    start_update_view(counts, folder, ["lab"]).awaitTermination()
    return fold_small_shares(current_view(spark, folder, ["lab"], "lab string, count bigint"), threshold)


def run_stream_lab_leaderboard(spark: SparkSession, messages: DataFrame, folder: str, n: int = 11) -> DataFrame:
    """Live per (stored index, lab) job counts; return the current top ``n`` labs per index."""
    jobs = distinct_jobs(messages)
    counts = jobs.groupBy(F.col("index").alias("n_index"), F.col("lab_id").alias("lab")).agg(
        F.count(F.lit(1)).alias("count")
    )
    start_update_view(counts, folder, ["n_index", "lab"]).awaitTermination()
    view = current_view(spark, folder, ["n_index", "lab"], "n_index string, lab string, count bigint")
    return ranked_within(view, "n_index", n)
