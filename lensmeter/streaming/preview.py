"""A console preview of each micro-batch of the job stream.

A sampling operator: each micro-batch shows its first ``rows`` decoded jobs,
as delivered (no de-duplication state is kept for a preview), on the
console, like a ``console`` sink with ``numRows``.  The shown rows are also
kept under the run folder, keyed by batch id, so the preview can be
inspected afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.storage import Files
from lensmeter.functions.job_text import utf8_text, valid_jobs
from lensmeter.sources.tables import MESSAGE_ID

PREVIEW_COLUMNS = ["topic", "partition", "offset", "msg_time", "timestamp", "lab_id", "index", "sph", "cyl"]
PREVIEW_SCHEMA = (
    "topic string, partition int, offset bigint, msg_time timestamp, timestamp bigint, lab_id string, "
    "index string, sph double, cyl double, batch_id bigint"
)


def run_preview(spark: SparkSession, messages: DataFrame, folder: str, rows: int = 10) -> DataFrame:
    """Preview ``rows`` jobs of each micro-batch until the stream is caught up; return them."""

    def show(df: DataFrame, epoch_id: int) -> None:
        sample = df.select(*PREVIEW_COLUMNS).limit(int(rows))
        sample.show(int(rows), truncate=False)
        sample.write.mode("overwrite").parquet(f"{folder}/shown/batch_id={int(epoch_id)}")

    jobs = valid_jobs(
        messages.select(*MESSAGE_ID, "msg_time", utf8_text("value").alias("text")), "text", [*MESSAGE_ID, "msg_time"]
    )
    query = (
        jobs
        .writeStream.foreachBatch(show)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not Files(spark).exists(f"{folder}/shown"):
        return spark.createDataFrame([], PREVIEW_SCHEMA)
    return spark.read.parquet(f"{folder}/shown").withColumn("batch_id", F.col("batch_id").cast("bigint"))
