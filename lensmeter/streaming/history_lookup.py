"""Look up every incoming job in the published batch view.

The view is read as stored; its history is not decoded again.  Each micro-batch of distinct valid jobs is joined with it on the whole
key, and jobs of a kind that their lab has never made also go to an alert table.  The view version is fixed when the stream starts;
a service restarts the stream from its checkpoint to take up a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lensmeter.operators.views import POWER_KEY
from lensmeter.plans.layers import LayerStore
from lensmeter.sources.jobs import power_keys
from lensmeter.sources.tables import MESSAGE_ID
from lensmeter.storage import Files
from lensmeter.streaming.etl import read_batches
from lensmeter.streaming.redeliveries import start_stream
from lensmeter.streaming.replays import is_complete, stream_id
from lensmeter.streaming.speed_layer import distinct_valid_jobs

LOOKUP_SCHEMA = "topic string, partition int, offset bigint, meridian double, n_index string, lab string, history_count bigint"


def start_history_lookup(store: LayerStore, messages: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the lookup; ``lookups`` and ``alerts`` are kept by micro-batch under ``folder``."""
    view = store.snapshot("power").withColumnRenamed("count", "history_count")
    files = Files(messages.sparkSession)

    def write(df: DataFrame, epoch_id: int) -> None:
        b = int(epoch_id)
        if is_complete(df, files, f"{folder}/batches/{b}.json"):
            return
        found = df.join(view, POWER_KEY, "left").withColumn("history_count", F.coalesce("history_count", F.lit(0)))
        lookups = f"{folder}/lookups/batch_id={b}"
        found.select(*MESSAGE_ID, *POWER_KEY, "history_count").write.mode("overwrite").parquet(lookups)
        alerts = df.sparkSession.read.parquet(lookups).where("history_count = 0")
        alerts.write.mode("overwrite").parquet(f"{folder}/alerts/batch_id={b}")
        files.write_json(f"{folder}/batches/{b}.json", {"epoch": b, "query": stream_id(df)})

    return start_stream(
        power_keys(distinct_valid_jobs(messages), MESSAGE_ID)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
    )


def lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Every job with the number of history jobs of its kind and lab."""
    return read_batches(spark, folder, "lookups", LOOKUP_SCHEMA)


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The jobs of a kind that their lab has never made."""
    return read_batches(spark, folder, "alerts", LOOKUP_SCHEMA)
