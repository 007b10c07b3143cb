"""The speed layer: stream job messages into staged batches and count deltas.

Each micro-batch of distinct valid job messages is written three ways under
its batch id -- JSON-lines staging files for the batch layer, power count
deltas and index count deltas -- and a completion marker is written last.
A replayed micro-batch (after a crash, or a restart from the checkpoint)
overwrites its own folders, so it never adds to the counts; an empty
micro-batch writes nothing.

Redelivered messages are dropped however late they come, also after a restart
(:mod:`lensmeter.streaming.redeliveries`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lensmeter.functions.job_text import utf8_text, valid_jobs
from lensmeter.operators.views import INDEX_KEY, POWER_KEY, index_counts, power_counts
from lensmeter.plans.layers import LayerStore
from lensmeter.sources.tables import MESSAGE_ID
from lensmeter.streaming.redeliveries import first_deliveries, start_stream
from lensmeter.streaming.replays import is_complete, stream_id

STAGED_JOB_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp bigint, lab_id string, index string, "
    "prescription struct<sph double, cyl double, axis int, add double>"
)
STAGED_ROWS_SCHEMA = (
    "topic string, partition int, offset bigint, batch_id bigint, timestamp bigint, lab_id string, "
    "index string, sph double, cyl double, axis int, add double"
)
SPEED_CHECKPOINT = "speed_layer"


def distinct_valid_jobs(messages: DataFrame) -> DataFrame:
    """Valid jobs of a message stream, each message id once (see :func:`first_deliveries`)."""
    texts = messages.select(*MESSAGE_ID, "msg_time", utf8_text("value").alias("text"))
    return first_deliveries(valid_jobs(texts, "text", [*MESSAGE_ID, "msg_time"]))


def staged_line(jobs: DataFrame) -> F.Column:
    """JSON line of a staged job: the job JSON plus its message id."""
    return F.to_json(
        F.struct(
            *MESSAGE_ID,
            F.col("timestamp"),
            F.col("lab_id"),
            F.struct("sph", "cyl", "axis", "add").alias("prescription"),
            F.col("index"),
        )
    )


def batch_offset(store: LayerStore) -> int:
    """First batch id of this system's micro-batches, fixed at the first start.

    It lies above every batch id of the base staging table, so the two
    kinds of staged batches never share an id.
    """
    cfg = store.files.read_json(f"{store.root}/system.json")
    if cfg is None:
        last = store.last_base_batch()
        cfg = {"batch_offset": 0 if last is None else int(last) + 1}
        store.files.write_json(f"{store.root}/system.json", cfg)
    return int(cfg["batch_offset"])


def batch_writer(store: LayerStore, offset: int, on_progress: Callable[[int, str], None] | None = None):
    """The ``foreachBatch`` function of the speed layer.

    ``on_progress(batch_id, step)`` is called after each output is written
    (steps ``staged``, ``power``, ``index``, ``complete``); raising from it
    stops the stream at that point, leaving the batch to be redone.
    """

    def note(batch_id: int, step: str) -> None:
        if on_progress is not None:
            on_progress(batch_id, step)

    def write(df: DataFrame, epoch_id: int) -> None:
        b = offset + int(epoch_id)
        if is_complete(df, store.files, store.marker(b)):
            return
        df.persist()
        try:
            if df.isEmpty():
                return
            staged, power, index = (f"{d}/batch_id={b}" for d in (store.staging_dir, store.delta_dir("power"), store.delta_dir("index")))
            df.select(staged_line(df).alias("value")).write.mode("overwrite").text(staged)
            store.files.note_own(staged)
            note(b, "staged")
            power_counts(df).write.mode("overwrite").parquet(power)
            store.files.note_own(power)
            note(b, "power")
            index_counts(df).write.mode("overwrite").parquet(index)
            store.files.note_own(index)
            note(b, "index")
            store.mark_complete(b, {"epoch": int(epoch_id), "query": stream_id(df)})
            note(b, "complete")
        finally:
            df.unpersist()

    return write


def start_speed_layer(
    store: LayerStore,
    messages: DataFrame,
    trigger: dict | None = None,
    on_progress: Callable[[int, str], None] | None = None,
) -> StreamingQuery:
    """Start the speed layer over a message stream; checkpoint and outputs share ``store.root``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available now, then stop; a running service uses
    ``{"processingTime": "120 seconds"}``).
    """
    offset = batch_offset(store)
    return start_stream(
        distinct_valid_jobs(messages)
        .writeStream.foreachBatch(batch_writer(store, offset, on_progress))
        .option("checkpointLocation", store.checkpoint_dir(SPEED_CHECKPOINT))
        .trigger(**(trigger or {"availableNow": True}))
    )


def staged_jobs(store: LayerStore) -> DataFrame:
    """Staged rows of completed micro-batches still in storage, read back as typed jobs with ``batch_id``."""
    present = set(store.files.children(store.staging_dir))
    done = [b for b in store.completed_batches() if f"batch_id={b}" in present]
    if not done:
        return store.spark.createDataFrame([], STAGED_ROWS_SCHEMA)
    paths = [f"{store.staging_dir}/batch_id={b}" for b in done]
    df = store.spark.read.schema(STAGED_JOB_SCHEMA).option("basePath", store.staging_dir).json(paths)
    return df.select(
        *MESSAGE_ID,
        F.col("batch_id").cast("bigint"),
        "timestamp",
        "lab_id",
        "index",
        F.col("prescription.sph").alias("sph"),
        F.col("prescription.cyl").alias("cyl"),
        F.col("prescription.axis").alias("axis"),
        F.col("prescription.add").alias("add"),
    )


def speed_counts(store: LayerStore, view: str = "power", after_batch: int | None = None) -> DataFrame:
    """Running counts of the speed layer: the deltas of completed batches, summed."""
    keys = POWER_KEY if view == "power" else INDEX_KEY
    return store.deltas(view, after_batch).groupBy(*keys).agg(F.sum("count").cast("bigint").alias("count"))
