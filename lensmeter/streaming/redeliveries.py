"""Each message of a topic once, with state that follows open blocks of offsets, not messages.

A topic partition numbers its messages in order.  The numbers are cut into blocks of fixed size, and each block keeps one
bit a message in Spark's state store: set once the message has been let through.  When every bit of a
block is set, the bits are replaced by a single mark.  A copy is recognised however late it comes,
also after a restart from the checkpoint, and a busy partition is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor, StreamingQuery
from pyspark.sql.types import StructType

BLOCK_MESSAGES = 8192
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_stream(writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream with its state in RocksDB, which offset blocks need; the session's own setting comes back afterwards."""
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        if before is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, before)


def first_deliveries(messages: DataFrame, block_messages: int = BLOCK_MESSAGES) -> DataFrame:
    """The rows of a message stream whose ``topic, partition, offset`` has not come before.

    Start the stream with :func:`start_stream`.
    """
    columns = messages.columns
    schema: StructType = messages.schema

    class OffsetBlocks(StatefulProcessor):
        def init(self, handle) -> None:
            # An empty value is the mark of a full block.
            self.seen = handle.getValueState("seen", "bits binary")

        def handleInputRows(self, key, rows, timer_values) -> Iterator:
            import numpy as np

            held = bytes(self.seen.get()[0]) if self.seen.exists() else bytes(block_messages // 8)
            if not held:
                return
            seen = np.unpackbits(np.frombuffer(held, np.uint8)).astype(bool)
            before = seen.sum()
            for frame in rows:
                place = frame["offset"].to_numpy() % block_messages
                new = ~frame["offset"].duplicated().to_numpy() & ~seen[place]
                seen[place] = True
                if new.any():
                    yield frame.loc[new, columns]
            if seen.all():
                self.seen.update((b"",))
            elif seen.sum() > before:
                self.seen.update((np.packbits(seen).tobytes(),))

        def close(self) -> None:
            pass

    block = F.floor(F.col("offset") / F.lit(block_messages)).alias("offset_block")
    return (
        messages.select("*", block)
        .groupBy("topic", "partition", "offset_block")
        .transformWithStateInPandas(OffsetBlocks(), schema, "Append", "None")
    )
