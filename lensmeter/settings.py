"""Session settings for running the jobs on a cluster.

The jobs leave physical planning to Catalyst and adaptive execution; these
settings size that machinery for the data volume.  Shuffles here mostly
follow a map-side partial aggregation and are small; the large ones are the
folding of redelivered messages, the duplicate-line report and compaction.
Adaptive execution coalesces small shuffle partitions to the advisory size
and splits skewed ones, so the partition count only needs to be large
enough for the biggest shuffle.
"""

from __future__ import annotations

import math

GIB = 1024**3


def cluster_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Recommended session settings for jobs reading about ``input_bytes`` on ``cores`` executor cores."""
    partitions = max(2 * cores, math.ceil(input_bytes / GIB))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def kafka_stream_options(bootstrap_servers: str, topic: str, max_offsets_per_trigger: int = 5_000_000) -> dict:
    """Options for reading a topic from the earliest offset with bounded micro-batches."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": str(int(max_offsets_per_trigger)),
    }
