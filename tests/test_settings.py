"""Cluster settings scale with the input."""
from lensmeter.settings import cluster_settings, kafka_stream_options


def test_partitions_scale_with_input():
    small = cluster_settings(10 * 1024**2, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = cluster_settings(100 * 1024**4, cores=8000)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024)
    mid = cluster_settings(5 * 1024**4, cores=800)
    assert mid["spark.sql.shuffle.partitions"] == str(5 * 1024)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_kafka_options_bound_micro_batches():
    opts = kafka_stream_options("broker:9092", "job_json_data", 1000)
    assert opts["startingOffsets"] == "earliest" and opts["maxOffsetsPerTrigger"] == "1000"
