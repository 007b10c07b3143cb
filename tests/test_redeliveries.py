"""Messages are let through once, with one bit a message in state, whatever the order and number of copies."""
import random
import time

import pytest

from lensmeter.streaming.redeliveries import first_deliveries, start_stream

SCHEMA = "topic string, partition int, offset bigint, text string"


def deliver(spark, folder, batches, block_messages):
    """Run the micro-batches one after the other, with a restart before each; return the rows let through and the state."""
    state = None
    for number, batch in enumerate(batches):
        spark.createDataFrame(batch, SCHEMA).coalesce(2).write.mode("append").parquet(f"{folder}/in")
        time.sleep(0.1)
        stream = first_deliveries(spark.readStream.schema(SCHEMA).parquet(f"{folder}/in"), block_messages)
        query = start_stream(
            stream.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/state").trigger(availableNow=True)
        )
        query.awaitTermination()
        state = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    return sorted(map(tuple, spark.read.parquet(f"{folder}/out").collect())), state


def test_copies_are_dropped_across_batches_and_restarts(spark, scratch):
    made = random.Random(2)
    messages = [("t", p, offset, f"{p}-{offset}") for p in range(2) for offset in range(40) if offset % 11 != 5]
    copies = [made.choice(messages) for _ in range(60)] + [messages[0]] * 30
    arrivals = messages + copies
    made.shuffle(arrivals)
    batches = [arrivals[:50], arrivals[50:90], arrivals[90:]]
    found, state = deliver(spark, scratch, batches, 16)
    assert found == sorted(messages)
    # Three blocks for each partition, whether open or full.
    assert state == 6


def test_a_full_block_still_knows_its_messages(spark, scratch):
    block = [("t", 0, offset, str(offset)) for offset in range(8)]
    found, state = deliver(spark, scratch, [block, [block[3], block[7], ("t", 0, 8, "8")], [block[0], ("u", 0, 0, "0")]], 8)
    assert found == sorted([*block, ("t", 0, 8, "8"), ("u", 0, 0, "0")]) and state == 3


def test_the_setting_of_the_session_comes_back(spark):
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")

    class Writer:
        def start(self):
            assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
            raise ValueError("not started")

    with pytest.raises(ValueError):
        start_stream(Writer())
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
