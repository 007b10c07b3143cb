"""Stoppages of labs, whatever the order in which events arrive."""
import datetime as dt
import json
import time

from lensmeter.functions.times import MS_PER_MINUTE
from lensmeter.streaming import stoppages

from tables import ENVELOPE, T0, rows

START = int(T0.timestamp() * 1000)


def message(offset, arrived, lab=None, made=None, text=None):
    """A made-up raw message; ``arrived`` and ``made`` are minutes after the start."""
    value = text or json.dumps({"timestamp": START + made * MS_PER_MINUTE, "lab_id": lab})
    return ("raw", 0, offset, None, bytearray(value.encode()), T0 + dt.timedelta(minutes=arrived))


def arrive(spark, folder, part):
    """Let ``part`` arrive and return the log afterwards, in minutes after the start."""
    spark.createDataFrame(part, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
    time.sleep(0.1)
    for query in stoppages.start_stoppage_log(spark.readStream.schema(ENVELOPE).parquet(f"{folder}/topic"), f"{folder}/log"):
        query.awaitTermination()
    minutes = lambda ms: None if ms is None else (ms - START) / MS_PER_MINUTE
    return [(lab, minutes(a), minutes(b)) for lab, a, b in rows(stoppages.stoppages(spark, f"{folder}/log"), "lab", "stopped_at", "resumed_at")]


def test_stoppages_open_close_and_are_corrected(spark, scratch):
    first = [message(0, 0, "A", 0), message(1, 31, "B", 31), message(2, 31, "A", 900)]  # the last one has a wrong clock
    assert arrive(spark, scratch, first) == [("A", 0, None)]
    # B falls silent: text that is no event moves the clock on.  A resumes.
    assert arrive(spark, scratch, [message(3, 80, "A", 80), message(4, 90, text="{cut"), first[1]]) == [("A", 0, 80), ("B", 31, None)]
    # Late events shorten one stoppage and split the other.
    late = [message(5, 91, "A", 25), message(6, 91, "B", 61), message(7, 91, "A", -5)]
    assert arrive(spark, scratch, late) == [("A", 25, 80)]
    ahead = spark.read.parquet(f"{scratch}/log/ahead")
    assert rows(ahead, "offset", "lab") == [(2, "A")]


def test_gaps_at_the_limit_and_at_the_ends_of_time(spark):
    quiet, top = 10, 2**63 - 1
    # Made-up times: exactly 10 apart, 11 apart, below zero, and as far apart as a long allows.
    times = {"even": [0, 10, 20], "odd": [0, 11], "below": [-21, -10, -1, 9], "far": [-top, top]}
    events = spark.createDataFrame(
        [(lab, t, T0) for lab, ts in times.items() for t in ts], "lab string, timestamp bigint, msg_time timestamp"
    )
    found = stoppages.stoppages_between(stoppages.active_slots(events, quiet), quiet).where("resumed_at is not null")
    assert rows(found, "lab", "stopped_at", "resumed_at") == [("below", -21, -10), ("far", -top, top), ("odd", 0, 11)]
