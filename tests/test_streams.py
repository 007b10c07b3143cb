"""Streams equal their batch counterparts whatever the micro-batch split."""
import json
import time

from pyspark.sql import functions as F

from lensmeter.operators import monitoring
from lensmeter.streaming import etl, live_views

from tables import ENVELOPE, job_line, messages, raw_line, rows, write_tables

HOUR = 3_600_000
BASE = 1770000000000 - 1770000000000 % 600_000


def message_files(spark, folder, parts):
    for i, part in enumerate(parts):
        spark.createDataFrame(part, ENVELOPE).coalesce(1).write.parquet(f"{folder}/part={i}")
        time.sleep(1.1)
    stream = spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", 1).parquet(folder)
    return stream.select("topic", "partition", "offset", "key", "value", "msg_time")


def raw_values():
    # Made-up raw events; the last three are invalid in different ways.
    good = [raw_line(BASE + i * 7 * 60_000, "Lab %d" % (i % 3), 0.5 * i, -0.25) for i in range(10)]
    return good + ['{"timestamp": 1, "lab_id": "X", "sph": "1", "cyl": 0}', "[1, 2]", "{cut"]


def test_raw_event_etl_matches_batch_enrichment(spark, scratch):
    msgs = messages("raw", raw_values(), repeat={2, 11})
    stream = message_files(spark, scratch + "/topic", [msgs[:5], msgs[5:], [msgs[3]]])
    folder = scratch + "/etl"
    etl.start_raw_event_etl(stream, folder).awaitTermination()
    root = write_tables(spark, scratch + "/tables", raw_messages=msgs)
    cols = ["topic", "partition", "offset", "timestamp", "lab_id", "sph", "cyl", "meridian", "index"]
    assert rows(etl.enriched_jobs(spark, folder), *cols) == rows(monitoring.enrich_raw_events(spark, root), *cols)
    quarantine = rows(etl.quarantined(spark, folder), "offset", "reason")
    assert quarantine == [(10, "invalid"), (11, "unparsable"), (12, "unparsable")]
    published = [json.loads(r.value) for r in spark.read.text(folder + "/job_topic").collect()]
    assert len(published) == 10 and all(set(p) == {"timestamp", "lab_id", "prescription", "index"} for p in published)
    metrics = spark.read.text(folder + "/metrics").collect()
    assert len(metrics) == 10 and all(r.value.startswith("total_production,lab_id=Lab\\ ") for r in metrics)


def test_lab_metric_lines_need_a_time_and_a_lab_only(spark, scratch):
    # Made-up raw events: no prescription, one of the wrong type, no lab, and text that is cut off.
    values = ['{"timestamp": 5, "lab_id": "A, B"}', '{"timestamp": 6, "lab_id": "C", "sph": "x", "cyl": null}',
              '{"timestamp": 7}', '{"timestamp": 8, "lab_id": "D"']
    msgs = messages("raw", values, repeat={0})
    stream = message_files(spark, scratch + "/topic", [msgs[:1], msgs[1:], msgs[:1]])
    etl.start_lab_metric_lines(stream, scratch + "/lines").awaitTermination()
    assert rows(etl.lab_metric_lines(spark, scratch + "/lines"), "offset", "line") == [
        (0, "total_production,lab_id=A\\,\\ B value=1 5000000"), (1, "total_production,lab_id=C value=1 6000000")]


def test_events_of_unusable_times_still_count(spark, scratch):
    msgs = messages("raw", [raw_line(BASE, "A"), raw_line(BASE * 1_000_000, "A"), raw_line(BASE * 1_000_000, "A")])
    stream = message_files(spark, scratch + "/topic", [msgs[:2], msgs[2:]])
    got = live_views.run_stream_production(spark, stream, scratch + "/p").collect()
    assert {r.window_start and r.window_start.timestamp() * 1000: r["count"] for r in got} == {BASE: 1, None: 2}


def test_live_views_match_batch(spark, scratch):
    msgs = messages("raw", raw_values(), repeat={0, 4})
    root = write_tables(spark, scratch + "/tables", raw_messages=msgs)
    parts = [msgs[:4], msgs[4:9], msgs[9:] + [msgs[0]]]
    prod = live_views.run_stream_production(spark, message_files(spark, scratch + "/t1", parts), scratch + "/p")
    events = monitoring.enrich_raw_events(spark, root)
    expected = events.groupBy(F.window(F.timestamp_millis("timestamp"), "10 minutes").start.alias("w"),
                              F.col("lab_id").alias("lab")).count()
    assert rows(prod, "window_start", "lab", "count") == rows(expected, "w", "lab", "count")
    share = live_views.run_stream_production_share(spark, message_files(spark, scratch + "/t2", parts), scratch + "/s")
    assert rows(share, "lab", "count", "share") == rows(monitoring.production_share(spark, root), "lab", "count", "share")


def test_watermark_drops_late_events(spark, scratch):
    # All dated before their arrival.
    first = BASE - 72 * HOUR
    values = [raw_line(first, "A"), raw_line(first + 3 * HOUR, "A"), raw_line(first + 3 * HOUR + 60_000, "A"),
              raw_line(first + 60_000, "A"), raw_line(first + 6 * HOUR, "A")]
    msgs = messages("raw", values)
    parts = [msgs[:2], msgs[2:3], msgs[3:4], msgs[4:]]
    closed = live_views.run_stream_production_watermarked(
        spark, message_files(spark, scratch + "/t", parts), scratch + "/w", HOUR)
    got = {r.window_start.timestamp() * 1000: r["count"] for r in closed.collect()}
    # The event one minute into the first bucket arrives after the watermark passed it: dropped.
    assert got[first] == 1 and got[first + 3 * HOUR] == 2 and first + 6 * HOUR not in got


def test_events_dated_ahead_close_no_buckets(spark, scratch):
    arrival = 1770076800000  # msg_time of offset 0
    year = 366 * 24 * HOUR
    values = [raw_line(arrival, "A"), raw_line(arrival + year, "B"), raw_line(arrival, "A"), raw_line(arrival - 1, "A"), raw_line(1 << 62, "C")]
    msgs = messages("raw", values)
    stream = message_files(spark, scratch + "/t", [msgs[:2], msgs[2:3], msgs[3:]])
    closed = live_views.run_stream_production_watermarked(spark, stream, scratch + "/w")
    # Nothing is old enough to be closed: the event of next year did not move the watermark.
    assert closed.count() == 0
    assert rows(spark.read.parquet(scratch + "/w/ahead"), "offset", "lab") == [(1, "B"), (4, "C")]


def test_stream_leaderboard_matches_batch(spark, scratch):
    values = [job_line(BASE + i, "L%d" % (i % 4), 1.0, 0.0, "1.5" if i % 2 else "1.6") for i in range(9)]
    msgs = messages("jobs", values, repeat={1})
    stream = message_files(spark, scratch + "/t", [msgs[:5], msgs[5:]])
    got = live_views.run_stream_lab_leaderboard(spark, stream, scratch + "/l", n=2)
    assert rows(got, "n_index", "rank", "lab", "count") == [
        ("1.5", 1, "L3", 2), ("1.5", 2, "L1", 2), ("1.6", 1, "L0", 3), ("1.6", 2, "L2", 2)]


def test_consolidated_view_equals_update_log(spark, scratch):
    values = [raw_line(BASE + i * 60_000, "Lab %d" % (i % 2)) for i in range(6)]
    msgs = messages("raw", values)
    stream = message_files(spark, scratch + "/t", [msgs[i:i + 1] for i in range(6)])
    counts = live_views.raw_event_times(stream).groupBy("lab").agg(F.count(F.lit(1)).alias("count"))
    live_views.start_update_view(counts, scratch + "/v", ["lab"], consolidate_every=4).awaitTermination()
    got = live_views.current_view(spark, scratch + "/v", ["lab"], "lab string, count bigint")
    assert rows(got, "lab", "count") == [("Lab 0", 3), ("Lab 1", 3)]
    assert spark.read.parquet(scratch + "/v/base/through=3").count() == 2
