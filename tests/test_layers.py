"""Compaction, refresh, speed layer, restarts and the served total."""
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lensmeter.operators.views import power_counts
from lensmeter.plans import layers
from lensmeter.plans.count_store import CountStore
from lensmeter.plans.layers import LayerStore
from lensmeter.sources import jobs as job_sources
from lensmeter.streaming import speed_layer
from lensmeter.streaming.stream_jobs import run_with_stops

from tables import ENVELOPE, job_line, messages, rows, write_tables

HIST = [("20260101_000000", job_line(1, "A", 1.0, 0.0, "1.5")), ("20260101_000000", "not json")]
STAGED = [(b, f"part-0000{f}", n, job_line(1000 * b + 10 * f + n, "A" if n % 2 else "B", 2.0, -0.5, "1.53"))
          for b in (1, 2) for f in range(3) for n in range(2)] + [(2, "part-00002", 2, "{truncated")]


def base_store(spark, scratch):
    root = write_tables(spark, scratch + "/tables", master=HIST, staged=STAGED)
    return root, LayerStore(spark, scratch + "/system", base_history=f"{root}/master_lines.parquet",
                            base_staging=f"{root}/staged_lines.parquet")


def test_compaction_moves_every_part_file_once(spark, scratch):
    _, store = base_store(spark, scratch)
    # A folder left by a compaction that crashed before its commit must be ignored.
    spark.createDataFrame([("left over",)], "line string").write.parquet(f"{store.history_dir}/_tmp-crashed")
    label = layers.compact(store)
    assert label and label != "20260101_000000"
    assert layers.compact(store) is None
    got = rows(store.history_lines(), "segment", "line")
    assert len(got) == len(HIST) + len(STAGED)
    assert sorted(line for seg, line in got if seg == label) == sorted(s[3] for s in STAGED)
    assert store.absorbed() == set() and rows(store.absorbed_base(), "batch_id") == [(1,), (2,)]


def test_refresh_publishes_snapshot_and_is_repeatable(spark, scratch):
    _, store = base_store(spark, scratch)
    first = rows(layers.refresh(store), "meridian", "n_index", "lab", "count")
    second = rows(layers.refresh(store), "meridian", "n_index", "lab", "count")
    assert first == second
    assert sum(r[3] for r in first) == 1 + 12
    assert store.current()["version"] == 2
    assert store.current()["covered_through"] is None and store.current()["base_covered_through"] == 2


def copied_tables(spark, root, folder):
    """Copies the history and the staging area of ``root`` beside the topic in ``folder``."""
    for name in ("master_lines", "staged_lines"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def write_message_files(spark, folder, parts):
    for i, part in enumerate(parts):
        spark.createDataFrame(part, ENVELOPE).coalesce(1).write.parquet(f"{folder}/part={i}")
        time.sleep(1.1)


def test_speed_layer_survives_stops_and_redeliveries(spark, scratch):
    root, store = base_store(spark, scratch)
    values = [job_line(5000 + i, "L%d" % (i % 3), 0.25 * i, -0.25, "1.6") for i in range(12)] + ["[]"]
    msgs = messages("jobs", values, repeat={1, 5})
    # The copy of offset 5 arrives two files later than the original.
    parts = [msgs[0:5], msgs[5:10], msgs[10:] + [msgs[6]]]
    folder = scratch + "/topic"
    write_message_files(spark, folder, parts)
    layers.refresh(store)

    def start(on_progress):
        stream = spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", 1).parquet(folder)
        stream = stream.select("topic", "partition", "offset", "key", "value", "msg_time")
        return speed_layer.start_speed_layer(store, stream, on_progress=on_progress)

    restarts = run_with_stops(start, ("staged", "power", "complete", "staged"))
    assert restarts == 4
    expected = power_counts(job_sources.valid_jobs(
        spark.createDataFrame([(v,) for v in values], "line string"), "line"))
    cols = ("meridian", "n_index", "lab", "count")
    assert rows(speed_layer.speed_counts(store, "power"), *cols) == rows(expected, *cols)
    staged = speed_layer.staged_jobs(store)
    assert staged.count() == 12 and staged.select("topic", "partition", "offset").distinct().count() == 12
    # The served total counts each job once before and after the batch layer absorbs the stream.
    before = rows(layers.serve_total(store), "meridian", "n_index", "lab", "count")
    incremental = rows(layers.refresh(store, incremental=True), "meridian", "n_index", "lab", "count")
    assert incremental == rows(layers.refresh(store), "meridian", "n_index", "lab", "count")
    after = layers.serve_total(store)
    assert rows(after, "meridian", "n_index", "lab", "count") == before
    assert after.agg(F.sum("speed_count")).first()[0] == 0
    assert sum(r[3] for r in before) == 12 + 13


def test_a_repeated_batch_leaves_completed_outputs_alone(spark, scratch):
    root, store = base_store(spark, scratch)
    folder = scratch + "/topic"
    write_message_files(spark, folder, [messages("jobs", [job_line(5000 + i, "L", 1.0, 0.0, "1.5") for i in range(6)])])
    stream = spark.readStream.schema(ENVELOPE).parquet(folder)
    speed_layer.start_speed_layer(store, stream).awaitTermination()
    batch = store.completed_batches()[-1]
    jobs = speed_layer.staged_jobs(store).drop("batch_id")

    def fail(batch_id, step):
        raise AssertionError("a completed batch was written again")

    offset = speed_layer.batch_offset(store)
    speed_layer.batch_writer(store, offset, fail)(jobs.limit(0), batch - offset)
    speed_layer.batch_writer(store, offset, fail)(jobs, batch - offset)
    assert speed_layer.staged_jobs(store).count() == 6
    total = sum(r["count"] for r in layers.refresh(store).collect())
    assert total == sum(r["count"] for r in layers.serve_total(store).collect()) >= 6


def test_upsert_applies_a_delta_once(spark, scratch):
    keys = ["meridian", "n_index", "lab"]
    schema = "meridian double, n_index string, lab string, count bigint"
    store = CountStore(spark, scratch, keys)
    store.publish(spark.createDataFrame([(2.5, "1.5", "Nord", 7), (4.25, "1.6", "Nord", 3)], schema), "v")
    delta = spark.createDataFrame([(2.5, "1.5", "Nord", 4)], schema)
    assert store.apply(delta, "d1") is True
    assert store.apply(delta, "d1") is False
    assert rows(store.read(), "meridian", "count") == [(2.5, 11), (4.25, 3)]
    empty = CountStore(spark, scratch + "/empty", keys)
    empty.publish(spark.createDataFrame([], schema), "v")
    empty.apply(delta, "d1")
    assert rows(empty.read(), "meridian", "count") == [(2.5, 4)]


def test_served_total_is_published_in_versions(spark, scratch):
    _, store = base_store(spark, scratch)
    assert layers.served(store).count() == 0
    layers.refresh(store)
    assert layers.publish_served(store) == 1
    first = rows(layers.served(store), "meridian", "n_index", "lab", "count")
    assert sum(r[3] for r in first) == 13
    assert layers.publish_served(store) == 2
    assert rows(layers.served(store), "meridian", "n_index", "lab", "count") == first


def test_history_as_json_lines_text(spark, scratch):
    folder = scratch + "/history_text"
    for label, lines in (("20260101_000000", HIST[:1]), ("20260101_020000_r", HIST)):
        spark.createDataFrame([(x[1],) for x in lines], "value string").coalesce(2).write.text(
            f"{folder}/segment={label}")
    store = LayerStore(spark, scratch + "/system", base_history=folder, base_history_format="text")
    got = rows(store.history_lines(), "segment", "line")
    assert len(got) == 3 and sum(1 for g in got if g[0] == "20260101_020000_r") == 2
    assert sum(r[3] for r in rows(layers.refresh(store), "meridian", "n_index", "lab", "count")) == 2


def test_versions_skip_folders_left_by_a_crash(spark, scratch):
    _, store = base_store(spark, scratch)
    layers.refresh(store)
    # A refresh that died after writing version 2's data but before publishing it.
    spark.createDataFrame([(9.0, "9", "stale", 99)], "meridian double, n_index string, lab string, count bigint") \
        .write.parquet(f"{store.views_dir}/power/v=2")
    assert store.current()["version"] == 1
    again = rows(layers.refresh(store), "lab", "count")
    assert store.current()["version"] == 3 and ("stale", 99) not in again
    keys = ["meridian", "n_index", "lab"]
    counts = CountStore(spark, scratch + "/cs", keys)
    counts.publish(spark.createDataFrame([(1.0, "1.5", "A", 1)], "meridian double, n_index string, lab string, count bigint"), "v")
    spark.createDataFrame([(1.0, "1.5", "A", 50)], "meridian double, n_index string, lab string, count bigint") \
        .write.parquet(scratch + "/cs/v=2")
    counts.apply(spark.createDataFrame([(1.0, "1.5", "A", 2)], "meridian double, n_index string, lab string, count bigint"), "d")
    assert rows(counts.read(), "lab", "count") == [("A", 3)]


def test_consolidating_segments_keeps_counts_exact(spark, scratch):
    _, store = base_store(spark, scratch)
    layers.compact(store, through_batch=1)
    expected = rows(layers.refresh(store), "meridian", "n_index", "lab", "count")  # compacts batch 2 too
    before = store.segments()
    assert len(before) == 2
    merged = layers.consolidate_segments(store)
    assert merged and store.segments() == [merged]
    assert store.originals(merged, store.manifests()) == set(before)
    assert store.history_lines().count() == len(HIST) + len(STAGED)
    assert rows(layers.refresh(store, incremental=True), "meridian", "n_index", "lab", "count") == expected
    assert rows(layers.refresh(store), "meridian", "n_index", "lab", "count") == expected
    assert layers.consolidate_segments(store) is None
    assert store.absorbed() == set() and rows(store.absorbed_base(), "batch_id") == [(1,), (2,)]


def test_a_small_delta_leaves_most_files_alone(spark, scratch):
    schema = "lab string, count bigint"
    counts = CountStore(spark, scratch, ["lab"], buckets=16)
    counts.publish(spark.createDataFrame([(f"L{i}", i) for i in range(200)], schema), "v")
    before = counts.view.pointer()
    counts.apply(spark.createDataFrame([("L7", 5), ("new", 1)], schema), "d")
    after = counts.view.pointer()
    changed = [b for b, v in after["parts"].items() if before["parts"].get(b) != v]
    assert len(before["parts"]) == 16 and 1 <= len(changed) <= 2
    expected = {**{f"L{i}": i for i in range(200)}, "L7": 12, "new": 1}
    assert dict(rows(counts.read(), "lab", "count")) == expected
    assert len(rows(counts.view.read(before), "lab")) == 200  # a reader of the version before sees it whole
    assert counts.view.unused(keep=2) == []
    gone = counts.view.unused(keep=1)
    assert len(gone) == len(changed) and all(counts.view.files.remove_own(path) for path in gone)
    assert dict(rows(counts.read(), "lab", "count")) == expected


def test_compaction_takes_waiting_batches_only(spark, scratch):
    _, store = base_store(spark, scratch)
    layers.compact(store, through_batch=1)
    assert rows(store.waiting_base_batches(), "batch_id") == [(2,)]
    layers.compact(store)
    assert rows(store.waiting_base_batches(), "batch_id") == [] and layers.compact(store) is None
    assert store.history_lines().count() == len(HIST) + len(STAGED)


def test_tasks_can_share_a_file_of_a_segment(spark, scratch):
    # Made-up lines: only their size counts here.
    staged = spark.range(60_000).selectExpr("id % 3 AS batch_id", "concat(sha2(string(id), 512), sha2(string(-id), 512)) AS line")
    staged.write.parquet(scratch + "/staged_lines.parquet")
    store = LayerStore(spark, scratch + "/system", base_staging=scratch + "/staged_lines.parquet")
    folder = f"{store.history_dir}/segment={layers.compact(store)}"
    files = [n for n in store.files.children(folder) if n.endswith(".parquet")]
    assert len(files) == 1 and pq.ParquetFile(f"{folder}/{files[0]}").num_row_groups >= 3
    assert store.history_lines().count() == 60_000
