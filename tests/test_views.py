"""Count views, rankings, lookups and merges on small built tables."""
from lensmeter.operators import audits, merges, views
from lensmeter.operators.merges import merge_counts

from tables import job_line, messages, rows, write_tables

# Made-up jobs for the test; the last value is the strongest meridian.
SAMPLE = [
    (1771000001000, "Lab Ost", -3.5, -0.5, 10, 0.0, "1.6", 4.0),
    (1771000002000, "Lab Ost", 6.0, -0.25, 95, 1.0, "1.67", 6.0),
    (1771000003000, "Lente Sur", -8.0, -1.0, 170, 2.0, "1.74", 9.0),
    (1771000004000, "Nord", 3.5, 0.5, 5, 0.75, "1.6", 4.0),
    (1771000005000, "Nord", -5.5, -1.0, 45, 1.5, "1.67", 6.5),
    (1771000006000, "Œil", 0.5, -1.0, 120, 0.25, "1.5", 0.5),
    (1771000007000, "Lente Sur", 1.0, -0.5, 60, 3.0, "1.5", 1.0),
]


def sample_lines():
    return [job_line(ts, lab, sph, cyl, idx, axis, add) for ts, lab, sph, cyl, axis, add, idx, _ in SAMPLE]


def test_sample_jobs_counted_twice(spark, scratch):
    lines = sample_lines()
    master = [("s1", x) for x in lines] + [("s1_r", x) for x in lines] + [("s2", "{broken"), ("s2", "")]
    root = write_tables(spark, scratch, master=master)
    got = rows(views.power_distribution(spark, root), "meridian", "n_index", "lab", "count")
    assert got == sorted((m, idx, lab, 2) for _, lab, _, _, _, _, idx, m in SAMPLE)
    assert rows(views.index_distribution(spark, root), "count") == [(2,)] * 7
    assert audits.index_audit(spark, root).count() == 0


def test_index_law_and_variants(spark, scratch):
    lines = [job_line(1, "Lab A", 1.0, 0.0, "1.5"), job_line(2, "lab a ", 1.0, 0.0, "1.5"),
             job_line(3, "LAB A", 3.0, 0.0, "1.60"), job_line(4, "Other", 3.0, 0.0, "1.6")]
    root = write_tables(spark, scratch, master=[("s", x) for x in lines])
    idx = rows(views.index_distribution(spark, root), "n_index", "lab", "count")
    assert ("1.60", "LAB A", 1) in idx and ("1.6", "Other", 1) in idx
    var = rows(audits.lab_name_variants(spark, root), "lab_key", "lab", "jobs")
    assert var == [("lab a", "LAB A", 1), ("lab a", "Lab A", 1), ("lab a", "lab a ", 1)]
    audit = rows(audits.index_audit(spark, root), "lab", "n_index", "derived_index", "count")
    assert audit == [("LAB A", "1.60", "1.6", 1)]


def test_leaderboard_order_and_ties(spark):
    # Made-up counts for the test.
    data = [("1.5", "Nord", 31), ("1.5", "Lente Sur", 17), ("1.5", "Œil", 16), ("1.5", "Lab Ost", 6),
            ("1.5", "West", 2), ("1.6", "B", 5), ("1.6", "A", 5), ("1.6", "C", 1)]
    view = spark.createDataFrame(data, "n_index string, lab string, count bigint")
    got = rows(views.ranked_within(view, "n_index", 11), "n_index", "rank", "lab", "count")
    assert got[:5] == [("1.5", 1, "Nord", 31), ("1.5", 2, "Lente Sur", 17), ("1.5", 3, "Œil", 16),
                       ("1.5", 4, "Lab Ost", 6), ("1.5", 5, "West", 2)]
    assert got[5:] == [("1.6", 1, "B", 5), ("1.6", 2, "A", 5), ("1.6", 3, "C", 1)]
    assert len(rows(views.ranked_within(view, "n_index", 3), "rank")) == 6


def test_rank_with_ties_and_top_k(spark):
    view = spark.createDataFrame([(1.0, "1.5", "a", 5), (2.0, "1.5", "b", 5), (3.0, "1.5", "c", 3),
                                  (4.0, "1.5", "d", 1)], "meridian double, n_index string, lab string, count bigint")
    got = rows(views.with_count_rank(view), "lab", "rank")
    assert got == [("a", 1), ("b", 1), ("c", 3), ("d", 4)]
    assert sorted(r["count"] for r in views.top_k(view, 3).collect()) == [3, 5, 5]


def test_merge_counts(spark):
    schema = "k string, count bigint"
    batch = spark.createDataFrame([("a", 3), ("b", 2)], schema)
    speed = spark.createDataFrame([("b", 1), ("c", 4)], schema)
    left = rows(merge_counts(batch, speed, ["k"], "left"), "k", "batch_count", "speed_count", "count")
    full = rows(merge_counts(batch, speed, ["k"], "full"), "k", "batch_count", "speed_count", "count")
    assert left == [("a", 3, 0, 3), ("b", 2, 1, 3)]
    assert full == left + [("c", 0, 4, 4)]
    empty = spark.createDataFrame([], schema)
    assert rows(merge_counts(empty, speed, ["k"], "full"), "k", "count") == [("b", 1), ("c", 4)]
    assert rows(merge_counts(batch, empty, ["k"], "full"), "k", "count") == [("a", 3), ("b", 2)]


def test_all_layers_and_cutover_law(spark, scratch):
    hist = [("s", job_line(100, "A", 1.0, 0.0, "1.5")), ("s", job_line(100, "A", 1.0, 0.0, "1.5"))]
    staged = [(1, "part-00000", 0, job_line(200, "A", 1.0, 0.0, "1.5")),
              (1, "part-00001", 0, job_line(300, "B", 2.0, 0.0, "1.53"))]
    msgs = messages("jobs", [job_line(400, "A", 1.0, 0.0, "1.5"), job_line(500, "C", 1.0, 0.0, "1.5"), "[1]"],
                    repeat={0, 2})
    root = write_tables(spark, scratch, master=hist, staged=staged, job_messages=msgs)
    totals = None
    for c in (0, 150, 250, 450, 10_000):
        full = rows(merges.serving_merge_full(spark, root, c), "meridian", "n_index", "lab", "count")
        totals = totals or full
        assert full == totals
        left = merges.serving_merge_left(spark, root, c)
        assert all(r.batch_count > 0 for r in left.collect())
    assert sum(r[3] for r in totals) == 6
    idx = rows(merges.serving_index_total(spark, root), "n_index", "lab", "batch_count", "speed_count", "count")
    assert idx == [("1.5", "A", 3, 1, 4), ("1.5", "C", 0, 1, 1), ("1.53", "B", 1, 0, 1)]


def test_replayed_segments_count_once(spark, scratch):
    lines = [job_line(1, "A", 1.0, 0.0, "1.5"), job_line(2, "A", 1.0, 0.0, "1.5")]
    master = ([("20260101_000000", x) for x in lines] + [("20260101_000000_r", x) for x in lines]
              + [("20260102_000000_r", lines[0])])  # a replay label without its original stays
    root = write_tables(spark, scratch, master=master)
    assert rows(views.replayed_segments(spark, root), "segment") == [("20260101_000000_r",)]
    assert rows(views.power_distribution_without_replays(spark, root), "lab", "count") == [("A", 3)]
    assert rows(views.power_distribution(spark, root), "lab", "count") == [("A", 5)]


def test_speed_cutovers_keep_only_uncovered_messages(spark, scratch):
    import datetime as dt

    from tables import T0

    values = [job_line(10 + i, "A" if i < 3 else "B", 1.0, 0.0, "1.5") for i in range(5)]
    root = write_tables(spark, scratch, job_messages=messages("jobs", values, repeat={3}))
    cut = T0 + dt.timedelta(seconds=2)  # messages at offsets 0 and 1 arrived before the cutover
    assert rows(merges.speed_index_cutover(spark, root, cut), "n_index", "lab", "count") == [("1.5", "A", 1), ("1.5", "B", 2)]
    assert rows(merges.speed_view_cutover(spark, root, cut), "lab", "count") == [("A", 1), ("B", 2)]
