"""Production series, shares, alerts, metric lines and JSON round trips on built rows."""
import datetime as dt
import json

from lensmeter.operators import messages as msg_ops
from lensmeter.operators import monitoring

from tables import messages, raw_line, rows, write_tables

NOW = dt.datetime(2026, 2, 4, tzinfo=dt.timezone.utc)
NOW_MS = int(NOW.timestamp() * 1000)
MIN = 60_000


def test_series_has_null_gaps_and_edges(spark, scratch):
    values = [raw_line(NOW_MS - 120 * MIN, "A"),          # first bucket, exactly on its start
              raw_line(NOW_MS - 60 * MIN, "A"),           # on an edge: the later bucket
              raw_line(NOW_MS - 60 * MIN - 1, "B"),       # one millisecond before that edge
              raw_line(NOW_MS, "C"),                      # at now: outside the range
              raw_line(NOW_MS - 121 * MIN, "D"),          # before the range
              raw_line(NOW_MS - 5 * MIN, "A")]
    root = write_tables(spark, scratch, raw_messages=messages("raw", values, repeat={0}))
    got = rows(monitoring.production_series(spark, root, NOW), "bucket_start", "lab", "count")
    assert len(got) == 12 * 2  # 12 buckets x labs A and B
    cells = {(b.replace(tzinfo=None), lab): c for b, lab, c in got}
    start = NOW.replace(tzinfo=None) - dt.timedelta(hours=2)
    assert cells[(start, "A")] == 1
    assert cells[(start + dt.timedelta(minutes=60), "A")] == 1
    assert cells[(start + dt.timedelta(minutes=50), "B")] == 1
    assert cells[(start + dt.timedelta(minutes=110), "A")] == 1
    assert cells[(start + dt.timedelta(minutes=10), "A")] is None
    assert sum(c for c in cells.values() if c) == 4


def test_share_fold_at_threshold(spark, scratch):
    values = [raw_line(i, "Big") for i in range(17)] + [raw_line(100, "Small")] + [raw_line(101, "Others")] + [
        raw_line(102, "Tiny")]
    root = write_tables(spark, scratch, raw_messages=messages("raw", values))
    got = {r.lab: (r["count"], r.share) for r in monitoring.production_share(spark, root).collect()}
    # Small is exactly 5 % and folds; a lab really named Others joins the fold.
    assert set(got) == {"Big", "Others"}
    assert got["Others"][0] == 3 and abs(got["Others"][1] - 0.15) < 1e-12
    assert abs(sum(s for _, s in got.values()) - 1.0) < 1e-12
    assert monitoring.production_share(spark, root, start=10_000).count() == 0


def test_silent_labs(spark, scratch):
    values = [raw_line(NOW_MS - 300 * MIN, "Quiet"), raw_line(NOW_MS - 31 * MIN, "Quiet"),
              raw_line(NOW_MS - 10 * MIN, "Busy"), raw_line(NOW_MS - 25 * 60 * MIN, "Old"),
              raw_line(NOW_MS + MIN, "Quiet")]
    root = write_tables(spark, scratch, raw_messages=messages("raw", values))
    got = rows(monitoring.silent_lab_alerts(spark, root, NOW), "lab", "events_24h")
    assert got == [("Quiet", 2)]


def test_metric_line_golden_and_escaping(spark):
    df = spark.createDataFrame(
        [("Nord", "1.74", 1771000003250), ("O'Neil Labs, S.A.", "1.5", -1), ("a=b", "0", 0)],
        "lab_id string, index string, timestamp bigint")
    got = [r.line for r in df.select(msg_ops.metric_line().alias("line")).collect()]
    assert got[0] == "total_production,lab_id=Nord,index=1.74 value=1 1771000003250000000"
    assert got[1] == "total_production,lab_id=O'Neil\\ Labs\\,\\ S.A.,index=1.5 value=1 -1000000"
    assert got[2] == "total_production,lab_id=a\\=b,index=0 value=1 0"


def test_encode_decode_round_trip(spark, scratch):
    # Made-up jobs for the test.
    values = [json.dumps({"timestamp": 5, "lab_id": "Ünï \"q\" ,x", "index": "1.6",
                          "prescription": {"sph": 2, "cyl": -0.0, "axis": None, "add": 1.25}}),
              json.dumps({"index": "1.5", "prescription": {"add": 0, "cyl": 0.25, "sph": -1.75, "axis": 7},
                          "lab_id": "L", "timestamp": 1770000000000})]
    root = write_tables(spark, scratch, job_messages=messages("jobs", values, repeat={1}))
    decoded = msg_ops.decode_job_messages(spark, root)
    encoded = msg_ops.encode_job_json(spark, root).collect()
    assert len(encoded) == 2
    again = write_tables(spark, scratch + "/again", job_messages=messages("jobs", [r.line for r in sorted(
        encoded, key=lambda r: r.offset)]))
    cols = ["timestamp", "lab_id", "index", "sph", "cyl", "axis", "add"]
    assert rows(msg_ops.decode_job_messages(spark, again), *cols) == rows(decoded, *cols)


def test_metric_escaping_matches_python(spark):
    import re

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    @settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.tuples(st.text(alphabet=st.sampled_from(list("ab ,=\\\"'é_\t")), max_size=10),
                              st.integers(-(2**40), 2**41)), min_size=50, max_size=50))
    def check(pairs):
        df = spark.createDataFrame([(lab, "1.6", ts) for lab, ts in pairs], "lab_id string, index string, timestamp bigint")
        got = [r.line for r in df.select(msg_ops.metric_line().alias("line")).collect()]
        escaped = [re.sub(r"([,= ])", lambda m: "\\" + m.group(1), lab) for lab, _ in pairs]
        want = [f"total_production,lab_id={e},index=1.6 value=1 {ts * 1_000_000}" for e, (_, ts) in zip(escaped, pairs)]
        assert got == want

    check()
