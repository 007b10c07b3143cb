"""Decoding and validation of job and raw-event JSON text."""
from pyspark.sql import functions as F

from lensmeter.functions.job_text import decode_jobs, decode_raw_events

# Made-up job lines for the test; lab names are invented.
GOOD = '{"timestamp": 1700000000000, "lab_id": "Acme Lens", "prescription": {"sph": 1.25, "cyl": -0.5, "axis": 90, "add": 2}, "index": "1.53"}'
CASES = [
    ("good", GOOD, True, False),
    ("int sph", '{"timestamp": 1, "lab_id": "A", "prescription": {"sph": 2, "cyl": -1}, "index": "1.6"}', True, False),
    ("extra keys", '{"timestamp": 1, "lab_id": "A", "x": [1, 2], "prescription": {"sph": 1, "cyl": 0, "q": 1}, "index": "1.6"}', True, False),
    ("sph as text", '{"timestamp": 1, "lab_id": "A", "prescription": {"sph": "1.5", "cyl": 0}, "index": "1.6"}', False, False),
    ("missing cyl", '{"timestamp": 1, "lab_id": "A", "prescription": {"sph": 1.5}, "index": "1.6"}', False, False),
    ("null lab", '{"timestamp": 1, "lab_id": null, "prescription": {"sph": 1.5, "cyl": 0}, "index": "1.6"}', False, False),
    ("numeric lab", '{"timestamp": 1, "lab_id": 7, "prescription": {"sph": 1.5, "cyl": 0}, "index": "1.6"}', False, False),
    ("numeric index", '{"timestamp": 1, "lab_id": "A", "prescription": {"sph": 1.5, "cyl": 0}, "index": 1.6}', False, False),
    ("missing index", '{"timestamp": 1, "lab_id": "A", "prescription": {"sph": 1.5, "cyl": 0}}', False, False),
    ("fraction time", '{"timestamp": 1.0, "lab_id": "A", "prescription": {"sph": 1.5, "cyl": 0}, "index": "1.6"}', False, False),
    ("exponent time", '{"timestamp": 1e3, "lab_id": "A", "prescription": {"sph": 1.5, "cyl": 0}, "index": "1.6"}', False, False),
    ("text time", '{"timestamp": "2026-01-01T00:00:00.000Z", "labid": "A", "prescription": {"sph": 1.5, "cyl": 0, "Add": 1}, "index": 1.5}', False, False),
    ("upper key", '{"Timestamp": 1, "lab_id": "A", "prescription": {"sph": 1.5, "cyl": 0}, "index": "1.6"}', False, False),
    ("null prescription", '{"timestamp": 1, "lab_id": "A", "prescription": null, "index": "1.6"}', False, False),
    ("prescription array", '{"timestamp": 1, "lab_id": "A", "prescription": [1.5, 0], "index": "1.6"}', False, False),
    ("boolean sph", '{"timestamp": 1, "lab_id": "A", "prescription": {"sph": true, "cyl": 0}, "index": "1.6"}', False, False),
    ("empty object", "{}", False, False),
    ("truncated", '{"timestamp": 1, "lab_id": "A", "presc', False, True),
    ("blank", "", False, True),
    ("spaces", "   ", False, True),
    ("array", '[1, "A"]', False, True),
    ("bare string", '"text"', False, True),
    ("json null", "null", False, True),
    ("trailing text", GOOD + " x", False, True),
    ("trailing spaces", GOOD + " \t\r\n", True, False),
    ("leading spaces", "  " + GOOD, True, False),
]


def test_job_validity_and_reasons(spark):
    df = spark.createDataFrame([(n, t) for n, t, _, _ in CASES], "name string, line string")
    got = {r.name: (r.valid, r.unparsable) for r in decode_jobs(df, "line", ["name"]).collect()}
    for name, _, valid, unparsable in CASES:
        assert got[name] == (valid, unparsable), name


def test_typed_values(spark):
    lines = [
        (1, GOOD),
        (2, '{"timestamp": -5, "lab_id": "Ünïcode, \\"quoted\\" lab ", "prescription": {"sph": -0.0, "cyl": -0.0, "axis": 5.0, "add": "1"}, "index": "1.60"}'),
    ]
    df = spark.createDataFrame(lines, "id int, line string")
    rows = {r.id: r for r in decode_jobs(df, "line", ["id"]).collect()}
    r = rows[1]
    assert (r.timestamp, r.lab_id, r["index"], r.sph, r.cyl, r.axis, r["add"]) == (
        1700000000000, "Acme Lens", "1.53", 1.25, -0.5, 90, 2.0)
    r = rows[2]
    assert r.valid and r.timestamp == -5 and r.lab_id == 'Ünïcode, "quoted" lab ' and r["index"] == "1.60"
    assert r.sph == 0.0 and r.cyl == 0.0
    assert r.axis is None  # 5.0 is not an integer
    assert r["add"] is None  # "1" is text, not a number


def test_raw_events(spark):
    lines = [
        (1, '{"timestamp": 10, "lab_id": "A", "sph": 1, "cyl": -0.25, "axis": 3, "add": 0.5, "data": "' + "x" * 5000 + '"}'),
        (2, '{"timestamp": 10, "lab_id": "A", "sph": 1, "cyl": null}'),
        (3, '{"timestamp": 10, "sph": 1, "cyl": 1}'),
        (4, '[10, "A"]'),
        (5, '{"timestamp": 10, "lab_id": "A", "sph": 1, "cyl": 1}'),
    ]
    df = spark.createDataFrame(lines, "id int, text string")
    got = {r.id: r for r in decode_raw_events(df, "text", ["id"]).collect()}
    assert got[1].valid and got[1].axis == 3 and got[1]["add"] == 0.5
    assert not got[2].valid and not got[2].unparsable
    assert not got[3].valid
    assert not got[4].valid and got[4].unparsable
    assert got[5].valid and got[5].axis is None and got[5]["add"] is None


def test_utf8_replacement(spark):
    from lensmeter.functions.job_text import utf8_text

    df = spark.createDataFrame([(bytearray(b"A\xffB\xe2\x82"),)], "b binary")
    assert df.select(utf8_text("b").alias("t")).first().t == "A�B�"


def test_parse_runs_once_and_no_python(spark):
    df = spark.createDataFrame([(GOOD,)], "line string")
    from lensmeter.functions.job_text import valid_jobs

    plan = valid_jobs(df, "line").groupBy("lab_id").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert F is not None


def test_only_a_single_json_object_is_accepted(spark):
    # Made-up broken lines for the test.
    from lensmeter.functions.job_text import decode_jobs

    good = '{"timestamp": 1, "lab_id": "L", "index": "1.5", "prescription": {"sph": 1, "cyl": 0, "axis": 0, "add": 0}}'
    bad = [good + good, good + "}", good + " x}", good.replace('"', "'"), good.replace('"sph": 1', '"sph": NaN'), good + "," + good]
    df = spark.createDataFrame([(i, x) for i, x in enumerate([good, good + " \n", *bad])], "i int, line string")
    assert sorted(r.i for r in decode_jobs(df, "line", ["i"]).where("valid").collect()) == [0, 1]


def test_timestamps_beyond_the_calendar_give_no_date(spark):
    from lensmeter.functions.times import bucket_start, utc_day

    df = spark.createDataFrame([(1770000000000,), (1770000000000000000,), (-(2**63),)], "ms bigint")
    found = df.select(bucket_start("ms", 600_000).isNull(), utc_day("ms").isNull()).collect()
    assert [tuple(r) for r in found] == [(False, False), (True, True), (True, True)]
