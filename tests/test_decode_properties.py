"""The decoder agrees with a plain-Python statement of the validity rules on generated lines."""
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lensmeter.functions.job_text import decode_jobs, decode_raw_events

INT64 = st.integers(min_value=-(2**63), max_value=2**63 - 1)
NUMBERS = st.one_of(st.integers(min_value=-10**6, max_value=10**6), st.floats(allow_nan=False, allow_infinity=False,
                                                                            min_value=-1e6, max_value=1e6))
SCALARS = st.one_of(st.none(), st.booleans(), NUMBERS, INT64, st.text(max_size=8))
VALUES = st.one_of(SCALARS, st.lists(SCALARS, max_size=2), st.dictionaries(st.text(max_size=3), SCALARS, max_size=2))


def maybe(key_names, value):
    return st.dictionaries(st.sampled_from(key_names), value, max_size=len(key_names))


FIELDS = ["timestamp", "lab_id", "index", "prescription", "prescription.sph", "prescription.cyl",
          "prescription.axis", "prescription.add"]


@st.composite
def job_object(draw):
    """A valid job, then zero to two mutations: drop, retype or rename a field, or add keys."""
    o = {"timestamp": draw(INT64), "lab_id": draw(st.text(max_size=8)), "index": draw(st.text(max_size=4)),
         "prescription": {"sph": draw(NUMBERS), "cyl": draw(NUMBERS),
                          "axis": draw(st.one_of(st.integers(-(2**40), 2**40), SCALARS)),
                          "add": draw(st.one_of(NUMBERS, SCALARS))}}
    for _ in range(draw(st.integers(0, 2))):
        field = draw(st.sampled_from(FIELDS))
        holder, key = (o.get("prescription"), field.split(".")[1]) if "." in field else (o, field)
        if not isinstance(holder, dict):
            continue
        kind = draw(st.sampled_from(["drop", "retype", "rename", "extra"]))
        if kind == "drop":
            holder.pop(key, None)
        elif kind == "retype":
            holder[key] = draw(VALUES)
        elif kind == "rename" and key in holder:
            holder[key.capitalize() if key.islower() else key.lower()] = holder.pop(key)
        else:
            holder[draw(st.text(min_size=1, max_size=4))] = draw(VALUES)
    return o


@st.composite
def raw_object(draw):
    o = {"timestamp": draw(INT64), "lab_id": draw(st.text(max_size=8)), "sph": draw(NUMBERS),
         "cyl": draw(NUMBERS), "axis": draw(st.one_of(st.integers(-100, 400), SCALARS)),
         "add": draw(st.one_of(NUMBERS, SCALARS)), "data": draw(st.text(max_size=30))}
    for _ in range(draw(st.integers(0, 2))):
        key = draw(st.sampled_from(list(o)))
        kind = draw(st.sampled_from(["drop", "retype", "rename"]))
        if kind == "drop":
            o.pop(key, None)
        elif kind == "retype":
            o[key] = draw(VALUES)
        elif key in o:
            o[key.upper()] = o.pop(key)
    return o


JOB = job_object()
RAW = raw_object()


def line(obj_strategy):
    as_text = obj_strategy.map(lambda o: json.dumps(o, ensure_ascii=False))
    truncated = st.tuples(as_text, st.integers(min_value=1, max_value=30)).map(lambda t: t[0][: max(0, len(t[0]) - t[1])])
    other = st.one_of(st.just(""), st.just("  "), VALUES.map(json.dumps),
                      st.tuples(as_text, st.sampled_from([" x", "]", " \n", "\t"])).map("".join))
    return st.one_of(as_text, as_text, as_text, as_text, truncated, other)


def is_int(v):
    return type(v) is int and -(2**63) <= v < 2**63


def is_num(v):
    return type(v) in (int, float)


def python_job(text):
    try:
        o = json.loads(text)
    except ValueError:
        return (False, True)
    if not isinstance(o, dict):
        return (False, True)
    p = o.get("prescription")
    ok = (is_int(o.get("timestamp")) and isinstance(o.get("lab_id"), str) and isinstance(o.get("index"), str)
          and isinstance(p, dict) and is_num(p.get("sph")) and is_num(p.get("cyl")))
    return (ok, False)


def python_raw(text):
    try:
        o = json.loads(text)
    except ValueError:
        return (False, True)
    if not isinstance(o, dict):
        return (False, True)
    ok = (is_int(o.get("timestamp")) and isinstance(o.get("lab_id"), str) and is_num(o.get("sph"))
          and is_num(o.get("cyl")))
    return (ok, False)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line(JOB), min_size=150, max_size=150))
def test_job_validity_matches_python(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    got = {r.i: r for r in decode_jobs(df, "line", ["i"]).collect()}
    for i, text in enumerate(lines):
        r = got[i]
        assert (r.valid, r.unparsable) == python_job(text), text
        if r.valid:
            o = json.loads(text)
            p = o["prescription"]
            assert (r.timestamp, r.lab_id, r["index"]) == (o["timestamp"], o["lab_id"], o["index"])
            assert abs(r.sph - p["sph"]) < 1e-9 and abs(r.cyl - p["cyl"]) < 1e-9
            axis = p.get("axis")
            assert r.axis == (axis if type(axis) is int and -(2**31) <= axis < 2**31 else None)
            add = p.get("add")
            assert (r["add"] is None) == (not is_num(add))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line(RAW), min_size=150, max_size=150))
def test_raw_validity_matches_python(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "i int, text string")
    got = {r.i: (r.valid, r.unparsable) for r in decode_raw_events(df, "text", ["i"]).collect()}
    for i, text in enumerate(lines):
        assert got[i] == python_raw(text), text
