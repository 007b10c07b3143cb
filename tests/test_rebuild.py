"""The rebuilt history: replays dropped line by line, older records recovered, the rest set aside."""
import json

from lensmeter.plans import rebuild

from tables import job_line, rows


def older(time="2026-01-05T11:00:47.562Z", lab="Old", index=1.6, **changes):
    return json.dumps({"timestamp": time, "labid": lab, "prescription": {"sph": -3, "cyl": 0.5, "axis": 6, "Add": 1.25, **changes}, "index": index})


def test_every_line_is_kept_dropped_or_set_aside(spark, scratch):
    job = job_line(7, "A", 1.0, -0.5, "1.5", axis=1.5, add="x")
    lines = [
        ("s", job), ("s", job), ("s_r", job), ("s_r", job + " "),  # a replay, and a line that only looks like one
        ("t_r", job),  # no original
        ("u", older()), ("u", older(index=2)), ("u", older().replace("1.6", "1.670")), ("u", older(index=100.0)),
        ("v", older(time="2026-02-30T11:00:47.562Z")), ("v", older(time="2026-01-05 11:00:47")), ("v", older(index="1.6")),
        ("v", older(sph=None)), ("v", older().replace("labid", "lab_id")), ("v", "{cut"), ("v", ""), ("v", "[]"), ("v", older() + "x"),
    ]
    folder = scratch + "/history"
    rebuild.rebuild_history(spark.createDataFrame(lines, "segment string, line string"), folder)
    jobs = rebuild.rebuilt_part(spark, folder, set_aside=False)
    assert rows(jobs.where("lab_id = 'A'"), "segment", "timestamp", "index", "sph", "cyl", "axis", "add") == [
        ("s", 7, "1.5", 1.0, -0.5, None, None), ("s", 7, "1.5", 1.0, -0.5, None, None),
        ("s_r", 7, "1.5", 1.0, -0.5, None, None), ("t_r", 7, "1.5", 1.0, -0.5, None, None)]
    time = 1767610847562
    assert rows(jobs.where("lab_id = 'Old'"), "segment", "index", "timestamp", "sph", "cyl", "axis", "add") == [
        ("u", index, time, -3.0, 0.5, 6, 1.25) for index in ("1.6", "1.67", "100", "2")]
    aside = rebuild.rebuilt_part(spark, folder, set_aside=True)
    assert rows(aside, "segment", "line") == sorted(x for x in lines if x[0] == "v")
    assert jobs.count() + aside.count() + 1 == len(lines)
