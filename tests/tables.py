"""Build small stored tables for tests."""
import datetime as dt
import json

ENVELOPE = "topic string, partition int, offset bigint, key binary, value binary, msg_time timestamp"
T0 = dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc)


def job_line(ts, lab, sph, cyl, index, axis=90, add=1.0):
    return json.dumps({"timestamp": ts, "lab_id": lab, "prescription": {"sph": sph, "cyl": cyl, "axis": axis,
                                                                        "add": add}, "index": index})


def raw_line(ts, lab, sph=1.0, cyl=-0.5, axis=10, add=0.0):
    return json.dumps({"timestamp": ts, "lab_id": lab, "sph": sph, "cyl": cyl, "axis": axis, "add": add})


def messages(topic, values, start_offset=0, partition=0, repeat=()):
    """Message rows; offsets listed in ``repeat`` are delivered twice."""
    rows = []
    for i, v in enumerate(values):
        off = start_offset + i
        row = (topic, partition, off, None, bytearray(v.encode("utf-8")), T0 + dt.timedelta(seconds=off))
        rows.append(row)
        if off in repeat:
            rows.append(row)
    return rows


def write_tables(spark, root, master=(), staged=(), job_messages=(), raw_messages=()):
    spark.createDataFrame(list(master), "segment string, line string").write.parquet(f"{root}/master_lines.parquet")
    staged_rows = [(b, f, n, line, T0) for b, f, n, line in staged]
    spark.createDataFrame(staged_rows, "batch_id bigint, file_name string, line_no int, line string, staged_at timestamp"
                          ).write.parquet(f"{root}/staged_lines.parquet")
    spark.createDataFrame(list(job_messages), ENVELOPE).write.parquet(f"{root}/job_messages.parquet")
    spark.createDataFrame(list(raw_messages), ENVELOPE).write.parquet(f"{root}/raw_messages.parquet")
    return root


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
