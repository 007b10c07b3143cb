"""Quarantine with strict mode, metric-line delivery in chunks, exports read back."""
import pytest

from lensmeter.operators import audits
from lensmeter.plans.exports import DocumentCollection, RejectsFound, export_metric_lines, replace_table, write_quarantine

from tables import job_line, rows, write_tables


def test_quarantine_and_strict_mode(spark, scratch):
    lines = [("s", job_line(1, "A", 1.0, 0.0, "1.5")), ("s", "{broken"), ("t", '{"timestamp": 1}')]
    root = write_tables(spark, scratch + "/t", master=lines)
    rejects = audits.job_line_rejects(spark, root)
    got = rows(write_quarantine(rejects, scratch + "/q"), "source", "position", "line", "reason")
    assert got == [("master_lines", "s", "{broken", "unparsable"), ("master_lines", "t", '{"timestamp": 1}', "invalid")]
    with pytest.raises(RejectsFound):
        write_quarantine(rejects, scratch + "/q2", strict=True)
    clean = write_tables(spark, scratch + "/clean", master=lines[:1])
    assert write_quarantine(audits.job_line_rejects(spark, clean), scratch + "/q3", strict=True).count() == 0


def test_metric_lines_sent_in_chunks(spark, scratch):
    received = spark.sparkContext.accumulator(0)
    chunks = spark.sparkContext.accumulator(0)

    def sender(chunk):
        received.add(len(chunk))
        chunks.add(1)
        assert len(chunk) <= 3

    lines = spark.createDataFrame([(f"line {i}",) for i in range(10)], "line string").coalesce(1)
    back = export_metric_lines(lines, scratch + "/m", sender, chunk_size=3)
    assert sorted(r.line for r in back.collect()) == sorted(f"line {i}" for i in range(10))
    assert received.value == 10 and chunks.value == 4


def test_table_and_documents_are_replaced_whole(spark, scratch):
    schema = "meridian double, index string, lab string, count bigint"
    first = spark.createDataFrame([(1.0, "1.5", "Lab ü", 3), (2.0, "1.5", "B", 1)], schema)
    second = spark.createDataFrame([(1.0, "1.5", "Lab ü", 4)], schema)
    replace_table(spark, first, "test_view", scratch + "/table")
    assert rows(replace_table(spark, second, "test_view", scratch + "/table"), "lab", "count") == [("Lab ü", 4)]
    docs = DocumentCollection(spark, scratch + "/docs")
    docs.replace(first)
    docs.replace(second)
    assert rows(docs.read(), "lab", "count") == [("Lab ü", 4)]
