"""Physical plans: built-in expressions only, pushed-down filters, pruned columns."""
import os

import pytest

from lensmeter.operators import audits, merges, monitoring, views

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    views.power_distribution, views.lab_leaderboard, views.sorted_power_view, merges.serving_merge_full,
    monitoring.production_series, monitoring.production_share, audits.job_line_rejects,
    audits.approx_power_quantiles, audits.lab_name_variants,
])
def test_no_python_in_plans(spark, data_dir, query):
    p = plan(query(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in p for node in PYTHON_NODES)


def test_batch_bound_reaches_the_scan(spark, data_dir, scratch):
    p = plan(audits.read_staged_batches(spark, os.path.join(data_dir, "sf0.001"), 3))
    assert "PushedFilters: [IsNotNull(batch_id), LessThanOrEqual(batch_id,3)]" in p
    # A staging area laid out in batch_id= folders is pruned by folder.
    staged = spark.read.parquet(os.path.join(data_dir, "sf0.001", "staged_lines.parquet"))
    staged.write.partitionBy("batch_id").parquet(scratch + "/staged_lines.parquet")
    p = plan(audits.read_staged_batches(spark, scratch, 3))
    assert "PartitionFilters: [isnotnull(batch_id" in p and "(batch_id" in p


def test_cutover_bound_reaches_the_scan(spark, data_dir):
    p = plan(merges.speed_view_cutover(spark, os.path.join(data_dir, "sf0.001")))
    assert "GreaterThanOrEqual(msg_time,2026-02-03" in p


def test_index_by_power_groups_once(spark, data_dir):
    df = views.index_by_power(spark, os.path.join(data_dir, "sf0.001"))
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert logical.count("Aggregate [") == 2  # the counts, and the distinct messages below them


def test_history_scan_reads_only_needed_columns(spark, data_dir):
    p = plan(views.power_distribution(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<line:string>" in p
    p = plan(monitoring.production_share(spark, os.path.join(data_dir, "sf0.001")))
    assert "key:binary" not in p
