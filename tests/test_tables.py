"""Laws that hold on the stored test tables, and sketch accuracy against brute force."""
import os

import pytest
from pyspark.sql import functions as F

from lensmeter.operators import audits, merges, monitoring, views
from lensmeter.sources import jobs as job_sources


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def total(df, col="count"):
    return df.agg(F.sum(col)).first()[0] or 0


def test_view_laws(spark, root):
    valid = job_sources.history_jobs(spark, root).count()
    power = views.power_distribution(spark, root)
    assert total(power) == valid
    by_index = power.groupBy("n_index", "lab").agg(F.sum("count").alias("count"))
    assert sorted(by_index.collect()) == sorted(views.index_distribution(spark, root).collect())
    mix = views.lab_index_mix(spark, root).groupBy("lab").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in mix.collect())


def test_rejects_plus_valid_is_everything(spark, root):
    rejects = audits.job_line_rejects(spark, root).groupBy("source").count()
    rates = {r.source: r for r in audits.reject_rate_by_source(spark, root).collect()}
    for r in rejects.collect():
        assert rates[r.source].rejected == r["count"]
    lines = spark.read.parquet(f"{root}/master_lines.parquet").count()
    assert rates["master_lines"].lines == lines
    assert rates["master_lines"].lines - rates["master_lines"].rejected == job_sources.history_jobs(spark, root).count()


def test_merge_laws(spark, root):
    full = merges.serving_merge_full(spark, root)
    left = merges.serving_merge_left(spark, root)
    assert sorted(left.collect()) == sorted(full.where("batch_count > 0").collect())
    later = merges.serving_merge_full(spark, root, 1769990400000 + 86_400_000)
    key = ["meridian", "n_index", "lab"]
    assert sorted(full.select(*key, "count").collect()) == sorted(later.select(*key, "count").collect())
    assert total(full) == total(views.index_by_power(spark, root))


def test_quantiles_within_rank_error(spark, root):
    q = {r.lab: r for r in audits.approx_power_quantiles(spark, root).collect()}
    exact = job_sources.history_jobs(spark, root).select(
        F.col("lab_id").alias("lab"), F.greatest(F.abs("sph"), F.abs(F.col("sph") + F.col("cyl"))).alias("m"))
    by_lab = {}
    for r in exact.collect():
        by_lab.setdefault(r.lab, []).append(r.m)
    for lab, ms in by_lab.items():
        ms.sort()
        n = len(ms)
        assert q[lab].jobs == n
        for value, p in ((q[lab].p50, 0.5), (q[lab].p90, 0.9)):
            lo = sum(1 for m in ms if m < value) + 1
            hi = sum(1 for m in ms if m <= value)
            assert hi >= lo, (lab, value)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (lab, p, value)


def test_distinct_prescriptions_within_five_percent(spark, root):
    est = {r.lab: r for r in audits.approx_distinct_prescriptions(spark, root).collect()}
    jobs = job_sources.history_jobs(spark, root).select(
        F.col("lab_id").alias("lab"), (F.col("sph") + 0.0).alias("s"), (F.col("cyl") + 0.0).alias("c"), "axis",
        (F.col("add") + 0.0).alias("a"))
    exact = jobs.distinct().groupBy("lab").count().collect()
    for r in exact:
        assert abs(est[r.lab].distinct_prescriptions - r["count"]) <= 0.05 * r["count"]


def test_share_sums_to_one(spark, root):
    shares = monitoring.production_share(spark, root)
    assert abs(total(shares, "share") - 1) < 1e-9
    assert total(shares) == job_sources.raw_events(spark, root).count()
