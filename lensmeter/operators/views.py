"""The count views of the lens-job system.

*Power view*: jobs per ``(meridian, n_index, lab)`` where ``meridian`` is the
strongest meridian power, ``n_index`` the stored refractive-index label
(never re-derived) and ``lab`` the ``lab_id`` exactly as stored.
*Index view*: jobs per ``(n_index, lab)``.

Each view is a hash aggregate: Spark counts partially on every map task and
shuffles one row per key and task, so a lab holding a large share of the
jobs costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lensmeter.functions.job_text_sql import ALL_LAYER_JOBS_SQL, HISTORY_JOBS_SQL, INDEX_BAND_SQL
from lensmeter.functions.prescriptions import index_band, max_meridian
from lensmeter.sources import jobs as job_sources
from lensmeter.sources.jobs import power_keys

POWER_KEY = ["meridian", "n_index", "lab"]
INDEX_KEY = ["n_index", "lab"]

# The same views stated in SQL (DuckDB) over the stored tables.
POWER_DISTRIBUTION_SQL = f"""SELECT meridian, "index" AS n_index, lab_id AS lab, count(*)::BIGINT AS count
FROM {HISTORY_JOBS_SQL} GROUP BY ALL"""
INDEX_DISTRIBUTION_SQL = f"""SELECT "index" AS n_index, lab_id AS lab, count(*)::BIGINT AS count
FROM {HISTORY_JOBS_SQL} GROUP BY ALL"""
POWER_DISTRIBUTION_WITHOUT_REPLAYS_SQL = f"""SELECT meridian, "index" AS n_index, lab_id AS lab, count(*)::BIGINT AS count
FROM {HISTORY_JOBS_SQL}
WHERE NOT (ends_with(segment, '_r') AND left(segment, length(segment) - 2) IN (SELECT segment FROM master_lines))
GROUP BY ALL"""
INDEX_BY_POWER_SQL = f"""SELECT meridian, "index" AS n_index, count(*)::BIGINT AS count
FROM {ALL_LAYER_JOBS_SQL} GROUP BY ALL"""
LAB_LEADERBOARD_SQL = f"""SELECT n_index, rank, lab, count FROM (
  SELECT n_index, lab, count,
         row_number() OVER (PARTITION BY n_index ORDER BY count DESC, encode(lab) DESC)::BIGINT AS rank
  FROM ({INDEX_DISTRIBUTION_SQL})) WHERE rank <= 11"""
LAB_INDEX_MIX_SQL = f"""SELECT lab, n_index, count, count / sum(count) OVER (PARTITION BY lab) AS share
FROM ({INDEX_DISTRIBUTION_SQL})"""
LAB_POWER_BAND_MIX_SQL = f"""SELECT lab, derived_index, count, count / sum(count) OVER (PARTITION BY lab) AS share
FROM (SELECT lab_id AS lab, {INDEX_BAND_SQL} AS derived_index, count(*)::BIGINT AS count
      FROM {HISTORY_JOBS_SQL} GROUP BY ALL)"""
SORTED_POWER_VIEW_SQL = f"""SELECT meridian, n_index, lab, count, rank() OVER (ORDER BY count DESC)::BIGINT AS rank
FROM ({POWER_DISTRIBUTION_SQL})"""


def power_counts(jobs: DataFrame) -> DataFrame:
    """Power view of typed jobs: ``meridian, n_index, lab, count``."""
    return power_keys(jobs).groupBy(*POWER_KEY).agg(F.count(F.lit(1)).alias("count"))


def index_counts(jobs: DataFrame) -> DataFrame:
    """Index view of typed jobs: ``n_index, lab, count``."""
    return (
        jobs.select(F.col("index").alias("n_index"), F.col("lab_id").alias("lab"))
        .groupBy(*INDEX_KEY)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def power_distribution(spark: SparkSession, root: str) -> DataFrame:
    """History jobs per strongest-meridian power, stored index and lab."""
    return power_counts(job_sources.history_jobs(spark, root))


def index_distribution(spark: SparkSession, root: str) -> DataFrame:
    """History jobs per stored refractive index and lab."""
    return index_counts(job_sources.history_jobs(spark, root))


# Suffix of the label of a history segment that was copied in a second time.
REPLAY_SUFFIX = "_r"


def replayed_segments(spark: SparkSession, root: str) -> DataFrame:
    """Labels (``segment``) of replayed history segments: ending in the replay suffix, with the original present."""
    labels = job_sources.tables.read_table(spark, root, "master_lines").select("segment").distinct()
    copies = labels.select(F.concat("segment", F.lit(REPLAY_SUFFIX)).alias("segment"))
    return labels.where(F.col("segment").endswith(REPLAY_SUFFIX)).join(copies, "segment", "left_semi")


def power_distribution_without_replays(spark: SparkSession, root: str) -> DataFrame:
    """History power view with each replayed segment left out, so a copied-in segment counts once.

    Jobs are counted per segment first, so the join that leaves out the
    replays sees counts, not jobs.
    """
    jobs = job_sources.history_jobs(spark, root).select(
        "segment", max_meridian("sph", "cyl").alias("meridian"), F.col("index").alias("n_index"), F.col("lab_id").alias("lab")
    )
    counts = jobs.groupBy("segment", *POWER_KEY).agg(F.count(F.lit(1)).alias("count"))
    kept = counts.join(replayed_segments(spark, root), "segment", "left_anti")
    return kept.groupBy(*POWER_KEY).agg(F.sum("count").cast("bigint").alias("count"))


def index_by_power(spark: SparkSession, root: str) -> DataFrame:
    """All-layer jobs per (meridian, n_index), every lab together."""
    jobs = job_sources.all_layer_jobs(spark, root, ["index", "sph", "cyl"])
    keyed = jobs.select(max_meridian("sph", "cyl").alias("meridian"), F.col("index").alias("n_index"))
    return keyed.groupBy("meridian", "n_index").agg(F.count(F.lit(1)).alias("count"))


def view_lookup(view: DataFrame, key: dict) -> DataFrame:
    """Rows of ``view`` whose key columns equal the given values exactly.

    Text is compared as a value, never as a pattern; doubles compare
    numerically, so ``0.0`` matches ``-0.0``.
    """
    cond = F.lit(True)
    for name, value in key.items():
        cond = cond & (F.col(name) == F.lit(value))
    return view.where(cond)


def with_count_rank(view: DataFrame) -> DataFrame:
    """Add ``rank`` = 1 + number of groups with a strictly larger count.

    A global window would pull the whole view into one task.  Instead the
    view is reduced to a histogram of its distinct count values -- at most
    about sqrt(2 x total jobs) rows, since distinct counts must sum to no
    more than the total -- ranked there, and joined back on ``count``.
    """
    hist = view.groupBy("count").agg(F.count(F.lit(1)).alias("_groups"))
    higher = Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "count", (F.coalesce(F.sum("_groups").over(higher), F.lit(0)) + F.lit(1)).cast("bigint").alias("rank")
    )
    return view.join(ranks, "count").select(*[c for c in view.columns], "rank")


def sorted_power_view(spark: SparkSession, root: str) -> DataFrame:
    """History power view, most frequent first, with the competition rank of each group."""
    ranked = with_count_rank(power_distribution(spark, root))
    return ranked.orderBy(F.desc("count"), "rank").select(*POWER_KEY, "count", "rank")


def top_k(view: DataFrame, k: int, by: str = "count") -> DataFrame:
    """The ``k`` rows with the largest ``by``; plans as a distributed take-ordered."""
    return view.orderBy(F.desc(by)).limit(int(k))


def top_powers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent (power, index, lab) groups of the history."""
    return top_k(power_distribution(spark, root), k)


def ranked_within(view: DataFrame, group: str, n: int, item: str = "lab") -> DataFrame:
    """Top ``n`` items per ``group`` by count descending, ties by ``item`` descending.

    ``item`` is compared in UTF-8 byte order (Spark's binary string order).
    Spark plans a per-task group limit before the shuffle, so each task
    ships at most ``n`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(F.desc("count"), F.desc(item))
    return (
        view.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= F.lit(int(n)))
        .select(group, "rank", item, "count")
    )


def lab_leaderboard(spark: SparkSession, root: str, n: int = 11) -> DataFrame:
    """Per stored index, the ``n`` labs with most history jobs, ranked."""
    return ranked_within(index_distribution(spark, root), "n_index", n)


def with_lab_share(view: DataFrame, item: str) -> DataFrame:
    """``lab``, ``item``, ``count`` and the share of each count in its lab's total.

    The lab total is a window sum over the view (a handful of rows per
    lab), so the view is computed once and not joined with itself.
    """
    lab_total = F.sum("count").over(Window.partitionBy("lab"))
    return view.select("lab", item, "count", (F.col("count") / lab_total).cast("double").alias("share"))


def lab_index_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each lab's history jobs per stored index, with the share of the lab's total."""
    return with_lab_share(index_distribution(spark, root), "n_index")


def lab_power_band_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each lab's history jobs per power band, with the share of the lab's total.

    The band is derived from the prescription alone, so it also compares labs
    that store their indexes differently.
    """
    jobs = job_sources.history_jobs(spark, root)
    bands = jobs.select(F.col("lab_id").alias("lab"), index_band(max_meridian("sph", "cyl")).alias("derived_index"))
    return with_lab_share(bands.groupBy("lab", "derived_index").agg(F.count(F.lit(1)).alias("count")), "derived_index")
