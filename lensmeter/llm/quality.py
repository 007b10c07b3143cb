"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Everything here is built from DataFrame functions.  Each document gets five
counts from its whole text.  Documents that break a fixed limit fail outright.
For the rest, word length and the rates per word form a vector (length is no fault, so a whole book can stay), and every (lang, source)
group gets a minimum-covariance-determinant estimate of its centre and spread:
starting from medians, concentration steps keep the share of documents
closest to the current centre and estimate again.  A document is rejected when its
squared Mahalanobis distance from the centre of its group exceeds a
chi-square quantile.

Null and empty texts count as texts without words and fail the word limit.
Null languages and sources form groups of their own.  Repeated rows are
judged one by one, each with the same result.  Documents of groups with too few
regular documents for an estimate (``min_rows`` times ``core``) are judged by the estimate of their whole language, or
of all documents where the language is small too.  Only a corpus that is smaller itself goes without.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.llm.tables import table, written

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityLimits:
    """``core``: share of a group that its estimate rests on; ``tail``: chance of rejecting a regular document."""

    min_words: int = 20
    max_repeat_percent: int = 30
    core: float = 0.75
    tail: float = 1e-6
    steps: int = 3
    min_rows: int = 50


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Number of words inside windows of eight words that occur twice or more in ``words``."""
    keys = F.when(
        F.size(words) >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
            lambda a, p: F.struct(
                (a["total"] + p + WINDOW - F.greatest(a["end"], p)).alias("total"), (p + WINDOW).alias("end")
            ),
        )["total"]

    def repeated(placed: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(placed, j)["key"] == x["key"], F.lit(False))
        return F.sort_array(F.transform(F.filter(placed, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["at"]))

    def count(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(_let(placed, lambda p: covered(repeated(p))))

    return _let(keys, count)


def text_counts(text: Column) -> Column:
    """The counts of one text as a struct (all long), from the whole text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\f\r"))) > 0)

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
        )

    return _let(F.array_remove(F.split(text, BLANKS), ""), counts)


def _vector(c: Column) -> list[Column]:
    """Transformed counts: word length and rates per word on a log scale."""
    words = F.greatest(c["n_words"], F.lit(1))
    return [
        F.log1p(c["word_chars"] / words),
        F.log1p(20 * c["n_symbols"] / words),
        F.log1p(20 * c["n_dup_lines"] / words),
        c["n_repeat_words"] / words,
    ]


#: Least standard deviation of each part of the vector: counts that are zero nearly everywhere keep some spread.
SPREAD = (0.1, 0.2, 0.2, 0.1)
D = len(SPREAD)
LOWER = [(i, j) for i in range(D) for j in range(i + 1)]


def chi_square_cdf(x: float, k: int) -> float:
    """P(X <= x) for ``k`` degrees of freedom."""
    p, at = (math.erf(math.sqrt(x / 2)), 1) if k % 2 else (1 - math.exp(-x / 2), 2)
    while at < k:
        p -= (x / 2) ** (at / 2) * math.exp(-x / 2) / math.gamma(at / 2 + 1)
        at += 2
    return p


def chi_square_quantile(p: float, k: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, k) < p else (low, mid)
    return high


def _with_inverse(moments: DataFrame, scale: float) -> DataFrame:
    """Adds ``m_ij``, the inverse Cholesky factor of each group's covariance ``c_ij`` times ``scale``."""
    out = moments
    for i, j in LOWER:
        rest = F.col(f"c_{i}{j}") * scale + (SPREAD[i] ** 2 if i == j else 0.0)
        for k in range(j):
            rest = rest - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}")
        out = out.withColumn(f"l_{i}{j}", F.sqrt(F.greatest(rest, F.lit(SPREAD[i] ** 2 / 100))) if i == j else rest / F.col(f"l_{j}{j}"))
    for i in range(D):
        for j in range(i + 1):
            back = sum((F.col(f"l_{i}{k}") * F.col(f"m_{k}{j}") for k in range(j, i)), F.lit(0.0))
            out = out.withColumn(f"m_{i}{j}", (F.lit(1.0) if i == j else -back) / F.col(f"l_{i}{i}"))
    return out.select("group", "rows", *[f"a_{i}" for i in range(D)], *[f"m_{i}{j}" for i, j in LOWER])


def _scored(measured: DataFrame, estimate: DataFrame) -> DataFrame:
    """Adds ``distance``, the squared Mahalanobis distance from the centre of the document's group."""
    parts = [sum((F.col(f"m_{i}{j}") * (F.col("v")[j] - F.col(f"a_{j}")) for j in range(i + 1)), F.lit(0.0)) for i in range(D)]
    return measured.join(estimate, "group", "left").withColumn("distance", sum((p * p for p in parts), F.lit(0.0)))


def _moments(scored: DataFrame) -> DataFrame:
    v = F.col("v")
    return scored.groupBy("group").agg(
        F.count("*").alias("rows"),
        *[F.avg(v[i]).alias(f"a_{i}") for i in range(D)],
        *[F.covar_pop(v[i], v[j]).alias(f"c_{i}{j}") for i, j in LOWER],
    )


def _group(level: Column) -> Column:
    """The group of a document: its language and source (level 0), its language (1) or all documents (2)."""
    return F.struct(level.alias("level"), F.when(level < 2, F.col("lang_")).alias("lang"), F.when(level < 1, F.col("source_")).alias("source"))


def nearest_estimates(estimate: DataFrame, least: float) -> DataFrame:
    """For each language and source the estimate of the smallest group around it that rests on ``least`` rows or more."""
    values = F.struct(*[name for name in estimate.columns if name != "group"])
    enough = F.col("rows") >= least
    own = estimate.where("group.level = 0").select("group", F.when(enough, values).alias("own"))
    by_lang = estimate.where(enough & (F.col("group.level") == 1)).select(F.col("group.lang").alias("lang"), values.alias("by_lang"))
    overall = estimate.where(enough & (F.col("group.level") == 2)).select(values.alias("overall"))
    found = own.join(by_lang, F.col("group.lang").eqNullSafe(F.col("lang")), "left").join(F.broadcast(overall), F.lit(True), "left")
    return written(found.select("group", F.coalesce("own", "by_lang", "overall").alias("e")).select("group", "e.*"), "quality-nearest")


def covariance_estimates(measured: DataFrame, limits: QualityLimits) -> DataFrame:
    """Centre and inverse factor of the covariance per ``group``, from the vectors ``v``."""
    v = F.col("v")
    median = measured.groupBy("group").agg(
        F.count("*").alias("rows"), *[F.percentile_approx(v[i], [0.25, 0.5, 0.75]).alias(f"q_{i}") for i in range(D)]
    )
    start = median.select(
        "group", "rows",
        *[F.col(f"q_{i}")[1].alias(f"a_{i}") for i in range(D)],
        *[(F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, 2) if i == j else F.lit(0.0)).alias(f"c_{i}{j}") for i, j in LOWER],
    )
    estimate = written(_with_inverse(start, 1.0), "quality-estimate")
    for step in range(limits.steps + 1):
        # The last step is the usual reweighting: all documents that are not yet outliers count.
        share = limits.core if step < limits.steps else 0.975
        cut = chi_square_quantile(share, D)
        scored = _scored(measured, estimate)
        if step < limits.steps:
            bounds = written(scored.groupBy("group").agg(F.percentile_approx("distance", share).alias("bound")), "quality-bounds")
            inner = scored.join(bounds, "group").where(F.col("distance") <= F.col("bound"))
        else:
            inner = scored.where(F.col("distance") <= cut)
        estimate = written(_with_inverse(_moments(inner), share / chi_square_cdf(cut, D + 2)), "quality-estimate")
    return estimate


def judge(docs: DataFrame, limits: QualityLimits = QualityLimits(), keep: tuple[str, ...] | None = None) -> DataFrame:
    """``doc`` (the row, or its columns ``keep``), the counts ``c``, ``base_failed``, ``distance`` and ``kept`` of each document.

    ``docs`` has ``text``, ``lang`` and ``source``; its other columns stay inside ``doc``, so no name can clash.
    """
    c = F.col("c")
    measured = docs.select(
        F.struct(*(keep or docs.columns)).alias("doc"), F.col("lang").alias("lang_"), F.col("source").alias("source_"), text_counts(F.col("text")).alias("c")
    )
    measured = written(measured, "quality-counts").select(
        "*",
        ((c["n_words"] < limits.min_words) | (100 * c["n_repeat_words"] > limits.max_repeat_percent * c["n_words"])).alias("base_failed"),
        F.array(*_vector(c)).alias("v"),
    )
    groups = F.explode(F.transform(F.array(F.lit(0), F.lit(1), F.lit(2)), _group)).alias("group")
    estimate = covariance_estimates(measured.where(~F.col("base_failed")).select(groups, "v"), limits)
    estimate = nearest_estimates(estimate, limits.min_rows * limits.core)
    far = chi_square_quantile(1 - limits.tail, D)
    regular = F.coalesce(F.col("distance") <= far, F.lit(True))
    return _scored(measured.withColumn("group", _group(F.lit(0))), estimate).select("doc", "c", "base_failed", "distance", (~F.col("base_failed") & regular).alias("kept"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document."""
    judged = judge(table(spark, tables, "documents"), keep=("doc_id",))
    return judged.select("doc.doc_id", *[f"c.{name}" for name in COUNTS], "base_failed", "kept", "distance")
