"""URL filters: rules for hosts and paths, then exact membership in a list of addresses by a Bloom filter cascade.

The cascade is built over every address (host and path) of the corpus.  Its first filter holds the
listed ones; the second those unlisted ones that the first takes for listed; the third the
listed ones that the second catches by mistake; and so on until none is misjudged.  The first filter that does
not hold an address decides by its number.  So membership is exact for the whole corpus, and URLs are judged without a join.

The filters go to every task if they take at most ``most_bytes``; a longer list is joined instead, with the same result.
A URL that is null or has no ``://`` has an empty host and path.  Repeated rows get equal verdicts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.llm.tables import table, written


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` with its subdomains where the path starts with ``path`` (which starts with ``/``)."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or nulls."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _places(keys: np.ndarray, level: int, bits: int, hashes: int) -> np.ndarray:
    """Bit positions of each key in the filter of a level, one row per hash."""

    def mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))

    first = mixed(keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))
    second = mixed(first) | np.uint64(1)
    return np.stack([(first + np.uint64(i) * second) % np.uint64(bits) for i in range(hashes)])


@dataclass(frozen=True)
class Filter:
    words: np.ndarray
    bits: int
    hashes: int

    def holds(self, keys: np.ndarray, level: int) -> np.ndarray:
        at = _places(keys, level, self.bits, self.hashes)
        return (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool).all(axis=0)


def is_listed(cascade: list[Filter], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed; exact for the keys that the cascade was built over."""
    listed = np.full(len(keys), len(cascade) % 2 == 1)
    open_ = np.ones(len(keys), bool)
    for level, one in enumerate(cascade):
        out = open_ & ~one.holds(keys, level)
        listed[out] = level % 2 == 1
        open_ &= ~out
    return listed


def _build(keys: DataFrame, level: int, count: int, miss: float) -> Filter:
    """A filter of the hashes ``key``; its words are combined on the executors."""
    hashes = max(1, round(math.log2(1 / miss)))
    bits = max(64, math.ceil(count * hashes / math.log(2) / 64) * 64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _places(batch.column(0).to_numpy(zero_copy_only=False), level, bits, hashes).ravel()
            words, where = np.unique(at >> np.uint64(6), return_inverse=True)
            values = np.zeros(len(words), np.uint64)
            np.bitwise_or.at(values, where, np.uint64(1) << (at & np.uint64(63)))
            yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(values.view(np.int64))], ["word", "bits"])

    found = keys.select("key").mapInArrow(run, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(bits // 64, np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return Filter(words, bits, hashes)


def build_cascade(universe: DataFrame, most_bytes: int, miss: float = 1 / 16) -> list[Filter] | None:
    """Filters for ``universe``, distinct hashes ``key`` with ``listed``; None if they would take more than ``most_bytes``."""
    spark = universe.sparkSession
    cascade: list[Filter] = []
    sides = [universe.where("listed").select("key"), universe.where(~F.col("listed")).select("key")]
    counts = [side.count() for side in sides]
    while counts[0]:
        size = counts[0] * math.log2(1 / miss) / math.log(2) / 8
        if size + sum(f.words.nbytes for f in cascade) > most_bytes:
            return None
        cascade.append(_build(sides[0], len(cascade), counts[0], miss))
        sent, level = spark.sparkContext.broadcast(cascade[-1]), len(cascade) - 1

        def caught(batches: Iterator[pa.RecordBatch], sent=sent, level=level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(sent.value.holds(batch.column(0).to_numpy(zero_copy_only=False), level)))

        wrong = written(sides[1].mapInArrow(caught, "key bigint"), "url-cascade")
        # What the filter lets through by mistake is encoded next, against what it holds.
        sides, counts = [wrong, sides[0]], [wrong.count(), counts[0]]
    return cascade


def with_listing(rows: DataFrame, column: str, listed: DataFrame, most_bytes: int = 64 << 20) -> DataFrame:
    """``rows`` with ``is_listed``: whether ``column`` is among the values of that column in ``listed``."""
    spark = rows.sparkSession
    listed = listed.select(column, F.lit(True).alias("is_listed")).distinct()
    marked = rows.select(column).distinct().join(listed, column, "left")
    universe = marked.select(F.xxhash64(column).alias("key"), F.coalesce("is_listed", F.lit(False)).alias("listed"))
    universe = written(universe, "url-keys")
    alike = universe.groupBy("key").agg(F.count_distinct("listed").alias("n")).where("n > 1")  # values that share a hash
    cascade = build_cascade(universe, most_bytes) if alike.isEmpty() else None
    if cascade is None:
        return rows.join(listed, column, "left").fillna(False, ["is_listed"])
    sent = spark.sparkContext.broadcast(cascade)

    @F.arrow_udf("boolean")
    def member(keys: pa.Array) -> pa.Array:
        return pa.array(is_listed(sent.value, keys.to_numpy(zero_copy_only=False)))

    return rows.withColumn("is_listed", member(F.xxhash64(column)))


def link_heavy_addresses(pages: DataFrame, per_thousand: float) -> DataFrame:
    """``address`` of the pages with more than ``per_thousand`` links per 1,000 characters, copies taken together."""
    links = (F.length("html") - F.length(F.replace("html", F.lit("<a "), F.lit("")))) / 3
    sums = pages.groupBy("address").agg(F.sum(links).alias("links"), F.sum(F.length("html")).alias("chars"))
    return sums.where(F.col("links") * 1000 > per_thousand * F.col("chars")).select("address")


def url_verdicts(spark: SparkSession, tables: str, per_thousand: float = 5.0) -> DataFrame:
    """Host, path, rule and verdict of every page; where no rule fits, addresses of link-heavy pages are blocked."""
    host, path = host_and_path(F.col("url"))
    pages = table(spark, tables, "pages").select("page_id", "html", host.alias("host"), path.alias("path"), F.concat(host, path).alias("address"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), RULES)
    judged = with_listing(pages.drop("html"), "address", link_heavy_addresses(pages, per_thousand))
    method = F.when(F.col("is_listed"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, method).alias("verdict"), "is_listed")
