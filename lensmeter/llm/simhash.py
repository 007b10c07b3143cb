"""Near-duplicate documents by SimHash, found with a generalised pigeonhole search.

Every text gets a 64-bit fingerprint: the majority of the hashes of its word
shingles, bit by bit.  Documents whose fingerprints differ in few bits belong together.

The search splits the bits into partitions of correlated bits and gives
partition i a threshold t_i with sum(t_i + 1) = distance + 1: two close
fingerprints must then differ in at most t_i bits within some partition i.  The number
of partitions and the thresholds come from a dynamic programme over estimated candidate counts,
taken from all fingerprints.  Fingerprints that agree on a partition (with up to t_i bits masked)
form a group and are compared in it.  Groups too large to compare are split again by the
same principle over the bits not matched yet, so no group is skipped or compared in bulk.

Null and empty texts have the fingerprint zero and link like any other.  Exact copies and repeated rows
share a fingerprint and so a component.  Documents without an id get no row of their own component id
unless they share a fingerprint with one that has an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.llm.components import connected_components
from lensmeter.llm.tables import table, written

BITS = 64
#: Largest group whose members are compared with each other; larger ones are split further.
GROUP = 500
_BIT_TABLE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest, pattern = xxhash.xxh64_intdigest, b" ".join([b"%b"] * shingle)
    if len(words) <= shingle:
        return _signed(digest(b" ".join(words), 42))
    hashes = np.fromiter((digest(pattern % x, 42) for x in zip(*(words[i:] for i in range(shingle)))), np.uint64, len(words) - shingle + 1)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BIT_TABLE for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and the signed ``fingerprint`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _bit_sums(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits in how many both are set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            octets = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        values = np.append(total.ravel(), rows).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "n"])

    sums = prints.select("fingerprint").mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n"))
    found = dict(sums.collect())  # one row for each pair of bits, whatever the input
    return found.get(BITS * BITS, 0), np.array([found.get(i, 0) for i in range(BITS * BITS)], float).reshape(BITS, BITS)


def correlated_partitions(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in ``parts`` partitions of nearly equal size, each filled with the bits that correlate most with it."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(np.outer(p * (1 - p), p * (1 - p)), 1e-12))
    related = np.abs(both / max(n, 1) - np.outer(p, p)) / spread
    free, out = set(range(BITS)), []
    for i in range(parts):
        size = BITS // parts + (i < BITS % parts)
        part = [max(sorted(free), key=lambda b: related[b, sorted(free - {b})].sum())]
        free.remove(part[0])
        while len(part) < size:
            part.append(max(sorted(free), key=lambda b: related[b, part].sum()))
            free.remove(part[-1])
        out.append(sorted(part))
    return out


def _mask(bits) -> int:
    return sum(1 << b for b in bits)


def _masks(part: list[int], threshold: int) -> list[int]:
    """Masks of which two fingerprints match one, if they differ in at most ``threshold`` bits of ``part``."""
    masks = {_mask(part)}
    for _ in range(threshold):
        masks = {m & ~(1 << b) for m in masks for b in part if m >> b & 1}
    return sorted(masks) if threshold >= 0 else []


def allocate(costs: list[list[float]], distance: int) -> list[int]:
    """Thresholds (from -1) of least total cost with sum(t + 1) = distance + 1; ``costs[i][t + 1]`` is the cost of t in partition i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for units in range(distance + 2 - used):
                new = (total + cost[units], [*chosen, units - 1])
                if used + units not in step or new < step[used + units]:
                    step[used + units] = new
        best = step
    return best[distance + 1][1]


def search_masks(prints: DataFrame, distance: int) -> list[int]:
    """The masks under which fingerprints within ``distance`` meet, chosen for the fewest candidates."""
    n, both = _bit_sums(prints)
    share = np.diag(both) / max(n, 1)
    agree = np.clip(share**2 + (1 - share) ** 2, 0.5, 1.0)
    options = [correlated_partitions(n, both, k) for k in range(2, distance + 2)] if distance else [[list(range(BITS))]]
    parts = [part for option in options for part in option]
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(_mask(p)))).alias("value")) for i, p in enumerate(parts)])
    sizes = prints.select(F.explode(keys).alias("k")).groupBy("k").count()
    meet = {r["part"]: float(r["pairs"]) for r in sizes.groupBy("k.part").agg((F.sum(F.col("count").cast("double") * (F.col("count") - 1)) / 2).alias("pairs")).collect()}

    def costs(i: int) -> list[float]:
        # Masking bit b lets pairs meet that differ in b: (1 - agree) / agree times as many as agree on it.
        more, pairs, out = float(((1 - agree[parts[i]]) / agree[parts[i]]).sum()), meet.get(i, 0.0), [0.0]
        for t in range(distance + 1):
            out.append((pairs + n) * len(_masks(parts[i], t)))
            pairs *= 1 + more / (t + 1)
        return out

    chosen, at = [], 0
    for option in options:
        own = [costs(at + i) for i in range(len(option))]
        thresholds = allocate(own, distance)
        chosen.append((sum(c[t + 1] for c, t in zip(own, thresholds)), [m for part, t in zip(option, thresholds) for m in _masks(part, t)]))
        at += len(option)
    return min(chosen)[1]


def _links_within(distance: int):
    """Links each fingerprint of a group to the least one it reaches in steps of at most ``distance`` bits."""

    @F.pandas_udf("array<struct<u:bigint,v:bigint>>")
    def links(groups: pd.Series) -> pd.Series:
        out = []
        for group in groups:
            values = np.sort(np.asarray(group, dtype=np.int64))
            near = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64)) <= distance
            free, found = np.ones(len(values), bool), []
            for first in range(len(values)):
                if not free[first]:
                    continue
                free[first] = False
                edge = near[first] & free
                while edge.any():
                    free &= ~edge
                    found += [{"u": int(x), "v": int(values[first])} for x in values[edge]]
                    edge = near[edge].any(axis=0) & free
            out.append(found)
        return pd.Series(out)

    return links


def _split(mask: Column, value: Column, distance: int) -> Column:
    """Finer masks for one group: the bits outside its mask in ``distance + 1`` parts, of which close fingerprints share one."""
    free = F.filter(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda b: F.getbit(mask, b) == 0)
    part = lambda k: F.aggregate(
        F.filter(free, lambda b, i: i % (distance + 1) == k), mask, lambda m, b: m.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), b))
    )
    return F.array_distinct(F.array(*[part(k) for k in range(distance + 1)]))


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``u``-``v`` that connect all distinct fingerprints lying within ``distance`` bits of each other."""
    masks = F.array(*[F.lit(_signed(m)) for m in search_masks(prints, distance)])
    placed = prints.select("fingerprint", F.explode(masks).alias("mask"))
    found = []
    while placed is not None:
        placed = placed.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        large = written(placed.groupBy("mask", "value").count().where(F.col("count") > GROUP).drop("count"), "simhash-large")
        split = not large.isEmpty()
        small = placed.join(large, ["mask", "value"], "left_anti") if split else placed
        groups = small.groupBy("mask", "value").agg(F.collect_list("fingerprint").alias("group")).where(F.size("group") > 1)
        found.append(written(groups.select(F.explode(_links_within(distance)("group")).alias("x")).select("x.*").distinct(), "simhash-links"))
        finer = large.withColumn("finer", F.explode(_split(F.col("mask"), F.col("value"), distance)))
        placed = written(placed.join(finer, ["mask", "value"]).select("fingerprint", F.col("finer").alias("mask")).distinct(), "simhash-split") if split else None
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id`` (least id reachable over close fingerprints) of each document."""
    prints = written(with_fingerprints(docs, shingle), "simhash-prints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = connected_components(close_links(distinct.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = written(named.join(least, "root").select("fingerprint", "component_id"), "simhash-components")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``docs`` with one document of each component: the one with the least id, or one without an id where none has any.

    Documents are told apart by id and text, so others that share an id or have none stay.
    """
    digest = F.unhex(F.md5(F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")))
    docs_by_key = docs.withColumn("document_key", F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), digest.alias("digest")))
    found = written(near_duplicates(docs_by_key.select(F.col("document_key").alias("doc_id"), "text"), shingle, distance), "simhash-found")
    gone = found.where("doc_id <> component_id").select(F.col("doc_id").alias("document_key")).distinct()
    kept = docs_by_key.join(gone, "document_key", "left_anti")
    repeated = found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1")
    return (kept if repeated.isEmpty() else kept.dropDuplicates(["document_key"])).select(docs.columns)


def simhash_components(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint (hexadecimal) and component of every document: three-word shingles, at most two differing bits."""
    found = near_duplicates(table(spark, tables, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
