"""Exact token counts of whole texts, huge ones in parallel.

A huge text is encoded in overlapping chunks.  Encodings of a cut text are wrong near
the cut, but both sides agree again from a stable boundary on: a single blank between two other
characters, where the vocabulary's pattern always starts a new token, whatever
stands before.  Neighbouring chunks are spliced at the first such boundary that both have as a token start.
Texts whose chunks share none are encoded again with overlaps sixteen times as wide, in the end whole.

Null and empty texts have no tokens.  Repeated rows get equal counts.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.llm.byte_bpe import ByteBpe, load
from lensmeter.llm.tables import table, written

STABLE = re.compile(r"(?<=\S) (?=\S)")


def boundaries(bpe: ByteBpe, window: str, parts: list[tuple[int, int]]) -> tuple[int, list[dict[int, int]]]:
    """Number of tokens in ``window``; for each part of it, the stable boundaries and how many tokens precede them."""
    ends = np.cumsum(bpe.lengths[bpe.encode(window)])
    out = []
    for start, end in parts:
        found, at, octets = {}, start, len(window[:start].encode())
        for m in STABLE.finditer(window, start, end):
            octets += len(window[at : m.start()].encode())
            at = m.start()
            i = int(np.searchsorted(ends, octets))
            if i < len(ends) and ends[i] == octets:
                found[at] = i + 1
        out.append(found)
    return len(ends), out


def _huge_counts(texts: DataFrame, vocabulary: str, chunk: int, overlap: int) -> DataFrame:
    """``key`` and ``n_tokens`` of huge texts; null where neighbouring chunks share no stable boundary."""

    def cut(batches):
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                size = len(text) if overlap >= len(text) else chunk
                yield pd.DataFrame([(key, a, text[a : a + size + overlap], size) for a in range(0, len(text), size)], columns=["key", "at", "window", "size"])

    marks = "array<struct<at:bigint,before:bigint>>"

    @F.udf(f"struct<total:bigint,head:{marks},tail:{marks}>")
    def encoded(at, window, size):
        total, (head, tail) = boundaries(load(vocabulary), window, [(0, overlap if at else 0), (size, len(window))])
        return total, [(at + p, n) for p, n in head.items()], [(at + p, n) for p, n in tail.items()]

    @F.udf("bigint")
    def spliced(chunks):
        chunks = sorted(chunks, key=lambda c: c["at"])
        total = 0
        for left, right in zip(chunks, chunks[1:]):
            head = dict(map(tuple, right["found"]["head"]))
            common = [(p, n) for p, n in left["found"]["tail"] if p in head]
            if not common:
                return None
            at, before = min(common)
            total += before - head[at]
        return total + chunks[-1]["found"]["total"]

    chunks = texts.mapInPandas(cut, "key string, at bigint, window string, size bigint").repartition("key", "at")
    found = chunks.select("key", "at", encoded("at", "window", "size").alias("found"))
    return found.groupBy("key").agg(F.collect_list(F.struct("at", "found")).alias("chunks")).select("key", spliced("chunks").alias("n_tokens"))


def with_token_counts(docs: DataFrame, vocabulary: str, chunk: int = 50_000, overlap: int = 500) -> DataFrame:
    """``docs`` with the number of tokens of ``text`` in ``n_tokens``; texts of more than two chunks are cut."""

    @F.arrow_udf("bigint")
    def direct(texts: pa.Array) -> pa.Array:
        bpe = load(vocabulary)
        return pa.array([len(bpe.encode(t)) for t in texts.to_pylist()], pa.int64())

    text = F.col("text").cast("string")
    huge = F.coalesce(F.length(text) > 2 * chunk, F.lit(False))
    small = docs.where(~huge).withColumn("n_tokens", direct.asNondeterministic()(text))
    keyed = docs.where(huge).select(F.sha2(text, 256).alias("key"), text.alias("text")).dropDuplicates(["key"])
    counts = written(_huge_counts(keyed, vocabulary, chunk, overlap), "token-counts")
    done = counts.where("n_tokens is not null")
    while not (failed := counts.where("n_tokens is null")).isEmpty():
        overlap *= 16
        counts = written(_huge_counts(keyed.join(failed.select("key"), "key"), vocabulary, chunk, overlap), "token-counts")
        done = done.unionByName(counts.where("n_tokens is not null"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    large = docs.where(huge).select(row, F.sha2(text, 256).alias("key")).join(done, "key").select("row.*", "n_tokens")
    return small.unionByName(large)


def document_token_counts(spark: SparkSession, tables: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
