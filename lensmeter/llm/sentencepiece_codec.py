"""SentencePiece encoding and decoding of whole texts, giant ones in parallel.

Most texts are encoded in one go.  A giant text is cut into chunks.  The state at
a cut is the piece that covers the character before it.  Each chunk yields a max-plus
transfer matrix: for every state it can be entered in, the states it can be left in, with weight 0
where merging allows the way between them and none (minus infinity) elsewhere.  The matrices are
combined associatively along the text, which fixes the one state at each cut;
then every chunk is traced back by itself.  Most cuts fall before a blank, where no piece can
cross, and their matrix has a single entry.

Null and empty texts have no ids.  A literal blank sign (U+2581) is encoded as a blank, as the
library does, and decodes as one.  Repeated rows get equal ids.
"""

from __future__ import annotations

import os
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.llm.pieces import BLANK, FREE_CUT, Pieces, load
from lensmeter.llm.tables import table, written

#: Texts that a task encodes at a time.
TEXTS = 64

State = tuple[int, int]  # start and end of the piece that covers a cut; both at the cut where no piece crosses
Matrix = dict[State, dict[State, float]]


def combine(first: Matrix, then: Matrix) -> Matrix:
    """Max-plus product of two transfer matrices."""
    out: Matrix = {}
    for entry, middle in first.items():
        ways: dict[State, float] = {}
        for state, weight in middle.items():
            for leave, more in then.get(state, {}).items():
                ways[leave] = max(ways.get(leave, float("-inf")), weight + more)
        if ways:
            out[entry] = ways
    return out


def states_at_cuts(matrices: list[Matrix]) -> list[State]:
    """The state at the start, at each cut and at the end of a text, from the matrices of its chunks."""
    sums = list(accumulate(matrices, combine))
    (start, ends), = sums[-1].items()
    states = [max(ends, key=ends.get)]
    for i in range(len(matrices) - 1, 0, -1):
        before = sums[i - 1][start]
        states.append(max((s for s in before if states[-1] in matrices[i].get(s, {})), key=before.get))
    return [start, *states[::-1]]


def chunks_of(text: str, size: int, margin: int) -> list[tuple[int, str, int, int]]:
    """``(offset, window, start, end)`` of each chunk; the window has ``margin`` characters on both sides of it."""
    cuts = [0]
    for near in range(size, len(text) - size, size):
        free = FREE_CUT.search(text, near, near + size)
        cuts.append(free.start() if free else near)
    cuts.append(len(text))
    cuts = sorted(set(cuts))
    return [(a0 := max(0, a - margin), text[a0 : b + margin], a - a0, b - a0) for a, b in zip(cuts, cuts[1:])]


def _free(window: str, at: int) -> bool:
    return at in (0, len(window)) or bool(FREE_CUT.match(window, at))


def transfer(pieces: Pieces, window: str, start: int, end: int) -> Matrix:
    """States in which the chunk can be left, for each state in which it can be entered."""
    entries = [(start, start)] if _free(window, start) else pieces.covering(window, start)
    inner = [m.start() for m in FREE_CUT.finditer(window, start + 1, end)]
    if _free(window, end):
        inner.append(end)
        exits = [(end, end)]
    elif inner:
        exits = pieces.follow(window, (inner[-1], inner[-1]), end)[1]
    out: Matrix = {}
    like = None
    for entry in entries:
        if inner:
            reached = inner[0] in pieces.follow(window, entry, inner[0])[0] if entry != (start, start) else True
            ways = exits if reached else []
        else:
            begun, ways = pieces.follow(window, entry, end, like[0] if like else None)
            if ways is None:
                ways = like[1]
            elif like is None and ways:
                like = (begun, ways)
        if ways:
            out[entry] = dict.fromkeys(ways, 0.0)
    return out


def trace(pieces: Pieces, window: str, entry: State, leave: State) -> list[int]:
    """Ids of the pieces after ``entry``, up to and with ``leave``."""
    if entry == leave:
        return []
    inner = [m.start() for m in FREE_CUT.finditer(window, entry[1], leave[1] + 1) if m.start() > entry[1]]
    if leave[1] == len(window) or leave[0] == leave[1]:
        inner.append(leave[1])

    def walk(first: State, last: int) -> list[int]:
        start, found = pieces.follow(window, first, last)[0], []
        while last > first[1]:
            found.append(window[start[last] : last])
            last = start[last]
        return pieces.ids(found[::-1])

    if not inner:
        return walk(entry, leave[1])
    head = walk(entry, inner[0]) if not _free(window, entry[1]) else []
    begin = entry[1] if _free(window, entry[1]) else inner[0]
    # From one free cut to another the library encodes the text as it stands; it puts back the first blank.
    middle = pieces.encode([window[begin + 1 : inner[-1]]])[0] if inner[-1] > begin + 1 else pieces.ids(list(window[begin : inner[-1]]))
    tail = walk((inner[-1], inner[-1]), leave[1]) if leave[1] > inner[-1] else []
    return head + middle + tail


def _list_array(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values) if values else np.array([], np.int32)))


def _encode_giants(texts: DataFrame, model: str, chunk: int) -> DataFrame:
    """``key`` and ``ids`` of giant texts, given with their keys."""

    def cut(batches):
        margin = load(model).longest
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                parts = chunks_of(" " + text.replace(BLANK, " "), chunk, margin)
                yield pd.DataFrame([(key, i, *part) for i, part in enumerate(parts)], columns=["key", "part", "at", "window", "start", "end"])

    way = "struct<a:bigint,b:bigint,c:bigint,d:bigint>"

    @F.udf(f"array<{way}>")
    def matrix(at, window, start, end):
        found = transfer(load(model), window, start, end)
        return [(at + a, at + b, at + c, at + d) for (a, b), ways in found.items() for c, d in ways]

    @F.udf(f"array<{way}>")
    def states(parts):
        matrices = []
        for part in sorted(parts, key=lambda p: p["part"]):
            rows: Matrix = {}
            for a, b, c, d in part["ways"]:
                rows.setdefault((a, b), {})[(c, d)] = 0.0
            matrices.append(rows)
        found = states_at_cuts(matrices)
        return [(*a, *b) for a, b in zip(found, found[1:])]

    @F.udf("array<int>")
    def ids(at, window, way):
        return trace(load(model), window, (way["a"] - at, way["b"] - at), (way["c"] - at, way["d"] - at))

    parts = texts.mapInPandas(cut, "key string, part int, at bigint, window string, start int, end int")
    parts = written(parts.repartition("key", "part"), "giant-chunks")
    ways = parts.select("key", "part", matrix("at", "window", "start", "end").alias("ways"))
    cuts = ways.groupBy("key").agg(F.collect_list(F.struct("part", "ways")).alias("parts"))
    cuts = cuts.select("key", F.posexplode(states("parts")).alias("part", "way"))
    encoded = parts.join(cuts, ["key", "part"]).select("key", "part", ids("at", "window", "way").alias("ids"))
    ordered = encoded.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    return ordered.select("key", F.flatten("parts.ids").alias("ids"))


def encode(docs: DataFrame, model: str, column: str = "ids", chunk: int = 32_768) -> DataFrame:
    """``docs`` with the ids of ``text`` in ``column``; texts of more than two chunks are cut."""

    @F.arrow_udf("array<int>")
    def direct(texts: pa.Array) -> pa.Array:
        # A few texts at a time: the library's lists of numbers take ten times the room of an array.
        found = []
        for at in range(0, len(texts), TEXTS):
            found += [np.asarray(ids, np.int32) for ids in load(model).encode(texts.slice(at, TEXTS).to_pylist())]
        return _list_array(found)

    direct = direct.asNondeterministic()  # else the planner runs it again for each use of its column

    text = F.col("text").cast("string")
    giant = F.coalesce(F.length(text) > 2 * chunk, F.lit(False))
    small = docs.where(~giant).withColumn(column, direct(text))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    large = docs.where(giant).select(row, F.sha2(text, 256).alias("key"))
    distinct = docs.where(giant).select(F.sha2(text, 256).alias("key"), text.alias("text")).dropDuplicates(["key"])
    large = large.join(_encode_giants(distinct, model, chunk), "key").select("row.*", F.col("ids").alias(column))
    return small.unionByName(large)


def decode(encoded: DataFrame, model: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids in ``column``."""

    @F.arrow_udf("string")
    def text_of(values: pa.Array) -> pa.Array:
        flat = values.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.fill_null(pc.list_value_length(values), 0).to_numpy(zero_copy_only=False)).tolist()
        pieces = load(model)
        return pa.array((pieces.decode(flat[a:b].tolist()) for a, b in zip([0, *ends], ends)), pa.string())

    return encoded.withColumn(column, text_of(F.col(ids)))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Ids of every document, and whether decoding them gives its text back.

    The ids are written before they are decoded, so a task never holds an encoder and a decoder at once.
    Texts are compared by their SHA-256 digests, which take their place in what is written.
    """
    docs = table(spark, tables, "documents").select("doc_id", "text")
    encoded = encode(docs, default_model()).select("doc_id", "ids", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    both = decode(written(encoded, "encoded-documents"), default_model())
    return both.select("doc_id", F.size("ids").alias("n_tokens"), "ids", (F.sha2("decoded", 256) == F.col("digest")).alias("restored"))
