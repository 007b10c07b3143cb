"""Token ids packed into rows of fixed length for training.

Each document is encoded and closed with the end-of-text id.  Documents longer than a row are split into
full rows and a rest, so no token is lost.  Every task packs pools of up to ``pool`` tokens
best fit first: pieces in order of falling length, each into the fullest row
that still has room, found in a segment tree over the free room of the rows.  Nothing is shuffled.

A packed row holds the ids and, for each id, its position in its piece, both as
little-endian 16-bit numbers; the cumulative lengths of its segments; and the document, offset and
length of each segment, from which documents can be put together again.  Ids after the last segment are the end-of-text id.
Null and empty texts are a single end-of-text id.  Repeated rows are packed each by itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.llm.byte_bpe import load
from lensmeter.llm.tables import table


class FreeRoom:
    """Rows by the room they have left; the tree counts the rows below each node."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """The row with the least room of at least ``least``, and its room."""
        node = least + self.leaves
        if not self.count[node]:
            while node & 1 or not self.count[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` by row; no row holds more than ``capacity``."""
    rows: list[list[int]] = []
    free = FreeRoom(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take(lengths[i])
        row, room = found or (len(rows), capacity)
        if not found:
            rows.append([])
        rows[row].append(i)
        if room > lengths[i]:
            free.put(row, room - lengths[i])
    return rows


def packed(docs: DataFrame, vocabulary: str, capacity: int = 4096, pool: int = 8_000_000) -> DataFrame:
    """Rows of ``capacity`` token ids made of all of ``docs``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    segment = f"struct<doc_id:{id_type},offset:int,length:int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        if len(bpe.lengths) > 1 << 16:
            raise ValueError(f"ids of {vocabulary} do not fit into 16 bits")
        end = np.array([bpe.end_of_text], "<u2")
        pieces: list[tuple] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            rows = best_fit([len(p[2]) for p in pieces], capacity)
            for at in range(0, len(rows), 500):
                ids, positions, ends, segments = [], [], [], []
                for row in rows[at : at + 500]:
                    lengths = [len(pieces[i][2]) for i in row]
                    rest = np.repeat(end, capacity - sum(lengths))
                    ids.append(np.concatenate([*(pieces[i][2] for i in row), rest]).tobytes())
                    positions.append(np.concatenate([np.arange(n, dtype="<u2") for n in [*lengths, len(rest)]]).tobytes())
                    ends.append(np.cumsum([0, *lengths], dtype=np.int32))
                    segments.append([{"doc_id": pieces[i][0], "offset": pieces[i][1], "length": n} for i, n in zip(row, lengths)])
                kinds = pa.list_(pa.struct([("doc_id", kind), ("offset", pa.int32()), ("length", pa.int32())]))
                columns = [pa.array(ids), pa.array(positions), pa.array(ends, pa.list_(pa.int32())), pa.array(segments, kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["ids", "positions", "segment_ends", "segments"])
            pieces.clear()

        for batch in batches:
            kind = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(bpe.encode(text.as_py()).astype("<u2"), end)
                pieces += [(doc_id, at, ids[at : at + capacity]) for at in range(0, len(ids), capacity)]
                held += len(ids)
                if held >= pool:
                    yield from flush()
                    held = 0
        if pieces:
            yield from flush()

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"ids binary, positions binary, segment_ends array<int>, segments array<{segment}>"
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as packed rows of 4,096 ids."""
    return packed(table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
