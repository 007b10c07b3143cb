"""Benchmark decontamination: texts that hold a test item, exactly or with small changes.

Texts and items are compared as words: lower case, ASCII punctuation dropped; Chinese and Japanese
characters, written without blanks, are a word each.  An item
of m words may differ in up to ``error_share * m`` words (inserted, deleted or
replaced).  It is cut into one piece more than that, so an occurrence must hold at least one piece
unchanged.  One automaton finds all pieces of all items in a single pass over each text,
and Myers' bit-parallel distance checks the words around each hit.

The items are a query set: they go to every task in blocks of at most
``block_chars`` characters, and the corpus is scanned once for each block.  Items of fewer than
five words must occur unchanged; those of fewer than ``min_words`` cannot be told from everyday phrases and never match.
Null items and texts have no words.
Items with equal texts each get their own match; repeated documents get repeated matches.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lensmeter.llm.tables import table, written

_PUNCTUATION = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))
#: Kana and Chinese characters.
_UNSPACED = re.compile("[\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def words_of(text: str | None) -> list[bytes]:
    text = text or ""
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text)
    return text.lower().encode("utf-8", "surrogatepass").translate(_PUNCTUATION).split()


def best_match(item: dict[bytes, int], m: int, words: list[bytes]) -> tuple[int, int]:
    """Least number of word edits between the item and any run of ``words``, and where that run ends.

    ``item`` has, for each of its ``m`` words, the bits of the places where it stands.
    """
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score = full, 0, m
    best, end = m, 0
    for i, word in enumerate(words, 1):
        equal = item.get(word, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | ~(across | plus) & full, plus & across
        score += (up & top > 0) - (down & top > 0)
        # A match may start anywhere, so nothing enters at the bottom row.
        up, down = up << 1 & full, down << 1 & full
        seen = equal | minus
        plus, minus = down | ~(seen | up) & full, up & seen
        if score < best:
            best, end = score, i
    return best, end


class ItemIndex:
    """Finds the items of one block in a text."""

    def __init__(self, items: list[tuple], error_share: float, min_words: int):
        self.items, self.pieces = [], ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            words = words_of(text)
            m = len(words)
            if m < min_words:
                continue
            errors = int(error_share * m)
            bits: dict[bytes, int] = {}
            for i, word in enumerate(words):
                bits[word] = bits.get(word, 0) | 1 << i
            cuts = [m * i // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                piece = f" {b' '.join(words[a:b]).decode('utf-8', 'surrogatepass')} "
                places.setdefault(piece, []).append((len(self.items), a))
            self.items.append((item_id, bits, m, errors))
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def matches(self, text: str | None) -> list[tuple]:
        """``(item_id, distance, start, end)`` of the best occurrence of each item; start and end in words."""
        if not self.items:
            return []
        words = words_of(text)
        line = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
        starts, best, tried = None, {}, set()
        for last, (length, found) in self.pieces.iter(line):
            if starts is None:
                starts = list(accumulate((len(w) + 1 for w in line.split(" ")[1:-1]), initial=1))
            word = bisect_left(starts, last - length + 2)
            for k, offset in found:
                _, bits, m, errors = self.items[k]
                if (k, word - offset) in tried:
                    continue
                tried.add((k, word - offset))
                low = max(0, word - offset - errors)
                distance, end = best_match(bits, m, words[low : word - offset + m + errors])
                if distance <= errors and (k not in best or distance < best[k][0]):
                    best[k] = (distance, max(0, low + end - m), low + end)
        return [(self.items[k][0], *found) for k, found in sorted(best.items())]


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, error_share: float = 0.2, min_words: int = 3, block_chars: int = 20_000_000
) -> DataFrame:
    """``doc_id``, ``item_id``, ``distance`` and ``start``, ``end`` (in words) of every item found in a document."""
    items = benchmark.select("item_id", F.col("text").cast("string")).where("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    item_kind = to_arrow_type(benchmark.schema["item_id"].dataType)
    schema = f"doc_id {id_type}, item_id {item_type}, distance int, start int, end int"
    out = None
    for block in range(blocks):
        part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        sent = docs.sparkSession.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(sent.value, error_share, min_words)
            for batch in batches:
                rows = [(i, match) for i, t in enumerate(batch.column(1)) for match in index.matches(t.as_py())]
                columns = [pa.array([m[k] for _, m in rows], kind) for k, kind in enumerate((item_kind, pa.int32(), pa.int32(), pa.int32()))]
                if rows:
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([i for i, _ in rows])), *columns], ["doc_id", "item_id", "distance", "start", "end"])

        found = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)
        out = found if out is None else out.unionByName(found)
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, error_share: float = 0.2) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; documents without an id are kept."""
    leaked = written(benchmark_matches(docs, benchmark, error_share).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return benchmark_matches(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
