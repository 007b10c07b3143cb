"""Passages that repeat across documents, found with merged Burrows-Wheeler transforms.

A byte is removed where a string of ``length`` bytes around it also starts in a document with a
smaller id.  Every such string is given a key, the least hash among its parts, so that
neighbouring strings mostly share one; equal strings have equal keys wherever they occur.

1. Runs of strings with a common key form short pieces.  Two filters of bounded size mark the keys that
   occur in two documents, and those that come with different pieces.  They may mark too many keys but never miss one.
   Where a repeated key always has the same piece, the least document of the key settles it.
2. The other repeated pieces go to ranges of keys.  Each range sorts its distinct pieces into
   Burrows-Wheeler transforms (shards) of bounded size.  Where a common passage ends, each document goes on with
   another piece of the same key; ranges with too many pieces are dealt out again, string by string.
3. The shards of a range are merged by refining their interleaving: each round sorts
   it by one more character, without sorting suffixes again.  Rows that still lie
   in one interval after ``length`` rounds share a prefix of that length: a repeated string.
4. Which strings of a piece stand in an earlier document goes back to the task's places of the piece.

Of equal pieces in one task only those of the least document wait for an answer; the others are removed at
once.  A passage that stands in a third of all documents thus adds a few pieces per task to its range.  Null and empty texts and those under ``length`` bytes stay as they are.  Rows
that repeat an id count as the same document.  Documents without an id stay as they are and count for no other.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.llm.tables import table, written

LENGTH = 50
#: A key is the least hash of the 24-byte parts of a string.
PART = 24
PARTS = LENGTH - PART + 1
#: Bytes that are hashed at a time, pieces that a task gathers at a time, and pieces of a shard.
STEP = 1 << 17
POOL = 200_000
SHARD = 1024
#: Pieces whose keys a task sorts before it sends them, and parts that it sends together.
KEYED = 1 << 20
SENT = 64
#: Bytes that tell apart the keys of a range (equal ones only mark a key too many) and the pieces of a key.
KEY = 3
DIGEST = 6
#: Uses of pieces whose strings are taken apart at a time, and differing pieces whose transforms are merged at a time.
LOT = 1 << 14
MERGED = 1 << 12
#: Columns of a row of gathered pieces, all binary.  Pieces gathered together share a pool, which has one row at most for each part.
NAMES = ("keys", "letters", "documents", "sizes", "counts", "starts", "ends")
GATHERED = "pool binary, part bigint, " + ", ".join(f"{n} binary" for n in NAMES)
RANGES = pa.schema([("doc_id", pa.int64()), ("ranges", pa.list_(pa.int32()))])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def string_keys(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key of each string of LENGTH bytes in ``data`` (uint8), and the hash of each part."""
    n = len(data) - PART + 1
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data).data, strides=(1,))
    least = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    least += _mixed(words[8 : 8 + n])
    least += words[16 : 16 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    parts = least = _mixed(least)
    span = 1
    while 2 * span <= PARTS:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = PARTS - span
    return (np.minimum(least[: len(least) - rest], least[rest:]) if rest else least), parts


def pieces_of(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, starts, ends and digests of the pieces of ``data``, texts one after another that stop at ``ends``."""
    for at in range(0, max(0, len(data) - LENGTH + 1), STEP):
        keys, parts = string_keys(data[at : at + STEP + LENGTH - 1])
        inside = np.ones(len(keys), bool)
        near = ends[np.searchsorted(ends, at, "right") : np.searchsorted(ends, at + len(keys) + LENGTH, "right")] - at
        crossing = (near[:, None] - np.arange(1, LENGTH)).ravel()
        inside[crossing[(crossing >= 0) & (crossing < len(keys))]] = False
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (inside[1:] != inside[:-1])
        places = np.arange(len(keys))
        fresh |= (places - np.maximum.accumulate(np.where(fresh, places, 0))) % PARTS == 0
        starts = np.flatnonzero(fresh)
        stops = np.append(starts[1:], len(keys))
        good = inside[starts]
        starts, stops = starts[good], stops[good]
        # The digest of a piece sums the hashes of its parts, each times its place.
        plain = np.append(np.uint64(0), np.cumsum(parts))
        placed = np.append(np.uint64(0), np.cumsum(parts * np.arange(1, len(parts) + 1, dtype=np.uint64)))
        last = stops + PARTS - 1
        digest = placed[last] - placed[starts] - starts.astype(np.uint64) * (plain[last] - plain[starts])
        yield _mixed(keys[starts]), at + starts, at + stops + LENGTH - 1, _mixed(digest + (stops - starts).astype(np.uint64))


def transform(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of distinct pieces, and their order in it.

    Characters are bytes plus one; 0 ends a piece.  Rows are the rotations of each piece, so the
    first rows start with the ends of the pieces, in order.
    """
    sizes = np.array([len(p) + 1 for p in pieces])
    first = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8) + np.uint8(1)
    start, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
    offset = np.arange(len(text)) - start
    key, span = np.zeros(len(text), np.int64), 7
    for i in range(span):
        key = key << 8 | text[start + (offset + i) % size]
    while True:
        order = np.argsort(key)
        fresh = key[order[1:]] != key[order[:-1]]
        if fresh.all():
            break
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.append(0, fresh))
        key = rank * len(text) + rank[start + (offset + span) % size]
        span *= 2
    previous = text[start + (offset - 1) % size]
    return previous[order], np.searchsorted(first, order[: len(pieces)], "right") - 1


def merged_intervals(shards: list[np.ndarray], depth: int) -> np.ndarray:
    """For each row of the shards, one after another, the interval of rows that share its first ``depth`` characters."""
    symbols = np.concatenate(shards)
    after = np.concatenate([np.argsort(s, kind="stable") for s in shards])  # the row that each row of a shard comes from
    moved, at = np.empty(len(symbols), np.int32), 0
    for s in shards:
        moved[at + after[at : at + len(s)]] = np.arange(at, at + len(s))
        at += len(s)
    rows, interval = np.arange(len(symbols), dtype=np.int32), np.zeros(len(symbols), np.int32)
    for _ in range(depth):
        current = symbols[rows]
        order = np.argsort(current, kind="stable")
        current, interval, rows = current[order], interval[order], moved[rows[order]]
        interval = np.cumsum(np.append(False, (current[1:] != current[:-1]) | (interval[1:] != interval[:-1])), dtype=np.int32)
    out = np.empty(len(symbols), np.int32)
    out[rows] = interval
    return out


def least_documents(shards: list[tuple[np.ndarray, np.ndarray]]) -> list[list[np.ndarray]]:
    """For each shard (transform, least document of each piece in order) and each step back from the end of the
    pieces, the least document that has the string starting there; steps that start no whole string are left out."""
    interval = merged_intervals([s for s, _ in shards], LENGTH)
    most = np.iinfo(np.int64).max
    least, at, found = np.full(interval.max() + 1, most), 0, []
    for symbols, documents in shards:
        back = np.empty(len(symbols), np.int64)
        back[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
        rows, alive, steps = np.arange(len(documents)), np.ones(len(documents), bool), []
        for step in range(1, LENGTH + PARTS):
            alive = alive & (symbols[rows] != 0)
            rows = back[rows]
            if step >= LENGTH:
                here = np.where(alive, interval[at + rows], -1)
                np.minimum.at(least, here[alive], documents[alive])
                steps.append(here)
        found.append(steps)
        at += len(symbols)
    return [[np.where(here >= 0, least[here], most) for here in steps] for steps in found]


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, all bytes and the end of each text of a batch with ``doc_id`` and ``text``."""
    texts = batch.column(1).cast(pa.large_binary())
    texts = pa.array(texts.to_pylist(), pa.large_binary()) if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return batch.column(0).to_numpy(zero_copy_only=False), data, offsets[1:] - offsets[0]


def _packed(values: np.ndarray, size: int) -> np.ndarray:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]


def _unpacked(rows: pd.Series, size: int) -> np.ndarray:
    data = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, size)
    return np.pad(data, ((0, 0), (0, 8 - size))).view("<u8").ravel()


def freeing(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work``, after which the free memory goes back to the system: Spark keeps idle Python workers, with all they hold, beside busy ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return run


def key_rows(batches: Iterator[pa.RecordBatch], range_bits: int) -> Iterator[pa.RecordBatch]:
    """Shortened keys and digests of the pieces of ``batches``, by the first ``range_bits`` (3 or more) bits of the keys.

    Of a key's equal pieces in up to KEYED ones, one is kept, or two if they are in different documents.
    """
    low = np.uint64(range_bits)
    pool, size = np.empty((3, KEYED + STEP), np.uint64), 0

    def sent() -> Iterator[pa.RecordBatch]:
        eighth = (pool[0, :size] >> np.uint64(61)).astype(np.uint8)
        for i in range(8):
            key, doc, digest = pool[:, :size][:, eighth == i]
            if not len(key):
                continue
            order = np.argsort(key)
            key, doc, digest = key[order], doc[order], digest[order]
            same = np.append(False, key[1:] == key[:-1])
            first = np.flatnonzero(~same)
            other = np.append(False, doc[1:] != doc[:-1]) & same
            twice = first[np.logical_or.reduceat(other, first)]
            varied = np.flatnonzero(same & np.append(False, digest[1:] != digest[:-1]))
            chosen = np.sort(np.concatenate([first, twice, varied]))
            key, digest = key[chosen], digest[chosen]
            part = (key >> (np.uint64(64) - low)).astype(np.int64)
            short, digest = _packed(key << low >> np.uint64(64 - 8 * KEY), KEY), _packed(digest, DIGEST)
            present, cuts = np.unique(part, return_index=True)
            rows = [(i, short[a:b].tobytes(), digest[a:b].tobytes()) for i, a, b in zip(present.tolist(), cuts, np.append(cuts[1:], len(part)))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "keys", "digests"])

    for batch in batches:
        ids, data, ends = _texts(batch)
        for key, start, _, digest in pieces_of(data, ends):
            new = slice(size, size + len(key))
            pool[0, new], pool[1, new], pool[2, new] = key, ids[np.searchsorted(ends, start, "right")].view(np.uint64), digest
            size = new.stop
            if size >= KEYED:
                yield from sent()
                size = 0
    yield from sent()


def _key_filters(docs: DataFrame, range_bits: int, filter_bits: int) -> bytes:
    """Two bits for each group of keys (by their first ``filter_bits`` bits): whether one of them is in two documents, and with different pieces."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return key_rows(batches, range_bits)

    def marked(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys, digests = _unpacked(rows["keys"], KEY), _unpacked(rows["digests"], DIGEST)
        order = np.argsort(keys)
        keys, digests = keys[order], digests[order]
        bits = np.zeros((1 << (filter_bits - range_bits), 2), bool)
        slots, same = (keys[1:] >> np.uint64(8 * KEY - filter_bits + range_bits)).astype(np.int64), keys[1:] == keys[:-1]
        bits[slots[same], 0] = True
        bits[slots[same & (digests[1:] != digests[:-1])], 1] = True
        return pd.DataFrame({"part": [key[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    found = docs.mapInArrow(freeing(keys), "part bigint, keys binary, digests binary").groupBy("part").applyInPandas(marked, "part bigint, bits binary")
    found = written(found, "passage-filters")  # an iterator to the driver would compute one partition after another
    size = 1 << (filter_bits - range_bits - 2)
    out = bytearray(size << range_bits)
    for part, bits in found.toLocalIterator():
        out[part * size : (part + 1) * size] = bits
    return bytes(out)


def waiting_uses(uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Splits uses (rows: piece, document, start, size) into those of each piece's least document, by piece, and the others."""
    uses = uses[:, np.lexsort((uses[1], uses[0].view(np.uint64)))]
    fresh = np.append(True, uses[0, 1:] != uses[0, :-1])[: uses.shape[1]]
    own = uses[1] == uses[1, fresh][np.cumsum(fresh) - 1]
    return uses[:, own], uses[:, ~own]


def answers_by_key(texts: list[bytes], documents: np.ndarray) -> np.ndarray:
    """The :func:`answers` of many pieces, about MERGED at a time; pieces with a common key stay together."""
    lots = len(texts) // MERGED + 1
    if lots == 1:
        return answers(texts, documents)
    out = np.empty((2, len(texts)), np.uint8)
    lot = np.concatenate([
        string_keys(np.frombuffer(b"".join(t[:LENGTH] for t in texts[at : at + MERGED]), np.uint8))[0][::LENGTH] % np.uint64(lots)
        for at in range(0, len(texts), MERGED)
    ])
    order = np.argsort(lot, kind="stable")
    for chosen in np.split(order, np.flatnonzero(np.diff(lot[order])) + 1):
        out[:, chosen] = answers([texts[i] for i in chosen.tolist()], documents[chosen])
    return out


def answers(texts: list[bytes], documents: np.ndarray) -> np.ndarray:
    """For each piece and its document: the nearest and the farthest string, counted back from the last one of the
    piece, that stands in a smaller document; the first exceeds the second where there is none."""
    number: dict[bytes, int] = {}
    numbers = np.array([number.setdefault(t, len(number)) for t in texts])
    distinct = list(number)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, numbers, documents)
    lots = range(0, len(distinct), SHARD)
    shards = [transform(distinct[at : at + SHARD]) for at in lots]
    found = least_documents([(symbols, least[at + order]) for at, (symbols, order) in zip(lots, shards)])
    steps = np.empty((PARTS, len(distinct)), np.int64)
    for at, (_, order), rows in zip(lots, shards, found):
        steps[:, at + order] = rows
    hit = steps[:, numbers] < documents
    return np.where(hit.any(axis=0), [hit.argmax(axis=0), PARTS - 1 - hit[::-1].argmax(axis=0)], [[1], [0]]).astype(np.uint8)


def joined_ranges(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """One row for each document, with its ranges joined where they meet."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])))
    bounds = np.stack([start[first], np.maximum.reduceat(end, first)], axis=1)
    own = np.flatnonzero(np.append(True, doc[first][1:] != doc[first][:-1]))
    lists = pa.ListArray.from_arrays(np.append(own * 2, bounds.size).astype(np.int32), pa.array(bounds.ravel().astype(np.int32)))
    return pa.RecordBatch.from_arrays([pa.array(doc[first][own]), lists], ["doc_id", "ranges"])


def _rows(rows: list[dict], pool: bytes) -> pa.RecordBatch:
    """One batch of gathered pieces: each row has a ``part`` and some of NAMES."""
    filled = [pa.array([bytes(r[n]) if n in r else None for r in rows], pa.binary()) for n in NAMES]
    return pa.RecordBatch.from_arrays([pa.array([pool] * len(rows), pa.binary()), pa.array([r.get("part") for r in rows], pa.int64()), *filled], ["pool", "part", *NAMES])


def strings_apart(letters: bytes, documents: np.ndarray, sizes: np.ndarray, counts: np.ndarray, starts: np.ndarray, first_part: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Rows with the strings of some pieces as pieces of their own, dealt over ``parts`` parts by a hash of the whole string.

    Of equal strings only those of the least document wait for an answer, as with pieces.
    """
    ends = np.cumsum(sizes, dtype=np.int64)
    begins, strings = ends - sizes, sizes.astype(np.int64) - (LENGTH - 1)
    piece = np.repeat(np.arange(len(sizes)), counts)
    for at in range(0, len(piece), LOT):
        used, start = piece[at : at + LOT], starts[at : at + LOT].astype(np.int64)
        low, high = used[0], used[-1] + 1
        number: dict[bytes, int] = {}
        numbers = np.array([number.setdefault(letters[i : i + LENGTH], len(number)) for a, b in zip(begins[low:high].tolist(), ends[low:high].tolist()) for i in range(a, b - LENGTH + 1)])
        distinct = list(number)
        part = np.fromiter((xxhash.xxh64_intdigest(t) % parts for t in distinct), np.int64, len(distinct))
        order = np.argsort(part, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        each, first = strings[used], np.cumsum(strings[low:high]) - strings[low:high]
        step = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        string = place[numbers[np.repeat(first[used - low], each) + step]]
        uses = np.stack([string, np.repeat(documents[used], each), np.repeat(start, each) + step, np.full(len(step), LENGTH)])
        own, rest = waiting_uses(uses)
        rows = []
        if rest.shape[1]:
            ids, lists = joined_ranges(rest[1], rest[2], rest[2] + LENGTH).columns
            bounds = lists.values.to_numpy()
            rows.append({"documents": np.repeat(ids.to_numpy(), np.diff(lists.offsets.to_numpy()) // 2), "starts": bounds[0::2], "ends": bounds[1::2]})
        present, cuts = np.unique(part[order][own[0]], return_index=True)
        for i, a, b in zip(present.tolist(), cuts, np.append(cuts[1:], own.shape[1])):
            string, doc, start, size = own[:, a:b]
            first = np.flatnonzero(np.append(True, string[1:] != string[:-1]))
            texts = b"".join(distinct[j] for j in order[string[first]].tolist())
            counts = np.diff(np.append(first, b - a)).astype("<i4")
            rows.append({"part": first_part + i, "keys": b"", "letters": texts, "documents": doc[first], "sizes": size[first].astype(np.uint8), "counts": counts, "starts": start.astype("<i4")})
        yield _rows(rows, uuid.uuid4().bytes)


def without_full_parts(built: DataFrame, first_part: int, most_pieces: int, bytes_per_part: int) -> DataFrame:
    """Gathered pieces with every part of over ``most_pieces`` differing ones dealt out again, string by string, from ``first_part`` on."""
    pieces = F.octet_length("sizes") - F.octet_length("keys") / 8
    full = written(built.where("part is not null").groupBy("part").agg(F.sum(pieces).cast("long").alias("pieces")).where(F.col("pieces") > most_pieces), "passage-full-parts")
    total = full.agg(F.sum("pieces")).first()[0]
    if not total:
        return built
    parts = total * PARTS * LENGTH // bytes_per_part + 1

    def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pool, part, *values in zip(*batch.columns):
                keys, letters, documents, sizes, counts, starts = (v.as_py() for v in values)
                n, documents, sizes = len(keys) // 8, np.frombuffer(documents, "<i8"), np.frombuffer(sizes, np.uint8)
                counts, starts = np.frombuffer(counts, "<i4"), np.frombuffer(starts, "<i4")
                uses = int(counts[:n].sum())
                if n:
                    yield _rows([{"part": part.as_py(), "keys": keys, "letters": b"", "documents": documents[:n], "sizes": sizes[:n], "counts": counts[:n], "starts": starts[:uses]}], pool.as_py())
                yield from strings_apart(letters, documents[n:], sizes[n:], counts[n:], starts[uses:], first_part, parts)

    dealt = built.join(full, "part", "left_semi").select("pool", "part", *NAMES[:6]).mapInArrow(apart, GATHERED)
    return built.join(full, "part", "left_anti").select("pool", "part", *NAMES).unionByName(written(dealt, "passage-strings", compression="zstd"))


def repeated_ranges(docs: DataFrame, bytes_per_range: int = 1 << 20, most_filter_bits: int = 29, most_pieces: int = 100_000) -> DataFrame:
    """``doc_id`` and ``ranges`` (starts and ends in bytes, in turn) of what repeats from documents with smaller ids.

    ``doc_id`` is an integer.  Each filter takes ``2 ** most_filter_bits`` bits at most, whatever the input; fuller ones mean more work, not other results.
    Ranges of keys with more than ``most_pieces`` differing pieces are dealt out again, with the same results.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8").alias("text")).where("doc_id is not null")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = max(3, (total // bytes_per_range).bit_length())
    filter_bits = max(range_bits + 3, min(most_filter_bits, range_bits + 8 * KEY, (total // 4).bit_length()))
    sent = docs.sparkSession.sparkContext.broadcast(_key_filters(docs, range_bits, filter_bits))
    # Each pool of pieces has a row for every part, so large inputs get several ranges in a part.
    part_bits = min(range_bits, max(9, range_bits - 3))

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.frombuffer(sent.value, np.uint8)
        texts: dict[bytes, int] = {}
        plain, mixed = [np.zeros((4, 0), np.int64)], [np.zeros((4, 0), np.int64)]

        def flush() -> Iterator[pa.RecordBatch]:
            (keyed, rest), (lettered, more) = (waiting_uses(np.concatenate(uses, axis=1)) for uses in (plain, mixed))
            del plain[1:], mixed[1:]
            _, doc, start, size = np.concatenate([rest, more], axis=1)
            rows = [{"documents": doc, "starts": start.astype("<i4"), "ends": (start + size).astype("<i4")}] if len(doc) else []
            parts = [(keyed[0].view(np.uint64) >> np.uint64(64 - part_bits)).astype(np.int64), lettered[0] >> 32]
            distinct, pool = list(texts), uuid.uuid4().bytes
            for part in np.union1d(*parts).tolist():
                (a, b), (c, d) = (np.searchsorted(p, [part, part + 1]) for p in parts)
                piece, doc, start, size = np.concatenate([keyed[:, a:b], lettered[:, c:d]], axis=1)
                first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]) | (np.arange(len(piece)) == b - a))
                keys = piece[first[first < b - a]]
                letters = b"".join(distinct[i] for i in (piece[first[first >= b - a]] & 0xFFFFFFFF).tolist())
                counts = np.diff(np.append(first, len(piece))).astype("<i4")
                rows.append({"part": part, "keys": keys, "letters": letters, "documents": doc[first], "sizes": size[first].astype(np.uint8), "counts": counts, "starts": start.astype("<i4")})
                if len(rows) >= SENT:
                    yield _rows(rows, pool)
                    rows = []
            if rows:
                yield _rows(rows, pool)
            texts.clear()

        for batch in batches:
            ids, data, ends = _texts(batch)
            begins, octets = np.append(0, ends[:-1]), memoryview(data)
            for key, start, end, _ in pieces_of(data, ends):
                slot = key >> np.uint64(64 - filter_bits)
                marks = seen[slot >> np.uint64(2)] >> (slot << np.uint64(1) & np.uint64(7)).astype(np.uint8) & 3
                doc = np.searchsorted(ends, start, "right")
                uses = np.stack([key.view(np.int64), ids[doc], start - begins[doc], end - start])
                plain.append(uses[:, marks == 1])
                varied = marks > 1
                numbers = [texts.setdefault(bytes(octets[a:b]), len(texts)) for a, b in zip(start[varied].tolist(), end[varied].tolist())]
                uses = uses[:, varied]
                uses[0] = (key[varied] >> np.uint64(64 - part_bits)).astype(np.int64) << 32 | np.array(numbers, np.int64)
                mixed.append(uses)
                if sum(u.shape[1] for u in plain) + sum(u.shape[1] for u in mixed) >= POOL:
                    yield from flush()
        yield from flush()

    built = written(docs.mapInArrow(freeing(gathered), GATHERED), "passage-pieces", compression="zstd")
    built = without_full_parts(built, 1 << part_bits, most_pieces, bytes_per_range)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        keys, documents = ([np.frombuffer(v, "<i8") for v in rows[c]] for c in ("keys", "documents"))
        sizes = [np.frombuffer(v, np.uint8) for v in rows["sizes"]]
        _, number = np.unique(np.concatenate(keys), return_inverse=True)
        key_documents = np.concatenate([d[: len(k)] for k, d in zip(keys, documents)])
        least = np.full(len(number), np.iinfo(np.int64).max)
        np.minimum.at(least, number, key_documents)
        farthest = np.concatenate([s[: len(k)] for k, s in zip(keys, sizes)]) - np.uint8(LENGTH)
        by_key = np.where(least[number] < key_documents, [np.zeros_like(farthest), farthest], [[1], [0]]).astype(np.uint8)
        texts = []
        for letters, k, s in zip(rows["letters"], keys, sizes):
            ends = np.cumsum(s[len(k) :], dtype=np.int64).tolist()
            texts += [letters[a:b] for a, b in zip([0, *ends], ends)]
        by_text = answers_by_key(texts, np.concatenate([d[len(k) :] for k, d in zip(keys, documents)])) if texts else np.zeros((2, 0), np.uint8)
        found, a, c = [], 0, 0
        for k, d in zip(keys, documents):
            b, e = a + len(k), c + len(d) - len(k)
            found.append(np.concatenate([by_key[:, a:b], by_text[:, c:e]], axis=1).tobytes())
            a, c = b, e
        return pd.DataFrame({"pool": rows["pool"], "part": rows["part"], "found": found})

    ranged = built.where("part is not null")
    found = ranged.select("pool", "part", *NAMES[:4]).groupBy("part").applyInPandas(merge, "pool binary, part bigint, found binary")

    def answered(pieces: pa.Table, found: pa.Table) -> pa.Table:
        """The ranges of a pool's documents; those of a document come joined, in one row."""
        answer, hits = dict(zip(found["part"].to_pylist(), found["found"])), [np.zeros((3, 0), np.int64)]
        for part, documents, sizes, counts, starts in zip(*(pieces[c] for c in ("part", *NAMES[2:6]))):
            sizes, starts = np.frombuffer(sizes.as_py(), np.uint8), np.frombuffer(starts.as_py(), "<i4")
            use = np.repeat(np.arange(len(sizes)), np.frombuffer(counts.as_py(), "<i4"))
            near, far = np.frombuffer(answer[part.as_py()].as_py(), np.uint8).reshape(2, -1).astype(np.int64)[:, use]
            last = starts + sizes.astype(np.int64)[use]
            hit = near <= far
            hits.append(np.stack([np.frombuffer(documents.as_py(), "<i8")[use][hit], (last - LENGTH - far)[hit], (last - near)[hit]]))
        hits = np.concatenate(hits, axis=1)
        return pa.Table.from_batches([joined_ranges(*hits)] if hits.size else [], RANGES)

    def at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents, starts, ends in zip(*(c.to_pylist() for c in batch.columns)):
                yield joined_ranges(np.frombuffer(documents, "<i8"), np.frombuffer(starts, "<i4"), np.frombuffer(ends, "<i4"))

    schema = "doc_id bigint, ranges array<int>"
    waited = ranged.select("pool", "part", *NAMES[2:6]).groupBy("pool").cogroup(found.groupBy("pool")).applyInArrow(answered, schema)
    parts = waited.unionByName(built.where("part is null").select("documents", "starts", "ends").mapInArrow(at_once, schema))
    return parts.groupBy("doc_id").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def without_ranges(text: bytes, ranges: np.ndarray | None) -> tuple[bytes, int]:
    """``text`` without the ranges, which may overlap, and how many runs were removed."""
    if ranges is None or not len(ranges):
        return text, 0
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, ranges[0::2], 1)
    np.add.at(change, ranges[1::2], -1)
    gone = np.cumsum(change[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def with_filter(docs: DataFrame, ids: DataFrame, most_bits: int = 28, column: str = "doc_id") -> DataFrame:
    """``docs`` with ``listed``: false only where ``column``, an integer in both tables, isn't in ``ids``.

    The filter has ``2 ** most_bits`` bits at most, whatever the input; a fuller one is true more often.
    """
    bits = max(16, min(most_bits, (32 * ids.count()).bit_length()))
    slot = F.shiftrightunsigned(F.xxhash64(F.col(column).cast("long")), 64 - bits)

    def block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        marks = np.zeros(1 << 16, bool)
        marks[rows["slot"].to_numpy() & 0xFFFF] = True
        return pd.DataFrame({"block": [key[0]], "marks": [np.packbits(marks).tobytes()]})

    blocks = ids.select(slot.alias("slot")).withColumn("block", F.shiftright("slot", 16)).groupBy("block").applyInPandas(block, "block bigint, marks binary")
    blocks = written(blocks, "listed-filters")
    out = bytearray(1 << (bits - 3))
    for at, marks in blocks.toLocalIterator():
        out[at << 13 : (at + 1) << 13] = marks
    sent = docs.sparkSession.sparkContext.broadcast(bytes(out))

    @F.arrow_udf("boolean")
    def listed(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy(zero_copy_only=False)
        return pa.array((np.frombuffer(sent.value, np.uint8)[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool))

    return docs.withColumn("listed", listed(slot))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Size of every document, what is removed from it, and the digest of the rest.

    Only texts that may lose something are moved, compressed, to meet their ranges.
    """
    docs = table(spark, tables, "documents").select("doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for doc_id, text, packed, ranges in zip(*batch.columns):
                text = codec.decompress(packed.as_py()) if packed.is_valid else (text.as_py() or "").encode("utf-8")
                kept, runs = without_ranges(text, ranges.values.to_numpy() if ranges.is_valid else None)
                rows.append((doc_id.as_py(), len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = written(repeated_ranges(docs), "passage-ranges")

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        codec = zstandard.ZstdCompressor()
        return pa.array((codec.compress((t.as_py() or "").encode("utf-8")) for t in texts), pa.binary())

    marked = with_filter(docs, found)
    losing = marked.where("listed").select("doc_id", packed("text").alias("packed")).join(found, "doc_id", "left").withColumn("text", F.lit(None).cast("string"))
    whole = marked.where("not listed").withColumns({"packed": F.lit(None).cast("binary"), "ranges": F.lit(None).cast("array<int>")})
    columns = ["doc_id", "text", "packed", "ranges"]
    return losing.select(columns).unionByName(whole.select(columns)).mapInArrow(
        freeing(cut), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
