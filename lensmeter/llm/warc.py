"""WARC archives: pages written as records, and a streaming reader.

Payloads are cut into chunks right after the scan: a table with one row per record and chunk number, each with the
digest of the payload up to its end.  Only the last digest of each record meets those of other records; the chunks then go to
their archives in order.  Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the
least id is stored; the others refer to it.

A payload of several chunks becomes a segmented record (a response and its continuations).  Writer and reader hold a few
chunks at a time and never put a payload together; only the scan, whose rows hold whole payloads, needs memory for the longest.

Archives are gzip files of WARC 1.1 records, written by Spark.  A null payload counts as empty.  Null URLs
leave their header out.  Pages without an id are written and read back without one; other pages never refer to them.
Repeated rows yield repeated records; of several rows with the least id and the same payload, each is a response.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.llm.tables import table, written
from lensmeter.storage import new_run_dir

#: Ends every line of an archive; records end with two of them.
LINE = "\r\n"
HTTP_STATUS = "HTTP/1.1 200 OK"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_name(page_id: str | None) -> str:
    return "urn:page-without-id" if page_id is None else f"urn:page:{page_id}"


def page_of(name: str | None) -> str | None:
    """The page id in a record id, or None."""
    return name[len("<urn:page:") : -1] if name and name.startswith("<urn:page:") else None


def _header(**fields) -> str:
    lines = [f"{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None]
    return LINE.join(["WARC/1.1", *lines, "", ""])


def payload_chunks(pages: DataFrame, chunk: int) -> DataFrame:
    """A row for each ``record`` and chunk ``number`` (from 1) of ``page_id``, ``url``, ``html``.

    ``part`` holds the bytes, ``bytes`` and ``sha1`` are the size and the digest of the payload up to the end of the chunk.
    """
    pages = pages.select(
        F.monotonically_increasing_id().alias("record"),
        "page_id",
        F.regexp_replace(F.col("url").cast("string"), r"[\r\n]+", " ").alias("url"),
        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("html"),
    )
    kind = pages.schema["page_id"].dataType.simpleString()
    names = ["record", "page_id", "url", "number", "last", "bytes", "sha1", "part"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = [*batch.schema.types[:3], pa.int32(), pa.bool_(), pa.int64(), pa.binary(), pa.binary()]
            full = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
            out, held = [], 0
            for record, page_id, url, html in zip(*batch.columns):
                payload, sha1 = memoryview(html.as_buffer()), hashlib.sha1()
                fixed = record.as_py(), page_id.as_py(), url.as_py()
                for number, at in enumerate(range(0, max(1, len(payload)), chunk), 1):
                    part = bytes(payload[at : at + chunk])
                    sha1.update(part)
                    end = at + len(part)
                    out.append((*fixed, number, end == len(payload), end, sha1.digest(), part))
                    held += len(part)
                    if held >= 16 * chunk:
                        yield full(out)
                        out, held = [], 0
            if out:
                yield full(out)

    return pages.mapInArrow(run, f"record bigint, page_id {kind}, url string, number int, last boolean, bytes bigint, sha1 binary, part binary")


def record_heads(chunks: DataFrame, revisit_bytes: int) -> DataFrame:
    """One row per record: its page, size, digest, number of chunks and the page it refers to, if any."""
    ends = chunks.where("last").select("record", "page_id", "url", "bytes", "sha1", F.col("number").alias("chunks"))
    first = ends.where(F.col("bytes") >= revisit_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    target = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).cast("string")
    return ends.join(first.where("n > 1").select("sha1", "first"), "sha1", "left").select(
        "record", F.col("page_id").cast("string"), "url", "bytes", "sha1", "chunks", target.alias("target")
    )


class RecordWriter:
    """Makes the WARC records of one page after another, chunk by chunk."""

    def __init__(self, page_id: str | None, url: str | None, size: int, sha1: bytes, chunks: int, target: str | None):
        self._name, self._url, self._size, self._chunks, self.target = page_name(page_id), url, size, chunks, target
        self._digest = f"sha1:{base64.b32encode(sha1).decode()}"
        self._http = f"{HTTP_STATUS}{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: {size}{LINE}{LINE}".encode()

    def first(self, part: bytes = b"") -> bytes:
        """The response with the first chunk, or the revisit of a page with a target."""
        several = self.target is None and self._chunks > 1
        return self._record(
            self._http + part,
            WARC_Type="response" if self.target is None else "revisit",
            WARC_Record_ID=f"<{self._name}>",
            WARC_Profile=None if self.target is None else REVISIT_PROFILE,
            WARC_Refers_To=None if self.target is None else f"<{page_name(self.target)}>",
            WARC_Payload_Digest=self._digest,
            WARC_Segment_Number=1 if several else None,
            Content_Type="application/http; msgtype=response",
        )

    def continuation(self, number: int, part: bytes) -> bytes:
        return self._record(
            part,
            WARC_Type="continuation",
            WARC_Record_ID=f"<{self._name}:{number}>",
            WARC_Segment_Number=number,
            WARC_Segment_Origin_ID=f"<{self._name}>",
            WARC_Segment_Total_Length=len(self._http) + self._size if number == self._chunks else None,
        )

    def _record(self, block: bytes, **fields) -> bytes:
        head = _header(**fields, WARC_Date="1970-01-01T00:00:00Z", WARC_Target_URI=self._url, Content_Length=len(block))
        return head.encode() + block + b"\r\n\r"  # the text writer adds the last line feed


def archive_records(pages: DataFrame, revisit_bytes: int, chunk: int) -> DataFrame:
    """``record``: the WARC records of all pages, those of each page one after another."""
    chunks = written(payload_chunks(pages, chunk), "page-chunks", compression="zstd")
    heads = record_heads(chunks, revisit_bytes).withColumn("number", F.lit(0))
    # The head of a record sorts before its chunks, so a task knows what to write before it reads a payload.
    ordered = heads.unionByName(chunks.select("record", "number", "part"), allowMissingColumns=True).repartition("record").sortWithinPartitions("record", "number")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            out, held = [], 0
            for number, part, *head in zip(*batch.columns):
                number = number.as_py()
                if number == 0:
                    writer = RecordWriter(*(v.as_py() for v in head))
                if (number == 0) != (writer.target is not None):
                    continue  # the head of a response, or a chunk of a revisit
                out.append(writer.first(part.as_py() or b"") if number < 2 else writer.continuation(number, part.as_py()))
                held += len(out[-1])
                if held >= 16 * chunk:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                    out, held = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    return ordered.select("number", "part", "page_id", "url", "bytes", "sha1", "chunks", "target").mapInArrow(run, "record binary")


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 0, chunk: int = 1 << 20) -> None:
    """Write ``page_id``, ``url``, ``html`` as archives into the new folder ``path``."""
    records = archive_records(pages, revisit_bytes, chunk).select(F.col("record").cast("string"))
    records.write.option("lineSep", "\n").option("compression", "gzip").text(path)


class RecordReader:
    """Puts records together from the lines of archives, one line at a time."""

    def __init__(self):
        self._fields: dict[str, str] | None = None
        self._left, self._in_http = 0, False
        self._page: dict | None = None
        self._sha1 = hashlib.sha1()

    def _begin(self) -> dict | None:
        """Start on the block of the record whose header has ended; returns the page before, if this is a new one."""
        fields, done = self._fields, None
        self._left = int(fields["Content-Length"])
        if fields["WARC-Type"] != "continuation":
            done, self._sha1, self._in_http = self.finish(), hashlib.sha1(), True
            self._page = {
                "page_id": page_of(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"], "refers_to": page_of(fields.get("WARC-Refers-To")),
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": 0, "segments": 0,
            }
        self._page["segments"] += 1
        self._fields = None
        return done

    def feed(self, line: bytes) -> dict | None:
        """Take the next line, without its line feed; returns a page once the next one begins."""
        if self._left:
            data = (line + b"\n")[: self._left]
            self._left -= len(data)
            if not self._in_http:
                self._sha1.update(data)
                self._page["payload_bytes"] += len(data)
            elif line == b"\r":
                self._in_http = False
            elif line.startswith(b"Content-Length:"):
                self._page["declared_bytes"] = int(line[15:])
        elif self._fields is not None:
            if line == b"\r":
                return self._begin()
            name, _, value = line.decode("utf-8").rstrip("\r").partition(": ")
            self._fields[name] = value
        elif line.startswith(b"WARC/"):
            self._fields = {}
        return None

    def finish(self) -> dict | None:
        """The page read last; the digest of a stored payload is that of the bytes read."""
        page, self._page = self._page, None
        if page and page["record_type"] == "response":
            page["payload_digest"] = base64.b32encode(self._sha1.digest()).decode()
        elif page:
            page["payload_bytes"] = page["declared_bytes"]
        return page


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page of the archives under ``path``: id, size and digest of its payload, record type, target and number of segments."""
    schema = "page_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, segments int"
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = RecordReader()
        kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int32()]
        table_of = lambda pages: pa.RecordBatch.from_arrays([pa.array([p[n] for p in pages], k) for n, k in zip(names, kinds)], names)
        for batch in batches:
            # A gzip file is read by one task from start to end, so its lines arrive in order.
            pages = [page for line in batch.column(0).cast(pa.binary()) if (page := reader.feed(line.as_py()))]
            if pages:
                yield table_of(pages)
        if last := reader.finish():
            yield table_of([last])

    return spark.read.option("lineSep", "\n").text(path).mapInArrow(run, schema)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to archives in the work folder and list what reading them gives."""
    pages, path = table(spark, tables, "pages"), new_run_dir(spark, "warc")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    found = read_archives(spark, path)
    return found.withColumns({"page_id": F.col("page_id").cast(kind), "refers_to": F.col("refers_to").cast(kind)})
