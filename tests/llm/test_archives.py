import base64
import hashlib

from pyspark.sql import functions as F

from lensmeter.llm import warc

PAGES = "page_id long, url string, html string, record string, number string"


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_payloads_are_cut_into_chunks_with_running_digests(spark):
    html = "é漢\r\n" * 50 + "end"
    rows = warc.payload_chunks(spark.createDataFrame([(7, "u", html, "x", "y"), (8, None, None, "x", "y")], PAGES), chunk=64).orderBy("page_id", "number").collect()
    payload = html.encode()
    long, empty = [r for r in rows if r.page_id == 7], [r for r in rows if r.page_id == 8]
    assert [r.number for r in long] == list(range(1, -(-len(payload) // 64) + 1)) and max(len(r.part) for r in long) == 64
    assert b"".join(r.part for r in long) == payload
    for r in long:
        assert r.bytes == min(64 * r.number, len(payload)) and r.sha1 == hashlib.sha1(payload[: r.bytes]).digest()
    assert [r.last for r in long] == [False] * (len(long) - 1) + [True]
    assert [(r.number, r.last, r.bytes, bytes(r.part)) for r in empty] == [(1, True, 0, b"")]


def test_every_page_is_read_back_as_written(spark, scratch):
    long = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n漢" * 99
    pages = [(9, "a", long), (4, "b", long), (4, "b", long), (None, "c", long), (None, None, "alone"), (1, "d\nx", ""), (3, "e", None), (6, "f", "\n" * 500), (8, "g", "short"), (2, "h", "short")]
    spark_pages = spark.createDataFrame([(*p, "x", "y") for p in pages], PAGES).repartition(3)
    warc.write_archives(spark_pages, scratch, revisit_bytes=10, chunk=101)
    found = warc.read_archives(spark, scratch).collect()

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        ids = [i for i, _, h in pages if i is not None and (h or "").encode() == payload]
        target = min(ids) if len(payload) >= 10 and ids and min(ids) != page_id else None
        expected.append((str(page_id), len(payload), sha1(payload), "response" if target is None else "revisit", str(target), 1 if target is not None else max(1, -(-len(payload) // 101))))
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, str(r.refers_to), r.segments) for r in found) == sorted(expected)


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], PAGES), scratch)
    assert warc.read_archives(spark, scratch).count() == 0


def test_query_lists_every_page(spark, data_dir):
    found = warc.archived_pages(spark, f"{data_dir}/odd")
    pages = spark.read.parquet(f"{data_dir}/odd/pages.parquet")
    key = lambda rows: sorted(map(str, rows.collect()))
    size = F.coalesce(F.octet_length("html"), F.lit(0)).cast("long").alias("payload_bytes")
    assert key(found.select("page_id", "payload_bytes")) == key(pages.select("page_id", size))
