"""Publishing views to outside stores.

* :func:`replace_table` replaces the rows of a relational table in the
  Spark catalog (created when missing) and reads it back.
* :func:`replace_jdbc_table` does the same through JDBC for an external
  database; the table is truncated and refilled in one overwrite, which is
  an export, not an atomic swap.
* :class:`DocumentCollection` keeps a document collection as versioned
  JSON-lines folders and a pointer, so readers never see a half-filled
  collection; ``format`` can name a document-store connector instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lensmeter.storage import Files


def replace_table(spark: SparkSession, view: DataFrame, table: str, location: str) -> DataFrame:
    """Replace the contents of catalog table ``table`` (data kept at ``location``); read it back."""
    view.write.mode("overwrite").option("path", location).saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def replace_jdbc_table(
    spark: SparkSession, view: DataFrame, url: str, table: str, properties: dict | None = None,
    column_types: str | None = None,
) -> DataFrame:
    """Truncate-and-refill a JDBC table with ``view`` and read it back.

    ``column_types`` (``createTableColumnTypes``) fixes text column types
    when the table has to be created.
    """
    props = dict(properties or {})
    writer = view.write.mode("overwrite").option("truncate", "true")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, properties=props)


class DocumentCollection:
    """A collection of documents replaced whole, one version at a time."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "json", options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})
        self.files = Files(spark)

    def replace(self, docs: DataFrame) -> int:
        """Write ``docs`` as a new version and make it the live one."""
        version = self.files.next_version(self.root, self.root)
        tmp = f"{self.root}/_tmp-{uuid.uuid4().hex}"
        docs.write.format(self.fmt).options(**self.options).mode("errorifexists").save(tmp)
        self.files.commit_folder(tmp, f"{self.root}/v={version}")
        self.files.publish_pointer(self.root, version, {})
        return version

    def read(self) -> DataFrame:
        cur = self.files.latest_pointer(self.root)
        if not cur:
            raise RuntimeError("the collection has no published version")
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if self.fmt == "json":
            reader = reader.schema("meridian double, index string, lab string, count bigint")
        return reader.load(f"{self.root}/v={cur['version']}")


class RejectsFound(ValueError):
    """Raised in strict mode when an input line cannot be counted."""


def write_quarantine(rejects: DataFrame, folder: str, strict: bool = False) -> DataFrame:
    """Keep rejected lines in a new quarantine table ``folder`` apart from the jobs; read it back.

    In strict mode the first reject (any one, found without scanning the
    rest) stops the job instead, naming where the line sits and why.
    """
    if strict:
        first = rejects.select("source", "position", "reason").limit(1).collect()
        if first:
            r = first[0]
            raise RejectsFound(f"{r.source} {r.position}: {r.reason}")
    rejects.write.mode("errorifexists").parquet(folder)
    return rejects.sparkSession.read.parquet(folder)


def export_metric_lines(
    lines: DataFrame, folder: str, sender=None, chunk_size: int = 5000
) -> DataFrame:
    """Write metric lines as text files in the new folder ``folder`` and, if ``sender`` is given,
    hand them over in chunks.

    ``sender(list_of_lines)`` is called on the executors, once per chunk of
    at most ``chunk_size`` lines of a partition; delivery to an outside store
    is at-least-once.
    """
    lines.select("line").write.mode("errorifexists").text(folder)
    if sender is not None:
        send_in_chunks(lines.select("line"), sender, chunk_size)
    return lines.sparkSession.read.text(folder).withColumnRenamed("value", "line")


def send_in_chunks(lines: DataFrame, sender, chunk_size: int = 5000) -> None:
    """Call ``sender(list_of_lines)`` on the executors, per partition, in chunks of ``chunk_size``."""
    size = int(chunk_size)

    def send_partition(rows) -> None:
        chunk = []
        for row in rows:
            chunk.append(row.line)
            if len(chunk) >= size:
                sender(chunk)
                chunk = []
        if chunk:
            sender(chunk)

    lines.foreachPartition(send_partition)
