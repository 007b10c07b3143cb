"""A stored view with one row per key, kept in hash buckets so that a small change rewrites few files.

Every version is a write-once pointer that names, for each bucket, the version that wrote it last.  An
update reads and writes only the buckets that its keys fall into; the new pointer
takes the other buckets over from the version before.  Readers follow one pointer and so
always see one complete version.  What a crash leaves before the pointer is published is never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lensmeter.storage import Files

BUCKET = "_bucket"


class KeyedView:
    """The view under ``root``; ``buckets`` counts from the next :meth:`replace` on.

    Pick it so that a bucket is a file of sensible size; a change to fewer keys than buckets leaves most files alone.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], buckets: int = 16, files: Files | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.buckets = int(buckets)
        self.files = files or Files(spark)

    def pointer(self) -> dict | None:
        """The published version with the notes given to it, or None."""
        return self.files.latest_pointer(self.root)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def _read(self, pointer: dict, buckets: list[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(pointer["schema"]))
        paths = [f"{self.root}/v={pointer['parts'][b]}/{BUCKET}={b}" for b in buckets if b in pointer["parts"]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, pointer: dict | None = None) -> DataFrame:
        """The published version, or that of ``pointer``."""
        pointer = pointer or self.pointer()
        if pointer is None:
            raise RuntimeError(f"no version of {self.root} has been published yet")
        return self._read(pointer, sorted(pointer["parts"], key=int))

    def _write(self, rows: DataFrame, buckets: int) -> tuple[int, list[str]]:
        """Write ``rows`` as a new version folder; return its number and the buckets in it."""
        version = self.files.next_version(self.root, self.root)
        tmp = f"{self.root}/_tmp-{uuid.uuid4().hex}"
        placed = rows.withColumn(BUCKET, self._bucket(buckets)).repartition(BUCKET)
        placed.write.mode("errorifexists").partitionBy(BUCKET).parquet(tmp)
        self.files.commit_folder(tmp, f"{self.root}/v={version}")
        names = self.files.children(f"{self.root}/v={version}")
        return version, [n.split("=")[1] for n in names if n.startswith(f"{BUCKET}=")]

    def replace(self, view: DataFrame, notes: dict | None = None) -> int:
        """Publish ``view`` in place of all rows; return the version."""
        version, written = self._write(view, self.buckets)
        parts = {b: version for b in written}
        self.files.publish_pointer(
            self.root, version, {**(notes or {}), "schema": view.schema.json(), "buckets": self.buckets, "parts": parts}
        )
        return version

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], notes: dict | None = None) -> int:
        """Publish ``merge(rows, changes)`` for the buckets that ``changes`` fall into; return the version.

        ``merge`` gets the stored rows of those buckets and must neither drop nor invent keys of other buckets.
        """
        pointer = self.pointer()
        if pointer is None:
            raise RuntimeError(f"no version of {self.root} has been published yet")
        changes = changes.persist()
        try:
            # At most one value a bucket.
            touched = [str(r[0]) for r in changes.select(self._bucket(pointer["buckets"])).distinct().collect()]
            if touched:
                rows = merge(self._read(pointer, touched), changes).select(self._read(pointer, []).columns)
                version, written = self._write(rows, pointer["buckets"])
                kept = {b: v for b, v in pointer["parts"].items() if b not in touched}
                parts = {**kept, **{b: version for b in written}}
            else:
                version, parts = self.files.next_version(self.root, self.root), pointer["parts"]
        finally:
            changes.unpersist()
        self.files.publish_pointer(self.root, version, {**pointer, **(notes or {}), "parts": parts})
        return version

    def unused(self, keep: int = 2) -> list[str]:
        """Folders of earlier versions that none of the newest ``keep`` versions reads."""
        kept = self.files.pointers(self.root)[-max(1, int(keep)) :]
        if not kept:
            return []
        read = {f"v={v}/{BUCKET}={b}" for pointer in kept for b, v in pointer["parts"].items()}
        out = []
        for name in self.files.children(self.root):
            if not name.startswith("v=") or int(name[2:]) >= kept[-1]["version"]:
                continue
            parts = [f"{name}/{n}" for n in self.files.children(f"{self.root}/{name}") if n.startswith(f"{BUCKET}=")]
            free = [p for p in parts if p not in read]
            out += [f"{self.root}/{p}" for p in (free if len(free) < len(parts) else [name])]
        return out
