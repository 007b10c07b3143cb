"""Where jobs keep durable state: checkpoints, staged batches, snapshots, ledgers.

Durable outputs live under the shared folder named by the session's
``spark.checkpoint.dir`` setting, so that every executor of a cluster sees
them and lineage can be cut by writing a table there.  Nothing is written to
a machine-local temporary folder.

File operations go through the Hadoop ``FileSystem`` of the session, so the
same code works on HDFS, object stores and local disks.  Commits use
rename, which is atomic on HDFS and local file systems: a folder is written
under a temporary name and renamed into place only when complete.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_DIR_CONF} is not set; set it to a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of job ``name``."""
    return f"{work_root(spark)}/lensmeter/{name}/{uuid.uuid4().hex}"


class Files:
    """Small set of file operations on the session's Hadoop file system."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._own: set[str] = set()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> bool:
        """Atomically move ``src`` to ``dst``; False if ``dst`` already exists."""
        if self.exists(dst):
            return False
        self.mkdirs(dst.rsplit("/", 1)[0])
        return bool(self._fs(src).rename(self._path(src), self._path(dst)))

    def children(self, path: str) -> list[str]:
        """Names of the entries of a folder (empty when it does not exist)."""
        fs = self._fs(path)
        p = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def size(self, path: str) -> int:
        """Total bytes under a path."""
        fs = self._fs(path)
        p = self._path(path)
        return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0

    def write_json(self, path: str, value) -> bool:
        """Create a small JSON document once: written aside, then renamed into place.

        Returns False (and writes nothing) when the document already exists;
        documents are never overwritten, so a reader never sees a missing or
        half-written one.
        """
        fs = self._fs(path)
        target = self._path(path)
        if fs.exists(target):
            return False
        tmp = self._path(f"{path}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(value, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        fs.mkdirs(target.getParent())
        if not fs.rename(tmp, target):
            fs.delete(tmp, False)
            return False
        return True

    def publish_pointer(self, folder: str, version: int, value: dict) -> None:
        """Publish version ``version`` of a pointer kept under ``folder`` (write-once files)."""
        if not self.write_json(f"{folder}/_pointer/{int(version):020d}.json", {**value, "version": int(version)}):
            raise RuntimeError(f"version {version} of {folder} was already published")

    def next_version(self, pointer_folder: str, *data_folders: str) -> int:
        """A version number above every published pointer and every ``v=<n>`` data folder.

        Folders left by a run that died before publishing its pointer are
        skipped rather than reused.
        """
        top = int((self.latest_pointer(pointer_folder) or {}).get("version") or 0)
        for folder in data_folders:
            for name in self.children(folder):
                if name.startswith("v=") and name[2:].isdigit():
                    top = max(top, int(name[2:]))
        return top + 1

    def commit_folder(self, tmp: str, dst: str) -> None:
        """Rename a fully written folder into place; fail if the target exists."""
        if not self.rename(tmp, dst):
            raise RuntimeError(f"{dst} already exists")
        self.note_own(dst)

    def note_own(self, folder: str) -> None:
        """Remember that this object's user has just written ``folder``."""
        self._own.add(folder)

    def remove_own(self, folder: str) -> bool:
        """Remove a folder written through this object, or a part of one; others stay, and the result is False."""
        if folder not in self._own and folder.rsplit("/", 1)[0] not in self._own:
            return False
        self._fs(folder).delete(self._path(folder), True)
        self._own.discard(folder)
        return True

    def pointers(self, folder: str) -> list[dict]:
        """Every published version of the pointer under ``folder``, oldest first."""
        names = sorted(n for n in self.children(f"{folder}/_pointer") if n.endswith(".json"))
        return [self.read_json(f"{folder}/_pointer/{n}") for n in names]

    def latest_pointer(self, folder: str) -> dict | None:
        """The highest published version of the pointer under ``folder``, or None."""
        names = [n for n in self.children(f"{folder}/_pointer") if n.endswith(".json")]
        return self.read_json(f"{folder}/_pointer/{max(names)}") if names else None

    def read_json(self, path: str, default=None):
        fs = self._fs(path)
        p = self._path(path)
        if not fs.exists(p):
            return default
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))
