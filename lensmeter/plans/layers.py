"""The durable layers of the lens-job system and the jobs that move data between them.

One *system root* folder holds everything a running system writes::

    history/segment=<label>/        history segments written here (Parquet, column ``line``),
                                    each with an ``_absorbed.json`` manifest of the staged
                                    batches it holds
    absorbed/<name>/                ids of the base staged batches that a segment holds; its manifest names the folder
    staging/batch_id=<n>/           JSON-lines files of micro-batch ``n`` (from the speed layer)
    deltas/power/batch_id=<n>/      power counts of micro-batch ``n``
    deltas/index/batch_id=<n>/      index counts of micro-batch ``n``
    batches/<n>.json                completion marker of micro-batch ``n``, written last
    views/power/v=<k>/, views/index/v=<k>/   published batch-view snapshots
    views/_pointer/<version>.json   the published version, its segments and the batches it covers
    served/power/, served/index/    served totals in hash buckets (:mod:`lensmeter.plans.keyed_view`)
    checkpoints/                    Structured Streaming checkpoints

A system may also start from an existing history table (``segment, line``
in Parquet, or JSON-lines text files in ``segment=<label>/`` folders) and an
existing staging table (``batch_id, file_name, line_no, line,
staged_at``); those are read, never modified.

Exactly-once rules:

* A micro-batch counts in the speed layer only once its marker exists, and
  replaying it overwrites its own ``batch_id`` folders.
* Compaction writes a new segment under a temporary name, puts the list of
  absorbed batches inside it, and renames it into place.  The rename is the
  commit: a batch is in the history exactly when a committed segment lists
  it, so a crash at any point leaves either nothing or a whole segment, and
  a rerun absorbs only what no committed segment lists.
* Staged batches are released by the segment manifests: readers of the
  staging area skip every batch a committed segment lists.  Their files are
  removed later, once a published view covers them (:mod:`lensmeter.plans.retention`).
* Small segments already covered by the published snapshot can be merged
  (:func:`consolidate_segments`); the merged segment's manifest names the
  segments it replaces, and readers then skip those.
* A refresh writes the new snapshot beside the old one and then publishes a
  new write-once pointer file; readers take the highest pointer, so they
  always see one complete snapshot.
"""

from __future__ import annotations

import datetime as _dt
import math
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.functions.job_text import valid_jobs
from lensmeter.operators.merges import merge_counts
from lensmeter.operators.views import INDEX_KEY, POWER_KEY, power_counts
from lensmeter.plans.keyed_view import KeyedView
from lensmeter.sources.tables import history_text
from lensmeter.storage import Files

# Held while a served total is computed and published, and while superfluous storage is removed.
SERVE_LOCK = threading.Lock()
# Target size of a history segment file written by compaction.
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Decoding the lines costs far more than reading them, so several tasks must be able to share a file.
ROW_GROUP_BYTES = 4 * 1024 * 1024
POWER_VIEW_SCHEMA = "meridian double, n_index string, lab string, count bigint"
INDEX_VIEW_SCHEMA = "n_index string, lab string, count bigint"


class LayerStore:
    """Paths, markers and readers of one system root."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_history: str | None = None,
        base_staging: str | None = None,
        base_history_format: str = "parquet",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_history = base_history
        self.base_history_format = base_history_format
        self.base_staging = base_staging
        self.files = Files(spark)

    # ---- paths ---------------------------------------------------------
    @property
    def history_dir(self) -> str:
        return f"{self.root}/history"

    @property
    def staging_dir(self) -> str:
        return f"{self.root}/staging"

    def delta_dir(self, view: str) -> str:
        return f"{self.root}/deltas/{view}"

    @property
    def markers_dir(self) -> str:
        return f"{self.root}/batches"

    @property
    def views_dir(self) -> str:
        return f"{self.root}/views"

    def checkpoint_dir(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    # ---- markers and manifests -----------------------------------------
    def completed_batches(self) -> list[int]:
        """Micro-batches of this system whose every output is written."""
        return sorted(int(n.split(".")[0]) for n in self.files.children(self.markers_dir) if n.endswith(".json"))

    def marker(self, batch_id: int) -> str:
        return f"{self.markers_dir}/{int(batch_id)}.json"

    def mark_complete(self, batch_id: int, info: dict) -> None:
        self.files.write_json(self.marker(batch_id), info)

    def manifests(self) -> dict[str, dict]:
        """The manifest of every committed segment folder under this root, by label."""
        labels = [n.split("=", 1)[1] for n in self.files.children(self.history_dir) if n.startswith("segment=")]
        return {
            label: self.files.read_json(f"{self.history_dir}/segment={label}/_absorbed.json", {}) for label in labels
        }

    def segments(self, manifests: dict[str, dict] | None = None) -> list[str]:
        """Labels of the live segments: committed, and not replaced by a consolidated one."""
        manifests = self.manifests() if manifests is None else manifests
        replaced = {r for m in manifests.values() for r in m.get("replaces", [])}
        return sorted(label for label in manifests if label not in replaced)

    @staticmethod
    def originals(label: str, manifests: dict[str, dict]) -> set[str]:
        """The segments written by compaction whose lines ``label`` holds (itself, unless consolidated)."""
        replaced = manifests.get(label, {}).get("replaces")
        if not replaced:
            return {label}
        return set().union(*(LayerStore.originals(r, manifests) for r in replaced))

    def absorbed(
        self, labels: list[str] | None = None, manifests: dict[str, dict] | None = None
    ) -> set[int]:
        """Ids of this system's micro-batches held by committed segments (all, or ``labels``)."""
        manifests = self.manifests() if manifests is None else manifests
        return {b for label in (manifests if labels is None else labels) for b in manifests.get(label, {}).get("batches", [])}

    def absorbed_base(self, manifests: dict[str, dict] | None = None) -> DataFrame:
        """Ids of the base staged batches held by committed segments: ``batch_id``."""
        manifests = self.manifests() if manifests is None else manifests
        names = sorted({name for manifest in manifests.values() for name in manifest.get("base_tables", [])})
        if not names:
            return self.spark.createDataFrame([], "batch_id bigint")
        return self.spark.read.schema("batch_id bigint").parquet(*[f"{self.root}/absorbed/{name}" for name in names])

    # ---- readers ---------------------------------------------------------
    def segment_lines(self, labels: list[str]) -> DataFrame:
        """Lines of the own segments ``labels``: ``segment, line``."""
        if not labels:
            return self.spark.createDataFrame([], "segment string, line string")
        paths = [f"{self.history_dir}/segment={label}" for label in labels]
        own = self.spark.read.option("basePath", self.history_dir).parquet(*paths)
        return own.select(F.col("segment").cast("string"), "line")

    def history_lines(self, labels: list[str] | None = None) -> DataFrame:
        """Every history line: the base table plus own segments (all, or ``labels``)."""
        labels = self.segments() if labels is None else labels
        parts = []
        if self.base_history and self.base_history_format == "text":
            parts.append(history_text(self.spark, self.base_history))
        elif self.base_history:
            parts.append(self.spark.read.parquet(self.base_history).select("segment", "line"))
        if labels:
            parts.append(self.segment_lines(labels))
        if not parts:
            return self.spark.createDataFrame([], "segment string, line string")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def in_base_history(self, label: str) -> bool:
        """Whether the base history has a segment ``label``."""
        if not self.base_history:
            return False
        return not self.history_lines([]).where(F.col("segment") == F.lit(label)).isEmpty()

    def own_staged_lines(self, batches: list[int]) -> DataFrame:
        """Lines of this system's staged batches ``batches``: ``batch_id, line``."""
        if not batches:
            return self.spark.createDataFrame([], "batch_id bigint, line string")
        paths = [f"{self.staging_dir}/batch_id={b}" for b in batches]
        df = self.spark.read.option("basePath", self.staging_dir).text(paths)
        return df.select(F.col("batch_id").cast("bigint"), F.col("value").alias("line"))

    def waiting_base_batches(self, through_batch: int | None = None) -> DataFrame:
        """Ids of the base staged batches (up to ``through_batch``) that no committed segment holds: ``batch_id``."""
        staged = self.spark.read.parquet(self.base_staging).select(F.col("batch_id").cast("bigint"))
        if through_batch is not None:
            staged = staged.where(F.col("batch_id") <= F.lit(int(through_batch)))
        return staged.distinct().join(self.absorbed_base(), "batch_id", "left_anti")

    def last_base_batch(self) -> int | None:
        """The highest batch id of the base staging table."""
        if not self.base_staging:
            return None
        return self.spark.read.parquet(self.base_staging).agg(F.max("batch_id")).first()[0]

    def deltas(self, view: str, after_batch: int | None, through_batch: int | None = None) -> DataFrame:
        """Count deltas of completed micro-batches above ``after_batch`` and up to ``through_batch``."""
        schema = POWER_VIEW_SCHEMA if view == "power" else INDEX_VIEW_SCHEMA
        done = [b for b in self.completed_batches() if after_batch is None or b > after_batch]
        done = [b for b in done if through_batch is None or b <= through_batch]
        present = set(self.files.children(self.delta_dir(view)))
        paths = [f"{self.delta_dir(view)}/batch_id={b}" for b in done if f"batch_id={b}" in present]
        if not paths:
            return self.spark.createDataFrame([], f"batch_id bigint, {schema}")
        df = self.spark.read.option("basePath", self.delta_dir(view)).parquet(*paths)
        return df.select(F.col("batch_id").cast("bigint"), *[c.split()[0] for c in schema.split(", ")])

    def current(self) -> dict | None:
        return self.files.latest_pointer(self.views_dir)

    def snapshot(self, view: str = "power", current: dict | None = None) -> DataFrame:
        """The published batch view (of ``current``, default the live one); typed empty before any."""
        cur = self.current() if current is None else current
        schema = POWER_VIEW_SCHEMA if view == "power" else INDEX_VIEW_SCHEMA
        if not cur:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/views/{view}/v={cur['version']}")


def _segment_label(store: LayerStore) -> str:
    """A label from the current time that no segment has, here or in the base history."""
    label = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    candidate, n = label, 1
    while store.files.exists(f"{store.history_dir}/segment={candidate}") or store.in_base_history(candidate):
        candidate = f"{label}_{n}"
        n += 1
    return candidate


def _write_lines(lines: DataFrame, n_files: int, path: str) -> None:
    writer = lines.repartition(n_files).write.option("parquet.block.size", ROW_GROUP_BYTES)
    writer.mode("errorifexists").parquet(path)


def compact(store: LayerStore, through_batch: int | None = None) -> str | None:
    """Move every completed, not yet absorbed staged batch into one new history segment.

    Returns the new segment label, or None when there was nothing to move.
    """
    own_absorbed = store.absorbed()
    own = [b for b in store.completed_batches() if b not in own_absorbed]
    if through_batch is not None:
        own = [b for b in own if b <= through_batch]
    base, base_table, base_through = None, uuid.uuid4().hex, None
    if store.base_staging:
        # The ids are written once: the segment holds exactly the batches listed there, whatever arrives meanwhile.
        listed = f"{store.root}/absorbed/{base_table}"
        store.waiting_base_batches(through_batch).write.mode("errorifexists").parquet(listed)
        ids = store.spark.read.schema("batch_id bigint").parquet(listed)
        base_through = ids.agg(F.max("batch_id")).first()[0]
        base = store.spark.read.parquet(store.base_staging).join(ids, "batch_id", "left_semi").select("line")
    if not own and base_through is None:
        return None
    parts = []
    if own:
        parts.append(store.own_staged_lines(own).select("line"))
    if base_through is not None:
        parts.append(base)
    lines = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    in_bytes = sum(store.files.size(f"{store.staging_dir}/batch_id={b}") for b in own)
    if base_through is not None:
        in_bytes += store.files.size(store.base_staging)
    n_files = max(1, math.ceil(in_bytes / TARGET_FILE_BYTES))
    tmp = f"{store.history_dir}/_tmp-{uuid.uuid4().hex}"
    _write_lines(lines, n_files, tmp)
    held = {"base_tables": [base_table], "base_through": int(base_through)} if base_through is not None else {}
    store.files.write_json(f"{tmp}/_absorbed.json", {"batches": own, **held})
    label = _segment_label(store)
    store.files.commit_folder(tmp, f"{store.history_dir}/segment={label}")
    return label


def refresh(store: LayerStore, incremental: bool = False, through_batch: int | None = None) -> DataFrame:
    """Absorb staged batches (up to ``through_batch``), count the history and publish new batch views.

    By default the whole history is recounted.  With ``incremental`` the
    new snapshot is the previous one plus the counts of the segments it
    does not include yet (the history is append-only and counts add up), so
    a refresh costs the size of what arrived, not of the whole history.
    Either way the snapshot records the segments it includes and the highest
    own micro-batch and base staged batch it covers; the speed layer serves only completed batches
    above it.
    """
    compact(store, through_batch)
    manifests = store.manifests()
    labels = store.segments(manifests)
    covered_segments = sorted(set().union(set(), *(LayerStore.originals(label, manifests) for label in labels)))
    own_absorbed = store.absorbed(labels, manifests)
    base_through = [manifests[label]["base_through"] for label in labels if "base_through" in manifests[label]]
    cur = store.current()
    previous = set(cur.get("segments") or []) if cur and cur.get("segments") is not None else None
    if incremental and previous is not None:
        new = [label for label in labels if not LayerStore.originals(label, manifests) <= previous]
        if not new:
            return store.snapshot("power")
        added = power_counts(valid_jobs(store.segment_lines(new), "line", []))
        counts = merge_counts(store.snapshot("power"), added, POWER_KEY, "full").select(*POWER_KEY, "count")
    else:
        counts = power_counts(valid_jobs(store.history_lines(labels), "line", []))
    version = store.files.next_version(store.views_dir, f"{store.views_dir}/power", f"{store.views_dir}/index")
    # The history is decoded once: the index view is the written power view summed over meridian.
    power_dir = f"{store.root}/views/power/v={version}"
    tmp = f"{store.root}/views/power/_tmp-{uuid.uuid4().hex}"
    # Sorted by key and with a Bloom filter on the lab, so that looking up a key reads few row groups.
    ordered = counts.sortWithinPartitions("lab", "n_index", "meridian").write.option("parquet.bloom.filter.enabled#lab", "true")
    ordered.mode("errorifexists").parquet(tmp)
    store.files.commit_folder(tmp, power_dir)
    index_view = (
        store.spark.read.parquet(power_dir).groupBy(*INDEX_KEY).agg(F.sum("count").cast("bigint").alias("count"))
    )
    tmp = f"{store.root}/views/index/_tmp-{uuid.uuid4().hex}"
    index_view.write.mode("errorifexists").parquet(tmp)
    store.files.commit_folder(tmp, f"{store.root}/views/index/v={version}")
    covered = {
        "covered_through": max(own_absorbed, default=None),
        "base_covered_through": max(base_through, default=None),
        "segments": covered_segments,
    }
    store.files.publish_pointer(store.views_dir, version, covered)
    return store.snapshot("power")


def consolidate_segments(
    store: LayerStore, small_bytes: int = TARGET_FILE_BYTES, min_segments: int = 2
) -> str | None:
    """Merge small live segments that the published snapshot already covers into one segment.

    Frequent refreshes leave many small segments.  The merged segment is
    written aside, lists the segments it replaces in its manifest and is
    renamed into place; from then on readers use it instead of them (the
    replaced folders stay on disk).  Only segments the current snapshot
    covers are merged, so an incremental refresh never counts their lines
    again.  Returns the new label, or None when there was nothing to merge.
    """
    cur = store.current()
    if not cur or cur.get("segments") is None:
        return None
    covered = set(cur["segments"])
    manifests = store.manifests()
    small = [
        label
        for label in store.segments(manifests)
        if LayerStore.originals(label, manifests) <= covered
        and store.files.size(f"{store.history_dir}/segment={label}") < small_bytes
    ]
    if len(small) < min_segments:
        return None
    in_bytes = sum(store.files.size(f"{store.history_dir}/segment={label}") for label in small)
    tmp = f"{store.history_dir}/_tmp-{uuid.uuid4().hex}"
    _write_lines(store.segment_lines(small).select("line"), max(1, math.ceil(in_bytes / TARGET_FILE_BYTES)), tmp)
    batches = {b for label in small for b in manifests[label].get("batches", [])}
    held = {"batches": sorted(batches), "replaces": small}
    tables = {name for label in small for name in manifests[label].get("base_tables", [])}
    if tables:
        through = max(manifests[label]["base_through"] for label in small if "base_through" in manifests[label])
        held |= {"base_tables": sorted(tables), "base_through": through}
    store.files.write_json(f"{tmp}/_absorbed.json", held)
    label = _segment_label(store)
    store.files.commit_folder(tmp, f"{store.history_dir}/segment={label}")
    return label


def view_keys(view: str) -> list[str]:
    return POWER_KEY if view == "power" else INDEX_KEY


def serve_total(store: LayerStore, view: str = "power", current: dict | None = None, through_batch: int | None = None) -> DataFrame:
    """Published batch view (of ``current``, default the live one) plus the speed deltas it does not cover, key by key.

    Keys seen by either side are kept; a missing side reads as zeros.
    """
    # The pointer is read once, so the snapshot and the cutover always belong together even
    # while a refresh publishes a newer version.
    cur = (store.current() or {}) if current is None else current
    keys = view_keys(view)
    speed = store.deltas(view, cur.get("covered_through"), through_batch).groupBy(*keys).agg(
        F.sum("count").cast("bigint").alias("count")
    )
    return merge_counts(store.snapshot(view, cur), speed, keys, "full")


def served_view(store: LayerStore, view: str = "power") -> KeyedView:
    """The stored versions of the served total."""
    return KeyedView(store.spark, f"{store.root}/served/{view}", view_keys(view), files=store.files)


def publish_served(store: LayerStore, view: str = "power") -> int:
    """Publish the current total as a new served version; return its number.

    Called after each micro-batch and after each refresh; readers of
    :func:`served` always see one complete version.  While the batch view stays the same, only
    the buckets that new micro-batches count into are written; after a refresh, all are.
    """
    with SERVE_LOCK:
        total, cur = served_view(store, view), store.current() or {}
        last, through = total.pointer(), max(store.completed_batches(), default=-1)
        notes = {"batch_view": cur.get("version"), "through": through}
        if last is None or last["batch_view"] != cur.get("version"):
            return total.replace(serve_total(store, view, cur, through), notes)
        # A refresh up to an earlier batch can have covered more than the last version counted.
        after = max(last["through"], cur["covered_through"] if cur.get("covered_through") is not None else -1)
        return total.update(store.deltas(view, after, through), lambda rows, added: _counted_in(rows, added, view_keys(view)), notes)


def _counted_in(total: DataFrame, added: DataFrame, keys: list[str]) -> DataFrame:
    """``total`` with the speed counts ``added``."""
    new = added.select(*keys, F.lit(0).cast("bigint").alias("batch_count"), F.col("count").alias("speed_count"))
    sums = total.select(new.columns).unionByName(new).groupBy(*keys).agg(
        F.sum("batch_count").alias("batch_count"), F.sum("speed_count").alias("speed_count")
    )
    return sums.withColumn("count", F.col("batch_count") + F.col("speed_count"))


def served(store: LayerStore, view: str = "power") -> DataFrame:
    """The latest published served total."""
    total = served_view(store, view)
    pointer = total.pointer()
    return total.read(pointer) if pointer else serve_total(store, view)
