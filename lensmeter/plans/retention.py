"""Storage that a published batch view has made superfluous.

Once a batch view is published, the micro-batches it covers are in the history: their staged files and count
deltas are read no more, nor are view versions that later ones replaced.  :func:`release` removes them.

* Nothing is removed before a view that covers it is published.
* Readers that still hold an earlier version keep what they read: the newest ``keep`` versions count as in use.
* Only folders that this process has written itself are removed, never inputs or what an earlier process left.
  Readers pass over such leftovers, so a release cut short at any point changes no result, and the next one goes on with the rest.
* Completion markers stay, so a replayed micro-batch isn't written again.
"""

from __future__ import annotations

from lensmeter.plans import layers
from lensmeter.plans.layers import SERVE_LOCK, LayerStore


def superfluous(store: LayerStore, keep: int = 2) -> list[str]:
    """Folders that no published view of the newest ``keep`` needs, in the order of their removal."""
    kept = store.files.pointers(store.views_dir)[-max(1, int(keep)) :]
    if not kept:
        return []
    out = []
    bounds = [pointer.get("covered_through") for pointer in kept]
    if None not in bounds:
        segments = {label for pointer in kept for label in pointer["segments"]}
        held = store.absorbed(sorted(segments))
        covered = {f"batch_id={b}" for b in held if b <= min(bounds)}
        for folder in (store.staging_dir, store.delta_dir("power"), store.delta_dir("index")):
            out += [f"{folder}/{name}" for name in store.files.children(folder) if name in covered]
    versions = [(f"{store.views_dir}/{view}", kept[0]["version"]) for view in ("power", "index")]
    for view in ("power", "index"):
        out += layers.served_view(store, view).unused(keep)
    for folder, oldest in versions:
        names = [name for name in store.files.children(folder) if name.startswith("v=") and int(name[2:]) < oldest]
        out += [f"{folder}/{name}" for name in names]
    return out


def release(store: LayerStore, keep: int = 2) -> list[str]:
    """Remove what :func:`superfluous` lists, as far as this process made it; return what was removed."""
    with SERVE_LOCK:
        return [path for path in superfluous(store, keep) if store.files.remove_own(path)]
