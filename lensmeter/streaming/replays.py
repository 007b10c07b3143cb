"""Micro-batches that a restart runs again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lensmeter.storage import Files


def stream_id(df: DataFrame) -> str | None:
    """Id of the streaming query whose micro-batch ``df`` is; it lives as long as the checkpoint."""
    return df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def is_complete(df: DataFrame, files: Files, marker: str) -> bool:
    """Whether the outputs of this micro-batch were already completed.

    A process can stop after the completion marker is written and before Spark commits the
    batch.  The restart then repeats the batch, and its outputs must stay as they are:
    other jobs may have taken them over.  A marker of another query means that the
    checkpoint is new while the outputs are old; skipping would lose data, so this fails.
    """
    found = files.read_json(marker)
    if found is None:
        return False
    owner, current = found.get("query"), stream_id(df)
    if owner and current and owner != current:
        raise RuntimeError(f"{marker} belongs to another stream; start with a new output folder")
    # The batch still has to run, or its state (message ids, counts) would not be committed.
    df.write.format("noop").mode("overwrite").save()
    return True
