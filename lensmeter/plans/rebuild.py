"""Rebuild the history as a table of typed jobs.

Segments that were copied in a second time lose the lines that their original still holds, records of the older
shape are recovered, and lines that stay unreadable are set aside.  The stored history is only read.  The rebuilt one is written aside and
renamed into place when it is whole, so there is always one complete history to read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.functions.job_text import JOB_COLUMNS, decode_either_shape
from lensmeter.operators.views import REPLAY_SUFFIX
from lensmeter.sources.tables import master_lines
from lensmeter.storage import Files, new_run_dir

HISTORY_REBUILD_SQL = r"""WITH kept AS (
  SELECT segment, CASE WHEN json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT' THEN line END AS line FROM master_lines m
  WHERE NOT (ends_with(segment, '_r') AND EXISTS (
    SELECT 1 FROM master_lines o WHERE o.segment = left(m.segment, length(m.segment) - 2) AND o.line = m.line))),
typed AS (SELECT segment, line, json_type(line, '$.timestamp') AS t, json_type(line, '$.index') AS i,
    json_extract_string(line, '$.timestamp') AS time, json_extract_string(line, '$.index') AS "index",
    CASE WHEN json_type(line, '$.lab_id') = 'VARCHAR' THEN json_extract_string(line, '$.lab_id') END AS lab_id,
    CASE WHEN json_type(line, '$.labid') = 'VARCHAR' THEN json_extract_string(line, '$.labid') END AS labid,
    json_type(line, '$.prescription.axis') AS x, json_extract_string(line, '$.prescription.axis') AS axis,
    json_type(line, '$.prescription.add') AS a, json_extract_string(line, '$.prescription.add') AS "add",
    json_type(line, '$.prescription.Add') AS b, json_extract_string(line, '$.prescription.Add') AS old_add,
    CAST(json_extract_string(line, '$.prescription.sph') AS DOUBLE) AS sph, CAST(json_extract_string(line, '$.prescription.cyl') AS DOUBLE) AS cyl
  FROM kept WHERE json_type(line, '$.prescription.sph') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(line, '$.prescription.cyl') IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
jobs AS (
  SELECT segment, TRY_CAST(time AS BIGINT) AS "timestamp", lab_id, "index", sph, cyl, x, axis, a, "add"
  FROM typed WHERE t IN ('BIGINT', 'UBIGINT') AND lab_id IS NOT NULL AND i = 'VARCHAR'
  UNION ALL
  SELECT segment, epoch_ms(TRY_CAST(left(time, 23) AS TIMESTAMP)), labid,
    regexp_replace(CAST(CAST("index" AS DOUBLE) AS VARCHAR), '\.0$', ''), sph, cyl, x, axis, b, old_add
  FROM typed WHERE t = 'VARCHAR' AND regexp_full_match(time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
    AND labid IS NOT NULL AND i IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
SELECT segment, "timestamp", lab_id, "index", sph, cyl,
  CASE WHEN x IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(axis AS INTEGER) END AS axis,
  CASE WHEN a IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST("add" AS DOUBLE) END AS "add"
FROM jobs WHERE "timestamp" IS NOT NULL"""


def without_replayed_lines(lines: DataFrame) -> DataFrame:
    """``segment, line`` without the lines of replayed segments that the original segment holds, byte for byte.

    Only originals that have a replay take part in the join, and each of their lines once.
    """
    replay = F.col("segment").endswith(REPLAY_SUFFIX)
    copies = lines.where(replay)
    original = F.expr(f"left(segment, length(segment) - {len(REPLAY_SUFFIX)})")
    replayed = copies.select(original.alias("segment")).distinct()
    held = lines.join(replayed, "segment", "left_semi").distinct().select(F.concat("segment", F.lit(REPLAY_SUFFIX)).alias("segment"), "line")
    return lines.where(~replay).unionByName(copies.join(held, ["segment", "line"], "left_anti"))


def rebuild_history(lines: DataFrame, folder: str) -> None:
    """Write the rebuilt history of ``segment, line`` rows to the new ``folder``: jobs in ``set_aside=false``, other lines in ``set_aside=true``."""
    files = Files(lines.sparkSession)
    decoded = decode_either_shape(without_replayed_lines(lines), "line")
    rebuilt = decoded.select("segment", *JOB_COLUMNS, F.when(~F.col("valid"), F.col("line")).alias("line"), (~F.col("valid")).alias("set_aside"))
    tmp = f"{folder}.{uuid.uuid4().hex}.tmp"
    rebuilt.write.partitionBy("set_aside").parquet(tmp)
    files.commit_folder(tmp, folder)


def rebuilt_part(spark: SparkSession, folder: str, set_aside: bool) -> DataFrame:
    """The typed jobs of a rebuilt history, or the lines set aside with their segment."""
    schema = "segment string, timestamp bigint, lab_id string, index string, sph double, cyl double, axis int, add double, line string, set_aside boolean"
    part = spark.read.schema(schema).parquet(folder).where(F.col("set_aside") == set_aside)
    return part.select("segment", "line") if set_aside else part.drop("line", "set_aside")


def history_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the stored history and return its jobs."""
    folder = f"{new_run_dir(spark, 'history_rebuild')}/jobs"
    rebuild_history(master_lines(spark, root), folder)
    return rebuilt_part(spark, folder, set_aside=False)
