"""Job-text decoding stated in SQL (DuckDB dialect).

These fragments restate the validity rules of :mod:`lensmeter.functions.job_text`
in plain SQL over tables registered under their own names.  The tests run
them in DuckDB and compare with the Spark jobs; they are not used to compute
anything in Spark.
"""

from __future__ import annotations

# Distinct messages of a topic table with the value as text.
DISTINCT_MESSAGES_SQL = """(SELECT DISTINCT ON (topic, "partition", "offset")
    topic, "partition", "offset", msg_time, decode(value) AS text
  FROM {table})"""


def decoded_jobs_sql(source: str, text: str, keep: str) -> str:
    """Subquery: ``keep`` columns plus typed job fields, ``valid`` and ``unparsable``."""
    return f"""(SELECT {keep},
    CASE WHEN _obj AND json_type(_t, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(_t, '$.timestamp') AS BIGINT) END AS "timestamp",
    CASE WHEN _obj AND json_type(_t, '$.lab_id') = 'VARCHAR'
         THEN json_extract_string(_t, '$.lab_id') END AS lab_id,
    CASE WHEN _obj AND json_type(_t, '$.index') = 'VARCHAR'
         THEN json_extract_string(_t, '$.index') END AS "index",
    CASE WHEN _obj AND json_type(_t, '$.prescription.sph') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(_t, '$.prescription.sph') AS DOUBLE) END AS sph,
    CASE WHEN _obj AND json_type(_t, '$.prescription.cyl') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(_t, '$.prescription.cyl') AS DOUBLE) END AS cyl,
    CASE WHEN _obj AND json_type(_t, '$.prescription.axis') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(_t, '$.prescription.axis') AS INTEGER) END AS axis,
    CASE WHEN _obj AND json_type(_t, '$.prescription.add') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(_t, '$.prescription.add') AS DOUBLE) END AS "add",
    NOT _obj AS unparsable
  FROM (SELECT {keep}, _t, coalesce(json_type(_t) = 'OBJECT', false) AS _obj
        FROM (SELECT {keep}, CASE WHEN json_valid({text}) THEN {text} END AS _t FROM {source})))"""


def valid_jobs_sql(source: str, text: str, keep: str) -> str:
    """Subquery: valid jobs with typed fields and ``meridian``."""
    return f"""(SELECT *, greatest(abs(sph), abs(sph + cyl)) AS meridian
  FROM {decoded_jobs_sql(source, text, keep)}
  WHERE "timestamp" IS NOT NULL AND lab_id IS NOT NULL AND "index" IS NOT NULL
    AND sph IS NOT NULL AND cyl IS NOT NULL)"""


def decoded_raw_events_sql(source: str, text: str, keep: str) -> str:
    """Subquery: ``keep`` columns plus typed raw-event fields, ``valid`` and ``unparsable``."""
    return f"""(SELECT *, ("timestamp" IS NOT NULL AND lab_id IS NOT NULL
                       AND sph IS NOT NULL AND cyl IS NOT NULL) AS valid
  FROM (SELECT {keep},
    CASE WHEN _obj AND json_type(_t, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(_t, '$.timestamp') AS BIGINT) END AS "timestamp",
    CASE WHEN _obj AND json_type(_t, '$.lab_id') = 'VARCHAR'
         THEN json_extract_string(_t, '$.lab_id') END AS lab_id,
    CASE WHEN _obj AND json_type(_t, '$.sph') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(_t, '$.sph') AS DOUBLE) END AS sph,
    CASE WHEN _obj AND json_type(_t, '$.cyl') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(_t, '$.cyl') AS DOUBLE) END AS cyl,
    CASE WHEN _obj AND json_type(_t, '$.axis') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(_t, '$.axis') AS INTEGER) END AS axis,
    CASE WHEN _obj AND json_type(_t, '$.add') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(_t, '$.add') AS DOUBLE) END AS "add",
    NOT _obj AS unparsable
  FROM (SELECT {keep}, _t, coalesce(json_type(_t) = 'OBJECT', false) AS _obj
        FROM (SELECT {keep}, CASE WHEN json_valid({text}) THEN {text} END AS _t FROM {source}))))"""


# Index band of a strongest-meridian power, as SQL over a column named ``meridian``.
INDEX_BAND_SQL = """CASE WHEN meridian IS NULL THEN NULL
     WHEN isnan(meridian) THEN '0'
     WHEN meridian <= 1 THEN '1.5'
     WHEN meridian <= 2.5 THEN '1.53'
     WHEN meridian <= 4.5 THEN '1.6'
     WHEN meridian <= 8 THEN '1.67'
     ELSE '1.74' END"""


def enriched_raw_events_sql(table: str = "raw_messages") -> str:
    """Subquery: distinct valid raw events with ``meridian`` and derived ``index``."""
    decoded = decoded_raw_events_sql(
        DISTINCT_MESSAGES_SQL.format(table=table), "text", 'topic, "partition", "offset", msg_time'
    )
    return f"""(SELECT *, {INDEX_BAND_SQL} AS "index"
  FROM (SELECT *, greatest(abs(sph), abs(sph + cyl)) AS meridian FROM {decoded} WHERE valid))"""


HISTORY_JOBS_SQL = valid_jobs_sql("master_lines", "line", "segment")
STAGED_JOBS_SQL = valid_jobs_sql("staged_lines", "line", "batch_id, file_name, line_no")
MESSAGE_JOBS_SQL = valid_jobs_sql(
    DISTINCT_MESSAGES_SQL.format(table="job_messages"), "text", 'topic, "partition", "offset", msg_time'
)
# Every ingested job of the three stores, as counted by the total view.
ALL_LAYER_JOBS_SQL = f"""(SELECT "timestamp", lab_id, "index", sph, cyl, meridian FROM {HISTORY_JOBS_SQL}
  UNION ALL SELECT "timestamp", lab_id, "index", sph, cyl, meridian FROM {STAGED_JOBS_SQL}
  UNION ALL SELECT "timestamp", lab_id, "index", sph, cyl, meridian FROM {MESSAGE_JOBS_SQL})"""
