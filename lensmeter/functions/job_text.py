"""Decode and validate job JSON text.

Jobs travel as JSON text whose producers are not trusted: keys may be
missing, values may have the wrong JSON type (``"sph": "1.5"``), an older
record shape may appear, and lines may be truncated or not objects at all.

A *valid job* is text that is one JSON object with
  * ``timestamp`` a JSON integer (no fraction or exponent),
  * ``lab_id`` and ``index`` JSON strings,
  * ``prescription`` an object whose ``sph`` and ``cyl`` are JSON numbers.
Keys are exact and case-sensitive; other keys are ignored.  ``axis`` is kept
only when it is an integer and ``add`` only when it is a number.

A *valid raw event* is one JSON object with an integer ``timestamp``, a
string ``lab_id`` and numeric ``sph`` and ``cyl`` at the top level (``axis``
and ``add`` optional, anything else such as ``data`` dropped).

Parsing uses ``from_json`` with ``VARIANT``-typed fields: Spark parses only
the named keys (a large opaque ``data`` value is skipped, not copied) and
the variant keeps the JSON type of each value, so the checks above are exact
and stay inside the JVM.  A text counts as *unparsable* when it is not a
single JSON object (blank, truncated, an array or a bare value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lensmeter.functions.prescriptions import index_band, max_meridian
from lensmeter.functions.times import iso_millis

_CORRUPT = "_corrupt_record"
_PARSE_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT,
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

JOB_PARSE_SCHEMA = (
    "timestamp variant, lab_id variant, index variant, prescription variant, "
    f"{_CORRUPT} string"
)
EITHER_SHAPE_SCHEMA = f"labid variant, {JOB_PARSE_SCHEMA}"
RAW_EVENT_PARSE_SCHEMA = (
    "timestamp variant, lab_id variant, sph variant, cyl variant, axis variant, "
    f"add variant, {_CORRUPT} string"
)

# Variant type names (as reported by schema_of_variant) of JSON integers and numbers.
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOAT_TYPES = ["FLOAT", "DOUBLE"]

# Columns every decoded job carries, in this order.
JOB_COLUMNS = ["timestamp", "lab_id", "index", "sph", "cyl", "axis", "add"]
RAW_EVENT_COLUMNS = ["timestamp", "lab_id", "sph", "cyl", "axis", "add"]


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_integer(v: Column) -> Column:
    return F.coalesce(_vtype(v).isin(_INTEGER_TYPES), F.lit(False))


def _is_number(v: Column) -> Column:
    t = _vtype(v)
    return F.coalesce(t.isin(_INTEGER_TYPES + _FLOAT_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def _is_string(v: Column) -> Column:
    return F.coalesce(_vtype(v) == F.lit("STRING"), F.lit(False))


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _typed_fields(ts: Column, lab: Column, sph: Column, cyl: Column, axis: Column, add: Column) -> dict:
    return {
        "timestamp": F.when(_is_integer(ts), F.try_variant_get(ts, "$", "bigint")),
        "lab_id": F.when(_is_string(lab), F.try_variant_get(lab, "$", "string")),
        "sph": F.when(_is_number(sph), F.try_variant_get(sph, "$", "double")),
        "cyl": F.when(_is_number(cyl), F.try_variant_get(cyl, "$", "double")),
        "axis": F.when(_is_integer(axis), F.try_variant_get(axis, "$", "int")),
        "add": F.when(_is_number(add), F.try_variant_get(add, "$", "double")),
    }


def _parse_once(df: DataFrame, keep: list[str], text: str, schema: str) -> DataFrame:
    """``keep`` columns plus ``_j``, the parsed text, computed exactly once per row.

    The parse is wrapped in a one-row generator.  Catalyst pushes filters
    through projections by substituting expressions, which would re-run
    ``from_json`` inside every pushed-down predicate (and before any
    repartition); it cannot push a predicate on a generator's output below
    the generator, so the text is parsed once.
    """
    parsed = F.from_json(F.col(text), schema, _PARSE_OPTIONS)
    # Spark's parser stops after the first complete value, so text after it (``{...} x``,
    # ``{...}{...}``) must be caught separately: a single object ends with ``}`` once trailing JSON
    # white space is removed, and is one element of an array whose second one is added here.
    closes = F.expr(
        f"endswith(trim(TRAILING ' \t\n\r' FROM `{text}`), '}}') AND json_array_length('[' || `{text}` || ',0]') <=> 2"
    )
    return df.select(*keep, F.inline(F.array(F.struct(parsed.alias("_j"), closes.alias("_closes")))))


def _typed_once(parsed: DataFrame, keep: list[str], fields: dict, unparsable: Column) -> DataFrame:
    """Materialise the typed fields once, again behind a one-row generator.

    Later expressions (the strongest meridian, the index band, filters on
    them) then refer to plain columns; without the generator Catalyst would
    inline each variant extraction into every expression and predicate that
    uses the field, evaluating it many times per row.
    """
    typed = F.struct(*[expr.alias(name) for name, expr in fields.items()], unparsable.alias("unparsable"))
    return parsed.select(*keep, F.inline(F.array(typed)))


def _unparsable(j: Column) -> Column:
    """Not one JSON object: blank, malformed, not an object, or followed by other text."""
    return j.isNull() | j[_CORRUPT].isNotNull() | ~F.coalesce(F.col("_closes"), F.lit(False))


def utf8_text(col: Column | str) -> Column:
    """Binary (or string) value as UTF-8 text; invalid byte sequences become U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def decode_jobs(df: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """Add the decoded job fields plus ``valid`` and ``unparsable`` flags.

    ``keep`` lists the input columns to carry through (default: every input
    column).  Invalid rows are kept, flagged, so the same pass can feed both
    the job tables and the reject quarantine.
    """
    keep = list(df.columns) if keep is None else keep
    parsed = _parse_once(df, keep, text, JOB_PARSE_SCHEMA)
    j = F.col("_j")
    p = j["prescription"]
    fields = _typed_fields(
        j["timestamp"], j["lab_id"], _field(p, "$.sph"), _field(p, "$.cyl"), _field(p, "$.axis"), _field(p, "$.add")
    )
    fields["index"] = F.when(_is_string(j["index"]), F.try_variant_get(j["index"], "$", "string"))
    out = _typed_once(
        parsed, keep, {c: fields[c] for c in JOB_COLUMNS}, _unparsable(j)
    )
    valid = (
        ~F.col("unparsable")
        & F.col("timestamp").isNotNull()
        & F.col("lab_id").isNotNull()
        & F.col("index").isNotNull()
        & F.col("sph").isNotNull()
        & F.col("cyl").isNotNull()
    )
    return out.withColumn("valid", valid)


def _shortest_number(v: Column) -> Column:
    """A variant number as text without needless digits: 1.50 gives ``1.5``."""
    plain = F.try_variant_get(v, "$", "decimal(38,18)")
    return F.when(plain == 0, F.lit("0")).otherwise(F.regexp_replace(plain.cast("string"), r"\.?0+$", ""))


def decode_either_shape(df: DataFrame, text: str) -> DataFrame:
    """Add the job fields of both record shapes plus ``valid`` and ``unparsable`` flags.

    Records of the older shape have their time as ISO text in UTC with milliseconds, the lab under ``labid``, a numeric index and ``Add`` for ``add``.
    """
    parsed = _parse_once(df, df.columns, text, EITHER_SHAPE_SCHEMA)
    j = F.col("_j")
    p = j["prescription"]
    fields = _typed_fields(j["timestamp"], j["lab_id"], _field(p, "$.sph"), _field(p, "$.cyl"), _field(p, "$.axis"), _field(p, "$.add"))
    fields["index"] = F.when(_is_string(j["index"]), F.try_variant_get(j["index"], "$", "string"))
    old_add = _field(p, "$.Add")
    fields |= {
        "old_time": F.when(_is_string(j["timestamp"]), iso_millis(F.try_variant_get(j["timestamp"], "$", "string"))),
        "old_lab": F.when(_is_string(j["labid"]), F.try_variant_get(j["labid"], "$", "string")),
        "old_index": F.when(_is_number(j["index"]), _shortest_number(j["index"])),
        "old_add": F.when(_is_number(old_add), F.try_variant_get(old_add, "$", "double")),
    }
    out = _typed_once(parsed, df.columns, fields, _unparsable(j))
    present = lambda *names: F.forall(F.array(*[F.col(n).isNotNull() for n in names]), lambda x: x)
    current = ~F.col("unparsable") & present("timestamp", "lab_id", "index", "sph", "cyl")
    older = ~F.col("unparsable") & present("old_time", "old_lab", "old_index", "sph", "cyl")
    pairs = {"timestamp": "old_time", "lab_id": "old_lab", "index": "old_index", "add": "old_add"}
    return out.withColumns({"valid": current | older, **{new: F.when(current, F.col(new)).otherwise(F.col(old)) for new, old in pairs.items()}}).drop(*pairs.values())


def valid_jobs(df: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """Only the valid jobs of ``df[text]``, with the typed job columns."""
    keep = [c for c in (list(df.columns) if keep is None else keep) if c != text]
    return decode_jobs(df, text, keep).where("valid").drop("valid", "unparsable")


def decode_raw_events(df: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """Add decoded raw-event fields plus ``valid`` and ``unparsable`` flags."""
    keep = list(df.columns) if keep is None else keep
    parsed = _parse_once(df, keep, text, RAW_EVENT_PARSE_SCHEMA)
    j = F.col("_j")
    fields = _typed_fields(j["timestamp"], j["lab_id"], j["sph"], j["cyl"], j["axis"], j["add"])
    out = _typed_once(
        parsed, keep, {c: fields[c] for c in RAW_EVENT_COLUMNS}, _unparsable(j)
    )
    valid = (
        ~F.col("unparsable")
        & F.col("timestamp").isNotNull()
        & F.col("lab_id").isNotNull()
        & F.col("sph").isNotNull()
        & F.col("cyl").isNotNull()
    )
    return out.withColumn("valid", valid)


def enrich(df: DataFrame) -> DataFrame:
    """Add ``meridian`` and the derived ``index`` band to decoded raw events."""
    return df.withColumn("meridian", max_meridian("sph", "cyl")).withColumn("index", index_band("meridian"))


def valid_raw_events(df: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """Only the valid raw events of ``df[text]``, with the typed raw-event columns."""
    keep = [c for c in (list(df.columns) if keep is None else keep) if c != text]
    return decode_raw_events(df, text, keep).where("valid").drop("valid", "unparsable")
