"""JSON payload parsing, into typed columns or into one row per top-level key."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gaugehouse.functions import json_text
from gaugehouse.schemas import DOUBLE, EVENT, TIMESTAMP, STRING, schema_of

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
# Spark parses "1" and 1 identically and reformats 1.50. Tagging as "|1" and "1.50|" preserves the raw tokens.
_TAGGING = (rf"{_STRING_TOKEN}|(-?(?:\d[\d.eE+-]*|Infinity)|NaN)", '"$2|$1"')
_UNTAGGING = (r'(")\|((?:[^"\\]++|\\.)*+")|"([^"|]*)\|"', "$1$2$3")
_STRING_MARKER = "s"
_MISSING_MARKER = "?"
# Maps the first character of a marked value to its JSON type. Anything else is a number.
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    _MISSING_MARKER: "missing",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_payloads(
    messages: DataFrame, schema: StructType = EVENT, payload_col: str = "msg_value"
) -> DataFrame:
    """Add one column per field of ``schema``, parsed from the JSON object in ``payload_col``.

    No rows are dropped. Anything other than one complete UTF-8 JSON object yields all nulls, while a
    missing, malformed or wrongly typed value nulls only its own column. Numbers may be NaN or
    infinite, quoted or unquoted. Timestamps are ISO 8601 strings or integer epoch seconds. String
    columns receive non-string values as JSON text.
    """
    text, parsed = F.col("_text"), F.col("_parsed")
    raw_types = {
        f.name: STRING if f.dataType == TIMESTAMP else f.dataType for f in schema
    }
    options = json_text.READ_OPTIONS | {"columnNameOfCorruptRecord": "_complaint"}
    # Only payloads with a value whose original representation is ambiguous incur a second parse.
    needs_reparse = reduce(
        or_, (_is_ambiguous(field, parsed[field.name]) for field in schema)
    )
    tagged_schema = schema_of(**{f"|{field.name}": STRING for field in schema})
    tagged = F.from_json(
        F.regexp_replace(text, *_TAGGING), tagged_schema, json_text.READ_OPTIONS
    )
    typed = F.struct(
        *(
            _cast_field(f, parsed[f.name], F.col("_tagged")[f"|{f.name}"]).alias(f.name)
            for f in schema
        )
    )
    is_object = json_text.is_json_object(text, parsed["_complaint"].isNull())
    # The generator blocks predicate pushdown, so a downstream filter cannot repeat the parse per column.
    return (
        messages.withColumn("_text", json_text.decode_utf8(payload_col))
        .withColumn(
            "_parsed",
            F.from_json(text, schema_of(**raw_types, _complaint=STRING), options),
        )
        .withColumn("_tagged", F.when(needs_reparse, tagged))
        .withColumn("_event", F.when(is_object, typed))
        .select(*messages.columns, F.inline(F.array("_event")))
    )


def explode_fields(
    messages: DataFrame,
    keep_cols: Sequence[str],
    expected: Sequence[str] = (),
    payload_col: str = "msg_value",
) -> DataFrame:
    """Return one row per top-level key, with ``keep_cols`` plus ``field``, ``json_type`` and ``text``.

    ``text`` is the content of a string or the text form of a number. Duplicate keys keep their last
    value, and an absent ``expected`` key has the type 'missing'. A payload that is not a JSON object
    yields a single row with a null ``field``.
    """
    text = F.col("_text")
    entries = F.col("_entries")
    value = F.col("value")
    # "1" and 1 are indistinguishable in a map of strings, so prefix every string with a marker first.
    marked = F.regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARKER}$1"')
    parsed = F.from_json(marked, "map<string,string>", json_text.READ_OPTIONS)

    expected_keys = F.lit([_STRING_MARKER + name for name in expected]).cast(
        "array<string>"
    )
    missing_entries = F.transform(
        F.array_except(expected_keys, entries["key"]), _missing_entry
    )
    is_object = json_text.is_json_object(text, entries.isNotNull())
    all_entries = F.when(
        is_object, F.concat(_keep_last_per_key(entries), missing_entries)
    )

    type_map = F.create_map(
        *(F.lit(part) for pair in _TYPE_BY_FIRST_CHARACTER.items() for part in pair)
    )
    json_type = F.ifnull(
        F.try_element_at(type_map, F.left(value, F.lit(1))), F.lit("number")
    )
    string_content = F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))
    return (
        messages.withColumn("_text", json_text.decode_utf8(payload_col))
        .withColumn("_entries", F.map_entries(parsed))
        .withColumn("_listed", all_entries)
        .select(*keep_cols, F.inline_outer("_listed"))
        .select(
            *keep_cols,
            F.substr("key", F.lit(2)).alias("field"),
            F.when(value.isNull(), "null").otherwise(json_type).alias("json_type"),
            string_content.otherwise(F.btrim(value, F.lit('"'))).alias("text"),
        )
    )


def _missing_entry(key: Column) -> Column:
    return F.struct(key.alias("key"), F.lit(_MISSING_MARKER).alias("value"))


def _keep_last_per_key(entries: Column) -> Column:
    keys, size = entries["key"], F.array_size(entries)

    def is_last(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == size - index

    has_unique_keys = F.array_size(F.array_distinct(keys)) == size
    return F.when(has_unique_keys, entries).otherwise(F.filter(entries, is_last))


def _is_ambiguous(field: StructField, value: Column) -> Column:
    if field.dataType == DOUBLE:
        return F.abs(value) == math.inf
    return value.rlike(r"""\A(?:[\[{"]|-?\d[\d.E]*+(?:-\d+)?\z)""")


def _cast_field(field: StructField, value: Column, tagged: Column) -> Column:
    """Cast ``value`` to the field's type. ``tagged`` is its tagged form, or null if no reparse was needed."""
    number = F.when(
        ~tagged.startswith("|") & tagged.endswith("|"), F.btrim(tagged, F.lit("|"))
    )
    if field.dataType == TIMESTAMP:
        from_seconds = json_text.epoch_seconds_to_timestamp(number.try_cast("long"))
        return F.when(number.isNotNull(), from_seconds).otherwise(
            json_text.parse_iso_timestamp(value)
        )
    if field.dataType == DOUBLE:
        return F.when(
            tagged.rlike(json_text.NONSTANDARD_INFINITY_PATTERN), None
        ).otherwise(value)
    return F.coalesce(
        number,
        F.when(tagged.rlike(r"\A[\[{]"), F.regexp_replace(tagged, *_UNTAGGING)),
        value,
    )
