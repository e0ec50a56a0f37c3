"""Strict, lossless JSON parsing on top of ``from_json``."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

# Randomly generated on each run to avoid collisions with input data.
_MARKER = f"m{secrets.token_hex(10)}"
_CORRUPT_RECORD_COLUMN = f"{_MARKER}_corrupt"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_QUOTED_MARK = f'"?{_MARKER}"?'
# Java matches a greedy character-class quantifier in a tight loop, but not a possessive one.
# Atomic groups around the greedy quantifiers prevent backtracking.
_STRING_REST = r'(?>[^"\\]*(?:\\.[^"\\]*)*+"?)'
# A numeric value that a parser would round: it has a fraction, an exponent or 19+ digits.
_LOSSY_NUMBER = r"-?(?=\d++[.eE]|\d{19})(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,}\]])"
_UP_TO_LOSSY_NUMBER = rf'\G((?:"{_STRING_REST}|[^"0123456789-]+|(?!{_LOSSY_NUMBER})[\d.eE+-]+)*+)({_LOSSY_NUMBER})'


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` uses it.

    This also keeps a wide record's conversions out of whole-stage codegen, where they would
    produce a method too large to JIT-compile and run three times slower.
    """
    return F.get(F.transform(F.array(value), func), 0)


def values_as_text(text: Column, field_paths: dict[str, tuple[str, str]]) -> Column:
    """Extract fields as a struct of strings; null unless ``text`` is exactly one JSON object.

    ``field_paths`` maps each field to a top-level key and a JSON subpath, which may be empty.
    Strings are returned unquoted and other values as JSON text. Numbers keep full precision
    because they are wrapped in marker-delimited strings before parsing.
    """
    keys = list(dict.fromkeys(key for key, _subpath in field_paths.values()))
    marked_text = F.regexp_replace(
        text, _UP_TO_LOSSY_NUMBER, f'$1"{_MARKER}$2{_MARKER}"'
    )
    parsed = _parse_single_object(marked_text, _string_schema([*keys, _MARKER]))
    # Field resolution is case-insensitive, so cast to rename the fields by position.
    positional = parsed.cast(
        _string_schema([f"slot{index}" for index in range(len(keys) + 1)])
    )

    def extract_fields(record: Column) -> Column:
        fields = []
        for name, (key, subpath) in field_paths.items():
            value = record[f"slot{keys.index(key)}"]
            value = F.get_json_object(value, f"${subpath}") if subpath else value
            # Only numbers nested in an array or object are still quoted.
            unmarked = F.when(
                value.startswith(_MARKER), F.replace(value, F.lit(_MARKER))
            ).otherwise(F.regexp_replace(value, _QUOTED_MARK, ""))
            fields.append(
                F.when(value.contains(_MARKER), unmarked).otherwise(value).alias(name)
            )
        return F.when(record.isNotNull(), F.struct(*fields))

    return bind(positional, extract_fields)


def key_types(text: Column) -> Column:
    """Return (json_key, json_type) per top-level key; null unless ``text`` is exactly one object.

    The type is string, number, boolean, null, array or object.
    """
    # Prefix every string, including keys, with "s", which no other JSON value can start with.
    tagged_text = F.regexp_replace(text, f'"({_STRING_REST})', '"s$1')
    types_by_prefix = {
        "s": "string",
        "t": "boolean",
        "f": "boolean",
        "[": "array",
        "{": "object",
    }

    def classify_entry(entry: Column) -> Column:
        json_type = F.when(entry["value"].isNull(), "null")
        for prefix, type_name in types_by_prefix.items():
            json_type = json_type.when(entry["value"].startswith(prefix), type_name)
        key = F.substr(entry["key"], F.lit(2))
        return F.struct(
            key.alias("json_key"), json_type.otherwise("number").alias("json_type")
        )

    parsed = _parse_single_object(tagged_text, MapType(StringType(), StringType()))
    return F.transform(F.map_entries(parsed), classify_entry)


def _parse_single_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse ``text`` with ``schema``; return null unless it is exactly one JSON object.

    ``from_json`` stops reading at the end of the first value, so it would accept ``{} junk``.
    To detect trailing content, wrap the text in a two-element array that must end with a sentinel.
    """
    envelope = (
        StructType()
        .add(_MARKER, ArrayType(schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    wrapped = F.concat(
        F.lit(f'{{"{_MARKER}":['), text, F.lit(f',{{"{_MARKER}":""}}]}}')
    )

    def unwrap_object(parsed: Column) -> Column:
        items = parsed[_MARKER]
        has_sentinel = (F.size(items) == 2) & F.get(items, 1)[_MARKER].isNotNull()
        return F.when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull() & has_sentinel, F.get(items, 0)
        )

    return bind(F.from_json(wrapped, envelope, _STRICT_JSON_OPTIONS), unwrap_object)


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
