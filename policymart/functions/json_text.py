"""Strict parsing of JSON objects.

``from_json`` alone accepts trailing text and a second object after the first. These functions
require the entire input to be exactly one object.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

_DOUBLE_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_SINGLE_QUOTED = r"'(?:[^'\\]++|\\.)*+'"
_NON_FINITE_VALUE = r"(?:NaN|-?Infinity)(?!\s*+:)"
# The parser rejects numbers over 1,000 characters, which have at least 300 consecutive digits.
_LONG_DIGITS = 300
_LONG_NUMBER = (
    rf"(?<![\w.+-])(?=[\d.eE+-]{{{_LONG_DIGITS}}})"
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?!\s*+:)"
)

# Envelope field names for `parse_object`, randomized so that input data cannot spoof them.
_ITEMS, _END, _ERROR = (
    f"{prefix}_{secrets.token_hex(8)}" for prefix in ("items", "end", "error")
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is referenced repeatedly."""
    return F.transform(F.array(value), func)[0]


def replace_unquoted(text: Column, pattern: str, replacement: str) -> Column:
    """Replace ``pattern`` outside quoted strings. ``$2`` in ``replacement`` refers to the match."""
    prefix_pattern = rf"""(?:{_DOUBLE_QUOTED}|{_SINGLE_QUOTED}|(?!{pattern})[^"'])*+"""
    return F.regexp_replace(
        text, rf"\G({prefix_pattern})({pattern})", f"$1{replacement}"
    )


def parse_object(
    text: Column, keys: Sequence[str] = (), single_quotes: bool = False
) -> Column:
    """Extract ``keys`` as a struct of strings, or return null unless ``text`` is exactly one object.

    The input is parsed as the first element of an array that ends with a sentinel. The sentinel is
    the second of two elements only if the parser consumed the entire input as a single value.
    """
    fields = [StructField(key, StringType()) for key in keys]
    item_schema = StructType([*fields, StructField(_END, BooleanType())])
    envelope_schema = (
        StructType().add(_ITEMS, ArrayType(item_schema)).add(_ERROR, StringType())
    )
    options = {
        "allowSingleQuotes": str(single_quotes).lower(),
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": _ERROR,
    }

    def unwrap_envelope(parsed: Column) -> Column:
        items = parsed[_ITEMS]
        is_valid = (
            (F.size(items) == 2) & F.get(items, 1)[_END] & parsed[_ERROR].isNull()
        )
        return F.when(is_valid, F.get(items, 0))

    prefix = F.lit(f'{{"{_ITEMS}":[')
    suffix = F.lit(f',{{"{_END}":true}}]}}')
    wrapped = F.concat(prefix, bind(text, _quote_long_numbers), suffix)
    return bind(F.from_json(wrapped, envelope_schema, options), unwrap_envelope)


def parse_record(line: Column, keys: Sequence[str] = ()) -> Column:
    """Parse like `parse_object`, but accept unquoted ``NaN`` and ``Infinity`` as strings."""
    return parse_object(_quote_non_finite(line), keys)


def normalize_json_values(line: Column) -> Column:
    """Replace a line's simple string values with empty strings and its simple numbers with 0.

    Keys, value types and syntax errors are preserved, so a file reduces to a few distinct lines.
    """
    string_pattern = rf'(?s)({_DOUBLE_QUOTED})(?:( *+: *+")[^"\\\x00-\x1f]*+("))?'
    normalized = F.regexp_replace(line, string_pattern, "$1$2$3")
    return replace_unquoted(
        normalized, r": *+-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}])", ":0"
    )


def value_kinds(record: Column) -> Column:
    """Return a well-formed record's top-level keys and JSON types as an array of ``(key, kind)``.

    ``kind`` is string, number, boolean, object, array or null. A duplicate key is listed once, with
    the type of its last value.
    """
    # The parser returns every value as a string, so prefix actual strings to distinguish them.
    prefixed = F.regexp_replace(record, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')
    quoted = bind(_quote_non_finite(prefixed), _quote_long_numbers)
    entries = F.map_entries(F.from_json(quoted, "map<string,string>"))

    def deduplicate_keys(reversed_entries: Column) -> Column:
        keys = reversed_entries["key"]
        return F.filter(
            reversed_entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1
        )

    def infer_entry_type(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("key"), json_type.alias("kind")
        )

    return F.transform(bind(F.reverse(entries), deduplicate_keys), infer_entry_type)


def _quote_non_finite(text: Column) -> Column:
    may_match = text.contains("NaN") | text.contains("Infinity")
    return F.when(
        may_match, replace_unquoted(text, _NON_FINITE_VALUE, '"$2"')
    ).otherwise(text)


def _quote_long_numbers(text: Column) -> Column:
    may_match = (F.octet_length(text) > 1000) & text.rlike(
        rf"(?<!\d)\d{{{_LONG_DIGITS}}}"
    )
    return F.when(may_match, replace_unquoted(text, _LONG_NUMBER, '"$2"')).otherwise(
        text
    )
