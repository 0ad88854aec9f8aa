"""Split ``policy_type`` into a product type and a brand.

Sources provide it as a serialized dictionary, such as ``{'type': 'auto', 'brand': None}``, or as a
struct or map. The result is always a struct of ``product_type`` and ``brand``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType

from policymart.functions.json_text import bind, parse_object, replace_unquoted

_KEYS = ("type", "brand")

# Python literals mapped to their JSON equivalents, and the strings that sources use for null.
_PYTHON_LITERALS = {"None": "null", "True": "true", "False": "false"}
_NULL_LITERALS = ("None", "null")

_IN_BRACES = r"(?sU)\A\s*+(\{.*\})\s*+\z"

# Fast path: nearly all rows have just the two keys with simple values and need no JSON parser.
_PLAIN_STRING = (
    r"""(?!.(?:None|null)['"])(?:'[^'\\,\x00-\x1f]*+'|"[^"\\,\x00-\x1f]*+")"""
)
_PLAIN_VALUE = rf"(?:{_PLAIN_STRING}|None|null)"
_PLAIN_DICTIONARY = (
    rf"""\A\{{(['"])type\1: ?{_PLAIN_VALUE}, ?\1brand\1: ?{_PLAIN_VALUE}\}}\z"""
)


def split_policy_type(value: Column, data_type: DataType) -> Column:
    """Split a struct, map or serialized dictionary. Struct and map values are not normalized."""
    if isinstance(data_type, StructType):
        return _product(
            *(value[key] if key in data_type.names else F.lit(None) for key in _KEYS)
        )
    if isinstance(data_type, MapType):
        return _product(*(F.try_element_at(value, F.lit(key)) for key in _KEYS))
    return parse_policy_type(value.cast("string"))


def parse_policy_type(text: Column) -> Column:
    """Parse a dictionary serialized as JSON or as a Python literal.

    Accepts single quotes, ``None``, ``True``, ``False`` and a trailing comma before the final
    brace. Booleans and the exact strings ``None`` and ``null`` are treated as null. Input that is
    not exactly one dictionary yields a null product type and brand.
    """
    fast_path = F.when(text.rlike(_PLAIN_DICTIONARY), _parse_plain_dict(text))
    return fast_path.when(text.rlike(_IN_BRACES), _parse_lenient(text))


def is_strict_json(text: Column) -> Column:
    """Check whether ``text`` is a valid JSON object with no Python-specific syntax."""
    return parse_object(text).isNotNull()


def _parse_plain_dict(text: Column) -> Column:
    def extract_value(fragment: Column, suffix: str) -> Column:
        """Extract the quoted string just before the trailing ``suffix``, or null if unquoted."""
        candidates = (
            F.when(
                fragment.endswith(quote + suffix),
                F.substring_index(F.substring_index(fragment, quote, -2), quote, 1),
            )
            for quote in ("'", '"')
        )
        return F.coalesce(*candidates)

    return _product(
        extract_value(F.substring_index(text, ",", 1), ""), extract_value(text, "}")
    )


def _parse_lenient(text: Column) -> Column:
    body = F.regexp_extract(text, _IN_BRACES, 1)
    body = F.regexp_replace(body, r",[ \t\r\n]*+\}\z", "}")
    for python_literal, json_literal in _PYTHON_LITERALS.items():
        body = replace_unquoted(body, python_literal, json_literal)
    return bind(body, _parse_json)


def _parse_json(body: Column) -> Column:
    # The parser returns "true" for both the boolean and the string. To distinguish them, replace
    # booleans with null and parse again.
    masked_body = replace_unquoted(body, "true|false", "null")
    without_booleans = parse_object(masked_body, _KEYS, single_quotes=True)

    def extract_value(parsed: Column, key: str) -> Column:
        return F.when(parsed[key].isin("true", "false"), without_booleans[key]).when(
            ~parsed[key].isin(*_NULL_LITERALS), parsed[key]
        )

    return bind(
        parse_object(body, _KEYS, single_quotes=True),
        lambda parsed: _product(*(extract_value(parsed, key) for key in _KEYS)),
    )


def _product(product_type: Column, brand: Column) -> Column:
    return F.struct(
        product_type.cast("string").alias("product_type"),
        brand.cast("string").alias("brand"),
    )
