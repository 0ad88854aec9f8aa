"""Test parsing of timestamps, numbers and dict strings. All malformed input is synthetic."""

import json
import random
from datetime import date

from pyspark.sql import functions as F

from policymart.functions.coercion import parse_instant, parse_number
from policymart.functions.dates import utc_date
from policymart.functions.json_text import value_kinds
from policymart.functions.policy_type import parse_policy_type, split_policy_type
from policymart.model import queries
from tests.comparing import rows
from tests.made_up import event, utc, write_tables


def parse_texts(spark, parser, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    table = df.select("text", parser(F.col("text")).alias("value")).toArrow()
    return dict(zip(*table.to_pydict().values()))


def parse_products(spark, texts) -> dict:
    parsed = parse_texts(spark, parse_policy_type, texts)
    return {
        text: tuple(value.values()) if value else (None, None)
        for text, value in parsed.items()
    }


def test_parse_instant_accepts_iso_formats(spark):
    expected = {
        "2024-06-09": "2024-06-09T00:00",
        "2024-06-09T07:05": "2024-06-09T07:05",
        "2024-06-09 07:05Z": "2024-06-09T07:05",
        "2024-06-09T07:05+02": "2024-06-09T05:05",
        "2024-06-09T07:05:31": "2024-06-09T07:05:31",
        "  2024-06-09T07:05:31.5Z ": "2024-06-09T07:05:31.500",
        "2024-06-09T07:05:31.999999999": "2024-06-09T07:05:31.999999",
        "2024-06-09T07:05:31-0330": "2024-06-09T10:35:31",
        "2024-12-31T23:30:00-02:00": "2025-01-01T01:30",
        "2024-02-29T00:00:00+18:00": "2024-02-28T06:00",
        "1969-12-31T23:59:59.9999999Z": "1969-12-31T23:59:59.999999",
    }
    assert parse_texts(spark, parse_instant, expected) == {
        k: utc(v) for k, v in expected.items()
    }


def test_parse_instant_returns_null_for_invalid_input(spark):
    invalid = [
        *(
            None,
            "",
            "now",
            "epoch",
            "07:05:31",
            "2024",
            "2024-06",
            "09/06/2024",
            "1717916731",
        ),
        *(
            "2023-02-29",
            "2024-13-01",
            "0000-01-01",
            "2024-6-9",
            "٢٠٢٤-06-09",
            "2024-06-09Z",
        ),
        *(
            "2024-06-09T07",
            "2024-06-09T24:00",
            "2024-06-09T07:05:60Z",
            "2024-06-09t07:05",
        ),
        *(
            "2024-06-09T07:05z",
            "2024-06-09T07:05:31.",
            "2024-06-09T07:05:31.1234567890",
        ),
        *("2024-06-09T07:05+18:01", "2024-06-09T07:05+02:60", "2024-06-09T07:05 UTC"),
        *("2024-06-09  07:05", "\t2024-06-09", "2024-06-09\n", "2024-06-09 approx"),
    ]
    assert parse_texts(spark, parse_instant, invalid) == dict.fromkeys(invalid)


def test_utc_date_before_and_after_epoch(spark):
    expected = {
        "2024-12-31T23:59:59.999999Z": date(2024, 12, 31),
        "2025-01-01T00:30+01": date(2024, 12, 31),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
        "9999-12-31T23:59:59.999999Z": date(9999, 12, 31),
    }
    assert (
        parse_texts(spark, lambda text: utc_date(parse_instant(text)), expected)
        == expected
    )


def test_parse_number_accepts_only_decimal_notation(spark):
    valid = [
        "5.",
        ".5",
        "007",
        " +12.25 ",
        "-3e2",
        "1E-400",
        "-2147483649",
        "0.1",
        "4.0e+02",
    ]
    invalid = [None, "", ".", "-", "e5", "1e", "n/a", "NaN", "inf", "1e999", "-1e999"]
    invalid += [
        "-Infinity",
        "12d",
        "12f",
        "0x1p3",
        "1,5",
        "€5",
        "1_000",
        "1.2.3",
        "\t5",
        "5\n",
        "٥",
    ]
    expected = {**{text: float(text) for text in valid}, **dict.fromkeys(invalid)}
    assert parse_texts(spark, parse_number, expected) == expected


def test_parse_policy_type_extracts_product_and_brand(spark):
    expected = {
        "{'type': 'auto', 'brand': 'Larkspur'}": ("auto", "Larkspur"),
        '{"type":"pet","brand":null}': ("pet", None),
        "{'type': None, 'brand': \"None O'Dell\"}": (None, "None O'Dell"),
        "{'type': 'None', 'brand': 'null'}": (None, None),
        "{'type': '', 'brand': ' a:b} '}": ("", " a:b} "),
        "{'type': 'a: None, b', 'brand': 'True,}'}": ("a: None, b", "True,}"),
        "{'type': True, 'brand': 'true', 'x': False,\n}": (None, "true"),
        "{'type': false, 'brand': [True, None]}": (None, "[true,null]"),
        "{'type': 12345678901234567890123456789012345678901}": (
            f"{'1234567890' * 4}1",
            None,
        ),
        "{'x': {'type': 'glass'}, 'Type': 'a', 'brand': 'b', 'brand': 'c'}": (
            None,
            "c",
        ),
        "{'type': 'a', 'type': None}": (None, None),
        r"{'type': 'it\'s', 'brand': '\u00e9\\'}": ("it's", "é\\"),
        " \t{'brand':'b'}\n": (None, "b"),
        "{}": (None, None),
    }
    assert parse_products(spark, expected) == expected


def test_parse_policy_type_returns_nulls_unless_input_is_a_single_dict(spark):
    valid = "{'type': 'auto'}"
    invalid = [
        None,
        "",
        " ",
        "auto",
        valid[:-1],
        f"{valid} #old",
        f"[{valid}]",
        valid + valid,
    ]
    invalid += [
        f"{valid},{valid}",
        "{'type': 'auto',,}",
        "{type: 'auto'}",
        "{'type': auto}",
    ]
    invalid += [
        "{'type': 'auto', 'x': NaN}",
        "{'type': 'a\nb', 'brand': 'c'}",
        valid + "]}",
    ]
    assert parse_products(spark, invalid) == dict.fromkeys(invalid, (None, None))


def test_random_strings_round_trip_in_python_and_json_formats_with_long_fields(spark):
    rng = random.Random(0)
    tokens = [
        "'",
        '"',
        "\\",
        ",",
        ":",
        "{",
        "}",
        " ",
        "None ",
        "True",
        "é",
        "🌊",
        "a",
        "\n",
    ]

    def random_text(length: int) -> str:
        return "".join(rng.choices(tokens, k=length))

    values = [
        {"type": random_text(rng.randrange(4)), "brand": random_text(2)}
        for _ in range(400)
    ]
    values.append(
        {"note": random_text(50_000), "type": "auto", "brand": "after a long note"}
    )
    expected = {
        encode(v): (v["type"], v["brand"])
        for v in values
        for encode in (str, json.dumps)
    }
    assert parse_products(spark, expected) == expected


def test_split_policy_type_preserves_struct_and_map_values(spark):
    df = spark.sql(
        "SELECT struct('None' AS type) AS as_struct, map('brand', 'null') AS as_map"
    )
    split_cols = [
        split_policy_type(F.col(field.name), field.dataType) for field in df.schema
    ]
    assert df.select(split_cols).first() == (("None", None), (None, "null"))


def test_policy_type_formats_are_counted_per_product(spark, tmp_path):
    texts = [
        '{"type": "pet"}',
        "{'type': 'pet'}",
        '{"type": "pet",}',
        "{}",
        "pet",
        None,
    ]
    data_dir = write_tables(tmp_path, [event(policy_type=text) for text in texts])
    counts_df = queries.parse_policy_type_lenient(spark, data_dir)
    assert rows(counts_df) == [("pet", None, 1, 2), (None, None, 1, 2)]


def test_value_kinds_distinguishes_strings_from_other_json_types(spark):
    record = (
        r'{"a": "{", "b": {"c": "s"}, "d": [1], "e": "true", "f": false, "g": -Infinity,'
        r' "h": "NaN", "": null, "i": "x", "i": 1.5, "j": ""}'
    )
    json_types = parse_texts(spark, value_kinds, [record])[record]
    assert sorted(tuple(entry.values()) for entry in json_types) == [
        *[
            ("", "null"),
            ("a", "string"),
            ("b", "object"),
            ("d", "array"),
            ("e", "string"),
        ],
        *[
            ("f", "boolean"),
            ("g", "number"),
            ("h", "string"),
            ("i", "number"),
            ("j", "string"),
        ],
    ]


def test_parse_policy_type_prevents_injection_into_json_wrapper(spark):
    cases = {
        """{'type': 'a'}],"items":[{'type': 'b'}""": None,
        """{'type': 'a'},{"_end_of_text":true}]} {}""": None,
        """{'type': 'a', '_end_of_text': 'x'}""": "a",
        f"{{'type': 'a', 'serial': {'7' * 1100}}}": "a",
    }
    assert (
        parse_texts(spark, lambda text: parse_policy_type(text)["product_type"], cases)
        == cases
    )
