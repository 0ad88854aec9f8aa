"""Tests for reading a JSON Lines input directory. All malformed lines are synthetic."""

import json
import random

import pytest

from policymart.functions.json_text import normalize_json_values
from policymart.quality.profiling import record_layouts
from policymart.schemas import LANDING_LINES
from policymart.sources import json_lines
from tests.comparing import final_plan, rows
from tests.made_up import event, write_lines
from tests.settings import sql_settings

LONG_NUMBER = "7" * 1100


def read_back(spark, tmp_path, lines):
    return json_lines.read_lines(spark, write_lines(tmp_path, {"a.json": lines})).drop(
        "landed_at"
    )


def test_only_top_level_json_files_are_read(spark, tmp_path):
    included = ["B 1+re%20sent.json", "a[1]{x}*.json", "é#?.json"]
    excluded = [
        "b.JSON",
        "c.json.tmp",
        "d.jsonl",
        "old/e.json",
        "f.json/g.json",
        "day=1/h.json",
    ]
    input_dir = write_lines(
        tmp_path / "in [1].json", dict.fromkeys(included + excluded, [event()])
    )
    assert json_lines.list_input_file_names(spark, input_dir) == included
    assert rows(json_lines.read_lines(spark, input_dir), "source_file") == [
        (n,) for n in included
    ]


@pytest.mark.parametrize(
    "names", [[], ["notes.txt", "old/a.json"], ["folder.json/a.json"]]
)
def test_rejects_directory_without_input_files(spark, tmp_path, names):
    with pytest.raises(FileNotFoundError, match="No .*json files"):
        json_lines.read_lines(
            spark, write_lines(tmp_path, dict.fromkeys(names, [event()]))
        )


@pytest.mark.parametrize("split_bytes", [700, 1_000_000])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, split_bytes):
    rng = random.Random(0)
    files = {
        f"{size}.json": [
            "x" * rng.choice([0, 1, 30, 1500]) + "\r" * (n % 2) for n in range(size)
        ]
        for size in (1, 7, 60)
    }
    conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": 0,
    }
    with sql_settings(spark, conf):
        actual = rows(
            json_lines.read_lines(spark, write_lines(tmp_path, files)).drop("landed_at")
        )
    expected = [
        (name, n, text) for name in files for n, text in enumerate(files[name], start=1)
    ]
    assert actual == sorted(expected)


def test_read_preserves_conf_and_line_numbers_are_stable_after_split_size_change(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    lines = read_back(spark, tmp_path, [event()] * 9)
    assert spark.conf.getAll == original_conf
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        assert rows(lines, "source_pos") == [(number,) for number in range(1, 10)]


@pytest.mark.parametrize(
    "more", [[], ["a.json", *(f"_{number}.json" for number in range(40))]]
)
def test_reads_hidden_files_and_names_with_special_characters(spark, tmp_path, more):
    special_names = [
        "_b.json",
        ".c.json",
        ".json",
        "ev_2024-01-01T10:00.json",
        "_é %41+*.json",
    ]
    names = sorted(special_names + more)
    input_dir = write_lines(
        tmp_path / "a [b]", {name: [name, "x" * 900, name] for name in names}
    )
    with sql_settings(
        spark, {"spark.sql.files.maxPartitionBytes": 500 if not more else 10**8}
    ):
        lines = json_lines.read_lines(spark, input_dir)
    actual = rows(lines.drop("landed_at").filter("source_pos != 2"))
    assert actual == [(name, number, name) for name in names for number in (1, 3)]
    inventory = rows(
        json_lines.file_inventory(spark, input_dir), "source_file", "line_count"
    )
    assert inventory == [(name, 3) for name in names]


def test_lines_parsed_on_read_are_not_reparsed(spark, tmp_path):
    input_dir = write_lines(tmp_path, {"a.json": [event(), "{", "", "{}"]})
    lines = json_lines.read_lines(spark, input_dir, parse=True)
    for select, expected in (
        (json_lines.records, [(1,), (4,)]),
        (json_lines.corrupt_lines, [(2,)]),
    ):
        assert rows(select(lines), "source_pos") == expected
        assert "from_json" not in final_plan(select(lines))


@pytest.mark.parametrize("select", [json_lines.records, json_lines.corrupt_lines])
def test_lines_are_parsed_once_and_numbered_without_a_shuffle(spark, tmp_path, select):
    plan = final_plan(select(read_back(spark, tmp_path, [event()])))
    assert "ShuffleQueryStage" not in plan
    assert plan.count("from_json") == 1


def test_record_must_be_a_single_strict_json_object(spark, tmp_path):
    lines_by_kind = {
        "blank": ["", " \t"],
        "record": [
            "{}",
            ' \t{"a": 1}\t ',
            '{"a": NaN, "b": [-Infinity]}',
            '{"a": "\'NaN"}',
            "{}\r",
            '{"policy_id":"A","_end_of_text":"x","items":1,"error":"e"}',
            f'{{"a": {LONG_NUMBER}, "b": [-0.{LONG_NUMBER}e5], "c": "{LONG_NUMBER}"}}',
        ],
        "corrupt": [
            *(
                '{"a": "cut',
                "{'a': 1}",
                '{"a": 1,}',
                "{} junk",
                "{}{}",
                "{},{}",
                "{},",
                "{}]}",
            ),
            *(
                "[{}]",
                "[]",
                "42",
                '""',
                '"a"',
                "null",
                "NaN",
                "{NaN: 1}",
                '{"a": +Infinity}',
            ),
            *(
                '{"a": -NaN}',
                '{"a": 01}',
                '{"a": "\t"}',
                r'{"region": "\q"}',
                '{"a": 1} // note',
            ),
            '{"policy_id":"A"}],"items":[{"policy_id":"B"}',
            '{"policy_id":"A"},{"_end_of_text":true}]} junk',
            *(
                f'{{"a": 0{LONG_NUMBER}}}',
                f'{{"a": {LONG_NUMBER}.}}',
                f"{{{LONG_NUMBER}: 1}}",
            ),
        ],
    }
    expected = sorted(
        (line, kind) for kind, lines in lines_by_kind.items() for line in lines
    )
    lines_df = read_back(spark, tmp_path, [line for line, _ in expected])
    assert (
        rows(lines_df.select("line_text", json_lines.line_kind().alias("kind")))
        == expected
    )


@pytest.mark.parametrize("as_skeleton", [False, True])
def test_fuzzed_line_classification_matches_python_json_parser(
    spark, tmp_path, as_skeleton
):
    rng = random.Random(0)
    office = {"floor": -10.25, "open": [True, 1.5e3, "é\\"]}
    valid_line = json.dumps(
        event(premium_amount=float("nan"), age_of_insured=40, office=office)
    )

    def mutate_line() -> str:
        pos = rng.randrange(len(valid_line))
        inserted = rng.choice([*"{}[]\"',:\\ 0-.eN", ""])
        return valid_line[:pos] + inserted + valid_line[pos + rng.randrange(3) :]

    def is_record(line: str) -> bool:
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    lines = [mutate_line() for _ in range(3000)]
    lines_df = read_back(spark, tmp_path, lines)
    if as_skeleton:
        lines_df = lines_df.withColumn(
            "line_text", normalize_json_values(lines_df.line_text)
        )
    actual = rows(json_lines.corrupt_lines(lines_df), "source_pos")
    assert actual == [
        (n,) for n, line in enumerate(lines, start=1) if not is_record(line)
    ]


def test_fields_are_parsed_as_strings_and_raw_line_preserves_extra_keys(
    spark, tmp_path
):
    line = (
        r'{"policy_id": 123456789012345678901, "Region": "x", "event_type": "a",'
        r' "event_type": null, "customer_id": "C\u00e9", "premium_amount": NaN,'
        r' "policy_type": {"type": "pet"}}'
    )
    (record,) = json_lines.records(read_back(spark, tmp_path, ["", line])).collect()
    assert {
        name: value for name, value in record.asDict().items() if value is not None
    } == {
        "source_file": "a.json",
        "source_pos": 2,
        "policy_id": "123456789012345678901",
        "customer_id": "Cé",
        "policy_type": '{"type":"pet"}',
        "premium_amount": "NaN",
        "raw_line": line,
    }


def test_inventory_counts_every_file_and_line(spark, tmp_path):
    files = {
        "b-10.json": [event(), "", "oops", event()],
        "b-2.json": [" "],
        "C.json": [],
    }
    assert rows(json_lines.file_inventory(spark, write_lines(tmp_path, files))) == [
        ("C.json", 1, 0, 0, 0, 0),
        ("b-10.json", 2, 4, 1, 1, 2),
        ("b-2.json", 3, 1, 1, 0, 0),
    ]


def test_layouts_count_present_and_absent_keys_of_archived_files(spark):
    lines = [
        '{"region": "x", "tag": 1}',
        '{"region": "y"}',
        '{"region": null}',
        "{}",
        "{oops",
    ]
    archive = [
        (path, n, text)
        for path in ("a.json", "old/a.json")
        for n, text in enumerate(lines)
    ]
    layouts = record_layouts(
        json_lines.archived_lines(spark.createDataFrame(archive, LANDING_LINES))
    )
    assert rows(layouts.filter("json_key IN ('region', 'tag', 'policy_id')")) == [
        ("a.json", "policy_id", "absent", 4, True),
        ("a.json", "region", "absent", 1, True),
        ("a.json", "region", "null", 1, True),
        ("a.json", "region", "string", 2, True),
        ("a.json", "tag", "number", 1, False),
    ]
