"""Test the full refresh and its CLI. All input, including malformed lines, is synthetic."""

import re
from datetime import date
from pathlib import Path

import pytest

from policymart import cli, storage
from policymart.model import reports
from policymart.plans.merge import merge_delivery
from policymart.plans.refresh import STANDARD_TABLES, RunSummary, full_refresh
from policymart.quality.integrity import check_warehouse
from policymart.quality.reconciliation import reconcile_load
from policymart.schemas import FACT, MODEL_TABLES, QUARANTINE, RAW_EVENTS, TABLE_SCHEMAS
from policymart.sources.warehouse import Warehouse
from tests.comparing import final_plan, rows
from tests.made_up import event, raw_frame, write_lines
from tests.settings import sql_settings

FILES = {
    "a.json": [
        event("P1", "purchase", "2023-02-01"),
        "",
        '{"policy_id": "cut',
        event(
            "P1",
            "renewal",
            "2024-02-01",
            premium_amount=300,
            policy_type={"type": "auto"},
        ),
        event(None, at="last Tuesday", channel="web"),
    ],
    "b.json": [
        event("P2", "claim", coverage_amount=-2147483649),
        event("P2", "cancellation"),
    ],
}


def stored_rows(warehouse: Warehouse) -> dict[str, list]:
    return {name: rows(warehouse.read(name)) for name in STANDARD_TABLES}


def file_times(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    return write_lines(tmp_path_factory.mktemp("input"), FILES)


@pytest.fixture(scope="module")
def summary(spark, input_dir, tmp_path_factory):
    return full_refresh(
        spark, input_dir, str(tmp_path_factory.mktemp("output") / "a [b]")
    )


@pytest.fixture
def warehouse(spark, summary):
    return Warehouse(spark, summary.output_dir)


def test_run_summary_reports_row_counts(summary):
    assert re.fullmatch("[0-9a-f]{12}", summary.run_id)
    assert summary == RunSummary(summary.run_id, 5, 3, 2, summary.output_dir)


def test_staging_has_one_extraction_time_and_lists_malformed_lines(
    spark, summary, warehouse
):
    snapshot_df = warehouse.snapshot(summary.run_id)
    assert snapshot_df.select("extracted_at").dropna().distinct().count() == 1
    corrupt_df = storage.read_table(
        spark, warehouse.staging_path("corrupt_lines", summary.run_id)
    )
    assert rows(corrupt_df.drop("landed_at")) == [("a.json", 3, '{"policy_id": "cut')]


def test_snapshot_matches_raw_events_schema(summary, warehouse):
    assert (
        warehouse.snapshot(summary.run_id).drop("raw_line", "extracted_at").schema
        == RAW_EVENTS
    )


def test_quarantine_preserves_validation_issues_and_raw_text(warehouse):
    assert Path(warehouse.root, "quarantine", "quarantined_events.parquet").is_dir()
    first, second = warehouse.read(QUARANTINE).orderBy("source_file").collect()
    assert (first.event_timestamp, first.original.event_timestamp) == (
        None,
        "last Tuesday",
    )
    assert '"channel": "web"' in first.raw_line
    assert second.validation_issues == ["invalid_coverage_amount"]


def test_new_session_can_query_published_tables_by_name(spark, summary):
    session = spark.newSession()
    Warehouse(session, summary.output_dir).publish()
    assert {table.name for table in session.catalog.listTables()} == set(MODEL_TABLES)
    assert {name: rows(df) for name, df in reports.query_reports(session).items()} == {
        "active_customers": [(1,)],
        "renewals_2024_by_type": [(1, "auto", 1)],
        "median_auto_renewal_by_day": [(1, date(2024, 2, 1), 1, 300.0)],
    }


def test_fact_slice_prunes_partitions(spark, warehouse):
    slice_df = warehouse.fact_slice(
        "renewal", "auto", date(2024, 1, 1), date(2025, 1, 1)
    )
    with sql_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = final_plan(slice_df)
    assert re.search(
        r"PartitionFilters: [^]]*event_year#\d+ <= 2024[^]]*= renewal", plan
    )
    assert re.search(
        r"PushedFilters: [^]]*LessThan\(event_date[^]]*EqualTo\(product_type", plan
    )
    assert rows(slice_df, "event_sk") == [(2,)]


def test_restart_needs_no_input_and_writes_only_missing_tables(
    spark, input_dir, warehouse, tmp_path
):
    def fail_after_dimensions(table_name: str) -> None:
        if table_name == "dim_policy":
            raise ConnectionError("made-up failure")

    with pytest.raises(ConnectionError):
        full_refresh(
            spark, input_dir, str(tmp_path), "nightly", on_stored=fail_after_dimensions
        )
    restarted = Warehouse(spark, str(tmp_path))
    # Simulate a partial file left by an interrupted write.
    write_lines(Path(restarted.path(FACT)), {"part-0.parquet": ["half a file"]})
    with pytest.raises(FileNotFoundError):
        restarted.read(FACT)

    written = []
    full_refresh(
        spark, "no longer there", str(tmp_path), "nightly", on_stored=written.append
    )
    assert written == [FACT, "mart_policy_status"]
    assert stored_rows(restarted) == stored_rows(warehouse)

    mtimes_before = file_times(tmp_path)
    full_refresh(spark, input_dir, str(tmp_path), "nightly")
    assert file_times(tmp_path) == mtimes_before


def test_completed_run_is_reloaded_when_input_files_change(spark, tmp_path):
    source_dir = tmp_path / "input"
    warehouse = Warehouse(spark, str(tmp_path / "output"))
    delivery_df = raw_frame(spark, [event("P9")], "z.json")
    for files, count in (
        ({"a.json": [event()]}, 1),
        ({"_b.json": [event("P2"), event(None)]}, 3),
    ):
        run = full_refresh(
            spark, write_lines(source_dir, files), warehouse.root, "nightly"
        )
        assert run.raw_row_count == count and warehouse.staged_runs() == ["nightly"]
        merge_delivery(warehouse, delivery_df, "week-1")
    assert rows(warehouse.read(FACT), "event_sk", "policy_id") == [
        (1, "P2"),
        (2, "P1"),
        (3, "P9"),
    ]
    assert rows(warehouse.read(QUARANTINE), "source_file", "source_pos") == [
        ("_b.json", 2)
    ]


def test_new_run_fully_overwrites_previous_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "output"))

    def load(run_id: str, record: dict) -> dict[str, int]:
        source_dir = write_lines(tmp_path / run_id, {"a.json": [record]})
        with sql_settings(
            spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            full_refresh(spark, source_dir, warehouse.root, run_id)
        return dict(rows(warehouse.row_counts(STANDARD_TABLES)))

    clean_run_counts = {**dict.fromkeys(MODEL_TABLES, 1), QUARANTINE: 0}
    assert load("first", event(kind="renewal")) == clean_run_counts
    assert load("second", event(policy="")) == {
        **dict.fromkeys(MODEL_TABLES, 0),
        QUARANTINE: 1,
    }
    assert all(spark.table(name).schema == TABLE_SCHEMAS[name] for name in MODEL_TABLES)
    for name in MODEL_TABLES:
        assert spark.read.parquet(warehouse.path(name)).schema == TABLE_SCHEMAS[name]
    reports_df = reports.union_reports(reports.query_reports(spark))
    assert rows(reports_df) == [("active_customers", 1, None, None, 0, None)]
    assert load("third", event(kind="renewal", at="2020-01-01")) == clean_run_counts
    assert len(list(tmp_path.glob("output/staging/raw_events_*"))) == 3


def test_input_without_records_raises_and_writes_nothing(spark, tmp_path):
    source_dir = write_lines(tmp_path / "input", {"a.json": ["", "[]"]})
    with pytest.raises(ValueError, match="holds a record"):
        full_refresh(spark, source_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_integrity_checks_detect_corrupted_warehouse(spark, warehouse, tmp_path):
    corrupted = Warehouse(spark, str(tmp_path))
    tables = {name: warehouse.read(name) for name in MODEL_TABLES}
    tables[FACT] = tables[FACT].union(tables[FACT].filter("event_type = 'renewal'"))
    tables["dim_policy"] = tables["dim_policy"].filter("policy_id = 'P1'")
    for name, df in tables.items():
        corrupted.write(name, df, "damaged")
    assert rows(check_warehouse(corrupted).filter("NOT passed").drop("passed")) == [
        ("daily_counts_match", 1, 1),
        ("event_key_unique", 4, 2),
        ("foreign_keys_exist", 4, 1),
        ("product_known", 4, 2),
    ]
    assert cli.main(["check", "--output-dir", corrupted.root], spark) == 1


def test_reconciliation_detects_modified_event_when_totals_match(spark, warehouse):
    staged_df = warehouse.snapshot(warehouse.current_run())
    totals_df = reconcile_load(staged_df.replace("P2", "P9"), warehouse)
    assert rows(totals_df, "source_file", "staged_rows", "fact_rows", "balanced") == [
        ("a.json", 3, 2, True),
        ("b.json", 2, 1, False),
    ]


@pytest.mark.parametrize(
    "command", [["refresh", "--input-dir", "no such folder"], ["reports"]]
)
def test_cli_with_missing_input_fails_and_writes_nothing(spark, tmp_path, command):
    assert cli.main([*command, "--output-dir", str(tmp_path / "output")], spark) == 1
    assert not (tmp_path / "output").exists()


def test_cli_commands_end_to_end(spark, input_dir, tmp_path, capsys):
    def run(*args: str) -> str:
        assert cli.main([*args, "--output-dir", str(tmp_path / "output")], spark) == 0
        return capsys.readouterr().out

    stdout = run(
        "refresh", "--input-dir", input_dir, "--run-id", "nightly", "--reports"
    )
    assert "run_id: nightly\nraw_row_count: 5\nclean_row_count: 3\n" in stdout
    assert "active_customer_count\n1\n" in stdout and "2024-02-01\t1\t300.0" in stdout

    delivery_dir = write_lines(
        tmp_path / "delivery", {"c.json": [event("P3", customer_id="C3")]}
    )
    assert f"{FACT}\t4" in run(
        "merge", "--input-dir", delivery_dir, "--delivery-id", "week-2"
    )
    assert "active_customer_count\n2\n" in run("reports")
    assert "policies\n3\n" in run("sql", "SELECT count(*) AS policies FROM dim_policy")
    assert "foreign_keys_exist: 0 of 4 rows fail" in run("check")
    assert (
        "nightly\t2\t3\t2\t0\t3\t2\t2\t1\t1\t3\ndelivery-week-2\t1\t1\t0\t0\t4\t"
        in run("log")
    )
    assert f"{FACT}\t3" in run("purge", "--before", "2025-01-01", "--purge-id", "first")
