"""Tests for delivery merges, quarantine replays and upserts of current policy attributes."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from policymart import cli
from policymart.model.build import build_model
from policymart.plans.current_policies import CurrentPolicies
from policymart.plans.merge import merge_delivery
from policymart.plans.refresh import load_extract
from policymart.plans.replay import replay_quarantine
from policymart.schemas import (
    CLEAN,
    EVENT_FIXES,
    FACT,
    QUARANTINE,
    RENEWALS_MART,
    STATUS_MART,
    TABLE_SCHEMAS,
)
from policymart.sources.warehouse import Warehouse
from tests.comparing import rows
from tests.made_up import clean_frame, event, raw_frame, utc

# With first_segment_rows=1, the clean events from c.json land in the second of three segments.
HISTORY = [
    event("P1", "purchase", "2023-01-05", source_file="b.json"),
    event("P2", "renewal", "2024-01-05", source_file="b.json"),
    event("P1", "cancellation", "2024-02-05", source_file="c.json"),
    event("P3", "renewal", "2024-03-05", source_file="c.json", customer_id="C3"),
    event("P4", "renewl", "2024-03-05", source_file="c.json"),
    event("P5", "purchase", "2024-04-05", source_file="d.json"),
    event("P6", "renewal", "2024-01-05", source_file="d.json", premium_amount="100"),
    event("P6", "cancellation", "5 May", source_file="d.json"),
]
DELIVERY = [
    event("P5", "cancellation", "2024-04-05", source_file="a.json"),
    event(
        "P0",
        "renewal",
        "2024-01-05",
        source_file="a.json",
        customer_id="C0",
        region="Ashby",
    ),
    event(None, source_file="c.json"),
    event("P2", "cancellation", "2024-01-05", source_file="e.json"),
]


def read_all_tables(warehouse: Warehouse) -> dict[str, list]:
    return {name: rows(warehouse.read(name)) for name in TABLE_SCHEMAS}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a factory that creates fresh copies of a warehouse loaded with HISTORY."""
    original = Warehouse(
        spark, str(tmp_path_factory.mktemp("loaded")), first_segment_rows=1
    )
    load_extract(original, raw_frame(spark, HISTORY), tables=TABLE_SCHEMAS)

    def copy_warehouse() -> Warehouse:
        output_dir = shutil.copytree(
            original.root, tmp_path_factory.mktemp("copy") / "output"
        )
        return Warehouse(spark, str(output_dir), first_segment_rows=1)

    return copy_warehouse


@pytest.fixture(scope="module")
def merged(spark, loaded):
    warehouse = loaded()
    return warehouse, merge_delivery(warehouse, raw_frame(spark, DELIVERY))


def test_merge_preserves_surrogate_keys_and_continues_sequence(merged):
    warehouse, _ = merged
    assert rows(
        warehouse.read(FACT), "event_sk", "policy_sk", "customer_sk", "region_sk"
    ) == [
        *[(1, 1, 1, 1), (2, 2, 1, 1), (5, 4, 1, 1), (6, 5, 1, 1)],
        *[(7, 4, 1, 1), (8, 6, 3, 2), (9, 2, 1, 1)],
    ]
    assert rows(warehouse.read("dim_customer")) == [("C0", 3), ("C1", 1), ("C3", 2)]


def test_merge_matches_full_rebuild_except_for_surrogate_keys(spark, merged):
    warehouse, _ = merged
    retained_df = raw_frame(spark, HISTORY).filter("source_file != 'c.json'")
    rebuilt = build_model(retained_df.union(raw_frame(spark, DELIVERY)))
    for name in (FACT, STATUS_MART, RENEWALS_MART, CLEAN, QUARANTINE):
        columns = [
            c for c in TABLE_SCHEMAS[name].names if not c.endswith(("_sk", "raw_line"))
        ]
        assert rows(warehouse.read(name), *columns) == rows(rebuilt[name], *columns)


def test_status_report_lists_change_type_per_policy(merged):
    _, merge = merged
    assert rows(
        merge.status_report(), "policy_id", "previous_status", "status", "change"
    ) == [
        ("P0", None, "active", "inserted"),
        ("P1", "inactive", "active", "updated"),
        ("P2", "active", "inactive", "updated"),
        ("P3", "active", None, "deleted"),
        ("P5", "active", "active", "unchanged"),
        ("P6", "active", "active", "unchanged"),
    ]


def untouched_segments(
    before: Warehouse, after: Warehouse, table_name: str
) -> set[str]:
    def list_files(table_dir: Path) -> set[Path]:
        return {path.relative_to(table_dir) for path in table_dir.rglob("part-*")}

    common = list_files(Path(before.path(table_name))) & list_files(
        Path(after.path(table_name))
    )
    return {path.parts[0] for path in common}


def test_untouched_segments_are_not_rewritten(loaded, merged):
    assert untouched_segments(loaded(), merged[0], FACT) == {"segment=0", "segment=2"}
    assert untouched_segments(loaded(), merged[0], CLEAN) == {"segment=0", "segment=2"}
    assert untouched_segments(loaded(), merged[0], QUARANTINE) == {"segment=1"}


def test_merge_rewrites_only_key_ranges_with_changed_statuses(spark, loaded):
    warehouse = loaded()
    delivery = [
        event("P3", "cancellation", "2024-06-01"),
        event("P1", "renewal", "2020-01-01"),
    ]
    merge_delivery(warehouse, raw_frame(spark, delivery, "e.json"))
    assert untouched_segments(loaded(), warehouse, STATUS_MART) == {
        "segment=0",
        "segment=2",
    }
    assert rows(
        warehouse.read(STATUS_MART).filter("status = 'inactive'"), "policy_id"
    ) == [
        ("P1",),
        ("P3",),
    ]


def test_surrogate_keys_of_deleted_events_are_not_reused(spark, loaded):
    warehouse = loaded()
    merge_delivery(warehouse, raw_frame(spark, [event(None)], "d.json"))
    merge_delivery(warehouse, raw_frame(spark, [event("P9")], "e.json"))
    assert rows(warehouse.read(FACT), "event_sk", "policy_id")[-2:] == [
        (4, "P3"),
        (7, "P9"),
    ]


def test_merge_is_idempotent(spark, merged):
    warehouse, _ = merged
    before = read_all_tables(warehouse)
    merge_delivery(warehouse, raw_frame(spark, DELIVERY).repartition(3))
    assert read_all_tables(warehouse) == before


def test_interrupted_merge_blocks_reads_and_other_merges_until_completed(
    spark, loaded, merged, monkeypatch
):
    def raise_connection_error(*_args) -> None:
        raise ConnectionError("made-up failure")

    warehouse = loaded()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "replace_segment", raise_connection_error)
        merge_delivery(warehouse, raw_frame(spark, DELIVERY), "week-1")
    with pytest.raises(RuntimeError, match="week-1"):
        merge_delivery(warehouse, raw_frame(spark, [event()]), "week-2")
    with pytest.raises(RuntimeError, match="week-1"):
        warehouse.read(FACT)
    with pytest.raises(RuntimeError, match="week-1"):
        cli.main(["reports", "--output-dir", warehouse.root], spark)
    merge_delivery(warehouse, raw_frame(spark, DELIVERY), "week-1")
    assert read_all_tables(warehouse) == read_all_tables(merged[0])


def test_redelivery_into_empty_warehouse_replaces_only_previous_delivery(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    load_extract(warehouse, raw_frame(spark, [event(None)], "first.json"))
    initial_quarantine_files = set(Path(warehouse.path(QUARANTINE)).rglob("part-*"))
    for policy_id in ("P1", "P2"):
        merge_delivery(
            warehouse, raw_frame(spark, [event(policy_id), event(policy_id, "quote")])
        )
    assert rows(warehouse.read(FACT), "event_sk", "policy_sk", "policy_id") == [
        (2, 2, "P2")
    ]
    assert rows(warehouse.read(STATUS_MART), "policy_id") == [("P2",)]
    assert rows(warehouse.read(QUARANTINE), "policy_id") == [("P2",), (None,)]
    assert initial_quarantine_files and all(
        path.exists() for path in initial_quarantine_files
    )


def test_merge_rejects_partially_overwritten_warehouse(spark, loaded):
    warehouse = loaded()
    warehouse.write("dim_region", loaded().read("dim_region"), "another-run")
    with pytest.raises(RuntimeError, match="stopped halfway"):
        merge_delivery(warehouse, raw_frame(spark, DELIVERY), "week-1")


def test_replay_recovers_each_corrected_row_exactly_once(spark, loaded):
    fixes = [
        (1, "d.json", 8, "event_timestamp", "2024-05-05", utc("2025-01-02")),
        (2, "d.json", 8, "event_timestamp", "filed earlier", utc("2025-01-01")),
        (3, "d.json", 8, "region", None, utc("2025-01-01")),
        (4, "c.json", 5, "EVENT_TYPE", "renewal", utc("2025-01-01")),
        (5, "b.json", 1, "policy_id", "already clean", utc("2025-01-01")),
    ]
    warehouse = loaded()
    fixes_df = spark.createDataFrame(fixes * 2, EVENT_FIXES)
    result_df = replay_quarantine(warehouse, fixes_df, "first")
    assert rows(result_df, "policy_id", "fields_fixed", "recovered", "region") == [
        ("P4", 0, False, "Fenmoor"),
        ("P6", 2, True, None),
    ]
    assert rows(warehouse.read(QUARANTINE), "policy_id") == [("P4",)]
    assert warehouse.read(CLEAN).count() == warehouse.read(FACT).count() == 7
    assert ("P6", "inactive") in rows(spark.table(STATUS_MART), "policy_id", "status")

    after_first_replay = read_all_tables(warehouse)
    for replay_id in ("first", "second"):
        replay_quarantine(warehouse, fixes_df, replay_id)
    assert read_all_tables(warehouse) == after_first_replay


def test_replay_preserves_source_order_for_tied_timestamps(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    load_extract(
        warehouse, raw_frame(spark, [event(kind="purchas"), event(kind="cancellation")])
    )
    fix = (1, "a.json", 1, "event_type", "purchase", utc("2025-01-01"))
    replay_quarantine(warehouse, spark.createDataFrame([fix], EVENT_FIXES), "first")
    assert rows(warehouse.read(FACT).filter("event_type = 'purchase'"), "event_sk") == [
        (2,)
    ]
    assert rows(warehouse.read(STATUS_MART), "status") == [("inactive",)]


def test_late_arriving_event_does_not_overwrite_newer_attributes(spark, tmp_path):
    dimension = CurrentPolicies(spark, str(tmp_path))
    dimension.upsert(
        clean_frame(spark, [event("P2"), event("P3", region=None), event("P4")])
    )
    late = {"at": "2020-01-01", "customer_id": "C9", "region": "Ashby"}
    delivery = [
        event("P1"),
        event("P2", **late),
        event("P3", **late),
        event("P4", region=""),
    ]
    expected = [
        ("P1", 4, "C1", "Fenmoor", "inserted"),
        ("P2", 1, "C1", "Fenmoor", "unchanged"),
        ("P3", 2, "C1", "Ashby", "updated"),
        ("P4", 3, "C1", "", "updated"),
    ]
    columns = ("policy_id", "policy_sk", "customer_id", "region", "change")
    dimension.upsert(clean_frame(spark, delivery))
    assert rows(dimension.read(), *columns) == expected
    dimension.upsert(clean_frame(spark, delivery))
    assert rows(dimension.read(), *columns) == [
        (*row[:-1], "unchanged") for row in expected
    ]
