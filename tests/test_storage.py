"""Test scratch tables, batch tables and related validation."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from policymart import scratch, storage
from policymart.schemas import DATE, LONG, TEXT, schema
from policymart.session import run_concurrently
from policymart.sources.batch_tables import AppendTable, KeyedTable, PeriodTable
from tests.comparing import rows

COLUMNS = schema(key=TEXT).add("value", LONG, nullable=False)


@pytest.fixture
def frame(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), COLUMNS).coalesce(1)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(2), "test")
    with scratch.scratch_scope():
        results = run_concurrently(
            spark, {"inside": lambda: scratch.materialize(outer_df, "test")}
        )
        scratch_dir = Path(urlsplit(results["inside"].inputFiles()[0]).path).parent
    assert outer_df.count() == 2
    root_uri = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.parent == Path(urlsplit(root_uri).path)
    assert scratch_dir.parent.exists() and not scratch_dir.exists()


def test_replace_materialized_deletes_previous_iteration(spark):
    previous_df = scratch.materialize(spark.range(3), "test")
    scratch_dir = Path(urlsplit(previous_df.inputFiles()[0]).path).parent
    assert (
        scratch.replace_materialized(
            previous_df, previous_df.filter("id > 0"), "test"
        ).count()
        == 2
    )
    assert not scratch_dir.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


@pytest.mark.parametrize("identifier", ["", "..", "a/b", "a*", "_hidden"])
def test_path_safe_rejects_unsafe_ids(identifier):
    with pytest.raises(ValueError, match="not a valid id"):
        storage.path_safe(identifier)


def test_concurrent_actions_complete_when_one_fails(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, {"fails": lambda: 1 / 0, "works": lambda: finished.append(True)}
        )
    assert finished == [True]


def test_replayed_batch_is_overwritten_and_uncommitted_batch_is_ignored(
    spark, tmp_path, frame
):
    table = AppendTable(spark, str(tmp_path / "a [table]"), COLUMNS)
    assert rows(table.read()) == []
    for batch_id, value in [(0, 1), (1, 2), (1, 3), (2, 4)]:
        table.append(frame(("a", value)), batch_id)
    Path(table.path, "batch-2", storage.SUCCESS_MARKER).unlink()
    assert rows(table.read()) == [("a", 1), ("a", 3)]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, frame):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ("key",), compact_every=2)
    table.upsert(frame(("a", 9), ("b", 9), (None, 9)), 0)
    table.upsert(frame(("a", 1)), 1, remove=frame(("a", 9), ("b", 9)))
    table.upsert(frame(("c", 2)), 2)
    table.upsert(frame((None, 3)), 3)
    assert rows(table.read()) == [("a", 1), ("c", 2), (None, 3)]
    assert rows(table.read(before=2)) == [("a", 1), (None, 9)]
    assert rows(table.read(among=frame(("c", 0)).select("key"))) == [("c", 2)]
    assert {Path(name).parent.name for name in table.read().inputFiles()} == {
        "batch-2",
        "batch-3",
    }
    assert table.next_batch_id() == 4


def test_compaction_limits_batches_read_per_period(spark, tmp_path):
    table = PeriodTable(
        spark, str(tmp_path), schema(day=DATE, n=LONG), "day", 10, max_pieces=3
    )
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 7]:
        days = [date(1970, 1, 1), date(1969, 12, 31)][: 1 if batch_id else 2]
        batch_df = spark.createDataFrame(
            [(day, batch_id) for day in days], table.schema
        )
        table.append(batch_df.coalesce(1), batch_id)
    assert rows(table.read([0], 7), "n") == [(n,) for n in range(8)]
    assert rows(table.read([-1, 0, 5], 1), "n") == [(0,), (0,), (1,)]
    batch_dirs = {Path(name).parts[-3] for name in table.read([0], 7).inputFiles()}
    assert batch_dirs == {"batch-6", "batch-7"}
