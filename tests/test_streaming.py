"""Test that streaming jobs match their batch results when events arrive out of order."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from policymart import cli, crosscheck
from policymart.model.cleaning import EVENT_NATURAL_KEY, split_events
from policymart.model.queries import dedupe_events, staged_events
from policymart.operators import joins
from policymart.plans.queries import load_warehouse
from policymart.schemas import DIMENSION_TABLES
from policymart.sources import tables
from policymart.sources.batch_tables import AppendTable
from policymart.streaming import claims, ingest, marts
from tests.comparing import assert_same_rows, final_plan, rows, run_sql
from tests.made_up import clean_frame, event, write_lines
from tests.settings import sql_settings


def delete_last_commit(job_dir: Path) -> None:
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    commits_dir = job_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def streamed(spark, odd_dir, tmp_path):
    """Stream a table in three micro-batches, replaying the second after a simulated crash."""

    def run(make_job, table="raw_events", clean=True):
        raw = pq.read_table(f"{odd_dir}/{table}.parquet")
        landing_dir = tmp_path / "arrivals"
        landing_dir.mkdir()
        for batch_ids in ([0, 1], [2]):
            for batch_id in batch_ids:
                pq.write_table(raw[batch_id::3], landing_dir / f"{batch_id}.parquet")
            stream = tables.stream_raw_events(
                spark, str(landing_dir), files_per_batch=1
            )
            job = make_job(
                split_events(stream).clean if clean else stream, str(tmp_path / "job")
            )
            job.catch_up()
            delete_last_commit(tmp_path / "job")
        return job.result()

    return run


@pytest.mark.parametrize(
    ("make_job", "statement"),
    [
        (marts.current_status, "status_rows"),
        (marts.current_renewals, "mart_renewals_daily"),
        (claims.flag_early_claims, "early_claims"),
        (claims.claim_bursts, "claim_bursts"),
    ],
)
def test_streaming_output_matches_batch_result(streamed, odd_dir, make_job, statement):
    expected = run_sql(odd_dir, crosscheck.statement(statement))
    assert expected.num_rows > 0
    assert_same_rows(streamed(make_job), expected)


@pytest.mark.parametrize(
    ("make_job", "result_rows"),
    [
        (marts.current_renewals, 4),
        (claims.flag_early_claims, 10),
        (claims.claim_bursts, 1),
    ],
)
def test_batch_reads_only_affected_period_partitions(
    spark, tmp_path, make_job, result_rows
):
    for batch_id, year in enumerate([2020, 2021, 2022, 2023, 2020]):
        kinds = ("purchase", "renewal", "claim", "claim")
        events = [
            event("P1", kind, f"{year}-05-05", source_file=str(batch_id))
            for kind in kinds
        ]
        job = make_job(clean_frame(spark, events), str(tmp_path))
        job.write_batch(job.stream, batch_id)
        # Corrupt these partitions so that any later batch that reads them fails.
        for path in tmp_path.glob("*/batch-[1-3]/period=*/part-*"):
            path.write_bytes(b"damaged")
    assert job.result().count() == result_rows


def test_dimension_too_large_to_broadcast_is_not_shuffled(
    spark, odd_dir, tmp_path, monkeypatch
):
    warehouse = load_warehouse(spark, odd_dir, names=DIMENSION_TABLES)
    appended_dfs = []
    monkeypatch.setattr(joins, "fits_in", lambda df, _limit: df.count() < 3)
    monkeypatch.setattr(
        AppendTable, "append", lambda _table, df, _id: appended_dfs.append(df)
    )
    job = ingest.enrich_with_dimension_keys(
        clean_frame(spark, [event(), event("new")]), str(tmp_path), warehouse
    )
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        job.write_batch(job.stream, 0)
        assert "ShuffleQueryStage" not in final_plan(appended_dfs[0])
    assert rows(appended_dfs[0], "policy_id", "has_new_member") == [
        ("P1", False),
        ("new", True),
    ]


def test_reject_rate_is_reported_per_arrival_week(streamed, odd_dir):
    expected = run_sql(odd_dir, crosscheck.statement("quarantine_windows"))
    assert_same_rows(streamed(marts.quarantine_alerts, clean=False), expected)


def test_deduplication_emits_one_source_row_per_event(spark, streamed, odd_dir):
    deduped_df = streamed(ingest.first_copies)
    assert rows(deduped_df, *EVENT_NATURAL_KEY) == rows(
        dedupe_events(spark, odd_dir), *EVENT_NATURAL_KEY
    )
    assert set(rows(deduped_df)) <= set(
        rows(staged_events(spark, odd_dir), *deduped_df.columns)
    )


def test_incoming_events_are_enriched_with_dimension_keys(spark, streamed, odd_dir):
    warehouse = load_warehouse(spark, odd_dir, names=DIMENSION_TABLES)
    enriched_df = streamed(
        lambda *args: ingest.enrich_with_dimension_keys(*args, warehouse),
        table="raw_events_next",
    )
    expected = run_sql(odd_dir, crosscheck.statement("keyed_delivery"))
    assert_same_rows(enriched_df.select(expected.column_names), expected)


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    # The truncated line is synthetic test data.
    initial_files = {
        "a 1+%20.json": [event(), event(), "", '{"cut', event(kind="quote")],
        "b.txt": [event()],
    }
    input_dir = write_lines(tmp_path / "input", initial_files)
    job_dir = tmp_path / "job"
    command = [
        "ingest",
        "--once",
        "--input-dir",
        input_dir,
        "--output-dir",
        str(job_dir),
    ]
    assert cli.main(command, spark) == 0
    delete_last_commit(job_dir)

    new_files = {
        "old.json": [event("P2")],
        "sub.json/c.json": [event("P3")],
        "_b.json": [event("P4")],
    }
    write_lines(Path(input_dir), new_files)
    os.utime(Path(input_dir, "old.json"), (1e9, 1e9))
    job = ingest.ingest_files(spark, input_dir, str(job_dir))
    query = job.start(every="1 second")
    query.processAllAvailable()
    write_lines(Path(input_dir), {".c:1.json": [event("P5")]})
    deadline = time.monotonic() + 60
    while job.result().count() < 6 and time.monotonic() < deadline:
        query.processAllAvailable()
    query.stop()

    assert rows(
        job.result(), "source_file", "policy_id", "is_valid", "validation_issues"
    ) == [
        (".c:1.json", "P5", True, []),
        ("_b.json", "P4", True, []),
        ("a 1+%20.json", "P1", False, ["invalid_event_type"]),
        ("a 1+%20.json", "P1", True, []),
        ("a 1+%20.json", "P1", True, []),
        ("old.json", "P2", True, []),
    ]
    assert rows(spark.read.parquet(f"{job_dir}/corrupt_lines/*")) == [
        ("a 1+%20.json", 4, '{"cut')
    ]
