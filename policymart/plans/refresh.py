"""Full refresh: build and publish the warehouse from a directory of JSON Lines files.

Each run has a run ID. Rerunning an incomplete run resumes from its staging snapshot and writes only
the remaining tables. Rerunning a completed run overwrites its snapshot and every table if the input
files have changed, and is otherwise a no-op.
"""

import hashlib
import logging
import secrets
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policymart import storage
from policymart.model.build import select_model_columns, with_lineage
from policymart.model.cleaning import (
    DEFAULT_RULES,
    ValidationRules,
    validate_events,
    split_validated,
)
from policymart.model.events import INPUT_ORDER
from policymart.model.marts import renewals_daily, build_status_mart
from policymart.model.star import DIMENSIONS, event_numbering, fact_rows
from policymart.operators.frames import repartition_if_small, union_labelled
from policymart.schemas import (
    CLEAN,
    FACT,
    MODEL_TABLES,
    QUARANTINE,
    RENEWALS_MART,
    STATUS_MART,
    TABLE_SCHEMAS,
)
from policymart.scratch import materialize, scratch_scope
from policymart.session import run_concurrently
from policymart.sources import json_lines
from policymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STANDARD_TABLES = (*MODEL_TABLES, QUARANTINE)


@dataclass(frozen=True)
class RunSummary:
    """Row counts for a refresh. The raw count is the sum of the clean and quarantine counts."""

    run_id: str
    raw_row_count: int
    clean_row_count: int
    quarantine_row_count: int
    output_dir: str


@dataclass(frozen=True)
class _Progress:
    """Run checkpoint: the digest of the staged input files, the load ID and a completion flag."""

    input_digest: str | None = None
    load_id: str | None = None
    finished: bool = False


def new_run_id() -> str:
    """Generate a random run ID of 12 hexadecimal digits."""
    return secrets.token_hex(6)


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str | None = None,
    rules: ValidationRules = DEFAULT_RULES,
    on_stored: Callable[[str], None] | None = None,
) -> RunSummary:
    """Stage the input directory, rebuild the warehouse from it and return the row counts.

    ``on_stored`` is called with each table's name as soon as that table has been written.
    """
    run_id = run_id or new_run_id()
    log.info("Run %s loads %s into %s", run_id, input_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    progress = _read_progress(warehouse, run_id)
    if progress.finished or not progress.load_id:
        stage_folder(warehouse, input_dir, run_id)
    load_extract(
        warehouse, warehouse.snapshot(run_id), run_id, rules=rules, on_stored=on_stored
    )
    if not (progress := _read_progress(warehouse, run_id)).finished:
        _write_progress(warehouse, run_id, replace(progress, finished=True))
    return RunSummary(
        **run_counts(warehouse, run_id).first().asDict(), output_dir=output_dir
    )


def run_counts(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return one row with a completed run's snapshot, fact and quarantine row counts."""
    tables = {
        "raw": warehouse.snapshot(run_id),
        "clean": warehouse.read(FACT),
        "quarantine": warehouse.read(QUARANTINE),
    }
    return union_labelled(
        {name: df.select() for name, df in tables.items()}, "table"
    ).agg(
        F.lit(run_id).alias("run_id"),
        *(
            F.count_if(F.col("table") == name).alias(f"{name}_row_count")
            for name in tables
        ),
    )


@scratch_scope()
def stage_folder(warehouse: Warehouse, input_dir: str, run_id: str) -> DataFrame:
    """Snapshot the input records, write malformed lines separately and return the snapshot.

    An existing snapshot is reused if the file names, sizes and modification times are unchanged.
    Raises FileNotFoundError if no files are selected and ValueError if they contain no records.
    """
    spark = warehouse.spark
    snapshot_path = warehouse.staging_path("raw_events", run_id)
    corrupt_path = warehouse.staging_path("corrupt_lines", run_id)
    input_files = json_lines.list_input_files(spark, input_dir)
    location = storage.hadoop_path(spark, input_dir)[1].toString()
    digest = hashlib.sha256(
        repr([location, *map(tuple, input_files)]).encode()
    ).hexdigest()
    is_current = _read_progress(warehouse, run_id).input_digest == digest
    if not (is_current and storage.is_complete(spark, snapshot_path)):
        lines = json_lines.read_lines(
            spark, input_dir, [file.name for file in input_files], parse=True
        )
        records = json_lines.records(lines)
        if records.isEmpty():
            raise ValueError(f"None of the files in {input_dir} holds a record")
        _write_progress(warehouse, run_id, _Progress())
        outputs = {
            snapshot_path: _with_extracted_at(records),
            corrupt_path: json_lines.corrupt_lines(lines),
        }
        run_concurrently(
            spark,
            {
                path: partial(storage.write_dense, outputs[path], path)
                for path in outputs
            },
        )
        _write_progress(
            warehouse, run_id, _Progress(digest, load_id=f"{run_id}@{new_run_id()}")
        )
        if corrupt_count := storage.read_table(
            spark, corrupt_path, outputs[corrupt_path].schema
        ).count():
            log.warning(
                "Skipped %d malformed lines, listed in %s", corrupt_count, corrupt_path
            )
    return warehouse.snapshot(run_id)


@scratch_scope()
def stage_extract(warehouse: Warehouse, raw: DataFrame, run_id: str) -> DataFrame:
    """Snapshot events extracted upstream, unless this run already has a snapshot."""
    path = warehouse.staging_path("raw_events", run_id)
    if not storage.is_complete(warehouse.spark, path):
        storage.write_dense(_with_extracted_at(with_lineage(raw)), path)
    return warehouse.snapshot(run_id)


@scratch_scope()
def load_extract(
    warehouse: Warehouse,
    raw: DataFrame,
    run_id: str | None = None,
    tables: Collection[str] = STANDARD_TABLES,
    rules: ValidationRules = DEFAULT_RULES,
    on_stored: Callable[[str], None] | None = None,
) -> None:
    """Validate raw events, write the specified tables and publish them for SQL queries.

    ``tables`` must include dependencies: the fact table requires the dimensions, and the status
    mart requires the fact table. Any other table written by an earlier load is also overwritten.
    """
    run_id = storage.path_safe(run_id or new_run_id())
    load_id = _read_progress(warehouse, run_id).load_id or run_id
    target_tables = {*tables, *filter(warehouse.has, TABLE_SCHEMAS)}
    pending = {name for name in target_tables if warehouse.loaded_by(name) != load_id}

    def write_if_pending(
        name: str, build: Callable[[], DataFrame], clustered: bool = False
    ) -> None:
        if name in pending:
            warehouse.write(name, build(), load_id, clustered)
            log.info("Run %s stored %s", run_id, name)
            if on_stored:
                on_stored(name)

    validated = validate_events(
        repartition_if_small(with_lineage(raw), INPUT_ORDER), rules
    )
    builds_star = bool(pending & {*DIMENSIONS, FACT})
    if builds_star:
        # The star schema build scans the events several times, so materialize to parse only once.
        validated = materialize(
            _prune_raw_text(validated, QUARANTINE in pending),
            "checked-events",
            dense=True,
        )
    clean, rejected = split_validated(validated)
    events = select_model_columns(clean)

    independent_builders = {
        **{
            name: partial(DIMENSIONS[name].build, events, builds_star)
            for name in DIMENSIONS
        },
        RENEWALS_MART: lambda: renewals_daily(events, stored=builds_star),
        CLEAN: lambda: clean,
        QUARANTINE: lambda: rejected,
    }
    parallel_jobs = {
        name: partial(write_if_pending, name, build)
        for name, build in independent_builders.items()
    }
    if FACT in pending:
        parallel_jobs["numbering"] = partial(event_numbering, events)
    if numbering := run_concurrently(warehouse.spark, parallel_jobs).get("numbering"):
        fact = fact_rows(events, numbering, warehouse.dimensions())
        write_if_pending(FACT, lambda: fact.rows, fact.clustered)
    write_if_pending(STATUS_MART, lambda: build_status_mart(warehouse.segmented(FACT)))
    warehouse.publish()


def _prune_raw_text(validated: DataFrame, for_quarantine: bool) -> DataFrame:
    """Drop the large raw text from validated events, except where the quarantine table needs it."""
    base_cols = [*select_model_columns(validated).columns, "is_valid"]
    if not for_quarantine:
        return validated.select(*base_cols).filter("is_valid")
    quarantine_cols = sorted(
        set(TABLE_SCHEMAS[QUARANTINE].names) & set(validated.columns) - set(base_cols)
    )
    is_rejected = ~F.col("is_valid")
    return validated.select(
        *base_cols,
        *(F.when(is_rejected, F.col(name)).alias(name) for name in quarantine_cols),
    )


def _read_progress(warehouse: Warehouse, run_id: str) -> _Progress:
    return _Progress(
        **storage.read_json(warehouse.spark, _progress_path(warehouse, run_id)) or {}
    )


def _write_progress(warehouse: Warehouse, run_id: str, progress: _Progress) -> None:
    storage.write_json(
        warehouse.spark, _progress_path(warehouse, run_id), asdict(progress)
    )


def _progress_path(warehouse: Warehouse, run_id: str) -> str:
    return storage.join_path(
        warehouse.root, "staging", f"run_{storage.path_safe(run_id)}.json"
    )


def _with_extracted_at(records: DataFrame) -> DataFrame:
    return records.withColumn("extracted_at", F.lit(datetime.now(timezone.utc)))
