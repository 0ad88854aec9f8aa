"""Streaming ingestion: validation, deduplication and dimension key enrichment."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from policymart import storage
from policymart.model.cleaning import (
    EVENT_DETAILS,
    EVENT_NATURAL_KEY,
    DEFAULT_RULES,
    ValidationRules,
    split_events,
)
from policymart.model.events import INPUT_ORDER
from policymart.model.star import DIMENSIONS, attach_keys
from policymart.operators import joins
from policymart.operators.frames import union_all
from policymart.schemas import (
    CLEAN,
    CLEAN_EVENTS,
    LONG,
    QUARANTINE,
    TABLE_SCHEMAS,
    TEXT,
    schema,
)
from policymart.scratch import materialize
from policymart.session import run_concurrently
from policymart.sources import json_lines
from policymart.sources.batch_tables import AppendTable
from policymart.sources.warehouse import Warehouse
from policymart.streaming.arrivals import FileArrivals
from policymart.streaming.job import StreamJob


def ingest_files(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    files_per_batch: int = 1000,
    rules: ValidationRules = DEFAULT_RULES,
) -> StreamJob:
    """Route each record of incoming JSON Lines files to the clean or quarantine table.

    Malformed lines go to ``corrupt_lines``. Each file name is processed only once, so later changes
    to a file are ignored. The result is the union of the clean and quarantine tables.
    """

    def build_table(name: str, table_schema: StructType) -> AppendTable:
        return AppendTable(spark, storage.join_path(folder, name), table_schema)

    clean_table = build_table(CLEAN, TABLE_SCHEMAS[CLEAN])
    quarantine_table = build_table(QUARANTINE, TABLE_SCHEMAS[QUARANTINE])
    corrupt_table = build_table(
        "corrupt_lines", schema(source_file=TEXT, source_pos=LONG, line_text=TEXT)
    )

    def write_batch(notifications: DataFrame, batch_id: int) -> None:
        file_names = [name for (name,) in notifications.collect()]
        lines = json_lines.read_lines(spark, input_dir, file_names, parse=True)
        split = split_events(json_lines.records(lines), rules)
        write_tasks = {
            "clean": partial(clean_table.append, split.clean, batch_id),
            "quarantine": partial(quarantine_table.append, split.quarantine, batch_id),
            "corrupt": partial(
                corrupt_table.append, json_lines.corrupt_lines(lines), batch_id
            ),
        }
        run_concurrently(spark, write_tasks)

    def read_result() -> DataFrame:
        valid_events = clean_table.read().withColumn(
            "validation_issues", F.array().cast("array<string>")
        )
        all_events = union_all(
            [valid_events, quarantine_table.read().select(*valid_events.columns)]
        )
        return all_events.withColumn("is_valid", F.size("validation_issues") == 0)

    arrivals = FileArrivals(
        spark, input_dir, storage.join_path(folder, "arrivals"), files_per_batch
    )
    return StreamJob(
        arrivals.stream(), write_batch, read_result, folder, poll=arrivals.announce
    )


def first_copies(
    events: DataFrame, folder: str, keep: Sequence[str] = EVENT_DETAILS
) -> StreamJob:
    """Deduplicate clean events, storing the first occurrence of each with its ``keep`` columns.

    ``dropDuplicates`` would send all duplicates of an event to one task, whereas an aggregation
    combines them before the shuffle. An event is new if all its occurrences so far are in the
    current batch.
    """
    # In a streaming query this is the batch timestamp, which stays the same if the batch is retried.
    timestamped_events = events.withColumn("batch_time", F.current_timestamp())
    deduplicated_events = (
        timestamped_events.groupBy(*EVENT_NATURAL_KEY)
        .agg(
            F.min(F.struct(*INPUT_ORDER, *keep)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select(*EVENT_NATURAL_KEY, "first.*")
    )
    table = AppendTable(
        events.sparkSession,
        storage.join_path(folder, "events"),
        deduplicated_events.schema,
    )
    return StreamJob(deduplicated_events, table.append, table.read, folder)


def enrich_with_dimension_keys(
    events: DataFrame, folder: str, warehouse: Warehouse
) -> StreamJob:
    """Store clean events with warehouse surrogate keys, flagging unknown dimension members."""
    key_types = dict.fromkeys(
        (dimension.surrogate_key for dimension in DIMENSIONS.values()), LONG
    )
    output_schema = StructType(
        [*CLEAN_EVENTS, *schema(**key_types, has_new_member=BooleanType())]
    )
    table = AppendTable(
        warehouse.spark, storage.join_path(folder, "events"), output_schema
    )
    has_new_member = (
        F.isnull("policy_sk")
        | F.isnull("customer_sk")
        | F.isnull("product_sk")
        | (F.isnull("region_sk") & F.isnotnull("region"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, "batch")
        dimensions = {
            name: _prune_dimension(batch_df, name, warehouse.read(name))
            for name in DIMENSIONS
        }
        enriched_events = attach_keys(batch_df, dimensions)
        table.append(
            enriched_events.withColumn("has_new_member", has_new_member), batch_id
        )

    return StreamJob(
        events.select(*CLEAN_EVENTS.names), write_batch, table.read, folder
    )


def _prune_dimension(batch_df: DataFrame, name: str, dimension: DataFrame) -> DataFrame:
    """Filter a dimension that is too large to broadcast to the batch's keys, without a shuffle."""
    if joins.fits_in(dimension, joins.BROADCAST_LIMIT_BYTES):
        return dimension
    natural_key = DIMENSIONS[name].natural_key
    batch_keys = materialize(batch_df.select(*natural_key).distinct(), "batch-members")
    dimension_keys = dimension.select(*natural_key, DIMENSIONS[name].surrogate_key)
    return materialize(
        joins.lookup(
            dimension_keys, batch_keys, natural_key, "semi", sample_from=batch_keys
        ),
        "batch-keys",
    )
