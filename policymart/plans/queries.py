"""Jobs that read the staged tables in a data directory and write warehouse tables.

Each job writes to ``output_dir`` and returns rows read back from it. If ``output_dir`` is omitted,
the job uses a temporary directory on shared storage that lasts for the application's lifetime.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policymart import storage
from policymart.functions.dates import start_of_day
from policymart.model import reports
from policymart.model.cleaning import format_validation_issues, split_events
from policymart.model.events import INPUT_ORDER, RENEWAL
from policymart.operators.frames import count_rows
from policymart.operators.joins import lookup
from policymart.plans import audit
from policymart.plans.current_policies import CurrentPolicies
from policymart.plans.merge import merge_delivery
from policymart.plans.refresh import (
    STANDARD_TABLES,
    load_extract,
    new_run_id,
    stage_extract,
)
from policymart.plans.replay import replay_quarantine
from policymart.schemas import (
    CLEAN,
    CLEAN_EVENTS,
    DIMENSION_TABLES,
    FACT,
    MODEL_TABLES,
    QUARANTINE,
    RENEWALS_MART,
    STATUS_MART,
)
from policymart.scratch import materialize, new_folder
from policymart.sources import tables
from policymart.sources.warehouse import Warehouse

_STAR_TABLES = (*DIMENSION_TABLES, FACT)


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Collection[str] = MODEL_TABLES,
) -> Warehouse:
    """Load the staged extract into the specified warehouse tables."""
    warehouse = _warehouse(spark, output_dir)
    load_extract(warehouse, tables.raw_events(spark, data_dir), tables=names)
    return warehouse


def staging_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the extract before any transformation and return the snapshot's records."""
    raw = tables.raw_events(spark, data_dir)
    return stage_extract(_warehouse(spark, output_dir), raw, new_run_id()).select(
        *raw.columns
    )


def quarantine_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected events to the quarantine table and return them with their validation issues."""
    quarantine = load_warehouse(spark, data_dir, output_dir, [QUARANTINE]).read(
        QUARANTINE
    )
    return quarantine.select(
        *CLEAN_EVENTS.names, "policy_type", format_validation_issues()
    )


def quarantined_originals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quarantine table and return its raw values for a data steward to correct."""
    quarantine = load_warehouse(spark, data_dir, output_dir, [QUARANTINE]).read(
        QUARANTINE
    )
    return quarantine.select(
        "source_file", "source_pos", "original.*", format_validation_issues()
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and publish the seven model tables and return their row counts."""
    return load_warehouse(spark, data_dir, output_dir).row_counts()


def published_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse and count each published table's rows through the Spark catalog."""
    load_warehouse(spark, data_dir, output_dir)
    return count_rows({name: spark.table(name) for name in MODEL_TABLES})


def warehouse_queries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse, reopen it from its location and run the standard SQL reports."""
    location = load_warehouse(spark, data_dir, output_dir).root
    Warehouse(spark, location).publish()
    return reports.union_reports(reports.query_reports(spark))


def fact_partitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table and list its prunable partitions with their row counts and dates."""
    return load_warehouse(spark, data_dir, output_dir, _STAR_TABLES).fact_partitions()


def stored_fact_slice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table and read the 2024 auto renewals using partition pruning."""
    warehouse = load_warehouse(spark, data_dir, output_dir, _STAR_TABLES)
    return warehouse.fact_slice(
        RENEWAL, "auto", date(2024, 1, 1), date(2025, 1, 1)
    ).select(
        "event_sk",
        "policy_sk",
        "customer_sk",
        "policy_id",
        "event_timestamp",
        "event_date",
        "brand",
        "region",
        "premium_amount",
    )


def refresh_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the extract, overwrite it with the next delivery and return the final row counts."""
    warehouse = _warehouse(spark, output_dir)
    for run_id, reader in (
        ("first", tables.raw_events),
        ("second", tables.next_delivery),
    ):
        load_extract(
            warehouse, stage_extract(warehouse, reader(spark, data_dir), run_id), run_id
        )
    return warehouse.row_counts([*MODEL_TABLES, QUARANTINE])


def incremental_fact_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the fact table after merging in the next delivery, preserving existing keys."""
    warehouse = load_warehouse(spark, data_dir, output_dir, [*_STAR_TABLES, QUARANTINE])
    merge_delivery(warehouse, tables.next_delivery(spark, data_dir))
    return warehouse.read(FACT)


def policy_status_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the next delivery into the status mart and report the change for each policy."""
    warehouse = load_warehouse(
        spark, data_dir, output_dir, [*_STAR_TABLES, STATUS_MART]
    )
    return merge_delivery(
        warehouse, tables.next_delivery(spark, data_dir)
    ).status_report()


def renewals_daily_restate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the renewals mart for the dates affected by the next delivery."""
    warehouse = load_warehouse(
        spark, data_dir, output_dir, [*_STAR_TABLES, RENEWALS_MART]
    )
    return merge_delivery(
        warehouse, tables.next_delivery(spark, data_dir)
    ).renewals_report()


def dim_policy_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each policy's current attributes, then upsert the next delivery."""
    path = storage.join_path(_warehouse(spark, output_dir).root, "current_policies")
    dimension = CurrentPolicies(spark, path)
    for reader in (tables.raw_events, tables.next_delivery):
        dimension.upsert(split_events(reader(spark, data_dir)).clean)
    return dimension.read()


def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply data stewards' fixes to quarantined rows and release those that pass validation."""
    warehouse = load_warehouse(spark, data_dir, output_dir, [CLEAN, QUARANTINE])
    result = replay_quarantine(
        warehouse, tables.event_fixes(spark, data_dir), new_run_id()
    )
    return result.withColumn("validation_issues", format_validation_issues())


def run_audit_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    third_run_start: date = date(2025, 8, 15),
) -> DataFrame:
    """Load the extract, merge the next delivery in two runs by arrival date and return the log."""
    warehouse = _warehouse(spark, output_dir)
    history = tables.raw_events(spark, data_dir)
    load_extract(warehouse, history, "first")
    audit.log_run(warehouse, "first", history)
    delivery = tables.next_delivery(spark, data_dir)
    run_id_expr = F.when(
        F.min("landed_at") < start_of_day(third_run_start), "second"
    ).otherwise("third")
    files = materialize(
        delivery.groupBy("source_file").agg(run_id_expr.alias("run")), "runs"
    )
    for run_id in ("second", "third"):
        run_files = files.filter(F.col("run") == run_id)
        raw = lookup(delivery, run_files, ["source_file"], "semi", row_id=INPUT_ORDER)
        merge = merge_delivery(warehouse, raw, run_id)
        audit.log_run(warehouse, run_id, raw, merge.removed_count())
    return audit.read_log(warehouse)


def _warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(spark, output_dir or new_folder(spark, "warehouse"))
