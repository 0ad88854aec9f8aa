"""Audit log of the rows read, removed and stored by each load and merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymart import storage
from policymart.model.cleaning import DEFAULT_RULES, ValidationRules, validate_events
from policymart.schemas import FACT, QUARANTINE, RENEWALS_MART, STATUS_MART
from policymart.sources.warehouse import Warehouse

_COUNTED_TABLES = {
    "fact_rows": FACT,
    "quarantine_rows": QUARANTINE,
    "policy_rows": "dim_policy",
    "daily_rows": RENEWALS_MART,
}


def log_run(
    warehouse: Warehouse,
    run_id: str,
    raw_df: DataFrame,
    removed_count: int = 0,
    rules: ValidationRules = DEFAULT_RULES,
) -> None:
    """Log the just-completed load or merge of ``raw_df``, unless ``run_id`` is already logged."""
    path = storage.join_path(_log_folder(warehouse), storage.path_safe(run_id))
    if storage.is_complete(warehouse.spark, path):
        return
    input_metrics_df = validate_events(raw_df, rules).agg(
        F.count_distinct("source_file").alias("file_count"),
        F.count_if("is_valid").alias("clean_count"),
        F.count_if(~F.col("is_valid")).alias("quarantine_count"),
    )
    active_df = warehouse.read(STATUS_MART).filter(F.col("status") == "active")
    table_metrics = {
        name: warehouse.read(table).groupBy().count()
        for name, table in _COUNTED_TABLES.items()
    }
    table_metrics["active_customers"] = active_df.agg(F.count_distinct("customer_sk"))
    audit_df = input_metrics_df.select(
        F.lit(run_id).alias("run_id"),
        "*",
        F.lit(removed_count).cast("long").alias("removed_count"),
        *(metric_df.scalar().alias(name) for name, metric_df in table_metrics.items()),
        F.lit(warehouse.last_key(FACT)).cast("long").alias("last_event_sk"),
    )
    storage.write_table(audit_df, path)


def read_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per logged run since the last full load, including that load."""
    folder = _log_folder(warehouse)
    runs = storage.list_subfolders_containing(
        warehouse.spark, folder, storage.SUCCESS_MARKER
    )
    if not runs:
        raise FileNotFoundError(f"No run is logged in {folder}")
    return warehouse.spark.read.parquet(
        *(storage.escape_glob(f"{folder}/{run}") for run in runs)
    )


def _log_folder(warehouse: Warehouse) -> str:
    return storage.join_path(warehouse.root, "audit", warehouse.current_load())
