"""Data quality reports on the staged tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from policymart.model.cleaning import split_events
from policymart.model.queries import staged_events
from policymart.plans.queries import load_warehouse
from policymart.quality import (
    consistency,
    integrity,
    monitoring,
    profiling,
    reconciliation,
)
from policymart.schemas import DIMENSION_TABLES, FACT, QUARANTINE
from policymart.sources import json_lines, tables


def quarantine_rate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's rejection rate, flagging files above the alert threshold."""
    return monitoring.rejects_by_file(tables.raw_events(spark, data_dir))


def issue_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by each validation rule per month."""
    return monitoring.issues_by_month(tables.raw_events(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order events to show how far back reports may be restated."""
    return monitoring.arrival_delays(staged_events(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the next delivery's drift from history in event type, product, brand and region."""
    delivery = split_events(tables.next_delivery(spark, data_dir)).clean
    return monitoring.distribution_drift(staged_events(spark, data_dir), delivery)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines the next delivery adds, removes or changes in previously delivered files."""
    history = tables.raw_events(spark, data_dir)
    delivery = tables.next_delivery(spark, data_dir)
    return reconciliation.diff_redelivered_lines(history, delivery)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field's missing values, cardinality and values that parse to null."""
    return profiling.profile_fields(tables.raw_events(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys and value types in each archived input file to detect schema drift."""
    lines = json_lines.archived_lines(tables.landing_lines(spark, data_dir))
    return profiling.record_layouts(lines)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot customer and policy keys, such as fleet accounts and placeholder IDs."""
    return profiling.find_frequent_values(tables.raw_events(spark, data_dir))


def policy_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies whose events have conflicting customer, product, brand or region values."""
    return consistency.attribute_conflicts(staged_events(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs, products and regions that are spelling variants of a more frequent value."""
    return consistency.spelling_variants(staged_events(spark, data_dir))


def lifecycle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are individually valid but out of sequence in their policy's lifecycle."""
    return consistency.out_of_sequence_events(staged_events(spark, data_dir))


def warehouse_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse and run every integrity and plausibility check on the stored tables."""
    return integrity.check_warehouse(load_warehouse(spark, data_dir, output_dir))


def load_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse and check each source file for missing, duplicated or modified events."""
    warehouse = load_warehouse(
        spark, data_dir, output_dir, [*DIMENSION_TABLES, FACT, QUARANTINE]
    )
    return reconciliation.reconcile_load(tables.raw_events(spark, data_dir), warehouse)
