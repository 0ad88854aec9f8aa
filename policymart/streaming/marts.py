"""Marts and monitors maintained incrementally from the event stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymart import storage
from policymart.functions.dates import utc_date
from policymart.model.cleaning import DEFAULT_RULES, ValidationRules, validate_events
from policymart.model.events import RENEWAL, is_event_type
from policymart.model.marts import DAILY_GROUP_KEYS, policy_status
from policymart.operators.frames import build_date_filter
from policymart.operators.quantiles import exact_quantiles
from policymart.quality.monitoring import STANDARD_LIMITS, AlertLimits, reject_counts
from policymart.schemas import (
    DATE,
    DOUBLE,
    LONG,
    RENEWALS_MART,
    TABLE_SCHEMAS,
    TEXT,
    schema,
)
from policymart.scratch import materialize
from policymart.sources.batch_tables import KeyedTable, PeriodTable
from policymart.streaming.job import StreamJob


def current_status(events: DataFrame, folder: str) -> StreamJob:
    """Maintain each policy's current status, keeping the event that determines it as state."""
    status = policy_status(events).select(
        "policy_id", "status", "customer_id", "last_event_at", "last_event_type"
    )
    return _build_upsert_job(status, "policy_id", folder, "policy_status")


def current_renewals(events: DataFrame, folder: str) -> StreamJob:
    """Incrementally maintain the daily renewal mart.

    An exact median needs all of a day's prices, which is too much for one state row. Instead, each
    batch stores its count per price, and the affected days are recomputed from the stored counts.
    """
    spark = events.sparkSession
    price_counts_table = PeriodTable(
        spark,
        storage.join_path(folder, "price_counts"),
        schema(event_date=DATE, product_type=TEXT, premium_amount=DOUBLE, count=LONG),
        day="event_date",
        period_days=28,
    )
    mart_path = storage.join_path(folder, RENEWALS_MART)
    mart = KeyedTable(spark, mart_path, TABLE_SCHEMAS[RENEWALS_MART], DAILY_GROUP_KEYS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(
            batch_df.groupBy(*batch_df.columns).count(), "price-counts"
        )
        periods = price_counts_table.append(batch_counts, batch_id)
        affected_counts = price_counts_table.read(periods, batch_id).filter(
            build_date_filter(batch_counts, "event_date")
        )
        daily_medians = exact_quantiles(
            affected_counts,
            DAILY_GROUP_KEYS,
            "premium_amount",
            {"median_premium": 0.5},
            weight="count",
        )
        mart.upsert(
            daily_medians.withColumnRenamed("row_count", "renewal_count"), batch_id
        )

    renewals = events.filter(is_event_type(RENEWAL)).select(
        *DAILY_GROUP_KEYS, "premium_amount"
    )
    return StreamJob(renewals, write_batch, mart.read, folder)


def quarantine_alerts(
    raw: DataFrame,
    folder: str,
    days: int = 7,
    limits: AlertLimits = STANDARD_LIMITS,
    rules: ValidationRules = DEFAULT_RULES,
) -> StreamJob:
    """Monitor the quarantine rate over sliding windows of ``days`` UTC days, by arrival time."""
    window_counts = (
        validate_events(raw, rules)
        .groupBy(F.window("landed_at", f"{days} days", "1 day"))
        .agg(*reject_counts())
        .select(
            utc_date("window.start").alias("window_start"),
            "raw_count",
            "quarantine_count",
        )
    )
    return _build_upsert_job(
        limits.applied_to(window_counts), "window_start", folder, "quarantine_windows"
    )


def _build_upsert_job(
    aggregate_df: DataFrame, key_column: str, folder: str, table_name: str
) -> StreamJob:
    """Build a job that stores a streaming aggregate by upserting each batch's changed groups."""
    path = storage.join_path(folder, table_name)
    table = KeyedTable(
        aggregate_df.sparkSession, path, aggregate_df.schema, (key_column,)
    )
    return StreamJob(aggregate_df, table.upsert, table.read, folder)
