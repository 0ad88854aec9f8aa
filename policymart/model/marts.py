"""Data marts for current policy status and daily renewal premiums."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from policymart.model.events import (
    RENEWAL,
    get_latest_lifecycle_events,
    is_event_type,
    status_after,
)
from policymart.operators.quantiles import exact_quantiles
from policymart.schemas import STATUS_MART, TABLE_SCHEMAS

DAILY_GROUP_KEYS = ("event_date", "product_type")


def policy_status(
    events: DataFrame, extra_cols: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Return each policy's status and the ``extra_cols`` of its latest lifecycle event.

    Policies without a lifecycle event are omitted. This is a plain aggregation, so it also works on
    streaming DataFrames.
    """
    return (
        get_latest_lifecycle_events(events, extra_cols)
        .withColumn("status", status_after("event_type"))
        .withColumnsRenamed(
            {"event_timestamp": "last_event_at", "event_type": "last_event_type"}
        )
    )


def renewals_daily(
    events: DataFrame, by: Sequence[str] = DAILY_GROUP_KEYS, stored: bool = False
) -> DataFrame:
    """Compute the renewal count and exact median premium per day and product type.

    Materialized (``stored``) events are scanned twice, which avoids shuffling most premiums.
    """
    renewals = events.filter(is_event_type(RENEWAL))
    daily = exact_quantiles(
        renewals, by, "premium_amount", {"median_premium": 0.5}, stored=stored
    )
    return daily.withColumnRenamed("row_count", "renewal_count")


def build_status_mart(fact: DataFrame) -> DataFrame:
    """Build the status mart from fact rows, which must include ``source_pos``."""
    status = policy_status(fact, ["policy_sk", "customer_sk"])
    return status.select(*TABLE_SCHEMAS[STATUS_MART].names)
