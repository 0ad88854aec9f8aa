"""Consistency checks for events that are individually valid but conflict with other events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policymart.model.events import (
    CANCELLATION,
    EVENT_ORDER,
    INPUT_ORDER,
    POLICY_ATTRIBUTES,
    PURCHASE,
    RENEWAL,
    is_lifecycle,
    is_event_type,
    policy_timeline,
)
from policymart.operators.ordering import previous


def attribute_conflicts(events: DataFrame) -> DataFrame:
    """Return one row per policy and attribute with conflicting values across events.

    The policy dimension keeps the first value in input order. That value is flagged as ``stale``
    if it differs from the latest value in event order.
    """
    # A policy's attributes rarely vary, so pre-aggregating leaves few rows to unpivot.
    policy_states = events.groupBy("policy_id", *POLICY_ATTRIBUTES).agg(
        F.count("*").alias("events"),
        F.min(F.struct(*INPUT_ORDER)).alias("first_read"),
        F.max(F.struct(*EVENT_ORDER)).alias("last_dated"),
    )
    id_cols = ["policy_id", "events", "first_read", "last_dated"]
    return (
        policy_states.unpivot(id_cols, list(POLICY_ATTRIBUTES), "attribute", "value")
        .filter(F.isnotnull("value"))
        .groupBy("policy_id", "attribute", "value")
        .agg(
            F.sum("events").alias("events"),
            F.min("first_read").alias("first_read"),
            F.max("last_dated").alias("last_dated"),
        )
        .groupBy("policy_id", "attribute")
        .agg(
            F.count("*").alias("distinct_count"),
            F.min_by("value", "first_read").alias("dimension_value"),
            F.max_by("value", "last_dated").alias("latest_value"),
            (F.sum("events") - F.min_by("events", "first_read")).alias(
                "differing_events"
            ),
        )
        .filter(F.col("distinct_count") > 1)
        .withColumn("stale", F.col("latest_value") != F.col("dimension_value"))
    )


def out_of_sequence_events(events: DataFrame) -> DataFrame:
    """Return lifecycle events with an invalid state transition, labelled by ``anomaly`` type."""
    lifecycle = events.filter(is_lifecycle())
    with_previous = policy_timeline(lifecycle).scan(
        lifecycle,
        previous_type=previous("event_type"),
        previous_at=previous("event_timestamp"),
    )
    was_cancelled = F.col("previous_type") == CANCELLATION
    anomaly = (
        F.when(F.isnull("previous_type") & ~is_event_type(PURCHASE), "no_purchase")
        .when(~was_cancelled & is_event_type(PURCHASE), "purchase_while_active")
        .when(was_cancelled & is_event_type(CANCELLATION), "repeat_cancellation")
        .when(was_cancelled & is_event_type(RENEWAL), "renewal_after_cancellation")
    )
    return with_previous.select(
        *INPUT_ORDER,
        "policy_id",
        "event_type",
        "event_timestamp",
        anomaly.alias("anomaly"),
        "previous_type",
        "previous_at",
    ).filter(F.isnotnull("anomaly"))


def spelling_variants(
    events: DataFrame, fields: Sequence[str] = ("policy_id", *POLICY_ATTRIBUTES)
) -> DataFrame:
    """Find values that are case, accent, padding or Unicode variants of a more frequent value.

    Each variant becomes a separate dimension member. The result shows data stewards which members
    need correcting, with the most frequent spelling in ``usual_value``.
    """
    # After aggregation, each window partition has one row per spelling regardless of event count.
    collated_value = F.collate(F.trim("field_value"), "UNICODE_CI_AI")
    frequency_window = Window.partitionBy("field_name", collated_value).orderBy(
        F.desc("event_count"), "field_value"
    )
    return (
        events.unpivot([], list(fields), "field_name", "field_value")
        .groupBy("field_name", "field_value")
        .agg(F.count("*").alias("event_count"))
        .withColumn("usual_value", F.first("field_value").over(frequency_window))
        .withColumn("usual_count", F.first("event_count").over(frequency_window))
        .filter(F.col("field_value") != F.col("usual_value"))
    )
