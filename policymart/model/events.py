"""Policy event definitions and predicates, shared by every job that processes clean events.

A policy is *active* if its latest *lifecycle event* is a purchase or a renewal. Claims never change
its status, and policies do not expire. All days, months and years are UTC.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.functions.dates import start_of_day
from policymart.operators.ordering import Order, Ordering

# Valid event types, and the subsets that activate a policy or determine its status.
PURCHASE = "purchase"
RENEWAL = "renewal"
CANCELLATION = "cancellation"
CLAIM = "claim"
EVENT_TYPES = (PURCHASE, RENEWAL, CANCELLATION, CLAIM)
ACTIVATING_TYPES = (PURCHASE, RENEWAL)
LIFECYCLE_TYPES = (PURCHASE, RENEWAL, CANCELLATION)

# Source file and line identify an event and define the input order, which breaks timestamp ties.
INPUT_ORDER = ("source_file", "source_pos")
EVENT_ORDER = ("event_timestamp", *INPUT_ORDER)

# Policy attributes recorded on each event. Any of these can change over the policy's lifetime.
POLICY_ATTRIBUTES = ("customer_id", "product_type", "brand", "region")


def is_event_type(*event_types: str) -> Column:
    """Return whether the event has one of the given types."""
    return F.col("event_type").isin(*event_types)


def is_activating() -> Column:
    """Return whether the event activates its policy."""
    return is_event_type(*ACTIVATING_TYPES)


def is_lifecycle() -> Column:
    """Return whether the event affects its policy's status."""
    return is_event_type(*LIFECYCLE_TYPES)


def happened_before(day: date) -> Column:
    """Return whether the event timestamp is strictly before the start of ``day``."""
    return F.col("event_timestamp") < start_of_day(day)


def has_plausible_age() -> Column:
    """Return whether the insured's age is in the range [0, 120), or null if it is unknown."""
    return (F.col("age_of_insured") >= 0) & (F.col("age_of_insured") < 120)


def status_after(event_type_col: str) -> Column:
    """Map a lifecycle event type column to ``active`` or ``inactive``, preserving nulls."""
    event_type = F.col(event_type_col)
    return F.when(event_type.isin(*ACTIVATING_TYPES), "active").when(
        event_type == CANCELLATION, "inactive"
    )


def get_latest_lifecycle_events(
    events: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each policy's latest lifecycle event: its `EVENT_ORDER`, type and ``extra_cols``."""
    return (
        events.filter(is_lifecycle())
        .groupBy("policy_id")
        .agg(F.max(F.struct(*EVENT_ORDER, "event_type", *extra_cols)).alias("last"))
        .select("policy_id", "last.*")
    )


def policy_timeline(events: DataFrame, order: Order = EVENT_ORDER) -> Ordering:
    """Order events within each policy, splitting very large policy histories into slices."""
    return Ordering.of(events, ["policy_id"], order, row_id=INPUT_ORDER)
