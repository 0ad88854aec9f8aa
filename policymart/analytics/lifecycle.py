"""Policy lifecycle analytics: status, active periods, renewal due dates and replacement chains."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymart.functions.aggregates import first_known, last_known
from policymart.functions.dates import (
    MICROS_PER_DAY,
    micros_between,
    start_of_day,
    utc_date,
)
from policymart.model.events import (
    CANCELLATION,
    EVENT_ORDER,
    PURCHASE,
    RENEWAL,
    get_latest_lifecycle_events,
    happened_before,
    is_activating,
    is_lifecycle,
    is_event_type,
    policy_timeline,
    status_after,
)
from policymart.operators.frames import union_all
from policymart.operators.graph import find_roots
from policymart.operators.joins import lookup
from policymart.operators.ordering import Ordering, previous, sum_before
from policymart.scratch import materialize


def status_as_of(events: DataFrame, as_of: date) -> DataFrame:
    """Return each policy's status at the start of ``as_of``, as known now and as known then."""
    had_landed = F.col("landed_at") < start_of_day(as_of)
    latest_events = (
        events.filter(is_lifecycle() & happened_before(as_of))
        .groupBy("policy_id")
        .agg(
            F.max(F.struct(*EVENT_ORDER, "event_type", "customer_id")).alias("last"),
            last_known(F.when(had_landed, F.col("event_type")), EVENT_ORDER).alias(
                "type_then"
            ),
        )
    )
    status = status_after("last.event_type")
    status_known_then = status_after("type_then")
    return latest_events.select(
        "policy_id",
        status.alias("status"),
        "last.customer_id",
        F.col("last.event_timestamp").alias("last_event_at"),
        status_known_then.alias("status_known_then"),
        (~status.eqNullSafe(status_known_then)).alias("restated"),
    )


def build_active_periods(events: DataFrame) -> DataFrame:
    """Build the periods during which each policy was active. ``ended_at`` is null if still open.

    A purchase or renewal starts a period unless one is already open. Only a cancellation ends it.
    """
    lifecycle = events.filter(is_lifecycle()).select(
        "policy_id", "event_type", *EVENT_ORDER
    )
    timeline = policy_timeline(lifecycle)
    was_active = F.col("was_active").eqNullSafe(True)
    period_start_flag = (is_activating() & ~was_active).cast("long")
    period_events = (
        timeline.scan(timeline.stored(lifecycle), was_active=previous(is_activating()))
        .filter(is_activating() | was_active)
        .withColumn("opens", period_start_flag)
    )
    return (
        timeline.scan(period_events, earlier_spells=sum_before("opens"))
        .groupBy(
            "policy_id", (F.col("earlier_spells") + F.col("opens")).alias("spell_no")
        )
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max(F.when(is_event_type(CANCELLATION), F.col("event_timestamp"))).alias(
                "ended_at"
            ),
            F.when(F.bool_or((F.col("opens") == 1) & is_event_type(PURCHASE)), PURCHASE)
            .otherwise(RENEWAL)
            .alias("opened_by"),
            F.count_if(is_event_type(RENEWAL)).alias("renewal_count"),
        )
    )


def renewals_due(
    events: DataFrame, as_of: date, term_days: int = 365, notice_days: int = 30
) -> DataFrame:
    """Return active policies whose term expires by ``as_of`` or within the notice period."""
    payload_cols = ["customer_id", "product_type", "premium_amount"]
    due_date = F.date_add(utc_date("event_timestamp"), term_days)
    days_left = F.datediff(due_date, F.lit(as_of))
    return (
        get_latest_lifecycle_events(events.filter(happened_before(as_of)), payload_cols)
        .filter(is_activating() & (days_left <= notice_days))
        .select(
            "policy_id",
            "customer_id",
            "product_type",
            F.col("premium_amount").alias("last_premium"),
            due_date.alias("due_date"),
            days_left.alias("days_left"),
            F.when(days_left < 0, "overdue").otherwise("due").alias("due_state"),
        )
    )


def build_replacement_chains(events: DataFrame, within_days: int = 30) -> DataFrame:
    """Trace each purchased policy back to the root of its replacement chain.

    A policy replaces an older one with the same customer and product type if the older policy's
    last lifecycle event is a cancellation at most ``within_days`` before the purchase. If several
    match, the most recently cancelled is chosen, with ties broken by the smallest ID.
    """
    event_details = F.struct(
        F.col("event_timestamp").alias("at"), "customer_id", "product_type"
    )
    policies = materialize(
        events.filter(is_lifecycle())
        .groupBy("policy_id")
        .agg(
            first_known(
                F.when(is_event_type(PURCHASE), event_details), EVENT_ORDER
            ).alias("start"),
            F.max_by(
                F.when(is_event_type(CANCELLATION), event_details),
                F.struct(*EVENT_ORDER),
            ).alias("end"),
        )
        .filter(F.isnotnull("start")),
        "policy-ends",
    )
    edges = materialize(_match_predecessors(policies, within_days), "predecessors")
    starts = policies.select(
        F.col("policy_id").alias("root"), F.col("start.at").alias("root_at")
    )
    chains = lookup(find_roots(edges), starts, ["root"], row_id=["node"]).join(
        edges, "node"
    )
    return policies.join(chains, F.col("policy_id") == F.col("node"), "left").select(
        "policy_id",
        F.col("parent").alias("predecessor_id"),
        F.coalesce("root", "policy_id").alias("root_policy_id"),
        F.coalesce("root_at", "start.at").alias("root_started_at"),
        F.zeroifnull("depth").alias("depth"),
    )


def _match_predecessors(policies: DataFrame, within_days: int) -> DataFrame:
    """Match policy starts to cancellations with an ordered scan, avoiding a pairwise join.

    Rows with the same timestamp are ordered in three steps. Step 1 adds older policies cancelled
    at that time as candidates. Step 2 matches new policies to the latest candidate. Step 3 adds
    policies both purchased and cancelled at that time, since only strictly later policies can
    replace them.
    """
    partition_cols = ["customer_id", "product_type"]
    older_policy_id = F.when(F.col("start.at") < F.col("end.at"), F.col("policy_id"))
    candidates = (
        policies.filter(F.isnotnull("end.product_type"))
        .groupBy("end.customer_id", "end.product_type", "end.at")
        .agg(
            F.create_map(
                F.lit(1), F.min(older_policy_id), F.lit(3), F.min("policy_id")
            ).alias("by_step")
        )
        .select(*partition_cols, "at", F.explode("by_step").alias("step", "policy_id"))
        .filter(F.isnotnull("policy_id"))
    )
    starts = policies.filter(F.isnotnull("start.product_type")).select(
        "start.*", F.lit(2).alias("step"), "policy_id"
    )
    steps = union_all([candidates, starts])
    is_start = F.col("step") == 2
    timeline = Ordering.of(
        steps, partition_cols, ["at", "step", "policy_id"], row_id=["policy_id"]
    )
    return (
        timeline.scan(
            steps, offer=previous(F.when(~is_start, F.struct("at", "policy_id")))
        )
        .filter(
            is_start
            & (micros_between("offer.at", "at") <= within_days * MICROS_PER_DAY)
        )
        .select(
            F.col("policy_id").alias("node"), F.col("offer.policy_id").alias("parent")
        )
    )
