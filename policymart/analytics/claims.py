"""Claims analytics: coverage at claim time, claim frequency and unreported claims."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policymart.functions.aggregates import first_known
from policymart.functions.dates import (
    MICROS_PER_DAY,
    in_year,
    micros_between,
    start_of_day,
    calendar_months_between,
    utc_date,
)
from policymart.model.cleaning import EVENT_NATURAL_KEY
from policymart.model.events import (
    CLAIM,
    EVENT_ORDER,
    INPUT_ORDER,
    PURCHASE,
    happened_before,
    is_activating,
    is_lifecycle,
    is_event_type,
    policy_timeline,
    status_after,
)
from policymart.operators.ordering import Ordering, following, previous
from policymart.scratch import materialize


def order_events_claims_last(events: DataFrame) -> Ordering:
    """Order each policy's events by timestamp, placing claims last on ties."""
    return policy_timeline(
        events, ["event_timestamp", is_event_type(CLAIM), *INPUT_ORDER]
    )


def claims_with_status(events: DataFrame) -> DataFrame:
    """Return each claim with its policy's status and coverage as of the claim time."""
    lifecycle_event = F.when(
        is_lifecycle(), F.struct("event_type", "event_timestamp", "coverage_amount")
    )
    status = status_after("decision.event_type")
    coverage = F.when(status == "active", F.col("decision.coverage_amount"))
    return (
        order_events_claims_last(events)
        .scan(events, decision=previous(lifecycle_event))
        .filter(is_event_type(CLAIM))
        .select(
            *INPUT_ORDER,
            "policy_id",
            F.col("event_timestamp").alias("claimed_at"),
            F.coalesce(status, F.lit("unknown")).alias("status_at_claim"),
            F.col("decision.event_timestamp").alias("decided_at"),
            coverage.alias("coverage_in_force"),
        )
    )


def early_claims(events: DataFrame, within_days: int = 30) -> DataFrame:
    """Return claims made at most ``within_days`` after the policy's latest preceding purchase."""
    purchases_and_claims = events.filter(is_event_type(PURCHASE, CLAIM))
    purchased_at = F.when(is_event_type(PURCHASE), F.col("event_timestamp"))
    elapsed_micros = micros_between("purchased_at", "event_timestamp")
    return (
        order_events_claims_last(purchases_and_claims)
        .scan(purchases_and_claims, purchased_at=previous(purchased_at))
        .filter(is_event_type(CLAIM) & (elapsed_micros <= within_days * MICROS_PER_DAY))
        .select(
            *INPUT_ORDER,
            "policy_id",
            "customer_id",
            F.col("event_timestamp").alias("claimed_at"),
            "purchased_at",
        )
    )


def claim_days(events: DataFrame) -> DataFrame:
    """Aggregate claims into one run per policy and day: first and last timestamp, and count."""
    return (
        events.filter(is_event_type(CLAIM))
        .groupBy("policy_id", utc_date("event_timestamp").alias("day"))
        .agg(
            F.min("event_timestamp").alias("first_claim_at"),
            F.max("event_timestamp").alias("last_claim_at"),
            F.count("*").alias("claim_count"),
        )
        .drop("day")
    )


def merge_claim_runs(runs: DataFrame, gap_days: int = 7) -> DataFrame:
    """Merge each policy's claim runs that overlap or are at most ``gap_days`` apart.

    The input comes from `claim_days` or an earlier call, so each window partition is bounded by
    the number of calendar days, regardless of how many claims the policy has.
    """
    policy_window = Window.partitionBy("policy_id").orderBy("first_claim_at")
    max_previous_end = F.max("last_claim_at").over(
        policy_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = micros_between("reached", "first_claim_at") > gap_days * MICROS_PER_DAY
    return (
        runs.withColumn("reached", max_previous_end)
        .withColumn("run_no", F.count_if(is_new_run).over(policy_window))
        .groupBy("policy_id", "run_no")
        .agg(
            F.min("first_claim_at").alias("first_claim_at"),
            F.max("last_claim_at").alias("last_claim_at"),
            F.sum("claim_count").alias("claim_count"),
        )
        .drop("run_no")
    )


def claim_frequency_by_segment(events: DataFrame, year: int) -> DataFrame:
    """Compute claims per policy-year of exposure in ``year``, by product type and region.

    Exposure runs from each purchase or renewal until the policy's next lifecycle event.
    """
    start = date(year, 1, 1)
    end = date(year + 1, 1, 1)
    exposure_micros = micros_between(
        F.greatest("event_timestamp", start_of_day(start)),
        F.least("next_at", start_of_day(end)),
    )
    segment_cols = ["product_type", "region"]
    timeline = policy_timeline(events)
    projected = events.select(
        "policy_id", "event_type", *EVENT_ORDER, "event_date", *segment_cols
    )
    events = timeline.stored(projected)
    lifecycle = events.filter(is_lifecycle() & happened_before(end))
    exposure = (
        timeline.scan(lifecycle, next_at=following("event_timestamp"))
        .filter(is_activating() & (exposure_micros > 0))
        .groupBy("policy_id")
        .agg(
            (F.sum(exposure_micros) / ((end - start).days * MICROS_PER_DAY)).alias(
                "years"
            )
        )
    )
    policies = events.groupBy("policy_id").agg(
        *(first_known(name, INPUT_ORDER).alias(name) for name in segment_cols),
        F.count_if(is_event_type(CLAIM) & in_year("event_date", year)).alias("claims"),
    )
    return (
        policies.join(exposure, "policy_id", "left")
        .filter(F.isnotnull("years") | (F.col("claims") > 0))
        .groupBy(segment_cols)
        .agg(
            F.count("years").alias("exposed_policies"),
            F.zeroifnull(F.sum("years")).alias("exposure_years"),
            F.sum("claims").alias("claim_count"),
            F.try_divide(F.sum("claims"), F.sum("years")).alias("claim_frequency"),
        )
    )


def unreported_claims(events: DataFrame, as_of: date) -> DataFrame:
    """Estimate incurred but not reported (IBNR) claims for each full month before ``as_of``.

    Applies the chain-ladder method to deduplicated claims. Older months provide a development
    factor for each month of reporting lag, and recent months are projected using their remaining
    factors. Months before the first delivery are also projected, but are excluded from factor
    estimation because their early development was not observed.
    """
    cutoff = as_of.replace(day=1)
    claim_month = F.trunc(utc_date("event_timestamp"), "month")
    lag = F.greatest(
        calendar_months_between(claim_month, utc_date("landed_at")), F.lit(0)
    )
    triangle = materialize(
        events.filter(
            is_event_type(CLAIM) & (F.col("landed_at") < start_of_day(cutoff))
        )
        .groupBy(*EVENT_NATURAL_KEY)
        .agg(F.min("landed_at").alias("landed_at"))
        .groupBy(claim_month.alias("claim_month"), lag.alias("lag"))
        .count()
        .withColumn("age", calendar_months_between("claim_month", F.lit(cutoff)) - 1)
        .filter(F.col("age") >= 0),
        "claim-triangle",
    )

    def cumulative_claims(max_lag: Column) -> Column:
        return F.sum(F.when(F.col("lag") <= max_lag, F.col("count")))

    # The development factor for step n is the cumulative count at age n + 1 over that at age n.
    step = F.col("step")
    feed_age = triangle.agg(F.max(F.col("age") - F.col("lag"))).scalar()
    cumulative_factors = (
        triangle.filter((F.col("age") > 0) & (F.col("age") <= feed_age))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("age") - 1)))
        .groupBy("step")
        .agg((cumulative_claims(step + 1) / cumulative_claims(step)).alias("factor"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), step)))
        .groupBy("age")
        .agg(F.product("factor").alias("growth"))
    )
    factor = F.coalesce("growth", F.lit(1.0))
    return (
        triangle.groupBy("claim_month", "age")
        .agg(F.sum("count").alias("reported_claims"))
        .join(cumulative_factors, "age", "left")
        .select(
            "claim_month",
            "reported_claims",
            factor.alias("development_factor"),
            (F.col("reported_claims") * (factor - 1)).alias("unreported_claims"),
        )
    )
