"""Portfolio size, movement and retention over time.

Policies are never exploded to one row per period. Status changes are aggregated per period and a
running sum gives the active count, so ordinary window functions process one row per period.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from policymart.functions.aggregates import first_known
from policymart.functions.dates import (
    date_sequence,
    month_sequence,
    calendar_months_between,
)
from policymart.model.events import (
    CANCELLATION,
    EVENT_ORDER,
    INPUT_ORDER,
    PURCHASE,
    happened_before,
    is_activating,
    is_lifecycle,
    is_event_type,
    policy_timeline,
)
from policymart.operators.joins import null_safe_join
from policymart.operators.ordering import previous
from policymart.scratch import materialize


def active_policies_daily(events: DataFrame, year: int) -> DataFrame:
    """Count active policies per product type at the end of each day of ``year``."""
    first_day = F.lit(date(year, 1, 1))
    last_day = F.lit(date(year, 12, 31))
    report_date = F.greatest("event_date", first_day).alias("report_date")
    states = _get_period_end_states(events, report_date, before=date(year + 1, 1, 1))
    changes = states.select("policy_id", "report_date", _in_force_delta("report_date"))
    daily = (
        _get_policy_product_types(events)
        .join(changes.filter(F.col("change") != 0), "policy_id", "left")
        .groupBy("product_type", "report_date")
        .agg(F.sum("change").alias("change"))
    )
    running_window = Window.partitionBy("product_type").orderBy("report_date")
    return _fill_missing_periods(
        daily, "product_type", "report_date", date_sequence(first_day, last_day)
    ).select(
        "report_date",
        "product_type",
        F.sum("change").over(running_window).alias("active_policies"),
    )


def active_customers_monthly(events: DataFrame, year: int) -> DataFrame:
    """Count customers with an active policy at each month end of ``year``, plus gains and losses.

    Each customer's active month ends are encoded as a bitmask: bit 0 is the previous December and
    bits 1 to 12 are the months of ``year``.
    """
    prior_december = date(year - 1, 12, 1)
    month_no = F.greatest(
        calendar_months_between(F.lit(prior_december), "event_date"), F.lit(0)
    ).alias("month_no")
    next_month_no = F.lead("month_no", 1, 13).over(
        _policy_period_window().orderBy("month_no")
    )
    bitmask_counts = (
        _get_period_end_states(events, month_no, before=date(year + 1, 1, 1))
        .withColumn("next_month_no", next_month_no)
        .filter("in_force")
        .groupBy("customer_id")
        .agg(
            F.expr(
                "bit_or(shiftleft(1, next_month_no) - shiftleft(1, month_no))"
            ).alias("bits")
        )
        .groupBy("bits")
        .count()
    )
    # A zero-count placeholder ensures every month gets a row, even when there are no customers.
    placeholder = events.sparkSession.range(1).select(
        F.lit(0).alias("bits"), F.lit(0).alias("count")
    )
    active = F.getbit("bits", "month_no")
    was_active = F.getbit("bits", F.col("month_no") - 1)

    def count_customers(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        bitmask_counts.union(placeholder)
        .withColumn("month_no", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .groupBy(F.add_months(F.lit(prior_december), "month_no").alias("report_month"))
        .agg(
            count_customers(active == 1).alias("active_customers"),
            count_customers(active > was_active).alias("gained_customers"),
            count_customers(active < was_active).alias("lost_customers"),
        )
    )


def movement_monthly(events: DataFrame, year: int) -> DataFrame:
    """Build the roll-forward from opening to closing policy count per month and product type."""
    # Assign all earlier events to the previous December to get January's opening count.
    prior_december = F.lit(date(year - 1, 12, 1))
    months = month_sequence(prior_december, F.lit(date(year, 12, 1)))
    month = F.greatest(F.trunc("event_date", "month"), prior_december).alias(
        "report_month"
    )
    movement_conditions = {
        "new": is_activating() & F.isnull("ever_active"),
        "reactivated": is_activating() & F.col("ever_active") & ~F.col("was_active"),
        "cancelled": is_event_type(CANCELLATION) & F.col("was_active"),
    }
    lifecycle = events.filter(is_lifecycle() & happened_before(date(year + 1, 1, 1)))
    movements = (
        policy_timeline(lifecycle)
        .scan(
            lifecycle,
            was_active=previous(is_activating()),
            ever_active=previous(F.when(is_activating(), True)),
        )
        .filter(~is_activating().eqNullSafe(F.col("was_active")))
        .groupBy("policy_id", month)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in movement_conditions.items()
            )
        )
    )
    monthly = (
        _get_policy_product_types(events)
        .join(movements, "policy_id", "left")
        .groupBy("product_type", "report_month")
        .agg(*(F.sum(name).alias(f"{name}_count") for name in movement_conditions))
    )
    net_change = (
        F.col("new_count") + F.col("reactivated_count") - F.col("cancelled_count")
    )
    running_window = Window.partitionBy("product_type").orderBy("report_month")
    return (
        _fill_missing_periods(monthly, "product_type", "report_month", months)
        .withColumn("closing_count", F.sum(net_change).over(running_window))
        .withColumn("opening_count", F.col("closing_count") - net_change)
        .filter(F.year("report_month") == year)
        .select(
            "report_month",
            "product_type",
            "opening_count",
            *(f"{name}_count" for name in movement_conditions),
            "closing_count",
            F.try_divide("cancelled_count", "opening_count").alias("churn_rate"),
        )
    )


def cohort_retention(events: DataFrame, until: date) -> DataFrame:
    """Compute month-end policy retention, with cohorts defined by month of first purchase."""
    month = F.trunc("event_date", "month").alias("month")
    cohort_month = F.min(F.when(F.col("bought"), F.col("month"))).over(
        _policy_period_window()
    )
    monthly = (
        _get_period_end_states(events, month, before=until)
        .withColumn("cohort_month", cohort_month)
        .filter(F.col("month") >= F.col("cohort_month"))
        .select("cohort_month", "month", _in_force_delta("month"))
        .groupBy("cohort_month", "month")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("month") == F.col("cohort_month")).alias("joined"),
        )
    )
    months = month_sequence(F.col("cohort_month"), F.lit(until - timedelta(days=1)))
    running_window = Window.partitionBy("cohort_month").orderBy("month")
    return (
        _fill_missing_periods(monthly, "cohort_month", "month", months)
        .select(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
            F.sum("joined").over(running_window).alias("cohort_size"),
            F.sum("change").over(running_window).alias("retained"),
        )
        .withColumn("retention", F.col("retained") / F.col("cohort_size"))
    )


def survival_curve(events: DataFrame, until: date) -> DataFrame:
    """Estimate Kaplan-Meier survival over the days from first purchase to the next cancellation.

    Returns one curve per product type. Policies not yet cancelled are right-censored at ``until``.
    """
    survival_events = events.filter(
        is_event_type(PURCHASE, CANCELLATION) & happened_before(until)
    )
    purchase = F.when(is_event_type(PURCHASE), F.struct("event_date", "product_type"))
    is_end_event = is_event_type(CANCELLATION) & F.col("was_bought")
    policies = (
        policy_timeline(survival_events)
        .scan(
            survival_events, was_bought=previous(F.when(is_event_type(PURCHASE), True))
        )
        .groupBy("policy_id")
        .agg(
            first_known(purchase, EVENT_ORDER).alias("start"),
            F.min(F.when(is_end_event, F.col("event_date"))).alias("ended_on"),
        )
        .filter(F.isnotnull("start"))
    )
    duration = F.datediff(F.coalesce("ended_on", F.lit(until)), "start.event_date")
    conditional_survival = 1 - F.col("cancelled") / F.col("at_risk")
    window = Window.partitionBy("product_type")
    return (
        policies.groupBy("start.product_type", duration.alias("duration_days"))
        .agg(F.count("*").alias("leaving"), F.count("ended_on").alias("cancelled"))
        .withColumn(
            "at_risk", F.sum("leaving").over(window.orderBy(F.desc("duration_days")))
        )
        .filter(F.col("cancelled") > 0)
        .select("product_type", "duration_days", "at_risk", "cancelled")
        .withColumn(
            "survival",
            F.product(conditional_survival).over(window.orderBy("duration_days")),
        )
    )


def _get_policy_product_types(events: DataFrame) -> DataFrame:
    """Return each policy's product type, using the same rule as the policy dimension."""
    product_type = first_known("product_type", INPUT_ORDER).alias("product_type")
    return events.groupBy("policy_id").agg(product_type)


def _get_period_end_states(
    events: DataFrame, period: Column, before: date
) -> DataFrame:
    """Return each policy's state at the end of every period in which it has a lifecycle event."""
    state = F.struct(*EVENT_ORDER, is_activating().alias("in_force"), "customer_id")
    return (
        events.filter(is_lifecycle() & happened_before(before))
        .groupBy("policy_id", period)
        .agg(
            F.max(state).alias("last"),
            F.bool_or(is_event_type(PURCHASE)).alias("bought"),
        )
        .select("*", "last.in_force", "last.customer_id")
        .drop("last")
    )


def _policy_period_window() -> WindowSpec:
    """Return a per-policy window for the output of `_get_period_end_states`.

    Skew is not a concern because each policy has at most one row per period.
    """
    return Window.partitionBy("policy_id")


def _in_force_delta(period_col: str) -> Column:
    """Return 1 when a policy becomes active, -1 when it becomes inactive and 0 otherwise."""
    in_force = F.col("in_force").cast("long")
    previous_in_force = F.lag(in_force, 1, 0).over(
        _policy_period_window().orderBy(period_col)
    )
    return (in_force - previous_in_force).alias("change")


def _fill_missing_periods(
    counts: DataFrame, series_col: str, period_col: str, periods: Column
) -> DataFrame:
    """Expand ``counts`` to one row per series and period, filling missing counts with 0."""
    counts = materialize(counts, "period-counts")
    date_spine = (
        counts.select(series_col).distinct().withColumn(period_col, F.explode(periods))
    )
    return null_safe_join(date_spine, counts, [series_col, period_col], "left").fillna(
        0
    )
