"""Feed monitoring: rejection rates by file and month, late-arriving data and distribution drift."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.functions.dates import days_between, utc_date
from policymart.model.cleaning import DEFAULT_RULES, ValidationRules, validate_events
from policymart.model.events import EVENT_ORDER, policy_timeline
from policymart.operators.frames import union_labelled
from policymart.operators.ordering import max_before
from policymart.operators.quantiles import exact_quantiles
from policymart.scratch import materialize

DRIFT_FIELDS = ("event_type", "product_type", "brand", "region")


@dataclass(frozen=True)
class AlertLimits:
    """Alert thresholds: at least ``min_rows`` rows and a rejection rate above ``max_rate``."""

    min_rows: int = 20
    max_rate: float = 0.2

    def applied_to(self, counts: DataFrame) -> DataFrame:
        """Add ``quarantine_rate`` and ``alert`` to a DataFrame aggregated with `reject_counts`."""
        rate = F.col("quarantine_count") / F.col("raw_count")
        alert = (F.col("raw_count") >= self.min_rows) & (rate > self.max_rate)
        return counts.withColumns({"quarantine_rate": rate, "alert": alert})


STANDARD_LIMITS = AlertLimits()


def reject_counts() -> list[Column]:
    """Return the ``raw_count`` and ``quarantine_count`` aggregates for validated events."""
    is_rejected = ~F.col("is_valid")
    return [
        F.count("*").alias("raw_count"),
        F.count_if(is_rejected).alias("quarantine_count"),
    ]


def rejects_by_file(
    raw: DataFrame,
    limits: AlertLimits = STANDARD_LIMITS,
    rules: ValidationRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the rejection rate, most frequent issue and alert flag for each source file."""
    issue_counts = F.array(
        *(
            F.struct(
                (-F.count_if(violation)).alias("minus_rows"), F.lit(code).alias("code")
            )
            for code, violation in rules.violations().items()
        )
    )
    counts = (
        validate_events(raw, rules)
        .groupBy("source_file")
        .agg(*reject_counts(), F.array_min(issue_counts)["code"].alias("top_issue"))
    )
    return limits.applied_to(counts).select(
        "source_file",
        "raw_count",
        "quarantine_count",
        "quarantine_rate",
        F.when(F.col("quarantine_count") > 0, F.col("top_issue")).alias("top_issue"),
        "alert",
    )


def issues_by_month(
    raw: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Return the affected row count, file count and share of rows per arrival month and issue."""
    issue_counts = F.array(
        *(
            F.struct(
                F.lit(code).alias("issue"), F.count_if(violation).alias("affected")
            )
            for code, violation in rules.violations().items()
        )
    )
    return (
        validate_events(raw, rules)
        .groupBy(_landing_month(), "source_file")
        .agg(F.count("*").alias("landed"), issue_counts.alias("tallies"))
        .select("landing_month", "landed", F.inline("tallies"))
        .groupBy("landing_month", "issue")
        .agg(
            F.sum("affected").alias("row_count"),
            F.count_if(F.col("affected") > 0).alias("file_count"),
            (F.sum("affected") / F.sum("landed")).alias("share"),
        )
        .filter(F.col("row_count") > 0)
    )


def arrival_delays(events: DataFrame, late_after_days: float = 14) -> DataFrame:
    """Return delay metrics and out-of-order counts for clean events per arrival month.

    An event is out of order if a strictly later event for the same policy arrived strictly earlier.
    """
    delay = days_between("event_timestamp", "landed_at").alias("delay")
    timestamps = materialize(
        events.select("policy_id", "landed_at", *EVENT_ORDER), "arrival-times"
    )
    arrivals = timestamps.select("*", _landing_month(), delay)
    # Break ties by event order so that simultaneous arrivals are not counted as out of order.
    arrival_timeline = policy_timeline(arrivals, ["landed_at", *EVENT_ORDER])
    counts = (
        arrival_timeline.scan(arrivals, latest_seen=max_before("event_timestamp"))
        .groupBy("landing_month")
        .agg(
            F.count_if(F.col("delay") < 0).alias("future_count"),
            F.count_if(F.col("delay") > late_after_days).alias("late_count"),
            F.count_if(F.col("latest_seen") > F.col("event_timestamp")).alias(
                "out_of_order_count"
            ),
        )
    )
    medians = exact_quantiles(
        arrivals, ["landing_month"], "delay", {"median_delay_days": 0.5}
    )
    return counts.join(medians, "landing_month").select(
        "landing_month",
        F.col("row_count").alias("event_count"),
        "future_count",
        "late_count",
        "median_delay_days",
        "out_of_order_count",
    )


def distribution_drift(
    baseline: DataFrame, delivery: DataFrame, fields: Sequence[str] = DRIFT_FIELDS
) -> DataFrame:
    """Compare each value's relative frequency between the baseline and a delivery.

    ``field_distance`` is the total variation distance between the field's two distributions.
    """
    sides = ("base", "next")
    combined = union_labelled(
        {"base": baseline.select(*fields), "next": delivery.select(*fields)}, "side"
    )
    counts = materialize(
        combined.groupBy(*fields)
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
        .unpivot(list(sides), list(fields), "field_name", "field_value")
        .groupBy("field_name", "field_value")
        .agg(*(F.sum(side).alias(f"{side}_count") for side in sides)),
        "value-counts",
    )

    def with_field_stats(df: DataFrame, *aggregates: Column) -> DataFrame:
        field_stats = df.groupBy("field_name").agg(*aggregates)
        return df.join(F.broadcast(field_stats), "field_name")

    shares = with_field_stats(
        counts, *(F.sum(f"{side}_count").alias(side) for side in sides)
    ).select(
        *counts.columns,
        *(
            F.zeroifnull(F.try_divide(f"{s}_count", s)).alias(f"{s}_share")
            for s in sides
        ),
    )
    share_diff = F.abs(F.col("base_share") - F.col("next_share"))
    return with_field_stats(shares, (F.sum(share_diff) / 2).alias("field_distance"))


def _landing_month() -> Column:
    return F.trunc(utc_date("landed_at"), "month").alias("landing_month")
