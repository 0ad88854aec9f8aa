"""Rank claims for fraud review by anomaly score.

Scoring is unsupervised because there are no fraud labels. Each claim's signals are compared with
those of other claims of the same product type. Each signal adds its surprisal, ``-ln(p)``, where
``p`` is the fraction of those claims that are at least as extreme, so every score is explainable.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policymart.analytics.claims import order_events_claims_last
from policymart.functions.dates import days_between
from policymart.model.cleaning import deduplicate_events
from policymart.model.events import (
    CLAIM,
    INPUT_ORDER,
    PURCHASE,
    is_activating,
    is_lifecycle,
    is_event_type,
)
from policymart.operators.joins import lookup
from policymart.operators.numbering import number_rows
from policymart.operators.ordering import previous, sum_before
from policymart.scratch import materialize

# Default number of elapsed days when there is no prior event.
_NO_PRIOR_EVENT_DAYS = 100_000


def score_claims(events: DataFrame) -> DataFrame:
    """Return deduplicated claims with ``anomaly_score``, ``main_reason`` and ``review_rank``."""
    signals = _anomaly_signals()
    output_cols = [
        *INPUT_ORDER,
        "policy_id",
        "customer_id",
        "product_type",
        "claimed_at",
    ]
    claims_df = materialize(
        _claims_with_history(events).select(
            *output_cols, *(v.alias(name) for name, v in signals.items())
        ),
        "claim-signals",
    )
    surprisal_df = materialize(
        _compute_surprisal(claims_df, list(signals)), "signal-surprises"
    )
    scores = {name: F.col("surprises")[name][F.col(name)] for name in signals}
    top_signal = F.greatest(
        *(
            F.struct(score.alias("part"), F.lit(name).alias("name"))
            for name, score in scores.items()
        )
    )
    scored_df = materialize(
        lookup(claims_df, surprisal_df, ["product_type"], row_id=INPUT_ORDER).select(
            *output_cols,
            sum(scores.values()).alias("anomaly_score"),
            F.when(top_signal["part"] > 0, top_signal["name"]).alias("main_reason"),
        ),
        "claim-scores",
    )
    rank_order = [-F.col("anomaly_score"), *INPUT_ORDER]
    return number_rows(scored_df, rank_order, "review_rank", row_id=INPUT_ORDER)


def _anomaly_signals() -> dict[str, Column]:
    """Return each signal as a small integer bucket, where higher is more suspicious."""

    def log_bucket(value: Column) -> Column:
        return F.floor(2 * F.log2(1 + value))

    def recency_bucket(ts_col: str) -> Column:
        return -log_bucket(
            F.coalesce(days_between(ts_col, "claimed_at"), F.lit(_NO_PRIOR_EVENT_DAYS))
        )

    exceeds_coverage = F.col("coverage_amount") > F.col("agreed_coverage")
    return {
        "after_cancellation": F.col("in_force").eqNullSafe(False).cast("long"),
        "above_agreed_coverage": exceeds_coverage.eqNullSafe(True).cast("long"),
        "soon_after_purchase": recency_bucket("purchased_at"),
        "soon_after_last_claim": recency_bucket("last_claim_at"),
        "many_claims_on_policy": log_bucket(
            F.col("earlier_claims") / (F.col("earlier_terms") + 1)
        ),
        "many_claims_by_customer": log_bucket(F.col("customer_claims_per_term")),
    }


def _claims_with_history(events: DataFrame) -> DataFrame:
    """Enrich claims with history features. Per-term rates avoid flagging fleets as anomalous."""
    deduped_df = materialize(deduplicate_events(events), "distinct-events")
    timestamp = F.col("event_timestamp")
    coverage = F.col("coverage_amount")
    history_df = order_events_claims_last(deduped_df).scan(
        deduped_df,
        in_force=previous(F.when(is_lifecycle(), is_activating())),
        agreed_coverage=previous(F.when(is_activating() & (coverage > 0), coverage)),
        purchased_at=previous(F.when(is_event_type(PURCHASE), timestamp)),
        last_claim_at=previous(F.when(is_event_type(CLAIM), timestamp)),
        earlier_claims=sum_before(is_event_type(CLAIM).cast("int")),
        earlier_terms=sum_before(is_activating().cast("int")),
    )
    claims_per_term = F.count_if(is_event_type(CLAIM)) / (
        F.count_if(is_activating()) + 1
    )
    return lookup(
        history_df.filter(is_event_type(CLAIM)).withColumnRenamed(
            "event_timestamp", "claimed_at"
        ),
        deduped_df.groupBy("customer_id").agg(
            claims_per_term.alias("customer_claims_per_term")
        ),
        ["customer_id"],
        row_id=INPUT_ORDER,
        sample_from=deduped_df.filter(is_event_type(CLAIM)),
    )


def _compute_surprisal(claims_df: DataFrame, signal_cols: list[str]) -> DataFrame:
    """For each product type, map signal and level to ``-ln(P(signal >= level))``.

    Levels are log-scale buckets, so each signal has a few dozen at most.
    """
    signal_window = Window.partitionBy("product_type", "signal")
    tail_count = F.sum("count").over(signal_window.orderBy(F.desc("level")))

    def collect_map(key: str, value: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(key, value)))

    return (
        claims_df.unpivot("product_type", signal_cols, "signal", "level")
        .groupBy("product_type", "signal", "level")
        .count()
        .withColumn("surprise", F.log(F.sum("count").over(signal_window) / tail_count))
        .groupBy("product_type", "signal")
        .agg(collect_map("level", "surprise").alias("levels"))
        .groupBy("product_type")
        .agg(collect_map("signal", "levels").alias("surprises"))
    )
