"""Predict cancellation risk and claim counts for each active policy over the next year.

Both models train on a portfolio snapshot from one year before the cutoff, labelled with that
year's outcomes. They then score the snapshot at the cutoff, which prevents leakage of later data.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.analytics.pricing import RATING_FACTORS
from policymart.learning.features import (
    age_in_decades,
    clamp,
    feature_vector,
    add_target_encoding,
)
from policymart.model.events import (
    CANCELLATION,
    CLAIM,
    EVENT_ORDER,
    is_activating,
    is_lifecycle,
    is_event_type,
)
from policymart.scratch import materialize

_YEAR_DAYS = 365
# Days without a lifecycle event after which a quarterly, half-yearly or yearly renewal is overdue.
_IDLE_DAY_THRESHOLDS = (100, 190, 375)
# Annual claim count at which a policy's own claim frequency and its features have equal weight.
_PRIOR_CLAIM_COUNT = 5
# Year-over-year claim ratio at which a training example starts to be downweighted.
_SURPRISING_RISE = 20


def cancellation_risk(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the cancellation ``risk`` and actual outcome for each policy active at ``cutoff``."""
    scored_df = _fit_and_score(
        events,
        cutoff,
        LogisticRegression(family="binomial", regParam=0.01, tol=1e-4),
        label=F.col("cancelled"),
        inputs={"features": feature_vector(_feature_columns())},
        output=F.zeroifnull(F.get(vector_to_array(F.col("probability")), 1)),
    )
    return scored_df.select("policy_id", "cancelled", F.col("score").alias("risk"))


def expected_claims(events: DataFrame, cutoff: date) -> DataFrame:
    """Return ``expected_claims`` and the actual count for each policy active at ``cutoff``.

    Fits a Poisson regression on the actual counts. A policy may cover one car or a whole fleet,
    and prior-year claims are the only indicator of its size, so they serve as its exposure. As
    that count grows, weight shifts from the features to the exposure offset.
    """
    recent_claims = F.col("recent_claims")
    credibility = recent_claims**2 / (recent_claims**2 + _PRIOR_CLAIM_COUNT**2)
    scaled_features = (
        (1 - credibility) * c.cast("double") for c in [F.lit(1), *_feature_columns()]
    )
    regression = GeneralizedLinearRegression(
        family="poisson",
        fitIntercept=False,
        offsetCol="exposure",
        weightCol="weight",
        regParam=0.002,
        tol=1e-3,
    )
    inputs = {
        "features": feature_vector(scaled_features),
        "exposure": credibility * F.zeroifnull(F.log(recent_claims)),
        "weight": 1
        / F.hypot(F.col("claim_count") / (recent_claims + 1) / _SURPRISING_RISE, 1),
    }
    scored_df = _fit_and_score(
        events,
        cutoff,
        regression,
        F.col("claim_count"),
        inputs,
        output=F.col("prediction"),
    )
    return scored_df.select(
        "policy_id", "claim_count", F.col("score").alias("expected_claims")
    )


def _fit_and_score(
    events: DataFrame,
    cutoff: date,
    estimator: Estimator,
    label: Column,
    inputs: Mapping[str, Column],
    output: Column,
) -> DataFrame:
    """Train on the prior-year snapshot and return the snapshot at ``cutoff`` with a ``score``.

    If the training label is constant, it is used as the score. With no training data the score is 0.
    """
    snapshots_df = materialize(
        _build_portfolio_snapshots(events, cutoff), "policy-books"
    )
    is_train = F.col("as_of") < cutoff
    label = label.cast("double")
    min_label, max_label = (
        snapshots_df.filter(is_train).agg(F.min(label), F.max(label)).first()
    )
    if min_label == max_label:
        return snapshots_df.filter(~is_train).withColumn(
            "score", F.lit(min_label or 0.0)
        )
    encoded_df = add_target_encoding(
        snapshots_df, snapshots_df.filter(is_train), RATING_FACTORS, outcome=label > 0
    )
    features_df = encoded_df.withColumns(inputs)
    train_df = features_df.filter(is_train).select(*inputs, label.alias("label"))
    try:
        model = estimator.fit(train_df.persist())
    finally:
        train_df.unpersist()
    return model.transform(features_df.filter(~is_train)).withColumn("score", output)


def _build_portfolio_snapshots(events: DataFrame, cutoff: date) -> DataFrame:
    """Build features and next-year labels for active policies at ``cutoff`` and a year earlier."""
    snapshot_dates = F.array(F.add_months(F.lit(cutoff), -12), F.lit(cutoff))
    days_ago = F.datediff("as_of", "event_date")
    is_past = days_ago > 0
    log_price = F.when(is_activating(), F.log("premium_amount"))
    state = F.struct(
        *EVENT_ORDER, is_activating().alias("active"), log_price.alias("price")
    )
    latest_state = F.max(F.when(is_past & is_lifecycle(), state))
    # Take attributes from the policy's latest event with all rating factors populated, if any.
    is_complete = F.concat(*RATING_FACTORS).isNotNull()
    age = age_in_decades().alias("age")
    latest_attrs = F.max(
        F.when(is_past, F.struct(is_complete, "event_date", *RATING_FACTORS, age))
    )
    return (
        events.withColumn("as_of", F.explode(snapshot_dates))
        .filter(F.col("event_date") < F.add_months("as_of", 12))
        .groupBy("policy_id", "as_of")
        .agg(
            latest_state["active"].alias("active"),
            *(latest_attrs[name].alias(name) for name in (*RATING_FACTORS, "age")),
            (latest_state["price"] - F.avg(F.when(is_past, log_price))).alias(
                "price_rise"
            ),
            F.min(F.when(is_past & is_lifecycle(), days_ago)).alias("idle_days"),
            F.max(days_ago).alias("known_days"),
            F.count_if(is_past & is_event_type(CLAIM)).alias("past_claims"),
            F.count_if(days_ago.between(1, _YEAR_DAYS) & is_event_type(CLAIM)).alias(
                "recent_claims"
            ),
            F.bool_or(is_past & is_event_type(CANCELLATION)).alias("cancelled_before"),
            F.bool_or(~is_past & is_event_type(CANCELLATION)).alias("cancelled"),
            F.count_if(~is_past & is_event_type(CLAIM)).alias("claim_count"),
        )
        .filter("active")
    )


def _feature_columns() -> list[Column]:
    tenure_years = clamp(F.col("known_days") / _YEAR_DAYS, 0, 5)
    return [
        *(F.col("idle_days") > threshold for threshold in _IDLE_DAY_THRESHOLDS),
        F.col("age"),
        clamp(F.col("price_rise"), -0.3, 0.3),
        F.least(tenure_years, F.lit(1)),
        F.log1p(F.col("past_claims") / (tenure_years + 1)),
        F.col("cancelled_before"),
        *(F.col(f"{name}_effect") for name in RATING_FACTORS),
    ]
