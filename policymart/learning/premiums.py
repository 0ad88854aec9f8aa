"""Premium imputation and the sensitivity of cancellations to price increases."""

import math
from datetime import date, timedelta

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.analytics.pricing import RATING_FACTORS
from policymart.functions.dates import days_between, utc_date
from policymart.learning.features import age_in_decades, clamp
from policymart.model.cleaning import deduplicate_events
from policymart.model.events import (
    CANCELLATION,
    INPUT_ORDER,
    RENEWAL,
    happened_before,
    is_activating,
    is_lifecycle,
    is_event_type,
    policy_timeline,
)
from policymart.operators.ordering import following, previous
from policymart.scratch import materialize, scratch_scope

# A renewal that doubles or halves its premium gets half the weight, so that data entry errors,
# which are far larger, cannot distort the regression slope.
_HALF_WEIGHT_STEP = math.log(2)
_NUM_HASH_FEATURES = 2**16


def impute_premiums(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict premiums for purchases and renewals with no premium or dated on or after ``cutoff``.

    Regresses the log premium on product, brand, region, coverage, a trend and a per-product age
    curve. Feature hashing gives each category its own effect regardless of cardinality. The model
    is trained only on premiums before ``cutoff``, and predicts 1 if there are none.
    """
    years_from_cutoff = clamp(F.year("event_date") - cutoff.year, -5, 1)
    policy_terms = events.filter(is_activating()).withColumn("trend", years_from_cutoff)
    # Average a policy's terms with identical features, so that fleet policies do not dominate.
    labeled = (
        policy_terms.filter(happened_before(cutoff) & (F.col("premium_amount") > 0))
        .groupBy(
            "policy_id", *RATING_FACTORS, "age_of_insured", "coverage_amount", "trend"
        )
        .agg(F.avg(F.log("premium_amount")).alias("label"))
    )
    to_score = policy_terms.filter(
        F.isnull("premium_amount") | ~happened_before(cutoff)
    )
    with scratch_scope():
        training = materialize(labeled.drop("policy_id"), "known-premiums")
        # Regularisation equals one extra observation per category, so only rare ones are shrunk.
        (reg_param,) = training.agg(
            F.try_divide(F.stddev_pop("label"), F.count("*"))
        ).first()
        if reg_param is None:
            scored = to_score.withColumn("prediction", F.lit(0.0))
        else:
            regression = LinearRegression(
                solver="l-bfgs", regParam=reg_param, standardization=False, tol=1e-5
            )
            scored = regression.fit(_with_features(training)).transform(
                _with_features(to_score)
            )
    predicted = F.exp(clamp(F.col("prediction"), -700, 700)).alias("predicted_premium")
    return scored.select(*INPUT_ORDER, "premium_amount", predicted)


def price_sensitivity(
    events: DataFrame, end_date: date, horizon_days: int = 365, increase: float = 0.1
) -> DataFrame:
    """Estimate how a price ``increase`` affects cancellation risk, per product type and brand.

    A renewal is lost if the policy's next lifecycle event is a cancellation within
    ``horizon_days``. Only renewals with a full observation window before ``end_date`` are used.
    ``effect`` is the slope of a linear probability model in the log price change, scaled to the
    increase. ``credible_effect`` shrinks it towards the pooled effect across all products, more so
    for a larger ``standard_error``, and should be preferred for small groups. Prices are not
    randomly assigned, so this measures association, not causation.

    All renewals with a current and a previous price are included. Renewals of the same policy and
    year share one unit of weight, so fleets do not dominate, and large changes are downweighted.
    """
    change, lost = F.col("change"), F.col("lost")
    weight = 1 / (1 + (change / _HALF_WEIGHT_STEP) ** 2)
    terms = {"w": 1, "x": change, "xx": change**2, "y": lost, "xy": change * lost}
    policy_years = (
        _renewal_outcomes(events, end_date, horizon_days)
        .groupBy(
            "product_type", "brand", "policy_id", F.year(utc_date("event_timestamp"))
        )
        .agg(
            F.count("*").alias("n"),
            *(F.avg(weight * v).alias(name) for name, v in terms.items())
        )
    )
    w, x = F.col("w"), F.col("x")
    mean = {name: F.sum(name) / F.sum(w) for name in terms}
    var_x = mean["xx"] - mean["x"] ** 2
    scale = math.log1p(increase) / F.when(var_x > 1e-12, var_x)
    leverage = (
        F.sum(x * x) - 2 * mean["x"] * F.sum(x * w) + mean["x"] ** 2 * F.sum(w * w)
    )
    groups = materialize(
        policy_years.groupBy("product_type", "brand").agg(
            F.sum("n").alias("renewal_count"),
            mean["y"].alias("cancellation_rate"),
            F.expm1(mean["x"]).alias("mean_price_change"),
            ((mean["xy"] - mean["x"] * mean["y"]) * scale).alias("effect"),
            # Slope variance per unit of outcome variance. Each policy-year is one observation.
            (
                F.greatest(leverage / F.sum(w) ** 2, var_x / F.sum("n")) * scale**2
            ).alias("noise"),
        ),
        "price-response",
    )
    # Laplace smoothing prevents small groups from having zero variance.
    rate = (F.col("cancellation_rate") * F.col("renewal_count") + 1) / (
        F.col("renewal_count") + 2
    )
    variance = rate * (1 - rate) * F.col("noise")
    pooled, between_variance = _pool_estimates(
        groups.filter(F.isnotnull("effect")), F.col("effect"), variance
    )
    adjustment = (
        between_variance / (between_variance + variance) * (F.col("effect") - pooled)
    )
    return groups.withColumns(
        {
            "standard_error": F.sqrt(variance),
            "credible_effect": pooled + F.zeroifnull(adjustment),
        }
    ).drop("noise")


def _with_features(policy_terms: DataFrame) -> DataFrame:
    log_coverage = clamp(F.log("coverage_amount"), 0, 25)
    derived = {
        "log_coverage": log_coverage,
        "no_coverage": log_coverage.isNull(),
        "product_no_coverage": F.to_json(
            F.struct("product_type", log_coverage.isNull())
        ),
        "product_age_band": F.to_json(
            F.struct("product_type", F.floor(2 * age_in_decades()))
        ),
    }
    hasher = FeatureHasher(
        inputCols=[*RATING_FACTORS, "trend", *derived],
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    return hasher.transform(policy_terms.withColumns(derived))


def _renewal_outcomes(
    events: DataFrame, end_date: date, horizon_days: int
) -> DataFrame:
    """Return eligible renewals with their log price ``change`` and ``lost`` indicator."""
    lifecycle = events.filter(is_lifecycle() & happened_before(end_date))
    log_price = F.when(is_activating(), F.log("premium_amount"))
    timeline = policy_timeline(lifecycle).scan(
        deduplicate_events(lifecycle),
        earlier_price=previous(log_price),
        next=following(F.struct("event_type", "event_timestamp")),
    )
    within_horizon = (
        days_between("event_timestamp", "next.event_timestamp") <= horizon_days
    )
    lost = (F.col("next.event_type").eqNullSafe(CANCELLATION) & within_horizon).cast(
        "double"
    )
    return (
        timeline.filter(
            is_event_type(RENEWAL)
            & happened_before(end_date - timedelta(days=horizon_days))
        )
        .withColumns({"change": log_price - F.col("earlier_price"), "lost": lost})
        .filter(F.isnotnull("change"))
    )


def _pool_estimates(
    groups: DataFrame, estimate: Column, variance: Column
) -> tuple[float, float]:
    """Return the precision-weighted mean and the DerSimonian-Laird between-group variance."""
    weight = 1 / variance
    count, sum_w, sum_w2, sum_wy, sum_wy2 = groups.agg(
        F.count("*"),
        F.sum(weight),
        F.sum(weight**2),
        F.sum(weight * estimate),
        F.sum(weight * estimate**2),
    ).first()
    if count < 2:
        return (sum_wy / sum_w if count else 0.0), 0.0
    excess_dispersion = sum_wy2 - sum_wy**2 / sum_w - (count - 1)
    return sum_wy / sum_w, max(excess_dispersion / (sum_w - sum_w2 / sum_w), 0.0)
