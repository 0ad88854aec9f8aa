"""Queries that run the models on the staged tables in a data directory.

The default cutoffs hold out later data for evaluating the predictions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policymart.analytics.queries import VALUATION_DATE, YEAR_END
from policymart.learning import policy_risk, premiums
from policymart.learning.claim_scores import score_claims
from policymart.learning.forecast import forecast_renewals
from policymart.learning.segments import segment_customers
from policymart.model.queries import staged_events

YEAR_BEFORE_VALUATION = VALUATION_DATE.replace(year=VALUATION_DATE.year - 1)


def premium_imputation_model(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Predict premiums to impute missing values and validate those on or after ``cutoff``."""
    return premiums.impute_premiums(staged_events(spark, data_dir), cutoff)


def renewal_price_sensitivity(
    spark: SparkSession, data_dir: str, end_date: date = VALUATION_DATE
) -> DataFrame:
    """Estimate how a 10% price increase at renewal affects cancellation risk, per product."""
    return premiums.price_sensitivity(staged_events(spark, data_dir), end_date)


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_BEFORE_VALUATION
) -> DataFrame:
    """Predict each active policy's cancellation probability for the year starting at ``cutoff``."""
    return policy_risk.cancellation_risk(staged_events(spark, data_dir), cutoff)


def claim_frequency_model(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_BEFORE_VALUATION
) -> DataFrame:
    """Predict each active policy's claim count for the year starting at ``cutoff``."""
    return policy_risk.expected_claims(staged_events(spark, data_dir), cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six segments by policy count, claims, cancellations and premium."""
    return segment_customers(staged_events(spark, data_dir))


def renewal_volume_forecast(
    spark: SparkSession, data_dir: str, start_date: date = YEAR_END, days: int = 90
) -> DataFrame:
    """Forecast daily renewal counts per product type for ``days`` days from ``start_date``."""
    return forecast_renewals(staged_events(spark, data_dir), start_date, days)


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank claims by anomaly score relative to their policy, customer and product."""
    return score_claims(staged_events(spark, data_dir))
