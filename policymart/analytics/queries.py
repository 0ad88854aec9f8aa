"""Standard analytics queries over the staged tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policymart import storage
from policymart.analytics import claims, estimates, lifecycle, portfolio, pricing
from policymart.model.events import INPUT_ORDER
from policymart.model.queries import staged_events
from policymart.model.reports import REPORT_YEAR
from policymart.scratch import new_folder

# Exclusive end of the reporting year, and the date up to which the staged extract is complete.
YEAR_END = date(REPORT_YEAR + 1, 1, 1)
VALUATION_DATE = date(2025, 7, 1)


def policy_status_as_of(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return each policy's status at a past date, as known now and as known then."""
    return lifecycle.status_as_of(staged_events(spark, data_dir), as_of)


def policy_active_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each policy was active."""
    return lifecycle.build_active_periods(staged_events(spark, data_dir))


def renewals_due(
    spark: SparkSession, data_dir: str, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Return active policies with an upcoming or overdue renewal."""
    return lifecycle.renewals_due(staged_events(spark, data_dir), as_of)


def policy_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each purchased policy back to the root of its replacement chain."""
    return lifecycle.build_replacement_chains(staged_events(spark, data_dir))


def active_policies_daily(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count active policies per product type at the end of each day of ``year``."""
    return portfolio.active_policies_daily(staged_events(spark, data_dir), year)


def active_customers_monthly(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count customers with an active policy at each month end, plus gains and losses."""
    return portfolio.active_customers_monthly(staged_events(spark, data_dir), year)


def portfolio_movement_monthly(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return monthly opening, new, reactivated, cancelled and closing policy counts."""
    return portfolio.movement_monthly(staged_events(spark, data_dir), year)


def cohort_retention(
    spark: SparkSession, data_dir: str, until: date = VALUATION_DATE
) -> DataFrame:
    """Compute month-end policy retention, with cohorts defined by month of first purchase."""
    return portfolio.cohort_retention(staged_events(spark, data_dir), until)


def policy_survival_curve(
    spark: SparkSession, data_dir: str, until: date = VALUATION_DATE
) -> DataFrame:
    """Estimate the survival curve for time to first cancellation, per product type."""
    return portfolio.survival_curve(staged_events(spark, data_dir), until)


def claims_with_policy_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with its policy's status at claim time, to identify uncovered claims."""
    return claims.claims_with_status(staged_events(spark, data_dir))


def claim_frequency_by_segment(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute claims per policy-year of exposure by product type and region."""
    return claims.claim_frequency_by_segment(staged_events(spark, data_dir), year)


def unreported_claims(
    spark: SparkSession, data_dir: str, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Estimate incurred but not reported (IBNR) claims per month."""
    return claims.unreported_claims(staged_events(spark, data_dir), as_of)


def premium_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate written premium for every grouping set of year, product type, brand and region."""
    return pricing.premium_cube(staged_events(spark, data_dir))


def renewal_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each renewal's premium with the policy's previous premium."""
    return pricing.price_changes(staged_events(spark, data_dir)).select(
        *INPUT_ORDER,
        "policy_id",
        F.col("event_timestamp").alias("renewed_at"),
        "premium_amount",
        "previous_at",
        "previous_premium",
        "price_ratio",
    )


def renewals_rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact trailing 28-day median renewal premium per product type."""
    return pricing.rolling_renewal_median(staged_events(spark, data_dir))


def renewals_year_over_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare monthly renewal counts and median premiums with those of the prior year."""
    return pricing.renewals_year_over_year(staged_events(spark, data_dir), year)


def premium_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return premiums that pass validation but are outliers for their product type."""
    return pricing.premium_outliers(staged_events(spark, data_dir))


def earned_premium_monthly(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute earned premium per month and product type, prorated by days of coverage."""
    return pricing.earned_premium_monthly(staged_events(spark, data_dir), year)


def premium_rating_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiplicative tariff by product, brand and region and compare with actual premiums."""
    return pricing.fit_tariff(staged_events(spark, data_dir))


def approx_customer_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct customers per month, year and all time."""
    path = storage.join_path(
        output_dir or new_folder(spark, "sketches"), "customer_sketches.parquet"
    )
    sketches = estimates.store_customer_sketches(staged_events(spark, data_dir), path)
    return estimates.estimate_customer_counts(sketches)


def approx_renewal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of renewal premiums."""
    return estimates.estimate_renewal_quantiles(staged_events(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, seed: str = "audit") -> DataFrame:
    """Draw a stratified 1% event sample that an external auditor can reproduce from the seed."""
    return estimates.audit_sample(staged_events(spark, data_dir), seed)
