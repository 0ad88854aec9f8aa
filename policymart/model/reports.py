"""The three standard analyst reports.

1. How many customers hold an active policy?
2. How do a year's renewals break down by product type?
3. What is the daily median renewal premium for a product type?

Each can be computed directly from clean events, or with SQL against a published warehouse.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policymart.functions.dates import in_year
from policymart.model.events import RENEWAL, is_event_type
from policymart.model.marts import policy_status, renewals_daily
from policymart.operators.frames import union_labelled
from policymart.operators.numbering import number_rows
from policymart.scratch import materialize

REPORT_YEAR = 2024
REPORT_PRODUCT_TYPE = "auto"
UNKNOWN_LABEL = "unknown"

_ACTIVE_CUSTOMERS_SQL = """
    SELECT count(DISTINCT customer_sk) AS active_customer_count
    FROM mart_policy_status
    WHERE status = 'active'
"""
# The daily mart already counts renewals, so yearly totals avoid a scan of the fact table.
_RENEWALS_BY_TYPE_SQL = """
    SELECT coalesce(product_type, :unknown) AS policy_type, sum(renewal_count) AS renewal_count
    FROM mart_renewals_daily
    WHERE event_date BETWEEN make_date(:year, 1, 1) AND make_date(:year, 12, 31)
    GROUP BY product_type
"""
_MEDIAN_RENEWAL_BY_DAY_SQL = """
    SELECT * EXCEPT (product_type) FROM mart_renewals_daily WHERE product_type = :product_type
"""


def active_customers(events: DataFrame) -> DataFrame:
    """Return a single row with the count of distinct customers who hold an active policy."""
    active_policies = policy_status(events).filter(F.col("status") == "active")
    return active_policies.agg(
        F.count_distinct("customer_id").alias("active_customer_count")
    )


def renewals_by_type(events: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Count renewals per product type in ``year``, ordered by count descending.

    Renewals with a null product type are labelled ``unknown``, but are counted separately from a
    product type literally named ``unknown``.
    """
    counts = (
        events.filter(is_event_type(RENEWAL) & in_year("event_date", year))
        .groupBy("product_type")
        .agg(F.count("*").alias("renewal_count"))
    )
    return _number_by_count_desc(
        counts.select(product_label().alias("policy_type"), "renewal_count")
    )


def median_renewal_by_day(
    events: DataFrame, product_type: str = REPORT_PRODUCT_TYPE
) -> DataFrame:
    """Compute the daily renewal count and median premium for a product type, ordered by date."""
    product_events = events.filter(F.col("product_type").eqNullSafe(product_type))
    return _number_by_date(renewals_daily(product_events, by=["event_date"]))


def product_label() -> Column:
    """Return the product type's display label, with nulls shown as ``unknown``."""
    return F.coalesce("product_type", F.lit(UNKNOWN_LABEL))


def query_reports(
    spark: SparkSession,
    year: int = REPORT_YEAR,
    product_type: str = REPORT_PRODUCT_TYPE,
) -> dict[str, DataFrame]:
    """Query the warehouse tables published in this session and return the three reports by name."""
    parameters = {"year": year, "product_type": product_type, "unknown": UNKNOWN_LABEL}
    return {
        "active_customers": spark.sql(_ACTIVE_CUSTOMERS_SQL),
        f"renewals_{year}_by_type": _number_by_count_desc(
            spark.sql(_RENEWALS_BY_TYPE_SQL, parameters)
        ),
        f"median_{product_type}_renewal_by_day": _number_by_date(
            spark.sql(_MEDIAN_RENEWAL_BY_DAY_SQL, parameters)
        ),
    }


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports, renaming each report's count column to ``total``."""
    renames = {"active_customer_count": "total", "renewal_count": "total"}
    renamed = {
        name: report.withColumnsRenamed(renames) for name, report in reports.items()
    }
    return union_labelled(renamed, "report").select(
        "report",
        F.coalesce("row_no", F.lit(1)).alias("row_no"),
        "policy_type",
        "event_date",
        "total",
        "median_premium",
    )


def _number_by_count_desc(report: DataFrame) -> DataFrame:
    """Number rows by count descending, distributed because free-text product types are unbounded."""
    order_by = [-F.col("renewal_count"), "policy_type"]
    numbered = number_rows(materialize(report, "renewals-by-type"), order_by, "row_no")
    return numbered.select("row_no", *report.columns).orderBy("row_no")


def _number_by_date(report: DataFrame) -> DataFrame:
    """Number rows by date. With only one row per day, a single-partition window is safe."""
    row_no = F.row_number().over(Window.orderBy("event_date")).cast("long")
    return report.select(row_no.alias("row_no"), "*").orderBy("row_no")
