"""Queries for the model and its intermediate steps, run on a data directory's staged tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policymart.functions.dates import in_year
from policymart.functions.policy_type import is_strict_json
from policymart.model import build, cleaning, marts, reports, star
from policymart.model.events import (
    EVENT_ORDER,
    INPUT_ORDER,
    POLICY_ATTRIBUTES,
    RENEWAL,
    get_latest_lifecycle_events,
    is_lifecycle,
    is_event_type,
    status_after,
)
from policymart.model.history import build_policy_versions
from policymart.operators.frames import count_rows, union_labelled
from policymart.operators.numbering import nulls_last, number_rows
from policymart.schemas import (
    CLEAN_EVENTS,
    FACT,
    NUMERIC_FIELDS,
    STATUS_MART,
    TABLE_SCHEMAS,
    TYPED_FIELDS,
)
from policymart.scratch import materialize
from policymart.session import run_concurrently
from policymart.sources import tables


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean events from the staged extract, with all columns used by downstream jobs."""
    return cleaning.split_events(tables.raw_events(spark, data_dir)).clean


# Type casting


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamp strings into a UTC timestamp and date; unparseable values become null."""
    return _load_typed_events(spark, data_dir).select(
        *INPUT_ORDER, "event_timestamp", "event_date"
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast premium, coverage and age to numeric types; unparseable values become null."""
    return _load_typed_events(spark, data_dir).select(*INPUT_ORDER, *NUMERIC_FIELDS)


def parse_policy_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product type and brand from each row's ``policy_type`` dictionary string."""
    return _load_typed_events(spark, data_dir).select(
        *INPUT_ORDER, "product_type", "brand"
    )


def parse_policy_type_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``policy_type`` values in strict JSON and other formats, per product type and brand."""
    is_json = is_strict_json(F.col("policy_type"))
    return (
        _load_typed_events(spark, data_dir)
        .groupBy("product_type", "brand")
        .agg(
            F.count_if(is_json).alias("json_count"),
            F.count_if(~is_json).alias("other_count"),
        )
    )


def parse_policy_type_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product type and brand from events whose ``policy_type`` is already a struct."""
    typed = cleaning.cast_events(tables.typed_events(spark, data_dir))
    return typed.select("policy_id", "event_timestamp", "product_type", "brand")


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three event tables into one typed table, tagging each row with its ``origin``."""
    batches = {
        "raw_events": tables.raw_events(spark, data_dir),
        "raw_events_next": tables.next_delivery(spark, data_dir),
        "typed_events": tables.typed_events(spark, data_dir),
    }
    combined = cleaning.union_batches(batches)
    return combined.select("origin", *INPUT_ORDER, *TYPED_FIELDS, "sales_channel")


# Validation


def validation_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row with all the validation rules it fails."""
    return _load_checked_events(spark, data_dir).select(
        *INPUT_ORDER, cleaning.format_validation_issues(), "is_valid"
    )


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing required field in each input row."""
    return _filter_by_issue(
        spark, data_dir, *(f"missing_{name}" for name in cleaning.EVENT_NATURAL_KEY)
    )


def validate_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose event type is not one of the four allowed values."""
    return _filter_by_issue(spark, data_dir, "invalid_event_type")


def validate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose coverage amount is an overflow value."""
    return _filter_by_issue(spark, data_dir, "invalid_coverage_amount")


def validate_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows without a parseable timestamp."""
    return _filter_by_issue(spark, data_dir, "invalid_event_timestamp")


def split_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row with its ``destination``: clean or quarantine."""
    splits = cleaning.split_events(tables.raw_events(spark, data_dir))._asdict()
    return union_labelled(splits, "destination").select(*INPUT_ORDER, "destination")


def run_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, clean and quarantined row counts that a load would produce."""
    return _load_checked_events(spark, data_dir).agg(
        F.count("*").alias("raw_row_count"),
        F.count_if("is_valid").alias("clean_row_count"),
        F.count_if(~F.col("is_valid")).alias("quarantine_row_count"),
    )


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows that pass validation, with their lineage columns."""
    return staged_events(spark, data_dir).select(*CLEAN_EVENTS.names)


def validate_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate already-typed events against the same rules as raw events."""
    validated = cleaning.validate_events(tables.typed_events(spark, data_dir))
    return validated.select(
        *TYPED_FIELDS, cleaning.format_validation_issues(), "is_valid"
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clean events that were delivered more than once."""
    return cleaning.deduplicate_events(staged_events(spark, data_dir))


# Filters and projections on clean events


def filter_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that affect policy status (all types except claims)."""
    return clean_events(spark, data_dir).filter(is_lifecycle())


def filter_renewals_by_product(
    spark: SparkSession, data_dir: str, product_type: str = reports.REPORT_PRODUCT_TYPE
) -> DataFrame:
    """Return the renewals that exactly match ``product_type``."""
    matches_product = F.col("product_type").eqNullSafe(product_type)
    return clean_events(spark, data_dir).filter(
        is_event_type(RENEWAL) & matches_product
    )


def filter_time_range(
    spark: SparkSession, data_dir: str, year: int = reports.REPORT_YEAR
) -> DataFrame:
    """Return the events in the given year (UTC)."""
    events = staged_events(spark, data_dir).filter(in_year("event_date", year))
    return events.select(*CLEAN_EVENTS.names)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project clean events to the fact table's column order, excluding surrogate keys."""
    non_sk_columns = [
        name for name in TABLE_SCHEMAS[FACT].names if not name.endswith("_sk")
    ]
    return staged_events(spark, data_dir).select(*non_sk_columns)


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date of each clean event."""
    return staged_events(spark, data_dir).select(*INPUT_ORDER, "event_date")


def status_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each lifecycle event with the resulting policy status."""
    status = status_after("event_type").alias("status")
    return filter_lifecycle(spark, data_dir).select(
        *INPUT_ORDER, "policy_id", "event_type", status
    )


def unknown_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per product type and add the display label used in reports."""
    return (
        staged_events(spark, data_dir)
        .groupBy("product_type")
        .agg(
            reports.product_label().alias("policy_type"),
            F.count("*").alias("event_count"),
        )
    )


def latest_per_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record of the latest lifecycle event for each policy."""
    detail_columns = ["customer_id", *cleaning.EVENT_DETAILS]
    return get_latest_lifecycle_events(
        staged_events(spark, data_dir), detail_columns
    ).select(*CLEAN_EVENTS.names)


# Dimensions


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension."""
    return star.DIMENSIONS["dim_customer"].build(staged_events(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from type and brand pairs, including pairs with nulls."""
    return star.DIMENSIONS["dim_product"].build(staged_events(spark, data_dir))


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension."""
    return star.DIMENSIONS["dim_region"].build(staged_events(spark, data_dir))


def dim_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the policy dimension with each policy's first non-null customer, product and region."""
    return star.DIMENSIONS["dim_policy"].build(staged_events(spark, data_dir))


def dim_policy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 policy dimension, tracking customer, product and region changes."""
    return build_policy_versions(staged_events(spark, data_dir))


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four dimensions and union them, retaining each dimension's columns."""
    return union_labelled(
        build.build_dimensions(_load_dimension_columns(spark, data_dir)), "dimension"
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the natural and surrogate keys of all dimension members."""
    return star.list_dimension_keys(
        build.build_keys(_load_dimension_columns(spark, data_dir)), "surrogate_key"
    )


def surrogate_key_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map old to new surrogate keys for a full rebuild that includes the next delivery."""
    history = tables.raw_events(spark, data_dir)
    delivery = tables.next_delivery(spark, data_dir)
    return build.rebuild_crosswalk(history, delivery)


# Fact table


def event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean event a sequential ``event_sk`` in input order."""
    return star.assign_event_keys(staged_events(spark, data_dir).select(*INPUT_ORDER))


def join_policy_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the policy surrogate key for each clean event."""
    return _join_dimension_key(spark, data_dir, "dim_policy")


def join_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer surrogate key using each clean event's own ``customer_id``."""
    return _join_dimension_key(spark, data_dir, "dim_customer")


def join_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the product surrogate key for each clean event; unknown products also have a key."""
    return _join_dimension_key(spark, data_dir, "dim_product")


def join_region_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the region surrogate key for each clean event; null if the region is missing."""
    return _join_dimension_key(spark, data_dir, "dim_region")


def fact_policy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event fact table with its surrogate key and all four dimension keys."""
    events = materialize(
        build.select_model_columns(staged_events(spark, data_dir)), "clean-events"
    )
    tasks = {
        "numbering": partial(star.event_numbering, events),
        "dimensions": partial(build.build_keys, events),
    }
    return star.build_fact(events, **run_concurrently(spark, tasks)).drop("source_pos")


def sort_events_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean event a ``row_no`` in timestamp order."""
    columns = ["policy_id", "event_type", "event_timestamp"]
    keyed = star.assign_event_keys(
        staged_events(spark, data_dir).select(*INPUT_ORDER, *columns)
    )
    events = materialize(keyed.select("event_sk", *columns), "numbered-events")
    numbered = number_rows(
        events, ["event_timestamp", "event_sk"], "row_no", row_id=["event_sk"]
    )
    return numbered.select("row_no", *events.columns)


# Marts and reports


def mart_policy_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each policy's current status from its latest purchase, renewal or cancellation."""
    # One row per policy and customer is enough to derive the status and both dimension keys.
    latest = F.max(F.when(is_lifecycle(), F.struct(*EVENT_ORDER, "event_type"))).alias(
        "last"
    )
    aggregated = (
        staged_events(spark, data_dir).groupBy("policy_id", "customer_id").agg(latest)
    )
    events = materialize(
        aggregated.select("policy_id", "customer_id", "last.*"), "holdings"
    )
    keys = build.build_keys(events, ["dim_policy", "dim_customer"])
    status = star.attach_keys(marts.policy_status(events), keys)
    return status.select(*TABLE_SCHEMAS[STATUS_MART].names)


def mart_renewals_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renewal count and exact median premium per day and product type."""
    return marts.renewals_daily(staged_events(spark, data_dir))


def sort_nulls_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the daily renewal mart's rows by date and product type, with nulls last."""
    mart = materialize(mart_renewals_daily(spark, data_dir), "renewals-daily")
    return number_rows(mart, nulls_last("event_date", "product_type"), "row_no")


def build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole model without a warehouse and count the rows of its nine tables."""
    return count_rows(build.build_model(tables.raw_events(spark, data_dir)))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who currently hold an active policy."""
    return reports.active_customers(staged_events(spark, data_dir))


def renewals_2024_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 2024 renewals per product type, ordered by count descending."""
    return reports.renewals_by_type(staged_events(spark, data_dir), year=2024)


def median_auto_renewal_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily median premium of auto renewals."""
    return reports.median_renewal_by_day(
        staged_events(spark, data_dir), product_type="auto"
    )


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three standard reports from events and union them with per-report row numbers."""
    queries = (active_customers, renewals_2024_by_type, median_auto_renewal_by_day)
    return reports.union_reports(
        {query.__name__: query(spark, data_dir) for query in queries}
    )


def _load_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_events(tables.raw_events(spark, data_dir))


def _load_checked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validate_events(tables.raw_events(spark, data_dir))


def _filter_by_issue(spark: SparkSession, data_dir: str, *codes: str) -> DataFrame:
    issue = F.explode("validation_issues").alias("issue")
    return (
        _load_checked_events(spark, data_dir)
        .select(*INPUT_ORDER, issue)
        .filter(F.col("issue").isin(*codes))
    )


def _load_dimension_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the source columns of all four dimensions so they are parsed only once."""
    df = staged_events(spark, data_dir).select(
        *INPUT_ORDER, "policy_id", *POLICY_ATTRIBUTES
    )
    return materialize(df, "member-values")


def _join_dimension_key(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    events = staged_events(spark, data_dir).select(
        *INPUT_ORDER, *star.DIMENSIONS[name].natural_key
    )
    return star.attach_keys(events, build.build_keys(events, [name]))
