"""Schemas for the input data and the stored tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Fields of a policy event as sent by the source systems.
EVENT_FIELDS = (
    "policy_id",
    "customer_id",
    "event_type",
    "event_timestamp",
    "policy_type",
    "premium_amount",
    "coverage_amount",
    "age_of_insured",
    "region",
)
NUMERIC_FIELDS = ("premium_amount", "coverage_amount", "age_of_insured")

_LINEAGE = {"source_file": TEXT, "source_pos": LONG}
_TEXT_FIELDS = dict.fromkeys(EVENT_FIELDS, TEXT)
_TYPED_FIELDS = {
    "policy_id": TEXT,
    "customer_id": TEXT,
    "event_type": TEXT,
    "event_timestamp": TIMESTAMP,
    "product_type": TEXT,
    "brand": TEXT,
    "region": TEXT,
    **dict.fromkeys(NUMERIC_FIELDS, DOUBLE),
}

# Event fields after type conversion, with policy_type split into product_type and brand.
TYPED_FIELDS = tuple(_TYPED_FIELDS)

EVENT_RECORD = schema(**_TEXT_FIELDS)
RAW_EVENTS = schema(**_LINEAGE, landed_at=TIMESTAMP, **_TEXT_FIELDS)
CLEAN_EVENTS = schema(**_LINEAGE, **_TYPED_FIELDS)
LANDING_LINES = schema(file_path=TEXT, byte_offset=LONG, line_text=TEXT)
EVENT_FIXES = schema(
    fix_id=LONG, **_LINEAGE, field_name=TEXT, new_value=TEXT, fixed_at=TIMESTAMP
)

FACT = "fact_policy_events"
STATUS_MART = "mart_policy_status"
RENEWALS_MART = "mart_renewals_daily"
QUARANTINE = "quarantined_events"
CLEAN = "clean_events"

DIMENSION_TABLES = ("dim_customer", "dim_product", "dim_region", "dim_policy")
MART_TABLES = (STATUS_MART, RENEWALS_MART)
MODEL_TABLES = (*DIMENSION_TABLES, FACT, *MART_TABLES)

TABLE_SCHEMAS = {
    "dim_customer": schema(customer_id=TEXT, customer_sk=LONG),
    "dim_product": schema(product_type=TEXT, brand=TEXT, product_sk=LONG),
    "dim_region": schema(region=TEXT, region_sk=LONG),
    "dim_policy": schema(
        policy_id=TEXT,
        customer_id=TEXT,
        product_type=TEXT,
        brand=TEXT,
        region=TEXT,
        policy_sk=LONG,
    ),
    FACT: schema(
        event_sk=LONG,
        policy_sk=LONG,
        customer_sk=LONG,
        product_sk=LONG,
        region_sk=LONG,
        policy_id=TEXT,
        customer_id=TEXT,
        event_type=TEXT,
        event_timestamp=TIMESTAMP,
        event_date=DATE,
        product_type=TEXT,
        brand=TEXT,
        region=TEXT,
        premium_amount=DOUBLE,
        coverage_amount=DOUBLE,
        age_of_insured=DOUBLE,
        source_file=TEXT,
    ),
    STATUS_MART: schema(
        policy_sk=LONG,
        policy_id=TEXT,
        customer_sk=LONG,
        status=TEXT,
        last_event_at=TIMESTAMP,
        last_event_type=TEXT,
    ),
    RENEWALS_MART: schema(
        event_date=DATE, product_type=TEXT, renewal_count=LONG, median_premium=DOUBLE
    ),
    QUARANTINE: schema(
        **_LINEAGE,
        **_TYPED_FIELDS,
        policy_type=TEXT,
        validation_issues=ArrayType(TEXT),
        original=EVENT_RECORD,
        raw_line=TEXT,
    ),
    CLEAN: CLEAN_EVENTS,
}
