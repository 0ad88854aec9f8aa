"""Event casting and validation. Both support streaming and never shuffle or fail on bad values."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, NumericType, StructType, TimestampType

from policymart.functions.coercion import finite_or_null, parse_instant, parse_number
from policymart.functions.dates import utc_date
from policymart.functions.policy_type import split_policy_type
from policymart.model.events import EVENT_TYPES, INPUT_ORDER
from policymart.operators.frames import union_labelled, with_columns_once
from policymart.schemas import CLEAN_EVENTS, EVENT_FIELDS, TYPED_FIELDS

# Two events are duplicates if they match on these columns.
EVENT_NATURAL_KEY = ("policy_id", "customer_id", "event_type", "event_timestamp")
EVENT_DETAILS = tuple(name for name in TYPED_FIELDS if name not in EVENT_NATURAL_KEY)


@dataclass(frozen=True)
class ValidationRules:
    """Validation rules for typed events. Premium, age, region and product are never checked."""

    event_types: tuple[str, ...] = EVENT_TYPES
    # Coverage at or below this threshold indicates an integer overflow in a source system.
    coverage_overflow: float = -1_000_000_000

    def violations(self) -> dict[str, Column]:
        """Map each issue code to its condition, in reporting order. Conditions are never null."""
        event_type = F.col("event_type")
        coverage = F.col("coverage_amount")
        timestamp_is_null = F.isnull("event_timestamp")
        return {
            "missing_policy_id": _is_missing("policy_id"),
            "missing_customer_id": _is_missing("customer_id"),
            "missing_event_type": _is_missing("event_type"),
            "missing_event_timestamp": timestamp_is_null,
            "invalid_event_type": event_type.isNotNull()
            & ~event_type.isin(*self.event_types),
            "invalid_coverage_amount": coverage.isNotNull()
            & (coverage <= self.coverage_overflow),
            "invalid_event_timestamp": timestamp_is_null,
        }


DEFAULT_RULES = ValidationRules()


class ValidationSplit(NamedTuple):
    """Clean and quarantined events. Every input row is in exactly one of the two."""

    clean: DataFrame
    quarantine: DataFrame


def cast_events(raw: DataFrame) -> DataFrame:
    """Cast the event fields to their target types, with null for unparseable values.

    Fields may arrive as strings or already typed, and missing ones are treated as null. The result
    adds ``product_type``, ``brand``, ``event_date`` and an ``original`` struct of the raw field
    values. Other columns pass through.
    """
    missing = {
        name: F.lit(None).cast("string")
        for name in EVENT_FIELDS
        if name not in raw.columns
    }
    raw = raw.withColumns(missing)
    temp_cols, typed_cols = _cast_expressions(
        *(raw.schema[name].dataType for name in EVENT_FIELDS)
    )
    return (
        with_columns_once(raw.drop("product_type", "brand"), temp_cols)
        .withColumns(typed_cols)
        .select("*", "_product.*")
        .drop("_product", *temp_cols)
    )


def validate_events(
    raw: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Cast the events, then add the ``validation_issues`` array and the ``is_valid`` flag."""
    return cast_events(raw).withColumns(_validation_columns(rules))


def split_events(
    raw: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> ValidationSplit:
    """Split events into those that pass every rule and quarantined ones with their issue codes."""
    return split_validated(validate_events(raw, rules))


def split_validated(validated: DataFrame) -> ValidationSplit:
    """Split the output of `validate_events` into clean and quarantined rows."""
    return ValidationSplit(
        clean=validated.filter("is_valid").drop(
            "is_valid", "validation_issues", "original"
        ),
        quarantine=validated.filter(~F.col("is_valid")).drop("is_valid"),
    )


def format_validation_issues() -> Column:
    """Format ``validation_issues`` as a comma-separated string, for tools without array support."""
    return F.array_join("validation_issues", ",").alias("validation_issues")


def union_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Cast batches and union them by name. Columns may be missing or differ in order and type."""
    return union_labelled(
        {name: cast_events(raw) for name, raw in batches.items()}, "origin"
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first occurrence of each event in input order, and add its ``copy_count``."""
    return (
        events.groupBy(*EVENT_NATURAL_KEY)
        .agg(
            F.min(F.struct(*INPUT_ORDER, *EVENT_DETAILS)).alias("first"),
            F.count("*").alias("copy_count"),
        )
        .select("*", "first.*")
        .select(*CLEAN_EVENTS.names, "copy_count")
    )


# Cached because every job needs these expressions, and building them takes thousands of JVM calls.
@cache
def _cast_expressions(
    *field_types: DataType,
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return temporary columns for the two parsed values to validate, and all typed columns."""
    fields = {
        name: (F.col(name), data_type)
        for name, data_type in zip(EVENT_FIELDS, field_types)
    }
    text_cols = {name: _as_text(*fields[name]) for name in EVENT_FIELDS}
    temp_cols = {
        "_instant": _as_timestamp(*fields["event_timestamp"]),
        "_coverage": _as_number(*fields["coverage_amount"]),
    }
    return temp_cols, {
        **text_cols,
        "event_timestamp": F.col("_instant"),
        "coverage_amount": F.col("_coverage"),
        "premium_amount": _as_number(*fields["premium_amount"]),
        "age_of_insured": _as_number(*fields["age_of_insured"]),
        "event_date": utc_date("_instant"),
        "original": F.struct(*(text_cols[name].alias(name) for name in EVENT_FIELDS)),
        "_product": split_policy_type(*fields["policy_type"]),
    }


@cache
def _validation_columns(rules: ValidationRules) -> dict[str, Column]:
    violations = rules.violations()
    codes = F.array(
        *(F.when(failed, code).otherwise("") for code, failed in violations.items())
    )
    return {
        "validation_issues": F.array_remove(codes, ""),
        "is_valid": ~reduce(operator.or_, violations.values()),
    }


def _is_missing(name: str) -> Column:
    return F.isnull(name) | (F.col(name) == "")


def _as_timestamp(value: Column, data_type: DataType) -> Column:
    return (
        value
        if isinstance(data_type, TimestampType)
        else parse_instant(value.cast("string"))
    )


def _as_number(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NumericType):
        return finite_or_null(value)
    return parse_number(value.cast("string"))


def _as_text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StructType, MapType)):
        return F.to_json(value)
    if isinstance(data_type, TimestampType):
        return F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return value.cast("string")
