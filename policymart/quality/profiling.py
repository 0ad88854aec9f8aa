"""Data profiling for the raw feed: field statistics, JSON schemas and hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.functions.coercion import parse_instant, parse_number
from policymart.functions.json_text import bind, normalize_json_values, value_kinds
from policymart.functions.policy_type import parse_policy_type
from policymart.operators.frames import with_columns_once
from policymart.schemas import EVENT_FIELDS, NUMERIC_FIELDS
from policymart.sources import json_lines

# Pre-aggregate sketches into this many groups so that no single task merges every partition's.
_SKETCH_GROUPS = 1024


def profile_fields(raw: DataFrame) -> DataFrame:
    """Profile each event field: missing values, cardinality, top value and parse failures.

    Values are aggregated first, so each distinct string is parsed only once.
    """
    value, row_count = F.col("value"), F.col("count")
    parse_failed = (value != "") & _is_unparseable(F.col("field_name"), value)
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-row_count).alias("minus_rows"), value))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    # Add a zero-count row per field so that every field is profiled, even if the input is empty.
    placeholder_rows = raw.sparkSession.range(1).select(
        F.explode(F.lit(list(EVENT_FIELDS))).alias("field_name"),
        F.lit(0).alias("count"),
    )
    return (
        raw.unpivot([], list(EVENT_FIELDS), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            count_where(value.isNull()).alias("null_count"),
            count_where(value == "").alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).cast("long").alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["minus_rows"]).alias("top_count"),
            count_where(parse_failed).alias("lost_count"),
        )
    )


def record_layouts(lines: DataFrame) -> DataFrame:
    """Count records by source file, top-level JSON key and value type.

    Missing event fields are counted under the type ``absent``. Lines that differ only in their
    values are aggregated first to reduce the number of lines parsed.
    """
    normalized_line = normalize_json_values(F.col("line_text")).alias("line_text")
    layout_counts = lines.groupBy("source_file", normalized_line).count()
    records = json_lines.records(layout_counts)
    present_fields = F.col("present")
    missing_fields = F.transform(
        F.array_except(F.lit(list(EVENT_FIELDS)), present_fields["key"]),
        lambda key: F.struct(key.alias("key"), F.lit("absent").alias("kind")),
    )
    return (
        with_columns_once(records, {"present": value_kinds(F.col("raw_line"))})
        .select(
            "*",
            F.inline(F.concat(present_fields, missing_fields)).alias(
                "json_key", "value_kind"
            ),
        )
        .groupBy("source_file", "json_key", "value_kind")
        .agg(F.sum("count").alias("record_count"))
        .withColumn("expected", F.col("json_key").isin(*EVENT_FIELDS))
    )


def find_frequent_values(
    raw: DataFrame,
    fields: Sequence[str] = ("customer_id", "policy_id"),
    min_share: float = 0.002,
) -> DataFrame:
    """Return every value found in at least ``min_share`` of all rows, with its approximate count.

    Frequent-items sketches are built in one scan, so the long tail of IDs is never shuffled. The
    error is below ``min_share / 4``, and no value with a share below ``min_share / 2`` is reported.
    """
    max_items_tracked = math.ceil(16 / min_share)
    k = math.ceil(2 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
        "sketch"
    )
    top_k = F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {k})").alias(
        "top"
    )
    total_rows = raw.agg(F.count("*")).scalar()
    return (
        raw.unpivot([], list(fields), "field_name", "value")
        .filter(F.isnotnull("value"))
        .groupBy("field_name", (F.spark_partition_id() % _SKETCH_GROUPS).alias("group"))
        .agg(sketch)
        .groupBy("field_name")
        .agg(top_k)
        .select("field_name", F.inline("top").alias("field_value", "approx_count"))
        .filter(F.col("approx_count") >= total_rows * min_share * 0.75)
    )


def _is_unparseable(field: Column, value: Column) -> Column:
    is_empty_policy_type = bind(
        parse_policy_type(value),
        lambda p: p["product_type"].isNull() & p["brand"].isNull(),
    )
    return (
        F.when(field == "event_timestamp", parse_instant(value).isNull())
        .when(field.isin(*NUMERIC_FIELDS), parse_number(value).isNull())
        .when(field == "policy_type", is_empty_policy_type)
        .otherwise(False)
    )
