"""Integrity and plausibility checks on warehouse tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.model.events import RENEWAL, has_plausible_age, is_event_type
from policymart.model.marts import DAILY_GROUP_KEYS
from policymart.model.star import DIMENSIONS
from policymart.operators.bitmaps import (
    build_bitmap,
    mark_present,
    find_duplicate_candidates,
)
from policymart.operators.frames import union_all
from policymart.operators.joins import lookup, null_safe_join
from policymart.schemas import FACT, RENEWALS_MART, STATUS_MART
from policymart.scratch import materialize
from policymart.sources.warehouse import Warehouse

# If one of these fails, the load is broken. The other checks measure source data quality.
STRUCTURAL_CHECKS = ("event_key_unique", "foreign_keys_exist", "daily_counts_match")

_ROW_ID = ("event_sk",)


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return the checked and failed row counts per check. All checks run even if some fail."""
    fact = warehouse.read(FACT)
    results = [
        _check_event_keys(fact),
        _check_dimension_keys(fact, warehouse),
        _check_policy_customers(fact, warehouse),
        _check_event_values(fact),
        _check_status_mart(warehouse),
        _check_renewals_mart(fact, warehouse),
    ]
    return union_all(results).withColumn("passed", F.col("failed_count") == 0)


def _check_event_keys(fact: DataFrame) -> DataFrame:
    """Check key uniqueness, counting duplicate candidates per key and the rest as one group."""
    flagged = mark_present(
        fact,
        "event_sk",
        find_duplicate_candidates(fact, "event_sk"),
        "crowded",
        _ROW_ID,
    )
    is_candidate = F.col("crowded") | F.isnull("event_sk")
    row_count = F.col("count")
    key_counts = flagged.groupBy(
        is_candidate.alias("suspect"), F.when(is_candidate, F.col("event_sk"))
    ).count()
    return _count_failures(
        key_counts,
        {"event_key_unique": F.col("suspect") & (row_count > 1)},
        weight=row_count,
    )


def _check_dimension_keys(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    has_orphan_key = F.lit(False)
    for name, dimension in DIMENSIONS.items():
        key = dimension.surrogate_key
        fact = mark_present(
            fact, key, build_bitmap(warehouse.read(name), key), name, _ROW_ID
        )
        has_orphan_key |= F.isnotnull(key) & ~F.col(name)
    return _count_failures(fact, {"foreign_keys_exist": has_orphan_key})


def _check_policy_customers(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    # Deduplicate on the join key so that duplicate dimension keys cannot fan out fact rows.
    policies = warehouse.read("dim_policy").groupBy("policy_sk")
    policyholders = materialize(
        policies.agg(F.min("customer_id").alias("holder")), "policy-holders"
    )
    joined = lookup(fact, policyholders, ["policy_sk"], row_id=_ROW_ID)
    return _count_failures(
        joined, {"customer_matches_policy": F.col("customer_id") != F.col("holder")}
    )


def _check_event_values(fact: DataFrame) -> DataFrame:
    failure_conditions = {
        "product_known": F.isnull("product_type") | F.isnull("brand"),
        "region_known": F.isnull("region") | (F.col("region") == ""),
        "amounts_not_negative": F.least("premium_amount", "coverage_amount") < 0,
        "age_plausible": ~has_plausible_age(),
        "renewal_priced": is_event_type(RENEWAL) & F.isnull("premium_amount"),
    }
    return _count_failures(fact, failure_conditions)


def _check_status_mart(warehouse: Warehouse) -> DataFrame:
    status_bitmap = build_bitmap(warehouse.read(STATUS_MART), "policy_sk")
    policies = warehouse.read("dim_policy").select("policy_sk")
    flagged = mark_present(policies, "policy_sk", status_bitmap, "has_status")
    return _count_failures(flagged, {"policy_has_status": ~F.col("has_status")})


def _check_renewals_mart(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    expected_counts = (
        fact.filter(is_event_type(RENEWAL)).groupBy(*DAILY_GROUP_KEYS).count()
    )
    joined = null_safe_join(
        warehouse.read(RENEWALS_MART), expected_counts, DAILY_GROUP_KEYS, "left"
    )
    return _count_failures(
        joined,
        {"daily_counts_match": ~F.col("renewal_count").eqNullSafe(F.col("count"))},
    )


def _count_failures(
    df: DataFrame,
    failure_conditions: Mapping[str, Column],
    weight: Column | None = None,
) -> DataFrame:
    """Evaluate several checks in a single pass, counting each row ``weight`` times."""
    weight = F.lit(1) if weight is None else weight
    results = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.zeroifnull(F.sum(weight)).alias("checked_count"),
            F.zeroifnull(F.sum(F.when(condition, weight))).alias("failed_count"),
        )
        for name, condition in failure_conditions.items()
    )
    return df.agg(F.array(*results).alias("outcomes")).select(F.inline("outcomes"))
