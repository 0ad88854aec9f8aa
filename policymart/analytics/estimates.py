"""Approximate analytics: mergeable sketches, approximate quantiles and reproducible sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymart import storage
from policymart.model.events import INPUT_ORDER, RENEWAL, is_event_type
from policymart.operators.sampling import stratified_sample_by_hash
from policymart.scratch import materialize

# 2**14 registers take at most about 8 kB per sketch and give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def store_customer_sketches(events: DataFrame, path: str) -> DataFrame:
    """Write a HyperLogLog customer sketch per month and product type. ``path`` must not exist."""
    sketches = events.groupBy(
        F.trunc("event_date", "month").alias("month"), "product_type"
    ).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
    )
    storage.write_table(sketches, path, mode="errorifexists")
    return storage.read_table(events.sparkSession, path, sketches.schema)


def estimate_customer_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per product type at monthly, yearly and all-time grain."""
    periods = F.create_map(
        *(F.lit("month"), F.col("month")),
        *(F.lit("year"), F.trunc("month", "year")),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "product_type")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def estimate_renewal_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of renewal premiums per year and product type."""
    estimates = F.percentile_approx(
        "premium_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        events.filter(is_event_type(RENEWAL))
        .groupBy(F.year("event_date").alias("event_year"), "product_type")
        .agg(
            F.count("premium_amount").alias("premium_count"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
        .filter(F.col("premium_count") > 0)
    )


def audit_sample(events: DataFrame, seed: str, one_in: int = 100) -> DataFrame:
    """Draw a sample stratified by event and product type that auditors can reproduce from the seed.

    Events are ranked by the SHA-256 of ``seed:source_file:source_pos``, and the lowest hashes in
    each stratum are selected.
    """
    sample_hash = F.sha2(F.concat_ws(":", F.lit(seed), *INPUT_ORDER), 256)
    strata = ["event_type", "product_type"]
    population = events.select(*INPUT_ORDER, *strata, "policy_id", "premium_amount")
    return stratified_sample_by_hash(
        materialize(population, "population"), strata, sample_hash, one_in, INPUT_ORDER
    )
