"""Tests for exact distinct customer counts at every rollup level of the premium cube."""

from pyspark.sql import functions as F

from policymart.analytics.pricing import RATING_FACTORS, premium_cube
from policymart.model.events import is_activating
from policymart.model.queries import staged_events
from tests.comparing import assert_same_rows
from tests.volume.plans import get_node_input_columns


def test_customer_counts_are_exact_without_expanding_ids_per_level(spark, odd_dir):
    events = staged_events(spark, odd_dir)
    cube = premium_cube(events)
    expand_inputs = [
        inputs
        for inputs in get_node_input_columns(cube, "Generate|Expand")
        if "event_count" in inputs
    ]
    assert expand_inputs and not any(
        "customer_id" in columns for columns in expand_inputs
    )
    expected = (
        events.filter(is_activating())
        .withColumn("event_year", F.year("event_date"))
        .cube("event_year", *RATING_FACTORS)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )
    assert_same_rows(cube.select(*expected.columns), expected)
