"""Tests for which events a load shuffles to find each policy's first non-null attributes."""

import random

from policymart.model.events import POLICY_ATTRIBUTES
from policymart.model.star import DIMENSIONS, Dimension
from policymart.operators import joins
from policymart.plans.refresh import load_extract
from policymart.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, rows
from tests.made_up import event, raw_frame


def test_later_complete_events_are_pruned_before_attribute_shuffle(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    positions = []
    original_members = Dimension.members

    def spy_members(dimension, events):
        positions.extend(rows(events, "source_pos"))
        return original_members(dimension, events)

    monkeypatch.setattr(joins, "is_tiny", lambda df: False)
    monkeypatch.setattr(Dimension, "members", spy_members)
    later = [event(customer_id="C2", region=f"Region {i}") for i in range(50)]
    load_extract(
        warehouse, raw_frame(spark, [event(region=None), *later]), tables=["dim_policy"]
    )
    assert positions == [(1,), (2,)]
    assert rows(warehouse.read("dim_policy"), "customer_id", "region") == [
        ("C1", "Region 0")
    ]


def test_pruning_handles_duplicates_nulls_and_extreme_source_positions(
    spark, monkeypatch
):
    rng = random.Random(0)
    data = [
        (
            f"P{rng.randrange(80)}",
            rng.choice(["a.json", "b.json", "B.json", None]),
            rng.choice([pos, pos, -pos, 2**63 - 1 - pos, 5, None]),
            *(rng.choice([*"uvwxyz", "", None]) for _ in POLICY_ATTRIBUTES),
        )
        for pos in range(600)
    ]
    attributes_ddl = ", ".join(f"{name} string" for name in POLICY_ATTRIBUTES)
    schema = f"policy_id string, source_file string, source_pos long, {attributes_ddl}"
    events = spark.createDataFrame(data + data[:50], schema)
    dim_policy = DIMENSIONS["dim_policy"]
    monkeypatch.setattr(joins, "is_tiny", lambda df: False)
    assert_same_rows(dim_policy.build(events, stored=True), dim_policy.build(events))
